"""Adapters, schema validation and the delimited export round trip."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattframe.plans.delimited import export_features_csv, ingest_interval_export
from wattframe.sources import readings as S


def test_coded_readings_decoding(spark):
    df = spark.createDataFrame([("01043", 19503, 1.0), ("1043", 19549, 2.0), ("1043", 19500, 3.0)],
                               "unique_id string, time_code long, y double")
    got = [(r.unique_id, r.timestamp) for r in S.adapt_coded_readings(df).collect()]
    assert got == [(1043, datetime(2007, 7, 15, 1, 0)), (1043, datetime(2007, 7, 14, 23, 30))]


def test_household_value_parsing(spark):
    texts = [" 0.5", "Null", "NULL", "", "n/a", "1e-3", "-2", ".5", "5.", "1.5d", None]
    df = spark.createDataFrame([("h", "Std", datetime(2023, 1, 1), t) for t in texts],
                               "lcl_id string, std_or_tou string, date_time timestamp_ntz, kwh_hh string")
    ys = [r.y for r in S.adapt_household_halfhours(df).collect()]
    assert ys == [0.5, None, None, None, None, 0.001, -2.0, 0.5, 5.0, None, None]
    bad = [r.raw_value for r in S.unparseable_household_values(df).collect()]
    assert bad == ["n/a", "1.5d"]


def test_plant_epoch_seconds(spark):
    df = spark.createDataFrame([("007", 1672531200, 3.0)], "unique_id string, timestamp long, y double")
    r = S.adapt_plant_hourly(df).first()
    assert (r.unique_id, r.timestamp) == (7, datetime(2023, 1, 1))


def test_interval_start_parsing(spark):
    df = spark.createDataFrame([("2023-03-01T00:15:00.000000Z",), ("2023-13-01T00:15:00.000000Z",), ("junk",)],
                               "s string")
    got = [r[0] for r in df.select(S.parse_interval_start(F.col("s"))).collect()]
    assert got == [datetime(2023, 3, 1, 0, 15), None, None]


def test_schema_mismatch_is_reported(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/bad.parquet"
    spark.createDataFrame([("a", 1)], "unique_id string, ds long").write.parquet(path)
    with pytest.raises(S.SchemaMismatch):
        S.read_table(spark, path, "building_hourly")


def test_file_order_decides_first_delivery(spark):
    from wattframe.operators.regularize import dedupe_readings

    path = tempfile.mkdtemp(prefix="run-") + "/b.parquet"
    rows = [("b", datetime(2023, 1, 1), 5.0), ("b", datetime(2023, 1, 1), None), ("b", datetime(2023, 1, 1), 6.0)]
    spark.createDataFrame(rows, "unique_id string, ds timestamp_ntz, y double").coalesce(1).write.parquet(path)
    adapted = S.adapt_building_hourly(S.read_table(spark, path, "building_hourly", file_order=True))
    assert dedupe_readings(adapted, "seq").first().y == 5.0


def test_earlier_files_come_first_in_one_number(spark):
    from wattframe.operators.regularize import dedupe_readings

    folder = tempfile.mkdtemp(prefix="run-") + "/read ings%20é"
    for part, first in (("p=2", 30.0), ("p=10", 20.0), ("p=1", 10.0)):
        rows = [(f"b{k % 3}", datetime(2023, 1, 1), first + k) for k in range(6)]
        spark.createDataFrame(rows, "unique_id string, ds timestamp_ntz, y double").coalesce(1).write.parquet(f"{folder}/{part}")
    adapted = S.adapt_building_hourly(S.read_table(spark, folder, "building_hourly", file_order=True))
    assert adapted.schema["seq"].dataType.typeName() == "long"
    ordered = [r.y for r in adapted.orderBy("seq").collect()]
    assert ordered == [first + k for first in (10.0, 20.0, 30.0) for k in range(6)]
    kept = dedupe_readings(adapted, "seq")
    assert sorted(r.y for r in kept.collect()) == [10.0, 11.0, 12.0]
    assert "SortAggregate" not in kept._jdf.queryExecution().toString()


def test_ingest_quarantines_bad_lines(spark):
    base = tempfile.mkdtemp(prefix="run-")
    header = ";".join(f.name for f in S.INTERVAL_EXPORT_SCHEMA.fields)
    # Made-up export lines for the test, including broken ones.
    lines = [header,
             "1;2023-03-01T00:15:00.000000Z;0.5;0;0;0;1;2023-03-01;residential;PV",
             "2;2023-03-01T00:30:00.000000Z;;;0;0;0;2023-03-01;residential;none",
             ";2023-03-01T00:45:00.000000Z;0.1;0;0;0;0;2023-03-01;residential;none",
             "3;not a time;0.2;0;0;0;0;2023-03-01;residential;none"]
    with open(os.path.join(base, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = ingest_interval_export(spark, os.path.join(base, "export.csv"), os.path.join(base, "out"))
    got = sorted((r.unique_id, r.timestamp, r.y) for r in out.collect())
    assert got == [("1", datetime(2023, 3, 1, 0, 15), 0.5), ("2", datetime(2023, 3, 1, 0, 30), None)]
    q = spark.read.parquet(os.path.join(base, "out", "quarantine")).collect()
    assert sorted(r.problem for r in q) == ["empty ean_id", "unparseable datum_startuur"]
    assert any(r.raw_line.startswith("3;not a time") for r in q)


def test_feature_export_round_trip(spark):
    base = tempfile.mkdtemp(prefix="run-")
    from wattframe.operators.daily import DAILY_FEATURES

    cols = ", ".join(f"{c} {'array<double>' if c in ('peak_times_h', 'peak_durations_h') else ('int' if c in ('peak_count', 'longest_peak_up_slope', 'longest_peak_down_slope') else 'double')}" for c in DAILY_FEATURES)
    schema = f"unique_id string, date date, {cols}"
    base_row = {c: 1.0 for c in DAILY_FEATURES}
    base_row.update(peak_count=2, longest_peak_up_slope=1, longest_peak_down_slope=-1)
    r1 = dict(base_row, peak_times_h=[7.75, 19.25], peak_durations_h=[0.1 + 0.2, 3.0])
    r2 = dict(base_row, peak_times_h=None, peak_durations_h=[], peak_count=0)
    rows = [("m1", datetime(2023, 1, 1).date(), *[r1[c] for c in DAILY_FEATURES]),
            ("m2", datetime(2023, 1, 2).date(), *[r2[c] for c in DAILY_FEATURES])]
    df = spark.createDataFrame(rows, schema)
    out = {r.unique_id: r for r in export_features_csv(df, os.path.join(base, "csv")).collect()}
    assert out["m1"].peak_times_h == "7.75;19.25"
    assert [float(x) for x in out["m1"].peak_durations_h.split(";")] == [0.1 + 0.2, 3.0]
    assert out["m2"].peak_times_h is None and out["m2"].peak_durations_h == ""
    folders = sorted(f for f in os.listdir(os.path.join(base, "csv")) if not f.startswith((".", "_")))
    assert folders == ["unique_id=m1", "unique_id=m2"]
    back = spark.read.option("header", True).csv(os.path.join(base, "csv"))
    assert "index" not in back.columns and back.count() == 2
    # rows of a meter that come from many tasks still make one file
    days = F.explode(F.transform(F.sequence(F.lit(0), F.lit(39)), lambda k: F.date_add("date", k)))
    export_features_csv(df.withColumn("date", days).repartition(5), os.path.join(base, "many"))
    parts = [len([f for f in files if f.endswith(".csv")]) for _, _, files in os.walk(os.path.join(base, "many")) if files]
    assert [p for p in parts if p] == [1, 1]


def test_export_quarantine_keeps_the_line_as_delivered(spark, tmp_path):
    from wattframe.plans.delimited import EXPORT_TEXT_SCHEMA, ingest_interval_export
    from wattframe.plans.output import read_latest

    header = ";".join(f.name for f in EXPORT_TEXT_SCHEMA.fields)
    # lines made up for the test: a good one, and one with a quoted field, a bad time and a surplus field
    good = "541;2023-01-01T00:00:00.000000Z;0.5;;0;0;1;2023-01-01;residential;PV"
    bad = '"542";yesterday;0.5;;0;0;1;2023-01-01;residential;"PV";more'
    (tmp_path / "export.csv").write_text("\n".join([header, good, bad]) + "\n")
    rows = ingest_interval_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "out")).collect()
    assert [(r.unique_id, r.y) for r in rows] == [("541", 0.5)]
    assert [r.raw_line for r in read_latest(spark, str(tmp_path / "out/quarantine")).collect()] == [bad]


def test_a_failed_run_is_not_the_current_table(spark, tmp_path):
    from wattframe.plans.output import read_latest, write_table

    table = str(tmp_path / "table")
    write_table(spark.range(3), table)
    (tmp_path / "table/run=99999999999999999999-stopped/_temporary").mkdir(parents=True)
    assert read_latest(spark, table).count() == 3
