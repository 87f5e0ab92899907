"""Daily profiles and features: hand-worked days, edge cases and a brute-force comparison."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from wattframe.config import DailyParams
from wattframe.operators import daily as D
from wattframe.operators import regularize as R
from wattframe.sources.readings import read_meter_readings

GOLDEN = [1, 1, 1, 1, 1, 1, 2, 9, 9, 3, 2, 2, 2, 2, 2, 2, 3, 4, 9, 9, 9, 4, 2, 1]
SCHEMA = "reading_id long, unique_id string, timestamp timestamp_ntz, y double"


def readings_of(spark, days: dict[str, list[float]], step: int, start=datetime(2023, 3, 6)):
    rows, rid = [], 0
    for uid, values in days.items():
        for i, v in enumerate(values):
            rid += 1
            rows.append((rid, uid, start + timedelta(minutes=step * i), None if v is None else float(v)))
    return spark.createDataFrame(rows, SCHEMA)


def features_of(spark, values, step):
    rep = {60: 1, 30: 2, 15: 4}[step]
    df = readings_of(spark, {"m": [v for v in values for _ in range(rep)]}, step)
    prof = R.daily_profiles(df, step)
    rows = D.daily_features(prof, DailyParams(step_minutes=step)).collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.mark.parametrize("step,business,nonbusiness,times,longest_time,increase", [
    (60, 22, 60, [7.5, 19.0], 19.0, 3.0),
    (30, 40, 124, [7.75, 19.25], 19.25, 0.5),
    (15, 76, 252, [7.875, 19.375], 19.375, 0.25),
])
def test_golden_day(spark, step, business, nonbusiness, times, longest_time, increase):
    f = features_of(spark, GOLDEN, step)
    assert f["load_mean"] == pytest.approx(3.416667, abs=1e-6)
    assert f["load_std"] == pytest.approx(2.984916, abs=1e-6)
    assert (f["load_max"], f["load_min"], f["load_range"]) == (9, 1, 8)
    assert f["frac_above_mean"] == pytest.approx(0.291667, abs=1e-6)
    assert (f["business_sum"], f["nonbusiness_sum"]) == (business, nonbusiness)
    assert f["load_skewness"] == pytest.approx(1.173433, abs=1e-6)
    assert f["load_kurtosis"] == pytest.approx(-0.307234, abs=1e-6)
    assert f["histogram_mode"] == pytest.approx(1.8)
    assert f["longest_above_mean_h"] == 5
    assert f["longest_increase_h"] == increase
    assert f["peak_count"] == 2
    assert f["peak_times_h"] == times
    assert f["peak_min_gap_h"] == 11.5
    assert f["peak_durations_h"] == [2, 3]
    assert (f["longest_peak_time_h"], f["longest_peak_duration_h"]) == (longest_time, 3)
    assert (f["longest_peak_up_slope"], f["longest_peak_down_slope"]) == (2, -2)


def test_legacy_gap_scale(spark):
    df = readings_of(spark, {"m": [v for v in GOLDEN for _ in range(2)]}, 30)
    params = DailyParams(step_minutes=30, legacy_gap_scale=True)
    row = D.daily_features(R.daily_profiles(df, 30), params).first()
    assert row["peak_min_gap_h"] == 5.75


def test_peak_edges(spark):
    start = features_of(spark, [9, 9] + [1] * 22, 60)
    assert (start["longest_peak_up_slope"], start["longest_peak_down_slope"], start["peak_min_gap_h"]) == \
        (None, -4, None)
    end = features_of(spark, [1] * 22 + [9, 9], 60)
    assert (end["longest_peak_up_slope"], end["longest_peak_down_slope"]) == (4, -1)
    equal = features_of(spark, [1, 1, 1, 9, 9, 1, 1, 1, 1, 1, 9, 9] + [1] * 12, 60)
    assert (equal["longest_peak_time_h"], equal["peak_min_gap_h"]) == (3.5, 7)


def test_no_peak_and_tied_bins(spark):
    f = features_of(spark, [0] * 12 + [10] * 12, 60)
    assert f["peak_count"] == 0
    assert all(f[k] is None for k in D.PEAK_FEATURES if k != "peak_count")
    assert f["histogram_mode"] == 1


def test_constant_day_is_kept(spark):
    f = features_of(spark, [0] * 24, 60)
    assert f["peak_count"] == 0 and f["load_skewness"] is None and f["load_kurtosis"] is None
    assert f["histogram_mode"] == 0 and f["load_std"] == 0


def test_sax_levels_words_and_diffs(spark):
    df = readings_of(spark, {"m": GOLDEN}, 60)
    t = D.profile_transform(R.daily_profiles(df, 60), DailyParams(step_minutes=60)).first()
    assert t["levels"] == [1, 1, 1, 1, 1, 1, 2, 6, 6, 3, 2, 2, 2, 2, 2, 2, 3, 4, 6, 6, 6, 4, 2, 1]
    assert t["word"] == "bbbbbbcggdccccccdegggecb"
    assert t["dlevels"][0] is None and t["dlevels"][7] == 4
    assert t["dv"][0] is None and sum(t["dv"][1:]) == GOLDEN[-1] - GOLDEN[0]


def test_run_lengths(spark):
    from wattframe.functions.arrays import run_lengths

    flags = [0, 1, 0, 0, 1, 1, 1, 0, 0, 1, 0, 1, 1]
    df = spark.createDataFrame([([bool(x) for x in flags],), ([False] * 3,)], "f array<boolean>")
    got = [r[0] for r in df.select(run_lengths(F.col("f"))).collect()]
    assert got == [[1, 3, 1, 2], [0]]


def test_peak_segments_match_peak_count(spark):
    df = readings_of(spark, {"m": GOLDEN, "flat": [3] * 24}, 60)
    prof = R.daily_profiles(df, 60)
    params = DailyParams(step_minutes=60)
    seg = D.peak_segments(prof, params).orderBy("unique_id", "peak_no").collect()
    assert [(r.unique_id, r.peak_no, r.start_slot, r.end_slot, r.centre_h, r.duration_h) for r in seg] == [
        ("m", 1, 7, 8, 7.5, 2.0), ("m", 2, 18, 20, 19.0, 3.0)]
    assert seg[0].start_time == datetime(2023, 3, 6, 7)


def _compare_with_brute(spark, pdf, readings, step=30):
    want = brute.profiles(pdf, step)
    got = {(r.unique_id, r.date): r for r in
           D.daily_features(R.daily_profiles(readings, step), DailyParams(step_minutes=step)).collect()}
    assert set(got) == set(want)
    for key, v in want.items():
        exp = brute.features(v, step)
        row = got[key].asDict()
        for name, e in exp.items():
            g = row[name]
            if e is None or g is None:
                assert e is None and g is None, (key, name, e, g)
            elif isinstance(e, list):
                assert np.allclose(g, e), (key, name, e, g)
            else:
                assert g == pytest.approx(e, rel=1e-9, abs=1e-9), (key, name, e, g)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_features_match_brute_force(spark, data_root, scale):
    readings = read_meter_readings(spark, f"{data_root}/{scale}")
    pdf = readings.toPandas()
    pdf["y"] = pdf["y"].astype("float64")
    _compare_with_brute(spark, pdf, readings)


def test_results_ignore_row_order_and_partitioning(spark, sf001):
    readings = read_meter_readings(spark, sf001)
    a = D.daily_features(R.daily_profiles(readings), DailyParams())
    b = D.daily_features(R.daily_profiles(readings.repartition(13).sortWithinPartitions(F.rand(7))), DailyParams())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_laws_on_real_days(spark, sf001):
    readings = read_meter_readings(spark, sf001)
    prof = R.daily_profiles(readings)
    f = D.daily_features(prof, DailyParams()).join(prof, ["unique_id", "date"])
    bad = f.where(
        (F.abs(F.col("business_sum") + F.col("nonbusiness_sum") - F.col("day_sum")) > 1e-9)
        | (F.col("peak_count") != F.coalesce(F.size("peak_times_h"), F.lit(0)))
    )
    assert bad.count() == 0
    assert prof.where(F.exists("v", lambda x: x.isNull())).count() == 0
    assert prof.count() > 0 and prof.select("date").first()[0] >= date(2023, 1, 1)


@pytest.mark.parametrize("dataset", ["coded", "export"])
def test_other_sources_match_brute_force(spark, data_root, dataset):
    import pyarrow.parquet as pq

    from wattframe.plans import daily_jobs
    from wattframe.sources.readings import SOURCES, canonical_source

    table, step = SOURCES[dataset]
    data_dir = f"{data_root}/sf0.01"
    adapted = canonical_source(spark, data_dir, dataset).select("unique_id", "timestamp", "y", "seq")
    pdf = adapted.toPandas()
    pdf["y"] = pdf["y"].astype("float64")
    assert len(pdf) <= pq.ParquetFile(f"{data_dir}/{table}.parquet").metadata.num_rows
    want = brute.profiles(pdf, step, order_col="seq")
    feats = daily_jobs.source_daily_features(spark, data_dir, dataset)
    got = {(r.unique_id, r.date): r.asDict() for r in feats.collect()}
    assert set(got) == set(want)
    for key, v in want.items():
        exp = brute.features(v, step)
        for name, e in exp.items():
            g = got[key][name]
            if e is None or g is None:
                assert e is None and g is None, (key, name, e, g)
            elif isinstance(e, list):
                assert np.allclose(g, e), (key, name, e, g)
            else:
                assert g == pytest.approx(e, rel=1e-9, abs=1e-9), (key, name, e, g)
