"""Dedupe, grid alignment, interpolation, gap runs and complete-day counts."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute
from wattframe.operators import regularize as R
from wattframe.sources.readings import read_meter_readings

SCHEMA = "reading_id long, unique_id string, timestamp timestamp_ntz, y double"
T0 = datetime(2023, 5, 1)


def series(spark, values, step=60, uid="m", start=T0):
    rows = [(i + 1, uid, start + timedelta(minutes=step * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_interpolation_fills_only_first_slot_of_each_gap(spark):
    df = series(spark, [None, 1, None, 3, None, None, 9, None, None])
    got = R.interpolate_gaps(df, 60).orderBy("timestamp").collect()
    assert [r.y for r in got] == [None, 1, 2, 3, 5, None, 9, 9, None]
    assert [r.filled for r in got] == [False, False, True, False, True, False, False, True, False]


def test_interpolation_crosses_midnight(spark):
    values = [1.0] * 22 + [4.0] + [None] + [6.0] * 23
    df = series(spark, values, start=datetime(2023, 5, 1, 1))
    grid = {r.timestamp: r.y for r in R.interpolate_gaps(df, 60).collect()}
    assert grid[datetime(2023, 5, 2, 0)] == 5.0


def test_readings_of_large_tables_are_deduplicated_in_more_tasks(spark, monkeypatch):
    df = series(spark, range(300)).unionByName(series(spark, range(300, 600)).withColumn("reading_id", F.col("reading_id") + 300))
    want = sorted(R.dedupe_readings(df).collect())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    monkeypatch.setattr(R, "TASK_ROWS", 600 // tasks)
    got = R.dedupe_readings(df)
    assert "RepartitionByExpression" in got._jdf.queryExecution().logical().toString()
    assert sorted(got.collect()) == want and len(want) == 300


def test_first_delivery_wins_even_when_missing(spark):
    rows = [(1, "m", T0, None), (2, "m", T0, 5.0), (3, "m", T0 + timedelta(hours=1), 2.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.timestamp: r.y for r in R.dedupe_readings(df).collect()}
    assert got == {T0: None, T0 + timedelta(hours=1): 2.0}


def test_off_grid_readings_are_dropped_not_moved(spark):
    rows = [(1, "m", T0, 1.0), (2, "m", T0 + timedelta(minutes=10), 7.0), (3, "m", T0 + timedelta(hours=1), 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.timestamp, r.slot, r.y) for r in R.align_to_grid(df, 30).orderBy("timestamp").collect()]
    assert got == [(T0, 0, 1.0), (T0 + timedelta(minutes=30), 1, None), (T0 + timedelta(hours=1), 2, 3.0)]


def test_gap_runs(spark):
    df = series(spark, [None, 1, None, 3, None, None, 9, None, None])
    got = [(r.gap_start.hour, r.gap_end.hour, r.slots, r.leading, r.trailing)
           for r in R.gap_runs(df, 60).orderBy("gap_start").collect()]
    assert got == [(0, 0, 1, True, False), (2, 2, 1, False, False), (4, 5, 2, False, False),
                   (7, 8, 2, False, True)]


def test_partial_first_and_last_days_are_not_complete(spark):
    values = [2.0] * (24 * 3)
    df = series(spark, values, start=datetime(2023, 5, 1, 6))
    days = [r.date.day for r in R.daily_profiles(df, 60).collect()]
    assert days == [2, 3]
    counts = R.complete_day_counts(df, 60).first()
    assert (counts.grid_slots, counts.valid_slots, counts.grid_days, counts.complete_before,
            counts.complete_after) == (72, 72, 4, 2, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grid_and_interpolation_match_brute_force(spark, data_root, scale):
    readings = read_meter_readings(spark, f"{data_root}/{scale}")
    pdf = readings.toPandas()
    pdf["y"] = pdf["y"].astype("float64")
    want = brute.grid(pdf, 30)
    got = R.interpolate_gaps(readings, 30).toPandas()
    assert len(got) == len(want)
    merged = want.merge(got, on=["unique_id", "timestamp"], suffixes=("_want", "_got"))
    assert len(merged) == len(want)
    a = merged["y_fill"].to_numpy(dtype=float)
    b = merged["y_got"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b))
    assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=0, atol=1e-12)
    raw = R.align_to_grid(readings, 30).toPandas().merge(want, on=["unique_id", "timestamp"])
    x, y = raw["y_x"].to_numpy(dtype=float), raw["y_y"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(x), np.isnan(y)) and np.allclose(x[~np.isnan(x)], y[~np.isnan(y)])


def test_gap_runs_cover_all_missing_slots(spark, sf001):
    readings = read_meter_readings(spark, sf001)
    gaps = R.gap_runs(readings, 30).groupBy("unique_id").agg(F.sum("slots").alias("s"))
    nulls = R.align_to_grid(readings, 30).where(F.col("y").isNull()).groupBy("unique_id").count()
    diff = gaps.join(nulls, "unique_id", "full").where(F.coalesce("s", F.lit(0)) != F.coalesce("count", F.lit(0)))
    assert diff.count() == 0


def test_complete_day_counts_laws(spark, sf001):
    readings = read_meter_readings(spark, sf001)
    c = R.complete_day_counts(readings, 30)
    assert c.where((F.col("complete_before") > F.col("complete_after"))
                   | (F.col("complete_after") > F.col("grid_days"))
                   | (F.col("valid_slots") > F.col("grid_slots"))).count() == 0
    per_meter = R.daily_profiles(readings, 30).groupBy("unique_id").count()
    joined = c.join(per_meter, "unique_id", "left").where(F.coalesce("count", F.lit(0)) != F.col("complete_after"))
    assert joined.count() == 0
    assert c.count() == readings.select("unique_id").distinct().count()
