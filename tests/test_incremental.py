"""Resume and merge laws of the incremental daily-feature jobs."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wattframe.operators import daily as D
from wattframe.operators import regularize as R
from wattframe.plans import incremental
from wattframe.plans.manifest import PublishedMeanwhile, current_entry, publish
from wattframe.plans.incremental import (
    merge_daily_features,
    read_feature_table,
    read_resumed_features,
    resume_daily_features,
    upsert_daily_features,
    write_feature_table,
)
from wattframe.sources.readings import read_meter_readings, read_source


def test_resume_skips_done_meters_and_second_run_adds_nothing(spark, sf001):
    state = tempfile.mkdtemp(prefix="run-")
    readings = read_meter_readings(spark, sf001)
    log = read_source(spark, sf001, "completed_meters")
    done = {r.unique_id for r in log.where("dataset = 'readings'").collect()}
    first = resume_daily_features(spark, readings, log, state)
    ids = {r.unique_id for r in first.select("unique_id").distinct().collect()}
    assert ids and not ids & done
    full = D.daily_features(R.daily_profiles(readings.join(log.where("dataset = 'readings'"), "unique_id",
                                                           "left_anti")))
    assert first.exceptAll(full).count() == 0 and full.exceptAll(first).count() == 0
    assert resume_daily_features(spark, readings, log, state).count() == 0
    assert read_resumed_features(spark, state).count() == first.count()


def test_merge_replaces_adds_and_is_idempotent(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    rows = read_meter_readings(spark, sf001)
    cutoff = F.lit("2023-07-01 00:00:00").cast("timestamp_ntz")
    first, arrivals = rows.where(F.col("arrived_at") < cutoff), rows.where(F.col("arrived_at") >= cutoff)
    a = D.daily_features(R.daily_profiles(first))
    b = D.daily_features(R.daily_profiles(rows))
    table = f"{base}/t"
    write_feature_table(a, table)
    merged = upsert_daily_features(spark, table, arrivals, rows)
    expected = b.unionByName(a.join(b.select("unique_id", "date"), ["unique_id", "date"], "left_anti"))
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    assert merged.groupBy("unique_id", "date").count().where("count > 1").count() == 0
    again = upsert_daily_features(spark, table, arrivals, rows)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


@pytest.fixture(scope="module")
def three_meters(spark):
    """Two days of half-hour readings of three meters, made up for the test."""
    rows = [(k, f"m{k % 3}", datetime(2023, 1, 1) + timedelta(minutes=30 * (k // 3)), float(k % 7)) for k in range(3 * 96)]
    return spark.createDataFrame(rows, "reading_id long, unique_id string, timestamp timestamp_ntz, y double")


class Stopped(Exception):
    pass


def _stop(*_):
    raise Stopped


@pytest.mark.parametrize("step", ["_published", "publish"])
def test_resuming_after_a_stop_gives_every_meter_once(spark, three_meters, monkeypatch, step):
    state = tempfile.mkdtemp(prefix="run-")
    log = spark.createDataFrame([("m0", "readings", None)], "unique_id string, dataset string, finished_at timestamp_ntz")
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        # the job ends after it wrote its rows, or its rows and its log
        patched.setattr(incremental, step, _stop)
        resume_daily_features(spark, three_meters, log, state)
    days = [("m1", 2), ("m2", 2)]
    per_meter = lambda df: sorted(map(tuple, df.groupBy("unique_id").count().collect()))
    assert per_meter(resume_daily_features(spark, three_meters, log, state)) == days
    assert per_meter(read_resumed_features(spark, state)) == days
    assert resume_daily_features(spark, three_meters, log, state).count() == 0
    assert per_meter(read_resumed_features(spark, state)) == days


def test_a_merge_that_stops_or_comes_second_changes_nothing(spark, three_meters, monkeypatch):
    table = f"{tempfile.mkdtemp(prefix='run-')}/features"
    features = D.daily_features(R.daily_profiles(three_meters))
    write_feature_table(features.where("unique_id <> 'm2'"), table)
    stored = lambda: sorted((r.unique_id, r.date, r.load_mean) for r in read_feature_table(spark, table).collect())
    before, updates = stored(), features.withColumn("load_mean", F.lit(-1.0))
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(incremental, "publish", _stop)
        merge_daily_features(spark, table, updates)
    assert stored() == before
    with monkeypatch.context() as patched, pytest.raises(PublishedMeanwhile):
        patched.setattr(incremental, "current_entry", lambda *_: (0, current_entry(spark, table)[1]))
        merge_daily_features(spark, table, updates)
    assert stored() == before
    merge_daily_features(spark, table, updates)
    assert [mean for _, _, mean in stored()] == [-1.0] * 6
    merge_daily_features(spark, table, updates.limit(0))
    assert len(stored()) == 6


def test_entries_are_published_once_and_in_order(spark):
    path = tempfile.mkdtemp(prefix="run-")
    assert current_entry(spark, path) == (0, {})
    publish(spark, path, 0, {"a": 1})
    with pytest.raises(PublishedMeanwhile):
        publish(spark, path, 0, {"a": 2})
    publish(spark, path, 1, {"a": 3})
    assert current_entry(spark, path) == (2, {"a": 3})
