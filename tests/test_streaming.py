"""Streaming jobs: the result does not depend on how deliveries are batched."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattframe.sources.readings import METER_READINGS_SCHEMA
from wattframe.streaming import jobs as S


def _row(reading_id, day, hour, y, arrived):
    return {"reading_id": reading_id, "unique_id": "M1", "timestamp": datetime(2023, 1, day, hour), "y": y,
            "arrived_at": datetime(2023, 1, arrived, 6)}


# Readings made up for the test.  The second file's first row was on time but is
# delivered after a file that closed its day; the last row came too late.
FILES = [
    [_row(1, 1, 0, 1.0, 2), _row(2, 1, 1, None, 2), _row(3, 9, 0, 4.0, 10)],
    [_row(4, 1, 2, 5.0, 3), _row(5, 2, 0, 2.0, 3), _row(6, 1, 0, 9.0, 3)],
    [_row(7, 12, 0, 3.0, 13), _row(8, 2, 1, 7.0, 12)],
]


def _expected(rows):
    late = rows.where(~S.on_time(rows)).groupBy("unique_id", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("late_rows"))
    return S.daily_energy_batch(rows).join(late, ["unique_id", "date"], "full").fillna(0, ["readings", "missing", "late_rows"])


def test_daily_energy_with_files_out_of_order_and_a_stop(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / name) for name in ("in", "result", "checkpoint"))
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, METER_READINGS_SCHEMA).coalesce(1).write.parquet(f"{source}/file={i}")
        # the stream stops after each file and resumes from its checkpoint
        S.run_to_end(S.start_daily_energy(S.read_arrivals(spark, source), result, checkpoint))
    S.finish_daily_energy(spark, result)
    everything = spark.createDataFrame([r for rows in FILES for r in rows], METER_READINGS_SCHEMA)
    got = {r["date"].day: r for r in S.read_daily_energy(spark, result).collect()}
    assert (got[1].energy_kwh, got[1].readings, got[1].missing) == (6.0, 3, 1)
    assert got[2].late_rows == 1
    columns = ["unique_id", "date", "energy_kwh", "readings", "missing", "late_rows"]
    want = sorted(map(tuple, _expected(everything).select(*columns).collect()))
    assert sorted(tuple(r[c] for c in columns) for r in got.values()) == want


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2), (2, 0, 3, 1)])
def test_one_alert_per_gap_also_for_silent_meters(spark, tmp_path, order):
    """Hourly slots and gaps of three; readings made up for the test, whose files come in any order."""
    source, result, checkpoint = (str(tmp_path / name) for name in ("in", "result", "checkpoint"))
    files = [
        # missing from 2:00 on day 1; the reading at 5:00 has no value
        [_row(1, 1, 0, 1.0, 1), _row(2, 1, 1, 1.0, 1), _row(3, 1, 5, None, 1)],
        [_row(4, 2, 22, 1.0, 3), _row(5, 3, 1, 1.0, 4), _row(6, 4, 12, 1.0, 5)],
        [_row(7, 9, 0, 1.0, 9)],
        [_row(8, 15, 0, 1.0, 15)],
    ]
    for i, rows in enumerate(files[k] for k in order):
        spark.createDataFrame(rows, METER_READINGS_SCHEMA).coalesce(1).write.parquet(f"{source}/file={i}")
        S.run_to_end(S.start_gap_alerts(S.read_arrivals(spark, source), result, checkpoint, 3, 60))
    got = sorted((r.gap_start, r.reached_at, r.alert_at) for r in S.read_gap_alerts(spark, result).collect())
    at = lambda day, hour: datetime(2023, 1, day, hour)
    assert got == [
        (at(1, 2), at(1, 4), at(4, 0)),  # goes on until day 2, 22:00, over several batches
        (at(3, 2), at(3, 4), at(6, 0)),  # the two slots missing before are too few
        (at(4, 13), at(4, 15), at(7, 0)),
        (at(9, 1), at(9, 3), at(12, 0)),  # still open when the input ends
    ]


def test_first_deliveries_are_kept_without_state(spark, tmp_path):
    """Readings made up for the test; the first delivery of the second timestamp comes in the later file."""
    source, result, checkpoint = (str(tmp_path / name) for name in ("in", "result", "checkpoint"))
    files = [
        [_row(1, 1, 0, 1.0, 2), _row(4, 1, 1, 4.0, 2), _row(4, 1, 1, 4.0, 2)],
        [_row(2, 1, 1, None, 3), _row(3, 1, 0, 3.0, 3), _row(5, 1, 2, 5.0, 3)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, METER_READINGS_SCHEMA).coalesce(1).write.parquet(f"{source}/file={i}")
        S.run_to_end(S.start_dedupe(S.read_arrivals(spark, source), result, checkpoint))
    assert sorted((r.reading_id, r.y) for r in S.read_dedupe(spark, result).collect()) == [(1, 1.0), (2, None), (5, 5.0)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_a_waiting_day_reads_earlier_rows_of_its_own_meter_only(spark, tmp_path):
    """Rows made up for the test: M1 has waited since January 5th when dates from the 20th on can change."""
    result = str(tmp_path)
    waiting = "SELECT 'M1' AS unique_id, date'2023-01-05' AS date"
    S.write_batch(spark.sql(waiting), f"{result}/waiting", 3)
    dates = "explode(array(date'2023-01-03', date'2023-01-04', date'2023-01-19', date'2023-01-20')) AS date"
    rows = spark.sql(f"SELECT unique_id, {dates} FROM VALUES ('M1'), ('M2') AS t(unique_id)")
    start = F.lit("2023-01-20").cast("date")
    found, since = S._changeable(spark, result, 4, rows, start)
    assert sorted((r.unique_id, r.date.day) for r in found.collect()) == [("M1", 4), ("M1", 19), ("M1", 20), ("M2", 20)]
    assert spark.range(1).select(since).first()[0].day == 4
    # in the next batch nothing waits any more
    assert sorted((r.unique_id, r.date.day) for r in S._changeable(spark, result, 5, rows, start)[0].collect()) == [("M1", 20), ("M2", 20)]
