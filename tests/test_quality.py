"""Quality metrics, rejection rules, imputation and flat days on hand-built meters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wattframe.operators import quality as Q

SCHEMA = "reading_id long, unique_id string, timestamp timestamp_ntz, y double, arrived_at timestamp_ntz"


def frame(spark, rows):
    t = datetime(2024, 1, 1)
    return spark.createDataFrame([(i + 1, u, ts, y, t) for i, (u, ts, y) in enumerate(rows)], SCHEMA)


def test_duration_counts_whole_days(spark):
    df = frame(spark, [("m", datetime(2023, 1, 1, 23), 1.0), ("m", datetime(2023, 1, 31, 1), 1.0)])
    assert Q.meter_quality_metrics(df).first()["duration_days"] == 29


def test_thresholds_are_inclusive(spark):
    start = datetime(2023, 1, 1)
    rows = []
    # half missing, 30 days
    rows += [("half", start + timedelta(days=d), None if d % 2 else 1.0) for d in range(30)]
    rows += [("half", start + timedelta(days=30), None), ("half", start, 1.0)]
    # 99 % zeros over 100 rows, 30 days
    rows += [("zeros", start + timedelta(hours=7 * i), 0.0 if i < 99 else 2.0) for i in range(100)]
    rows += [("zeros", start + timedelta(days=30), 0.0)]
    # exactly 30 days and clean
    rows += [("thirty", start, 1.0), ("thirty", start + timedelta(days=30), 2.0)]
    # 29 days
    rows += [("short", start, 1.0), ("short", start + timedelta(days=29, hours=23), 2.0)]
    m = Q.meter_quality_metrics(frame(spark, rows))
    got = {r.unique_id: (r.by_missing, r.by_zero, r.by_duration) for r in Q.rejected_meters(m).collect()}
    assert got["half"][0] is True
    assert got["zeros"][1] is True
    assert "thirty" not in got
    assert got["short"] == (False, False, True)


def test_weekday_median_imputation(spark):
    monday = datetime(2023, 1, 2)
    rows = [("m", monday, 1.0), ("m", monday + timedelta(days=7), None), ("m", monday + timedelta(days=14), 4.0),
            ("m", monday + timedelta(days=1), None)]
    got = sorted((r.timestamp, r.y, r.imputed) for r in Q.impute_weekday_median(frame(spark, rows)).collect())
    assert got == [(monday, 1.0, False), (monday + timedelta(days=1), None, False),
                   (monday + timedelta(days=7), 2.5, True), (monday + timedelta(days=14), 4.0, False)]


def test_approximate_median_lies_in_the_middle(spark):
    monday = datetime(2023, 1, 2)
    rows = [("m", monday + timedelta(days=7 * i), float(i)) for i in range(101)]
    rows += [("m", monday + timedelta(days=7 * 200), None)]
    out = Q.impute_weekday_median(frame(spark, rows), approx_accuracy=10000).where("imputed").first()
    assert 49 <= out.y <= 51


def test_flat_days(spark):
    d = [datetime(2023, 1, k) for k in (2, 3, 4, 5)]
    rows = [("m", d[0], 2.0), ("m", d[0] + timedelta(hours=1), 2.0), ("m", d[0] + timedelta(hours=2), None),
            ("m", d[1], 7.0),
            ("m", d[2], None), ("m", d[2] + timedelta(hours=1), None),
            ("m", d[3], 2.0), ("m", d[3] + timedelta(hours=1), 3.0)]
    df = frame(spark, rows)
    flat = {(r.date.day, r.value, r.rows) for r in Q.flat_days(df).collect()}
    assert flat == {(2, 2.0, 3), (3, 7.0, 1)}
    kept = Q.drop_flat_days(df, Q.flat_days(df))
    assert sorted({r.timestamp.day for r in kept.collect()}) == [4, 5]


def test_clean_readings_laws(spark, sf001):
    from wattframe.sources.readings import read_meter_readings

    readings = read_meter_readings(spark, sf001)
    metrics = Q.meter_quality_metrics(readings)
    rejected = Q.rejected_meters(metrics)
    cleaned = Q.clean_readings(readings)
    assert cleaned.join(rejected, "unique_id", "left_semi").count() == 0
    changed = cleaned.alias("c").join(readings.alias("r"), ["reading_id", "unique_id", "timestamp"]).where(
        F.col("r.y").isNotNull() & (F.col("c.y") != F.col("r.y")))
    assert changed.count() == 0
    assert cleaned.where(F.col("imputed") & F.col("y").isNull()).count() == 0


def test_worst_meters_ranks(spark, sf001):
    from wattframe.sources.readings import read_meter_readings

    w = Q.worst_meters(Q.meter_quality_metrics(read_meter_readings(spark, sf001)))
    per_list = {r.metric: r["count"] for r in w.groupBy("metric").count().collect()}
    assert set(per_list) == {"missing_pct", "zero_pct", "duration_days"}
    assert all(c <= 25 for c in per_list.values())
    firsts = w.where("rank = 1").count()
    assert firsts == 3


def test_readings_are_not_sorted_to_drop_flat_days(spark):
    rows = [(i, "m", datetime(2023, 5, 1 + i // 3), float(i // 3 if i < 3 else i)) for i in range(9)]
    df = spark.createDataFrame(rows, "reading_id long, unique_id string, timestamp timestamp_ntz, y double")
    flat = spark.createDataFrame([("m", rows[0][2].date())], "unique_id string, date date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = Q.drop_flat_days(df, flat)
        assert sorted(r.reading_id for r in kept.collect()) == list(range(3, 9))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_few_stored_flat_days_leave_the_readings_where_they_are(spark):
    rows = [(i, "m", datetime(2023, 5, 1 + i // 3), float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, "reading_id long, unique_id string, timestamp timestamp_ntz, y double")
    flat = spark.createDataFrame([("m", rows[0][2].date())], "unique_id string, date date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = Q.drop_flat_days(df, flat, stored=True)
        assert sorted(r.reading_id for r in kept.collect()) == list(range(3, 9))
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
