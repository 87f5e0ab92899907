"""Segments, load-shape clusters, forecasts and score ranking on hand-built rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from wattframe.operators import clusters as C
from wattframe.operators import forecast as N
from wattframe.operators import predict as P
from wattframe.operators import quality as Q
from wattframe.operators import regularize as R
from wattframe.operators import segments as S

REGISTER = "entry_id long, unique_id string, valid_from date, tariff string, site_type string, region string"


@pytest.fixture(scope="module")
def register(spark):
    return spark.createDataFrame([
        (1, "a", date(2023, 1, 1), "single", "house", "north"),
        (2, "a", date(2023, 1, 10), "dynamic", "house", "north"),
        (3, "a", date(2023, 1, 10), "day-night", "house", None),
        (4, "b", date(2023, 1, 5), "single", "shop", "north"),
        (5, "unread", date(2023, 1, 5), "single", "shop", "north"),
    ], REGISTER)


def profiles(spark, rows):
    return spark.createDataFrame([(u, d, [float(x) for x in v]) for u, d, v in rows],
                                 "unique_id string, date date, v array<double>")


def test_segment_quality_uses_the_latest_entry(spark, register):
    start = datetime(2023, 1, 1)
    rows = [(i, u, start + timedelta(days=40 * i), y)
            for u, ys in {"a": [1.0, None], "b": [0.0, 2.0], "c": [None, None]}.items() for i, y in enumerate(ys)]
    readings = spark.createDataFrame(rows, "reading_id long, unique_id string, timestamp timestamp_ntz, y double")
    got = {(r.dimension, r.segment): r for r in S.segment_quality(Q.meter_quality_metrics(readings), register).collect()}
    assert {s for d, s in got if d == "tariff"} == {"day-night", "single", None}
    assert got["region", None].meters == 2 and got["region", None].missing_pct == 75.0
    assert got["tariff", "single"].zero_pct == 50.0 and got["tariff", "single"].rejected == 0
    for dimension in S.DIMENSIONS:
        parts = [r for (d, _), r in got.items() if d == dimension]
        assert (sum(r.meters for r in parts), sum(r.rows for r in parts), sum(r.rejected for r in parts)) == (3, 6, 2)


def test_segment_load_takes_the_entry_in_force(spark, register):
    days = [("a", date(2023, 1, 9), [1, 3]), ("a", date(2023, 1, 10), [2, 4]), ("b", date(2023, 1, 4), [5, 5]),
            ("b", date(2023, 1, 5), [3, 5])]
    features = spark.createDataFrame([(u, d, sum(v) / 2, 1.0, 2.0, int(u == "a")) for u, d, v in days],
                                     "unique_id string, date date, load_mean double, business_sum double, "
                                     "nonbusiness_sum double, peak_count int")
    got = {(r.tariff, r.site_type): r for r in S.segment_load(features, profiles(spark, days), register, 2).collect()}
    assert {k: (r.days, r.profile, r.avg_load_mean, r.peak_day_share) for k, r in got.items()} == {
        ("single", "house"): (1, [1.0, 3.0], 2.0, 1.0),
        ("day-night", "house"): (1, [2.0, 4.0], 3.0, 1.0),
        (None, None): (1, [5.0, 5.0], 5.0, 0.0),
        ("single", "shop"): (1, [3.0, 5.0], 4.0, 0.0),
    }


def test_regional_peaks_equal_a_plain_loop(spark, sf001):
    from collections import defaultdict

    from wattframe.plans.fleet_jobs import regional_peak_demand_job
    from wattframe.sources.readings import read_meter_readings

    rows = R.interpolate_gaps(read_meter_readings(spark, sf001)).where("y IS NOT NULL").toPandas()
    entries = defaultdict(list)
    for e in spark.read.parquet(f"{sf001}/meter_register.parquet").collect():
        entries[e.unique_id].append((e.valid_from, e.entry_id, e.region))
    loads, own = defaultdict(lambda: defaultdict(list)), defaultdict(dict)
    regions = {}
    for uid, at, day, y in zip(rows["unique_id"], rows["timestamp"], rows["date"], rows["y"], strict=True):
        if (uid, day) not in regions:
            regions[uid, day] = max((e for e in entries[uid] if e[0] <= day), key=lambda e: e[:2], default=(None,))[-1]
        key = regions[uid, day], day.replace(day=1)
        loads[key][at].append(y)
        own[key][uid] = max(y, own[key].get(uid, y))
    got = {(r.region, r.month): r for r in regional_peak_demand_job(spark, sf001).collect()}
    assert set(got) == set(loads)
    for key, r in got.items():
        highest = max(map(sum, loads[key].values()))
        assert r.peak_kwh == pytest.approx(highest) and sum(loads[key][r.peak_at]) == pytest.approx(highest)
        assert r.meters == len(loads[key][r.peak_at]) and r.own_peaks_kwh == pytest.approx(sum(own[key].values()))
        assert r.coincidence is None or r.coincidence == pytest.approx(r.peak_kwh / r.own_peaks_kwh)


@pytest.mark.parametrize("kinds", [0, 2, 9])
def test_clusters_are_numbered_and_nearest(spark, kinds):
    # nine kinds of day: three groups of three that differ little
    rows = [(f"m{i}-{size}", date(2023, 1, 1), [size * (10 if s == i % 3 else 1 + i / 50) for s in range(4)])
            for i in range(kinds) for size in (1, 4)]
    rows.append(("idle", date(2023, 1, 1), [0] * 4))
    shapes = C.load_shapes(profiles(spark, rows), 4).persist()
    clustered = C.cluster_shapes(shapes, k=3, restarts=3)
    got = C.with_centre_distance(clustered, C.cluster_centres(clustered, 4)).collect()
    assert len(got) == 2 * kinds and {r.cluster for r in got} == set(range(1, min(3, kinds) + 1))
    group = {(int(r.unique_id[1]) % 3, r.cluster) for r in got}
    assert len(group) == min(3, kinds)
    assert all(r.distance < 0.05 and sum(r["shape"]) == pytest.approx(1) for r in got)


def test_forecast_ignores_the_target_day(spark):
    def forecast(last_day_value):
        start = datetime(2023, 1, 1)
        rows = [(i, "m", start + timedelta(hours=12 * i), float(last_day_value if i >= 18 else i % 2 + 1)) for i in range(20)]
        del rows[17]  # the last slot before the target day is missing, so the target day would fill it
        readings = spark.createDataFrame(rows, "reading_id long, unique_id string, timestamp timestamp_ntz, y double")
        days = R.daily_profiles(readings, 720)
        targets = N.forecast_targets(days)
        typical = N.typical_days(R.daily_profiles(N.readings_before(readings, targets), 720))
        return N.compared_forecasts(typical, targets, days).collect()

    (one,), (other,) = forecast(1), forecast(50)
    assert one.date == date(2023, 1, 10) and one.forecast == other.forecast == [1.0, 2.0]
    assert one.abs_error == 1.0 and one.naive_error == 0.0


def test_area_under_roc_counts_ties_half(spark):
    scores = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, probability double")
    assert P.area_under_roc(scores) == pytest.approx(3.5 / 4)
