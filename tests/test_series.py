"""Whole-series features on known processes and against direct formulas."""

from __future__ import annotations

import math
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import whole_series as W
from wattframe.functions import series_math as M
from wattframe.functions.decomposition import Decomposition
from wattframe.functions.smoothing import Smoothing
from wattframe.operators import regularize
from wattframe.operators import series as X
from wattframe.plans.shipping import ship_package

SCHEMA = "reading_id long, unique_id string, timestamp timestamp_ntz, y double"


def frame(spark, series: dict[str, np.ndarray], step_minutes=30):
    t0 = datetime(2023, 1, 1)
    rows, rid = [], 0
    for uid, ys in series.items():
        for i, v in enumerate(ys):
            rid += 1
            rows.append((rid, uid, t0 + timedelta(minutes=step_minutes * i), None if v is None else float(v)))
    return spark.createDataFrame(rows, SCHEMA)


def test_ordered_series_numbers_rows_with_repeats(spark):
    t = datetime(2023, 1, 1)
    rows = [(5, "m", t + timedelta(hours=2), 1.0), (2, "m", t, 2.0), (9, "m", t, 2.0), (1, "m", t + timedelta(hours=1), 3.0),
            (3, "m", t + timedelta(days=2), 4.0)]
    got = [(r.t, r.reading_id) for r in X.ordered_series(spark.createDataFrame(rows, SCHEMA)).orderBy("t").collect()]
    assert got == [(1, 2), (2, 9), (3, 1), (4, 5), (5, 3)]


def test_standardised_series_and_undefined_meters(spark):
    rng = np.random.default_rng(1)
    df = frame(spark, {"ok": rng.normal(5, 2, 100), "flat": np.ones(50), "gap": [1.0, None, 2.0]})
    z = X.standardize_series(df)
    stats = {r.unique_id: r for r in z.groupBy("unique_id").agg(F.avg("z").alias("m"), F.var_samp("z").alias("v"),
                                                                F.count("z").alias("n")).collect()}
    assert abs(stats["ok"].m) < 1e-12 and abs(stats["ok"].v - 1) < 1e-12
    assert stats["flat"].n == 0 and stats["gap"].n == 0


def test_known_processes(spark):
    rng = np.random.default_rng(7)
    n = 2000
    noise = rng.normal(size=n)
    ar = np.zeros(n)
    for i in range(1, n):
        ar[i] = 0.8 * ar[i - 1] + rng.normal()
    t = np.arange(n)
    sine = np.sin(2 * math.pi * 10 * t / n)
    feats = X.series_features(frame(spark, {"noise": noise, "ar": ar, "sine": sine}),
                              ["acf", "pacf", "entropy", "kpss", "nonlinearity", "hurst"])
    got = {r.unique_id: r for r in feats.collect()}
    assert abs(got["noise"].x_acf1) < 0.1
    assert abs(got["ar"].x_acf1 - 0.8) < 0.05
    assert abs(got["ar"].x_pacf5 - 0.64) < 0.05
    assert got["noise"].entropy > 0.9
    assert got["sine"].entropy < 1e-6
    assert got["noise"].unitroot_kpss < 0.5
    assert got["noise"].nonlinearity >= 0
    assert got["noise"].series_length == n


def test_crossing_points_and_flat_spots_by_hand(spark):
    z = np.array([0.0, 1.0, -1.0, 2.0, 2.1, 2.2, -3.0])
    assert W.crossing_points(z) == 2
    assert W.flat_spots(np.array([0.0, 0.05, 0.07, 1.0, 0.5, 0.5])) == 3


def test_tile_features_match_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=48 * 5 + 10)
    feats = X.tile_features(X.standardize_series(frame(spark, {"m": y}))).first()
    z = (y - y.mean()) / y.std(ddof=1)
    tiles = z[: 48 * 5].reshape(5, 48)
    assert feats.lumpiness == pytest.approx(np.var(tiles.var(axis=1, ddof=1), ddof=1), rel=1e-9)
    assert feats.stability == pytest.approx(np.var(tiles.mean(axis=1), ddof=1), rel=1e-9)


def test_holt_grid_search_against_brute_force():
    rng = np.random.default_rng(5)
    z = np.cumsum(rng.normal(size=60)) * 0.1 + np.arange(60) * 0.05

    def sse(a, b):
        level, trend, total = z[1], z[1] - z[0], 0.0
        for t in range(2, len(z)):
            f = level + trend
            total += (z[t] - f) ** 2
            new = a * z[t] + (1 - a) * f
            trend = b * (new - level) + (1 - b) * trend
            level = new
        return total

    best = min(((sse(a / 100, b / 100), a / 100, b / 100) for a in range(1, 100) for b in range(1, 100)))
    assert W.holt_parameters(z) == (best[1], best[2])


def test_holt_winters_on_a_seasonal_series():
    m = 4
    t = np.arange(40)
    z = np.tile([1.0, 3.0, 2.0, 0.0], 10) + 0.01 * t
    a, b, g = W.holt_winters_parameters(z, m)
    assert all(0.05 <= p <= 0.95 for p in (a, b, g))
    assert W.holt_winters_parameters(z[: 2 * m], m) == (None, None, None)


def test_pacf_recursion_on_ar1_acf():
    r = 0.6 ** np.arange(1, 6)
    p = M.pacf_from_acf(r)
    assert p[0] == pytest.approx(0.6) and np.allclose(p[1:], 0, atol=1e-12)


def test_arch_lm_and_unit_roots_defined_on_long_series():
    rng = np.random.default_rng(11)
    z = rng.normal(size=500)
    assert 0 <= W.arch_lm(z) <= 1
    walk = np.cumsum(rng.normal(size=500))
    walk = (walk - walk.mean()) / walk.std(ddof=1)
    assert W.unitroot_kpss(walk) > W.unitroot_kpss(z)
    assert W.unitroot_pp(z) < W.unitroot_pp(walk)
    assert W.arch_lm(z[:20]) is None


def test_block_features_equal_whole_series_kernels(spark, sf001, monkeypatch):
    from wattframe.functions import series_blocks
    from wattframe.plans.series_jobs import cleaned_readings

    monkeypatch.setattr(series_blocks, "BLOCK", 256)
    z = X.standardize_series(cleaned_readings(spark, sf001)).cache()
    blocked = {r.unique_id: r.asDict() for r in X.block_features(z).collect()}
    series = z.where("z IS NOT NULL").toPandas().sort_values("t").groupby("unique_id")["z"]
    whole = {uid: W.block_groups(values.to_numpy(), X.SEASONAL_PERIOD) for uid, values in series}
    assert set(blocked) == set(whole) and blocked
    for uid, row in blocked.items():
        for name, value in row.items():
            if name == "unique_id":
                continue
            other = whole[uid][name]
            assert (value is None) == (other is None), (uid, name, value, other)
            if value is not None:
                assert value == pytest.approx(other, rel=1e-6, abs=1e-9), (uid, name, value, other)


@pytest.fixture(scope="module")
def mixed_series(spark):
    """Standardised series of several lengths: too short, within one block, over several, a whole number of blocks."""
    rng = np.random.default_rng(8)
    season = np.sin(np.arange(700) * math.pi / 4)
    ys = {f"n{n}": season[:n] + np.cumsum(rng.normal(size=n)) * 0.2 + rng.normal(size=n) for n in (2, 3, 7, 15, 17, 64, 128, 500, 700)}
    ys["late"] = np.r_[np.zeros(20), rng.normal(size=100)]
    z = X.standardize_series(frame(spark, ys)).cache()
    return z, {u: g.sort_values("t")["z"].to_numpy() for u, g in z.toPandas().groupby("unique_id")}


@pytest.mark.parametrize("period", [0, 8])
def test_blockwise_smoothing_equals_the_fit_in_one_piece(mixed_series, period):
    z, series = mixed_series
    fit = Smoothing(20 if period else 100, period, block=64)
    got = {r.unique_id: tuple(r.weights) for r in X.smoothing_fit(z, fit).collect()}
    want = {u: W.holt_winters_parameters(v, period) if period else W.holt_parameters(v) for u, v in series.items()}
    assert got == {u: w for u, w in want.items() if w[0] is not None}


def test_long_tables_are_sorted_by_more_tasks(spark, monkeypatch):
    readings = frame(spark, {"a": np.arange(600.0), "b": np.arange(50.0)})
    want = sorted(X.ordered_series(readings).collect())
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    monkeypatch.setattr(X, "SORTED_ROWS", 650 // tasks)
    dealt = X.ordered_series(readings)
    assert "RepartitionByExpression" in dealt._jdf.queryExecution().logical().toString()
    assert sorted(dealt.collect()) == want


def test_series_of_long_tables_are_transformed_by_more_tasks(spark, monkeypatch):
    z = X.standardize_series(frame(spark, {name: np.arange(60.0) % 7 for name in "abcdefghij"}))
    want = sorted(X.spectral_entropy(z).collect())
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism) + 5
    monkeypatch.setattr(regularize, "TASK_ROWS", 600 // tasks)
    dealt = X.spectral_entropy(z)
    plan = dealt._jdf.queryExecution().logical().toString()
    assert re.search(rf"RepartitionByExpression \[unique_id#\d+\], {600 // (600 // tasks)}\b", plan)
    assert sorted(dealt.collect()) == want


@pytest.mark.parametrize("period", [0, 8])
def test_best_smoothing_of_a_whole_series_is_the_one_with_the_least_error(period):
    fit, rng = Smoothing(20, period), np.random.default_rng(5)
    for n in (2 * period + 3, 400, 1501):
        z = np.sin(np.arange(n) * math.pi / 4) + np.cumsum(rng.normal(size=n)) * 0.1
        state, *places = fit.begin(z)
        _, errors = fit.advance(z, state, fit.points(), *places)
        assert fit.best(z) == np.nanargmin(errors)
    # every point fits a steady rise without error
    assert Smoothing(20).best(np.arange(50.0)) == 0


def test_diverging_smoothing_of_a_long_series_never_wins(spark):
    z = np.sin(np.arange(24_000) * math.pi / 4) + np.random.default_rng(5).normal(size=24_000)
    rows = spark.createDataFrame([("long", t, float(v)) for t, v in enumerate(z, 1)], "unique_id string, t long, z double")
    fit = Smoothing(20, 8, block=8192)
    state, *places = fit.begin(z)
    _, errors = fit.advance(z, state, fit.points(), *places)
    assert np.isnan(errors).any()
    best = [p[np.nanargmin(errors)] for p in fit.points()]
    assert X.smoothing_fit(rows, fit).first().weights == pytest.approx(best)


def test_jobs_side_by_side_add_the_package_once():
    added = []
    context = SimpleNamespace(applicationId="side by side", addPyFile=lambda path: (time.sleep(0.1), added.append(path)))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(ship_package, [SimpleNamespace(sparkContext=context)] * 4))
    assert len(added) == 1


@pytest.mark.parametrize("period", [0, 24, 48, 96])
def test_carried_states_take_no_more_room_than_readings(period):
    fit = Smoothing(20 if period else 100, period)
    assert (2 + period) * len(fit.points()[0]) <= fit.size < 10**6


def test_hurst_over_prefixes_equals_the_fit_in_one_piece(mixed_series, monkeypatch):
    monkeypatch.setattr(X, "SUM_BLOCK", 32)
    z, series = mixed_series
    got = {r.unique_id: r.hurst for r in X.hurst(z).collect()}
    for uid, values in series.items():
        want = W.hurst(values)
        assert got.get(uid) == (want if want is None else pytest.approx(want, rel=1e-9)), uid


@pytest.mark.parametrize(("period", "trend_span", "low_span"), [(7, 13, 7), (8, 15, 9)])
def test_decomposition_in_blocks_equals_the_one_in_one_piece(mixed_series, monkeypatch, period, trend_span, low_span):
    monkeypatch.setattr(X, "DECOMPOSED_SEASONS", 20)
    z, series = mixed_series
    got = {r.unique_id: r.asDict() for r in X.decomposition(z, period).collect()}
    assert set(got) == {u for u, v in series.items() if not np.isnan(v).any()}
    for uid, row in got.items():
        want = W.stl_group(series[uid], period, trend_span, low_span)
        for name, value in want.items():
            assert row[name] == (value if value is None else pytest.approx(value, rel=1e-7, abs=1e-9)), (uid, name)


def test_spans_of_the_decomposition():
    assert {m: (Decomposition(m).trend_span, Decomposition(m).low_span) for m in (24, 48, 96)} == {
        24: (41, 25), 48: (83, 49), 96: (163, 97)}


def test_decomposition_separates_a_line_from_a_season():
    t = np.arange(48 * 30)
    season, trend = Decomposition(48).season_and_trend(0.01 * t + np.sin(2 * np.pi * t / 48))
    assert np.abs(trend - 0.01 * t).max() < 0.05
    assert np.abs(season - np.sin(2 * np.pi * t / 48)).max() < 0.05


def _least_squares_nonlinearity(z):
    x, y = z[:-1], z[1:]
    fit = lambda columns, v: v - columns @ np.linalg.lstsq(columns, v, rcond=None)[0]
    u = fit(np.column_stack([np.ones(len(x)), x]), y)
    e = fit(np.column_stack([np.ones(len(x)), x, x**2, x**3]), u)
    return 10 * len(x) * np.log((u @ u) / (e @ e)) / len(z)


def test_nonlinearity_from_blocks_matches_a_direct_fit():
    from wattframe.functions import series_blocks as B

    rng = np.random.default_rng(5)
    spiky = rng.normal(size=9000)
    spiky[4000] = 400.0
    series = {"noise": rng.normal(size=9000), "spiky": spiky, "on_off": rng.integers(0, 2, 9000).astype(float),
              "three": rng.integers(0, 3, 9000).astype(float)}
    for name, z in series.items():
        z = (z - z.mean()) / z.std(ddof=1)
        factors = []
        for start in range(0, len(z), B.BLOCK):
            lo = max(0, start - 20)
            t = np.arange(lo, min(start + B.BLOCK, len(z)))
            part = B.block_partials(t + 1, z[t], t < start, 0.0, z.min(), z.max(), 0.0, 14)
            factors.append(part["n_r"])
        got = B._nonlinearity(len(z), np.concatenate(factors))
        if name in ("on_off", "three"):
            assert got is None
        else:
            assert got == pytest.approx(_least_squares_nonlinearity(z), rel=1e-6)


@pytest.mark.parametrize("at_once", [1 << 20, 64])
def test_entropy_of_long_series_equals_the_transform_at_once(spark, at_once):
    rng = np.random.default_rng(5)
    t = np.arange(600)
    series = {f"n{n}": rng.normal(size=n) for n in (3, 4, 5, 64, 65, 257, 600)} | {"sine": np.sin(2 * math.pi * 30 * t / 600)}
    z = X.standardize_series(frame(spark, series | {"gap": [1.0, None, 2.0, 4.0, 3.0]}))
    got = {r.unique_id: r.entropy for r in X.spectral_entropy(z, at_once).collect()}
    want = {uid: W.spectral_entropy((y - y.mean()) / y.std(ddof=1)) for uid, y in series.items() if len(y) > 3}
    assert got == pytest.approx(want, abs=1e-9)
    assert got["sine"] < 1e-9


def test_heterogeneity_in_blocks_equals_the_fit_in_one_piece(spark):
    rng = np.random.default_rng(6)
    changing, variance = [0.0], 1.0
    for _ in range(2999):
        variance = 0.1 + 0.3 * changing[-1] ** 2 + 0.6 * variance
        changing.append(rng.normal() * math.sqrt(variance))
    following = np.convolve(rng.normal(size=400), [1, 0.7, 0.4], "valid")
    series = {"changing": np.array(changing), "following": following, "short": rng.normal(size=20)}
    z = X.standardize_series(frame(spark, series))
    for size in (1 << 14, 700):
        got = {r.unique_id: r.asDict() for r in X.heterogeneity(z, size).collect()}
        for uid in ("changing", "following"):
            y = series[uid]
            want = W.heterogeneity((y - y.mean()) / y.std(ddof=1))
            assert {k: got[uid][k] for k in want} == pytest.approx(want, rel=1e-6), (uid, size)
        assert got["changing"]["garch_r2"] < got["changing"]["arch_r2"] / 3
        assert "short" not in got
