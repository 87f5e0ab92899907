"""Exact medians of small and large groups."""

from __future__ import annotations

import random
from statistics import median

import pytest

from wattframe.operators.medians import exact_medians


@pytest.mark.parametrize("held", [50_000, 100])
def test_medians_equal_sorting_each_group(spark, held):
    rng = random.Random(6)
    groups = {
        "one": [3.5],
        "two": [1.0, 2.0],
        "equal": [4.0] * 900,
        "two_values": [0.0] * 500 + [1.0] * 500,
        "even": [rng.gauss(0, 1) for _ in range(2000)],
        "odd": [rng.expovariate(1) for _ in range(5001)],
        "steps": [round(rng.random(), 1) for _ in range(3000)],
        "limit": [rng.random() for _ in range(100)],
        "below": [rng.random() for _ in range(99)],
    }
    rows = [(k, 1, v) for k, values in groups.items() for v in values + [None]] + [("none", 1, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "name string, part int, value double").repartition(6)
    got = {r["name"]: r["median"] for r in exact_medians(df, ["name", "part"], "value", held).collect()}
    assert got == {k: median(v) for k, v in groups.items()}
