"""Fleet and per-meter reports on hand-built profiles and features."""

from __future__ import annotations

from datetime import date

import pytest

from wattframe.config import DailyParams
from wattframe.operators import daily as D
from wattframe.operators import reports as P

GOLDEN = [1, 1, 1, 1, 1, 1, 2, 9, 9, 3, 2, 2, 2, 2, 2, 2, 3, 4, 9, 9, 9, 4, 2, 1]


def profiles(spark, rows):
    return spark.createDataFrame([(u, d, [float(x) for x in v], float(sum(v))) for u, d, v in rows],
                                 "unique_id string, date date, v array<double>, day_sum double")


def test_weekday_weekend_profiles(spark):
    # 2023-03-06 is a Monday, 2023-03-11 a Saturday.
    rows = [("m", date(2023, 3, 6), [1] * 24), ("m", date(2023, 3, 7), [3] * 24), ("m", date(2023, 3, 11), GOLDEN)]
    got = {r.day_type: r for r in P.weekday_weekend_profiles(profiles(spark, rows), 24).collect()}
    assert got["weekday"].days == 2 and got["weekday"].profile == [2.0] * 24
    assert got["weekend"].profile == [float(x) for x in GOLDEN]
    assert got["weekend"].profile_sum == pytest.approx(sum(GOLDEN))


def test_monthly_summary(spark):
    rows = [("m", date(2023, 3, 6), GOLDEN), ("m", date(2023, 3, 7), [3] * 24), ("m", date(2023, 4, 1), GOLDEN)]
    feats = D.daily_features(profiles(spark, rows), DailyParams(step_minutes=60))
    got = {r.month: r for r in P.monthly_feature_summary(feats).collect()}
    march = got[date(2023, 3, 1)]
    assert march.days == 2 and march.avg_peak_count == 1.0 and march.peak_day_share == 0.5
    assert march.avg_longest_peak_duration_h == 3.0
    assert got[date(2023, 4, 1)].days == 1


def test_peak_hour_histogram_and_word_ranking(spark):
    rows = [("a", date(2023, 3, 6), GOLDEN), ("b", date(2023, 3, 6), GOLDEN), ("a", date(2023, 3, 7), [3] * 24)]
    prof = profiles(spark, rows)
    params = DailyParams(step_minutes=60)
    hist = {r.hour: r for r in P.fleet_peak_hour_histogram(D.peak_segments(prof, params)).collect()}
    assert len(hist) == 24
    assert (hist[7].peaks, hist[7].meters, hist[19].peaks) == (2, 2, 2)
    assert sum(h.peaks for h in hist.values()) == 4 and hist[7].share == 0.5
    words = D.profile_transform(prof, params).select("unique_id", "date", "word")
    top = P.sax_word_top_k(words, 20).collect()
    assert [(r.rank, r.word, r.days, r.meters) for r in top] == [(1, "bbbbbbcggdccccccdegggecb", 2, 2)]
