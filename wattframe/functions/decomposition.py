"""Seasonal-trend decomposition by local regression (loess), for a series or a block of one.

Every smoother looks at a bounded number of neighbours, so a value depends only
on the values within ``reach`` of it.  A block that is given that many values
more on both sides gets the components that it has in the whole series.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _next_odd(x: float) -> int:
    return math.ceil(x) | 1


def regression_weights(points: int, span: int, degree: int, at: np.ndarray) -> np.ndarray:
    """Weights of ``points`` equidistant values in their local regression, one row per position in ``at``.

    Weights fall with the distance by the tricube rule; ``degree`` is 0 or 1.
    """
    x = np.arange(points)
    distance = np.abs(at[:, None] - x)
    share = distance / (distance.max(axis=1, keepdims=True) + max(span - points, 0) // 2)
    weights = np.where(share > 0.999, 0.0, np.where(share <= 0.001, 1.0, (1 - share**3) ** 3))
    weights /= weights.sum(axis=1, keepdims=True)
    if degree:
        centre = weights @ x
        away = x - centre[:, None]
        spread = (weights * away**2).sum(axis=1)
        sloped = np.sqrt(spread) > 0.001 * (points - 1)
        slope = np.divide(at - centre, spread, out=np.zeros(len(at)), where=sloped)
        weights *= 1 + slope[:, None] * away
    return weights


def smoothed(values: np.ndarray, span: int, degree: int, beyond: int = 0) -> np.ndarray:
    """Local regression of ``values`` along the first axis on the ``span`` (odd) nearest, continued ``beyond`` both ends."""
    n, half = len(values), span // 2
    if n <= span:
        return regression_weights(n, span, degree, np.arange(-beyond, n + beyond)) @ values
    weights = regression_weights(span, span, degree, np.arange(-beyond, span + beyond))
    middle = sum(w * values[i : n - span + 1 + i] for i, w in enumerate(weights[beyond + half]))
    return np.concatenate([weights[: beyond + half] @ values[:span], middle, weights[beyond + half + 1 :] @ values[-span:]])


def _averaged(values: np.ndarray, width: int) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[width:] - sums[:-width]) / width


@dataclass(frozen=True)
class Decomposition:
    """``season_span`` counts seasons; each of the ``rounds`` refines season and trend by each other."""

    period: int
    season_span: int = 13
    rounds: int = 2

    @property
    def trend_span(self) -> int:
        return _next_odd(1.5 * self.period / (1 - 1.5 / self.season_span))

    @property
    def low_span(self) -> int:
        return _next_odd(self.period)

    @property
    def reach(self) -> int:
        """How far values influence each other, in whole seasons."""
        one_round = (self.season_span // 2 + 1) * self.period + 1 + self.low_span // 2 + self.trend_span // 2
        return self.period * -(-self.rounds * one_round // self.period)

    def season_and_trend(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both components of ``z``, which has more than one season."""
        n, m = len(z), self.period
        seasons, late = divmod(n, m)
        trend = np.zeros(n)
        for _ in range(self.rounds):
            # each phase is smoothed over the seasons, and continued by one season at both ends
            cycles = np.empty(n + 2 * m)
            for phases, count in ((np.arange(late), seasons + 1), (np.arange(late, m), seasons)):
                at = np.arange(count + 2)[:, None] * m + phases
                cycles[at] = smoothed((z - trend)[at[:-2]], self.season_span, 0, beyond=1)
            level = _averaged(_averaged(_averaged(cycles, m), m), 3)
            season = cycles[m : m + n] - smoothed(level, self.low_span, 1)
            trend = smoothed(z - season, self.trend_span, 1)
        return season, trend


#: Lags of the remainder's autocorrelations.
LAGS = range(1, 11)


def component_sums(season: np.ndarray, trend: np.ndarray, rest: np.ndarray, own: slice, t: int, n: int) -> dict[str, float]:
    """What the values ``own`` of a block add to sums over a series of ``n`` values; the first of them is at ``t`` (from 1)."""
    r, time = rest[own], np.arange(t, t + own.stop - own.start)
    centred = time - (n + 1) / 2
    sums = {f"rest{k}": (r**k).sum() for k in range(1, 5)}
    for name, part in (("trend", trend[own]), ("season", season[own])):
        sums |= {f"{name}1": (part + r).sum(), f"{name}2": ((part + r) ** 2).sum()}
    sums["line"] = trend[own] @ centred
    sums["curve"] = trend[own] @ (centred**2 - (n * n - 1) / 12)
    for k in LAGS:
        later = own.start + max(0, k + 1 - t)
        sums[f"product{k}"] = rest[later : own.stop] @ rest[later - k : own.stop - k] if later < own.stop else 0.0
        sums[f"ends{k}"] = r[time > k].sum() + r[time <= n - k].sum()
    return sums
