"""Exponential smoothing of a long series in blocks, for every point of a weight grid at once.

A smoothing step is affine in its state (level, trend and, with a season, one
value per phase).  So the state at the end of a block is a fixed matrix times the
state at its start, plus the end state that the block reaches from zero.  Blocks
can therefore be smoothed apart, and only their end states are carried from one
to the next.

The best point of a series that is at hand as a whole takes less: with a season,
points are given up once their error exceeds that of a complete fit, and without
one the errors follow from sums over short stretches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Least positions of a block, but for rounding to whole seasons.
BLOCK = 1 << 19
#: Values after which points are compared, and how many of the best are then followed to the end.
COMPARED, FOLLOWED = 384, 16
#: Values whose errors are summed up at once, and such stretches per matrix product.
STRETCH, STRETCHES = 16, 64
#: Errors that differ by less than this share of the squared values are computed step by step.
CLOSE = 1e-9


@dataclass(frozen=True)
class Smoothing:
    """Additive trend, and an additive season if ``period`` is given; weights are 1/steps, 2/steps, ... below 1.

    Without a given ``block`` length, a block has at least as many positions as
    its state has numbers, so that carried states take no more room than readings.
    """

    steps: int
    period: int = 0
    block: int = 0

    @property
    def size(self) -> int:
        """Positions of a block: whole seasons, and at least what the start values need."""
        season = max(self.period, 1)
        state = (2 + self.period) * (self.steps - 1) ** self.weights
        return season * max(3, -(-(self.block or max(BLOCK, state)) // season))

    @property
    def weights(self) -> int:
        return 3 if self.period else 2

    def points(self, alpha: int | None = None) -> list[np.ndarray]:
        """Weights of all grid points, the first one varying slowest; or of those with the given first weight."""
        grid = np.arange(1, self.steps) / self.steps
        axes = [grid if alpha is None else grid[alpha : alpha + 1]] + [grid] * (self.weights - 1)
        return [axis.ravel() for axis in np.meshgrid(*axes, indexing="ij")]

    def begin(self, z: np.ndarray) -> tuple[np.ndarray, int, int] | None:
        """State from a series' first values, the position it precedes, and the first whose error counts."""
        m, n_points = self.period, (self.steps - 1) ** self.weights
        if len(z) <= max(2 * m, 2):
            return None
        if not m:
            start, at, counted = [z[1], z[1] - z[0]], 2, 2
        else:
            level = z[:m].mean()
            start, at, counted = [level, (z[m : 2 * m].mean() - level) / m, *(z[:m] - level)], m, 2 * m
        return np.repeat(np.array(start)[:, None], n_points, axis=1), at, counted

    def advance(self, z: np.ndarray, state: np.ndarray, points: list[np.ndarray], at: int = 0, counted: int = 0):
        """Smooth ``z`` from position ``at``; returns the end state and the squared errors from ``counted`` on.

        ``state`` has a row for level and trend, and one for each phase.
        """
        state = state.copy()
        level, trend, season = state[0].copy(), state[1].copy(), state[2:]
        # shares of an error that correct the level, the trend and the season
        shares = [points[0], points[0] * points[1], *((1 - points[0]) * p for p in points[2:])]
        sse, error, part = np.zeros_like(level), np.empty_like(level), np.empty_like(level)
        with np.errstate(over="ignore", invalid="ignore"):
            level += trend
            for t in range(at, len(z)):
                if self.period:
                    phase = season[t % self.period]
                    np.subtract(z[t], phase, out=error)
                    error -= level
                    np.multiply(error, shares[2], out=part)
                    phase += part
                else:
                    np.subtract(z[t], level, out=error)
                np.multiply(error, shares[1], out=part)
                trend += part
                np.multiply(error, shares[0], out=part)
                level += part
                level += trend
                if t >= counted:
                    error *= error
                    sse += error
            level -= trend
        state[0], state[1] = level, trend
        return state, sse

    def best(self, z: np.ndarray) -> int | None:
        """The point with the least error over a whole series, the first of several; None if it is too short."""
        begun = self.begin(z)
        if begun is None:
            return None
        return self._best_by_elimination(z, *begun) if self.period else self._best_by_stretches(z, *begun)

    def _best_by_elimination(self, z: np.ndarray, state: np.ndarray, at: int, counted: int) -> int:
        points, left = self.points(), np.arange(state.shape[1])
        sse, bound, length = np.zeros(len(left)), np.inf, COMPARED
        while at < len(z):
            end = min(at + length, len(z))
            state, more = self.advance(z[:end], state, points, at, counted)
            sse, at = sse + more, end
            if at == len(z):
                break
            if bound == np.inf:
                first = np.argsort(sse)[:FOLLOWED]
                _, rest = self.advance(z, state[:, first], [p[first] for p in points], at, counted)
                bound = np.nanmin(np.append(sse[first] + rest, np.inf))
            kept = ~(sse > bound * (1 + CLOSE)) & ~(np.isnan(sse) & (bound < np.inf))
            left, sse, state, points = left[kept], sse[kept], state[:, kept], [p[kept] for p in points]
        return int(left[np.argmin(np.where(np.isnan(sse), np.inf, sse))])

    def _best_by_stretches(self, z: np.ndarray, state: np.ndarray, at: int, counted: int) -> int:
        from_start, from_values, squares, products = stretch_forms(self)
        points, whole = self.points(), at + (len(z) - at) % STRETCH
        reached, sse = self.advance(z[:whole], state, points, at, counted)
        level, trend = reached[0] + reached[1], reached[1]
        stretches = z[whole:].reshape(-1, STRETCH)
        sse += products @ (stretches.T @ stretches).ravel()
        for i in range(0, len(stretches), STRETCHES):
            for to_level, to_trend, by_level, by_trend in (stretches[i : i + STRETCHES] @ from_values).reshape(-1, 4, len(sse)):
                sse += level * (squares[0] * level + squares[1] * trend + by_level) + trend * (squares[2] * trend + by_trend)
                level, trend = (from_start[0] * level + from_start[1] * trend + to_level,
                                from_start[2] * level + from_start[3] * trend + to_trend)
        close = np.flatnonzero(sse <= sse.min() + CLOSE * (z @ z))
        if len(close) > 1:
            _, exact = self.advance(z, state[:, close], [p[close] for p in points], at, counted)
            close = close[[exact.argmin()]]
        return int(close[0])


@lru_cache(maxsize=1)
def stretch_forms(smoothing: Smoothing) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a stretch of values does to forecast and trend without a season, and its squared errors as a quadratic form.

    For each grid point: the matrix from start to end, the effects of the values on
    the end and on the errors of the start, and the squares of start and of values.
    """
    alpha, beta = (p[:, None] for p in smoothing.points())
    level, trend = np.zeros((2, len(alpha), 2 + STRETCH))
    level[:, 0] = trend[:, 1] = 1
    form = np.zeros((len(alpha), 2 + STRETCH, 2 + STRETCH))
    for j in range(STRETCH):
        error = -level
        error[:, 2 + j] += 1
        form += error[:, :, None] * error[:, None, :]
        trend += alpha * beta * error
        level += trend + alpha * error
    from_start = np.stack([level[:, 0], level[:, 1], trend[:, 0], trend[:, 1]])
    from_values = np.concatenate([level[:, 2:], trend[:, 2:], 2 * form[:, 0, 2:], 2 * form[:, 1, 2:]]).T
    squares = np.stack([form[:, 0, 0], 2 * form[:, 0, 1], form[:, 1, 1]])
    return from_start, np.ascontiguousarray(from_values), squares, form[:, 2:, 2:].reshape(len(alpha), -1)


@lru_cache(maxsize=2)
def block_matrices(smoothing: Smoothing, alpha: int) -> np.ndarray:
    """For each grid point with that first weight, the matrix from a block's start state to its end state."""
    points = smoothing.points(alpha)
    n, width = len(points[0]), 2 + smoothing.period
    basis = np.tile(np.eye(width), (1, n))
    season = max(smoothing.period, 1)
    ends, _ = smoothing.advance(np.zeros(season), basis, [np.repeat(p, width) for p in points])
    with np.errstate(over="ignore", invalid="ignore"):
        return np.linalg.matrix_power(ends.reshape(width, n, width).transpose(1, 0, 2), smoothing.size // season)


def carried(smoothing: Smoothing, alpha: int, start: np.ndarray | None, reached: np.ndarray) -> np.ndarray:
    """End state of a block from its ``start`` (None: already part of it) and what it reaches from zero."""
    if start is None:
        return reached
    with np.errstate(over="ignore", invalid="ignore"):
        return np.einsum("pij,jp->ip", block_matrices(smoothing, alpha), start) + reached
