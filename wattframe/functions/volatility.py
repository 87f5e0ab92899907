"""Changing variance of a series, for a series or a block of one.

A series is whitened by an autoregression, and the squares of what remains tell
how its variance changes.  A GARCH(1,1) model describes that change: with the
mean variance scaled to 1, the variance at t is 1 + alpha * D(t), where
D(t + 1) = beta * D(t) + u(t)^2 - 1 and D starts at 0.  As beta is at most
``MAX_SUM``, values further back than ``REACH`` no longer matter, so that a block
with that many values before it has the variances of the whole series.
"""

from __future__ import annotations

import math

import numpy as np

STEPS = 50
#: Largest alpha + beta of the grid, which holds all pairs of multiples of 1 / STEPS up to it.
MAX_SUM = (STEPS - 1) / STEPS
BETAS = np.arange(STEPS) / STEPS
LAGS = 12
#: MAX_SUM ** 2048 is below the precision of a double; the rest is for the lags and the autoregression.
REACH = 2048 + 256
SHORTEST = 27
#: Variances whose logarithm is taken at once: each is from 1 - MAX_SUM to the length of the series.
MULTIPLIED = 16


def highest_order(n: int) -> int:
    return min(n - 1, int(10 * math.log10(n)))


def lagged_products(z: np.ndarray, own: int, lags: int) -> np.ndarray:
    """Sums of z(t) * z(t - k) over the values from index ``own`` on, for k = 0 .. ``lags``."""
    starts = [max(own, k) for k in range(lags + 1)]
    return np.array([z[s:] @ z[s - k : len(z) - k] if s < len(z) else 0.0 for k, s in enumerate(starts)])


def autoregression(products: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Coefficients of the order with the least information criterion, and the variance that it leaves.

    The Yule-Walker equations are solved order by order.
    """
    covariance = products / n
    weights, left = np.zeros(0), covariance[0]
    best = (n * math.log(left), weights, left)
    for k in range(1, len(covariance)):
        partial = (covariance[k] - weights @ covariance[k - 1 : 0 : -1]) / left
        weights = np.append(weights - partial * weights[::-1], partial)
        left *= 1 - partial**2
        if left <= 1e-12 * covariance[0]:
            break
        best = min(best, (n * math.log(left) + 2 * k, weights, left), key=lambda found: found[0])
    return best[1], float(best[2])


def whitened(z: np.ndarray, weights: np.ndarray, variance: float) -> np.ndarray:
    """What the autoregression leaves of each value but the first ones, with variance 1."""
    order = len(weights)
    past = sum((w * z[order - k : len(z) - k] for k, w in enumerate(weights, 1)), np.zeros(len(z) - order))
    return (z[order:] - past) / math.sqrt(variance)


def excesses(squares: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """D(t) for each value and each of ``betas``."""
    out = np.empty((len(squares), len(betas)))
    d = np.zeros(len(betas))
    for t, s in enumerate(squares - 1):
        out[t] = d
        d = betas * d + s
    return out


def grid() -> list[tuple[float, float]]:
    """The pairs of alpha and beta, by beta."""
    return [(a / STEPS, b / STEPS) for b in range(STEPS) for a in range(STEPS - b)]


def misfits(u: np.ndarray, own: int) -> np.ndarray:
    """Twice the negative log likelihood of the values from ``own`` on, for each pair of the grid."""
    squares = u**2
    # with the mean variance, a squared value of 0 adds nothing
    beyond = -(len(u) - own) % MULTIPLIED
    d = np.pad(excesses(squares, BETAS)[own:], ((0, beyond), (0, 0))).T.copy()
    squares = np.pad(squares[own:], (0, beyond))
    found = []
    for b in range(STEPS):
        variance = 1 + np.arange(STEPS - b)[:, None] / STEPS * d[b]
        products = variance.reshape(STEPS - b, MULTIPLIED, -1).prod(axis=1)
        found.append(np.log(products).sum(axis=1) + (1 / variance) @ squares)
    return np.concatenate(found)


def square_moments(u: np.ndarray, own: int) -> np.ndarray:
    """Sums over the squares of the values from ``own`` on, from which :func:`square_features` follow."""
    q = u**2 - 1
    products = lagged_products(q, own, LAGS)
    pairs = [q[max(own, k) :].sum() + q[max(own - k, 0) : len(q) - k].sum() for k in range(LAGS + 1)]
    start = max(own, LAGS)
    lagged = [q[start - k : len(q) - k] for k in range(LAGS + 1)] if start < len(q) else [np.zeros(0)] * (LAGS + 1)
    design = np.column_stack([np.ones(len(lagged[0])), *lagged[1:], lagged[0]])
    return np.concatenate([[len(q) - own], products, pairs, (design.T @ design).ravel()])


def square_features(sums: np.ndarray) -> tuple[float | None, float | None]:
    """Sum of the squared autocorrelations of the squares, and the share of their variance that the lags explain."""
    n, products, pairs = sums[0], sums[1 : LAGS + 2], sums[LAGS + 2 : 2 * LAGS + 3]
    if n < SHORTEST:
        return None, None
    mean = pairs[0] / 2 / n
    covariance = products - mean * pairs + (n - np.arange(LAGS + 1)) * mean**2
    cross = sums[2 * LAGS + 3 :].reshape(LAGS + 2, LAGS + 2)
    centred = cross[1:, 1:] - np.outer(cross[0, 1:], cross[0, 1:]) / cross[0, 0]
    size = np.sqrt(np.maximum(np.diag(centred), 0))
    if covariance[0] <= 1e-12 * n or (size == 0).any():
        return None, None
    correlation = centred / np.outer(size, size)
    inner, outer = correlation[:-1, :-1], correlation[:-1, -1]
    explained = None if np.linalg.eigvalsh(inner)[0] < 1e-10 else float(outer @ np.linalg.solve(inner, outer))
    return float(np.sum((covariance[1:] / covariance[0]) ** 2)), explained
