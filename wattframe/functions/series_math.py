"""Constants and recursions that the whole-series features have in common."""

from __future__ import annotations

import math

import numpy as np

ACF_LAGS = 10
PACF_LAGS = 5


def _f(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return x if math.isfinite(x) else None


def pacf_from_acf(r: np.ndarray) -> np.ndarray | None:
    """Partial autocorrelations phi_kk, k = 1..len(r), by the Durbin-Levinson recursion."""
    out = []
    phi = np.array([r[0]])
    out.append(r[0])
    for k in range(2, len(r) + 1):
        num = r[k - 1] - np.dot(phi, r[k - 2::-1][: k - 1])
        den = 1.0 - np.dot(phi, r[: k - 1])
        if den == 0:
            return None
        kk = num / den
        phi = np.concatenate([phi - kk * phi[::-1], [kk]])
        out.append(kk)
    return np.array(out)


def _bartlett_lag(n: int) -> int:
    return int(math.floor(4 * (n / 100.0) ** 0.25))
