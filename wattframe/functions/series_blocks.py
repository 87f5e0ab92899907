"""Per-block partial sums for whole-series features, and the per-meter finish.

A meter's standardised series is cut into blocks of ``BLOCK`` positions; each
block also sees the ``halo`` positions before it.  :func:`block_partials`
turns one block into sums whose totals over all blocks give the features:
lagged products (autocorrelations, KPSS and Phillips-Perron covariances),
triangular factors (ARCH and nonlinearity regressions), median crossings,
and run summaries for flat spots.  :func:`finish` turns one meter's totals
(plus its first and last few values) into the features, with the definitions
of :mod:`wattframe.functions.series_math`.

All lagged products are raw sums over a global position range; centring and
range corrections happen in :func:`finish` from the head and tail values.
"""

from __future__ import annotations

import math

import numpy as np

from .series_math import ACF_LAGS, PACF_LAGS, _bartlett_lag, _f, pacf_from_acf

BLOCK = 4096
ARCH_LAGS = 12
DIFF_LAGS = ACF_LAGS
# Regressors of unit length count as collinear below this singular value.
RANK_TOLERANCE = 1e-13


def max_lag(n_max: int, m: int) -> int:
    """Largest lag any feature needs for series up to n_max long."""
    return max(m, ACF_LAGS, _bartlett_lag(n_max) + 1, ARCH_LAGS) + 1


def _lagged(x: np.ndarray, first: int, lags: int, own_from: int) -> np.ndarray:
    """sum over own positions p >= own_from of x[p] * x[p-k] with p - k >= first, k = 0..lags."""
    out = np.zeros(lags + 1)
    for k in range(lags + 1):
        lo = max(own_from, first + k)
        if lo < len(x):
            out[k] = float(np.dot(x[lo:], x[lo - k:len(x) - k]))
    return out


def block_partials(t: np.ndarray, z: np.ndarray, halo_mask: np.ndarray, med: float, zmin: float, zmax: float,
                   zbar: float, lags: int) -> dict:
    """Partial sums of one block.  ``t`` is sorted; halo rows precede the block's own rows."""
    own_from = int(np.argmax(~halo_mask)) if (~halo_mask).any() else len(t)
    # Position 0 of this array is global position t[0]; series start at t = 1 (z), 2 (d1), 3 (d2).
    first_z = max(0, 1 - int(t[0]))
    d1 = np.r_[np.nan, np.diff(z)]
    d2 = np.r_[np.nan, np.diff(d1)]
    first_d1 = max(1, 2 - int(t[0]))
    first_d2 = max(2, 3 - int(t[0]))
    own = slice(own_from, len(t))
    out = {
        "n": len(t) - own_from,
        "pz": _lagged(z, first_z, lags, own_from),
        "pd1": _lagged(np.nan_to_num(d1), first_d1, DIFF_LAGS, max(own_from, first_d1)),
        "pd2": _lagged(np.nan_to_num(d2), first_d2, DIFF_LAGS, max(own_from, first_d2)),
        "sz": float(z[own].sum()),
        "sd1": float(np.nansum(d1[max(own_from, first_d1):])),
        "sd2": float(np.nansum(d2[max(own_from, first_d2):])),
    }
    # KPSS: running sums of e = z - zbar within the block.
    e = z[own] - zbar
    local = np.cumsum(e)
    out.update(k_tot=float(e.sum()), k_s1=float(local.sum()), k_s2=float(np.dot(local, local)))
    # Median crossings between consecutive positions whose later one is in this block.
    a = z <= med
    start = max(own_from, 1)
    out["cross"] = int(np.count_nonzero(a[start:] != a[start - 1:-1])) if start < len(z) else 0
    # Flat spots: run starts inside the block's own range, and the longest run that starts and ends inside.
    if zmax > zmin:
        bins = np.maximum(1, np.ceil(10 * (z - zmin) / (zmax - zmin)))
        pos = t
        is_start = np.r_[True, bins[1:] != bins[:-1]]
        if t[0] == 1:
            is_start[0] = True
        elif own_from == 0:
            is_start[0] = False
        starts = pos[own][is_start[own]]
        if len(starts):
            inner = np.diff(starts)
            out.update(f_first=int(starts[0]), f_last=int(starts[-1]),
                       f_inner=int(inner.max()) if len(inner) else 0)
        else:
            out.update(f_first=None, f_last=None, f_inner=0)
    else:
        out.update(f_first=None, f_last=None, f_inner=0)
    # ARCH: q_t on [1, q_(t-1..t-12)] for t >= 13; nonlinearity: z_t on [1, x, x^2, x^3], x = z_(t-1).
    q = z * z
    places = np.arange(own_from, len(t))
    idx = places[(t[own] >= ARCH_LAGS + 1) & (places >= ARCH_LAGS)]
    out["a_r"] = _triangle([np.ones(len(idx))] + [q[idx - k] for k in range(1, ARCH_LAGS + 1)] + [q[idx]])
    idx = places[(t[own] >= 2) & (places >= 1)]
    x = z[idx - 1]
    out["n_r"] = _triangle([np.ones(len(idx)), x, x * x, x * x * x, z[idx]])
    return out


def finish(n: int, totals: dict, ends: dict[int, float], m: int, flat_spots: int | None) -> dict:
    """Features of one meter from its block totals and its first and last values (position -> z)."""
    vals = ends

    def z(p):
        return vals[p]

    pz, pd1, pd2 = totals["pz"], totals["pd1"], totals["pd2"]
    out: dict = {}

    def acf_from(p, s, first, length, lag_list, value):
        """r_k from raw lagged sums p_k over a series at positions first..first+length-1."""
        if length < 2:
            return None
        mean = s / length

        def head_sum(k):
            return sum(value(first + i) for i in range(k))

        def tail_sum(k):
            return sum(value(first + length - 1 - i) for i in range(k))

        denom = p[0] - 2 * mean * s + length * mean * mean
        if denom == 0:
            return None
        r = []
        for k in lag_list:
            if length < k + 1:
                return None
            num = p[k] - mean * ((s - head_sum(k)) + (s - tail_sum(k))) + (length - k) * mean * mean
            r.append(num / denom)
        return np.array(r)

    def d1v(p):
        return z(p) - z(p - 1)

    def d2v(p):
        return d1v(p) - d1v(p - 1)

    series = {
        "x": (pz, totals["sz"], 1, n, z),
        "diff1": (pd1, totals["sd1"], 2, n - 1, d1v),
        "diff2": (pd2, totals["sd2"], 3, n - 2, d2v),
    }
    for name, (p, s, first, length, value) in series.items():
        r1 = acf_from(p, s, first, length, [1], value) if length >= 2 else None
        r10 = acf_from(p, s, first, length, list(range(1, ACF_LAGS + 1)), value) if length >= ACF_LAGS + 1 else None
        out[f"{name}_acf1"] = _f(r1[0]) if r1 is not None else None
        out[f"{name}_acf10"] = _f(np.sum(r10 ** 2)) if r10 is not None else None
        r5 = acf_from(p, s, first, length, list(range(1, PACF_LAGS + 1)), value) if length >= PACF_LAGS + 1 \
            else None
        pp = pacf_from_acf(r5) if r5 is not None else None
        key = "x_pacf5" if name == "x" else f"{name}x_pacf5"
        out[key] = _f(np.sum(pp ** 2)) if pp is not None else None
    rs = acf_from(pz, totals["sz"], 1, n, [m], z) if n >= m + 1 else None
    out["seas_acf1"] = _f(rs[0]) if rs is not None else None
    rm = acf_from(pz, totals["sz"], 1, n, list(range(1, m + 1)), z) if n >= m + 1 else None
    pm = pacf_from_acf(rm) if rm is not None else None
    out["seas_pacf"] = _f(pm[m - 1]) if pm is not None else None

    out["crossing_points"] = int(totals["cross"])
    out["flat_spots"] = flat_spots

    # KPSS from the running-sum partials and centred lagged products.
    lag = _bartlett_lag(n)
    zbar = totals["zbar"]
    if n > lag + 1:
        s = totals["sz"]

        def g(k):
            head_k = sum(z(1 + i) for i in range(k))
            tail_k = sum(z(n - i) for i in range(k))
            return (pz[k] - zbar * ((s - head_k) + (s - tail_k)) + (n - k) * zbar * zbar) / n

        s2 = g(0) + 2 * sum((1 - k / (lag + 1)) * g(k) for k in range(1, lag + 1))
        out["unitroot_kpss"] = _f(totals["kpss_ss"] / (n * n * s2)) if s2 > 0 else None
    else:
        out["unitroot_kpss"] = None

    out["unitroot_pp"] = _pp(n, pz, totals["sz"], z, lag)
    out["arch_lm"] = _arch(totals["a_r"]) if n >= 27 else None
    out["nonlinearity"] = _nonlinearity(n, totals["n_r"])
    return out


def _triangle(columns: list[np.ndarray]) -> np.ndarray:
    """Triangular factor of the regressors and, last, the response; the factors of all blocks stack to that of the series."""
    return np.linalg.qr(np.column_stack(columns), mode="r").ravel()


def _combined(factors, k: int) -> np.ndarray | None:
    """One k-column factor from the stacked ones, or None where the regressors are collinear."""
    stacked = np.asarray(factors, dtype=float).reshape(-1, k)
    if len(stacked) < k:
        return None
    r = np.linalg.qr(stacked, mode="r")
    sizes = np.linalg.norm(r[:, :-1], axis=0)
    if (sizes == 0).any() or np.linalg.matrix_rank(r[:, :-1] / sizes, tol=RANK_TOLERANCE) < k - 1:
        return None
    return r


def _arch(factors) -> float | None:
    r = _combined(factors, ARCH_LAGS + 2)
    if r is None:
        return None
    # the first column is the intercept: what is below it is the response about its mean
    total = float(np.sum(r[1:, -1] ** 2))
    return _f(1 - r[-1, -1] ** 2 / total) if total > 0 else None


def _nonlinearity(n: int, factors) -> float | None:
    r = _combined(factors, 5) if n - 1 >= 5 else None
    if r is None:
        return None
    linear, cubic = float(np.sum(r[2:, -1] ** 2)), float(r[-1, -1] ** 2)
    if cubic <= RANK_TOLERANCE**2 * float(np.sum(r[:, -1] ** 2)):
        return None
    return _f(10 * ((n - 1) * math.log(linear / cubic)) / n)


def _pp(n: int, pz: np.ndarray, s: float, z, lag: int) -> float | None:
    """Phillips-Perron Z-alpha from lagged products; residual covariances expanded into them."""
    cnt = n - 1
    if cnt <= lag + 2:
        return None
    sx = s - z(n)
    sy = s - z(1)
    sxx = pz[0] - z(n) ** 2
    sxy = pz[1]
    q = sxx - sx * sx / cnt
    if q <= 0:
        return None
    rho = (sxy - sx * sy / cnt) / q
    c = (sy - rho * sx) / cnt

    def lp(k, lo, hi):
        """sum over t = lo..hi of z_t z_(t-k)."""
        total = pz[k]
        total -= sum(z(t) * z(t - k) for t in range(k + 1, lo))
        total -= sum(z(t) * z(t - k) for t in range(hi + 1, n + 1))
        return total

    def zs(lo, hi):
        return s - sum(z(t) for t in range(1, lo)) - sum(z(t) for t in range(hi + 1, n + 1))

    def cov(k):
        """sum over t = k+2..N of u_t u_(t-k), u_t = z_t - c - rho z_(t-1)."""
        lo = k + 2
        cross = lp(1, 2, n) if k == 0 else lp(k - 1, lo - 1, n - 1)
        ww = lp(k, lo, n) - rho * lp(k + 1, lo, n) - rho * cross + rho * rho * lp(k, lo - 1, n - 1)
        sw_t = zs(lo, n) - rho * zs(lo - 1, n - 1)
        sw_l = zs(lo - k, n - k) - rho * zs(lo - k - 1, n - k - 1)
        cnt_k = n - lo + 1
        return ww - c * (sw_t + sw_l) + cnt_k * c * c

    s2 = cov(0) / cnt
    lam = s2 + 2 * sum((1 - k / (lag + 1)) * cov(k) / cnt for k in range(1, lag + 1))
    return _f(cnt * (rho - 1) - (cnt * cnt / (2 * q)) * (lam - s2))
