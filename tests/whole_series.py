"""Whole-series fits computed in one piece, to compare blockwise results with."""

from __future__ import annotations

import math

import numpy as np

from wattframe.functions.series_math import ACF_LAGS, PACF_LAGS, _bartlett_lag, _f, pacf_from_acf

HOLT_GRID = np.arange(1, 100) / 100.0
HW_GRID = np.arange(1, 20) / 20.0


def hurst(z: np.ndarray) -> float | None:
    xs, ys = [], []
    size = 8
    while size <= len(z):
        part = z[:size]
        dev = np.cumsum(part - part.mean())
        r = dev.max() - dev.min()
        s = part.std()
        if s > 0 and r > 0:
            xs.append(math.log(size))
            ys.append(math.log(r / s))
        size *= 2
    if len(xs) < 2:
        return None
    return float(np.polyfit(np.array(xs), np.array(ys), 1)[0])


def _argmin_finite(sse: np.ndarray) -> int:
    """Index of the least error; diverging fits (inf or NaN error) never win."""
    return int(np.argmin(np.where(np.isfinite(sse), sse, np.inf)))


def holt_parameters(z: np.ndarray) -> tuple[float | None, float | None]:
    """Best (alpha, beta) of the full grid."""
    _, a, b = holt_search(z, HOLT_GRID)
    return a, b


def holt_search(z: np.ndarray, alphas: np.ndarray) -> tuple[float, float | None, float | None]:
    """Grid search over (alpha, beta) of additive-trend smoothing, least one-step squared error.

    All grid points advance together, one vector step per observation, with
    in-place updates: l_t = a z_t + (1 - a) f_t, b_t = b (l_t - l_(t-1)) + (1 - b) b_(t-1).
    """
    n = len(z)
    if n < 3:
        return math.inf, None, None
    g = len(HOLT_GRID)
    a = np.repeat(alphas, g)
    b = np.tile(HOLT_GRID, len(alphas))
    one_a, one_b = 1 - a, 1 - b
    level = np.full(a.shape, z[1])
    trend = np.full(a.shape, z[1] - z[0])
    sse = np.zeros(a.shape)
    f = np.empty_like(level)
    err = np.empty_like(level)
    new = np.empty_like(level)
    tmp = np.empty_like(level)
    for t in range(2, n):
        zt = z[t]
        np.add(level, trend, out=f)
        np.subtract(zt, f, out=err)
        err *= err
        sse += err
        np.multiply(one_a, f, out=new)
        np.multiply(a, zt, out=tmp)
        new += tmp
        np.subtract(new, level, out=tmp)
        tmp *= b
        trend *= one_b
        trend += tmp
        level, new = new, level
    k = _argmin_finite(sse)
    return float(sse[k]) if math.isfinite(sse[k]) else math.inf, float(a[k]), float(b[k])


def holt_winters_parameters(z: np.ndarray, m: int) -> tuple[float | None, float | None, float | None]:
    """Best (alpha, beta, gamma) of the full grid."""
    _, a, b, c = holt_winters_search(z, m, HW_GRID)
    return a, b, c


def holt_winters_search(z: np.ndarray, m: int, alphas: np.ndarray):
    """Grid search over (alpha, beta, gamma) of additive trend and season of period m."""
    n = len(z)
    if n <= 2 * m:
        return math.inf, None, None, None
    g = len(HW_GRID)
    a = np.repeat(alphas, g * g)
    b = np.tile(np.repeat(HW_GRID, g), len(alphas))
    c = np.tile(HW_GRID, g * len(alphas))
    one_a, one_b, one_c = 1 - a, 1 - b, 1 - c
    l0 = z[:m].mean()
    level = np.full(a.shape, l0)
    trend = np.full(a.shape, (z[m:2 * m].mean() - l0) / m)
    season = np.repeat((z[:m] - l0)[:, None], len(a), axis=1)
    sse = np.zeros(a.shape)
    f = np.empty_like(level)
    lb = np.empty_like(level)
    new = np.empty_like(level)
    tmp = np.empty_like(level)
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(m, n):
            zt = z[t]
            s_old = season[t % m]
            np.add(level, trend, out=lb)
            if t >= 2 * m:
                np.add(lb, s_old, out=f)
                np.subtract(zt, f, out=tmp)
                tmp *= tmp
                sse += tmp
            np.subtract(zt, s_old, out=new)
            new *= a
            lb *= one_a
            new += lb
            np.subtract(new, level, out=tmp)
            tmp *= b
            trend *= one_b
            trend += tmp
            np.subtract(zt, new, out=tmp)
            tmp *= c
            s_old *= one_c
            s_old += tmp
            level, new = new, level
    k = _argmin_finite(sse)
    return (float(sse[k]) if math.isfinite(sse[k]) else math.inf), float(a[k]), float(b[k]), float(c[k])


def _loess(values: np.ndarray, span: int, degree: int, at: int) -> float:
    """Local regression at one position: a weighted fit to the nearest values."""
    n = len(values)
    q = min(span, n)
    left = min(max(at - span // 2, 0), n - q)
    x = np.arange(left, left + q)
    reach = np.abs(x - at).max() + (span - n) // 2 * (n < span)
    share = np.abs(x - at) / reach
    w = np.where(share > 0.999, 0, np.where(share <= 0.001, 1, (1 - share**3) ** 3))
    return float(np.polynomial.polynomial.polyfit(x - at, values[x], degree, w=np.sqrt(w))[0])


def decompose(z: np.ndarray, m: int, trend_span: int, low_span: int) -> tuple[np.ndarray, np.ndarray]:
    """Season and trend by two rounds of loess, one value after the other."""
    n = len(z)
    trend = np.zeros(n)
    for _ in range(2):
        cycles = np.empty(n + 2 * m)
        for phase in range(m):
            values = (z - trend)[phase::m]
            for k in range(-1, len(values) + 1):
                cycles[(k + 1) * m + phase] = _loess(values, 13, 0, k)
        level = cycles
        for width in (m, m, 3):
            level = np.convolve(level, np.ones(width) / width, "valid")
        season = cycles[m : m + n] - [_loess(level, low_span, 1, i) for i in range(n)]
        trend = np.array([_loess(z - season, trend_span, 1, i) for i in range(n)])
    return season, trend


def stl_group(z: np.ndarray, m: int, trend_span: int, low_span: int) -> dict:
    """Decomposition features from the components of the whole series."""
    n = len(z)
    out = {"nperiods": 1, "seasonal_period": m}
    if n < 2 * m + 1:
        return {**out, **{k: None for k in ("trend", "spike", "linearity", "curvature", "e_acf1", "e_acf10",
                                             "seasonal_strength", "peak", "trough")}}
    seasonal, trend = decompose(z, m, trend_span, low_span)
    rem = z - trend - seasonal
    var_r = rem.var(ddof=1)
    out["trend"] = _f(max(0.0, 1 - var_r / np.var(trend + rem, ddof=1)))
    out["seasonal_strength"] = _f(max(0.0, 1 - var_r / np.var(seasonal + rem, ddof=1)))
    total = rem.sum()
    sq = (rem ** 2).sum()
    k = n - 1
    loo_mean = (total - rem) / k
    loo_var = ((sq - rem ** 2) - k * loo_mean ** 2) / (k - 1)
    out["spike"] = _f(loo_var.var(ddof=1))
    tt = np.arange(1, n + 1, dtype=float)
    poly = np.column_stack([np.ones(n), tt - tt.mean(), (tt - tt.mean()) ** 2])
    qmat, r = np.linalg.qr(poly)
    qmat = qmat * np.sign(np.diag(r))  # each basis column rises with its power of time
    coef = qmat.T @ trend
    out["linearity"] = _f(coef[1])
    out["curvature"] = _f(coef[2])
    r = acf(rem, ACF_LAGS)
    out["e_acf1"] = _f(r[0]) if r is not None else None
    out["e_acf10"] = _f(np.sum(r ** 2)) if r is not None else None
    out["peak"] = int(np.argmax(seasonal)) % m + 1
    out["trough"] = int(np.argmin(seasonal)) % m + 1
    return out


def acf(x: np.ndarray, max_lag: int) -> np.ndarray | None:
    """r_1..r_max_lag with centring by the mean; None if too short or the denominator is 0."""
    n = len(x)
    if n < max_lag + 1:
        return None
    c = x - x.mean()
    denom = float(np.dot(c, c))
    if denom == 0:
        return None
    return np.array([np.dot(c[k:], c[:-k]) / denom for k in range(1, max_lag + 1)])


def acf_at(x: np.ndarray, lag: int) -> float | None:
    n = len(x)
    if n < lag + 1:
        return None
    c = x - x.mean()
    denom = float(np.dot(c, c))
    if denom == 0:
        return None
    return float(np.dot(c[lag:], c[:-lag]) / denom)


def acf_group(z: np.ndarray, m: int) -> dict:
    d1 = np.diff(z)
    d2 = np.diff(d1)
    out = {}
    for prefix, x in (("x", z), ("diff1", d1), ("diff2", d2)):
        r1 = acf_at(x, 1)
        r10 = acf(x, ACF_LAGS)
        out[f"{prefix}_acf1"] = _f(r1)
        out[f"{prefix}_acf10"] = _f(np.sum(r10 ** 2)) if r10 is not None else None
    out["seas_acf1"] = _f(acf_at(z, m))
    return out


def pacf_group(z: np.ndarray, m: int) -> dict:
    d1 = np.diff(z)
    d2 = np.diff(d1)
    out = {}
    for name, x in (("x_pacf5", z), ("diff1x_pacf5", d1), ("diff2x_pacf5", d2)):
        r = acf(x, PACF_LAGS)
        p = pacf_from_acf(r) if r is not None else None
        out[name] = _f(np.sum(p ** 2)) if p is not None else None
    r = acf(z, m)
    p = pacf_from_acf(r) if r is not None else None
    out["seas_pacf"] = _f(p[m - 1]) if p is not None else None
    return out


def crossing_points(z: np.ndarray) -> int:
    above = z <= np.median(z)
    return int(np.count_nonzero(above[1:] != above[:-1]))


def flat_spots(z: np.ndarray) -> int | None:
    lo, hi = z.min(), z.max()
    if hi == lo:
        return None
    bins = np.maximum(1, np.ceil(10 * (z - lo) / (hi - lo)))
    change = np.flatnonzero(bins[1:] != bins[:-1])
    edges = np.concatenate([[-1], change, [len(z) - 1]])
    return int(np.max(np.diff(edges)))


def spectral_entropy(z: np.ndarray) -> float | None:
    n = len(z)
    k = n // 2
    if k < 2:
        return None
    spec = np.abs(np.fft.fft(z)[1:k + 1]) ** 2
    total = spec.sum()
    if total <= 0:
        return None
    p = spec / total
    p = p[p > 0]
    return _f(-np.sum(p * np.log(p)) / math.log(k))


def unitroot_kpss(z: np.ndarray) -> float | None:
    n = len(z)
    lag = _bartlett_lag(n)
    if n <= lag + 1:
        return None
    e = z - z.mean()
    s = np.cumsum(e)
    s2 = np.dot(e, e) / n
    for k in range(1, lag + 1):
        s2 += 2 * (1 - k / (lag + 1)) * np.dot(e[k:], e[:-k]) / n
    if s2 <= 0:
        return None
    return _f(np.dot(s, s) / (n * n * s2))


def _ols(x: np.ndarray, y: np.ndarray):
    """Least-squares coefficients and residuals; None when the design is rank deficient."""
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    if rank < x.shape[1]:
        return None
    return coef, y - x @ coef


def unitroot_pp(z: np.ndarray) -> float | None:
    n_all = len(z)
    lag = _bartlett_lag(n_all)
    x, y = z[:-1], z[1:]
    n = len(y)
    if n <= lag + 2:
        return None
    q = float(np.sum((x - x.mean()) ** 2))
    if q == 0:
        return None
    fit = _ols(np.column_stack([np.ones(n), x]), y)
    if fit is None:
        return None
    coef, u = fit
    rho = coef[1]
    s2 = np.dot(u, u) / n
    lam = s2
    for k in range(1, lag + 1):
        lam += 2 * (1 - k / (lag + 1)) * np.dot(u[k:], u[:-k]) / n
    return _f(n * (rho - 1) - (n * n / (2 * q)) * (lam - s2))


def arch_lm(z: np.ndarray, lags: int = 12) -> float | None:
    n = len(z)
    if n < 27:
        return None
    q = z ** 2
    y = q[lags:]
    cols = [np.ones(len(y))] + [q[lags - k:n - k] for k in range(1, lags + 1)]
    fit = _ols(np.column_stack(cols), y)
    if fit is None:
        return None
    _, resid = fit
    tss = float(np.sum((y - y.mean()) ** 2))
    if tss == 0:
        return None
    return _f(1 - np.dot(resid, resid) / tss)


def nonlinearity(z: np.ndarray) -> float | None:
    x, y = z[:-1], z[1:]
    n = len(y)
    if n < 5:
        return None
    base = _ols(np.column_stack([np.ones(n), x]), y)
    if base is None:
        return None
    _, u = base
    cubic = _ols(np.column_stack([np.ones(n), x, x ** 2, x ** 3]), u)
    if cubic is None:
        return None
    _, r = cubic
    sse0, sse1 = float(np.dot(u, u)), float(np.dot(r, r))
    if sse1 == 0 or sse0 == 0:
        return None
    return _f(10 * (n * math.log(sse0 / sse1)) / len(z))


def block_groups(z: np.ndarray, m: int) -> dict:
    return acf_group(z, m) | pacf_group(z, m) | {
        "crossing_points": crossing_points(z), "flat_spots": flat_spots(z), "unitroot_kpss": unitroot_kpss(z),
        "unitroot_pp": unitroot_pp(z), "arch_lm": arch_lm(z), "nonlinearity": nonlinearity(z)}


def heterogeneity(z: np.ndarray) -> dict:
    """Autoregression by solving the Yule-Walker equations of every order, variances by their plain recursion."""
    n = len(z)
    cov = np.array([z[k:] @ z[: n - k] / n for k in range(int(10 * math.log10(n)) + 1)])
    fits = [(n * math.log(cov[0]), np.zeros(0), cov[0])]
    for p in range(1, len(cov)):
        phi = np.linalg.solve(cov[np.abs(np.subtract.outer(range(p), range(p)))], cov[1 : p + 1])
        left = cov[0] - phi @ cov[1 : p + 1]
        fits.append((n * math.log(left) + 2 * p, phi, left))
    _, phi, mean = min(fits, key=lambda f: f[0])
    p = len(phi)
    x = np.array([z[t] - sum(phi[k] * z[t - 1 - k] for k in range(p)) for t in range(p, n)])
    best = None
    for b in range(50):
        for a in range(50 - b):
            alpha, beta = a / 50, b / 50
            variances = [mean]
            for value in x[:-1]:
                variances.append(mean * (1 - alpha - beta) + alpha * value**2 + beta * variances[-1])
            variances = np.array(variances)
            misfit = np.sum(np.log(variances) + x**2 / variances)
            if best is None or misfit < best[0] - 1e-9:
                best = (misfit, variances)
    e = x / np.sqrt(best[1])
    sums = [float(np.sum(acf(v**2, 12) ** 2)) for v in (x, e)]
    return {"arch_acf": sums[0], "garch_acf": sums[1], "arch_r2": arch_lm(x), "garch_r2": arch_lm(e)}
