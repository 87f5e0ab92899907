"""Slow, obviously-correct pandas versions of the daily pipeline, for comparison in tests.

They follow the written definitions directly: loops over meters and days,
no cleverness.  Only suitable for small inputs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from wattframe.config import sax_breakpoints


def grid(pdf: pd.DataFrame, step: int = 30, order_col: str = "reading_id") -> pd.DataFrame:
    """unique_id, timestamp, y (raw), y_fill (after one-slot interpolation) for every grid slot."""
    out = []
    for uid, g in pdf.groupby("unique_id", sort=False):
        g = g.sort_values(["timestamp", order_col])
        first = g.drop_duplicates("timestamp", keep="first")
        lo = g["timestamp"].min().floor(f"{step}min")
        hi = g["timestamp"].max().floor(f"{step}min")
        slots = pd.date_range(lo, hi, freq=f"{step}min")
        raw = first.set_index("timestamp")["y"].astype("float64").reindex(slots).to_numpy()
        fill = raw.copy()
        valid = np.flatnonzero(~np.isnan(raw))
        for i in range(1, len(raw)):
            if np.isnan(raw[i]) and not np.isnan(raw[i - 1]):
                later = valid[valid > i]
                p = raw[i - 1]
                fill[i] = p + (raw[later[0]] - p) / ((later[0] - i) + 1) if len(later) else p
        out.append(pd.DataFrame({"unique_id": uid, "timestamp": slots, "y": raw, "y_fill": fill}))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["unique_id", "timestamp", "y",
                                                                               "y_fill"])


def profiles(pdf: pd.DataFrame, step: int = 30, order_col: str = "reading_id") -> dict:
    """{(unique_id, date): values} for complete days after interpolation."""
    n = 1440 // step
    g = grid(pdf, step, order_col)
    g["date"] = g["timestamp"].dt.date
    out = {}
    for (uid, d), day in g.groupby(["unique_id", "date"], sort=False):
        v = day.sort_values("timestamp")["y_fill"].to_numpy()
        if len(v) == n and not np.isnan(v).any():
            out[(uid, d)] = v
    return out


def _runs(flags) -> list[int]:
    runs, cur = [], 0
    for f in flags:
        if f:
            cur += 1
        elif cur:
            runs.append(cur)
            cur = 0
    if cur:
        runs.append(cur)
    return runs or [0]


def features(v: np.ndarray, step: int = 30, alphabet: int = 7) -> dict:
    n = len(v)
    h = 24 / n
    mean = float(np.mean(v))
    constant = v.max() == v.min()
    if constant:
        mean = float(v[0])
    sd = 0.0 if constant else float(np.std(v))
    b_lo = math.ceil(9 * 60 / step)
    b_hi = 17 * 60 // step
    bus = np.zeros(n, dtype=bool)
    bus[b_lo:b_hi + 1] = True
    m2 = np.mean((v - mean) ** 2)
    if constant:
        mode = float(v[0])
    else:
        counts, edges = np.histogram(v, bins=5)
        k = int(np.argmax(counts))
        mode = float((edges[k] + edges[k + 1]) / 2)
    dv = np.diff(v)
    out = {
        "load_mean": mean, "load_std": sd, "load_max": float(v.max()), "load_min": float(v.min()),
        "load_range": float(v.max() - v.min()),
        "frac_above_mean": float(np.sum(v > mean) / n),
        "business_sum": float(v[bus].sum()), "nonbusiness_sum": float(v[~bus].sum()),
        "load_skewness": None if constant else float(np.mean((v - mean) ** 3) / m2 ** 1.5),
        "load_kurtosis": None if constant else float(np.mean((v - mean) ** 4) / m2 ** 2 - 3),
        "histogram_mode": mode,
        "longest_above_mean_h": max(_runs(v > mean)) * h,
        "longest_increase_h": max(_runs(np.r_[False, dv > 0])) * h,
    }
    if constant:
        out.update({"peak_count": 0, "peak_times_h": None, "peak_min_gap_h": None, "peak_durations_h": None,
                    "longest_peak_time_h": None, "longest_peak_duration_h": None,
                    "longest_peak_up_slope": None, "longest_peak_down_slope": None})
        return out
    z = (v - mean) / sd
    levels = np.searchsorted(np.array(sax_breakpoints(alphabet)), z, side="right")
    top = levels == alphabet - 1
    peaks = []
    i = 0
    while i < n:
        if top[i]:
            j = i
            while j + 1 < n and top[j + 1]:
                j += 1
            peaks.append((i, j))
            i = j + 1
        else:
            i += 1
    if not peaks:
        out.update({"peak_count": 0, "peak_times_h": None, "peak_min_gap_h": None, "peak_durations_h": None,
                    "longest_peak_time_h": None, "longest_peak_duration_h": None,
                    "longest_peak_up_slope": None, "longest_peak_down_slope": None})
        return out
    times = [(s + e) / 2 * h for s, e in peaks]
    durs = [(e - s + 1) * h for s, e in peaks]
    k = int(np.argmax(durs))
    s, e = peaks[k]
    out.update({
        "peak_count": len(peaks), "peak_times_h": times,
        "peak_min_gap_h": min(np.diff(times)) if len(times) > 1 else None,
        "peak_durations_h": durs, "longest_peak_time_h": times[k], "longest_peak_duration_h": durs[k],
        "longest_peak_up_slope": None if s == 0 else int(levels[s] - levels[s - 1]),
        "longest_peak_down_slope": -1 if e == n - 1 else int(levels[e + 1] - levels[e]),
    })
    return out
