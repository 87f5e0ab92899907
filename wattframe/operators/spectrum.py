"""Spectral entropy of series of any length.

The periodogram needs every value of a series for every frequency.  Short series
are transformed at once.  A longer one becomes a convolution with a chirp, whose
length may be a power of two whatever the length of the series, and that is laid
out as a matrix: Fourier transforms of its columns, of its rows, and of its
columns again give the result.  Each task transforms some of the columns or rows,
so none holds more than about ``at_once`` numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.shipping import ship_package
from .regularize import tasks_for

#: Values that one task transforms at once, a power of two.
AT_ONCE = 1 << 20

_POWERS = "unique_id string, n long, power double, weighted double"
_PIECES = "unique_id string, n long, part long, place long, series binary, chirp binary"


def _layout(n: int, at_once: int) -> tuple[int, int, int]:
    """Rows and columns of the matrix for ``n`` values, and the number of parts into which either is cut."""
    bits = (2 * int(n) - 2).bit_length()
    parts = max(1, (1 << bits) // at_once)
    rows, columns = 1 << bits // 2, 1 << bits - bits // 2
    if parts > rows:
        raise ValueError(f"a series of {n} values needs larger tasks than {at_once} values")
    return rows, columns, parts


def _turns(numerator: np.ndarray, denominator: int) -> np.ndarray:
    """exp(2 pi i numerator / denominator) for whole numbers, exact for large ones."""
    return np.exp(2j * math.pi / denominator * (numerator % denominator))


def _chirp(at: np.ndarray, n: int) -> np.ndarray:
    return _turns(at.astype(np.uint64) ** 2 % np.uint64(2 * n), 2 * n)


def _sums(uid: str, n: int, power: np.ndarray) -> pd.DataFrame:
    power = power[power > 0]
    return pd.DataFrame({"unique_id": [uid], "n": [n], "power": [power.sum()], "weighted": [power @ np.log(power)]})


def _pieces(uid: str, n: int, part: int, series: np.ndarray, chirp: np.ndarray, parts: int, axis: int) -> pd.DataFrame:
    """Both matrices cut along ``axis`` for the ``parts`` tasks of the next step."""
    cut = lambda m: [piece.tobytes() for piece in np.split(m, parts, axis=axis)]
    return pd.DataFrame({"unique_id": uid, "n": n, "part": range(parts), "place": part, "series": cut(series),
                         "chirp": cut(chirp) if chirp is not None else None})


def _joined(pieces: pd.Series, shape: tuple[int, int], axis: int) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, np.complex128).reshape(shape) for p in pieces], axis=axis)


def spectral_entropy(z: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """``unique_id`` and ``entropy``, 0 to 1, of the periodogram of each series without NULL.

    The frequencies are j / N for j = 1 .. N / 2; with fewer than two the entropy is NULL.
    """
    spark = z.sparkSession
    ship_package(spark)
    values = z.where("z IS NOT NULL").select("unique_id", "t", "z")
    tasks = tasks_for(spark, values.count())
    rows = values.join(values.groupBy("unique_id").agg(F.count("*").alias("n")), "unique_id").where("n >= 4")

    def whole(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        spectrum = np.fft.rfft(pdf.sort_values("t")["z"].to_numpy())
        return _sums(pdf["unique_id"].iloc[0], n, np.abs(spectrum[1 : n // 2 + 1]) ** 2)

    def columns_first(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        uid, n, part = key
        height, width, parts = _layout(n, at_once)
        own = np.arange(width // parts * part, width // parts * (part + 1))
        place = pdf["t"].to_numpy() - 1
        series = np.zeros((height, len(own)), np.complex128)
        series[place // width, place % width - own[0]] = pdf["z"].to_numpy() * _chirp(place, n).conj()
        at = np.arange(height)[:, None] * width + own
        near = np.minimum(at, height * width - at)
        chirp = np.where(near < n, _chirp(near, n), 0)
        shift = _turns(-np.arange(height)[:, None] * own, height * width)
        return _pieces(uid, n, part, np.fft.fft(series, axis=0) * shift, np.fft.fft(chirp, axis=0) * shift, parts, 0)

    def rows_next(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        uid, n, part = key
        height, width, parts = _layout(n, at_once)
        pdf = pdf.sort_values("place")
        series, chirp = (_joined(pdf[c], (height // parts, width // parts), 1) for c in ("series", "chirp"))
        product = np.fft.ifft(np.fft.fft(series, axis=1) * np.fft.fft(chirp, axis=1), axis=1)
        own = np.arange(height // parts * part, height // parts * (part + 1))[:, None]
        return _pieces(uid, n, part, product * _turns(own * np.arange(width), height * width), None, parts, 1)

    def columns_last(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        uid, n, part = key
        height, width, parts = _layout(n, at_once)
        found = np.fft.ifft(_joined(pdf.sort_values("place")["series"], (height // parts, width // parts), 0), axis=0)
        frequency = np.arange(height)[:, None] * width + np.arange(width // parts * part, width // parts * (part + 1))
        return _sums(uid, n, np.abs(found[(frequency >= 1) & (frequency <= n // 2)]) ** 2)

    # the transforms are CPU-bound, so series are dealt to all cores however few rows they are
    short = rows.where(F.col("n") <= at_once).repartition(tasks, "unique_id").groupBy("unique_id").applyInPandas(whole, _POWERS)
    # width and parts as in _layout
    bits = F.length(F.bin(2 * F.col("n") - 2))
    width = F.expr("shiftleft(1L, bits - bits div 2)")
    parts = F.greatest(F.lit(1), F.expr(f"shiftleft(1L, bits) div {at_once}"))
    long = rows.where(F.col("n") > at_once).withColumn("bits", bits.cast("int"))
    dealt = long.withColumn("part", F.expr("(t - 1)") % width).withColumn("part", F.floor(F.col("part") / (width / parts)))
    keys = ["unique_id", "n", "part"]
    first = dealt.select(*keys, "t", "z").groupBy(*keys).applyInPandas(columns_first, _PIECES)
    last = first.groupBy(*keys).applyInPandas(rows_next, _PIECES).groupBy(*keys).applyInPandas(columns_last, _POWERS)
    sums = short.unionByName(last).groupBy("unique_id", "n").agg(F.sum("power").alias("power"), F.sum("weighted").alias("weighted"))
    entropy = (F.log("power") - F.col("weighted") / F.col("power")) / F.log(F.floor(F.col("n") / 2))
    # rounding may leave a single cycle just below 0
    return sums.select("unique_id", F.when(F.col("power") > 0, F.greatest(F.lit(0.0), entropy)).alias("entropy"))
