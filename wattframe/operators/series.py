"""Whole-series features, one row per meter.

A meter's series is all its (cleaned) rows ordered by timestamp then
reading_id; ``t`` counts from 1.  The series is standardised to
``z = (y - mean) / sample sd`` before any feature.

How the work is spread:

* ``t`` is a rank within (meter, day) plus the number of the meter's rows on
  earlier days, taken from a window over per-day counts.  No task ever holds a
  whole meter to number its rows.
* Mean, sd, length and the tile statistics (lumpiness, stability) are grouped
  aggregates with map-side combining.
* Lagged sums, regressions, run lengths, exponential smoothing and the
  decomposition run in NumPy over blocks of bounded length, whose results are
  combined by Spark.
* Prefix ranges are Spark windows and aggregates.
* The periodogram and the GARCH fit have modules of their own, :mod:`wattframe.operators.spectrum`
  and :mod:`wattframe.operators.volatility`.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import series_blocks as B
from ..functions.decomposition import LAGS, Decomposition, component_sums
from ..functions.smoothing import Smoothing, carried
from ..plans.output import table_location, write_table
from .medians import exact_medians
from .regularize import dealt, tasks_for
from .spectrum import spectral_entropy
from .volatility import heterogeneity

SEASONAL_PERIOD = 48

FEATURE_GROUPS: dict[str, list[str]] = {
    "acf": ["x_acf1", "x_acf10", "diff1_acf1", "diff1_acf10", "diff2_acf1", "diff2_acf10", "seas_acf1"],
    "pacf": ["x_pacf5", "diff1x_pacf5", "diff2x_pacf5", "seas_pacf"],
    "crossing": ["crossing_points"],
    "flat": ["flat_spots"],
    "entropy": ["entropy"],
    "hurst": ["hurst"],
    "kpss": ["unitroot_kpss"],
    "pp": ["unitroot_pp"],
    "arch": ["arch_lm"],
    "nonlinearity": ["nonlinearity"],
    "holt": ["alpha", "beta"],
    "hw": ["hw_alpha", "hw_beta", "hw_gamma"],
    "stl": ["nperiods", "seasonal_period", "trend", "spike", "linearity", "curvature", "e_acf1", "e_acf10",
            "seasonal_strength", "peak", "trough"],
    "heterogeneity": ["arch_acf", "garch_acf", "arch_r2", "garch_r2"],
}
INTEGER_FEATURES = {"crossing_points", "flat_spots"}
SMALL_INTEGER_FEATURES = {"nperiods", "seasonal_period", "peak", "trough"}


#: Rows that a task sorts at once, on average, where the session's shuffle partitions would hold more.
SORTED_ROWS = 1 << 20


def ordered_series(readings: DataFrame) -> DataFrame:
    """Number each meter's rows 1..N by (timestamp, reading_id), repeats included."""
    date = F.to_date("timestamp")
    # sorting compares the hash first, a number, and names that begin alike only within a day
    keyed = readings.select("unique_id", "timestamp", "reading_id", "y", date.alias("date"), F.xxhash64("unique_id", date).alias("hash"))
    keys = ["hash", "unique_id", "date"]
    in_day = dealt(keyed, keys, SORTED_ROWS).withColumn(
        "r", F.row_number().over(Window.partitionBy(*keys).orderBy("timestamp", "reading_id"))
    )
    per_day = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    offsets = per_day.withColumn(
        "offset",
        F.coalesce(F.sum("n").over(Window.partitionBy("unique_id").orderBy("date")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*keys, "offset")
    numbered = in_day.join(offsets, keys)
    return numbered.select("unique_id", (F.col("offset") + F.col("r")).cast("long").alias("t"),
                           "timestamp", "reading_id", "y")


def series_moments(readings: DataFrame) -> DataFrame:
    """Per meter: N, mean, sample sd and whether z is defined (no NULL y, N >= 2, sd > 0)."""
    agg = readings.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("series_length"),
        F.count("y").alias("valid"),
        F.avg("y").alias("mean_y"),
        F.stddev_samp("y").alias("sd_y"),
    )
    defined = (F.col("valid") == F.col("series_length")) & (F.col("series_length") >= 2) & (F.col("sd_y") > 0)
    return agg.select("unique_id", "series_length", "mean_y", "sd_y", defined.alias("z_defined"))


def standardize_series(readings: DataFrame) -> DataFrame:
    """unique_id, t, timestamp, y, z with z = (y - mean) / sample sd, NULL for the whole meter when undefined."""
    series = ordered_series(readings)
    moments = series_moments(readings)
    z = F.when(F.col("z_defined"), (F.col("y") - F.col("mean_y")) / F.col("sd_y"))
    return series.join(moments, "unique_id").select("unique_id", "t", "timestamp", "y", z.alias("z"))


def series_length(readings: DataFrame) -> DataFrame:
    return series_moments(readings).select("unique_id", "series_length")


def tile_features(z: DataFrame, width: int = SEASONAL_PERIOD) -> DataFrame:
    """lumpiness and stability: sample variance of the variances / means of full tiles of ``width``."""
    tiles = z.groupBy("unique_id", F.floor((F.col("t") - 1) / width).alias("tile")).agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("z").alias("v"), F.avg("z").alias("m"),
        F.count("z").alias("nz"),
    )
    full = tiles.where(F.col("n") == width)
    per_meter = full.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("tiles"), F.var_samp("v").alias("lump"), F.var_samp("m").alias("stab"),
        F.min("nz").alias("min_nz"),
    )
    meters = z.groupBy("unique_id").agg(F.count("z").alias("nz"), F.count(F.lit(1)).alias("n"))
    joined = meters.join(per_meter, "unique_id", "left")
    defined = F.col("nz") == F.col("n")
    enough = F.coalesce(F.col("tiles"), F.lit(0)) >= 2
    return joined.select(
        "unique_id",
        F.when(defined, F.when(enough, F.col("lump")).otherwise(F.lit(0.0))).alias("lumpiness"),
        F.when(defined, F.when(enough, F.col("stab")).otherwise(F.lit(0.0))).alias("stability"),
    )


def _feature_schema(groups: list[str]) -> T.StructType:
    fields = [T.StructField("unique_id", T.StringType())]
    for g in groups:
        for name in FEATURE_GROUPS[g]:
            dtype = (T.LongType() if name in INTEGER_FEATURES else
                     T.IntegerType() if name in SMALL_INTEGER_FEATURES else T.DoubleType())
            fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


BLOCK_GROUPS = ["acf", "pacf", "crossing", "flat", "kpss", "pp", "arch", "nonlinearity"]


def _block_schema(lags: int) -> T.StructType:
    arr = T.ArrayType(T.DoubleType())
    fields = [("unique_id", T.StringType()), ("block", T.LongType()), ("n", T.LongType()), ("pz", arr),
              ("pd1", arr), ("pd2", arr), ("sz", T.DoubleType()), ("sd1", T.DoubleType()), ("sd2", T.DoubleType()),
              ("k_tot", T.DoubleType()), ("k_s1", T.DoubleType()), ("k_s2", T.DoubleType()),
              ("cross", T.LongType()), ("f_first", T.LongType()), ("f_last", T.LongType()),
              ("f_inner", T.LongType()), ("a_r", arr), ("n_r", arr)]
    return T.StructType([T.StructField(n, t) for n, t in fields])


def block_features(z: DataFrame, period: int = SEASONAL_PERIOD) -> DataFrame:
    """Sum-decomposable series features computed over bounded blocks of each series.

    Each block holds BLOCK positions plus the halo before it, so no task holds
    more than BLOCK + halo values of any meter however long its series.  Per
    block partial sums are added per meter by ordinary aggregates; only run
    offsets (KPSS) and run joins (flat spots) need a window, over block rows.
    """
    from ..plans.shipping import ship_package

    spark = z.sparkSession
    ship_package(spark)
    size = B.BLOCK
    defined = z.where(F.col("z").isNotNull()).select("unique_id", "t", "z")
    consts = defined.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("z").alias("zbar"), F.min("z").alias("zmin"),
        F.max("z").alias("zmax"))
    n_max, n_all = consts.agg(F.max("n"), F.sum("n")).first()
    lags = B.max_lag(int(n_max or 0), period)
    halo = lags + 3
    own = defined.withColumn("block", F.floor((F.col("t") - 1) / size)).withColumn("halo", F.lit(False))
    before = defined.where(F.pmod(F.col("t") - 1, F.lit(size)) >= size - halo) \
        .withColumn("block", F.floor((F.col("t") - 1) / size) + 1).withColumn("halo", F.lit(True))
    rows = own.unionByName(before).join(consts.select("unique_id", "zmin", "zmax", "zbar"), "unique_id") \
        .join(exact_medians(defined, ["unique_id"], "z"), "unique_id")
    schema = _block_schema(lags)

    def per_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        first = pdf.iloc[0]
        part = B.block_partials(pdf["t"].to_numpy(), pdf["z"].to_numpy(dtype="float64"),
                                pdf["halo"].to_numpy(dtype=bool), float(first["median"]), float(first["zmin"]),
                                float(first["zmax"]), float(first["zbar"]), lags)
        if part["n"] == 0:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        row = {"unique_id": first["unique_id"], "block": int(first["block"])}
        for name, value in part.items():
            row[name] = value.tolist() if isinstance(value, np.ndarray) else value
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    tasks = tasks_for(spark, n_all or 0)
    partials = rows.repartition(tasks, "unique_id", "block").groupBy("unique_id", "block") \
        .applyInPandas(per_block, schema)
    w = Window.partitionBy("unique_id").orderBy("block")
    staged = partials.withColumn(
        "offset", F.coalesce(F.sum("k_tot").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ).withColumn("next_first", F.expr(
        "lead(f_first) IGNORE NULLS OVER (PARTITION BY unique_id ORDER BY block)"))
    sums = {"sz": "sz", "sd1": "sd1", "sd2": "sd2", "cross": "cross"}
    lengths = {"pz": lags + 1, "pd1": B.DIFF_LAGS + 1, "pd2": B.DIFF_LAGS + 1}
    # One small triangular factor per block of a meter.
    factors = ["a_r", "n_r"]
    aggs = [F.sum(c).alias(k) for k, c in sums.items()]
    aggs += [F.array(*[F.sum(F.get(F.col(c), i)) for i in range(k)]).alias(c) for c, k in lengths.items()]
    aggs += [F.flatten(F.collect_list(c)).alias(c) for c in factors]
    aggs.append(F.sum(F.col("n") * F.col("offset") * F.col("offset") + 2 * F.col("offset") * F.col("k_s1")
                      + F.col("k_s2")).alias("kpss_ss"))
    run_len = F.coalesce(F.col("next_first"), F.col("n_total") + 1) - F.col("f_last")
    aggs.append(F.max(F.greatest(F.col("f_inner"), F.coalesce(run_len, F.lit(0)))).alias("flat_spots"))
    totals = staged.join(consts.select("unique_id", F.col("n").alias("n_total")), "unique_id") \
        .groupBy("unique_id").agg(*aggs)
    ends = defined.join(consts.select("unique_id", "n"), "unique_id").where(
        (F.col("t") <= halo) | (F.col("t") > F.col("n") - halo)).groupBy("unique_id").agg(
        F.collect_list(F.struct("t", "z")).alias("ends"))
    meters = totals.join(consts.select("unique_id", "n", "zbar", "zmin", "zmax"), "unique_id").join(ends, "unique_id")
    names = [c for g in BLOCK_GROUPS for c in FEATURE_GROUPS[g]]
    out_schema = _feature_schema(BLOCK_GROUPS)

    def finish(batches):
        for pdf in batches:
            rows_out = []
            for rec in pdf.to_dict("records"):
                vals = {int(e["t"]): float(e["z"]) for e in rec["ends"]}
                totals_rec = {k: (np.asarray(rec[k], dtype=float) if k in lengths or k in factors else rec[k])
                              for k in list(lengths) + factors + list(sums) + ["kpss_ss"]}
                totals_rec["zbar"] = rec["zbar"]
                flat = int(rec["flat_spots"]) if rec["zmax"] > rec["zmin"] else None
                feats = B.finish(int(rec["n"]), totals_rec, vals, period, flat)
                rows_out.append({"unique_id": rec["unique_id"], **{n: feats.get(n) for n in names}})
            yield pd.DataFrame(rows_out, columns=["unique_id", *names])

    return meters.mapInPandas(finish, out_schema)


#: Steps of the weight grid of each smoothing group.
SMOOTHING_STEPS = {"holt": 100, "hw": 20}
SMOOTHING_GROUPS = list(SMOOTHING_STEPS)


def smoothing_fit(z: DataFrame, fit: Smoothing) -> DataFrame:
    """``unique_id`` and ``weights`` of each meter's best exponential smoothing: least error, then smallest weights.

    A series is smoothed in blocks.  Every full block first reports the state that
    it reaches from zero, those states are carried along the series, one slice of
    the grid per task, and then each block adds up its errors from its true start.
    Of a series that ends within its first block only the best point is reported.
    """
    from ..plans.shipping import ship_package

    spark = z.sparkSession
    ship_package(spark)
    tasks = tasks_for(spark, z.where("z IS NOT NULL").count())
    block = F.floor((F.col("t") - 1) / fit.size).alias("block")
    # the smoothing is CPU-bound, so blocks are dealt to all cores however few rows they are
    blocks = (
        z.where("z IS NOT NULL")
        .select("unique_id", block, "t", "z")
        .repartition(tasks, "unique_id", "block")
        .groupBy("unique_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("t", "z")))["z"].alias("z"))
    )

    def reach(batches):
        for batch in batches:
            for uid, number, values in zip(batch["unique_id"], batch["block"], batch["z"], strict=True):
                begun = fit.begin(values) if number == 0 else (np.zeros((2 + fit.period, len(fit.points()[0]))), 0, 0)
                state, _ = fit.advance(values, begun[0], fit.points(), begun[1])
                slices = np.split(state, fit.steps - 1, axis=1)
                yield pd.DataFrame({"unique_id": uid, "alpha": range(len(slices)), "block": number,
                                    "state": [s.tobytes() for s in slices]})

    def carry(batches):
        series, state = None, None
        for batch in batches:
            starts = []
            for uid, alpha, reached in zip(batch["unique_id"], batch["alpha"], batch["state"], strict=True):
                if (uid, alpha) != series:
                    series, state = (uid, alpha), None
                state = carried(fit, alpha, state, np.frombuffer(reached).reshape(2 + fit.period, -1))
                starts.append(state.tobytes())
            yield batch.assign(block=batch["block"] + 1, state=starts)

    def errors(batches):
        for batch in batches:
            for uid, number, values, starts in zip(*(batch[c] for c in ("unique_id", "block", "z", "starts")), strict=True):
                if number == 0 and len(values) < fit.size:
                    best = fit.best(values)
                    if best is not None:
                        yield pd.DataFrame({"unique_id": [uid], "point": [best], "sse": [0.0]})
                    continue
                if number == 0:
                    begun = fit.begin(values)
                else:
                    begun = np.hstack([np.frombuffer(s).reshape(2 + fit.period, -1) for s in starts]), 0, 0
                if begun:
                    _, sse = fit.advance(values, begun[0], fit.points(), *begun[1:])
                    # a diverging fit has no finite error and never wins; NaN would arrive as NULL, which a sum leaves out
                    yield pd.DataFrame({"unique_id": uid, "point": range(len(sse)), "sse": np.nan_to_num(sse, nan=np.inf)})

    states = "unique_id string, alpha int, block long, state binary"
    ends = blocks.where(F.size("z") == fit.size).mapInPandas(reach, states)
    dealt = ends.repartition(tasks, "unique_id", "alpha").sortWithinPartitions("unique_id", "alpha", "block")
    starts = dealt.mapInPandas(carry, states).groupBy("unique_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("alpha", "state")))["state"].alias("starts"))
    begun = blocks.join(starts, ["unique_id", "block"], "left")
    sums = begun.mapInPandas(errors, "unique_id string, point int, sse double").groupBy("unique_id", "point").agg(
        F.sum("sse").alias("sse"))
    best = sums.groupBy("unique_id").agg(F.min_by("point", F.struct("sse", "point")).alias("point"))
    side = fit.steps - 1
    weights = [(F.floor(F.col("point") / side**k) % side + 1) / fit.steps for k in reversed(range(fit.weights))]
    return best.select("unique_id", F.array(*weights).alias("weights"))


def smoothing_features(z: DataFrame, groups: list[str], period: int = SEASONAL_PERIOD) -> DataFrame:
    """Weights of the best exponential smoothing of each meter, with a season for the group ``hw``."""
    fits = []
    for g in groups:
        found = smoothing_fit(z, Smoothing(SMOOTHING_STEPS[g], period if g == "hw" else 0))
        fits.append(found.select("unique_id", *(F.get("weights", i).alias(c) for i, c in enumerate(FEATURE_GROUPS[g]))))
    return reduce(lambda a, b: a.join(b, "unique_id", "full"), fits)


#: Rows over which the running sums of a series are formed at once.
SUM_BLOCK = 4096
SHORTEST_PREFIX = 8


def hurst(z: DataFrame) -> DataFrame:
    """``hurst``: slope of the log rescaled range over the log length of the prefixes of 8, 16, 32, ... values.

    Running sums are formed within blocks and shifted by the sums of the blocks
    before, and each value then counts in the prefixes that hold it, two on average.
    """
    rows = z.where("z IS NOT NULL").select("unique_id", "t", "z", F.floor((F.col("t") - 1) / SUM_BLOCK).alias("block"))
    earlier = Window.partitionBy("unique_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("unique_id", "block").agg(F.sum("z").alias("s")).select(
        "unique_id", "block", F.coalesce(F.sum("s").over(earlier), F.lit(0.0)).alias("shift"))
    inside = F.sum("z").over(Window.partitionBy("unique_id", "block").orderBy("t"))
    summed = rows.withColumn("s", inside).join(shifts, ["unique_id", "block"]).select(
        "unique_id", "t", "z", (F.col("s") + F.col("shift")).alias("s"))
    is_end = (F.col("t") >= SHORTEST_PREFIX) & (F.col("t").bitwiseAND(F.col("t") - 1) == 0)
    # one entry per doubling of the length
    ends = summed.where(is_end).groupBy("unique_id").agg(
        F.collect_list(F.struct(F.col("t").alias("length"), (F.col("s") / F.col("t")).alias("mean"))).alias("ends"))
    held = summed.join(ends, "unique_id").select(
        "unique_id", "t", "z", "s", F.inline(F.filter("ends", lambda e: e["length"] >= F.col("t"))))
    away = F.col("s") - F.col("t") * F.col("mean")
    prefixes = held.groupBy("unique_id", "length").agg(
        (F.max(away) - F.min(away)).alias("range"), F.stddev_pop("z").alias("sd"),
        (F.max("z") > F.min("z")).alias("varies"))
    log_range, log_length = F.log(F.col("range") / F.col("sd")), F.log("length")
    slope = F.when(F.count("*") >= 2, F.regr_slope(log_range, log_length))
    return prefixes.where("varies").groupBy("unique_id").agg(slope.alias("hurst"))


#: Seasons of a block that is decomposed at once.
DECOMPOSED_SEASONS = 256


def decomposition(z: DataFrame, period: int = SEASONAL_PERIOD) -> DataFrame:
    """Trend, season and remainder of each meter's series, summed up in the columns of the group ``stl``.

    The components come from :class:`wattframe.functions.decomposition.Decomposition`,
    in blocks that also hold copies of the values around them.  ``peak`` and
    ``trough`` are the phases, from 1, of the season's largest and smallest value,
    the earliest if several.  Series of at most two seasons have only ``nperiods``
    and ``seasonal_period``.  ``period`` is at least 2.
    """
    from ..plans.shipping import ship_package

    spark = z.sparkSession
    ship_package(spark)
    split = Decomposition(period)
    size = period * DECOMPOSED_SEASONS
    rows = z.where("z IS NOT NULL").select("unique_id", "t", "z")
    meters = rows.groupBy("unique_id").agg(F.count("*").alias("n"))
    place, block = F.pmod(F.col("t") - 1, F.lit(size)), F.floor((F.col("t") - 1) / size)
    before = F.when((place < split.reach) & (block > 0), block - 1)
    holders = F.array_compact(F.array(block, before, F.when(place >= size - split.reach, block + 1)))
    tasks = tasks_for(spark, rows.count())
    blocks = (
        rows.select("unique_id", "t", "z", F.explode(holders).alias("block"))
        .repartition(tasks, "unique_id", "block")
        .groupBy("unique_id", "block")
        .agg(F.min("t").alias("t"), F.sort_array(F.collect_list(F.struct("t", "z")))["z"].alias("z"))
        .join(meters.where(F.col("n") > 2 * period), "unique_id")
        # past the end of a series there are only copies
        .where(F.col("block") * size < F.col("n"))
    )
    zeros = np.zeros(1)
    names = list(component_sums(zeros, zeros, zeros, slice(0, 1), 1, 1))
    extremes = ["highest", "highest_at", "lowest", "lowest_at"]

    def sums(batches):
        for batch in batches:
            found = []
            for uid, number, t, values, n in zip(*(batch[c] for c in ("unique_id", "block", "t", "z", "n")), strict=True):
                season, trend = split.season_and_trend(values)
                first = number * size + 1
                own = slice(first - t, min(first + size, n + 1) - t)
                row = component_sums(season, trend, values - season - trend, own, first, n)
                high, low = season[own].argmax(), season[own].argmin()
                ends = (season[own][high], first + high, season[own][low], first + low)
                found.append({"unique_id": uid, "n": n, **row, **dict(zip(extremes, ends, strict=True))})
            yield pd.DataFrame(found, columns=["unique_id", "n", *names, *extremes])

    schema = "unique_id string, n long, " + ", ".join(f"{c} double" for c in names)
    partial = blocks.mapInPandas(sums, schema + ", highest double, highest_at long, lowest double, lowest_at long")
    phase = lambda at: (F.pmod(at - 1, F.lit(period)) + 1).cast("int")
    totals = partial.groupBy("unique_id", "n").agg(
        *(F.sum(c).alias(c) for c in names),
        phase(F.min_by("highest_at", F.struct(-F.col("highest"), "highest_at"))).alias("peak"),
        phase(F.min_by("lowest_at", F.struct("lowest", "lowest_at"))).alias("trough"),
    )
    n, mean = F.col("n").cast("double"), F.col("rest1") / F.col("n")
    squares = lambda name: F.col(f"{name}2") - F.col(f"{name}1") * F.col(f"{name}1") / n
    fourth = F.col("rest4") - 4 * mean * F.col("rest3") + 6 * mean * mean * F.col("rest2") - 3 * n * F.pow(mean, F.lit(4))
    # a remainder of rounding errors has no autocorrelation
    rest = F.when(squares("rest") > 1e-20 * n, squares("rest"))
    acf = lambda k: (F.col(f"product{k}") - mean * F.col(f"ends{k}") + F.greatest(n - k, F.lit(0)) * mean * mean) / rest
    strength = lambda name: F.greatest(F.lit(0.0), 1 - F.try_divide(squares("rest"), squares(name)))
    features = totals.select(
        "unique_id",
        strength("trend").alias("trend"),
        # variance of the variances that remain when one value is left out
        ((fourth - squares("rest") * squares("rest") / n) / (n - 1) * F.pow(n / ((n - 1) * (n - 2)), F.lit(2))).alias("spike"),
        # projections on the orthonormal polynomials of degree 1 and 2
        (F.col("line") / F.sqrt(n * (n * n - 1) / 12)).alias("linearity"),
        (F.col("curve") / F.sqrt(n * (n * n - 1) * (n * n - 4) / 180)).alias("curvature"),
        acf(1).alias("e_acf1"),
        reduce(lambda a, b: a + b, (acf(k) * acf(k) for k in LAGS)).alias("e_acf10"),
        strength("season").alias("seasonal_strength"),
        "peak",
        "trough",
    )
    named = meters.select("unique_id", F.lit(1).alias("nperiods"), F.lit(period).alias("seasonal_period"))
    return named.join(features, "unique_id", "left").select("unique_id", *FEATURE_GROUPS["stl"])


BASIC_GROUPS = ["acf", "pacf", "crossing", "flat", "entropy", "hurst", "kpss", "pp", "arch", "nonlinearity",
                "holt", "hw"]

BASIC_COLUMNS = (
    ["unique_id", "series_length"]
    + FEATURE_GROUPS["acf"] + FEATURE_GROUPS["pacf"] + ["crossing_points", "flat_spots", "lumpiness", "stability",
                                                         "entropy", "hurst", "unitroot_kpss", "unitroot_pp",
                                                         "arch_lm", "nonlinearity", "alpha", "beta",
                                                         "hw_alpha", "hw_beta", "hw_gamma"]
)

ALL_GROUPS = BASIC_GROUPS + ["heterogeneity", "stl"]
#: Basic columns with heterogeneity and decomposition before the smoothing weights.
ALL_COLUMNS = (
    [c for c in BASIC_COLUMNS if c not in FEATURE_GROUPS["holt"] + FEATURE_GROUPS["hw"]]
    + FEATURE_GROUPS["heterogeneity"] + FEATURE_GROUPS["stl"] + FEATURE_GROUPS["holt"] + FEATURE_GROUPS["hw"]
)


def series_features(readings: DataFrame, groups: list[str] | None = None,
                    period: int = SEASONAL_PERIOD, z: DataFrame | None = None) -> DataFrame:
    """One row per meter: length, tile features and the chosen feature groups.

    ``z`` may be a stored :func:`standardize_series` table of ``readings``, so
    that the feature families read it instead of each rebuilding it.  Each family
    is stored before the next begins, so that no plan holds more than one.
    """
    groups = BASIC_GROUPS if groups is None else groups
    if z is None:
        z = standardize_series(readings)
    blocked = [g for g in groups if g in BLOCK_GROUPS]
    smoothing = [g for g in groups if g in SMOOTHING_GROUPS]
    families = [tile_features(z, period)]
    if blocked:
        cols = ["unique_id"] + [c for g in blocked for c in FEATURE_GROUPS[g]]
        families.append(block_features(z, period).select(*cols))
    families += [smoothing_features(z, [g], period) for g in smoothing]
    if "hurst" in groups:
        families.append(hurst(z))
    if "stl" in groups:
        families.append(decomposition(z, period))
    if "entropy" in groups:
        families.append(spectral_entropy(z))
    if "heterogeneity" in groups:
        families.append(heterogeneity(z))
    length = z.groupBy("unique_id").agg(F.count(F.lit(1)).alias("series_length"))
    location = table_location(z.sparkSession, "series/families")
    return reduce(lambda out, family: out.join(write_table(family, location), "unique_id", "left"), families, length)
