"""Daily load-profile transforms and features.

Input is a profile table ``(unique_id, date, v, ...)`` with ``v`` an array of
``slots`` non-NULL doubles (see :func:`wattframe.operators.regularize.daily_profiles`).
Every feature is a column expression on that row, so computing all 21 features
is a single projection with no shuffle; nothing crosses a day boundary.
Shared values (mean, sd, levels, peak bounds) are bound once per row with
:func:`~wattframe.functions.arrays.let` so each feature is linear in the day length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SAX_LETTERS, DailyParams, sax_breakpoints
from ..functions.arrays import (
    first_differences,
    let,
    longest_run,
    run_bounds,
    run_lengths,
    slots_sum,
)

GLOBAL_FEATURES = [
    "load_mean", "load_std", "load_max", "load_min", "load_range", "frac_above_mean",
    "business_sum", "nonbusiness_sum", "load_skewness", "load_kurtosis", "histogram_mode",
    "longest_above_mean_h", "longest_increase_h",
]
PEAK_FEATURES = [
    "peak_count", "peak_times_h", "peak_min_gap_h", "peak_durations_h", "longest_peak_time_h",
    "longest_peak_duration_h", "longest_peak_up_slope", "longest_peak_down_slope",
]
DAILY_FEATURES = GLOBAL_FEATURES + PEAK_FEATURES


def _null_double() -> Column:
    return F.lit(None).cast("double")


def with_day_stats(profiles: DataFrame, n: int) -> DataFrame:
    """Add per-day scalars _mn, _mx, _constant, _mean, _m2, _m3, _m4 (central moments, divisor n) and _sd.

    Later lambdas only refer to them.  The day sum follows NumPy's pairwise
    order, so a value that equals the mean compares equal exactly as it does
    there.  A constant day gets sd 0 and its exact value as mean.
    """
    idx = list(range(n))
    v = F.col("v")
    a = profiles.withColumns({"_mn": F.array_min(v), "_mx": F.array_max(v), "_tot": slots_sum("v", idx)})
    b = a.withColumn("_constant", F.col("_mn") == F.col("_mx")).withColumn(
        "_mean", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn")).otherwise(F.col("_tot") / n))
    # Only the mean decides ties (values equal to it), so only the mean needs
    # NumPy's exact summation order; the moments are one fold over the day.
    zero = F.struct(F.lit(0.0).alias("s2"), F.lit(0.0).alias("s3"), F.lit(0.0).alias("s4"))

    def add(acc, x):
        d = x - F.col("_mean")
        sq = d * d
        return F.struct((acc["s2"] + sq).alias("s2"), (acc["s3"] + sq * d).alias("s3"),
                        (acc["s4"] + sq * sq).alias("s4"))

    c = b.withColumn("_sums", F.aggregate(v, zero, add)).select(
        "*", (F.col("_sums.s2") / n).alias("_m2"), (F.col("_sums.s3") / n).alias("_m3"),
        (F.col("_sums.s4") / n).alias("_m4"))
    e = c.withColumn("_sd", F.when(F.col("_constant"), F.lit(0.0)).otherwise(F.sqrt(F.col("_m2"))))
    return e.drop("_tot", "_sums")


def znorm_col(v: Column) -> Column:
    """z-scores of a day from its stats columns; all NULL when sd is 0."""
    return F.transform(v, lambda x: F.when(F.col("_sd") > 0, (x - F.col("_mean")) / F.col("_sd"))
                       .otherwise(_null_double()))


def sax_level(z: Column, breakpoints: list[float]) -> Column:
    """Number of breakpoints <= z, NULL for a NULL z."""
    total = None
    for b in breakpoints:
        term = F.when(z >= F.lit(b), 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(z.isNotNull(), total)


def sax_levels_col(z: Column, alphabet_size: int) -> Column:
    bps = sax_breakpoints(alphabet_size)
    return F.transform(z, lambda x: sax_level(x, bps))


def sax_word_col(levels: Column, alphabet_size: int) -> Column:
    """Letters of the levels joined into one word; NULL when any level is NULL."""
    alphabet = F.lit(SAX_LETTERS[:alphabet_size])
    return let(levels, lambda lv: F.when(
        F.forall(lv, lambda x: x.isNotNull()),
        F.array_join(F.transform(lv, lambda x: F.substring(alphabet, x + 1, 1)), ""),
    ))


def znormalize_days(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    """Add day_mean, day_sd (population, divisor n) and z; z is all NULL for a constant day."""
    st = with_day_stats(profiles, params.slots)
    out = st.withColumn("z", znorm_col(F.col("v")))
    return out.select(*profiles.columns, F.col("_mean").alias("day_mean"), F.col("_sd").alias("day_sd"), "z")


def _transformed(profiles: DataFrame, params: DailyParams) -> DataFrame:
    """Profiles with stats columns plus z, dv, levels, word and dlevels."""
    a = params.alphabet_size
    st = with_day_stats(profiles, params.slots)
    z = st.withColumn("z", znorm_col(F.col("v")))
    lv = z.withColumn("levels", sax_levels_col(F.col("z"), a))
    return lv.withColumns({
        "dv": first_differences(F.col("v")),
        "word": sax_word_col(F.col("levels"), a),
        "dlevels": first_differences(F.col("levels")),
    })


def profile_transform(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    """z-scores, raw differences, symbolic levels, their letters and level differences per day.

    Adds columns day_mean, day_sd, z, dv, levels, word, dlevels.
    """
    t = _transformed(profiles, params)
    return t.select(*profiles.columns, F.col("_mean").alias("day_mean"), F.col("_sd").alias("day_sd"),
                    "z", "dv", "levels", "word", "dlevels")


def _histogram_mode(v: Column) -> Column:
    """Midpoint of the fullest of 5 equal-width bins on [min, max]; lowest bin wins ties."""
    mn, mx = F.col("_mn"), F.col("_mx")
    width = (mx - mn) / 5
    edges = F.array(mn, *[mn + width * k for k in range(1, 5)], mx)

    def with_edges(ed):
        def bin_of(x):
            total = None
            for k in range(1, 5):
                term = F.when(x >= F.get(ed, k), 1).otherwise(0)
                total = term if total is None else total + term
            return total

        def from_bins(bins):
            def is_bin(k):
                return lambda b: b == k

            counts = F.array(*[F.size(F.filter(bins, is_bin(k))) for k in range(5)])

            def pick(c):
                idx = (F.array_position(c, F.array_max(c)) - 1).cast("int")
                return (F.get(ed, idx) + F.get(ed, idx + 1)) / 2

            return let(counts, pick)

        return let(F.transform(v, bin_of), from_bins)

    return F.when(F.col("_constant"), mn).otherwise(let(edges, with_edges))


def global_feature_cols(v: Column, params: DailyParams = DailyParams()) -> dict[str, Column]:
    """The 13 global features of a day; needs the columns of :func:`with_day_stats`."""
    n = params.slots
    h = params.hours_per_slot
    b_lo, b_hi = params.business_slots
    business = list(range(b_lo, b_hi + 1))
    nonbusiness = [i for i in range(n) if i < b_lo or i > b_hi]
    mean = F.col("_mean")
    m2 = F.col("_m2")
    constant = F.col("_constant")
    return {
        "load_mean": mean,
        "load_std": F.col("_sd"),
        "load_max": F.col("_mx"),
        "load_min": F.col("_mn"),
        "load_range": F.col("_mx") - F.col("_mn"),
        "frac_above_mean": F.size(F.filter(v, lambda x: x > mean)) / F.lit(float(n)),
        "business_sum": slots_sum("v", business),
        "nonbusiness_sum": slots_sum("v", nonbusiness),
        "load_skewness": F.when(~constant, F.col("_m3") / F.pow(m2, 1.5)),
        "load_kurtosis": F.when(~constant, F.col("_m4") / (m2 * m2) - 3.0),
        "histogram_mode": _histogram_mode(v),
        "longest_above_mean_h": longest_run(F.transform(v, lambda x: x > mean)) * h,
        "longest_increase_h": longest_run(F.transform(first_differences(v), lambda x: x > 0)) * h,
    }


def peak_feature_struct(levels: Column, dlevels: Column, params: DailyParams = DailyParams()) -> Column:
    """struct of the 8 peak features.  A peak is a maximal run of slots at the top level."""
    n = params.slots
    h = params.hours_per_slot
    top = params.alphabet_size - 1
    flags = F.transform(levels, lambda x: F.coalesce(x == top, F.lit(False)))

    def with_bounds(b):
        s, e = b["s"], b["e"]
        times = F.zip_with(s, e, lambda a, c: (a + c) / 2.0 * h)
        durations = F.zip_with(s, e, lambda a, c: ((c - a + 1) * h).cast("double"))

        def with_td(td):
            t, d = td["t"], td["d"]
            has = F.size(t) > 0
            gaps = F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(1))),
                               lambda k: F.get(t, k) - F.get(t, k - 1))
            min_gap = F.when(F.size(t) > 1, F.array_min(gaps))
            if params.legacy_gap_scale:
                min_gap = min_gap * h
            longest = (F.array_position(d, F.array_max(d)) - 1).cast("int")
            s_star = F.get(s, longest)
            e_star = F.get(e, longest)
            return F.struct(
                F.size(t).cast("int").alias("peak_count"),
                F.when(has, t).alias("peak_times_h"),
                min_gap.alias("peak_min_gap_h"),
                F.when(has, d).alias("peak_durations_h"),
                F.when(has, F.get(t, longest)).alias("longest_peak_time_h"),
                F.when(has, F.get(d, longest)).alias("longest_peak_duration_h"),
                F.when(has, F.get(dlevels, s_star)).cast("int").alias("longest_peak_up_slope"),
                F.when(has, F.when(e_star == n - 1, F.lit(-1)).otherwise(F.get(dlevels, e_star + 1)))
                .cast("int").alias("longest_peak_down_slope"),
            )

        return let(F.struct(times.alias("t"), durations.alias("d")), with_td)

    return let(run_bounds(flags, n), with_bounds)


def daily_features(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    """13 global and 8 peak features per (unique_id, date) of a profile table."""
    t = _transformed(profiles, params)
    g = global_feature_cols(F.col("v"), params)
    feats = t.select("unique_id", "date", *[g[name].alias(name) for name in GLOBAL_FEATURES],
                     peak_feature_struct(F.col("levels"), F.col("dlevels"), params).alias("_p"))
    return feats.select("unique_id", "date", *GLOBAL_FEATURES, "_p.*")


def global_features(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    st = with_day_stats(profiles, params.slots)
    g = global_feature_cols(F.col("v"), params)
    return st.select("unique_id", "date", *[g[name].alias(name) for name in GLOBAL_FEATURES])


def peak_features(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    t = _transformed(profiles, params)
    out = t.select("unique_id", "date", peak_feature_struct(F.col("levels"), F.col("dlevels"), params).alias("_p"))
    return out.select("unique_id", "date", "_p.*")


def run_length_table(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    """Runs above the day's mean and runs of successive increases per day."""
    st = with_day_stats(profiles, params.slots)
    return st.select(
        "unique_id", "date",
        run_lengths(F.transform("v", lambda x: x > F.col("_mean"))).alias("above_runs"),
        run_lengths(F.transform(first_differences(F.col("v")), lambda x: x > 0)).alias("increase_runs"),
    )


def peak_segments(profiles: DataFrame, params: DailyParams = DailyParams()) -> DataFrame:
    """One row per daily peak: its number, start and end slot, start time, centre and duration."""
    n = params.slots
    h = params.hours_per_slot
    top = params.alphabet_size - 1
    t = _transformed(profiles, params)
    flags = F.transform("levels", lambda x: F.coalesce(x == top, F.lit(False)))
    bounds = let(run_bounds(flags, n), lambda b: F.arrays_zip(b["s"].alias("s"), b["e"].alias("e")))
    peaks = t.select("unique_id", "date", F.posexplode(bounds))
    return peaks.select(
        "unique_id", "date",
        (F.col("pos") + 1).cast("int").alias("peak_no"),
        F.col("col.s").cast("int").alias("start_slot"),
        F.col("col.e").cast("int").alias("end_slot"),
        F.timestamp_add("MINUTE", F.col("col.s") * params.step_minutes, F.col("date").cast("timestamp_ntz"))
        .alias("start_time"),
        ((F.col("col.s") + F.col("col.e")) / 2.0 * h).alias("centre_h"),
        ((F.col("col.e") - F.col("col.s") + 1) * h).cast("double").alias("duration_h"),
    )
