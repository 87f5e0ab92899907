"""Meter quality profiling and cleaning.

Every step is an aggregate or a join keyed so that a hot meter is spread over
many tasks: per-meter metrics are partial (map-side) aggregates; the rejected
list and the weekday medians are per-meter tables that Spark's adaptive
execution broadcasts when their measured size is small (otherwise a sort-merge
join whose skewed partitions adaptive execution splits); flat days join on
``(unique_id, date)``, which spreads any meter over its days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .medians import exact_medians


@dataclass(frozen=True)
class QualityRules:
    """A meter is rejected when any rule holds (thresholds are inclusive)."""

    max_missing_pct: float = 50.0
    max_zero_pct: float = 99.0
    min_days: int = 30


def meter_quality_metrics(readings: DataFrame, keys: tuple[str, ...] = ("unique_id",)) -> DataFrame:
    """rows, missing_pct, zero_pct and duration_days per meter over every delivered row.

    ``y`` must already hold NULL for missing values (NaN included).
    """
    agg = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("y").isNull()).alias("missing_rows"),
        F.count_if(F.col("y") == 0).alias("zero_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        *keys,
        "rows",
        (F.lit(100.0) * F.col("missing_rows") / F.col("rows")).alias("missing_pct"),
        (F.lit(100.0) * F.col("zero_rows") / F.col("rows")).alias("zero_pct"),
        F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts")).cast("int").alias("duration_days"),
        "missing_rows",
        "zero_rows",
    )


def rule_flags(rules: QualityRules = QualityRules()) -> dict[str, Column]:
    return {
        "by_missing": F.col("missing_pct") >= rules.max_missing_pct,
        "by_zero": F.col("zero_pct") >= rules.max_zero_pct,
        "by_duration": F.col("duration_days") < rules.min_days,
    }


def rejected_meters(metrics: DataFrame, rules: QualityRules = QualityRules(),
                    keys: tuple[str, ...] = ("unique_id",)) -> DataFrame:
    """Meters failing any rule, once each, with which rules hold."""
    flags = rule_flags(rules)
    flagged = metrics.select(*keys, *[c.alias(n) for n, c in flags.items()])
    return flagged.where(F.col("by_missing") | F.col("by_zero") | F.col("by_duration"))


WORST_LISTS = (
    ("missing_pct", False),
    ("zero_pct", False),
    ("duration_days", True),
)


def worst_meters(metrics: DataFrame, k: int = 25) -> DataFrame:
    """Top-k lists: most missing, most zeros, shortest span; ties by unique_id.

    Each list is a distributed top-k (``orderBy(...).limit(k)``); ranks are then
    numbered within the (at most 3k) kept rows, partitioned by list.
    """
    parts = []
    for metric, ascending in WORST_LISTS:
        order = F.col(metric).asc() if ascending else F.col(metric).desc()
        top = metrics.orderBy(order, F.col("unique_id").asc()).limit(k)
        parts.append(top.select(F.lit(metric).alias("metric"), "unique_id",
                                F.col(metric).cast("double").alias("value")))
    lists = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("metric").orderBy(
        F.when(F.col("metric") == "duration_days", F.col("value")).otherwise(-F.col("value")),
        F.col("unique_id"),
    )
    return lists.select("metric", F.row_number().over(w).cast("int").alias("rank"), "unique_id", "value")


def quality_report(metrics: DataFrame, worst: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per meter: metrics, rule flags, rejection and its rank in each worst list (NULL outside)."""
    ranks = worst.groupBy("unique_id").agg(
        F.max(F.when(F.col("metric") == "missing_pct", F.col("rank"))).alias("missing_rank"),
        F.max(F.when(F.col("metric") == "zero_pct", F.col("rank"))).alias("zero_rank"),
        F.max(F.when(F.col("metric") == "duration_days", F.col("rank"))).alias("duration_rank"),
    )
    flags = rule_flags(rules)
    # ``ranks`` holds at most 3 * k rows, a size bound that makes broadcasting safe.
    joined = metrics.join(F.broadcast(ranks), "unique_id", "left")
    return joined.select(
        "unique_id", "rows", "missing_pct", "zero_pct", "duration_days",
        *[c.alias(n) for n, c in flags.items()],
        (flags["by_missing"] | flags["by_zero"] | flags["by_duration"]).alias("rejected"),
        "missing_rank", "zero_rank", "duration_rank",
    )


def drop_bad_meters(readings: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every row of meters that are not rejected."""
    return readings.join(rejected.select("unique_id"), "unique_id", "left_anti").select(*readings.columns)


def weekday(ts: Column) -> Column:
    """Day of week of a timestamp (1 = Sunday .. 7 = Saturday)."""
    return F.dayofweek(ts)


def weekday_medians(readings: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Median of the non-missing y per meter and weekday (exact unless ``approx_accuracy``)."""
    valid = readings.where(F.col("y").isNotNull()).select("unique_id", weekday(F.col("timestamp")).alias("wd"), "y")
    if approx_accuracy:
        return valid.groupBy("unique_id", "wd").agg(F.percentile_approx("y", 0.5, approx_accuracy).alias("median_y"))
    return exact_medians(valid, ["unique_id", "wd"], "y").withColumnRenamed("median", "median_y")


def impute_weekday_median(readings: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Fill each NULL y with its meter-weekday median; adds ``imputed``.

    Only rows with a missing value take part in the join; rows with a value
    pass straight through, so the heavy side of the join is the missing rows.
    """
    meds = weekday_medians(readings, approx_accuracy)
    cols = readings.columns
    present = readings.where(F.col("y").isNotNull()).select(*cols, F.lit(False).alias("imputed"))
    missing = readings.where(F.col("y").isNull()).withColumn("wd", weekday(F.col("timestamp")))
    filled = missing.join(meds, ["unique_id", "wd"], "left").select(
        *[F.col("median_y").alias("y") if c == "y" else F.col(c) for c in cols],
        F.col("median_y").isNotNull().alias("imputed"),
    )
    return present.unionByName(filled)


def flat_days(readings: DataFrame) -> DataFrame:
    """Meter-days whose non-missing values take exactly one distinct value."""
    days = readings.groupBy("unique_id", F.to_date("timestamp").alias("date")).agg(
        F.min("y").alias("lo"), F.max("y").alias("hi"), F.count(F.lit(1)).alias("rows")
    )
    return days.where(F.col("lo") == F.col("hi")).select("unique_id", "date", F.col("lo").alias("value"), "rows")


#: Flat days up to which every task gets all of them, so that the readings need not be shuffled.
FEW_FLAT_DAYS = 1 << 19


def drop_flat_days(readings: DataFrame, flat: DataFrame, stored: bool = False) -> DataFrame:
    """Every row whose (unique_id, date) is not a flat day.

    Only the flat days are held in memory; the readings pass by without being sorted,
    and without being shuffled if ``flat`` is a ``stored`` table of few days.
    """
    keyed = readings.withColumn("date", F.to_date("timestamp"))
    few = stored and flat.count() <= FEW_FLAT_DAYS
    held = flat.select("unique_id", "date").hint("broadcast" if few else "shuffle_hash")
    return keyed.join(held, ["unique_id", "date"], "left_anti").select(*readings.columns)


def clean_readings(readings: DataFrame, rules: QualityRules = QualityRules(),
                   metrics: DataFrame | None = None) -> DataFrame:
    """Metrics on raw rows, drop rejected meters, impute weekday medians, drop flat days.

    Returns reading columns plus ``imputed``.
    """
    if metrics is None:
        metrics = meter_quality_metrics(readings)
    kept = drop_bad_meters(readings, rejected_meters(metrics, rules))
    imputed = impute_weekday_median(kept)
    return drop_flat_days(imputed, flat_days(imputed))


def load_percentiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per meter (rank error about 1 / accuracy)."""
    valid = readings.where(F.col("y").isNotNull())
    agg = valid.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("y", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("unique_id", "readings", F.get("q", 0).alias("p10"), F.get("q", 1).alias("p50"),
                      F.get("q", 2).alias("p90"))


def quality_by_source(canonical: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per dataset: meters, rows, missing and zero shares over all rows, and rule rejections."""
    m = meter_quality_metrics(canonical, keys=("dataset", "unique_id"))
    flags = rule_flags(rules)
    flagged = m.select("dataset", "rows", "missing_rows", "zero_rows", *[c.alias(n) for n, c in flags.items()])
    agg = flagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("meters"),
        F.sum("rows").alias("rows"),
        F.sum("missing_rows").alias("missing_rows"),
        F.sum("zero_rows").alias("zero_rows"),
        F.count_if("by_missing").alias("rejected_missing"),
        F.count_if("by_zero").alias("rejected_zero"),
        F.count_if("by_duration").alias("rejected_duration"),
        F.count_if(F.col("by_missing") | F.col("by_zero") | F.col("by_duration")).alias("rejected"),
    )
    return agg.select(
        "dataset", "meters", "rows",
        (F.lit(100.0) * F.col("missing_rows") / F.col("rows")).alias("missing_pct"),
        (F.lit(100.0) * F.col("zero_rows") / F.col("rows")).alias("zero_pct"),
        "rejected_missing", "rejected_zero", "rejected_duration", "rejected",
    )


def meters_per_day_approx(canonical: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: approximate distinct reporting meters (HyperLogLog++) and the exact row count."""
    valid = canonical.where(F.col("y").isNotNull())
    return valid.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "dataset", "unique_id"), rsd).alias("meters"),
        F.count(F.lit(1)).alias("rows"),
    )
