"""Reports by customer segment, from what the meter register says about each meter.

The register has several entries per meter, each valid from a date until the
next.  Meters without an entry belong to the segment NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quality import QualityRules, rule_flags

DIMENSIONS = ("tariff", "site_type", "region")


def latest_entries(register: DataFrame) -> DataFrame:
    """Each meter's entry with the latest start; of several, the one with the largest entry_id."""
    latest = F.max_by(F.struct(*DIMENSIONS), F.struct("valid_from", "entry_id"))
    return register.groupBy("unique_id").agg(latest.alias("entry")).select("unique_id", "entry.*")


def entry_periods(register: DataFrame) -> DataFrame:
    """The entry in force from ``valid_from`` until before ``until`` (NULL for the last one) of each meter."""
    latest = F.max_by(F.struct(*DIMENSIONS), "entry_id")
    entries = register.groupBy("unique_id", "valid_from").agg(latest.alias("entry"))
    until = F.lead("valid_from").over(Window.partitionBy("unique_id").orderBy("valid_from"))
    return entries.select("unique_id", "valid_from", until.alias("until"), "entry.*")


def with_entry_in_force(rows: DataFrame, register: DataFrame) -> DataFrame:
    """``rows`` with what the register says of their meter on their ``date``; NULL without an entry."""
    periods = entry_periods(register).withColumnRenamed("unique_id", "entry_of")
    in_force = (
        (F.col("unique_id") == F.col("entry_of"))
        & (F.col("date") >= F.col("valid_from"))
        & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    )
    return rows.join(periods, in_force, "left").select(*rows.columns, *DIMENSIONS)


def segment_quality(metrics: DataFrame, register: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Meters, rows, missing and zero shares and rejected meters per value of each dimension.

    ``metrics`` has one row per meter, so the readings are aggregated before they meet the register.
    """
    rejected = reduce(lambda a, b: a | b, rule_flags(rules).values())
    meters = metrics.withColumn("rejected", rejected).join(latest_entries(register), "unique_id", "left")
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in DIMENSIONS])
    return (
        meters.select("rows", "missing_rows", "zero_rows", "rejected", F.inline(segments))
        .groupBy("dimension", "segment")
        .agg(
            F.count(F.lit(1)).alias("meters"),
            F.sum("rows").alias("rows"),
            (F.lit(100.0) * F.sum("missing_rows") / F.sum("rows")).alias("missing_pct"),
            (F.lit(100.0) * F.sum("zero_rows") / F.sum("rows")).alias("zero_pct"),
            F.count_if("rejected").alias("rejected"),
        )
    )


def segment_load(features: DataFrame, profiles: DataFrame, register: DataFrame, slots: int = 48) -> DataFrame:
    """Per month and segment in force on the day: meters, days, mean daily features and the mean profile.

    ``features`` and ``profiles`` hold the same meter-days.  Their rows are
    stacked rather than joined, and the means skip the columns that a row lacks.
    """
    means = ["load_mean", "business_sum", "nonbusiness_sum", "peak_count"]
    days = features.select("unique_id", "date", *means).unionByName(
        profiles.select("unique_id", "date", "v"), allowMissingColumns=True)
    has_peak = F.when(F.col("peak_count").isNotNull(), (F.col("peak_count") > 0).cast("double"))
    return (
        with_entry_in_force(days, register)
        .groupBy(F.trunc("date", "month").alias("month"), *DIMENSIONS)
        .agg(
            F.countDistinct("unique_id").alias("meters"),
            F.count("v").alias("days"),
            *[F.avg(c).alias(f"avg_{c}") for c in means],
            F.avg(has_peak).alias("peak_day_share"),
            F.array(*[F.avg(F.get("v", F.lit(i))) for i in range(slots)]).alias("profile"),
        )
    )


def regional_peaks(rows: DataFrame) -> DataFrame:
    """Per region and month: when its meters together drew most, and how far their own peaks coincide with that.

    ``rows`` has ``region``, ``unique_id``, ``timestamp`` and ``y``.  The earliest of
    several equal peaks counts.  ``coincidence`` is the share of the common peak in
    the sum of the meters' own ones.
    """
    keyed = rows.where("y IS NOT NULL").withColumn("month", F.trunc("timestamp", "month"))
    loads = keyed.groupBy("region", "month", "timestamp").agg(F.sum("y").alias("load"), F.count("*").alias("meters"))
    highest = F.min_by(F.struct("timestamp", "load", "meters"), F.struct(-F.col("load"), "timestamp"))
    peaks = loads.groupBy("region", "month").agg(highest.alias("peak"))
    own = keyed.groupBy("region", "month", "unique_id").agg(F.max("y").alias("y")).groupBy("region", "month").agg(F.sum("y").alias("own"))
    own = own.withColumnsRenamed({"region": "own_region", "month": "own_month"})
    same = F.col("region").eqNullSafe(F.col("own_region")) & (F.col("month") == F.col("own_month"))
    return peaks.join(own, same).select(
        "region",
        "month",
        F.col("peak.timestamp").alias("peak_at"),
        F.col("peak.load").alias("peak_kwh"),
        F.col("peak.meters").alias("meters"),
        F.col("own").alias("own_peaks_kwh"),
        F.try_divide("peak.load", "own").alias("coincidence"),
    )
