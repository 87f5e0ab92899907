"""Fleet and per-meter summaries built on the daily tables.

All are grouped aggregates with partial (map-side) aggregation; the fleet-wide
ones reduce to a handful of rows, so their final stage is tiny whatever the
fleet size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_feature_summary(features: DataFrame) -> DataFrame:
    """Per meter and calendar month: complete days and means of key daily features."""
    month = F.trunc("date", "month").alias("month")
    return features.groupBy("unique_id", month).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("load_mean").alias("avg_load_mean"),
        F.avg("business_sum").alias("avg_business_sum"),
        F.avg("nonbusiness_sum").alias("avg_nonbusiness_sum"),
        F.avg(F.col("peak_count").cast("double")).alias("avg_peak_count"),
        F.avg(F.when(F.col("peak_count") > 0, 1.0).otherwise(0.0)).alias("peak_day_share"),
        F.avg(F.when(F.col("peak_count") > 0, F.col("longest_peak_duration_h"))).alias("avg_longest_peak_duration_h"),
    )


def fleet_peak_hour_histogram(peaks: DataFrame) -> DataFrame:
    """Peaks per hour of the day (by the whole part of their centre), all 24 hours present."""
    spark = peaks.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    per_hour = peaks.groupBy(F.floor("centre_h").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("peaks"), F.countDistinct("unique_id").alias("meters"))
    # 24 rows on both sides: a fixed size bound, so broadcasting is safe.
    joined = hours.join(F.broadcast(per_hour), "hour", "left").select(
        "hour",
        F.coalesce("peaks", F.lit(0)).cast("long").alias("peaks"),
        F.coalesce("meters", F.lit(0)).cast("long").alias("meters"),
    )
    total = F.sum("peaks").over(Window.partitionBy(F.lit(1)))
    return joined.select("hour", "peaks", "meters",
                         F.when(total > 0, F.col("peaks") / total).otherwise(F.lit(0.0)).alias("share"))


def sax_word_top_k(words: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent daily words with day and meter counts; ties by word (binary order)."""
    # Null words are dropped after counting: a filter before it would be pushed down into the
    # projections that build the word and repeat their expressions at every use.
    counts = words.groupBy("word").agg(
        F.count("word").alias("days"), F.countDistinct("unique_id").alias("meters")).where(F.col("days") > 0)
    top = counts.orderBy(F.col("days").desc(), F.col("word").asc()).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("days").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "days", "meters")


def weekday_weekend_profiles(profiles: DataFrame, slots: int = 48) -> DataFrame:
    """Per meter and day type, the mean of each slot over complete days.

    The element-wise mean is one grouped ``sum`` per slot, which Spark combines
    map-side, so no group is ever collected.
    """
    day_type = F.when(F.dayofweek("date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    sums = profiles.groupBy("unique_id", day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(F.get(F.col("v"), i)).alias(f"s{i}") for i in range(slots)],
    )
    profile = F.array(*[F.col(f"s{i}") / F.col("days") for i in range(slots)])
    out = sums.select("unique_id", "day_type", "days", profile.alias("profile"))
    return out.withColumn("profile_sum", F.aggregate("profile", F.lit(0.0), lambda a, x: a + x))
