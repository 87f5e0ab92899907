"""Forecasting a meter's next daily load profile.

A day is forecast as the meter's typical recent day: in every slot the median of
its last 28 complete days.  Loads have rare high peaks, which a median leaves
out and a mean would spread over all days.  A table of typical days is all that
is needed to forecast days that have not been delivered yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_DAYS = 8
RECENT_DAYS = 28


def forecast_targets(profiles: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """The last complete day of each meter that has at least ``min_days`` of them."""
    days = profiles.groupBy("unique_id").agg(F.count(F.lit(1)).alias("days"), F.max("date").alias("target"))
    return days.where(F.col("days") >= min_days).select("unique_id", "target")


def readings_before(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Readings of the targets' meters that are dated before the target day."""
    kept = readings.join(targets, "unique_id").where(F.to_date("timestamp") < F.col("target"))
    return kept.select(*readings.columns)


def typical_days(profiles: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per meter ``typical``, the median of each slot over its last complete days, and ``last_day``."""
    latest_first = Window.partitionBy("unique_id").orderBy(F.col("date").desc())
    recent = profiles.withColumn("age", F.row_number().over(latest_first)).where(F.col("age") <= recent_days)
    slots = recent.select("unique_id", "date", F.posexplode("v").alias("slot", "y"))
    medians = slots.groupBy("unique_id", "slot").agg(F.median("y").alias("y"), F.max("date").alias("last_day"))
    # one value per slot of a day
    whole = medians.groupBy("unique_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "y"))).alias("slots"), F.max("last_day").alias("last_day"))
    return whole.select("unique_id", "last_day", F.col("slots.y").alias("typical"))


def _abs_error(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, x: s + x)


def compared_forecasts(typical: DataFrame, targets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Target days with forecast and actual profile, and the error beside that of repeating the complete day before."""
    previous = F.lag("v").over(Window.partitionBy("unique_id").orderBy("date"))
    actual = profiles.select("unique_id", F.col("date").alias("target"), F.col("v").alias("actual"),
                             previous.alias("previous"))
    forecasts = targets.join(typical.select("unique_id", F.col("typical").alias("forecast")), "unique_id")
    return forecasts.join(actual, ["unique_id", "target"]).select(
        "unique_id", F.col("target").alias("date"), "forecast", "actual",
        _abs_error("forecast", "actual").alias("abs_error"), _abs_error("previous", "actual").alias("naive_error"))
