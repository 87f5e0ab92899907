"""Exact medians of groups of any size, without a buffer that grows with a group's values.

A quantile sketch of bounded size still holds every value of a group of up to
HELD_VALUES, and so gives its exact median.  For larger groups it gives two
values close around the median; the values between them are counted, and the
counts below the median tell which one it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.output import table_location, write_table

HELD_VALUES = 50_000


def exact_medians(rows: DataFrame, keys: list[str], value: str, held: int = HELD_VALUES) -> DataFrame:
    """``keys`` and ``median`` of the non-null ``value`` of each group; the mean of the middle two for an even count."""
    accuracy = 2 * held
    present = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("value"))
    # the middle two where every value is held, and bounds of them where the sketch is off by up to 1 / accuracy
    shares = [0.5, 0.5 + 1 / accuracy, max(0.5 - 2 / accuracy, 0.0), min(0.5 + 3 / accuracy, 1.0)]
    # many groups are sorted to be aggregated, and numbers that differ are sorted sooner than names that begin alike
    grouped = present.groupBy(F.xxhash64(*keys).alias("hash"), *keys)
    sketch = grouped.agg(F.count("*").alias("n"), F.percentile_approx("value", shares, accuracy).alias("q")).drop("hash")
    sketch = write_table(sketch, table_location(rows.sparkSession, "medians"))
    middle = lambda a, b: ((a + b) / 2).alias("median")
    small = sketch.where(F.col("n") < held).select(*keys, middle(F.get("q", F.lit(0)), F.get("q", F.lit(1))))
    large = sketch.where(F.col("n") >= held)
    if large.isEmpty():
        return small

    bounds = large.select(*keys, "n", F.get("q", F.lit(2)).alias("low"), F.get("q", F.lit(3)).alias("high"))
    # all values below the lower bound are one null
    inside = present.join(bounds, keys).where("value <= high").withColumn("value", F.when(F.col("value") >= F.col("low"), F.col("value")))
    counts = inside.groupBy(*keys, "n", "value").agg(F.count("*").alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()))
    ranked = counts.withColumn("upto", upto)
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("value")))
    exact = ranked.groupBy(*keys).agg(middle(at(F.ceil(F.col("n") / 2)), at(F.floor(F.col("n") / 2) + 1)))
    return small.unionByName(exact)
