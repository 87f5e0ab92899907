"""Heterogeneity: how the variance of a series changes, before and after a GARCH(1,1) fit.

Three passes over blocks of bounded length, which also hold the values before
them, choose the autoregression, the GARCH weights and the features.  Each pass
adds up a short array per series.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import volatility as V
from ..plans.shipping import ship_package

BLOCK = 1 << 14


def _summed(blocks: DataFrame, sums: Callable[[dict], np.ndarray]) -> DataFrame:
    """``unique_id`` and ``sums``: what the function gives for each block of a series, added up by element."""

    def per_block(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                values = sums(row)
                yield pd.DataFrame({"unique_id": row["unique_id"], "place": range(len(values)), "value": values})

    parts = blocks.mapInPandas(per_block, "unique_id string, place int, value double")
    added = parts.groupBy("unique_id", "place").agg(F.sum("value").alias("value"))
    return added.groupBy("unique_id").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("sums"))


def heterogeneity(z: DataFrame, size: int = BLOCK) -> DataFrame:
    """``arch_acf``, ``garch_acf``, ``arch_r2`` and ``garch_r2`` of each series without NULL.

    The series is whitened by the autoregression with the least information
    criterion, of any order up to 10 log10 N.  ``acf`` sums the first 12 squared
    autocorrelations of the squares of what remains, ``r2`` is the share of their
    variance explained by the 12 squares before; ``garch`` says that the values
    were first divided by the deviation that the likeliest GARCH(1,1) model of the
    grid expects.  Series that leave fewer than 27 values have NULL.
    """
    spark = z.sparkSession
    ship_package(spark)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    values = z.where("z IS NOT NULL").select("unique_id", "t", "z")
    lengths = values.groupBy("unique_id").agg(F.count("*").alias("n")).where(F.col("n") >= V.SHORTEST)
    # a value also belongs to the blocks that begin within REACH after it
    holders = F.sequence(F.floor((F.col("t") - 1) / size), F.floor((F.col("t") - 1 + V.REACH) / size))
    blocks = (
        values.withColumn("block", F.explode(holders))
        .repartition(tasks, "unique_id", "block")
        .groupBy("unique_id", "block")
        .agg(F.min("t").alias("t"), F.sort_array(F.collect_list(F.struct("t", "z")))["z"].alias("z"))
        .join(lengths, "unique_id")
        # past the end of a series there are only copies
        .where(F.col("block") * size < F.col("n"))
    )

    def own(row: dict) -> int:
        return row["block"] * size + 1 - row["t"]

    def remaining(row: dict) -> tuple[np.ndarray, int]:
        weights = np.asarray(row["weights"])
        return V.whitened(np.asarray(row["z"]), weights, row["variance"]), max(own(row) - len(weights), 0)

    def features(row: dict) -> np.ndarray:
        u, start = remaining(row)
        deviation = np.sqrt(1 + row["alpha"] * V.excesses(u**2, np.array([row["beta"]]))[:, 0])
        return np.concatenate([V.square_moments(u, start), V.square_moments(u / deviation, start)])

    def fitted(sums: pd.Series, n: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([V.autoregression(s, k) for s, k in zip(sums, n, strict=True)], columns=["weights", "variance"])

    def likeliest(sums: pd.Series) -> pd.DataFrame:
        pairs = V.grid()
        return pd.DataFrame([pairs[np.argmin(s)] for s in sums], columns=["alpha", "beta"])

    def described(sums: pd.Series) -> pd.DataFrame:
        found = [[f for half in np.split(s, 2) for f in V.square_features(half)] for s in sums]
        return pd.DataFrame(found, columns=["arch_acf", "arch_r2", "garch_acf", "garch_r2"], dtype="float64")

    def by_pandas(function: Callable, schema: str, *columns: str) -> Column:
        return F.pandas_udf(function, schema)(*columns)

    products = _summed(blocks, lambda row: V.lagged_products(np.asarray(row["z"]), own(row), V.highest_order(row["n"])))
    white = products.join(lengths, "unique_id").select(
        "unique_id", by_pandas(fitted, "weights array<double>, variance double", "sums", "n").alias("fit")
    ).select("unique_id", "fit.*")
    whitened = blocks.join(white, "unique_id")
    garch = _summed(whitened, lambda row: V.misfits(*remaining(row))).select(
        "unique_id", by_pandas(likeliest, "alpha double, beta double", "sums").alias("pair")
    ).select("unique_id", "pair.*")
    sums = _summed(whitened.join(garch, "unique_id"), features)
    found = by_pandas(described, "arch_acf double, arch_r2 double, garch_acf double, garch_r2 double", "sums")
    return sums.select("unique_id", found.alias("found")).select("unique_id", "found.*")
