"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.shared import stored


def _with_least_neighbour(directed: DataFrame) -> DataFrame:
    """Adds ``low``: the smallest of each ``u`` and its neighbours ``v``."""
    low = directed.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return directed.join(low, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    moved = _with_least_neighbour(links)
    return (
        moved.where("v <> low")
        .select(F.col("v").alias("u"), F.col("low").alias("v"))
        .union(moved.select("u", F.col("low").alias("v")))
        .distinct()
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of ``node`` and ``component``, the smallest node it is connected with.

    ``links`` joins the nodes in columns ``a`` and ``b``, which must be of one
    type; nulls and links of a node with itself are left out.  Nodes that are
    their component's smallest have no row.  Each round is stored in the shared
    folder, and the rounds grow with the logarithm of the number of nodes.
    """
    now = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    state = None
    while True:
        # the link table as a multiset, in two numbers
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 32))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
        now = stored(_small_star(_large_star(now)), "links")
