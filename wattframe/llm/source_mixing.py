"""Mixing a corpus to target weights by hierarchical token budgets.

Documents form a tree of domains, languages and sources.  The corpus budget is
divided among the domains by weight, each domain's among its languages, and each
language's among its sources.  No node gets more than its documents can give in
the allowed number of epochs; what a node cannot use goes to its siblings first,
and only what a whole family cannot use reaches the level above.

Each source then repeats its documents in full epochs and fills the rest of its
budget with a prefix of one more epoch, in an order drawn from a seed.  The end
of the prefix is found from token sums over ranges of that order, so that no
source, however large, is sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import WORD_PATTERN, read_documents, stored

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 3
SEED = 17
#: The order of an epoch is cut into 2 ** RANGE_BITS ranges.
RANGE_BITS = 12
#: Relative weights among siblings; whatever is not named weighs 1.
WEIGHTS = {"domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 3.0}}
CRAWLED_SOURCES = ("src0",)


def source_domain(source: str = "source") -> Column:
    """The domain of a source: the crawl or the curated collections."""
    return F.when(F.col(source).isin(*CRAWLED_SOURCES), "crawl").otherwise("curated")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
    return weight


def token_budgets(
    leaves: DataFrame, total: Column, weights: Mapping[str, Mapping[str, float]], max_epochs: int
) -> DataFrame:
    """``leaves`` (LEVELS and ``tokens``) with each one's ``budget``, at most ``max_epochs`` times its tokens."""
    nodes = leaves.withColumn("budget", total.cast("double"))
    for depth, level in enumerate(LEVELS):
        parent = [F.col(c) for c in LEVELS[:depth]] or [F.lit(0)]
        keys = LEVELS[: depth + 1]
        children = nodes.groupBy(*keys).agg(
            (F.sum("tokens") * max_epochs).cast("double").alias("_room"), F.first("budget").alias("_given")
        )
        children = children.withColumn("_weight", _weight(level, weights))
        # children that need the least for their weight are filled first; the others share what is left
        # at one rate, which the first of them gives and none after it exceeds
        fill = Window.partitionBy(*parent).orderBy(F.col("_room") / F.col("_weight"), *keys)
        full = F.coalesce(F.sum("_room").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("_rate", (F.col("_given") - full) / rest)
        level_rate = F.max(F.when(F.col("_rate") * F.col("_weight") < F.col("_room"), F.col("_rate")))
        children = children.withColumn("_share", level_rate.over(Window.partitionBy(*parent)))
        share = F.least("_room", F.coalesce(F.col("_share") * F.col("_weight"), F.col("_room")))
        children = children.select(*keys, share.alias("_budget"))
        nodes = nodes.join(children, list(keys)).withColumn("budget", F.col("_budget")).drop("_budget")
    return nodes


def _order(seed: int) -> Column:
    """Place of a document in its source's next epoch: 63 bits drawn from the seed, the epoch and its id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full_epochs", "id"), 1)


def mixed(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` in the target mixture: each row once per epoch that takes it, with its number in ``epoch``.

    ``docs`` has the columns ``lang`` and ``source``.  Tokens are counted as
    words; ``total_tokens`` defaults to the words of the whole input, and a
    source's documents exceed its budget by none.  Null languages and sources
    are families of their own.  Texts without words are taken with the full
    epochs only, or with the prefix that they fall in.  Rows that repeat an id
    are taken together.  A column ``epoch`` of ``docs`` is replaced.
    """
    named = {"domain": source_domain(), "lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit(""))}
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = stored(
        docs.select(*(c.alias(k) for k, c in named.items()), F.col(id_col).alias("id"), F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("tokens")),
        "document_sizes",
    )
    leaves = stored(sized.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "source_sizes")
    total = F.lit(total_tokens if total_tokens is not None else leaves.agg(F.sum("tokens")).first()[0] or 0)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1)
    plan = stored(
        token_budgets(leaves, total, weights, max_epochs).select(
            *LEVELS, full.cast("int").alias("full_epochs"), (F.col("budget") - full * F.col("tokens")).alias("rest")
        ),
        "source_budgets",
    )
    placed = sized.join(plan, list(LEVELS)).withColumn("place", _order(seed))
    placed = placed.withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    ranges = placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("in_range"))
    before = F.sum("in_range").over(Window.partitionBy(*LEVELS).orderBy("range")) - F.col("in_range")
    # the one range of a source in which its prefix ends
    last = stored(
        ranges.withColumn("before", before)
        .where("before <= rest AND before + in_range > rest")
        .select(*LEVELS, "range", "before"),
        "last_ranges",
    )
    inside = placed.join(last, [*LEVELS, "range"]).withColumn(
        "until", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place", "id"))
    )
    ends = inside.groupBy(*LEVELS).agg(F.min(F.when(F.col("until") > F.col("rest"), F.col("place"))).alias("end"))
    cuts = stored(plan.join(ends, list(LEVELS), "left").select(*(F.col(c).alias(f"_{c}") for c in LEVELS), "full_epochs", "end"), "source_cuts")
    # the documents' own columns are kept apart, whatever their names
    kept = [c for c in docs.columns if c != "epoch"]
    keyed = docs.select(F.struct(*kept).alias("doc"), F.col(id_col).alias("id"), *(c.alias(k) for k, c in named.items()))
    keyed = keyed.join(cuts, [F.col(k) == F.col(f"_{k}") for k in LEVELS])
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full_epochs", "id"), 1)
    epochs = F.col("full_epochs") + F.when(place < F.col("end"), 1).otherwise(0)
    return keyed.where(epochs > 0).select("doc.*", F.explode(F.sequence(F.lit(1), epochs)).alias("epoch"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the target mixture, by epoch."""
    return mixed(read_documents(spark, data_dir)).select("doc_id", source_domain().alias("domain"), "lang", "source", "epoch")
