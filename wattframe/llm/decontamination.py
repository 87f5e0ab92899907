"""Finding benchmark items inside documents by greedy string tiling.

Documents and items are cut into tokens (runs of letters and digits, in lower
case).  Every five-token seed of an item is joined with the equal seeds of the
documents.  For each document and item that share seeds, the longest run of
matching tokens not covered yet is marked as a tile, again and again, as in
greedy string tiling by running Karp-Rabin matching: a run of matching seeds in
both texts is a match of that many tokens and four more.  An item counts as
leaked if tiles cover enough of it; their order does not matter, so rearranged
passages are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattframe.llm.shared import read_documents
from wattframe.plans.shipping import ship_package

SEED_TOKENS = 5
MIN_COVERAGE = 0.8
#: Up to this many seeds of items are sent to every task; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000
#: Scripts written without spaces between words: Thai to Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: A run of letters and digits, or one character of an unspaced script.
_TOKEN = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _seed_hashes(text: str | None, size: int) -> np.ndarray:
    """Rolling polynomial hashes of every run of ``size`` tokens."""
    tokens = _TOKEN.findall(text.lower()) if text else []
    n = len(tokens) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hashed = np.fromiter((xxh3_64_intdigest(t) for t in tokens), np.uint64, len(tokens))
    seeds = np.zeros(n, np.uint64)
    for k in range(size):
        seeds = (seeds ^ (seeds >> np.uint64(31))) * _MULTIPLIER + hashed[k : k + n]
    return seeds.astype(np.int64)


def _seeded(size: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [_seed_hashes(t.as_py(), size) for t in batch.column(1)]
            lengths = [len(f) for f in found]
            if sum(lengths):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids, lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                        pa.array(np.concatenate(found)),
                    ],
                    ["id", "at", "seed"],
                )

    return seeds


def seeds_of(texts: DataFrame, id_col: str, text_col: str, size: int = SEED_TOKENS) -> DataFrame:
    """``id``, ``at`` and ``seed`` of every run of ``size`` tokens; shorter texts have none."""
    ship_package(texts.sparkSession)
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.where("id IS NOT NULL").mapInArrow(_seeded(size), "id long, at int, seed long")


def tiles(doc_at: np.ndarray, item_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (document position, item position, tokens) from the positions of matching seeds, repeats included."""
    away, item_at = np.unique(np.column_stack([doc_at - item_at, item_at]), axis=0).T
    doc_at = away + item_at
    step = (np.diff(item_at) == 1) & (np.diff(doc_at) == 1)
    first = np.flatnonzero(np.append(True, ~step))
    lengths = np.diff(np.append(first, len(doc_at))) + size - 1
    waiting = [(int(n), int(d), int(i)) for n, d, i in zip(lengths, doc_at[first], item_at[first], strict=True)]
    used_doc: set[int] = set()
    used_item: set[int] = set()
    chosen = []
    while waiting:
        waiting.sort(key=lambda m: (-m[0], m[1], m[2]))
        longest, shorter = waiting[0][0], []
        for n, d, i in waiting:
            # what is left of a match between tiles that were marked before
            free = [k for k in range(n) if d + k not in used_doc and i + k not in used_item]
            if len(free) == n and n == longest:
                chosen.append((d, i, n))
                used_doc.update(range(d, d + n))
                used_item.update(range(i, i + n))
            elif free:
                cuts = np.flatnonzero(np.diff(free) > 1) + 1
                parts = (p for p in np.split(np.array(free), cuts) if len(p) >= size)
                shorter += [(len(p), d + int(p[0]), i + int(p[0])) for p in parts]
        waiting = shorter
    return chosen


def _tiled(size: int):
    def cover(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for doc_at, item_at in batches:
            found = [
                tiles(np.array(d.values, np.int64), np.array(i.values, np.int64), size)
                for d, i in zip(doc_at, item_at, strict=True)
            ]
            yield pa.StructArray.from_arrays(
                [pa.array([sum(t[2] for t in f) for f in found], pa.int64()), pa.array(map(len, found), pa.int64())],
                ["n_covered", "n_tiles"],
            )

    return cover


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
    size: int = SEED_TOKENS,
) -> DataFrame:
    """Rows ``id_col``, ``item_col``, ``n_tokens``, ``n_covered``, ``n_tiles``, ``coverage`` for each leak.

    Null and empty texts leak nothing, and items of fewer than ``size`` tokens
    are too short to be recognised.  Ids are longs; rows without one are left out.
    """
    item_seeds = seeds_of(items, item_col, text_col, size).select(F.col("id").alias("item"), F.col("at").alias("item_at"), "seed")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    n_tokens = item_seeds.groupBy("item").agg((F.max("item_at") + size).cast("long").alias("n_tokens"))
    shared = seeds_of(docs, id_col, text_col, size).join(item_seeds, "seed")
    # a group has the positions of one item in one document
    pairs = shared.groupBy("id", "item").agg(F.collect_list("at").alias("doc_at"), F.collect_list("item_at").alias("item_at"))
    # each matching seed covers at most all of its tokens: pairs that cannot reach the threshold are not tiled
    pairs = pairs.join(n_tokens, "item").where(F.size(F.array_distinct("item_at")) * size >= min_coverage * F.col("n_tokens"))
    tiled: Column = F.arrow_udf(_tiled(size), "n_covered long, n_tiles long")("doc_at", "item_at")
    covered = pairs.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_tokens", tiled.alias("tiled"))
    return (
        covered.select(id_col, item_col, "n_tokens", "tiled.*")
        .withColumn("coverage", F.col("n_covered") / F.col("n_tokens"))
        .where(F.col("coverage") >= min_coverage)
    )


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaked_items(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
