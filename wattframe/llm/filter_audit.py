"""How document filters interact: what each one removes alone, after others and in every order.

Most filters look at one text.  The exception removes texts that repeat an
earlier one, and only texts that may repeat are shuffled to find out:

1. every task counts the hashes of its texts in a sparse sketch, a counting
   Bloom filter, and the sketches are merged;
2. a text with a cell that was counted once is unique; the others are compared
   whole, and the smallest id of each distinct text is kept.

The filters that a document fails are the bits of a mask.  Documents are counted
by mask, and since every figure of the audit is a sum over these counts, all
orders of the filters come from one small table.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import read_documents, stored
from wattframe.plans.shipping import ship_package

#: Too short, repetitive, shouting, marked up, repeated.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that continue a character.
_CONTINUING = bytes(range(0x80, 0xC0))

#: Cells of the sketch per text, cells counted per text, and the most cells (one bit each reaches the tasks).
CELLS_PER_TEXT = 16
HASHES = 2
MOST_CELLS = 1 << 28
_SEGMENT_CELLS = 1 << 16


def _cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """The HASHES cells of each 64-bit hash, one row per hash."""
    h = hashes.view(np.uint64)
    return np.column_stack([(h >> np.uint64(32 * k)) & np.uint64(n_cells - 1) for k in range(HASHES)]).astype(np.int64)


def _counted(n_cells: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, n = np.unique(_cells(batch.column(0).to_numpy(), n_cells), return_counts=True)
            segments, first = np.unique(cells // _SEGMENT_CELLS, return_index=True)
            inside, n = (cells % _SEGMENT_CELLS).astype(np.uint16), np.minimum(n, 2).astype(np.uint8)
            parts = [[p.tobytes() for p in np.split(x, first[1:])] for x in (inside, n)]
            yield pa.RecordBatch.from_arrays([pa.array(segments), *(pa.array(p, pa.binary()) for p in parts)], ["segment", "cells", "n"])

    return count


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, cells, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total = counts.setdefault(segment, np.zeros(_SEGMENT_CELLS, np.uint8))
            at = np.frombuffer(cells, np.uint16)
            total[at] = np.minimum(total[at] + np.frombuffer(n, np.uint8), 2)
    for segment, total in counts.items():
        yield pa.RecordBatch.from_pydict({"segment": [segment], "repeated": [np.packbits(total > 1).tobytes()]})


def may_repeat(docs: DataFrame, text_col: str = "text") -> Column:
    """Whether a text of ``docs`` may occur more than once there: never false for one that does.

    The merged sketch takes two bytes per text on the driver and in each worker
    and 32 MB at most; beyond 16 million texts it clears fewer of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n_cells = min(MOST_CELLS, max(_SEGMENT_CELLS, 1 << math.ceil(math.log2(CELLS_PER_TEXT * docs.count() + 1))))
    sketches = docs.select(F.xxhash64(text_col)).mapInArrow(_counted(n_cells), "segment long, cells binary, n binary")
    merged = sketches.repartition("segment").mapInArrow(_merged, "segment long, repeated binary")
    bits = np.zeros((n_cells // _SEGMENT_CELLS, _SEGMENT_CELLS // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.segment] = np.frombuffer(row.repeated, np.uint8)
    sketch = spark.sparkContext.broadcast(bits.ravel())

    def look_up(hashes: pa.Array) -> pa.Array:
        cells = _cells(hashes.to_numpy(), n_cells)
        return pa.array((sketch.value[cells >> 3] << (cells & 7).astype(np.uint8) & 0x80 > 0).all(axis=1))

    return F.arrow_udf(look_up, "boolean")(F.xxhash64(text_col))


def _text_mask(text: bytes) -> int:
    """Bits of the filters that a text fails by itself."""
    words = text.split()  # on bytes: the six ASCII white-space characters
    n_chars = len(text.translate(None, _CONTINUING))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * n_chars,
        len(text.translate(None, MARKUP)) < len(text),
    )
    return sum(1 << k for k, f in enumerate(failed) if f)


def _text_masks(texts: pa.Array) -> pa.Array:
    return pa.array([_text_mask(t.as_py()) for t in texts], pa.int32())


def filter_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``part`` and ``mask``, whose bit k is set if it fails filter k.

    Null texts and parts count as empty.  A text is a repeat if a smaller id has
    the same one; rows with equal ids do not make each other repeats, and a row
    without an id is none.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    masked = rows.select(
        "doc_id", "part", F.arrow_udf(_text_masks, "int")(F.col("text").cast("binary")).alias("mask"), may_repeat(rows).alias("maybe"), "text"
    )
    # texts that are surely unique are not needed any more
    masked = stored(masked.withColumn("text", F.when(F.col("maybe"), F.col("text"))), "filter_masks")
    unique, maybe = masked.where("text IS NULL"), masked.where("text IS NOT NULL")
    # the first of each text is found again by its id, so that a text of many copies never meets in one task
    content = F.xxhash64("text").alias("content")
    first = maybe.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", content, F.lit(True).alias("first"))
    repeat = (F.col("first").isNull() & F.col("doc_id").isNotNull()).cast("int")
    compared = maybe.select("doc_id", "part", "mask", content).join(first, ["doc_id", "content"], "left")
    compared = compared.withColumn("mask", F.col("mask") + repeat * (1 << FILTERS.index("E")))
    return unique.select("doc_id", "part", "mask").union(compared.select("doc_id", "part", "mask"))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and ``mask``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, which are 1 or not; of
    several rows for a document, one with a 1 is enough.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    return masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic"))
    )


def filter_orders(counts: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``: what is kept, removed and lost when the step's filter is applied."""
    steps = [
        (order, k + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(f) for f in order[:k]))
        for order in map("".join, itertools.permutations(FILTERS))
        for k, name in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, own int, earlier int>>"
    listed = F.from_json(F.lit(str([{"filter_order": o, "step": s, "own": b, "earlier": e} for o, s, b, e in steps]).replace("'", '"')), schema)
    mask, own, earlier = F.col("mask"), F.col("own"), F.col("earlier")
    fails = mask.bitwiseAND(own) > 0
    reached = mask.bitwiseAND(earlier) == 0
    n_failed = F.bit_count(mask)
    # among the orders of all filters, each failed one comes first equally often
    shapley = math.factorial(len(FILTERS)) / n_failed
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    return (
        counts.select("*", F.inline(listed))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(reached & ~fails).alias("kept"),
            total(reached & fails).alias("removed"),
            total(~reached & fails).alias("redundant"),
            total(mask == own).alias("unique_fails"),
            total(reached & fails, "quality").alias("good_lost"),
            total(reached & fails, "toxic").alias("toxic_lost"),
            F.sum(F.when(fails, F.col("n") * shapley).otherwise(0)).cast("long").alias("shapley"),
        )
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the five filters over all documents, per source and order of the filters."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return filter_orders(mask_counts(filter_masks(read_documents(spark, data_dir)), labels))
