"""Removing passages that repeat earlier text, by doubling the length of repeated windows.

A window of n words can only repeat if the half-length windows inside it do.  So
the search starts at half the length: of the half-length windows in each full
one, the one with the smallest hash stands for it (its anchor), which is the same
one wherever the passage occurs and cuts the windows to compare to a fraction.
Anchors that occur once are dropped; only the windows around repeated anchors are
extended to twice the length and compared, by two 64-bit hashes of all their
words.  Longer repeats are unions of windows of the full length, so no further
doubling is needed to remove them.

Texts in one batch are compared before anything is shuffled: a window seen
earlier in the batch is settled there, so a passage that millions of documents
share reaches the shuffle once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wattframe.llm.shared import read_documents
from wattframe.plans.shipping import ship_package

WINDOW_WORDS = 20
#: Words compared at once within a batch, which bounds the memory of a task.
_WORDS_AT_ONCE = 1_000_000
_PRIMES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

_FOUND = "anchor long, doc long, start int, n int"
_EXTENDED = "first long, second long, doc long, start int, n int"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences made of two parts, from the parts' hashes."""
    h = left * _PRIMES[0] + (right ^ (right >> np.uint64(29))) * _PRIMES[1]
    h ^= h >> np.uint64(32)
    return h * _PRIMES[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` of the hashed ``words``, built by doubling."""
    power, length, result, done = words, 1, None, 0
    while True:
        if size & length:
            if result is None:
                result = power
            else:
                n = len(words) - done - length + 1
                result = _join(result[:n], power[done : done + n])
            done += length
        length *= 2
        if length > size:
            return result
        power = _join(power[: -(length // 2)], power[length // 2 :])


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the runs that begin where ``breaks`` is true."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def _compare(docs: list[tuple[int, np.ndarray]], size: int) -> pa.RecordBatch | None:
    """Windows of some texts: the repeated ones settled (no anchor), the others by anchor."""
    half = size // 2
    span = size - half + 1
    parts = []
    for doc, words in docs:
        if len(words) < size:
            continue
        small, full = window_hashes(words, half), window_hashes(words, size)
        inner = np.lib.stride_tricks.sliding_window_view(small, span)[: len(full)]
        at = np.arange(len(full)) + inner.argmin(axis=1)
        parts.append((np.full(len(full), doc), np.arange(len(full)), full, small[at].astype(np.int64), at))
    if not parts:
        return None
    doc, start, full, anchor, at = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((start, doc, full))
    leads = np.append(True, full[order[1:]] != full[order[:-1]])
    first = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    again = np.empty(len(full), bool)
    # a row that is delivered twice does not repeat itself
    again[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    # neighbours that share their anchor, or are settled alike, make one row
    joined = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1) & (again[1:] == again[:-1]) & (again[1:] | (at[1:] == at[:-1]))
    first, n = _runs(np.append(True, ~joined))
    settled = again[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor[first], mask=settled),
            pa.array(doc[first]),
            pa.array(start[first].astype(np.int32)),
            pa.array(n.astype(np.int32)),
        ],
        ["anchor", "doc", "start", "n"],
    )


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _compared(size: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text.as_py().split()  # on bytes: the six ASCII white-space characters
                waiting.append((doc, _hashed(words)))
                n += len(words)
                if n >= _WORDS_AT_ONCE:
                    if found := _compare(waiting, size):
                        yield found
                    waiting, n = [], 0
        if found := _compare(waiting, size):
            yield found

    return compare


def full_hashes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of every window of the hashed ``words``, which rarely collide for the same windows."""
    return window_hashes(words, size), window_hashes(_join(words, words), size)


def _extended(size: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(i) for i in range(3)), strict=True):
                if not runs.is_valid:
                    continue
                start, n, settled = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                open_start, open_n = start[~settled], n[~settled]
                at = np.repeat(open_start, open_n) + np.arange(open_n.sum()) - np.repeat(open_n.cumsum() - open_n, open_n)
                hashes = full_hashes(_hashed(text.as_py().split()), size) if len(at) else (np.zeros(0, np.uint64),) * 2
                none = pa.nulls(int(settled.sum()), pa.int64())
                starts = np.concatenate([at, start[settled]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.concat_arrays([pa.array(h[at].astype(np.int64)), none]) for h in hashes),
                        pa.array(np.full(len(starts), doc.as_py(), np.int64)),
                        pa.array(starts),
                        pa.array(np.concatenate([np.ones(len(at), np.int32), n[settled]])),
                    ],
                    ["first", "second", "doc", "start", "n"],
                )

    return extend


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Runs (``doc``, ``start``, ``n``) of windows whose words also start earlier.

    Earlier is a smaller ``doc``, or the same one and a smaller start; ``docs``
    has longs or nulls in ``doc``, one text for each, and UTF-8 bytes in ``text``.
    """
    ship_package(docs.sparkSession)
    windows = docs.where("doc IS NOT NULL").select("doc", "text").mapInArrow(_compared(size), _FOUND)
    # settled rows have no anchor; they are dealt by document so that they do not meet in one task
    dealt = F.coalesce("anchor", F.xxhash64("doc")).alias("anchor")
    windows = windows.select(dealt, "doc", "start", "n", F.col("anchor").isNull().alias("settled"))
    met = windows.withColumn("others", F.count("*").over(Window.partitionBy("anchor"))).where("settled OR others > 1")
    compared = with_runs(docs, met, "start", "n", "settled").mapInArrow(_extended(size), _EXTENDED)
    compared = compared.select(F.coalesce("first", F.xxhash64("doc")).alias("first"), "second", "doc", "start", "n")
    # rows delivered twice share a rank
    rank = F.dense_rank().over(Window.partitionBy("first", "second").orderBy("doc", "start"))
    return compared.withColumn("rank", rank).where("second IS NULL OR rank > 1").select("doc", "start", "n")


def with_runs(docs: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """``doc``, ``text`` and the array ``runs`` of what was found in each document, null if nothing was.

    Every call joins the same columns of all documents, so that one shuffle of the texts serves all calls.
    """
    runs = found.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return docs.select("doc", "text").join(runs, "doc", "left")


def _kept(size: int):
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            words_of, removed_of, digests = [], [], []
            for text, found in zip(texts, runs, strict=True):
                words = text.as_py().split()
                gone = np.zeros(len(words) + 1, np.int32)
                if found.is_valid:
                    start, n = np.array(found.values.field(0)), np.array(found.values.field(1))
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + n + size - 1, -1)
                covered = gone.cumsum()[:-1] > 0
                kept = [w for w, c in zip(words, covered.tolist(), strict=True) if not c] if covered.any() else words
                words_of.append(len(words))
                removed_of.append(len(words) - len(kept))
                digests.append(b" ".join(kept))
            yield pa.StructArray.from_arrays(
                [pa.array(words_of, pa.int64()), pa.array(removed_of, pa.int64()), pa.array(digests, pa.binary()).cast(pa.string())],
                ["n_words", "n_removed", "kept_text"],
            )

    return keep


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed if a window of ``size`` words covers it whose words also
    start earlier in the corpus.  Null texts have no words.  Ids are longs, one for
    each text; rows delivered twice count as one document and give the same result
    twice.  A document without an id is kept whole and compared with no other.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kept = F.arrow_udf(_kept(size), "n_words long, n_removed long, kept_text string")("text", "runs")
    found = with_runs(rows, repeated_windows(rows, size), "start", "n")
    return found.select(F.col("doc").alias(id_col), kept.alias("kept")).select(id_col, "kept.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining text of every document."""
    kept = without_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
