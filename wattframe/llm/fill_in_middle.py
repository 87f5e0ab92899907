"""Fill-in-the-middle samples: documents cut in three, with the middle moved to the end.

Where a text is cut and which form it takes follow from a digest of its id, so
that every run gives the same samples.  The texts of a batch are one array of
bytes.  It is scanned for the cuts, and each cut adds a step to a difference
array whose running sum is the displacement of every byte; one scatter then
writes all samples of the batch.  The marks in a sample give the same
displacements back, and a gather restores the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import flat_bytes, read_documents
from wattframe.plans.shipping import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK_BYTES = 3
SEED = 1
#: Percentages of documents that are rearranged, and of those that begin with their suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
#: Bytes displaced at once, which bounds the memory of a task whatever the length of a text.
_BYTES_AT_ONCE = 1 << 20


def _as_texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _byte_positions(data: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Byte positions of the characters numbered ``chars`` (ascending) in UTF-8 ``data``; its end for later ones."""
    found, seen = np.full(len(chars), len(data)), 0
    for a in range(0, len(data), _BYTES_AT_ONCE):
        begins = np.flatnonzero(data[a : a + _BYTES_AT_ONCE] & 0xC0 != 0x80)
        low, high = np.searchsorted(chars, [seen, seen + len(begins)])
        found[low:high] = a + begins[chars[low:high] - seen]
        seen += len(begins)
    return found


def _displaced(size: int, starts: np.ndarray, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Ranges of the bytes 0 to ``size`` and where each byte belongs, if the piece from ``starts[i]`` goes to ``targets[i]``.

    Pieces are in order and may be empty.
    """
    steps = np.diff(targets - starts, prepend=0)
    shift = 0
    for a in range(0, size, _BYTES_AT_ONCE):
        b = min(a + _BYTES_AT_ONCE, size)
        low, high = np.searchsorted(starts, [a, b])
        shifts = np.zeros(b - a, np.int64)
        np.add.at(shifts, starts[low:high] - a, steps[low:high])
        shifts[0] += shift
        shifts = np.cumsum(shifts)
        shift = shifts[-1]
        yield slice(a, b), shifts + np.arange(a, b)


def _rearranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for texts, forms, *counts in batches:
        data, starts = flat_bytes(texts)
        n, prefix, middle = (c.to_numpy(zero_copy_only=False) for c in counts)
        first = _starts(n)[:-1] + prefix
        cuts = _byte_positions(data, np.column_stack([first, first + middle]).ravel()).reshape(-1, 2)
        pieces = np.column_stack([starts[:-1], cuts])
        lengths = np.diff(np.column_stack([pieces, starts[1:]]), axis=1)
        form = np.asarray(forms)
        marked = form != "plain"
        to = _starts(np.diff(starts) + 3 * MARK_BYTES * marked)
        before, after = lengths[:, 0], lengths[:, 2]
        targets = np.column_stack(
            [
                to[:-1] + MARK_BYTES * marked + (MARK_BYTES + after) * (form == "spm"),
                to[:-1] + 3 * MARK_BYTES * marked + before + after * marked,
                to[:-1] + MARK_BYTES * marked + (MARK_BYTES * marked + before) * (form != "spm"),
            ]
        )
        out = np.empty(to[-1], np.uint8)
        for at, target in _displaced(len(data), pieces.ravel(), targets.ravel()):
            out[target] = data[at]
        for mark, start in zip((PREFIX, MIDDLE, SUFFIX), targets[marked].T, strict=True):
            for k, byte in enumerate(mark.encode()):
                out[start - MARK_BYTES + k] = byte
        yield _as_texts(out, to)


def _mark_positions(data: np.ndarray, marked: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of the three marks, in the order of PREFIX, MIDDLE, SUFFIX, in each of the ``marked`` samples."""
    found = []
    for mark in (PREFIX, MIDDLE, SUFFIX):
        a, b, c = mark.encode()
        places = [np.zeros(0, np.int64)]
        for low in range(0, len(data), _BYTES_AT_ONCE):
            part = data[low : low + _BYTES_AT_ONCE + MARK_BYTES - 1]
            places.append(low + np.flatnonzero((part[:-2] == a) & (part[1:-1] == b) & (part[2:] == c)))
        place = np.concatenate(places)
        # plain texts may contain marks, and one may seem to lie across the border of two texts
        sample = np.searchsorted(starts, place, side="right") - 1
        found.append(place[marked[sample] & (place + MARK_BYTES <= starts[sample + 1])])
    return np.column_stack(found)


def _restored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for samples, forms in batches:
        data, starts = flat_bytes(samples)
        form = np.asarray(forms)
        marked = form != "plain"
        sources = np.repeat(starts[:-1, None], 3, axis=1)
        lengths = np.column_stack([np.diff(starts), np.zeros((len(form), 2), np.int64)])
        marks = _mark_positions(data, marked, starts)
        sources[marked] = marks + MARK_BYTES
        # a piece ends at the mark after it, or with the sample
        ends = np.column_stack([marks, starts[1:][marked]])
        following = np.where((form[marked] == "spm")[:, None], [1, 3, 0], [2, 3, 1])
        lengths[marked] = np.take_along_axis(ends, following, axis=1) - sources[marked]
        pieces = _starts(lengths.ravel())
        out = np.empty(pieces[-1], np.uint8)
        for at, source in _displaced(len(out), pieces[:-1], sources.ravel()):
            out[at] = data[source]
        yield _as_texts(out, pieces[::3])


def restored_text(sample: Column | str, form: Column | str) -> Column:
    """The text that a sample of :func:`fill_in_middle` was made from."""
    return F.arrow_udf(_restored, "string")(sample, form)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """One row per document: ``id_col``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``sample``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain``: the text as it is, with null counts.  Empty texts and texts that
    contain a mark stay plain.  Null texts count as empty.  Rows with equal ids
    and lengths are cut alike, and a null id counts as an empty string.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    cut = lambda k: draw(k) % (F.col("n") + 1)
    plain = (F.col("n") == 0) | (draw(2) % 100 >= REARRANGED_PERCENT)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(mark))
    drawn = (
        rows.withColumns({"digest": digest, "n": F.char_length("text").cast("long")})
        .withColumns({"a": cut(0), "b": cut(1)})
        .withColumn("form", F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    )
    is_plain = F.col("form") == "plain"
    prefix, middle = F.when(is_plain, F.col("n")).otherwise(F.least("a", "b")), F.when(is_plain, 0).otherwise(F.abs(F.col("a") - F.col("b")))
    sample = F.arrow_udf(_rearranged, "string")("text", "form", "n", prefix, middle.cast("long"))
    return drawn.select(
        F.col("id").alias(id_col),
        "n",
        "form",
        F.when(~is_plain, prefix).alias("prefix_chars"),
        F.when(~is_plain, middle).cast("long").alias("middle_chars"),
        sample.alias("sample"),
    )


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the sample of every document, and of the text restored from it."""
    samples = fill_in_middle(read_documents(spark, data_dir))
    return samples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("sample", 256).alias("output_sha256"),
        F.sha2(restored_text("sample", "form"), 256).alias("restored_sha256"),
    )
