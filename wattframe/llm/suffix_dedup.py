"""Removing byte strings that occur anywhere else, with sorted suffixes.

In a suffix array, equal strings of SPAN bytes are the first bytes of suffixes
next to each other.  Only suffixes that can begin alike have to be sorted
together, so the array is made in parts:

1. Every string of SPAN bytes contains a seed, its substring of SEED_BYTES with
   the least hash, and equal strings have equal seeds.  Strings around one seed
   of a text make a piece of at most twice their length.  Pieces whose seed
   occurs once are unique, and copies of a whole piece are repeats; both are
   settled by counting hashes, most of them before anything is shuffled.
2. What is left are the different pieces around equal seeds, mostly the borders
   of repeated passages.  They are dealt by seed, each task sorts their suffixes
   by the difference cover algorithm (:mod:`wattframe.llm.suffix_order`), and
   neighbours that agree in SPAN bytes are repeats.
3. Seeds with very many different pieces are not dealt to one task.  Their
   pieces are parted by the place of the seed within a string, and the strings of
   a part have a longer stretch in common, by which they are dealt like seeds.
   Groups that are still too large are parted again, at last into single strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import flat_bytes, read_documents, stored
from wattframe.llm.suffix_order import suffix_order
from wattframe.plans.shipping import ship_package

SPAN = 200
SEED_BYTES = 50
#: Bytes hashed at once, which bounds the memory of a task whatever the length of a text.
_BYTES_AT_ONCE = 1 << 20
#: Rows of one seed up to which its pieces are sorted in one task, and bytes sorted at once; the rows' pieces fit in these.
SORTED_ROWS = 1024
SORTED_BYTES = 1 << 19
#: Texts whose keys every task gets, so that only these texts are shuffled and not all.
FEW_TEXTS = 1 << 20
#: Bases of two independent polynomial hashes.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_PLACE_BITS = np.uint64(21)

_DOC = "first long, second long"
_FOUND = f"seed long, content long, copies int, {_DOC}, start int, n int"
_CUT = f"seed long, copies int, {_DOC}, start int, text binary"
_REPEATED = f"{_DOC}, start int, n int"
_PART = f"part long, content long, {_CUT}"
#: How many places of the seed make one part, round by round: a quarter of the places before, at last a single one.
PART_PLACES = (38, 10, 3, 1)


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    n = _BYTES_AT_ONCE + SPAN
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def _sums(data: np.ndarray, base: int) -> np.ndarray:
    codes = (data.astype(np.uint64) + np.uint64(1)) * _powers(base)[0][: len(data)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(29))


def _string_hashes(data: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hash of every string of ``size`` bytes."""
    sums = _sums(data, base)
    return _mixed((sums[size:] - sums[:-size]) * _powers(base)[1][: len(sums) - size])


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(data: np.ndarray, bounds: np.ndarray, offset: int) -> tuple[np.ndarray, ...] | None:
    """Seed, content hash, first string and number of strings of the pieces in the range of ``data`` from ``offset``."""
    part = data[offset : offset + _BYTES_AT_ONCE + SPAN - 1]
    n = len(part) - SPAN + 1
    seeds = _string_hashes(part, SEED_BYTES, _BASES[0])
    placed = (seeds >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)
    place = (_least_in_windows(placed, SPAN - SEED_BYTES + 1) & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    # strings that cross the end of a text do not count
    low, high = np.searchsorted(bounds, [offset + 1, offset + n + SPAN])
    ends, crossing = bounds[low:high] - offset, np.zeros(n + 1, np.int64)
    np.add.at(crossing, np.clip(ends - SPAN + 1, 0, n), 1)
    np.add.at(crossing, np.clip(ends, 0, n), -1)
    crosses = crossing.cumsum()[:-1] > 0
    begins = np.append(True, (place[1:] != place[:-1]) | (crosses[1:] != crosses[:-1]))
    first = np.flatnonzero(begins)
    length = np.diff(np.append(first, n))
    first, length = first[~crosses[first]], length[~crosses[first]]
    if not len(first):
        return None
    sums = _sums(part, _BASES[1])
    content = (sums[first + length + SPAN - 1] - sums[first]) * _powers(_BASES[1])[1][first] + length.astype(np.uint64)
    return seeds[place[first]], _mixed(content), first + offset, length


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts, with ``copies`` 0 for those that repeat one found before in the same range of bytes."""
    for batch in batches:
        keys = [batch.column(i).to_numpy() for i in range(2)]
        data, bounds = flat_bytes(batch.column(2))
        for offset in range(0, len(data) - SPAN + 1, _BYTES_AT_ONCE):
            pieces = _pieces(data, bounds, offset)
            if pieces is None:
                continue
            seed, content, first, n = pieces
            _, own, copies = np.unique(_mixed(seed) + content, return_index=True, return_counts=True)
            again = np.ones(len(seed), bool)
            again[own] = False
            # repeats that follow each other make one row
            where, length = first[again], n[again]
            joined = np.flatnonzero(np.append(True, where[1:] != where[:-1] + length[:-1])) if len(where) else where
            length = np.add.reduceat(length, joined) if len(where) else length
            starts = np.concatenate([first[own], where[joined]])
            doc = np.searchsorted(bounds, starts, side="right") - 1
            n_again = len(joined)
            # they are dealt by place, so that they do not meet in one task
            yield _table(
                seed=np.concatenate([seed[own], _mixed(where[joined].astype(np.uint64))]).view(np.int64),
                content=np.concatenate([content[own], np.zeros(n_again, np.uint64)]).view(np.int64),
                copies=np.concatenate([copies, np.zeros(n_again)]).astype(np.int32),
                first=keys[0][doc],
                second=keys[1][doc],
                start=(starts - bounds[doc]).astype(np.int32),
                n=np.concatenate([n[own], length]).astype(np.int32),
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces listed in ``found``."""
    for batch in batches:
        for first, second, _, text, found in zip(*batch.columns, strict=True):
            text = memoryview(text.as_buffer())
            seed, copies, start, n = (found.values.field(i) for i in range(4))
            cut = [bytes(text[a : a + k + SPAN - 1]) for a, k in zip(start.to_pylist(), n.to_pylist(), strict=True)]
            same = lambda key: np.full(len(cut), key.as_py())
            yield _table(seed=seed, copies=copies, first=same(first), second=same(second), start=start, text=pa.array(cut, pa.binary()))


def _agreeing(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the SPAN bytes from ``a`` and from ``b`` are equal."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    left = np.arange(len(a))
    for k in [*range(0, SPAN - 7, 8), SPAN - 8]:
        left = left[words[a[left] + k] == words[b[left] + k]]
    agree = np.zeros(len(a), bool)
    agree[left] = True
    return agree


def _repeated_in(pieces: pa.Table) -> pa.RecordBatch:
    """Strings of the single ``pieces`` that occur anywhere else among them, from the order of all suffixes."""
    data, bounds = flat_bytes(pieces["text"].combine_chunks())
    order = suffix_order(data.astype(np.uint64) + np.uint64(1))
    whole = np.zeros(len(data) + 1, np.int64)
    np.add.at(whole, bounds[:-1], 1)
    np.add.at(whole, bounds[1:] - SPAN + 1, -1)
    order = order[whole.cumsum()[order] > 0]
    same = np.flatnonzero(_agreeing(data, order[:-1], order[1:]))
    at = np.unique(np.concatenate([order[same], order[same + 1]]))
    piece = np.searchsorted(bounds, at, side="right") - 1
    single = pieces["copies"].to_numpy()[piece] == 1
    at, piece = at[single], piece[single]
    begins = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (piece[1:] != piece[:-1]))) if len(at) else at
    n = np.diff(np.append(begins, len(at)))
    at, piece = at[begins], piece[begins]
    taken = lambda c: pieces[c].to_numpy()[piece]
    start = taken("start") + at - bounds[piece]
    return _table(first=taken("first"), second=taken("second"), start=start.astype(np.int32), n=n.astype(np.int32))


def _sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts whole groups of pieces, which come in order of their seeds, as many as fit one suffix array."""
    waiting = None
    for batch in batches:
        more = pa.Table.from_batches([batch])
        waiting = more if waiting is None else pa.concat_tables([waiting, more])
        while waiting.num_rows:
            sizes = np.cumsum(pc.binary_length(waiting["text"]).to_numpy())
            fitting = int(np.searchsorted(sizes, SORTED_BYTES, side="right"))
            if fitting == waiting.num_rows:
                break
            seeds = waiting["seed"].to_numpy()
            last = int(np.searchsorted(seeds, seeds[fitting]))
            yield _repeated_in(waiting[:last])
            waiting = waiting[last:]
    if waiting is not None and waiting.num_rows:
        yield _repeated_in(waiting)


def _stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    sums = _sums(data, base)
    return (sums[end] - sums[start]) * _powers(base)[1][start] + (end - start).astype(np.uint64)


def _seed_places(data: np.ndarray, bounds: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where each piece in ``data`` has its seed: at the first occurrence that all strings of the piece hold."""
    size = np.diff(bounds)
    hashes = _string_hashes(data, SEED_BYTES, _BASES[0])
    piece = np.repeat(np.arange(len(size)), size)[: len(hashes)]
    last_string = bounds[1:] - SPAN
    at = np.flatnonzero((hashes == seed[piece]) & (np.arange(len(hashes)) >= last_string[piece]))
    return at[np.unique(piece[at], return_index=True)[1]]


def _parted(places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parts every piece into strings that have the seed within the same ``places``.

    ``part`` is a hash of the bytes that all strings with these places hold, so equal strings are in equal parts.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, SORTED_ROWS):
                some = batch.slice(low, SORTED_ROWS)
                data, bounds = flat_bytes(some.column("text"))
                own = {name: some.column(name).to_numpy() for name in ("seed", "copies", "first", "second", "start")}
                seed_at = _seed_places(data, bounds, own["seed"].view(np.uint64))
                # the place of the seed in the last and in the first string of each piece
                least, most = seed_at - (bounds[1:] - SPAN), seed_at - bounds[:-1]
                count = most // places - least // places + 1
                piece = np.repeat(np.arange(len(count)), count)
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + (least // places)[piece]
                low_place, high_place = number * places, np.minimum((number + 1) * places - 1, SPAN - SEED_BYTES)
                at = seed_at[piece]
                begin = at - np.minimum(high_place, most[piece])
                end = at - np.maximum(low_place, least[piece]) + SPAN
                shared = _stretch_hashes(data, at - low_place, at - high_place + SPAN, _BASES[0])
                taken = {name: values[piece] for name, values in own.items()}
                view = memoryview(data)
                yield _table(
                    part=_mixed(_mixed(shared) + number.astype(np.uint64)).view(np.int64),
                    content=_mixed(_stretch_hashes(data, begin, end, _BASES[1])).view(np.int64),
                    **taken | {"start": (taken["start"] + begin - bounds[:-1][piece]).astype(np.int32)},
                    text=pa.array([bytes(view[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                )

    return parts


def _crowded_out(pieces: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Repeated runs among the ``pieces`` of crowded seeds, and what is left of them in groups small enough to be sorted."""
    repeated, small = [], []
    for places in PART_PLACES:
        parts = stored(pieces.mapInArrow(_parted(places), _PART), "parted_pieces")
        if parts.isEmpty():
            break
        common = parts.groupBy("part").agg(F.count("*").alias("rows"), (F.min("content") != F.max("content")).alias("differ"))
        met = parts.join(common.where("rows > 1").select("part", "differ", (F.col("rows") > SORTED_ROWS).alias("crowded")), "part")
        place = F.struct("first", "second", "start", "seed", "text")
        distinct = met.groupBy("part", "content", "differ", "crowded").agg(F.sum("copies").cast("int").alias("copies"), F.min(place).alias("place"))
        # a piece with several copies is known to be repeated
        copied = met.where("copies = 1").join(distinct.where("copies > 1").select("part", "content"), ["part", "content"], "left_semi")
        repeated.append(copied.select("first", "second", "start", (F.octet_length("text") - (SPAN - 1)).alias("n")))
        differing = distinct.where("differ").select("part", "crowded", "copies", "place.*")
        small.append(differing.where("NOT crowded").select(F.col("part").alias("seed"), "copies", "first", "second", "start", "text"))
        pieces = differing.where("crowded").select("seed", "copies", "first", "second", "start", "text")
    return repeated, small


def _holding(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The texts that hold any of the stored ``pieces``, picked out where they are read if the pieces are in few texts."""
    keys = pieces.select("first", "second").distinct()
    return docs.join(F.broadcast(keys), ["first", "second"], "left_semi") if keys.count() <= FEW_TEXTS else docs


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs (``first``, ``second``, ``start``, ``n``) of strings of SPAN bytes that also start anywhere else.

    ``docs`` has ``id``, two longs that name a text, and ``text`` in UTF-8 bytes.
    """
    ship_package(docs.sparkSession)
    found = docs.select("first", "second", "text").mapInArrow(_found, _FOUND)
    common = (
        found.where("copies > 0")
        .groupBy("seed")
        .agg(F.count("*").alias("rows"), F.sum("copies").alias("total"), (F.min("content") != F.max("content")).alias("differ"))
        .where("total > 1")
        .select("seed", "differ", (F.col("rows") > SORTED_ROWS).alias("crowded"))
    )
    met = stored(found.join(common, "seed", "left").where("copies = 0 OR differ IS NOT NULL"), "repeated_pieces")

    differing = met.where("copies > 0 AND differ")
    place = F.struct("first", "second", "start", "n")
    pieces = differing.groupBy("seed", "content", "crowded").agg(F.sum("copies").cast("int").alias("copies"), F.min(place).alias("place"))
    copied = differing.join(pieces.where("copies > 1").select("seed", "content"), ["seed", "content"], "left_semi")
    settled = met.where("copies = 0 OR NOT differ").union(copied)

    listed = pieces.select("crowded", "seed", "copies", "place.*")
    cut = lambda some, texts=docs: with_found(texts, some, "seed", "copies", "start", "n").where("found IS NOT NULL").mapInArrow(_cut, _CUT)
    crowded = stored(listed.where("crowded"), "crowded_pieces")
    repeated, small = ([], []) if crowded.isEmpty() else _crowded_out(cut(crowded, _holding(docs, crowded)))
    by_seed = reduce(DataFrame.union, small, cut(listed.where("NOT crowded"))).repartition("seed").sortWithinPartitions("seed")
    return reduce(DataFrame.union, repeated, settled.select("first", "second", "start", "n")).union(by_seed.mapInArrow(_sorted_out, _REPEATED))


def with_found(docs: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with the array ``found`` of what was found in each text, null if nothing was.

    Every call joins the same columns of all documents, so that one shuffle of the texts serves all calls.
    """
    per_doc = found.groupBy("first", "second").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return docs.join(per_doc, ["first", "second"], "left")


def removed_spans(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes covered by the strings that begin at ``start`` and the ``n - 1`` bytes after."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + n + SPAN - 1)[order])
    begins = np.append(True, start[1:] > end[:-1])
    return start[begins], end[np.append(begins[1:], True)]


def _kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, lists in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(texts, lists, strict=True):
            data = text.as_py()
            if not found.is_valid:
                removed.append(0), spans.append(0), kept.append(data)
                continue
            start, end = removed_spans(*(found.values.field(i).to_numpy().astype(np.int64) for i in range(2)))
            edges = zip([0, *end.tolist()], [*start.tolist(), len(data)], strict=True)
            kept.append(b"".join(data[a:b] for a, b in edges))
            removed.append(int((end - start).sum())), spans.append(len(start))
        yield pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept_bytes"]
        )


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    A byte is removed if a string of SPAN bytes covers it that also starts
    anywhere else, in the same text or another; every occurrence goes, the first
    one too.  So all copies of a text of SPAN bytes or more lose everything, and
    so do rows delivered twice.  Null texts are empty.  What is kept may end
    within a character.  Ids need not be unique or set.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("first"), F.xxhash64(text).alias("second"), text.cast("binary").alias("text"))
    kept = F.arrow_udf(_kept, "n_removed long, n_spans long, kept_bytes binary")("text", "found")
    found = with_found(rows, repeated_strings(rows), "start", "n")
    return found.select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), kept.alias("kept")).select(
        id_col, "n_bytes", "kept.*"
    )


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is kept, of every document."""
    kept = without_repeated_strings(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
