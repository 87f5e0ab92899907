"""Near-duplicate documents by SimHash, searched by meeting in the middle.

Two fingerprints that differ in at most d bits have a point halfway between
them.  So every fingerprint emits the variants within half that distance, and
fingerprints that emit the same variant collide.  An odd d has no halfway point;
but fingerprints at an odd distance have an odd and an even number of set bits,
and then the even one takes the longer half of the way.  At least half of the
differing bits lie in one half of the word, so the longer half of the way needs
only flips within one 32-bit half.

Variants are shuffled by the other half of the word, their key.  Only flips
within the key have to be sent as rows; the remaining flips are applied where a
key's fingerprints have met, and only if there are several.

In a group that shares a variant every member is linked to one hub, a member at
most the shorter half away from the variant.  All of these links are true ones
and they connect the group, so its pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattframe.llm.components import connected_components
from wattframe.llm.shared import read_documents, stored
from wattframe.plans.shipping import ship_package

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingle hashes counted at once, which bounds the memory for very long texts.
_HASHES_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; a bit is set if over half of its shingles' hashes set it."""
    words = text.lower().split()  # on bytes: A-Z and the six ASCII white-space characters
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of the lower-cased word shingles of ``text``, as a long; null and wordless texts have 0."""
    ship_package(spark)

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(hashed, "long")(F.coalesce(text, F.lit("")).cast("binary"))


def _flips(bits: range, n: int) -> list[int]:
    """Every mask with ``n`` of ``bits`` set, as signed longs."""
    masks = (sum(1 << b for b in chosen) for chosen in combinations(bits, n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _longs(values: list[int]) -> Column:
    """An array literal, written as one text so that plans stay small."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")


def _balls(bits: range, radius: int) -> list[int]:
    return [m for n in range(radius + 1) for m in _flips(bits, n)]


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``fp``, ``hub``) of at most ``max_distance`` bits that connect whatever such links connect.

    ``fingerprints`` has one distinct long per row, in ``fp``.
    """
    short, long = max_distance // 2, (max_distance + 1) // 2
    low, high = range(BITS // 2), range(BITS // 2, BITS)
    found = None
    for key_bits, rest in ((low, high), (high, low)):
        key_mask = F.lit(sum(_flips(key_bits, 1)))
        sent = fingerprints.select(
            "fp", F.explode(_longs(_balls(key_bits, short))).alias("flip")
        )
        met = sent.withColumn("key", F.col("fp").bitwiseXOR(F.col("flip")).bitwiseAND(key_mask)).withColumn(
            "n", F.count("*").over(Window.partitionBy("key"))
        )
        # what is left of the way after the flips within the key
        gone = F.bit_count("flip")
        steps = F.coalesce(*(F.when(gone == n, _longs(_balls(rest, short - n))) for n in range(short + 1)))
        if long > short:
            longer = (F.bit_count("fp") % 2 == 0) & (gone == 0)
            steps = F.when(longer, _longs(_balls(rest, long))).otherwise(steps)
        variants = met.where("n > 1").select("key", "fp", "flip", F.explode(steps).alias("step"))
        variants = variants.withColumn("variant", F.col("fp").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("step")))
        is_near = gone + F.bit_count("step") <= short
        # the members are distinct and all lie near the variant, so there are at most a few thousand
        groups = variants.groupBy("key", "variant").agg(
            F.min(F.when(is_near, F.col("fp"))).alias("hub"), F.collect_list("fp").alias("members")
        )
        links = groups.where("size(members) > 1 AND hub IS NOT NULL").select(F.explode("members").alias("fp"), "hub")
        found = links if found is None else found.union(links)
    return found.where(
        (F.col("fp") != F.col("hub")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_distance)
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: ``id_col``, ``fp`` (long) and ``component_id``, the smallest id linked with it.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits, directly or through others.  Texts without words share fingerprint 0.
    A null id keeps its row; a group in which every id is null has a null component.
    """
    hashed = stored(
        docs.select(F.col(id_col).alias("id"), simhash(docs.sparkSession, text_col, shingle_words).alias("fp")),
        "fingerprints",
    )
    first = hashed.groupBy("fp").agg(F.min("id").alias("first"))
    joined = connected_components(linked_fingerprints(first.select("fp"), max_distance), "fp", "hub")
    members = first.join(joined, first["fp"] == joined["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    of_fingerprint = members.join(least, "component").select("fp", "component_id")
    return hashed.join(of_fingerprint, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id")
