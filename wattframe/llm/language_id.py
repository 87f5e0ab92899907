"""Language identification with bit-sliced Bloom filters over letter trigrams.

Training counts the trigrams of every labelled text and gives each language
those that are typical of it.  All languages share one set of Bloom filters laid
out as bit slices: a slot holds one bit per language, so that looking up a
trigram yields the mask of all languages that contain it.  A text is decided by
the per-language popcount of its trigrams' masks, corrected for the false
positives that each language's filter is expected to give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import read_documents
from wattframe.plans.shipping import ship_package

UNDETERMINED = "und"
#: A trigram counts for a language if it makes up this share of the language's trigrams,
#: so a language has at most 1 / MIN_SHARE of them and the filters' size is bounded,
MIN_SHARE = 2e-5
#: and if that share is at least this part of its share in the language that uses it most.
MIN_RELATIVE_SHARE = 0.25
SLOTS_PER_TRIGRAM = 8
PROBES = 3
_BATCH_CHARS = 2_000_000
_STRETCH = 1 << 18
_SPACE = 32
#: Odd 64-bit multipliers, one per probe.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@cache
def _letters() -> np.ndarray:
    """Code point -> its lower-case letter, or a space for anything that is no letter."""
    table = np.full(0x110000, _SPACE, np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def trigrams(text: str) -> Iterator[np.ndarray]:
    """The trigrams of letters and word ends in ``text``, three code points packed into each number.

    They come in stretches of at most ``_STRETCH``, so that a long text needs no long arrays.
    """
    for start in range(0, len(text), _STRETCH):
        end = start + _STRETCH
        around = (text[start - 1] if start else " ") + text[start:end] + (text[end : end + 1] or " ")
        c = _letters()[np.frombuffer(around.encode("utf-32-le"), np.uint32)]
        grams = (c[:-2] << np.uint64(42)) | (c[1:-1] << np.uint64(21)) | c[2:]
        yield grams[c[1:-1] != _SPACE]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of language, trigram and count; each holds what one stretch of texts adds."""

    def counted(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
            ["lang", "gram", "n"],
        )

    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1), strict=True):
            lang = lang.as_py()
            for grams in trigrams(text.as_py()):
                waiting.setdefault(lang, []).append(grams)
                sizes[lang] = sizes.get(lang, 0) + len(grams)
                if sizes[lang] > _BATCH_CHARS:
                    yield counted(lang, waiting.pop(lang))
                    sizes[lang] = 0
    for lang, parts in waiting.items():
        yield counted(lang, parts)


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[b, slot]`` has the bits of languages 8b to 8b + 7; ``fill`` the share of set slots per language."""

    languages: list[str]
    slices: np.ndarray
    fill: np.ndarray

    @classmethod
    def build(cls, languages: list[str], members: list[np.ndarray]) -> LanguageFilters:
        n = max([1, *map(len, members)])
        slots = 1 << int(np.ceil(np.log2(n * SLOTS_PER_TRIGRAM)))
        slices = np.zeros(((len(languages) + 7) // 8, slots), np.uint8)
        for k, grams in enumerate(members):
            for probe in _probes(grams, slots):
                slices[k // 8, probe] |= np.uint8(1 << k % 8)
        fill = np.array([np.mean(slices[k // 8] >> (k % 8) & 1) for k in range(len(languages))])
        return cls(languages, slices, fill)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Per language, how many of ``grams`` its filter contains."""
        probes = _probes(grams, self.slices.shape[1])
        hits = []
        for plane in self.slices:
            mask = plane[probes[0]]
            for probe in probes[1:]:
                mask &= plane[probe]
            hits.append(np.bincount(mask, minlength=256) @ _BITS)
        return np.concatenate(hits)[: len(self.languages)]

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share of the text's trigrams, less the expected false positives."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        n, hits = 0, np.zeros(len(self.languages))
        for grams in trigrams(text):
            n += len(grams)
            hits += self.hits(grams)
        if not n:
            return UNDETERMINED, 0.0
        false = self.fill**PROBES
        shares = np.clip((hits / n - false) / np.maximum(1 - false, 1e-9), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


#: Row: a byte of a mask; column: whether the bit of that language is set.
_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def _probes(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    shift = np.uint64(64 - int(slots).bit_length() + 1)
    return [(grams * np.uint64(m)) >> shift for m in _MULTIPLIERS]


def fit_language_filters(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Learn the filters from all rows with a text and a label.

    The trigram counts are summed by Spark; only a language's typical trigrams,
    at most 1 / MIN_SHARE of them, come to the driver.  Without labelled rows
    there are no languages and every text is undetermined.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        rows.mapInArrow(_count_trigrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (
        counts.join(F.broadcast(totals), "lang")
        .select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= MIN_SHARE)
        .toPandas()
    )
    counts.unpersist()
    return _filters_of(frequent)


def _filters_of(frequent: pd.DataFrame) -> LanguageFilters:
    most = frequent.groupby("gram")["share"].transform("max")
    typical = frequent[frequent["share"] >= MIN_RELATIVE_SHARE * most]
    languages = sorted(typical["lang"].unique())
    members = [typical.loc[typical["lang"] == x, "gram"].to_numpy(np.int64).astype(np.uint64) for x in languages]
    return LanguageFilters.build(languages, members)


def predicted_language(spark: SparkSession, text: Column | str, filters: LanguageFilters) -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of the text's trigrams that the language contains.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(filters)

    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.decide(t.as_py()) for t in texts]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    return F.arrow_udf(decide, "lang_pred string, score double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of training; rows without an id are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document by filters learned from those that are not held out."""
    docs = read_documents(spark, data_dir)
    filters = fit_language_filters(docs.where(~held_out()))
    return docs.select(
        "doc_id",
        held_out().alias("held_out"),
        predicted_language(spark, "text", filters).alias("found"),
    ).select("doc_id", "held_out", "found.*")
