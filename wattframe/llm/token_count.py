"""Exact token counts of whole texts under a sentencepiece BPE model.

The model never merges characters across the start of a run of spaces, so the
count of a text is the sum over its pre-tokens (a word with the spaces before
it).  Lengths come from two tiers: a broadcast table of the frequent
pre-tokens, taken from the model's own vocabulary and therefore bounded by it,
and a cache in each Python worker that is filled by encoding what the table
lacks.  Pre-tokens never leave the task that reads the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import read_documents
from wattframe.plans.shipping import ship_package

SPACE_MARK = "▁"
#: A pre-token after the first space of the text: further spaces and a word, or spaces at the end.
_SPACED = re.compile(r" ( *[^ ]+| *$)")
#: Entries a worker keeps besides the broadcast table, and the longest pre-token it keeps.
CACHE_ENTRIES = 400_000
CACHED_CHARS = 48
CONTEXT_TOKENS = 4096


class PretokenLengths(dict):
    """Token counts by pre-token (without its first space); missing ones are encoded and kept."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # the empty pre-token is a lone space: what is left of "\n" without the newline
        newline = len(self.encoder.encode("\n\n")) - len(self.encoder.encode("\n"))
        self.lone_space = len(self.encoder.encode("\n")) - newline

    def __missing__(self, pretoken: str) -> int:
        n = len(self.encoder.encode(pretoken)) if pretoken else self.lone_space
        if len(pretoken) <= CACHED_CHARS:
            if len(self) >= len(self.frequent) + CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[pretoken] = n
        return n

    def tokens(self, text: str) -> int:
        if not text:
            return 0
        if SPACE_MARK in text:
            text = text.replace(SPACE_MARK, " ")
        pretokens = text.split(" ")
        if "" in pretokens:
            pretokens = _SPACED.findall(" " + text)
        return sum(map(self.__getitem__, pretokens))


def frequent_pretokens(model: bytes) -> dict[str, int]:
    """Lengths of the words that the model's vocabulary itself lists."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(encoder.id_to_piece, range(encoder.get_piece_size()))
    words = [p[1:] for p in pieces if p[0] == SPACE_MARK and p.count(SPACE_MARK) == 1 and len(p) > 1]
    return dict(zip(words, map(len, encoder.encode(words)), strict=True))


_WORKER_LENGTHS: dict[int, PretokenLengths] = {}


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Number of tokens of ``text``: no begin, end or added special tokens; null and empty texts have 0.

    ``model_path`` is read once where this function is called; executors get the
    model with the broadcast table and need no copy of the file.
    """
    ship_package(spark)
    with open(model_path, "rb") as f:
        model = f.read()
    table = spark.sparkContext.broadcast((model, frequent_pretokens(model)))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(table.value[0])
        if key not in _WORKER_LENGTHS:
            _WORKER_LENGTHS[key] = PretokenLengths(*table.value)
        lengths = _WORKER_LENGTHS[key]
        for texts in batches:
            yield pa.array([lengths.tokens(t.as_py()) for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``model_path`` defaults to the 32k BPE model in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(spark, "text", model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
