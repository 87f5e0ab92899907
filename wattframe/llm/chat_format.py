"""Formatting conversations as training samples of a limited length.

The prefix sums of a conversation's turn tokens choose the spans: a turn belongs
to the span in which it starts, so turns are never cut.  Each sample repeats the
system turn and the last turns before its span; the loss mask covers the
assistant turns of the span alone, so every target is learned once.

A turn is written as ``<turn role>text</turn>``.  In texts and roles the
characters that could pass for a mark are written as character references, which
is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_TOKENS = 1024
HISTORY_TOKENS = 256
CHARS_PER_TOKEN = 4
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"
#: Characters that the marks use, and how texts write them; "&" is first when writing and last when reading.
REFERENCES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_TURN = "<turn ([^>]*+)>([^<]*+)</turn>"


def escaped(text: Column) -> Column:
    for char, reference in REFERENCES:
        text = F.replace(text, F.lit(char), F.lit(reference))
    return text


def unescaped(text: Column) -> Column:
    for char, reference in reversed(REFERENCES):
        text = F.replace(text, F.lit(reference), F.lit(char))
    return text


def estimated_tokens(text: Column) -> Column:
    return F.ceil(F.length(text) / CHARS_PER_TOKEN)


def chat_samples(
    conversations: DataFrame,
    span_tokens: int = SPAN_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    tokens: str | None = None,
) -> DataFrame:
    """One row per sample: ``conv_id``, ``sample``, ``formatted``, ``n_repeated`` and ``loss``.

    ``conversations`` has one row per turn, with ``conv_id``, ``turn``, ``role``
    and ``text``.  Null roles and texts are empty.  Turns are taken in the order
    of ``turn``, nulls first, and rows that repeat it by role and text.
    ``n_repeated`` counts the turns a sample repeats at its start, and ``loss``
    lists the start and end of its targets in ``formatted``, in code points.

    ``tokens`` names a column with the number of tokens of each text, counted by
    the tokenizer of the model to be trained; without it, or where it is null,
    the number is estimated from the length.  A sample always repeats the turn
    before its span, however long, so that no answer is learned without its
    question, and earlier turns while they fit into ``history_tokens``.  Besides
    that turn, the last turn of the span and the system turn, a sample keeps to
    the two budgets.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    estimate = estimated_tokens(text)
    size = (F.coalesce(F.col(tokens), estimate) if tokens else estimate) + 1
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), size.alias("size"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = turns.withColumns({"at": F.row_number().over(ordered), "before": before})
    # a long turn can reach over whole spans in which no turn starts, so the others are numbered anew
    stretch = F.floor(F.col("before") / span_tokens)
    follows = F.coalesce((stretch > F.lag(stretch).over(ordered)).cast("long"), F.lit(0))
    placed = placed.withColumn("first", follows).withColumn("span", F.sum("first").over(ordered))
    last = F.max("span").over(Window.partitionBy("conv_id"))
    span_end = F.max(F.struct("at", (F.col("before") + F.col("size")).alias("end"))).over(Window.partitionBy("conv_id", "span"))
    placed = placed.withColumns({"last": last, "span_end": span_end})
    is_system = (F.col("role") == SYSTEM_ROLE) & (F.col("at") == 1)
    recent = (F.col("at") == F.col("span_end.at")) | (F.col("span_end.end") - F.col("before") <= history_tokens)
    samples = (
        F.when(is_system, F.sequence(F.lit(0).cast("long"), "last"))
        .when(recent & (F.col("span") < F.col("last")), F.array(F.col("span"), F.col("span") + 1))
        .otherwise(F.array("span"))
    )
    dealt = placed.withColumn("samples", samples).withColumn("sample", F.explode("samples"))
    parts = dealt.select(
        "conv_id",
        "sample",
        F.struct(
            "at",
            (F.col("sample") == F.col("span")).alias("new"),
            (F.col("role") == TARGET_ROLE).alias("target"),
            F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")).alias("head"),
            escaped(F.col("text")).alias("body"),
        ).alias("part"),
    )
    # a sample holds the turns of one span, so its size is bounded by the budgets
    grouped = parts.groupBy("conv_id", "sample").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    end = "</turn>"
    written = F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(end)))

    def mask(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        stop = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("end")))
        loss = F.when(p["new"] & p["target"], F.concat(state["loss"], span)).otherwise(state["loss"])
        return F.struct((stop + len(end)).alias("at"), loss.alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return grouped.select(
        "conv_id",
        "sample",
        F.array_join(written, "").alias("formatted"),
        F.size(F.filter("parts", lambda p: ~p["new"])).alias("n_repeated"),
        F.aggregate("parts", nothing, mask, lambda s: s["loss"]).alias("loss"),
    )


def read_samples(samples: DataFrame) -> DataFrame:
    """What each sample adds, read back from its text: ``turns`` (role, text) and the ``targets`` under its mask."""
    roles = F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(2))
    turns = F.transform(
        F.arrays_zip(roles.alias("role"), texts.alias("text")),
        lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")),
    )
    targets = F.transform(
        "loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    )
    return samples.withColumns(
        {"turns": F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.size(turns), F.lit(1))), "targets": targets}
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and targets of every conversation, as read back from its samples, with their digests and lengths."""
    read = read_samples(chat_samples(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("chars"),
        F.struct(
            "sample",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("targets", "").alias("targets"),
        ).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts")
    )
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.targets", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
