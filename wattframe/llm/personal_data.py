"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is a column expression.  A pattern's matches are wrapped in two
control characters and the text is cut there, which gives the positions of all
matches from the lengths of the pieces.  The patterns never re-enter a run of
characters that they have rejected, so they stay linear on long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.arrays import let
from wattframe.llm.shared import read_documents

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 32
_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_CARD_DIGITS = 19


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Luhn check of a number of 14 to 19 digits."""
    digits = _digits(value)
    plain = F.lpad(digits, _CARD_DIGITS, "0")
    doubled = F.translate(plain, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(_CARD_DIGITS)),
        F.lit(0),
        lambda s, i: s + F.substring(F.when(i % 2 == 1, plain).otherwise(doubled), i, F.lit(1)).cast("int"),
    )
    return F.length(digits).between(14, _CARD_DIGITS) & (total % 10 == 0)


def passes_mod_97(value: Column) -> Column:
    """Check digits of an international bank account number."""
    account = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(moved)),
        F.lit(0),
        lambda r, i: (r * F.when(_value(moved, i) > 9, 100).otherwise(10) + _value(moved, i)) % 97,
    )
    return rest == 1


def _value(account: Column, i: Column) -> Column:
    """0 to 9 for digits, 10 to 35 for letters."""
    return F.position(F.substring(account, i, F.lit(1)), F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")) - 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; spans whose score reaches MIN_SCORE are kept."""

    name: str
    pattern: str
    score: float
    context: str
    confirmed: object = None


#: The order decides between spans that start together.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|email|contact",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        "ip|host|server|address",
        lambda v: v.rlike(rf"^0*{_BYTE}(?:\.0*{_BYTE}){{3}}$"),
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|credit|payment", passes_luhn),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        "phone|tel|call|mobile",
        lambda v: F.length(_digits(v)).between(10, 15),
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        0.7,
        "iban|account|bank",
        passes_mod_97,
    ),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,}+(?![A-Za-z0-9])", 0.3, "token|key|secret|password"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


#: Code points of a block of text, and elements that are combined at once.
_BLOCK = 1024
_COMBINED = 64


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, without a search for them from the start of the text."""
    first = F.floor(start / _BLOCK).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), start - first * _BLOCK + 1, end - start)


def _before(values: Column, combine, start: int) -> Column:
    """For each of the ``values`` (at least one), all values before it combined with ``start``.

    Values are combined in blocks, and the blocks in blocks of their own: a fold
    with a list as its state would copy the list at every step.
    """
    fold = lambda array, first, n: F.aggregate(F.slice(array, first + 1, n), F.lit(start), combine)
    n_blocks = lambda array: F.floor((F.size(array) - 1) / _COMBINED).cast("int")
    block = lambda i: F.floor(i / _COMBINED).cast("int")
    blocks_of = lambda array: F.transform(F.sequence(F.lit(0), n_blocks(array)), lambda k: fold(array, k * _COMBINED, F.lit(_COMBINED)))

    def at(i: Column, blocks: Column, wider: Column) -> Column:
        whole = combine(fold(wider, F.lit(0), block(block(i))), fold(blocks, block(block(i)) * _COMBINED, block(i) % _COMBINED))
        return combine(whole, fold(values, block(i) * _COMBINED, i % _COMBINED))

    return let(blocks_of(values), lambda b: let(blocks_of(b), lambda w: F.transform(values, lambda _, i: at(i, b, w))))


def _spans_of(text: Column, blocks: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind, in order: an array of start, rank, end, kind and score; empty without a match."""
    # every other piece is a match
    split = F.split(F.regexp_replace(text, kind.pattern, f"{_OPEN}$0{_CLOSE}"), f"[{_OPEN}{_CLOSE}]")

    def matches(pieces: Column, starts: Column) -> Column:
        place = lambda p, at: F.struct(at.alias("start"), (at + F.length(p)).alias("end"), p.alias("value"))
        return F.filter(F.zip_with(pieces, starts, place), lambda _, i: i % 2 == 1)

    starts = lambda pieces: let(F.transform(pieces, F.length), lambda n: _before(n, lambda a, b: a + b, 0))
    found = let(split, lambda pieces: matches(pieces, starts(pieces)))
    if kind.confirmed:
        found = F.filter(found, lambda s: kind.confirmed(s["value"]))

    def scored(s: Column) -> Column:
        from_ = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(_cut(blocks, from_, s["start"]))
        bonus = F.when(before.rlike(rf"\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"),
        )

    kept = F.filter(F.transform(found, scored), lambda s: s["score"] >= MIN_SCORE)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.pattern), kept).otherwise(none)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in ``text``, by start and kind.

    Positions count code points from 0, and the end is exclusive.  Spans of
    different kinds may overlap.  Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    marked = text.contains(_OPEN) | text.contains(_CLOSE)
    text = F.when(marked, F.translate(text, _OPEN + _CLOSE, _OTHER * 2)).otherwise(text)
    found = lambda t: let(_blocks(t), lambda b: F.concat(*(_spans_of(t, b, rank, kind) for rank, kind in enumerate(KINDS))))
    return F.sort_array(let(text, found))


def with_personal_spans(docs: DataFrame, text_col: str = "text", out: str = "personal_spans") -> DataFrame:
    return docs.withColumn(out, personal_spans(F.col(text_col)))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; an overlapping span is taken in by the first."""

    def joined(blocks: Column, spans: Column, ends: Column) -> Column:
        name = lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        replaced = F.zip_with(spans, ends, lambda s, at: F.when(s["start"] >= at, F.concat(_cut(blocks, at, s["start"]), name(s))))
        rest = _cut(blocks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(replaced, ""), rest)

    # where the text goes on after all spans before each one
    ends = lambda spans: let(F.transform(spans, lambda s: s["end"]), lambda e: _before(e, lambda a, b: F.greatest(a, b), 0))
    whole = let(_blocks(text), lambda b: let(spans, lambda s: joined(b, s, ends(s))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the plain kinds' spans and all spans."""
    found = with_personal_spans(read_documents(spark, data_dir).select("doc_id", "text"), out="found")
    spans = F.col("found")
    return found.select(
        "doc_id",
        *(F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_written(_of_kinds(spans, *BASE_KINDS)), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
    )
