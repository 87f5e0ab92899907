"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text from below or above.  The measures are
built-in column expressions over its words and lines, so that a document is
judged where it is read, without user functions or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import WORD_PATTERN, read_documents

REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this have from or an not but they "
    "der die das und ist nicht von den dem ein eine zu mit sich auf für auch "
    "le la les de des du et en un une que est dans pour qui sur pas au "
    "el los las y del se por con para no lo su"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``, if they are given."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Length and repetition.
BASE_RULES = (Rule("n_words", least=10), Rule("repeat_word_percent", most=20))
#: What else a text has to meet to be kept.
RULES = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_word_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("duplicate_line_ratio", most=0.3),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _lines_like(pattern: str) -> Column:
    return _ratio(F.size(F.filter("_lines", lambda x: x.rlike(pattern))), F.size("_lines"))


def _window_hashes() -> Column:
    """Hash of each run of REPEAT_WINDOW words."""
    words = F.col("_words")
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, REPEAT_WINDOW))))
    return F.slice(hashes, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))


def _repeated_windows() -> Column:
    """Positions of the windows that are found more than once; null if there are none."""
    placed = F.col("_placed")
    equal = lambda p, i: F.coalesce(F.get(placed, i)["hash"] == p["hash"], F.lit(False))
    repeated = F.filter(placed, lambda p, i: equal(p, i - 1) | equal(p, i + 1))
    return F.sort_array(F.transform(repeated, lambda p: p["at"]))


def _covered_words() -> Column:
    def cover(state: Column, at: Column) -> Column:
        until = at + REPEAT_WINDOW
        return F.struct(until.alias("until"), (state["n"] + until - F.greatest(state["until"], at)).alias("n"))

    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("n"))
    return F.coalesce(F.aggregate("_repeated", start, cover, lambda s: s["n"]), F.lit(0))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that rules can bound; null and empty texts have no words or lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    steps = (
        {
            "_words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)),
            "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
            "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        },
        {"_windows": _window_hashes()},
        {
            # only texts with a repeated window are sorted
            "_placed": F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            )
        },
        {"_repeated": _repeated_windows()},
        {
            "n_words": F.size("_words"),
            "word_chars": F.length(F.array_join("_words", "")),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
            "n_repeat_words": _covered_words(),
        },
        {
            "repeat_word_percent": _ratio(100 * F.col("n_repeat_words"), F.col("n_words")),
            "mean_word_length": _ratio(F.col("word_chars"), F.col("n_words")),
            "symbol_word_ratio": _ratio(F.col("n_symbols"), F.col("n_words")),
            # one more than were found, so that a short sentence without any passes
            "stop_word_ratio": _ratio(F.col("n_stop_words") + 1, F.col("n_words")),
            "duplicate_line_ratio": _ratio(F.col("n_dup_lines"), F.size("_lines")),
            "bullet_line_ratio": _lines_like(r"^\s*[-*•]"),
            "ellipsis_line_ratio": _lines_like(r"(?:\.\.\.|…)\s*$"),
        },
    )
    measured = reduce(lambda df, columns: df.withColumns(columns), steps, docs)
    # filters on rows of a generator are not moved below it, where they would repeat every expression they use
    measures = [name for columns in steps for name in columns if not name.startswith("_")]
    return measured.select(*(F.col(c) for c in docs.columns), F.inline(F.array(F.struct(*measures))))


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the measures that break their rule, as one expression."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        if rule.least is not None:
            broken.append(F.when(value < rule.least, f"{rule.measure} < {rule.least:g}"))
        if rule.most is not None:
            broken.append(F.when(value > rule.most, f"{rule.measure} > {rule.most:g}"))
    return F.array_compact(F.array(*broken))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, the rules it breaks, and whether it is kept."""
    measured = with_measures(read_documents(spark, data_dir).select("doc_id", "text"))
    judged = measured.withColumns({"_base": failed_rules(BASE_RULES), "_more": failed_rules(RULES)})
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col(c).cast("long").alias(c) for c in counts),
        (F.size("_base") > 0).alias("base_failed"),
        (F.size(F.concat("_base", "_more")) == 0).alias("kept"),
        F.concat("_base", "_more").alias("broken_rules"),
    )
