"""Recognising licence texts by the digest of their canonical form.

Texts that differ only in case, punctuation, line breaks, copyright statements or
equivalent spellings have one canonical form.  Its digest is looked up among the
digests of known licence texts by a hash join.  Notices of one line are known as
well and are looked up line by line.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.shared import read_documents

#: Wordings that mean the same in a licence, in lower case and without punctuation.
EQUIVALENT = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("and or ", "or "),
    (" version ", " "),
)
#: First words of a statement of who holds the copyright; the terms speak of copyright notices and holders too.
_HOLDER = (
    r"(?:(?i:copyright)\s*(?:(?i:\(c\))|©|[\[<{]|(?=\d{4}))|©|(?i:\(c\))\s*(?=\d{4})"
    r"|^\P{L}*+Copyright[ \t]+(?:by[ \t]+)?(?!Notice|Holder|Owner|Licen|Law|Act|And|Or|Interest|Disclaimer|Statement|Treaty)(?=\p{Lu}))"
)
#: First words of the terms that follow such a statement, on the same line or a later one.
_TERMS = (
    r"\b(?i:permission\s+(?:is|to\s+use)\b|redistribution\s+and\s+use|everyone\s+is\s+permitted"
    r"|this\s+(?:is|program|library|software|work)\s|(?:licensed|released)\s+under|contributor\(s\))"
)
#: A statement ends where the terms begin, or else with its line.
COPYRIGHT_STATEMENT = rf"(?m){_HOLDER}(?:[\s\S]{{0,400}}?(?={_TERMS})|[^\n]*)"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Licence identifiers and their short texts or usual notices; longer texts are in the folder ``licenses``.
KNOWN_LICENSES = (
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", _MIT),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
)


def license_texts() -> tuple[tuple[str, str], ...]:
    """Identifiers and entire texts from the folder ``licenses``, whose files are named by identifier and variant.

    Texts are also known without the numbers of their conditions and without the
    advice that follows the end of the terms.
    """
    found = []
    for path in sorted(Path(__file__).with_name("licenses").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        variants = dict.fromkeys((text, re.sub(r"(?m)^\d\. ", "", text), terms, terms + end))
        found += [(path.stem.split("_")[0], variant) for variant in variants]
    return tuple(found)


def _words(text: Column) -> Column:
    """Lower-case words of ``text`` with single spaces between them, without addresses; lines are kept apart."""
    out = F.regexp_replace(F.lower(text), r"https?://\S+", " ")
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _one_wording(words: Column) -> Column:
    for wording, same in EQUIVALENT:
        words = F.replace(words, F.lit(wording), F.lit(same))
    return words


def canonical_lines(text: Column) -> Column:
    """``text`` in lower case and one wording, without addresses and punctuation, line by line."""
    return _one_wording(_words(F.coalesce(text, F.lit(""))))


def canonical_text(text: Column) -> Column:
    """The whole ``text`` as one line, in the form of ``canonical_lines`` and without copyright statements.

    Lines are joined before wordings are replaced, so that the form is the same however the text is wrapped.
    """
    terms = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_STATEMENT, " ")
    return _one_wording(F.regexp_replace(_words(terms), r"[ \n]+", " "))


def _digest(form: Column) -> Column:
    return F.sha2(F.trim(form), 256)


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``license`` and ``digest`` of each known text, one row per pair; by default of all texts of this package."""
    texts = spark.createDataFrame(known or KNOWN_LICENSES + license_texts(), "license string, text string")
    return texts.select("license", _digest(canonical_text(F.col("text"))).alias("digest")).distinct()


def license_matches(
    docs: DataFrame, known: tuple[tuple[str, str], ...] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows ``id_col``, ``license``, ``scope`` and ``n_found`` for documents that are or contain a known text.

    ``scope`` is ``text`` if the whole document is the licence and ``line`` for
    notices on lines of their own.  Null and empty texts match nothing.
    """
    digests = known_digests(docs.sparkSession, known)
    forms = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("text"), canonical_text(F.col(text_col)).alias("whole"))
    whole = F.struct(F.lit("text").alias("scope"), _digest(F.col("whole")).alias("digest"))
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(F.lit("line").alias("scope"), _digest(x).alias("digest")))
    several = F.col("text").contains("\n")
    keyed = forms.select("id", F.inline(F.when(several, F.array_append(lines, whole)).otherwise(F.array(whole))))
    # as many rows as the caller lists licence texts
    found = keyed.join(F.broadcast(digests), "digest")
    return found.groupBy(F.col("id").alias(id_col), "license", "scope").agg(F.count("*").alias("n_found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return license_matches(read_documents(spark, data_dir))
