"""Removal of repeated byte strings against plain loops, over small rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wattframe.llm import suffix_dedup
from wattframe.llm.suffix_order import suffix_order

SPAN = suffix_dedup.SPAN


def _texts() -> list[str | None]:
    rng = random.Random(11)
    words = "the of and to in house river stone walks green é seven light over 你好 under near far old new".split()
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = prose(80), prose(30)
    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    texts += [f"{prose(rng.randint(0, 40))}{passage}{prose(rng.randint(0, 40))}" for _ in range(40)]
    texts += [f"{prose(20)}\n{line}\n{prose(20)}" for _ in range(40)]
    # strings of 199, 200 and 201 bytes in common, periodic texts, repeats within a text
    texts += [f"{a}{passage[:n]}{b}" for n in (199, 200, 201) for a, b in (("<", ">"), ("[", "]"))]
    texts += ["ab" * 300, "x" * 199, "y" * 200, "z" * 201, "abc" * 70, passage + "-" + passage, texts[3], texts[3], None, "", "short", "short"]
    return texts


def _expected(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - SPAN + 1):
            if times[d[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = [True] * SPAN
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        rows.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return rows


@pytest.mark.parametrize("sorted_rows", [suffix_dedup.SORTED_ROWS, 3])
def test_kept_bytes_equal_a_plain_loop(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(suffix_dedup, "SORTED_ROWS", sorted_rows)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, seed string, found int")
    got = {r.doc_id: tuple(r[1:]) for r in suffix_dedup.without_repeated_strings(docs.repartition(5)).collect()}
    want = _expected(texts)
    assert len(got) == len(texts)
    assert {i: g for i, g in got.items() if g != want[i]} == {}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long, other = " ".join(map(str, range(100))), " ".join(map(str, range(500, 600)))
    rows = [(1, long), (1, long), (None, other), (None, "short"), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in suffix_dedup.without_repeated_strings(docs).collect())
    assert got == [(0, 5, 0), (0, len(other), 0), (1, len(long), len(long)), (1, len(long), len(long)), (2, 5, 0)]
    assert suffix_dedup.without_repeated_strings(docs.limit(0)).count() == 0


def test_a_passage_in_very_many_texts_makes_few_rows_for_each(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED_ROWS", 20)
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = letters(400)
    texts = [f"{letters(150)}{passage}{letters(150)}" for _ in range(100)]
    made = []
    stored = suffix_dedup.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "parted_pieces":
            made.append(table.count())
        return table

    monkeypatch.setattr(suffix_dedup, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[1:]) for r in suffix_dedup.without_repeated_strings(docs).collect()}
    assert got == dict(enumerate(_expected(texts)))
    rows = docs.selectExpr("doc_id AS id", "doc_id AS first", "0L AS second", "CAST(text AS BINARY) AS text")
    runs = suffix_dedup.repeated_strings(rows)
    # every text has 201 repeated strings
    assert runs.count() < 30 * len(texts)
    assert made and max(made) <= 12 * len(texts)


def test_suffixes_are_in_order():
    rng = random.Random(1)
    for _ in range(500):
        codes = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 40))]
        assert suffix_order(np.array(codes, np.uint64)).tolist() == sorted(range(len(codes)), key=lambda i: codes[i:])


def test_groups_larger_than_one_suffix_array_stay_whole(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 3 * SPAN)
    strings = [bytes([65 + k]) * SPAN for k in (0, 0, 1, 2, 2, 3)]
    column = lambda values, kind: suffix_dedup.pa.array(values, kind)
    long = suffix_dedup.pa.int64()
    batch = suffix_dedup.pa.RecordBatch.from_arrays(
        [column([1, 1, 2, 3, 3, 4], long), column([1] * 6, long), column(range(6), long), column([0] * 6, long), column([0] * 6, long), column(strings, None)],
        ["seed", "copies", "first", "second", "start", "text"],
    )
    found = [doc for part in suffix_dedup._sorted_out(iter([batch])) for doc in part.column(0).to_pylist()]
    assert sorted(found) == [0, 1, 3, 4]


def test_only_texts_with_crowded_pieces_are_shuffled_for_them(spark):
    docs = spark.range(50).selectExpr("id", "id AS first", "0L AS second", "CAST(CAST(id AS STRING) AS BINARY) AS text")
    pieces = spark.createDataFrame([(7, 0), (7, 0), (9, 0)], "first long, second long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        held = suffix_dedup._holding(docs, pieces)
        assert sorted(r.id for r in held.collect()) == [7, 9]
        assert "SortMergeJoin" not in held._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
