"""The corpus pipeline, stage by stage, over small documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

ENGLISH = "the of and to in house river stone walks green seven light over under near far old new".split()
GERMAN = "der die und zu im haus fluss stein geht grün sieben licht über unter nahe weit alt neu".split()
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, end int, epoch int, component_id int"


def _prose(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sixty clean documents (1 to 60) and, from 100 on, one case for each stage."""
    rng = random.Random(3)
    texts = {i: _prose(rng, [ENGLISH, GERMAN][i % 2], 80) for i in range(1, 61)}
    item = _prose(rng, ENGLISH, 40)
    cases = {
        100: "бвгджз клмнпр стфхцч " * 20,
        101: None,
        102: texts[2],
        103: _prose(rng, ENGLISH, 30) + " " + item + " " + _prose(rng, ENGLISH, 30),
        104: _prose(rng, ENGLISH, 60) + " write to someone@example.org today",
    }
    rows = [(i, t, [None, "en"][i < 100] if i % 2 == 0 else "de" if i < 100 else None, f"src{i % 3}", len(t or ""), 1, 2, 3)
            for i, t in (texts | cases).items()]
    rows.append(rows[4])  # delivered twice
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_its_case_alone(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    clean, twice = list(range(1, 61)), 5
    want = [sorted([*clean, twice, 102, 103, 104]), [*clean, 103, 104], [*clean, 104], [*clean, 104]]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, want):
        columns = docs.columns
        docs = stage(spark, docs, corpus)
        assert ids(docs) == expected, name
        assert docs.columns == columns
    masked = docs.where("doc_id = 104").first()
    assert "example.org" not in masked.text and masked.n_chars == len(masked.text)


def test_whole_run(spark, corpus):
    mixture = corpus_pipeline.run(spark, corpus)
    taken = {r.doc_id for r in mixture.collect()}
    assert taken and taken <= {*range(1, 61), 104}


def test_no_documents(spark, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
