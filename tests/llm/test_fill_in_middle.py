"""Fill-in-the-middle samples against a plain loop, over small rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from wattframe.llm import fill_in_middle as fim

ROWS = "doc_id long, text string, form string, n string, sample int, digest string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    parts = ["a", "é", "你", "\U0001f600", " ", "\n", "<", ">", "P>", "<P", "S", "M>"]
    odd = [None, "", "x", "has <P> inside", "<M>", "ends with <", "P> starts", "é" * 3000]
    return odd + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)] + odd


def _plain_loop(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_a_plain_loop_and_read_back(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y", 1, None) for i, t in enumerate(texts)], ROWS)
    samples = fim.fill_in_middle(docs)
    rows = samples.withColumn("restored", fim.restored_text("sample", "form")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.sample) == _plain_loop(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_texts_longer_than_one_step_are_written_and_restored(monkeypatch):
    texts = [t for t in _texts() if t and not any(m in t for m in ("<P>", "<S>", "<M>"))]
    forms = pa.array(["psm" if i % 2 else "spm" for i in range(len(texts))])
    n = pa.array([len(t) for t in texts])
    prefix = pa.array([len(t) // 3 for t in texts])
    whole = next(fim._rearranged(iter([(pa.array(texts), forms, n, prefix, prefix)])))
    monkeypatch.setattr(fim, "_BYTES_AT_ONCE", 5)
    assert next(fim._rearranged(iter([(pa.array(texts), forms, n, prefix, prefix)]))) == whole
    assert next(fim._restored(iter([(whole, forms)]))).to_pylist() == texts


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, "some text")], "doc_id long, text string")
    rows = fim.fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r.sample for r in rows if r.doc_id == 1}) == 1
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
