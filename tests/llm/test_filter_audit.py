"""The filter audit against plain loops, over small rows made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from wattframe.llm import filter_audit

DOCS = "doc_id long, text string, source string, mask int, part string"


def _docs() -> list[tuple]:
    rng = random.Random(4)
    words = "the House river stone walks green SEVEN light over under near far old new #tag 5% é".split()
    texts = [" ".join(rng.choices(words[: rng.randint(3, len(words))], k=rng.choice([5, 49, 50, 51, 80]))) for _ in range(150)]
    texts += [" ".join(f"w{i}" for i in range(60)), None, "", " \n\t", "A", "é" * 19 + "A", "é" * 20 + "A"]
    texts += [rng.choice(texts) for _ in range(120)]
    rng.shuffle(texts)
    return [(i, t, [None, "", "a", "b"][i % 4], 1, "x") for i, t in enumerate(texts)]


def _fails(docs: list[tuple]) -> list[set[str]]:
    seen, found = set(), []
    for _, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        found.append({k for k, f in failed.items() if f})
    return found


def test_audit_equals_applying_the_filters_in_every_order(spark):
    docs = _docs()
    fails = _fails(docs)
    quality = {i: i % 2 for i in range(0, len(docs), 3)}
    toxic = {i: i % 5 == 0 for i in quality}
    labels = spark.createDataFrame([(i, q, int(toxic[i])) for i, q in quality.items()], "doc_id long, quality int, toxic int")
    masks = filter_audit.filter_masks(spark.createDataFrame(docs, DOCS).repartition(3))
    rows = filter_audit.filter_orders(filter_audit.mask_counts(masks, labels)).collect()
    want, shapley = {}, {}
    for part in ("", "a", "b"):
        own = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                failing = [i for i in own if f in fails[i]]
                lost = [sum(label.get(i, 0) for i in removed) for label in (quality, toxic)]
                alone = sum(fails[i] == {f} for i in own)
                want[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), alone, *lost]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    for (part, order, step), figures in want.items():
        figures.append(shapley[part, order[step - 1]])
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows} == want


def test_the_sketch_never_clears_a_repeated_text(spark):
    texts = [f"text {i % 700}" if i < 1000 else f"single {i}" for i in range(5000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    maybe = [r.text for r in rows.where(filter_audit.may_repeat(rows)).collect()]
    repeated = {t for t in texts if texts.count(t) > 1}
    assert repeated <= set(maybe)
    assert len(set(maybe) - repeated) < 0.05 * len(texts)


def test_repeated_rows_and_empty_tables(spark):
    # the second row is delivered twice; only the larger id repeats an earlier text
    rows = [(1, "a text", "s"), (1, "a text", "s"), (2, "a text", "s"), (None, "a text", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = sorted((r.doc_id or 0, r.mask >> 4) for r in filter_audit.filter_masks(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 1)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(filter_audit.mask_counts(filter_audit.filter_masks(docs.limit(0)), labels)).count() == 0
