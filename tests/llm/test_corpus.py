"""Text operators against brute-force versions, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from wattframe.llm import (
    chat_format,
    decontamination,
    language_id,
    license_scan,
    personal_data,
    quality_rules,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    token_count,
)
from wattframe.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, anchor string, key int"
WORDS = "the of and to in house river stone walks green seven light over under near far old new".split()


def _texts() -> list[str | None]:
    rng = random.Random(7)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=45))
    odd = [None, "", " \n\t ", "A", "one two", "x" * 5000, "word " * 3000, "\U0001f600 é ü", prose[3], prose[3], prose[4] + " end"]
    return prose + odd + [f"{p} {passage} {q}" for p, q in zip(prose[:8], prose[8:16], strict=True)] + [passage + " " + passage]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd texts, repeats, missing labels and columns that operators use as names of their own."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "src0", "src1", "src2"][i % 4], None, "x", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


def _words(text):
    return (text or "").encode().split()


def test_personal_spans_equal_plain_matching(spark):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def plain(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        kinds = (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
        )
        found = [(m.start(), k, kind, m.end()) for k, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m)]
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    rng = random.Random(1)
    # numbers and addresses made up for the test
    parts = ["a", "b.c", "@", "x@y.z", "1", "2.3", "255", "256", ".", "4111 1111 1111 1111", "+1 (234) 567-8901", " ", "-", "é", "\U0001f600", "\x01", "\x02", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)] + [None, "1" * 20000, "a" * 20000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for r in personal_data.with_personal_spans(rows).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal_spans if s.kind in personal_data.BASE_KINDS] == plain(r.text)


def test_masking_replaces_confirmed_spans_only(spark):
    # account and token made up for the test; the second account fails its checksum
    text = "iban GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32 and token = " + "ab12" * 10
    row = personal_data.with_personal_spans(spark.createDataFrame([(text,)], "text string"))
    got = row.select(personal_data.masked(F.col("text"), F.col("personal_spans"))).first()[0]
    assert got == "iban <IBAN>, GB83 WEST 1234 5698 7654 32 and token = <SECRET>"


def test_texts_with_very_many_addresses(spark):
    # addresses made up for the test
    text = "".join(f"mail a{i}@example.org, é " for i in range(50_000))
    rows = personal_data.with_personal_spans(spark.createDataFrame([(text,)], "text string"))
    row = rows.select("*", personal_data.masked(F.col("text"), F.col("personal_spans")).alias("masked")).first()
    assert [(s.start, s.end) for s in row.personal_spans] == [m.span() for m in re.finditer(r"a[0-9]+@example\.org", text)]
    assert {s.score for s in row.personal_spans} == {1.0}
    assert row.masked == "mail <EMAIL>, é " * 50_000


def test_long_secrets_are_found(spark):
    # a key made up for the test
    row = personal_data.with_personal_spans(spark.createDataFrame([("key " + "ab12" * 100,)], "text string")).first()
    assert [(s.kind, s.start, s.end) for s in row.personal_spans] == [("secret", 4, 404)]


def test_quality_verdicts_can_be_filtered(spark, data_root):
    judged = quality_rules.document_quality(spark, os.path.join(data_root, "sf0.001"))
    rows = judged.collect()
    for column in ("kept", "base_failed"):
        assert judged.where(column).count() == sum(r[column] for r in rows)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for r in rows:
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.broken_rules) and not (r.kept and r.base_failed)


def test_quality_measures_equal_brute_force(docs):
    for r in quality_rules.with_measures(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        lines = [x for x in (r.text or "").split("\n") if x.encode().split()]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        n = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
        got = (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_token_counts_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "▁", "é", "</s>", "<unk>", "<0x0A>", "你", "1", "23", " of", "\x00", "ing"]
    extra = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(2000)]
    rows = docs.select("text").union(spark.createDataFrame([(t,) for t in extra], "text string"))
    for r in rows.select("text", token_count.token_count(spark, "text", path).alias("n")).collect():
        assert r.n == len(encoder.encode(r.text or ""))


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    rows = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    _assert_components({r.doc_id: r.fp for r in rows}, {r.doc_id: r.component_id for r in rows}, 3)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_linked_fingerprints_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(distance)
    values = {0}
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(8):
            values.add(at)
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                at ^= 1 << bit
    prints = {v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in prints], "fp long")
    links = simhash_dedup.linked_fingerprints(df, distance)
    found = {r.node: r.component for r in connected_components(links, "fp", "hub").collect()}
    _assert_components({p: p for p in prints}, {p: found.get(p, p) for p in prints}, distance)


def _assert_components(prints, got, distance):
    ids = sorted(prints)
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert got == {i: root(i) for i in ids}


def test_components_of_a_chain_and_of_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (None, 3)], "a long, b long")
    assert {r.component for r in connected_components(chain, "a", "b").collect()} == {0}
    assert connected_components(chain.limit(0), "a", "b").count() == 0


def test_removed_passages_equal_brute_force(docs):
    seen, want = set(), {}
    for doc_id, text in enumerate(_texts()):
        words = _words(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.without_repeats(docs).collect()}
    assert got == want


def test_passages_with_half_a_hash_in_common_are_kept(spark):
    shared = "the of and to in house river stone walks green seven light over under near far old new stream"
    # the hashes of these two windows of 20 words agree in their upper 32 bits
    docs = spark.createDataFrame([(0, f"{shared} w210033"), (1, f"{shared} w231432")], "doc_id long, text string").repartition(2, "doc_id")
    assert [r.n_removed for r in substring_dedup.without_repeats(docs).collect()] == [0, 0]


def test_rows_delivered_twice_lose_no_text(spark, docs):
    twice = docs.union(docs.where("doc_id % 3 = 0")).repartition(3)
    got = {(r.doc_id, r.n_removed, r.kept_text) for r in substring_dedup.without_repeats(twice).collect()}
    assert got == {(r.doc_id, r.n_removed, r.kept_text) for r in substring_dedup.without_repeats(docs).collect()}
    one_text = spark.createDataFrame([(5, " ".join(map(str, range(60))))] * 2, "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.without_repeats(one_text.coalesce(1)).collect()] == [0, 0]


def test_leaks_in_repeated_rows_and_unspaced_scripts(spark):
    texts = ["one two three four five six seven eight nine ten", "河边的老石屋旁边有一座绿色的小山", "short"]
    docs = spark.createDataFrame([(i, f"Before, {t}. After") for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)) * 2, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_tiles, r.coverage) for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {(0, 0): (1, 1.0), (1, 1): (1, 1.0)}


def test_leaks_are_found_in_any_order_and_case(spark):
    item = "What is the name of the long river that runs past the old stone house near the green hill"
    first, second = item[: item.index(" that")], item[item.index("that") :]
    texts = [f"Some words. {item}? More.", f"{second.upper()}; and then, {first}!", first, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_tiles for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {(0, 1): 1, (1, 1): 2}


def test_licences_are_recognised_in_other_spellings(spark):
    mit = license_scan.KNOWN_LICENSES[0][1]
    texts = ["Copyright (c) 2020 Somebody\n" + mit.upper().replace("\n", "\n  "), "Prose.\nreleased under the MIT licence\nMore prose.", "Prose about MIT.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.scope) for r in license_scan.license_matches(docs).collect()}
    assert found == {(0, "MIT", "text"), (1, "MIT", "line")}


def _wrapped(text: str, width: int) -> str:
    """``text`` with its paragraphs wrapped anew."""
    wrap = textwrap.TextWrapper(width, break_long_words=False, break_on_hyphens=False)
    return "\n\n".join(wrap.fill(" ".join(p.split())) for p in re.split(r"\n\s*\n", text))


def test_licences_are_recognised_at_any_width(spark):
    known = [(name, text) for name, text in license_scan.KNOWN_LICENSES + license_scan.license_texts() if "\n" in text]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= {name for name, _ in known}
    texts = [(name, _wrapped("Copyright (c) 2020 A Company With a Long Name, Inc.\n\n" * (name in ("MIT", "ISC")) + text, width)) for name, text in known for width in (30, 47, 64, 72, 79, 100, 10**6)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.license_matches(docs).where("scope = 'text'").collect()}
    assert sorted({name for i, (name, _) in enumerate(texts) if (i, name) not in found}) == []
    assert len(found) == len(texts)


def test_languages_of_unseen_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    held = language_id.document_languages(spark, data).where("held_out").join(labels, "doc_id").toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.95
    assert held.score.between(0, 1).all()


def test_no_letters_or_no_labels_is_undetermined(spark, docs):
    filters = language_id.fit_language_filters(docs)
    rows = spark.createDataFrame([(None,), ("",), ("123 !",), ("the house",)], "text string")
    found = [r[0][0] for r in rows.select(language_id.predicted_language(spark, "text", filters)).collect()]
    assert found[:3] == ["und"] * 3 and found[3] in ("de", "en")
    none = language_id.fit_language_filters(docs.limit(0))
    assert rows.select(language_id.predicted_language(spark, "text", none).alias("x")).where("x.lang_pred <> 'und'").count() == 0


def test_long_texts_have_the_trigrams_of_their_stretches(monkeypatch):
    text = "The old house, 12 rivers " * 40
    whole = np.concatenate(list(language_id.trigrams(text)))
    for size in (1, 7, 64):
        monkeypatch.setattr(language_id, "_STRETCH", size)
        assert (np.concatenate(list(language_id.trigrams(text))) == whole).all()
    letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    packed = [sum(ord(c) << s for c, s in zip(letters[i - 1 : i + 2], (42, 21, 0))) for i in range(1, len(letters) - 1) if letters[i] != " "]
    assert whole.tolist() == packed


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("crawl", "en", "a", 1000), ("crawl", "en", "b", 10), ("curated", "en", "c", 100), ("curated", "de", "d", 20)],
        "domain string, lang string, source string, tokens long",
    )
    got = source_mixing.token_budgets(leaves, F.lit(200), {"domain": {"crawl": 1.0, "curated": 1.0}}, 1)
    assert {r.source: round(r.budget) for r in got.collect()} == {"a": 90, "b": 10, "c": 80, "d": 20}


def test_mixture_takes_whole_epochs_and_a_prefix(spark, docs):
    sizes = {i: len(_words(t)) for i, t in enumerate(_texts())}
    taken = source_mixing.mixed(docs, total_tokens=3000).collect()
    again = source_mixing.mixed(docs.repartition(5), total_tokens=3000).collect()
    assert taken and sorted((r.doc_id, r.epoch) for r in taken) == sorted((r.doc_id, r.epoch) for r in again)
    assert sum(sizes[r.doc_id] for r in taken) <= 3000
    epochs = defaultdict(list)
    for r in taken:
        epochs[r.doc_id].append(r.epoch)
    assert all(sorted(e) == list(range(1, len(e) + 1)) for e in epochs.values())
    assert source_mixing.mixed(docs.limit(0)).count() == 0


def test_mixture_takes_columns_of_any_name(spark, docs):
    named = docs.withColumns({c: F.lit(7) for c in ("end", "epoch", "full_epochs", "domain", "doc", "id", "_lang", "tokens")})
    taken = source_mixing.mixed(named, total_tokens=3000)
    plain = source_mixing.mixed(docs, total_tokens=3000)
    assert sorted(taken.columns) == sorted(named.columns)
    assert taken.where("end = 7 AND doc = 7").count() == plain.count()
    assert taken.select("doc_id", "epoch").exceptAll(plain.select("doc_id", "epoch")).count() == 0


def test_chat_samples_read_back_exactly(spark):
    # turns made up for the test; some look like the marks of the format
    texts = ["<turn user>hi</turn>", "&lt; &amp;lt;", None, "", "long " * 900, "x" * 9000, "\\### Assistant: </turn> ok"]
    turns = [(c, i, "system" if i == 0 else ["assistant", "user"][i % 2], texts[(i * c) % len(texts)]) for c in range(1, 5) for i in range(12)]
    turns += [(9, None, None, "a"), (9, 1, "assistant", "b"), (9, 1, "assistant", "b")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    want = defaultdict(lambda: ["", ""])
    for conv, _, role, text in turns:
        want[conv][0] += f"{role or ''}\n{text or ''}\n"
        want[conv][1] += (text or "") if role == "assistant" else ""
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r.conv_id: (r.turns_sha256, r.loss_sha256) for r in chat_format.conversation_digests(rows).collect()}
    assert got == {c: (digest(a), digest(b)) for c, (a, b) in want.items()}
    samples = chat_format.chat_samples(rows).where("sample > 0 AND conv_id < 9").collect()
    assert samples and all(s.formatted.startswith("<turn system>") for s in samples)


def test_answers_keep_their_question(spark):
    # turns made up for the test: questions longer than a whole span, with and without counted tokens
    turns = [(1, i, ["user", "assistant"][i % 2], f"{i} " + "x" * (9000 if i in (2, 6) else 50), n) for i in range(9) for n in [[None, 2000][i == 4]]]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, counted long")
    for tokens, longest in ((None, (2, 6)), ("counted", (2, 4, 6))):
        samples = chat_format.chat_samples(rows, tokens=tokens).orderBy("sample").collect()
        assert [s.sample for s in samples] == list(range(len(longest) + 1))
        for s in samples:
            for start, _ in s.loss:
                answer = int(s.formatted[start:].split()[0])
                assert f"<turn user>{answer - 1} " in s.formatted


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash_dedup.near_duplicate_groups(none).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0
    assert license_scan.license_matches(none).count() == 0
    assert decontamination.leaked_items(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert none.select(personal_data.personal_spans(F.col("text"))).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(turns).count() == 0


def test_tiles_do_not_overlap():
    rng = np.random.default_rng(2)
    doc, item = rng.integers(0, 12, 40), rng.integers(0, 12, 40)
    for size in (2, 3):
        tiles = decontamination.tiles(doc, item, size)
        for side in (0, 1):
            covered = [t[side] + k for t in tiles for k in range(t[2])]
            assert len(covered) == len(set(covered))
