"""The results that the document jobs report, against plain versions over a small stored corpus with odd rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldcheck.llm import decontamination, jaccard_join, language_id, line_dedup, lm_scoring, quality_rules, secret_scan

TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = re.compile("[A-Z]+")
WORDS = {
    "en": "the river walks under Old trees and stones with light 42 # of été".split(),
    "de": "der Fluß läuft unter alten Bäumen und Steinen mit Licht 42 | von Tür".split(),
}


def lower(text: str | None) -> str:
    return UPPER.sub(lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(lang: str, seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], length))


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    long = prose("en", 900, 40)
    return [("b", long), ("a", "Short ITEM, this"), ("c", long), (None, None), ("d", ""), ("e", " - ")]


@pytest.fixture(scope="module")
def texts(items) -> list[tuple]:
    rows = [(k, prose(lang, k, 5 + 9 * (k % 30)), lang) for k in range(120) for lang in ("en", "de")[k % 2 :][:1]]
    copied = prose("en", 901, 260)
    # made-up credentials
    secret = "Übung PassWord = 'abcdefgh1' token:short AKIA" + "B2" * 8 + " AKIAX " + "0f" * 20 + " api_key=" + "ab" * 18
    others = [None, "", " \n\t", "12 34", "one", copied, copied, copied.replace("river", "lake", 1), secret]
    others += [items[0][1].upper() + " tail", "x short item THIS y", prose("de", 902, 900) + " " + items[0][1][:90]]
    others += [f"Shared \n own {k}\n\x0bSHARED\n\n own {k}" for k in range(11)] + ["a b c a b c a b c\na b c"]
    return rows + [(200 + k, t, None if k % 3 else "en") for k, t in enumerate(others)]


@pytest.fixture(scope="module")
def corpus(spark, texts, items, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, "web", len(t or "")) for i, t, lang in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i, _, _ in texts if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_document_secrets(spark, corpus, texts):
    assign = re.compile(
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    )
    rules = [("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    rows = {r.doc_id: r for r in secret_scan.document_secrets(spark, corpus).collect()}
    assert len(rows) == len(texts)
    for doc, text, _ in texts:
        found = [
            (m.start(), k, m.end())
            for k, (_, pattern, group, shortest) in enumerate(rules)
            for m in pattern.finditer(text or "")
            if len(m[group]) >= shortest
        ]
        row, counts = rows[doc], Counter(k for _, k, _ in found)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts[0], counts[1], counts[2])
        spans = [f"{rules[k][0]}:{start}:{end}" for start, k, end in sorted(found)]
        assert row.base_sha256 == sha(",".join(spans)) and set(spans) <= set(row.spans.split(","))


def test_deduplicated_lines(spark, corpus, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    shared = Counter(k for _, t, _ in texts for k in {key(x) for x in (t or "").split("\n")})
    expected = set()
    for doc, text, _ in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or shared[key(x)] < 10]
        expected.add((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in line_dedup.deduplicated_lines(spark, corpus).collect()} == expected
    assert sum(dropped for _, _, dropped, _ in expected) == 22


def test_benchmark_overlaps(spark, corpus, texts, items):
    passages = []
    for item, text in items:
        words = WORD.findall(lower(text))
        passages += [(item, words[k : k + 13]) for k in range(max(1, len(words) - 12) if words else 0)]
    rows = {r.doc_id: r for r in decontamination.benchmark_overlaps(spark, corpus).collect()}
    verdicts = Counter()
    for doc, text, _ in texts:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item, passage in passages:
            for k in range(len(words) - len(passage) + 1):
                if words[k : k + len(passage)] == passage:
                    hit.update(range(k, k + len(passage)))
                    found.add(item)
        contaminated = bool(hit) and 20 * len(hit) >= len(words)
        expected = (doc, len(words), len(hit), len(found), sha(",".join(sorted(found))), contaminated)
        assert tuple(rows[doc])[:6] == expected
        verdicts[bool(hit), contaminated] += 1
    assert len(verdicts) == 3  # clean, slightly touched and contaminated documents


def test_document_languages(spark, corpus, texts):
    rows = {r.doc_id: r for r in language_id.document_languages(spark, corpus).collect()}
    right = []
    for doc, text, lang in texts:
        row = rows[doc]
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 4 == 2) and 0 <= row.score <= 1
        if not any(c.isalpha() for c in text or ""):
            assert row.lang_pred == "und"
        elif row.held_out and doc < 200:
            right.append(row.lang_pred == lang)
    assert len(right) > 20 and np.mean(right) > 0.95


def test_document_scores(spark, corpus, texts):
    tokens = {doc: [*TOKEN.findall(lower(text)), None] for doc, text, _ in texts}  # None: the end of a text
    held = {doc: zlib.crc32(str(doc).encode()) % 10 == 0 for doc in tokens}
    counts = Counter(t for doc, found in tokens.items() if not held[doc] for t in found)
    total = sum(counts.values())
    rows = lm_scoring.document_scores(spark, corpus).collect()
    assert len(rows) == len(texts) and any(held.values())
    for r in rows:
        here = tokens[r.doc_id]
        expected = (held[r.doc_id], len(here), sum(t in counts for t in here), total)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == expected
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in here)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_document_groups(spark, corpus, texts):
    sets = {}
    for doc, text, _ in texts:
        words = TOKEN.findall(lower(text))
        sets[doc] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    rows = {tuple(r)[:3] for r in jaccard_join.document_groups(spark, corpus).collect()}
    assert rows == {(doc, len(s), group[doc]) for doc, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_document_quality(spark, corpus, texts):
    rows = {r.doc_id: r for r in quality_rules.document_quality(spark, corpus).collect()}
    for doc, text, _ in texts:
        words = TOKEN.findall(text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if TOKEN.search(x)]
        symbols, row = len(re.findall(r"[#*$%&|<>]", text or "")), rows[doc]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (doc, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(row)[:7] == expected
        assert row.kept is (not failed and row.reason is None)
