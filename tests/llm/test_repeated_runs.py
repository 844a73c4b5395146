"""Runs against a plain search of all stretches, on small made-up texts."""

import numpy as np
import pytest

from fieldcheck.llm import repeated_runs


def plain_runs(words: list, exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(len(words) // exponent, 0, -1):
        start = None
        for k in range(len(words) - period + 1):
            if k < len(words) - period and words[k] == words[k + period]:
                start = k if start is None else start
            elif start is not None:
                if k + period - start >= max(shortest, exponent * period):
                    found[start, k + period - start] = period  # smaller periods come later and replace multiples
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    words = []
    for _ in range(rng.integers(1, 8)):
        unit = rng.choice(list("abcd")[: rng.integers(1, 5)], rng.integers(1, 9)).tolist()
        words += (unit * int(rng.integers(1, 9)))[: rng.integers(1, 60)]
    return words


@pytest.mark.parametrize("exponent", [3, 4])
def test_runs_in_a_sequence(exponent):
    for seed in range(300):
        words = repetitive_text(seed)
        codes = np.array([ord(w) for w in words] + [1000], dtype=np.uint64)
        runs = repeated_runs.find_in_sequence(codes, len(words), exponent, 6)
        assert list(map(tuple, runs.tolist())) == plain_runs(words, exponent)


def test_common_passages_are_measured_in_one_long_text():
    rng = np.random.default_rng(3)
    codes = np.r_[np.tile(rng.integers(1, 4, 50), 40), np.ones(500), rng.integers(1, 3, 500), 9].astype(np.uint64)
    a, b = rng.integers(0, len(codes), (2, 3000))
    a, b = a[a != b], b[a != b]
    found = repeated_runs.Grammar(codes).agreement(a, b)
    for x, y, length in zip(a, b, found):
        longest = min(len(codes) - x, len(codes) - y)
        differ = np.flatnonzero(codes[x : x + longest] != codes[y : y + longest])
        assert length == differ[0]


def test_texts_without_their_repeats(spark):
    rows = [None, "", " \n\t", "one", "x  x x\nx x x x end", "a b " * 4 + "c", "no repeats here", "ö é " * 10, "a b a b a b a"]
    rows += [" ".join(repetitive_text(k)) for k in range(40)] + ["x x x x x x x x"] * 2
    docs = spark.createDataFrame([(k, t, 7, "z") for k, t in enumerate(rows)] + [(None, None, 7, "z")], "doc_id long, text string, runs long, collapsed string")
    for block_words in (500_000, 30):
        found = repeated_runs.find_runs(docs.repartition(3), block_words=block_words).collect()
        assert len(found) == len(rows) + 1
        for r in found:
            words = ((rows[r.doc_id] if r.doc_id is not None else None) or "").split()
            runs = plain_runs(words)
            assert [tuple(x) for x in r.runs] == runs
            dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
            assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert repeated_runs.find_runs(docs.limit(0)).count() == 0
