"""Find stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a period: words that far apart are the same. It
is found in two steps. A run of four periods or more leaves a position on every
grid of three periods' width where a word equals the one a period later; these
positions are the candidates. How far each one's equality reaches is then asked
of a grammar of the text.

The grammar is made by recompression. Level by level, stretches of one symbol
become a symbol of their own (with their length), then pairs of neighbours do,
chosen by a property of the symbols alone, so that equal passages are compressed
alike wherever they stand. Two positions are compared by climbing while their
symbols agree and climbing down where they stop agreeing, in a few steps a level.
Symbols are told apart by 64-bit hashes.

Many texts are handled together as one sequence with a different mark after each.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def scramble(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit values."""
    values = (values + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(29))


@dataclasses.dataclass
class Level:
    """Symbols of one level; symbol ``k`` is part of symbol ``owner[k]`` above, whose first part is ``first[owner[k]]``."""

    symbols: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    blocks: bool

    def starts(self, at: np.ndarray) -> np.ndarray:
        """Whether a symbol of the level above begins at each place."""
        return self.first[self.owner[at]] == at

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray | int:
        """How many symbols on two places with the same symbol are sure to agree."""
        if not self.blocks:
            return 1
        return np.minimum(self.first[self.owner[a] + 1] - a, self.first[self.owner[b] + 1] - b)


class Grammar:
    """Run-length grammar of ``symbols``, whose last one must be found nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        blocks = True
        while len(symbols) > 1:
            if blocks:
                inside = np.r_[False, symbols[1:] == symbols[:-1]]
            else:
                left = (scramble(symbols, len(self.levels)) & np.uint64(1)).astype(bool)
                inside = np.r_[False, left[:-1] & ~left[1:]]
            first = np.flatnonzero(~inside)
            if len(first) < len(symbols) or not blocks:
                bounds = np.append(first, len(symbols)).astype(np.int32)
                owner = (np.cumsum(~inside) - 1).astype(np.int32)
                self.levels.append(Level(symbols, owner, bounds, blocks))
                merged, long = symbols[first], np.diff(bounds) > 1
                second = np.diff(bounds)[long].astype(np.uint64) if blocks else symbols[first[long] + 1]
                merged[long] = scramble(merged[long] * np.uint64(3) + scramble(second, 1 + blocks), 3)
                symbols = merged
            blocks = not blocks

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are the same from each place in ``a`` and the different one in ``b`` on."""
        query, x, y = np.arange(len(a)), a.copy(), b.copy()
        stopped = []
        for level in self.levels:
            same = level.symbols[x] == level.symbols[y]
            stopped.append([(query[~same], x[~same], y[~same])])
            query, x, y = query[same], x[same], y[same]
            apart = np.flatnonzero(~(level.starts(x) & level.starts(y)))
            step = level.common(x[apart], y[apart])
            x[apart] += step
            y[apart] += step
            up = np.ones(len(query), dtype=bool)
            up[apart] = level.starts(x[apart]) & level.starts(y[apart]) & (level.symbols[x[apart]] == level.symbols[y[apart]])
            stopped[-1].append((query[~up], x[~up], y[~up]))
            query, x, y = query[up], level.owner[x[up]], level.owner[y[up]]
        query, x, y = (np.zeros(0, dtype=np.int64),) * 3
        for level, found in zip(reversed(self.levels), reversed(stopped)):
            x, y = level.first[x], level.first[y]
            same = np.flatnonzero(level.symbols[x] == level.symbols[y])
            step = level.common(x[same], y[same])
            x[same] += step
            y[same] += step
            query, x, y = (np.concatenate(c) for c in zip((query, x, y), *found))
        out = np.zeros(len(a), dtype=np.int64)
        out[query] = x - a[query]
        return out


def candidates(words: np.ndarray, longest: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods such that every run of ``exponent`` periods has one of its places with its period."""
    places, periods = [], []
    for period in range(1, longest // exponent + 1):
        step = (exponent - 1) * period
        found = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
    if not places:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_in_sequence(words: np.ndarray, longest: int, exponent: int, shortest: int) -> np.ndarray:
    """Rows of start, length and period of all runs in ``words``, by start and period; texts in it have up to ``longest`` words."""
    place, period = candidates(words, longest, exponent)
    if not len(place):
        return np.zeros((0, 3), dtype=np.int64)
    after = Grammar(words).agreement(place, place + period)
    last = len(words) - 1
    # the other way round, the sequence must end with a mark as well
    turned = Grammar(np.append(words[::-1], np.uint64(0)))
    before = turned.agreement(last - place - period, last - place) - 1
    start, length = place - before, before + after + period
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(shortest, exponent * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a run has all multiples of its smallest period too
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with only the first period of each run."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6, block_words: int = 500_000) -> DataFrame:
    """All runs of at least ``exponent`` periods and ``shortest`` words in each text, and the text without the repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    what white space separates. Returns a row per row: ``doc_id``, ``runs``
    (``start`` from word 0, ``length`` and smallest ``period`` in words, by start
    and period) and ``collapsed``, the words joined by single spaces without those
    after the first period of a run. A null, empty or blank text has no runs and
    an empty ``collapsed``. Texts are searched in blocks of ``block_words`` words;
    a longer text is a block of its own.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")[:2]] + ["collapsed"]

    def search(docs: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        marks = iter(range(1 << 40, 1 << 41))
        codes = [c for t in texts for c in (*(numbers.setdefault(w, len(numbers) + 1) for w in t), next(marks))]
        ends = np.cumsum([len(t) + 1 for t in texts])
        starts = np.r_[0, ends[:-1]]
        runs = find_in_sequence(np.array(codes, dtype=np.uint64), max(map(len, texts)), exponent, shortest)
        bounds = np.searchsorted(runs[:, 0], np.r_[starts, ends[-1]])
        runs[:, 0] -= np.repeat(starts, np.diff(bounds))
        kept = [without_repeats(t, runs[a:b]) for t, a, b in zip(texts, bounds, bounds[1:])]
        found = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)
        return pa.record_batch([pa.array(docs, pa.int64()), lists, pa.array(kept, pa.binary()).cast(pa.string())], names=names)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            # texts of like length together: periods are tried up to a part of the longest one
            order = np.argsort([len(t.as_py() or "") for t in texts], kind="stable")
            held, size = [], 0
            for k in order.tolist():
                words = (texts[k].as_py() or "").encode("utf-8", "replace").split()
                if held and size + len(words) > block_words:
                    yield search(*map(list, zip(*held)))
                    held, size = [], 0
                held.append((ids[k], words))
                size += len(words) + 1
            if held:
                yield search(*map(list, zip(*held)))

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(convert, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, the one repeated most often, and digests of all runs and of the text without repeats."""
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
