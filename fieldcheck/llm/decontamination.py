"""Find passages of benchmark items in training documents with suffix arrays.

The documents of each Arrow batch form a shard. Its suffix array holds the word
positions at which a benchmark passage can begin, sorted by the words that
follow. Every suffix of every benchmark item is looked up there by binary
search, which gives all places of its passages. Documents never leave their
task; benchmark items are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import dataclasses
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases ASCII letters, keeps digits and all non-ASCII bytes, and turns everything else into blanks.
WORD_BYTES = bytes(
    b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
OVERLAP_SCHEMA = (
    "n_words long, n_hit long, items array<string>, longest_match long, longest_start long, longest_item string"
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


@dataclasses.dataclass
class ItemBlock:
    """Benchmark items ready for lookup: their distinct passages as sortable keys and where each occurs."""

    items: list[str]
    vocabulary: dict[bytes, int]
    lead: int
    leads: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    position: np.ndarray


def lead_hash(ids: np.ndarray, lead: int) -> np.ndarray:
    """Hash to 20 bits of the ``lead`` words from each position on."""
    count = len(ids) - lead + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(lead):
        mixed = (mixed + ids[k : k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64)


def keys_of(ids: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(ids.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def prepare_items(items: list[tuple[str, str]], width: int) -> ItemBlock | None:
    """Passages of ``width`` words of each (id, text); an item with fewer words is one passage, one with none is left out."""
    vocabulary: dict[bytes, int] = defaultdict(lambda: len(vocabulary) + 1)
    places: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
    for k, (_, text) in enumerate(items):
        ids = [vocabulary[w] for w in words_of(text)]
        for j in range(max(1, len(ids) - width + 1) if ids else 0):
            places[tuple(ids[j : j + width])].append((k, j))
    if not places:
        return None
    lengths = np.array([len(p) for p in places])
    padded = lambda value: np.array([p + (value,) * (width - len(p)) for p in places])
    low, lead = padded(0), min(3, int(lengths.min()))
    leads = np.zeros(1 << 20, dtype=bool)
    leads[np.concatenate([lead_hash(np.array(p[:lead]), lead) for p in places])] = True
    entries = [e for p in places.values() for e in p]
    first = np.concatenate([[0], np.cumsum([len(p) for p in places.values()])])
    owner, position = np.array(entries).T
    high = keys_of(padded(2**32 - 1))
    return ItemBlock([i for i, _ in items], dict(vocabulary), lead, leads, keys_of(low), high, lengths, first, owner, position)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[k], starts[k] + 1, ...``, ``counts[k]`` numbers for each k."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def look_up(words: list[bytes], block: ItemBlock, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All places of the block's passages among ``words``: word position, passage length, item and position in the item."""
    known = np.fromiter((block.vocabulary.get(w, 0) for w in words), dtype=np.uint32, count=len(words))
    ids = np.concatenate([known, np.zeros(width, dtype=np.uint32)])
    suffixes = np.flatnonzero(block.leads[lead_hash(ids, block.lead)[: len(words)]])
    keys = keys_of(ids[suffixes[:, None] + np.arange(width)])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    left = np.searchsorted(keys, block.low, "left")
    found = np.maximum(np.searchsorted(keys, block.high, "right") - left, 0)
    passage = np.repeat(np.arange(len(found)), found)
    at = suffixes[order[spread(left, found)]]
    owners = np.diff(block.first)[passage]
    entry = spread(block.first[passage], owners)
    return np.repeat(at, owners), np.repeat(block.lengths[passage], owners), block.owner[entry], block.position[entry]


def overlaps(texts: list[str | None], blocks: list, width: int) -> list[tuple]:
    """For each text the fields of ``OVERLAP_SCHEMA``."""
    words: list[bytes] = []
    starts = []
    for text in texts:
        starts.append(len(words))
        words += words_of(text)
        words += [b""] * width  # no passage crosses into the next document
    edges = np.array(starts + [len(words)])
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    longest: dict[int, tuple[int, int, str]] = {}
    for sent in blocks:
        block = sent.value
        at, length, owner, position = look_up(words, block, width)
        if not len(at):
            continue
        np.add.at(covered, at, 1)
        np.add.at(covered, at + length, -1)
        doc = np.searchsorted(edges, at, "right") - 1
        order = np.lexsort((at, at - position, owner))
        at, length, owner, doc, shift = (x[order] for x in (at, length, owner, doc, (at - position)))
        new = np.r_[True, (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)]
        runs = np.flatnonzero(new)
        reach = np.diff(np.r_[runs, len(at)]) - 1 + length[runs]
        for d, n, a, o in zip(doc[runs].tolist(), reach.tolist(), at[runs].tolist(), owner[runs].tolist()):
            items[d].add(block.items[o])
            if n > longest.get(d, (0,))[0]:
                longest[d] = (n, a - starts[d], block.items[o])
    hits = np.add.reduceat(np.cumsum(covered)[:-1] > 0, edges[:-1], dtype=np.int64)
    sizes = np.diff(edges) - width
    return [
        (int(n), int(h), sorted(items.get(d, ())), *longest.get(d, (0, None, None)))
        for d, (n, h) in enumerate(zip(sizes, hits))
    ]


def benchmark_blocks(benchmark: DataFrame, width: int, block_bytes: int) -> list:
    """The items as broadcasts of about ``block_bytes`` of text each, so that the driver prepares one block at a time.

    A Python worker keeps every block that it has read: the whole benchmark must fit its memory.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(benchmark["item_id"].cast("string"), F.lit("")).alias("item"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // block_bytes)
    sent = []
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).collect()
        block = prepare_items([tuple(r) for r in rows], width)
        if block:
            sent.append(spark.sparkContext.broadcast(block))
    return sent


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, into: str = "overlap", width: int = 13, block_bytes: int = 8 << 20
) -> DataFrame:
    """Add a struct column ``into`` that tells how much of each document consists of benchmark passages.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. Words
    are runs of ASCII letters and digits, lower-cased, and of any non-ASCII
    characters. A passage is ``width`` consecutive words of an item, or the whole
    of a shorter one. The struct holds ``n_words``, ``n_hit`` (words within any
    passage), ``items`` (ids of the items with passages in the document, as
    sorted strings), and the longest verbatim match: its length, its first word
    and its item; matches that hold no whole passage are not looked for. Null or empty texts have no words; items without words never
    match; a null item id counts as an empty string. Rows and columns are kept.
    """
    blocks = benchmark_blocks(benchmark, width, block_bytes)

    @F.arrow_udf(OVERLAP_SCHEMA)
    def measure(texts: pa.Array) -> pa.Array:
        rows, held, size = [], [], 0
        for text in texts:
            held.append(text.as_py())
            size += len(held[-1] or "")
            if size >= 4 << 20:
                rows += overlaps(held, blocks, width)
                held, size = [], 0
        if held:
            rows += overlaps(held, blocks, width)
        names = ["n_words", "n_hit", "items", "longest_match", "longest_start", "longest_item"]
        types = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names
        )

    return docs.withColumn(into, measure("text"))


def is_contaminated(overlap: str = "overlap"):
    """At least one word in twenty lies within a benchmark passage."""
    hit, words = F.col(f"{overlap}.n_hit"), F.col(f"{overlap}.n_words")
    return (hit > 0) & (20 * hit >= words)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents."""
    name = "overlap_" + "_".join(docs.columns)[:40]
    return find_overlaps(docs, benchmark, name).where(~is_contaminated(name)).drop(name)


def benchmark_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Measure every document's overlap with the benchmark items."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "overlap.longest_match",
        "overlap.longest_start",
        "overlap.longest_item",
    )
