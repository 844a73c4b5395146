"""Exact Jaccard similarity join of documents on word shingles, reduced to connected groups.

Candidates. Two sets whose Jaccard similarity reaches the threshold differ in a
bounded number of shingles. Each set is therefore dealt, by shingle hash, into
three parts more than that bound: similar sets have at least three parts in
common. A hash of each part is a key, and sets that share a key meet in the
bucket of the smallest of them.

A shared passage can make a key match, too. So each bucket is first joined by
signatures alone, a bitmap of each set's shingles and its size: only sets that may
overlap enough are linked, which keeps unrelated documents from chaining into one
large group.

Verification. The texts of each candidate group meet in blocks of bounded size and
are compared exactly.

Both joins use a signature tree joined with itself: its nodes hold the combined
bitmap and the size range of the sets below, and node pairs are skipped when
their greatest possible overlap is too small or all their sets are linked already.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.store import workspace, write_step

SETS_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, set_id long, "
    "classes array<struct<size_class: long, bits: binary>>, first long"
)
KEYS_SCHEMA = "set_id long, size_class long, key long"
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes."""
    values = (values ^ np.uint64(seed * 0x2545F4914F6CDD1D & (1 << 64) - 1)) * ODD
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, width: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = max(1, len(words) - width + 1)
    runs = np.full(count, len(words) if len(words) < width else width, dtype=np.uint64)
    for k in range(min(width, len(words))):
        runs = mix(runs * ODD + hashes[k : k + count])
    return np.unique(runs)


@functools.cache
def size_classes(percent: int) -> np.ndarray:
    """Lower bounds of size classes such that similar sets lie in the same class or in neighbours."""
    bounds, edge = [1], 1.0
    while edge < 1e10:
        edge *= 100 / percent
        bounds.append(int(np.ceil(edge - 1e-9)))
    return np.unique(bounds)


def signature(hashes: np.ndarray, largest: int) -> np.ndarray:
    """Bitmap of a set with at least two bits for each shingle of a set of size ``largest``."""
    width = 1 << min(max(int(2 * largest - 1).bit_length(), 6), 20)
    mask = np.zeros(width, dtype=bool)
    mask[(hashes >> np.uint64(40)).astype(np.int64) % width] = True
    return np.packbits(mask)


def join_classes(count: int, percent: int) -> list[tuple[int, int, int]]:
    """The two size classes in which a set of ``count`` shingles may meet similar ones.

    Each with its largest size and how many shingles similar sets there may differ
    in. Where that is none, only equal sets are similar, and the class is left out.
    """
    bounds = size_classes(percent)
    group = int(np.searchsorted(bounds, count, "right")) - 1
    classes = [(g, int(bounds[g + 1])) for g in (group, group + 1)]
    found = [(g, largest, 2 * (largest - 1) * (100 - percent) // (100 + percent)) for g, largest in classes]
    return [c for c in found if c[2]]


def part_keys(hashes: np.ndarray, size_class: int, differ: int) -> np.ndarray:
    """Keys of a set in a size class, of which any similar but different set has at least one too.

    Empty parts would match all sets with the same part empty. They count only if
    more than two are empty, as similar sets have three parts in common.
    """
    part = ((mix(hashes, 1) >> np.uint64(32)) % np.uint64(differ + 3)).astype(np.int64)
    total = np.zeros(differ + 3, dtype=np.uint64)
    np.add.at(total, part, mix(hashes, 2))
    filled = np.bincount(part, minlength=differ + 3) > 0
    number = np.arange(differ + 3, dtype=np.uint64) + np.uint64(size_class << 32)
    made = mix(total + mix(number, 3), 4)
    return (made if (~filled).sum() > 2 else made[filled]).view(np.int64)


def set_id_of(hashes: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


def document_sets(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Per row of ``docs``: size and id of its shingle set, and its signature in each size class unless an earlier row of the batch had it."""
    parts = pa.list_(pa.struct([("size_class", pa.int64()), ("bits", pa.binary())]))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [parts, pa.int64()]
        names = ["doc_id", "text_key", "n_shingles", "set_id", "classes", "first"]
        for batch in batches:
            rows, seen = [], set()
            for doc, text_key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                found = shingles(text.as_py(), width)
                set_id = set_id_of(found)
                new = [] if set_id in seen or not len(found) else join_classes(len(found), percent)
                classes = [{"size_class": g, "bits": signature(found, largest).tobytes()} for g, largest, _ in new]
                seen.add(set_id)
                rows.append((doc, text_key, len(found), set_id, classes, int(found[0] >> np.uint64(1)) if len(found) else None))
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names=names)

    wanted = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return wanted.mapInArrow(convert, SETS_SCHEMA)


def set_keys(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """A row for each key of each set. They are many, so they are made on the way to their join and never stored."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, held, seen = [], [], 0, set()
            for k, text in enumerate(batch["text"], 1):
                found = shingles(text.as_py(), width)
                set_id = set_id_of(found)
                if len(found) and set_id not in seen:
                    seen.add(set_id)
                    for g, _, differ in join_classes(len(found), percent):
                        keys.append(part_keys(found, g, differ))
                        rows.append((set_id, g, len(keys[-1])))
                        held += len(keys[-1])
                if rows and (held >= 500_000 or k == batch.num_rows):
                    ids, classes, counts = np.array(rows, dtype=np.int64).T
                    columns = [np.repeat(ids, counts), np.repeat(classes, counts), np.concatenate(keys)]
                    yield pa.record_batch(list(map(pa.array, columns)), names=["set_id", "size_class", "key"])
                    rows, keys, held = [], [], 0

    return docs.select("text").mapInArrow(convert, KEYS_SCHEMA)


@dataclasses.dataclass
class Node:
    """A range of the ordered sets with what bounds their overlap with others."""

    first: int
    last: int
    bits: np.ndarray
    smallest: int
    largest: int
    crowded: int
    halves: tuple = ()
    joined: bool = False


class SignatureTree:
    """Links sets of one block whose signatures allow them to be similar and, where ``sets`` are given, that are.

    ``root(k)`` is the same for all sets of a connected group.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, first: np.ndarray, percent: int, sets: list | None = None, leaf: int = 64):
        self.percent, self.leaf = percent, leaf
        order = np.lexsort((sizes, first))  # similar sets often have the same smallest shingle
        self.place = np.argsort(order)
        self.sets = [sets[k] for k in order] if sets else None
        self.bits, self.sizes = bits[order], sizes[order]
        self.parent = list(range(len(sizes)))
        self.crowded = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.join(self.build(0, len(sizes)))

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k

    def root(self, k: int) -> int:
        return self.find(int(self.place[k]))

    def build(self, first: int, last: int) -> Node:
        if last - first <= self.leaf:
            bits, halves = np.bitwise_or.reduce(self.bits[first:last]), ()
        else:
            middle = (first + last) // 2
            halves = (self.build(first, middle), self.build(middle, last))
            bits = halves[0].bits | halves[1].bits
        sizes = self.sizes[first:last]
        return Node(first, last, bits, sizes.min(), sizes.max(), self.crowded[first:last].max(), halves)

    def join(self, node: Node) -> None:
        """Link all similar sets below ``node``."""
        if node.halves:
            self.join(node.halves[0])
            self.join(node.halves[1])
            self.cross(*node.halves)
        else:
            for a in range(node.first, node.last):
                self.compare(a, a + 1, node.last)
        node.joined = len({self.find(k) for k in range(node.first, node.last)}) == 1

    def cross(self, a: Node, b: Node) -> None:
        """Link all similar sets of which one lies below ``a`` and the other below ``b``."""
        if a.joined and b.joined and self.find(a.first) == self.find(b.first):
            return
        shared = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.crowded, b.crowded)
        if (100 + self.percent) * min(shared, a.largest, b.largest) < self.percent * (a.smallest + b.smallest):
            return
        if a.halves and (not b.halves or a.last - a.first >= b.last - b.first):
            self.cross(a.halves[0], b)
            self.cross(a.halves[1], b)
        elif b.halves:
            self.cross(a, b.halves[0])
            self.cross(a, b.halves[1])
        else:
            for k in range(a.first, a.last):
                self.compare(k, b.first, b.last)

    def compare(self, a: int, first: int, last: int) -> None:
        shared = np.bitwise_count(self.bits[a] & self.bits[first:last]).sum(axis=1, dtype=np.int64) + self.crowded[a]
        close = (100 + self.percent) * shared >= self.percent * (self.sizes[a] + self.sizes[first:last])
        for b in (np.flatnonzero(close) + first).tolist():
            if self.find(a) != self.find(b) and (self.sets is None or self.similar(a, b)):
                self.parent[self.find(b)] = self.find(a)

    def similar(self, a: int, b: int) -> bool:
        both = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
        return 100 * both >= self.percent * (self.sizes[a] + self.sizes[b] - both)


def link_few(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """What a signature tree without sets would link, for a handful of rows of id, size, smallest shingle and bitmap."""
    masks = [int.from_bytes(r[3]) for r in rows]
    crowded = [r[1] - m.bit_count() for r, m in zip(rows, masks)]
    group, edges = list(range(len(rows))), []
    for a, (i, size, *_) in enumerate(rows):
        for b in range(a):
            other = rows[b][1]
            if group[a] != group[b] and (100 + percent) * min(size, other) >= percent * (size + other):
                shared = (masks[a] & masks[b]).bit_count() + min(crowded[a], crowded[b])
                if (100 + percent) * shared >= percent * (size + other):
                    edges.append((i, rows[b][0]))
                    group = [group[b] if g == group[a] else g for g in group]
    return edges


def link_buckets(members: DataFrame, percent: int, most: int = 30_000) -> DataFrame:
    """Edges ``src``, ``dst`` between sets of a bucket that may be similar by their signatures.

    ``members`` has ``bucket`` and ``size_class``, by which it must be partitioned and
    sorted, ``set_id``, ``n_shingles``, ``first`` and ``bits``. Of a bucket with more than
    ``most`` sets, all are linked to the bucket's own set, and the exact comparison
    decides; so no task holds more than that many signatures.
    """

    def linked(rows: list[tuple]) -> list[tuple[int, int]]:
        if len(rows) <= 12:
            return link_few(rows, percent)
        ids, sizes, first, bits = zip(*rows)
        found = np.frombuffer(b"".join(bits), dtype=np.uint64).reshape(len(ids), -1)
        tree = SignatureTree(found, np.array(sizes), np.array(first), percent, leaf=256)
        roots: dict[int, int] = {}
        edges = [(i, roots.setdefault(tree.root(k), i)) for k, i in enumerate(ids)]
        return [e for e in edges if e[0] != e[1]]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, edges, crowded = None, [], [], False
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("bucket", "size_class", "set_id", "n_shingles", "first", "bits"))
            for bucket, size_class, *row in zip(*columns):
                if (bucket, size_class) != current:
                    if len(rows) > 1 and not crowded:
                        edges += linked(rows)
                    current, rows, crowded = (bucket, size_class), [], False
                rows.append(row)
                if len(rows) > most or crowded:
                    edges += [(r[0], bucket) for r in rows]
                    rows, crowded = [], True
            if edges:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*edges)], names=["src", "dst"])
                edges = []
        if len(rows) > 1 and not crowded and (edges := linked(rows)):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*edges)], names=["src", "dst"])

    return members.mapInArrow(link, "src long, dst long")


def link_blocks(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Join the texts of each ``block`` of ``members`` (``block``, ``set_id``, ``text``): edges ``src``, ``dst`` between linked sets."""

    def link(table: pa.Table) -> pa.Table:
        texts = dict(zip(table["set_id"].to_pylist(), table["text"]))
        ids = list(texts)
        sets = [shingles(t.as_py(), width) for t in texts.values()]
        sizes = np.array([len(s) for s in sets])
        bits = np.stack([signature(s, min(4 * int(sizes.max()), 1 << 15)) for s in sets]).view(np.uint64)
        tree = SignatureTree(bits, sizes, np.array([s[0] for s in sets]), percent, sets)
        roots: dict[int, int] = {}
        edges = [(i, roots.setdefault(tree.root(k), i)) for k, i in enumerate(ids)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*edges)], names=["src", "dst"])

    return members.select("block", "set_id", "text").groupBy("block").applyInArrow(link, "src long, dst long")


def linked_sets(docs: DataFrame, sets: DataFrame, percent: int, width: int, block_shingles: int) -> DataFrame:
    """Connected groups of different but similar sets: ``node`` (a set id) and ``label`` (the smallest of its group)."""
    spark = docs.sparkSession
    smallest = F.min("set_id").over(Window.partitionBy("key"))
    met = set_keys(docs, percent, width).withColumn("bucket", smallest).where("set_id != bucket").select("bucket", "size_class", "set_id").distinct()
    met = write_step(met, workspace(spark, "similar-sets"))
    met = met.unionByName(met.select("bucket", "size_class", F.col("bucket").alias("set_id")).distinct())
    signatures = (
        sets.where("size(classes) > 0")
        .select("set_id", "n_shingles", "first", "classes")
        .dropDuplicates(["set_id"])
    )
    # joined by set alone, so that signatures are shuffled once, and then reduced to that of the bucket's class
    bits = F.filter("classes", lambda c: c["size_class"] == F.col("size_class"))[0]["bits"]
    members = (
        met.join(signatures, "set_id")
        .select("bucket", "size_class", "set_id", "n_shingles", "first", bits.alias("bits"))
        .repartition("bucket", "size_class")
    )
    near = link_buckets(members.sortWithinPartitions("bucket", "size_class"), percent).distinct()
    # a set in many buckets is linked to the smallest set it met, and so are the others that it met
    low = F.min("dst").over(Window.partitionBy("src"))
    near = near.withColumn("low", low).select(F.explode(F.array(F.struct("src", "low"), F.struct(F.col("dst").alias("src"), "low"))).alias("e"))
    near = near.select("e.src", F.col("e.low").alias("dst")).where("src != dst").distinct()
    near = write_step(near, workspace(spark, "similar-sets"))
    groups = connected_components(near.select(F.explode(F.array("src", "dst")).alias("node")), near)

    chosen = (
        sets.join(groups, sets["set_id"] == groups["node"])
        .groupBy("set_id", "label")
        .agg(F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("row"))
        .select("set_id", "label", "row.*")
    )
    weights = chosen.groupBy("label").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    own = docs.select(docs["doc_id"].cast("long").alias("own_id"), F.xxhash64("text").alias("own_key"), "text")
    texts = chosen.join(weights, "label").join(
        own, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    ).select("set_id", "label", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("part"), "text")
    members = write_step(texts, workspace(spark, "similar-sets"))

    # the first set of a group joins each of its blocks, so that blocks of one large group of near copies connect
    everywhere = F.when(F.col("set_id") == F.col("label"), F.sequence(F.lit(0), F.col("blocks") - 1))
    parts = F.explode(F.coalesce(everywhere, F.array("part")))
    edges = link_blocks(
        members.select("label", "set_id", "text", parts.alias("p")).withColumn("block", F.struct("label", "p")), percent, width
    )
    edges = write_step(edges, workspace(spark, "similar-sets"))
    linked = connected_components(groups.select("node"), edges)

    # sets of split groups that are not linked to the first set yet must also meet the other blocks
    apart = (
        members.where("blocks > 1")
        .join(linked.withColumnRenamed("label", "linked"), F.col("set_id") == F.col("node"))
        .join(linked.select(F.col("node").alias("label"), F.col("label").alias("main")), "label")
        .where("linked != main")
        .select("label", "set_id", "text", "blocks", "part")
    )
    if apart.isEmpty():
        return linked
    visiting = apart.select("label", "set_id", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("p"), F.col("part").alias("guest"))
    hosts = members.join(apart.select("label", F.col("part").alias("guest")).distinct(), "label")
    hosts = hosts.select("label", "set_id", "text", F.col("part").alias("p"), "guest")
    more = link_blocks(visiting.unionByName(hosts).withColumn("block", F.struct("label", "p", "guest")), percent, width)
    return connected_components(groups.select("node"), edges.unionByName(more))


def similar_documents(
    docs: DataFrame, percent: int = 90, width: int = 3, block_shingles: int = 4_000_000
) -> DataFrame:
    """Group documents connected through pairs whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A shingle is a run of ``width`` words.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per
    row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    group. A null or wordless text has no shingles and is only its own group.
    Repeated rows give repeated result rows. A null id never names a group that
    has other ids. Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    sets = write_step(document_sets(docs, percent, width), workspace(spark, "shingle-sets"))
    linked = linked_sets(docs, sets, percent, width, block_shingles)
    group = F.coalesce("label", "set_id").alias("group")
    rows = sets.join(linked, sets["set_id"] == linked["node"], "left").select("doc_id", "n_shingles", group)
    first = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return rows.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies; rows without an id stay."""
    groups = similar_documents(docs, percent, width)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Connected groups of near-identical documents at a Jaccard similarity of 0.9 on three-word shingles."""
    return similar_documents(spark.read.parquet(f"{path}/documents.parquet"))
