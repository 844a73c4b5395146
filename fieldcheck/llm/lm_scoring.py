"""Score documents with a hashed maximum-entropy language model.

A word's probability is that of its class given the two words before it, times
that of the word within its class. The class probability is a softmax over
weights of hashed features: the previous word, the pair of previous words, and
the word before the previous one (a skip). There are more weights the larger the
corpus is, up to a bound. Within a class, where the class is
the only feature, the best weights are log counts, which are taken from all
training documents.

Texts are split into words once and stored in blocks of documents, each with its
own list of distinct words. Word counts, which may be of any number, travel to
the blocks by joins; only the weights are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import workspace

CLASSES = 32
ROWS = (4096, 32768)  # fewest and most rows of weights, which every task receives and returns
STRIPES = 16  # in which weights are summed
SMOOTHING = 0.1
BLOCKS_SCHEMA = (
    "block long, docs array<long>, held array<boolean>, ends array<long>, "
    "codes binary, hashes binary, words array<binary>, counts array<long>, classes array<int>"
)
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class WordCodes(dict):
    """Consecutive numbers for words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def word_blocks(docs: DataFrame, block_chars: int = 12_000_000) -> DataFrame:
    """Documents (``doc_id``, ``text``, ``held_out``) as blocks of word codes; every text ends with the empty word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        fields = [("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_()))]
        fields += [("ends", pa.list_(pa.int64())), ("codes", pa.binary()), ("hashes", pa.binary())]
        schema = pa.schema(fields + [("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64())), ("classes", pa.list_(pa.int32()))])
        names, held, codes, words, size = [], [], [], WordCodes(), 0

        def row() -> tuple:
            ends = np.cumsum([len(c) for c in codes])
            seen = [c for c, h in zip(codes, held) if not h]
            counts = np.bincount(np.concatenate(seen), minlength=len(words)) if seen else np.zeros(len(words), int)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(32)
            hashes = hashes.astype(np.uint32)
            packed = (np.concatenate(codes).tobytes(), hashes.tobytes())
            return number, names, held, ends, *packed, list(words), counts, hashes % CLASSES

        for batch in batches:
            for doc, out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
                split = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                split.append(b"")
                codes.append(np.fromiter(map(words.__getitem__, split), np.uint32, len(split)))
                names.append(doc)
                held.append(out)
                size += 7 * len(split)
                if size >= block_chars:
                    yield to_batch([row()], schema)
                    names, held, codes, words, size = [], [], [], WordCodes(), 0
                    number += 1
        if names:
            yield to_batch([row()], schema)

    return docs.select(docs["doc_id"].cast("long"), "held_out", "text").mapInArrow(encode, BLOCKS_SCHEMA)


def features(hashes: np.ndarray, new: np.ndarray, part: np.ndarray, rows: int) -> np.ndarray:
    """Weight rows of the three features of the tokens at places ``part``, where ``new`` marks those that begin a document."""
    before, earlier = hashes[part - 1].astype(np.uint64), hashes[part - 2].astype(np.uint64)
    before[new[part]] = 1
    earlier[new[part] | new[part - 1]] = 1
    shift = np.uint64(64 - rows.bit_length() + 1)
    scramble = lambda x, seed: ((x + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)) >> shift
    pair = before * np.uint64(0xC2B2AE3D27D4EB4F) ^ earlier
    return np.stack([scramble(before, 1), scramble(pair, 2), scramble(earlier, 3)]).astype(np.int64)


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    chances = weights[rows[0]]
    chances += weights[rows[1]]
    chances += weights[rows[2]]
    np.exp(chances, out=chances)
    chances /= (chances @ np.ones(CLASSES, dtype=np.float32))[:, None]
    return chances


def train_block(weights: np.ndarray, codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray, rate: float) -> None:
    """Gradient steps over one block's tokens, in place."""
    tokens, new = hashes[codes], np.zeros(len(codes), dtype=bool)
    new[starts] = True
    flat, across = weights.reshape(-1), np.arange(CLASSES)
    for k in range(0, len(tokens), 1024):
        right = (tokens[k : k + 1024] % CLASSES).astype(np.int64)
        part = features(tokens, new, np.arange(k, k + len(right)), len(weights))
        error = class_chances(weights, part)
        error[np.arange(len(right)), right] -= 1
        error *= -rate
        for row in part:
            np.add.at(flat, (row[:, None] * CLASSES + across).ravel(), error.ravel())
        np.clip(weights, -6, 6, out=weights)  # a text that repeats one word must not let them run away


def arrays_of(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row["codes"], np.uint32), np.array(row["ends"]), np.frombuffer(row["hashes"], np.uint32)


def weight_rows(tokens: int) -> int:
    """Rows of weights for so many training tokens: one for 64 tokens within the bounds, a power of two."""
    return min(max(1 << int(tokens // 64).bit_length(), ROWS[0]), ROWS[1])


def train_weights(blocks: DataFrame, rows: int, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """Class weights from all documents that are not held out.

    In each round every block takes gradient steps from the common weights over
    its share of the documents. A row of weights then moves by the mean step of the
    blocks that have its features, so that rare features count as much as common ones.
    """
    weights = np.zeros((rows, CLASSES), dtype=np.float32)
    for turn in range(rounds):
        sent = blocks.sparkSession.sparkContext.broadcast(weights)

        def step(batches: Iterator[pa.RecordBatch], turn: int = turn, sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros((rows, CLASSES + 1), dtype=np.float32)  # steps, and the blocks that took one
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {c: batch[c][k].as_py() for c in ("codes", "ends", "hashes", "held")}
                    codes, ends, hashes = arrays_of(row)
                    texts = np.split(codes, ends[:-1])
                    mine = [t for i, (t, out) in enumerate(zip(texts, row["held"])) if not out and i % rounds == turn]
                    if mine:
                        own, sizes = sent.value.copy(), np.array([len(t) for t in mine])
                        train_block(own, np.concatenate(mine), np.cumsum(sizes) - sizes, hashes, rate)
                        own -= sent.value
                        total[:, :CLASSES] += own
                        total[:, CLASSES] += own.any(axis=1)
            if total.any():
                stripes = [s.tobytes() for s in np.split(total.astype(np.float16), STRIPES)]
                yield pa.record_batch([list(range(STRIPES)), stripes], names=["stripe", "total"])

        schema = "stripe long, total binary"
        parts = blocks.select("codes", "ends", "hashes", "held").mapInArrow(step, schema)
        sums = parts.repartition(STRIPES, "stripe").mapInArrow(sum_stripes, schema).collect()
        if not sums:
            break
        size = rows // STRIPES
        for row in sums:
            steps = np.frombuffer(row["total"], dtype=np.float32).reshape(size, CLASSES + 1)
            weights[row["stripe"] * size :][:size] += steps[:, :CLASSES] / np.maximum(steps[:, CLASSES:], 1)
    return weights


def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per stripe with the sum of ``total``."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, total in zip(batch["stripe"].to_pylist(), batch["total"]):
            sums[stripe] = sums.get(stripe, np.float32(0)) + np.frombuffer(total.as_buffer(), dtype=np.float16)
    if sums:
        yield pa.record_batch([list(sums), [t.tobytes() for t in sums.values()]], names=["stripe", "total"])


def word_counts(blocks: DataFrame) -> DataFrame:
    """Training count ``n`` of each block's words over all blocks; ``first`` marks one row per distinct word."""
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "classes")).alias("place", "w"))
    return pairs.select(
        "block",
        "place",
        F.col("w.classes").alias("class"),
        F.expr("sum(w.counts) over (partition by w.words)").alias("n"),
        F.expr("min(block) over (partition by w.words) = block").alias("first"),
    )


def score_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """Log10 probability of every document under a model of those not ``held_out``, and the number of training tokens.

    ``docs`` needs ``doc_id``, ``text`` and the boolean ``held_out``; other columns
    are ignored. Words are lower-cased in ASCII and every text ends with one end
    token, so a null or empty text has one token. ``n_known`` counts tokens that
    occur in training. ``base_score`` is the smoothed unigram log10 probability,
    ``score`` that of the class model. Repeated rows are scored and counted each.
    """
    spark = docs.sparkSession
    location = workspace(spark, "word-blocks")
    word_blocks(docs).write.option("maxRecordsPerFile", 4).parquet(f"{location}/blocks")
    blocks = spark.read.parquet(f"{location}/blocks")
    word_counts(blocks).write.parquet(f"{location}/counts")
    counts = spark.read.parquet(f"{location}/counts")
    sizes = np.zeros((CLASSES, 2))
    known = counts.where("first and n > 0").groupBy("class").agg(F.sum("n"), F.count(F.lit(1)))
    for row in known.collect():
        sizes[row[0]] = row[1:]
    tokens, distinct = sizes.sum(axis=0)
    weights = spark.sparkContext.broadcast(train_weights(blocks, weight_rows(int(tokens))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
        names = [c.split()[0] for c in SCORES_SCHEMA.split(", ")]
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k].as_py() for c in ("codes", "ends", "hashes", "held", "docs")}
                codes, ends, hashes = arrays_of(row)
                found = batch["found"][k].values.flatten()
                count = np.zeros(len(hashes))
                count[found[0].to_numpy()] = found[1].to_numpy()
                starts, classes = np.r_[0, ends[:-1]], (hashes % CLASSES).astype(np.int64)
                base = np.log10((count + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
                room = sizes[classes]
                inside = np.log10((count + SMOOTHING) / (room[:, 0] + SMOOTHING * (room[:, 1] + 1)))
                model = inside[codes]
                tokens_here, new = hashes[codes], np.zeros(len(codes), dtype=bool)
                new[starts] = True
                for at in range(0, len(codes), 1 << 14):
                    part = np.arange(at, min(at + (1 << 14), len(codes)))
                    chances = class_chances(weights.value, features(tokens_here, new, part, len(weights.value)))
                    right = chances[np.arange(len(chances)), classes[codes[part]]]
                    model[part] += np.log10(np.maximum(right, 1e-30))
                total = lambda x: np.add.reduceat(x, starts)
                columns = (row["docs"], row["held"], np.diff(np.r_[0, ends]), total((count > 0).astype(np.int64)[codes]))
                yield pa.record_batch(list(map(pa.array, (*columns, total(base[codes]), total(model)), types)), names=names)

    found = counts.groupBy("block").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    joined = blocks.drop("words", "counts", "classes").join(found, "block")
    return joined.mapInArrow(score, SCORES_SCHEMA), int(tokens)


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every document, holding out those whose id's checksum is divisible by ten."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    held = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 10 == 0, F.lit(False))
    scores, tokens = score_documents(docs.select("doc_id", "text", held.alias("held_out")))
    columns = ["doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens")]
    return scores.select(*columns, "base_score", "score")
