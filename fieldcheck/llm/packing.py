"""Pack document pieces into training sequences of one length by cutting-stock column generation.

The pieces' lengths, rounded up to a few hundred classes, form a histogram. A
linear program chooses how often to use each *pattern* (a multiset of classes
that fits into a sequence); new patterns are priced by a knapsack dynamic
program until none improves it. The rounded counts fix which class sits in
which sequence, and the pieces, ranked within their class, take those places.
The program sees only the histogram, so its cost does not depend on the
number of documents.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import workspace
from .tokens import token_pieces

SLOTS_SCHEMA = "pack_class int, first long, last long, copies long, base long"


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by Gauss-Jordan elimination.

    Plain array arithmetic: the threads of linear-algebra routines can wait for
    ever in a process that also hosts a Spark session.
    """
    size = len(matrix)
    work = np.hstack([matrix.astype(float), np.eye(size)])
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(work[k:, k])))
        work[[k, pivot]] = work[[pivot, k]]
        work[k] /= work[k, k]
        factors = work[:, k].copy()
        factors[k] = 0
        work -= factors[:, None] * work[k]
    return work[:, size:]


def times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (matrix * vector).sum(axis=1)


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes within ``capacity`` of the greatest total worth (unbounded knapsack), as counts."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fitting = np.searchsorted(sizes, room, "right")
        if fitting:
            total = best[room - sizes[:fitting]] + worth[:fitting]
            k = int(np.argmax(total))
            if total[k] > best[room]:
                best[room], taken[room] = total[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def greedy_patterns(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> np.ndarray:
    """One pattern per size as columns, each filled largest first from what earlier ones left over.

    Every pattern uses up one size that no later one contains, so the columns are a feasible first basis.
    """
    left, columns = wanted.copy(), []
    for _ in sizes:
        pattern, room = np.zeros(len(sizes)), capacity
        for k in np.flatnonzero(left > 0)[::-1]:
            pattern[k] = room // sizes[k]
            room -= pattern[k] * sizes[k]
        times = np.min(left[pattern > 0] / pattern[pattern > 0])
        spent = int(np.argmin(np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)))
        left = np.maximum(left - times * pattern, 1e-12 * (left > 0))
        left[spent] = 0
        columns.append(pattern)
    return np.column_stack(columns)


def cutting_stock(demand: dict[int, int], capacity: int, gap: float = 2e-3) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each so that every piece of ``demand`` (size to count) has exactly one place.

    Column generation stops once the number of sequences is within ``gap`` of
    its lower bound or stays the same for long. Counts are rounded down and the few pieces left over are
    placed largest first, each where it fits most tightly.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    wanted = np.array([demand[s] for s in sizes], dtype=float)
    basis = greedy_patterns(sizes, wanted, capacity)
    rounds, lowest, since = 0, np.inf, 0
    while since <= len(sizes):  # exchanges that gain nothing could go on for ever
        if rounds % 50 == 0:  # rank-one updates lose precision over time
            inverse = inverted(basis)
            counts = times(inverse, wanted)
        rounds += 1
        since = 0 if counts.sum() < lowest - 1e-6 else since + 1
        lowest = min(lowest, counts.sum())
        worth = inverse.sum(axis=0)
        pattern = best_pattern(sizes, np.maximum(worth, 0), capacity)
        change = times(inverse, pattern)
        if (worth * pattern).sum() <= 1 + gap or not (change > 1e-9).any():
            break
        steps = np.where(change > 1e-9, np.maximum(counts, 0) / np.maximum(change, 1e-9), np.inf)
        out = int(np.argmin(steps))
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        counts = counts - steps[out] * change
        counts[out] = steps[out]
    counts = times(inverted(basis), wanted)
    whole = np.floor(np.maximum(counts, 0) + 1e-6).astype(np.int64)
    columns = basis.round().astype(np.int64)
    while ((over := columns @ whole - wanted.astype(np.int64)) > 0).any():
        whole[np.flatnonzero(columns[int(np.argmax(over))] * whole)[0]] -= 1
    plan = [({int(s): int(n) for s, n in zip(sizes, columns[:, k]) if n}, int(whole[k])) for k in np.flatnonzero(whole)]
    rest: list[list[int]] = []
    for size, left in sorted(zip(sizes.tolist(), (-over).tolist()), reverse=True):
        for _ in range(left):
            room = min((r for r in rest if r[0] >= size), default=None, key=lambda r: r[0])
            if room is None:
                rest.append(room := [capacity])
            room[0] -= size
            room.append(size)
    return plan + [(dict(Counter(r[1:])), 1) for r in rest]


def places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each class, which of its ranked pieces go to which sequences: (class, first rank, last rank, copies, first sequence)."""
    ranked: Counter = Counter()
    out, base = [], 0
    for pattern, times in plan:
        for size, copies in pattern.items():
            out.append((size, ranked[size], ranked[size] + copies * times - 1, copies, base))
            ranked[size] += copies * times
        base += times
    return out


def assign_sequences(pieces: DataFrame, capacity: int = 2048, class_width: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is between 1 and ``capacity``.

    Pieces of a sequence follow each other without gaps from offset 0 and never
    exceed ``capacity`` together. Lengths are planned in steps of
    ``class_width``, which bounds the padding they cause to that many tokens per
    piece. All columns of ``pieces`` are kept; their names must not start with
    ``pack_``. An empty table gives an empty result. The pieces are stored once
    under the session's checkpoint folder, so that ranks stay valid when an
    executor is lost.
    """
    spark = pieces.sparkSession
    path = workspace(spark, "packing")
    classed = F.ceil(F.col("length") / class_width).cast("int")
    pieces.withColumns({"pack_class": classed, "pack_part": F.spark_partition_id()}).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("pack_part", "pack_class").agg(F.count(F.lit(1)).alias("pack_count"))
    histogram = {r[0]: r[1] for r in counts.groupBy("pack_class").agg(F.sum("pack_count")).collect()}
    slots = spark.createDataFrame(places(cutting_stock(histogram, capacity // class_width)), SLOTS_SCHEMA)

    earlier = Window.partitionBy("pack_class").orderBy("pack_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("pack_before", F.coalesce(F.sum("pack_count").over(earlier), F.lit(0)))
    within = Window.partitionBy("pack_part", "pack_class").orderBy("doc_id", "start")
    ranked = (
        stored.withColumn("pack_row", F.row_number().over(within) - 1)
        .join(before.drop("pack_count"), ["pack_part", "pack_class"])
        .withColumn("pack_rank", F.col("pack_before") + F.col("pack_row"))
    )
    # at most (capacity / class_width) classes times patterns, whatever the corpus
    placed = ranked.join(
        F.broadcast(slots.withColumnRenamed("pack_class", "pack_slot")),
        (F.col("pack_class") == F.col("pack_slot")) & F.col("pack_rank").between(F.col("first"), F.col("last")),
    ).withColumn("sequence_id", F.col("base") + F.expr("(pack_rank - first) div copies"))
    ahead = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("pack_class"), "pack_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Token pieces of ``docs`` with their place in the training sequences and a checksum of their ids."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, file, capacity).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return assign_sequences(pieces.select(columns), capacity)


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place every document of the corpus into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{path}/documents.parquet"))
