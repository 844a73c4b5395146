"""Prove that single documents belong to a dataset, with a Merkle tree of their digests.

Every document is a leaf. The leaves of one source, in order of their ids, are
hashed in runs of 16 until one digest is left, and the sources' digests are
hashed the same way into the root, which stands for the whole dataset.

The tree is kept as records from a digest to the digests below it. Requests for
leaves descend from the root: at each node the next digit of a leaf's rank, to
the base 16, selects a child, and the children that are not selected are the
proof. Requests below one node travel together, so a step has at most a
sixteenth of the rows of the next one, and no digest of a long way down is
copied before the last step.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.transforms import assign_ids
from ..sources.store import workspace

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record whose values are each written with their length, so that no two records look alike."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def tree_depth(leaves: Column) -> Column:
    """How often runs must be hashed until one of ``leaves`` digests is left."""
    return sum((F.when(leaves > FAN_OUT**k, 1).otherwise(0) for k in range(15)), F.lit(0))


def build_levels(nodes: DataFrame, deepest: int, folder: str) -> list[DataFrame]:
    """The levels of all trees from the leaves up, each stored with its records of ``digest`` and ``children``.

    ``nodes`` has ``tree``, the ``depth`` of that tree, ``place`` in its level and ``digest``.
    """
    levels = [nodes]
    for level in range(deepest):
        run = F.expr(f"place div {FAN_OUT}").alias("place")
        below = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children")
        parents = levels[-1].where(F.col("depth") > level).groupBy("tree", "depth", run).agg(below)
        path = f"{folder}/{level + 1}"
        parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(path)
        levels.append(nodes.sparkSession.read.parquet(path))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the one node that is left of each tree."""
    tops = [nodes.where(F.col("depth") == level).select("tree", "digest") for level, nodes in enumerate(levels)]
    return functools.reduce(DataFrame.unionByName, tops)


def descend(levels: list[DataFrame], starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Follow ``requests`` (``tree``, ``depth``, ``place`` and any others) from their trees' roots to the leaves.

    ``starts`` has each ``tree`` with its root's ``digest`` and the ``path`` that
    led there; its other columns are passed on. Adds the leaf's ``digest`` and its
    ``path``: one pair of the unselected digests ``before`` and ``after`` the
    selected one for every node passed.
    """
    reached = None
    passed_on = [c for c in starts.columns if c not in ("tree", "digest")]
    for level in range(len(levels) - 1, -1, -1):
        asked = requests
        if level:
            prefix = F.expr(f"place div {FAN_OUT**level}L").alias("place")
            asked = requests.where(F.col("depth") >= level).select("tree", "depth", prefix).distinct()
        entering = asked.where(F.col("depth") == level).join(starts, "tree")
        if reached is None:
            reached = entering
            continue
        records = levels[level + 1].select("digest", "children").dropDuplicates(["digest"])
        opened = reached.join(records, "digest").select(
            "tree", F.col("place").alias("above"), "children", *passed_on
        )
        digit = F.expr(f"cast(place % {FAN_OUT} as int)")
        passed = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(FAN_OUT)), "").alias("after"),
        )
        selected = (
            asked.where(F.col("depth") > level)
            .withColumn("above", F.expr(f"place div {FAN_OUT}"))
            .join(opened, ["tree", "above"])
            .withColumn("digest", F.get("children", digit))
            .withColumn("path", F.concat("path", F.array(passed)))
            .drop("above", "children")
        )
        reached = selected.unionByName(entering)
    return reached


def prove_documents(docs: DataFrame, copy: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and prove every document; check the text in column ``copy`` against it.

    ``docs`` needs the columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``; others but ``copy`` are ignored. Any value may be null; a null id or
    source comes first. Rows with the same source and id are ordered by their
    digests, so repeated rows are leaves of their own with the same result.

    Returns ``doc_id``; its ``leaf`` digest; ``subroot``, the digest of its source,
    and ``root``, that of the dataset; ``proof_sha256``, a digest of the proof from
    the leaf up; ``folded_root``, the root that the proof gives for the document
    with the text in ``copy``; and ``verified``, whether that is the root. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "merkle-manifest")
    leaf = record_digest([F.col(c) for c in FIELDS])
    received = record_digest([F.col(copy if c == "text" else c) for c in FIELDS])
    unchanged = F.col(copy).eqNullSafe(F.col("text"))
    docs.select(
        F.col("doc_id").cast("long"), "source", leaf.alias("leaf"), F.when(~unchanged, received).alias("changed_leaf")
    ).write.parquet(f"{folder}/leaves")
    leaves = assign_ids(spark.read.parquet(f"{folder}/leaves"), ["source", "doc_id", "leaf"], "position", 0)

    sources = leaves.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("leaves"))
    sources = assign_ids(sources, ["first"], "tree", 0).withColumn("depth", tree_depth(F.col("leaves")))
    count, deepest = sources.agg(F.count(F.lit(1)), F.max("depth")).first()
    if not count:
        return spark.createDataFrame([], RESULT)
    trees = sources.select(F.col("source").alias("tree_source"), "tree", "depth", "first")
    leaves.join(trees, F.col("source").eqNullSafe(F.col("tree_source"))).select(
        "tree", "depth", (F.col("position") - F.col("first")).alias("place"), "doc_id", "leaf", "changed_leaf"
    ).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    lower = build_levels(placed.select("tree", "depth", "place", F.col("leaf").alias("digest")), deepest, f"{folder}/sources")

    # the sources' digests are the leaves of one more tree
    top_depth = sum(count > FAN_OUT**k for k in range(15))
    subroots = roots(lower).select(
        F.lit(0).cast("long").alias("tree"), F.lit(top_depth).alias("depth"), F.col("tree").alias("place"), "digest"
    )
    upper = build_levels(subroots, top_depth, f"{folder}/dataset")
    root = roots(upper).first()["digest"]
    start = spark.createDataFrame([(0, root, [])], "tree long, digest string, path array<struct<before: string, after: string>>")
    reached = descend(upper, start, subroots.drop("digest"))
    starts = reached.select(F.col("place").alias("tree"), "digest", "path")
    proven = descend(lower, starts.withColumn("subroot", F.col("digest")), placed)

    upwards = F.reverse("path")
    proof = F.array_join(F.transform(upwards, lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate(
        upwards, F.coalesce("changed_leaf", "leaf"), lambda v, s: F.sha2(F.concat(s["before"], v, s["after"]), 256)
    )
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(root).alias("root"),
        F.sha2(proof, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
