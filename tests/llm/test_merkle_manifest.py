"""The manifest against a plain tree in Python, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fieldcheck.llm.merkle_manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, place long, depth string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The digest above ``nodes`` and for each the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for path, k in zip(paths, at):
            path.append((runs[k // 16][: k % 16], runs[k // 16][k % 16 + 1 :]))
        nodes, at = [digest(*r) for r in runs], [k // 16 for k in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 3, "": 17, "é": 290, "z": 16, "a": 1}, {f"s{k:02}": 2 for k in range(18)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows, next_id = [], 0
    for source, size in sizes.items():
        for k in range(size):
            next_id += 7
            text = None if k % 5 == 3 else f"Tëxt {k}" * (k % 4)
            copy = text.lower() if text and k % 3 == 0 else text
            rows.append((next_id, source, "en" if k % 2 else None, k, text, copy, 5, "x"))
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf_of(*r[:5]) for r in rows if r[1] == s]) for s in order}
    root, tops = climb([trees[s][0] for s in order])
    expected = {}
    for n, source in enumerate(order):
        subroot, paths = trees[source]
        for row, path in zip([r for r in rows if r[1] == source], paths):
            path = path + tops[n]
            value = leaf_of(*row[:4], row[5])
            for before, after in path:
                value = digest(*before, value, *after)
            proof = digest(*("".join(before + after) for before, after in path))
            expected[row[0]] = (leaf_of(*row[:5]), subroot, root, proof, value, value == root)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in prove_documents(docs, "copy").collect()}
    assert found == expected


def test_repeated_rows_rows_without_values_and_an_empty_table(spark):
    rows = [(1, "a", "en", 3, "abc", None, 0, "")] * 40 + [(None,) * 8] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = prove_documents(docs)
    assert found.count() == 42 and found.where(~F.col("verified")).count() == 0
    assert found.where("doc_id is null").select("leaf").distinct().collect() == [(leaf_of(*[None] * 5),)]
    assert prove_documents(docs.limit(0)).count() == 0
