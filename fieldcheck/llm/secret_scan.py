"""Find secrets in documents with regular expressions behind a trigram index.

Most rules can only match a text that holds certain trigrams. These are derived
from each regular expression as alternatives of trigrams that must all occur.
An inverted index from trigram to documents, limited to the trigrams that rules
ask for, is intersected to find each rule's candidates, and only those are
searched. Rules without such trigrams search every document.
"""

from __future__ import annotations

import dataclasses
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CLAUSES_SCHEMA = "trigram string, rule string, clause int, needed long"


@dataclasses.dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` of which ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


ASSIGNMENT = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
BASE_RULES = (
    Rule("assign", ASSIGNMENT, 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def exact_strings(tree, most: int = 64) -> set[str] | None:
    """All lower-cased strings that a part of a pattern matches, or None if they are many."""
    found = {""}
    for kind, value in tree:
        if kind is op.LITERAL:
            options = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            options = exact_strings(value[-1])
        elif kind is op.BRANCH:
            parts = [exact_strings(branch) for branch in value[1]]
            options = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            inner = exact_strings(value[2])
            options = inner and inner | ({""} if value[0] == 0 else set())
        else:
            options = None
        if options is None or len(found) * len(options) > most:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which a matching text, lower-cased, holds at least one in full; none if nothing is certain."""
    runs, run = [], {""}
    for item in _parser.parse(pattern):
        options = exact_strings([item])
        if options is None or len(run) * len(options) > 64:
            runs.append(run)
            run = options or {""}
        else:
            run = {a + b for a, b in product(run, options)}
    clauses = {frozenset()}
    for strings in [*runs, run]:
        trigrams = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
        if frozenset() not in trigrams and len(clauses) * len(trigrams) <= 64:
            clauses = {a | b for a, b in product(clauses, trigrams)}
    clauses = {c for c in clauses if not any(other < c for other in clauses)}
    return sorted(clauses - {frozenset()}, key=sorted)


def candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Which rules may match each text: ``scan_key`` and ``rules``, by intersecting the postings of the queries' trigrams."""
    clauses = [(t, rule, k, len(c)) for rule, query in queries.items() for k, c in enumerate(query) for t in c]
    trigrams = sorted({c[0] for c in clauses})
    lowered = docs.select("scan_key", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = lowered.select("scan_key", F.explode(present).alias("trigram")).distinct()
    asked = docs.sparkSession.createDataFrame(clauses, CLAUSES_SCHEMA)  # as long as the rules, not the documents
    return (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("scan_key", "rule", "clause", "needed")
        .agg(F.count(F.lit(1)).alias("held"))
        .where("held = needed")
        .groupBy("scan_key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def matches(rule: Rule, order: int) -> Column:
    """Spans of a rule in column ``text``, leftmost first and without overlap, as (start, order, end, kind)."""
    step = F.lit(rf"(?s)\G(.*?)(?:{rule.pattern})")
    steps = F.regexp_extract_all("text", step, F.lit(0))
    gaps = F.regexp_extract_all("text", step, F.lit(1))
    ends = F.aggregate(
        steps,
        F.array(F.lit(0)),
        lambda ends, s: F.concat(ends, F.array(F.coalesce(F.element_at(ends, -1), F.lit(0)) + F.length(s))),
    )
    numbered = F.transform(
        F.arrays_zip(steps.alias("step"), gaps.alias("gap"), F.slice(ends, F.lit(2), F.size(steps)).alias("end")),
        lambda m: F.struct(
            (m["end"] - F.length(m["step"]) + F.length(m["gap"])).alias("start"),
            F.lit(order).alias("order"),
            m["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.substr(m["step"], F.length(m["gap"]) + 1).alias("match"),
        ),
    )
    long_enough = lambda m: F.length(F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.shortest
    return F.transform(
        F.filter(numbered, long_enough), lambda m: F.struct(m["start"], m["order"], m["end"], m["kind"])
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    Spans are structs of ``start``, ``order`` (place of the rule in ``rules``),
    ``end`` and ``kind``, sorted in that order; positions count code points and
    the end is exclusive. A rule's spans do not overlap each other but may
    overlap those of other rules. A null text has none. Repeated rows are kept.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("scan_key", F.xxhash64("doc_id", "text"))  # a collision only adds candidates
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    scanned = texts.join(candidates(texts, queries), "scan_key", "left") if queries else texts
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = []
    for k, rule in enumerate(rules):
        worth = F.col("text").rlike(rule.pattern)
        if rule.kind in queries:
            worth = F.coalesce(F.array_contains("rules", rule.kind), F.lit(False)) & worth
        spans.append(F.when(worth, matches(rule, k)).otherwise(none))
    return scanned.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Find passwords, access keys, long hexadecimal strings and other secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{path}/documents.parquet"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["order"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{rule.kind}") for k, rule in enumerate(BASE_RULES)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
