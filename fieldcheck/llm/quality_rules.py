"""Filter documents with fixed quality rules and a decision list learned from labelled ones.

Statistics of every text are computed with built-in functions. Labelled
documents are counted by their place between thresholds taken from the data's
own quantiles. Sequential covering works on these counts: it grows a conjunction
of thresholds that singles out low-quality documents, prunes it on counts held
back for that, removes what it covers and starts again. The result is an
ordered conditional expression that people can read and edit.
"""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import workspace

BLANK = r"[\x20\x09-\x0D]+"
QUANTILES = [0.02, 0.05, 0.1, 0.3, 0.6, 0.8, 0.9, 0.95, 0.98]
#: What rules may look at, as expressions over the statistics.
MEASURES = {
    "words": "cast(n_words as double)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the words, lines and characters of each ``text``; a null text counts as empty.

    ``n_repeat_words`` are the words within three-word windows that occur more
    than once in the text, ``n_dup_lines`` the lines with a word that equal an
    earlier one. Repeated rows are kept; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.length(F.regexp_replace("text", BLANK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.split("text", BLANK), lambda word: word != "").alias("words"),
    )
    windows = F.expr(
        "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), k -> xxhash64(words[k], words[k + 1], words[k + 2])))"
    ).cast("array<long>")
    counted = split.select(
        "doc_id",
        "word_chars",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # equal windows are neighbours once sorted, and each brings the words that the next one does not cover
    ordered = counted.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.expr("sort_array(transform(windows, (w, k) -> struct(w as w, k as k)))"),
        ),
    )
    repeated = ordered.withColumn(
        "windows",
        F.expr(
            "sort_array(transform(filter(windows, (x, i) -> x.w <=> get(windows, i - 1).w or x.w <=> get(windows, i + 1).w), x -> x.k))"
        ),
    )
    covered = F.expr(
        "aggregate(transform(windows, (k, i) -> least(3, coalesce(get(windows, i + 1), k + 3) - k)), 0L, (total, n) -> total + n)"
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("windows")


def fails_base_rules() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclasses.dataclass(frozen=True)
class Condition:
    """A measure above or at most at a threshold."""

    measure: str
    above: bool
    threshold: float
    level: int

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclasses.dataclass
class LabelledCounts:
    """Labelled documents between the same thresholds (rows).

    ``met`` tells for each possible condition (columns) whether it holds there.
    ``grow`` and ``prune`` have the numbers of low- and high-quality documents.
    """

    met: np.ndarray
    grow: np.ndarray
    prune: np.ndarray


def grow_rule(cells: LabelledCounts) -> list[int]:
    """Add the condition with the greatest information gain until no good document is covered or none gains."""
    rule: list[int] = []
    inside = np.ones(len(cells.met), dtype=bool)
    while True:
        bad, good = cells.grow[inside].sum(axis=0)
        if not bad or not good:
            return rule
        trial = cells.met[inside].T.astype(np.int64) @ cells.grow[inside].astype(np.int64)
        covered = np.maximum(trial, 1e-9)
        gain = trial[:, 0] * (np.log2(covered[:, 0] / covered.sum(axis=1)) - np.log2(bad / (bad + good)))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6:
            return rule
        rule.append(best)
        inside &= cells.met[:, best]


def learn_rules(cells: LabelledCounts, precision: float, fewest: int) -> list[list[int]]:
    """Rules for low quality, each right for ``precision`` of the labelled documents it covers, ``fewest`` at least."""
    rules = []
    open_cells = np.ones(len(cells.met), dtype=bool)
    while open_cells.any():
        left = LabelledCounts(cells.met[open_cells], cells.grow[open_cells], cells.prune[open_cells])
        rule = grow_rule(left)
        if not rule:
            break
        covers = [left.met[:, rule[:n]].all(axis=1) for n in range(1, len(rule) + 1)]
        held = np.array([left.prune[c].sum(axis=0) for c in covers], dtype=float)
        rule = rule[: int(np.argmax((held[:, 0] - held[:, 1]) / np.maximum(held.sum(axis=1), 1))) + 1]
        covered = cells.met[:, rule].all(axis=1) & open_cells
        bad, good = (cells.grow + cells.prune)[covered].sum(axis=0)
        if bad + good < fewest or bad < precision * (bad + good):
            break
        rules.append(rule)
        open_cells &= ~covered
    return rules


def learn_decision_list(
    statistics: DataFrame, labels: DataFrame, precision: float = 0.8, fewest: int = 10
) -> list[list[Condition]]:
    """Learn from all rows of ``labels`` (``doc_id``, ``quality`` 1 or 0) that have statistics; null labels are skipped.

    At most ten levels of each measure reach the driver, whatever the number of documents.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    rows = statistics.join(known, "doc_id").select(
        "doc_id", "quality", *(F.expr(e).alias(m) for m, e in MEASURES.items())
    )
    cuts = rows.agg(*(F.percentile_approx(m, QUANTILES, 10_000).alias(m) for m in MEASURES)).first()
    thresholds = {m: sorted(set(cuts[m] or [])) for m in MEASURES}
    level = lambda m: sum((F.when(F.col(m) > t, 1).otherwise(0) for t in thresholds[m]), F.lit(0))
    grow = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    sums = [F.count_if((F.col("quality") == q) & (grow == g)) for g in (True, False) for q in (0, 1)]
    grid = rows.groupBy(*(level(m).alias(m) for m in MEASURES)).agg(*(s.alias(f"n{k}") for k, s in enumerate(sums)))
    options = [Condition(m, up, t, k + 1) for m in MEASURES for k, t in enumerate(thresholds[m]) for up in (True, False)]
    found = grid.collect()
    if not found:
        return []
    met = np.array([[(r[c.measure] >= c.level) == c.above for c in options] for r in found], dtype=bool)
    counts = np.array([[r[f"n{k}"] for k in range(4)] for r in found])
    chosen = learn_rules(LabelledCounts(met, counts[:, :2], counts[:, 2:]), precision, fewest)
    return [[options[k] for k in rule] for rule in chosen]


def verdict(rules: list[list[Condition]]) -> Column:
    """The first rule that a document meets, as text, or null."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for c in rule:
            value = F.expr(MEASURES[c.measure])
            met = met & (value > c.threshold if c.above else value <= c.threshold)
        reason = F.when(met, F.lit(" and ".join(map(str, rule)))).otherwise(reason)
    return reason


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, whether it fails the base rules, and the learned rule it meets, if any."""
    path = workspace(docs.sparkSession, "text-statistics")
    text_statistics(docs).write.parquet(path)
    statistics = docs.sparkSession.read.parquet(path)
    rules = learn_decision_list(statistics, labels)
    return statistics.withColumns({"base_failed": fails_base_rules(), "reason": verdict(rules)})


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Judge every document by the base rules and by rules learned from the quality labels."""
    judged = judge_documents(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~F.col("base_failed") & F.col("reason").isNull()
    return judged.select("doc_id", *counts, "base_failed", kept.alias("kept"), "reason")
