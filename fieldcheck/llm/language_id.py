"""Languages of documents as mixtures estimated by expectation-maximisation.

Every word of a text is taken as drawn from one of the known languages. Hashed
letter trigrams give each word a likelihood under each language, and
expectation-maximisation finds the proportions that explain the text best. A
further language is accepted only if it raises the likelihood by more than the
Bayesian information criterion charges for it.
"""

from __future__ import annotations

import dataclasses
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Lower-cases ASCII letters, keeps the bytes of all other letters and blanks the rest of ASCII.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))
COUNTS_SCHEMA = "lang string, bucket int, n long"
MIXTURE_SCHEMA = "language string, share double, languages array<string>, shares array<double>"


@dataclasses.dataclass
class LanguageModel:
    """Log-likelihood of each trigram bucket (rows) under each language (columns)."""

    languages: list[str]
    scores: np.ndarray


def blocks(text: str, size: int = 1 << 20) -> Iterator[bytes]:
    """The text's letters with single-byte separators, in blocks that end between words."""
    data = text.encode("utf-8", "replace").translate(LETTERS)
    start = 0
    while start < len(data):
        end = len(data) if start + size >= len(data) else data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield b" " + data[start:end] + b"  "
        start = end


def trigrams(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte, zero where it spans two words, and where the words start."""
    codes = np.frombuffer(block, dtype=np.uint8).astype(np.uint32)
    mixed = (codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16) * np.uint32(2654435761)
    blank = codes == 32
    buckets = np.where(blank[1:-1], 0, (mixed >> 16) | 1)
    return buckets, np.flatnonzero(blank[:-2] & ~blank[1:-1])


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all rows of ``labelled`` (``text``, ``lang``) per language; nulls in either are skipped."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        held: dict[str, list[bytes]] = defaultdict(list)
        sizes: Counter = Counter()

        def add(lang: str) -> None:
            totals[lang] += np.bincount(trigrams(b"".join(held.pop(lang)))[0], minlength=BUCKETS)
            sizes[lang] = 0

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                for block in blocks(text.as_py()):
                    held[lang].append(block)
                    sizes[lang] += len(block)
                    if sizes[lang] >= 1 << 18:
                        add(lang)
        for lang in list(held):
            add(lang)
        for lang, seen in totals.items():
            used = np.flatnonzero(seen[1:]) + 1
            yield pa.record_batch(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(seen[used])],
                names=["lang", "bucket", "n"],
            )

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, COUNTS_SCHEMA)
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()  # at most BUCKETS rows a language
    names, place = np.unique(np.array(table["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    counts = np.zeros((BUCKETS, len(names)))
    counts[table["bucket"].to_numpy(), place] = table["n"].to_numpy()
    scores = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS))
    scores[0] = 0
    return LanguageModel([str(n) for n in names], scores.astype(np.float32))


def fit_shares(likelihood: np.ndarray, shares: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Maximum-likelihood proportions of the rows, from ``shares`` on, and the log-likelihood they reach."""
    for _ in range(rounds):
        mixed = shares @ likelihood
        updated = shares * (likelihood @ (1 / mixed)) / len(mixed)
        settled = abs(updated - shares).max() < 2e-3
        shares = updated
        if settled:
            break
    return shares, float(np.log(mixed).sum(dtype=np.float64))


def mixture(text: str, model: LanguageModel) -> tuple[list[int], np.ndarray]:
    """The languages of a text, most common first, and their proportions; none if it has no letter."""
    if not model.languages or not any(map(str.isalpha, text)):
        return [], np.zeros(0)
    words = []
    for block in blocks(text):
        buckets, starts = trigrams(block)
        if len(starts):
            words.append(np.add.reduceat(model.scores.take(buckets, axis=0), starts, axis=0))
    if not words:
        return [], np.zeros(0)
    logs = np.concatenate(words)
    logs -= logs.max(axis=1, keepdims=True)
    np.maximum(logs, -40, out=logs)
    single = logs.sum(axis=0, dtype=np.float64)
    likelihood = np.exp(logs.T, order="C")
    chosen, shares, reached = [int(np.argmax(single))], np.ones(1), float(single.max())
    start = np.exp((single - reached) / len(logs)).astype(np.float32)
    full, _ = fit_shares(likelihood, start / start.sum())
    order = np.argsort(-full, kind="stable")
    for size in range(2, len(order) + 1):
        some = order[:size]
        trial, total = fit_shares(likelihood[some], full[some] / full[some].sum())
        if total - reached <= 0.5 * np.log(len(logs)) + 1:
            break
        chosen, shares, reached = some.tolist(), trial, total
    rank = np.argsort(-shares, kind="stable")
    return [chosen[k] for k in rank], np.clip(shares[rank], 0, 1)


def identify_languages(docs: DataFrame, model: LanguageModel, into: str = "language_mixture") -> DataFrame:
    """Add a struct column ``into``: main ``language``, its ``share`` of the words, and all ``languages`` with ``shares``.

    Reads column ``text`` only and keeps every row and column. A text that is
    null or has no letter gets language ``und`` and share 0.
    """

    @F.arrow_udf(MIXTURE_SCHEMA)
    def estimate(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found, shares = mixture(text.as_py() or "", model)
            names = [model.languages[k] for k in found]
            rows.append((names[0] if names else "und", float(shares[0]) if names else 0.0, names, shares.tolist()))
        types = (pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
        return pa.StructArray.from_arrays(columns, names=["language", "share", "languages", "shares"])

    return docs.withColumn(into, estimate("text"))


def fold(docs: DataFrame, folds: int):
    """Fold of each document by the checksum of its id, null without an id."""
    return F.crc32(docs["doc_id"].cast("string")) % folds


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """Model of the labelled documents outside fold 2 of 4, which is held out for measuring accuracy."""
    return train_language_model(docs.where(fold(docs, 4) != 2))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), learn_from_documents(docs))
    return found.select(
        "doc_id",
        F.coalesce(fold(found, 4) == 2, F.lit(False)).alias("held_out"),
        F.col("language_mixture.language").alias("lang_pred"),
        F.col("language_mixture.share").alias("score"),
        F.col("language_mixture.languages").alias("languages"),
        F.col("language_mixture.shares").alias("shares"),
    )
