"""Find license notices in documents, as exact phrases and by their similarity to license templates.

A line of text matches a template when it contains at least a given share of the
template's distinct words. This is a set-similarity join. All words of the
templates are ordered by how often they occur in the whole corpus, rarest first.
A line that reaches the share must have one of the few rarest words of the
template (prefix filter), enough template words in all (length filter), and enough
words left on both sides after the first common one (positional filter). Only
lines that pass are compared in full, so a word such as "license" costs nothing.

The templates are the library's own or the caller's; they are sent to every task,
whereas documents never leave theirs.
"""

from __future__ import annotations

import dataclasses
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import words_of

#: Phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that the licenses themselves ask for, or their usual short forms.
TEMPLATES = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ],
    "apache-2": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "gpl": [
        "Licensed under the GNU General Public License",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": ["Licensed under the GNU Lesser General Public License"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc-by": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}

SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
    "notices array<struct<line: long, label: string, share: double>>"
)


@dataclasses.dataclass
class Template:
    """Distinct words of a license notice, rarest first, and how many of them a matching line has at least."""

    label: str
    words: list[bytes]
    needed: int


def count_words(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all texts; no more than these counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(filter(vocabulary.__contains__, words_of(text.as_py())))
        if total:
            yield pa.record_batch([pa.array(total, pa.binary()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(w): n for w, n in counts.collect()}


class NoticeIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: Mapping[str, Sequence[str]], frequency: Mapping[bytes, int], percent: int):
        known = sorted({w for texts in templates.values() for t in texts for w in words_of(t)})
        self.rank = {w: k for k, w in enumerate(sorted(known, key=lambda w: frequency.get(w, 0)))}
        self.rarest: dict[bytes, list[tuple[int, Template]]] = defaultdict(list)
        for label, texts in templates.items():
            for words in filter(None, (set(words_of(t)) for t in texts)):
                needed = -(-percent * len(words) // 100)
                template = Template(label, sorted(words, key=self.rank.__getitem__), needed)
                for place, word in enumerate(template.words[: len(words) - needed + 1]):
                    self.rarest[word].append((place, template))

    def match(self, line: str) -> dict[str, float]:
        """The share of the best template of each license that ``line`` matches."""
        words = sorted(self.rank.keys() & words_of(line), key=self.rank.__getitem__)
        tried, found = set(), []
        for k, word in enumerate(words):
            for place, template in self.rarest.get(word, ()):
                room = min(len(words) - k, len(template.words) - place)
                if id(template) not in tried and room >= template.needed:
                    tried.add(id(template))
                    common = set(template.words).intersection(words)
                    if len(common) >= template.needed:
                        found.append((template.label, common, len(common) / len(template.words)))
        best: dict[str, float] = {}
        for label, common, share in found:
            # a notice of "attribution, non-commercial" also has all words of plain "attribution"
            if not any(common < other for _, other, _ in found):
                best[label] = max(share, best.get(label, 0.0))
        return best


def phrase_places(words: list[bytes], phrases: Mapping[bytes, str]) -> list[tuple[int, str]]:
    """Word positions at which one of ``phrases`` starts, in order."""
    text, found = b" %s " % b" ".join(words), []
    for phrase, label in phrases.items():
        at, word = 0, 0
        while (place := text.find(b" %s " % phrase, at)) >= 0:
            word += text.count(b" ", at, place)
            found.append((word, label))
            at, word = place + 1, word + 1
    return sorted(found)


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """License phrases and notices in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Case and
    punctuation do not matter. Returns a row per row: ``doc_id``, ``n_words``,
    ``phrases`` (the word each starts at, and its label) and ``notices``: lines with
    at least ``percent`` of a template's distinct words, with the template's label
    and the share found. A null or empty text has no words and no licenses.
    """
    vocabulary = frozenset(w for texts in templates.values() for t in texts for w in words_of(t))
    index = NoticeIndex(templates, count_words(docs, vocabulary), percent)
    wanted = {b" ".join(words_of(p)): label for p, label in phrases.items()}
    fields = [pa.struct([("word", pa.int64()), ("label", pa.string())])]
    fields += [pa.struct([("line", pa.int64()), ("label", pa.string()), ("share", pa.float64())])]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), *map(pa.list_, fields)]
        for batch in batches:
            rows = []
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                words, notices = words_of(text), []
                if not index.rarest.keys().isdisjoint(words):
                    for k, line in enumerate(text.split("\n")):
                        notices += [{"line": k, "label": label, "share": share} for label, share in index.match(line).items()]
                places = [{"word": at, "label": label} for at, label in phrase_places(words, wanted)]
                rows.append((doc, len(words), places, notices))
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names=["doc_id", "n_words", "phrases", "notices"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """The licenses named in each document; the score is the greatest share of a notice found, and 1 for a phrase."""
    found = find_licenses(spark.read.parquet(f"{path}/documents.parquet"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    by_phrase, by_notice = F.col("phrases.label"), F.col("notices.label")
    share = F.coalesce(F.array_max("notices.share"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(by_phrase).alias("base_labels"),
        joined(F.concat(by_phrase, by_notice)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(share).alias("score"),
    )
