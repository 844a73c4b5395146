"""License phrases and notices against a plain comparison of every line with every template, on made-up texts."""

import re

import pytest

from fieldcheck.llm import license_scan

SCHEMA = "doc_id long, text string, n_words string, phrases int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


TEXTS = [
    None,
    "",
    "Released under the MIT License.",
    "mit License under released the\nÜber CC-BY_NC: cc by nc cc by nc",
    "Licensed under the Apache License, Version 2.0.\nApache License (Version 2)",
    "under the mit license apache license version 2.1 under the MIT-license",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of software and associated "
    "documentation files, to deal in the Software without any restriction. THE SOFTWARE IS PROVIDED AS IS",
    "the license under which it was released is not known " * 300,
    "licensed mit",
    "cc by\nnc",
]


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_notices_and_phrases(spark, percent):
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(TEXTS)] + [(None, None, "x", 0)], SCHEMA).repartition(3)
    found = license_scan.find_licenses(docs, percent=percent).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        text = TEXTS[r.doc_id] if r.doc_id is not None else None
        here = words(text)
        places = [
            (k, label) for k in range(len(here)) for phrase, label in license_scan.PHRASES.items()
            if here[k : k + len(phrase.split())] == phrase.split()
        ]
        assert (r.n_words, [tuple(p) for p in r.phrases]) == (len(here), places)
        expected = set()
        for n, line in enumerate((text or "").split("\n")):
            sets = [(label, set(words(t))) for label, texts in license_scan.TEMPLATES.items() for t in texts]
            hits = [(label, t & set(words(line)), len(t)) for label, t in sets]
            hits = [(label, common, len(common) / size) for label, common, size in hits if 100 * len(common) >= percent * size]
            for label in {h[0] for h in hits}:
                shares = [s for x, common, s in hits if x == label and not any(common < c for _, c, _ in hits)]
                if shares:
                    expected.add((n, label, max(shares)))
        assert {tuple(x) for x in r.notices} == expected
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_document_licenses(spark, scratch):
    folder = f"{scratch}/licenses"
    spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string").write.mode("errorifexists").parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in license_scan.document_licenses(spark, folder).collect()}
    assert rows[0] == rows[1] == (0, 0, None, None, "", "", 0.0)
    assert rows[2] == (5, 1, 1, 1, "mit", "mit", 1.0)
    assert rows[3][:5] == (15, 3, 6, 12, "cc-by-nc") and rows[3][5] == "cc-by-nc,mit"
    assert rows[6][4:] == ("", "gpl", 1.0)
    assert rows[9][4:] == ("", "", 0.0)
