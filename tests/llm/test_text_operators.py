"""Each operator against a plain Python version on small made-up rows, odd ones included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from fieldcheck.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    quality_rules,
    secret_scan,
    warc,
)

WORDS = "the a river stone über light 42 walks Of tree été green".split()
SCHEMA = "doc_id long, text string, lang string, label string, `first` string"  # the last two clash with names inside


def sentence(seed: int, length: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, length)) if length else ""


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    long = sentence(1, 5000)
    near = sentence(2, 300)
    rows = [None, "", " \n ", "word", long, long, near, near + " end", near.replace("river", "lake", 1), "A\n\n a \nB"]
    rows += [f"Shared line\nown {k} {sentence(k, k)}\n shared LINE " for k in range(12)]
    return [*enumerate(rows), (3, "word"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if (i or 0) % 2 else "de", "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(docs, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    ids = lambda t: np.array([*encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4")
    expected = Counter()
    for doc, text in texts:
        found = ids(text)
        for start in range(0, len(found), 512):
            piece = found[start : start + 512]
            expected[doc, start, len(piece), zlib.crc32(piece.tobytes()), len(found)] += 1
    rows = packing.pack_documents(docs, file, 512).collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(empty, file).count() == 0


@pytest.mark.parametrize("text", ["a  b   c\n d \t e ", "<|endoftext|> x", "it's 12  \n\n ok  z", " \x1c a", ""])
def test_word_memory_gives_the_same_ids(text):
    from fieldcheck.llm.tokens import Encoder

    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(text), "<u4").tolist() == plain == np.frombuffer(encoder(text), "<u4").tolist()


def test_cutting_stock_places_every_piece_once():
    rng = np.random.default_rng(5)
    demand = dict(Counter(rng.integers(1, 65, 3000).tolist()))
    placed = Counter()
    plan = packing.cutting_stock(demand, 64)
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 64
        placed.update({size: n * times for size, n in pattern.items()})
    assert placed == Counter(demand)
    assert sum(t for _, t in plan) <= 1.03 * sum(s * n for s, n in demand.items()) / 64 + 1


def test_secrets_are_found_where_the_expressions_match(spark, empty):
    # made-up credentials
    rows = [None, "", "ünï PassWord = 'abcdefgh1' token=short", "AKIA" + "A1" * 8 + " AKIAX", "x" + "0f" * 20 + "g"]
    rows += ["secret: " + "k" * 9 + " api_key='" + "ab" * 20 + "'", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 36]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    for doc, spans in found.collect():
        expected = []
        for k, rule in enumerate(secret_scan.BASE_RULES + secret_scan.MORE_RULES):
            for m in re.finditer(rule.pattern, rows[doc] or ""):
                if len(m[rule.group]) >= rule.shortest:
                    expected.append((m.start(), k, m.end(), rule.kind))
        assert [tuple(s) for s in spans] == sorted(expected)
    assert secret_scan.find_secrets(empty).count() == 0
    assert secret_scan.trigram_query(r"[0-9a-f]{32,}") == []


def test_common_lines_are_dropped(docs, texts, empty):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    shared = Counter(k for t in {t for t in texts if t[1]} for k in {key(x) for x in t[1].split("\n")} if k)
    expected = Counter()
    for doc, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared[key(x)] < 10]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_dedup.drop_common_lines(docs)
    assert Counter(tuple(r) for r in found.select("doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_common_lines_are_dropped_from_a_text_of_very_many_lines(spark):
    own = [f"own {k}" for k in range(400_000)]
    lines = [x for k, line in enumerate(own) for x in ((line, "shared") if k % 1000 == 999 else (line,))]
    docs = spark.createDataFrame([(0, "\n".join(lines))] + [(k, "shared") for k in range(1, 10)], "doc_id long, text string")
    found = line_dedup.drop_common_lines(docs).where("doc_id = 0").first()
    assert (found.n_lines, found.n_dropped) == (400_400, 400)
    assert found.text == "\n".join(own)


def test_benchmark_passages_are_located(spark, docs, texts, empty):
    long = texts[4][1].split()
    items = [(1, " ".join(long[100:140])), (2, "Word"), (3, None), (4, ""), (10, " ".join(long[120:150])), (5, "not there")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_overlaps(docs, benchmark).collect()
    words = lambda t: [w.decode() for w in decontamination.words_of(t)]
    for r in rows:
        here, hit, found = words(r.text), set(), set()
        for item, text in items:
            asked = words(text)
            for j in range(max(1, len(asked) - 12) if asked else 0):
                passage = asked[j : j + 13]
                for k in range(len(here) - len(passage) + 1):
                    if here[k : k + len(passage)] == passage:
                        hit.update(range(k, k + len(passage)))
                        found.add(str(item))
        assert (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) == (len(here), len(hit), sorted(found))
    assert max(r.overlap.longest_match for r in rows) == 40
    assert decontamination.decontaminate(docs, benchmark).where("text = 'word'").count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_overlaps(empty, benchmark).count() == 0


def test_languages_of_mixed_texts(spark, empty):
    english, german = "the thing that this was with ", "und der nicht eine sich auch "
    labelled = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_id.train_language_model(labelled)
    rows = [english, german, english * 6 + german * 3, None, "", "12 !?"]
    found = language_id.identify_languages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), model)
    mixtures = [r.language_mixture for r in found.orderBy("doc_id").collect()]
    assert [m.language for m in mixtures] == ["en", "de", "en", "und", "und", "und"]
    assert mixtures[2].languages == ["en", "de"] and mixtures[2].share == pytest.approx(2 / 3, abs=0.05)
    untrained = language_id.train_language_model(empty)
    assert language_id.identify_languages(labelled, untrained).where("language_mixture.language != 'und'").count() == 0


def test_unigram_scores_and_a_distribution_over_words(docs, texts, empty):
    scores, tokens = lm_scoring.score_documents(docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))))
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    seen = Counter(w for i, t in texts if i is None or i % 5 for w in split(t))
    total = sum(seen.values())
    expected = Counter()
    for doc, text in texts:
        score = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in split(text))
        expected[doc, len(split(text)), sum(seen[w] > 0 for w in split(text)), round(score, 6)] += 1
    rows = scores.collect()
    assert tokens == total
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert lm_scoring.score_documents(empty.withColumn("held_out", F.lit(False)))[0].count() == 0


@pytest.mark.parametrize("block_shingles, percent, width", [(4_000_000, 90, 3), (600, 90, 3), (600, 80, 5)])
def test_similar_documents_match_all_pairs(spark, block_shingles, percent, width, empty):
    base = [sentence(k, 200) + f" t{k}" for k in range(3)]
    rows = [None, "", "one", "one", "one two"]
    for k, text in enumerate(base):
        words = text.split()
        rows += [text, text.upper()] + [" ".join(words[:p] + [f"n{k}{p}"] + words[p + 1 :]) for p in range(5, 200, 13)]
        rows += [" ".join(words[: 200 - 4 * p]) for p in range(1, 9)]
    sets = [frozenset(jaccard_join.shingles(t, width).tolist()) for t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    found = jaccard_join.similar_documents(docs, percent, width, block_shingles).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    assert jaccard_join.similar_documents(empty).count() == 0


PAGE = """<html><head><title>t</title><script>var x = "</p><p>no</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav><div class="{ad}">Buy this now.</div>
<{tag}><h1>Title {n}</h1><p>First   <b>bold</b> &eacute;t&amp;c paragraph of the story.<p>Short.</p><!-- <p>no</p> -->
{extra}<p>Last paragraph, which ends the story number {n}.</p></{tag}><footer>&copy; 2020 owner</footer>"""


@pytest.mark.parametrize("page, blocks", [
    ('<p>The <a class="ref">river</a> is <span id=x>very</span>\n long.</p>', ["The river is very long."]),
    ("<p title=it's>One</p><p title = 'a > b'>Two</p><p alt=\"it's\">Three</p>", ["One", "Two", "Three"]),
    ('<div>a<br class="x">b<p>c', ["a b", "c"]),
    ("<p>open <a href='", ["open"]),
])
def test_blocks_end_at_block_tags_only(page, blocks):
    assert [b.text for b in html_extraction.leaf_blocks(page)] == blocks


def test_main_text_of_marked_and_unmarked_pages(spark):
    pages = [(k, PAGE.format(ad="ad", tag="article", n=k, extra="")) for k in range(20)]
    field = html_extraction.train_field(spark.createDataFrame(pages, "page_id long, html string"))
    comments = '<section class="comments"><p>Great story, thanks for it.</p></section><aside>More stories</aside>'
    odd = [(k, PAGE.format(ad="cookie-notice", tag=t, n=k, extra=comments)) for k, t in enumerate(["article", "main", "div"])]
    found = html_extraction.extract_main_text(spark.createDataFrame([*odd, (3, None), (4, "")], "page_id long, html string"), field)
    texts = [r.main_text for r in found.orderBy("page_id").collect()]
    for k in range(3):
        story = f"First bold ét&c paragraph of the story.\nShort.\nLast paragraph, which ends the story number {k}."
        assert texts[k] == f"Title {k}\n{story}"
    assert texts[3:] == ["", ""]


@pytest.mark.parametrize("tag, extra", [("article", "<!--" + "x" * 20_000 + "-->"), ("div", "")])
def test_main_text_without_short_marked_pages_to_learn_from(spark, tag, extra):
    rows = [(k, PAGE.format(ad="ad", tag=tag, n=k, extra=extra)) for k in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = html_extraction.extract_main_text(pages, html_extraction.train_field(pages)).orderBy("page_id").collect()
    for k, row in enumerate(found):
        assert row.main_text.endswith(f"Short.\nLast paragraph, which ends the story number {k}.")
        assert "News" not in row.main_text and "owner" not in row.main_text


def test_text_statistics_and_learned_rules(spark, docs, texts, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    expected = Counter()
    for doc, text in texts:
        text = text or ""
        words = word.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if often[w] > 1 for n in range(3)}
        lines = [x for x in text.split("\n") if word.search(x)]
        expected[doc, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)] += 1
    found = quality_rules.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == expected

    rows = [(k, sentence(k, 80) + " ###" * (30 if k % 4 == 0 else 0), int(k % 4 > 0)) for k in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge_documents(known.select("doc_id", "text"), known.select("doc_id", "quality"))
    assert {r.doc_id for r in judged.where("reason is not null").collect()} == set(range(0, 200, 4))
    assert quality_rules.judge_documents(empty, known.select("doc_id", "quality")).count() == 0


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/\r\nx", "é" * 600), (2, None, "é" * 600), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", "z")]
    rows += [(8, "u", "é" * 600), (9, "u", "WARC/1.1\r\n\r\n" * 200), (10, "u", os.urandom(9_000_000).hex())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    target = f"{scratch}/archives-{os.urandom(4).hex()}"
    found = {r.record_id: r for r in warc.archive_pages(pages, target).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        record, payload = found[f"<urn:page:{'' if page is None else page}>"], (html or "").encode()
        assert (record.payload_digest, record.payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert record.refers_to == ("<urn:page:8>" if page in (1, 2) else None)
        assert record.payload is None if page in (1, 2) else record.payload == payload
    one = spark.read.parquet(f"{target}/normalised/index").limit(1)
    assert warc.read_archives(spark, f"{target}/normalised", one).count() == 1
    assert warc.archive_pages(pages.limit(0), f"{target}-empty").count() == 0
