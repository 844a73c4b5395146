"""Extract the main text of web pages with a linear-chain conditional random field over their text blocks.

A page is cut into leaf blocks: stretches of text between block-level tags. Each
block is described by the tags and class names around it and by its text. The
field's weights are learned from pages whose own markup tells content from
boilerplate; Viterbi decoding then finds the best labels of a whole page, so a
short paragraph between two long ones is kept.
"""

from __future__ import annotations

import dataclasses
import html
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)",
    re.S | re.I,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME = re.compile(r"[a-z]+")
#: Tags within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose own meaning is that of boilerplate, and those that hold the main text.
BOILERPLATE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
CONTENT_TAGS = frozenset("article main".split())
#: Words in class names, ids and roles that designers give to boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus discussion footer form gdpr header login menu modal nav navbar navigation "
    "newsletter notice notification pagination popup privacy promo promoted recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: An invented page to learn from where no other has an article.
SAMPLE_PAGE = """<html><head><title>Walking the river path</title></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul></nav>
<div class="ad">Buy two pairs and save.</div>
<article><h1>Walking the river path</h1>
<p>The path along the river opened again in spring, after two years of repairs to the old stone walls.</p>
<p>Walkers can now reach the mill without crossing the road.</p>
<p>It was time.</p>
<p>Many had waited for this day, and some came from far away to be among the first.</p>
<p>Nobody got lost.</p>
<h2>What to bring</h2><ul><li>Good shoes, as the lower part stays wet until June.</li><li>Water and a map.</li></ul>
<p>The next section, which leads to the lake, should follow in autumn if the weather allows it.</p></article>
<aside><h3>More stories</h3><ul><li><a href="/a">Ten quiet lakes</a></li><li><a href="/b">The mill at night</a></li></ul></aside>
<footer><p>&copy; 2020 The publisher. All rights reserved.</p><a href="/privacy">Privacy</a></footer></body></html>"""


@dataclasses.dataclass
class Block:
    """Text of a leaf block and what surrounds it."""

    text: str
    inside: frozenset[str]
    linked: int


def leaf_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order. Comments, scripts, styles and the page title have none."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, stack[-1][1], linked))
        parts.clear()
        linked = 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            text = page[at : token.start()]
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) if links else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID and not token[4].endswith("/"):
            if stack[-1][0] == tag == "p":
                stack.pop()
            stack.append((tag, stack[-1][1] | clues(tag, token[4])))
    if at < len(page):
        text = page[at:]
        parts.append(html.unescape(text) if "&" in text else text)
    end_block()
    return blocks


def clues(tag: str, attributes: str) -> set[str]:
    """What a tag says about the text inside it."""
    if tag in CONTENT_TAGS:
        return {"content tag"}
    found = {"boilerplate tag"} if tag in BOILERPLATE_TAGS else set()
    if tag in ("html", "body"):  # their class names describe the whole page
        return found
    for label in LABEL.finditer(attributes) if attributes else ():
        if not BOILERPLATE_NAMES.isdisjoint(NAME.findall((label[1] or label[2] or label[3] or "").lower())):
            found.add("boilerplate name")
    return found


def features(blocks: list[Block]) -> list[list[str]]:
    """What the field knows about each block of a page."""
    marked = any("content tag" in b.inside for b in blocks)
    return [
        [
            "any",
            *("in " + c for c in b.inside),
            "outside the article" if marked and "content tag" not in b.inside else "possible article",
            f"length {min((b.text.count(' ') + 1).bit_length(), 7)}",
            f"links {min(4 * b.linked // len(b.text), 4)}",
            "ends as a sentence" if b.text[-1] in ".!?…\"'”»" else "open end",
        ]
        for b in blocks
    ]


class BlockField:
    """Weights of a two-label chain: 1 for main text, 0 for boilerplate. Features count for label 1."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def emissions(self, page: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(f, 0.0) for f in block) for block in page]

    def decode(self, page: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        if not page:
            return []
        emissions, back = self.emissions(page), []
        zero, one = 0.0, emissions[0]
        (a, b), (c, d) = self.steps
        for emission in emissions[1:]:
            back.append((int(one + c > zero + a), int(one + d > zero + b)))
            zero, one = max(zero + a, one + c), max(zero + b, one + d) + emission
        labels = [int(one > zero)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def gradient(self, page: list[list[str]], labels: list[int]) -> tuple[dict[str, float], np.ndarray]:
        """Observed minus expected counts of features and label pairs (forward-backward)."""
        scores, steps = np.zeros((len(page), 2)), np.array(self.steps)
        scores[:, 1] = self.emissions(page)
        forward, behind = scores.copy(), np.zeros_like(scores)
        for k in range(1, len(page)):
            forward[k] += np.logaddexp.reduce(forward[k - 1][:, None] + steps, axis=0)
        for k in range(len(page) - 2, -1, -1):
            behind[k] = np.logaddexp.reduce(steps + scores[k + 1] + behind[k + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        expected = np.exp(forward + behind - total)[:, 1]
        counts: dict[str, float] = defaultdict(float)
        for block, label, chance in zip(page, labels, expected):
            for f in block:
                counts[f] += label - chance
        pairs = np.zeros((2, 2))
        for k in range(1, len(page)):
            pairs[labels[k - 1], labels[k]] += 1
            pairs -= np.exp(forward[k - 1][:, None] + steps + scores[k] + behind[k] - total)
        return counts, pairs

    def fit(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 10) -> BlockField:
        """Maximise the regularised likelihood of labelled pages by gradient steps that adapt to each weight."""
        squares: dict = defaultdict(lambda: 1e-6)
        for _ in range(rounds):
            for page, labels in pages:
                counts, pairs = self.gradient(page, labels)
                for f, g in counts.items():
                    g -= 1e-3 * self.weights.get(f, 0.0)
                    squares[f] += g * g
                    self.weights[f] = self.weights.get(f, 0.0) + 0.3 * g / math.sqrt(squares[f])
                for i in (0, 1):
                    for j in (0, 1):
                        squares[i, j] += pairs[i, j] ** 2
                        self.steps[i][j] += 0.3 * pairs[i, j] / math.sqrt(squares[i, j])
        return self


def labelled_blocks(page: str) -> list[tuple[Block, int]]:
    """Blocks labelled by the page's own markup: main text lies in an article and in no boilerplate within it."""
    return [
        (b, int("content tag" in b.inside and not b.inside & {"boilerplate tag", "boilerplate name"}))
        for b in leaf_blocks(page)
    ]


def training_views(page: str) -> list[tuple[list[list[str]], list[int]]]:
    """A labelled page as it is and with misleading or missing clues, so that no single clue decides.

    Boilerplate also occurs outside the article without any mark, and inside it
    marked by its tag or only by a class name; articles also occur without a tag
    that says so, and text just like a paragraph of the story may stand next to it as boilerplate.
    """
    blocks = labelled_blocks(page)
    labels = [label for _, label in blocks]
    if len(set(labels)) < 2:
        return []
    change = lambda article, marks, elsewhere: features(
        [dataclasses.replace(b, inside=frozenset(article if label else marks)) for b, label in blocks] + elsewhere
    )
    inside, outside = {"content tag"}, [Block("Start", frozenset(), 0)]
    views = [(features([b for b, _ in blocks]), labels), (change(inside, set(), []), labels)]
    for mark in ("boilerplate tag", "boilerplate name"):
        views.append((change(inside, inside | {mark}, outside), labels + [0]))
        views.append((change(set(), {mark}, []), labels))
        for article in (inside, set()):
            twins = [
                dataclasses.replace(b, inside=frozenset(article | own))
                for b, label in blocks
                for own in (set(), {mark})
                if label
            ]
            views.append((features(twins), [1, 0] * (len(twins) // 2)))
    scattered = sorted(range(len(labels)), key=lambda k: zlib.crc32(blocks[k][0].text.encode("utf-8", "replace")))
    views += [([page[k] for k in scattered], [truth[k] for k in scattered]) for page, truth in views[:2]]
    return views


def train_field(pages: DataFrame, most: int = 60) -> BlockField:
    """Fit the field on at most ``most`` pages whose markup has an article or main element.

    They are chosen by hash among those under 20,000 characters, which are quick
    to learn from, and then by length among the others. If none of them has both
    main text and boilerplate, the field learns from ``SAMPLE_PAGE``.
    """
    marked = pages.select("html").where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    short_first = F.greatest(F.length("html"), F.lit(20_000))
    rows = marked.orderBy(short_first, F.xxhash64("html")).limit(most).collect()
    views = [view for row in rows for view in training_views(row["html"])]
    if views:
        return BlockField().fit(views)
    return BlockField().fit(training_views(SAMPLE_PAGE), rounds=50)  # a single page takes more rounds to learn from


def main_text(page: str | None, field: BlockField) -> str:
    blocks = leaf_blocks(page or "")
    return "\n".join(b.text for b, keep in zip(blocks, field.decode(features(blocks))) if keep)


def extract_main_text(pages: DataFrame, field: BlockField, into: str = "main_text") -> DataFrame:
    """Add the main text of column ``html`` as column ``into``: one line per block, empty if there is none.

    White space within a block becomes one space and character references are
    decoded. All rows and columns are kept; a null html gives an empty text.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), field) for h in htmls], pa.string())

    return pages.withColumn(into, extract("html"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages, train_field(pages), "text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
