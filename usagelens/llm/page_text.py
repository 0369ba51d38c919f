"""The main text of web pages.

A page becomes a flat list of text blocks. A decision tree tells main text from
the rest by each block's word count and link density, those of the blocks before
and after it, and what the elements around it are called. The tree is grown from
``LABELLED_PAGES``, a small table of blocks with labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks of typical page layouts, a page a line. A block is written as
# [m][a]words/linked words and its label. m: an element around it is named like
# a menu, notice, advert, form or comment section; a: it is in the article
# element; +: main text, -: something else.
LABELLED_PAGES = """
m1/1- m1/1- m2/2- m9/0- a7/0+ a85/0+ a40/2+ a3/0+ a1/0+ a120/0+ m11/0-
m3/3- m2/2- m14/0- a9/0+ a4/0+ a2/0+ a60/1+ m25/1- m18/0-
m5/5- m30/2- a11/0+ a2/0+ a2/0+ a200/4+ a9/9- a7/7- m45/0- m60/0- m8/3-
m1/1- m1/1- a8/0+ a6/0+ m12/1- a35/0+ a90/6+ m70/0- m33/0- m4/4-
m12/1- a1/0+ a1/0+ m5/0- m9/2-
a6/0+ a15/0+ a300/9+ a12/3+ am22/0- am40/1- a8/8-
m2/2- m2/2- am3/1- a10/0+ am20/0- a55/0+ a5/1+ a75/0+ am90/2- m15/4-
2/2- 3/3- 1/1- 9/0+ 70/1+ 45/0+ 4/0+ 110/3+ 6/5- 12/4-
1/1- 4/4- 5/5- 7/0+ 30/0+ 25/0+ 8/0+ 90/2+ 7/3- 3/3- 5/5-
2/2- 2/2- 6/6- 5/2- 10/0+ 150/5+ 80/0+ 20/1+ 5/5- 4/4- 9/5-
m3/0- 2/2- 2/2- 8/0+ 65/0+ 3/0+ 55/1+ 70/0+ 6/4- 4/4-
m6/2- 8/0+ 50/0+ 28/0+ 5/0+ 64/2+ m50/0- m80/0- m7/7-
m2/2- m40/0- 5/0+ 100/2+ 3/0+ 12/0+ 42/0+ m13/0- m26/4-
40/0+ 35/0+ 80/1+
12/0+
a5/0+
m2/2- a5/0+ a10/2+ a4/0+ a22/5+ a3/0+ m1/1- m3/3-
m3/3- a2/0+ a30/8+ a6/1+ a9/0+ m2/2- m2/2-
a4/0+ a18/6+ a2/0+ a3/3- a4/4- a5/5- m1/1-
m35/3- m4/0-
"""

SKIPPED = frozenset("head title script style template noscript svg math iframe object textarea select button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr br""".split())
ASIDE = frozenset("nav footer aside form dialog menu".split())
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo
promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
ARTICLE = frozenset("article main".split())
# Words that join with those of ASIDE_NAMES to one name, as in site-footer or comment_list.
NEUTRAL_NAMES = frozenset("""area bar block bottom box btn container fixed form global group holder inner item items left links list main menu module page
panel post primary right row secondary section site small sticky text top unit widget wrap wrapper zone""".split())
ENTRY_NAMES = frozenset("article content entry post story".split())

# Elements that HTML closes by itself: a tag, those that it ends, and where the search for them stops.
PARAGRAPH_ENDS = frozenset("""address article aside blockquote dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr li main menu nav ol p pre section table tbody td tfoot th thead tr ul""".split())
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}), **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"}))}
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

# An element named like a menu or a form isn't one if it holds this share of the page's words,
# or the smaller share and the main heading.
WHOLE_PAGE = 0.9
MOST_OF_PAGE = 0.5
ROW = re.compile(r"(m?)(a?)(\d+)/(\d+)([+-])")


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    asides: tuple[int, ...] = ()
    article: bool = False


@dataclass
class Element:
    tag: str = ""
    skipped: bool = False
    link: bool = False
    asides: tuple[int, ...] = ()  # the elements around it that are named like asides
    article: bool = False


def is_aside(tag: str, names: set[str], in_article: bool) -> bool:
    """Whether an element is called like something beside the article: by its tag, or a whole class name."""
    parts = [set(re.split(r"[^a-z]+", name)) - {""} for name in names]
    if tag in ASIDE or any(p & ASIDE_NAMES and p <= ASIDE_NAMES | NEUTRAL_NAMES for p in parts):
        return True
    return tag == "header" and not in_article and not any(p & ENTRY_NAMES for p in parts)


class BlockReader(HTMLParser):
    """Collects the text blocks of a page; unclosed and stray tags do no harm."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.block = [], Block()
        self.open = [Element()]
        self.has_heading: list[bool] = []  # per element named like an aside

    def parse_marked_section(self, i, report=1):
        """``<![`` starts a comment up to the next ``>``, whatever follows."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def end_block(self) -> None:
        if self.block.parts:
            self.blocks.append(self.block)
        self.block = Block()

    def end_element(self, tags: Container[str], within: Container[str] = ()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in HEAD_TAGS:
            self.end_element({"head"})
        if tag in PARAGRAPH_ENDS:
            self.end_element({"p"}, PARAGRAPH_ENDS)
        if tag in IMPLIED_ENDS:
            self.end_element(*IMPLIED_ENDS[tag])
        if tag in VOID:
            return
        around = self.open[-1]
        names = {name for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()}
        asides = around.asides
        if tag == "h1" or tag in ARTICLE:
            for number in asides:
                self.has_heading[number] = True
        if tag not in ("html", "body") and is_aside(tag, names, around.article):
            asides += (len(self.has_heading),)
            self.has_heading.append(False)
        self.open.append(Element(tag, around.skipped or tag in SKIPPED, around.link or tag == "a", asides, around.article or tag in ARTICLE))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        self.end_element({tag})

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.end_element({"head"})
        around = self.open[-1]
        if not around.skipped and (data.strip() or self.block.parts):
            self.block.parts.append(data)
            self.block.asides, self.block.article = around.asides, around.article
            if around.link:
                self.block.linked.append(data)


def read_blocks(html: str) -> list[tuple[str, int, int, bool, bool]]:
    """Per block: its text with single spaces, words, linked words, and the marks of ``LABELLED_PAGES``."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    texts = [(" ".join("".join(b.parts).split()), len(" ".join(b.linked).split()), b) for b in reader.blocks]
    blocks = [(text, len(text.split()), linked, b) for text, linked, b in texts if text]
    held = Counter()
    for _, words, _, block in blocks:
        held.update(dict.fromkeys(block.asides, words))
    page = sum(words for _, words, _, _ in blocks)
    beside = {number for number, words in held.items() if words < page * (MOST_OF_PAGE if reader.has_heading[number] else WHOLE_PAGE)}
    return [(text, words, linked, not beside.isdisjoint(b.asides), b.article) for text, words, linked, b in blocks]


def features(words, linked, aside, article) -> np.ndarray:
    """A row per block of a page: its words and link density, its neighbours', and its marks."""
    words, linked = np.asarray(words, float), np.asarray(linked, float)
    own = np.column_stack([words, np.minimum(linked / np.maximum(words, 1), 1)])
    edge = np.zeros((1, 2))
    return np.column_stack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), aside, article]).astype(float)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by least impurity: a label, or (feature, limit, tree up to it, tree above it)."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(2 * labels.sum() >= len(labels))
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, limit, low)
    if best is None:
        return bool(2 * labels.sum() >= len(labels))
    _, column, limit, low = best
    return column, float(limit), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache
def trained_tree(pages: str = LABELLED_PAGES):
    """The tree for a table written like ``LABELLED_PAGES``."""
    rows, labels = [], []
    for line in pages.strip().splitlines():
        blocks = ROW.findall(line)
        rows.append(features([int(b[2]) for b in blocks], [int(b[3]) for b in blocks], [b[0] == "m" for b in blocks], [b[1] == "a" for b in blocks]))
        labels += [b[4] == "+" for b in blocks]
    return grow_tree(np.vstack(rows), np.array(labels))


def is_main(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def main_text(html: str, tree=None) -> str:
    """The blocks of main text in page order, a line each."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    tree = trained_tree() if tree is None else tree
    texts, *columns = zip(*blocks)
    return "\n".join(text for text, row in zip(texts, features(*columns)) if is_main(tree, row))


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url``, its main ``text`` and ``n_chars``.

    Null and empty pages, and pages without main text, have an empty text.
    """
    def texts(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    found = pages.select("page_id", "url", F.arrow_udf(texts, "string")(F.col(html)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
