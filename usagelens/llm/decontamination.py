"""Passages of benchmark items inside documents.

One Aho-Corasick automaton holds short blocks of every item's words. It reads
each normalised text once; where a block occurs, the match is extended word by
word in both directions, and matches of at least a whole window count. The
positions found are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.sinks.tables import keep

# Consecutive words that must agree; a shorter item must occur as a whole.
WINDOW = 10
# Every window holds a whole block, as blocks follow each other without gaps.
BLOCK = WINDOW // 2
# Text of items per automaton, which takes about 40 bytes a character.
PART_BYTES = 4 << 20

# ASCII letters to lower case, other ASCII characters but digits to blanks.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = "array<struct<item_id: string, first_word: int, n_words: int, start: int, end: int>>"


def normal_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(NORMAL).split()


class ItemMatcher:
    """Finds windows of benchmark items in texts. Sent to the tasks as plain items; each worker builds its automaton once."""

    def __init__(self, items: Sequence[tuple[str, Sequence[str]]]):
        """``items``: texts, each with the ids of the items that have it."""
        self.words = [normal_words(text.encode()) for text, _ in items]
        self.ids = [sorted(ids) for _, ids in items]

    def __getstate__(self):
        return {"words": self.words, "ids": self.ids}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        places: dict[bytes, list[tuple[int, int]]] = {}
        sizes: dict[bytes, int] = {}
        for item, words in enumerate(self.words):
            size = BLOCK if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - size + 1, size) if size else ():
                block = b" ".join(words[at:at + size])
                places.setdefault(block, []).append((item, at))
                sizes[block] = size
        if not places:
            return None
        automaton = ahocorasick.Automaton()
        for block, where in places.items():
            automaton.add_word(f" {block.decode('latin-1')} ", (sizes[block], where))
        automaton.make_automaton()
        return automaton

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Longest matches in a text's words: item, first word, number of words."""
        if not self.automaton:
            return []
        joined = b" " + b" ".join(words) + b" "
        found, read_to, blanks = [], {}, None
        for end, (size, where) in self.automaton.iter(joined.decode("latin-1")):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
            first = int(np.searchsorted(blanks, end)) - size
            for item, at in where:
                # A match that already reaches past this block holds it.
                if read_to.get((item, first - at), 0) >= first + size:
                    continue
                own, low, high = self.words[item], 0, size
                while at > low and first > low and own[at - low - 1] == words[first - low - 1]:
                    low += 1
                while at + high < len(own) and first + high < len(words) and own[at + high] == words[first + high]:
                    high += 1
                read_to[item, first - at] = first + high
                if low + high >= min(WINDOW, len(own)):
                    found.append((item, first - low, low + high))
        return found

    def hits(self, text: bytes) -> tuple[int, list[dict]]:
        """A text's number of words, and its matches with their place in the original text."""
        words = normal_words(text)
        found = self.find(words)
        if not found:
            return len(words), []
        spans = [m.span() for m in ORIGINAL_WORD.finditer(text.decode())]
        return len(words), [
            {"item_id": item_id, "first_word": first, "n_words": n, "start": spans[first][0], "end": spans[first + n - 1][1]}
            for item, first, n in found for item_id in self.ids[item]]


def item_parts(items: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[ItemMatcher]:
    """The items in parts of about ``part_bytes`` of text, so that neither the driver nor a task holds a large benchmark whole.

    Equal texts are read once, with all their ids; a missing id is written as "".
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    texts = items.where("text is not null").groupBy("text").agg(F.collect_set(item_id).alias("ids"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = -(-size // part_bytes) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(n_parts))
    for number in range(n_parts):
        rows = texts.where(part == number).orderBy("text").collect()
        yield ItemMatcher([(row.text, row.ids) for row in rows])


def _find(shared: Broadcast, column: str) -> Column:
    """``n_words`` and ``hits`` of the texts in a column."""
    hit = pa.struct([("item_id", pa.string()), *((name, pa.int32()) for name in ("first_word", "n_words", "start", "end"))])
    result = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(hit))])

    def find(texts: pa.Array) -> pa.Array:
        rows = [shared.value.hits((text.as_py() or "").encode()) for text in texts]
        return pa.array([{"n_words": n, "hits": hits} for n, hits in rows], result)

    return F.arrow_udf(find, f"struct<n_words: long, hits: {HITS}>")(F.col(column))


def benchmark_hits(docs: DataFrame, items: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: ``doc_id``, ``text``, ``n_words`` and ``hits``, the passages shared with items.

    ``items`` has ``item_id`` and ``text``. A hit gives the item, the first word
    and number of words, and the passage's ``start`` and ``end`` in the original
    text. Overlapping passages are all listed. Null and empty texts have no
    words and no hits; repeated documents each keep their row; items without
    words match nothing. A benchmark of several parts takes a pass over the
    documents for each.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS).alias("hits"))
    for number, matcher in enumerate(item_parts(items, part_bytes)):
        if number:
            found = keep(found, "benchmark-hits")
        found = (found.withColumn("found", _find(spark.sparkContext.broadcast(matcher), "text"))
                 .select("doc_id", "text", "found.n_words", F.concat("hits", "found.hits").alias("hits")))
    return found


def contamination(docs: DataFrame, items: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and of which items.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of
    the items' ids, sorted as strings and joined by commas) and ``contaminated``.
    """
    hits = F.array_sort(F.transform("hits", lambda h: F.struct(h.first_word.alias("a"), (h.first_word + h.n_words).alias("b"))))
    start = F.struct(F.lit(0).alias("read_to"), F.lit(0).alias("n"))
    covered = F.aggregate(hits, start, lambda done, h: F.struct(
        F.greatest(done.read_to, h.b).alias("read_to"),
        (done.n + F.greatest(h.b - F.greatest(done.read_to, h.a), F.lit(0))).alias("n")))
    item_ids = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h.item_id)))
    return benchmark_hits(docs, items, part_bytes).select(
        "doc_id", "n_words", covered.n.cast("long").alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
