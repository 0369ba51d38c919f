"""Benchmark passages in documents against a search for every window. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from usagelens.llm import decontamination

DOCS = "doc_id long, text string, hits string, n_words string, found string"
ITEMS = "item_id long, text string, ids string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _items() -> list[tuple]:
    draw = random.Random(2)
    long = [" ".join(draw.choice("ab cd ef gh é\xa0x 日本".split(" ")) for _ in range(n)) for n in (10, 11, 14, 23, 40, 40)]
    texts = [*long, long[2], "What is it?", "Why?", "", " ?! ", None, "ab ab " * 12, "one two three four five six seven eight nine"]
    return [(i, text, "clash") for i, text in enumerate(texts)] + [(3, long[3], None), (None, "nobody knows", None)]


def _docs() -> list[tuple]:
    draw, items = random.Random(3), [text for _, text, _ in _items() if text]
    texts = [None, "", "...", "WHAT  is-it", "what is", "why not, and nobody\x00knows", "ab " * 60, "x " * 5000 + items[4].upper() + " y" * 5000]
    for _ in range(60):
        words = " ".join(draw.choice(items) for _ in range(3)).split(" ")
        start = draw.randrange(len(words))
        texts.append(draw.choice([", ", " ", "\n"]).join(words[start:start + draw.randint(5, 60)]))
    rows = [(i, text, "clash", None, None) for i, text in enumerate(texts)]
    return [*rows, rows[7]]


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def _expected() -> list[tuple]:
    windows: dict[tuple, set[str]] = {}
    for item_id, text, _ in _items():
        words = _words(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[at:at + size]), set()).add("" if item_id is None else str(item_id))
    rows = []
    for doc_id, text, *_ in _docs():
        words, hit, ids = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    ids |= found
        rows.append((doc_id, len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return sorted(rows)


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 300])
def test_equals_a_search_for_every_window(spark, part_bytes):
    docs = spark.createDataFrame(_docs(), DOCS).repartition(3)
    found = decontamination.contamination(docs, spark.createDataFrame(_items(), ITEMS), part_bytes)
    assert sorted(map(tuple, found.collect())) == _expected()


def test_hits_point_into_the_original_text(spark):
    items = spark.createDataFrame([(7, "the quick brown fox", None)], ITEMS)
    docs = spark.createDataFrame([(1, "Été: THE quick,\n\nbrown (fox) ran", None, None, None)], DOCS)
    row = decontamination.benchmark_hits(docs, items).first()
    (hit,) = row.hits
    assert (hit.item_id, hit.first_word, hit.n_words) == ("7", 1, 4)
    assert row.text[hit.start:hit.end] == "THE quick,\n\nbrown (fox"


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(_docs(), DOCS), spark.createDataFrame(_items(), ITEMS)
    assert decontamination.contamination(docs.limit(0), items).isEmpty()
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").isEmpty()
