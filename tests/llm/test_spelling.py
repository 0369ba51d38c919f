"""Spelling variants against a comparison of all pairs. All words are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from usagelens.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string, near string"


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: sorted((v for v in counts if _one_apart(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] for w in counts if near[w] and counts[near[w][0]] >= 10 * counts[w]}
    roots = {}
    for word in counts:
        roots[word] = word
        while roots[word] in form:
            roots[word] = form[roots[word]]
    return sorted((w, form.get(w), roots[w], n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abcéÿ") for _ in range(draw.randint(6, 9))) for _ in range(150)]
    chain = "Letters " * 2500 + "letterz " * 250 + "lettsrz " * 25 + "lettsrzz " * 2 + "ltters letters0letters×letters ÉTOILES étoiles "
    return [None, "", "  \n", "short words", chain, "aaaaaaaa aaaaaaa aaaaaaaa aaaaaaa", ("x" * 3000 + " ") * 2 + ("x" * 2999 + "y ") * 3,
            *[" ".join(draw.choice(words) for _ in range(400)) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", None, None) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def counts():
    texts = [*_texts(), _texts()[-1]]
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    found = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", (text or "").translate(lower)))
    return {w: n for w, n in found.items() if len(w) >= 7}


def test_counts_every_long_word(docs, counts):
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == counts


def test_variants_equal_all_pairs(docs, counts):
    found = spelling.spelling_variants(spelling.count_words(docs))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = _expected({w: n for w, n in counts.items() if n >= 2})
    assert sorted(map(tuple, found.collect())) == expected
    assert ("lettsrzz", "lettsrz", "letters", 2, 1, 25) in expected


@pytest.mark.parametrize("limit", [64, 2048])
def test_small_filters_lose_nothing(docs, limit):
    """Filters that are nearly full, or sent in many passes, only cost more candidates."""
    vocabulary = spelling.count_words(docs).where("n >= 2")
    pairs = {(r.word, r.near) for r in spelling.near_pairs(vocabulary, limit).collect()}
    assert pairs == {(r.word, r.near) for r in spelling.near_pairs(vocabulary).collect()}


def test_no_words(spark):
    nothing = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    assert spelling.spelling_variants(spelling.count_words(nothing)).isEmpty()
    assert spelling.spelling_variants(spelling.count_words(nothing.limit(0))).isEmpty()
