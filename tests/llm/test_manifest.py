"""The manifest against a hash tree built level by level. All rows are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from usagelens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, place string, size long, tree string"
COLUMNS = ("doc_id", "lang", "text")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1:(at ^ 1) + 1]
        at //= 2
    return found


def _rows(*sizes: int) -> list[tuple]:
    """Partitions of the given sizes: null, "", "b", "é" and so on."""
    names = [None, "", "b", "é", "日", "😀"]
    made = [(i * 7 % 100_003, f"text {i}" if i % 5 else None, names[n], "clash", None, "clash")
            for n, size in enumerate(sizes) for i in range(n * 10_000, n * 10_000 + size)]
    return made + made[:2] + [(None, "no id", "b", None, None, None)]  # repeated rows, and one without an id


@pytest.mark.parametrize("sizes", [(1,), (3, 1, 2), (5, 255, 256, 257, 600, 1)])
def test_equals_a_tree_built_level_by_level(spark, sizes):
    rows = _rows(*sizes)
    partitions = {}
    for row in rows:
        partitions.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row), row[0]))
    names = sorted(partitions, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _levels([leaf for _, _, leaf, _ in sorted(partitions[lang])]) for lang in names}
    top = _levels([trees[lang][-1][0] for lang in names])
    expected = []
    for number, lang in enumerate(names):
        for at, (_, _, leaf, doc_id) in enumerate(sorted(partitions[lang])):
            proof = _siblings(trees[lang], at) + _siblings(top, number)
            expected.append((doc_id, leaf, trees[lang][-1][0], top[-1][0], _hash("".join(proof))))
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), COLUMNS, "lang", "doc_id")
    found = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("siblings")),
                         manifest.folded_root(F.col("leaf"), F.col("siblings")))
    collected = found.collect()
    assert sorted((tuple(r)[:5] for r in collected), key=repr) == sorted(expected, key=repr)
    assert {r[5] for r in collected} == {top[-1][0]}


def test_a_changed_row_misses_the_root(spark):
    rows = spark.createDataFrame(_rows(20, 300), SCHEMA)
    changed = manifest.row_hash(["doc_id", "lang", F.when(F.col("doc_id") == 21, "other").otherwise(F.col("text"))])
    found = manifest.merkle_manifest(rows.withColumn("now", changed), COLUMNS, "lang", "doc_id", ["now"])
    wrong = found.where(manifest.folded_root(F.col("now"), F.col("siblings")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [21]


def test_no_rows(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS, "lang", "doc_id").isEmpty()
