"""Which rows stay of near duplicates. All texts are made up for these tests."""

from __future__ import annotations

from usagelens.llm.ngram_join import keep_one_of_each


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("stone", "river", "paper", "garden")]
    near = texts[0].replace("stone59", "changed")
    rows = [(7, texts[0]), (7, texts[0]), (3, near), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]),
            (5, texts[3]), (8, None), (8, None), (9, ""), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(3, near), (None, texts[1]), (None, texts[2]), (5, texts[3]), (8, None), (9, ""), (None, None)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, expected))
