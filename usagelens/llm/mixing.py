"""Mixing sources to target weights by capped water-filling.

Each source asks for a share of the mix by its weight, but no source is repeated
more than ``max_epochs`` times. What a full source can't take is shared out
again among the others by weight. Inside a source, whole passes take every
document; the remaining fraction of a pass takes documents in a seeded order
until its words are used up, the last one in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.words import WORD

BUCKET_ROWS = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Per source: rows, ``source_size`` and ``target``, both in words.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, weigh ``weights`` in turn. Filling them by rising need of water (cap
    over weight) gives the fixed point of clamping and sharing out again: all
    sources filled before the first that stays below its cap are full, the rest
    share what is left by weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy(F.lit(0))
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    by_level = everywhere.orderBy("level", F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    filled = (sources.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", F.col("cap") / F.col("weight"))
              .withColumn("caps_before", F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("words", F.sum("source_size").over(everywhere) * F.lit(float(total_share))))
    share = (F.col("words") - F.col("caps_before")) / F.col("weight_left")
    # The level at which the water stands: that of the first source it doesn't
    # fill. From there on the shares fall, so it is the greatest.
    stands = F.max(F.when(share < F.col("level"), share)).over(everywhere)
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * stands, F.col("cap")))
    return filled.select("source", "n_docs", "source_size", target.alias("target"))


def take_words(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source``, ``size`` and any other columns, which
    stay. Adds ``source_size``, ``target`` and ``taken``. A source is split into
    buckets of about ``BUCKET_ROWS`` rows by a seeded hash, each of which takes
    its own share of the target, so no window holds a whole source. The same
    rows and seed give the same result; equal rows are interchangeable.
    """
    per_source = source_targets(docs.select("source", "size"), **targets).select(
        F.col("source").alias("to_source"), "n_docs", "source_size", "target")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    n_buckets = F.ceil(F.col("n_docs") / BUCKET_ROWS)
    joined = (docs.join(per_source, F.col("source").eqNullSafe(F.col("to_source")))
              .withColumn("draw", draw)
              .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), n_buckets)))
    bucket = Window.partitionBy("to_source", "bucket")
    order = bucket.orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    passes = F.floor(epochs)
    budget = F.round((epochs - passes) * F.sum("size").over(bucket)).cast("long")
    before = F.coalesce(F.sum("size").over(order), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - before))
    return (joined.withColumn("taken", (passes * F.col("size") + part).cast("long"))
            .drop("to_source", "n_docs", "draw", "bucket"))


def n_words(text: str = "text"):
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixture_plan(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken.

    Null and empty texts have no words and give none.
    """
    sized = docs.select("doc_id", "source", n_words().alias("size"))
    return take_words(sized, **options).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated and cut as the plan says.

    A document taken one and a half times gives its whole text and a text of
    half its words. Documents of which nothing is taken are left out.
    """
    taken = take_words(docs.select("doc_id", "source", n_words().alias("size"), F.struct("*").alias("doc")), **options)
    size, words = F.col("size"), F.col("taken")
    copies = F.when(size > 0, F.floor(words / size)).otherwise(0).cast("int")
    part = F.when(size > 0, words % size).otherwise(0).cast("int")
    pieces = F.concat(F.array_repeat(F.lit(0), copies), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    # Cut where a word ends; each piece keeps the white space before it.
    first_words = F.array_join(F.slice(F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, F.col("piece")), "")
    text = F.when(F.col("piece") == 0, F.col("doc.text")).otherwise(first_words)
    return (taken.select("doc", F.explode(pieces).alias("piece"))
            .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
