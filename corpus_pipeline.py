"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps,
with their columns; the last returns the packed pieces. ``run`` writes each
stage's result to the cluster's shared folder and reads it again, so a stage that
fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm.mixing import mix
from usagelens.llm.ngram_join import keep_one_of_each
from usagelens.llm.packing import pack
from usagelens.llm.quality_rules import keep_good
from usagelens.llm.tokenizing import tokenizer_path
from usagelens.session import fresh_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and cut to the sources' target weights."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids placed in sequences of at most 2048."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
