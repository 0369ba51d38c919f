"""Corpus jobs over a folder of tables: each takes (spark, location) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm import (decontamination, fingerprints, language_model, mixing, ngram_join, packing, page_text,
                           quality_rules, token_counts, token_files)
from usagelens.llm.tokenizing import tokenizer_path


def _read(spark: SparkSession, location: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(_read(spark, location))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048."""
    return packing.piece_digests(_read(spark, location), tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.ngram_components(_read(spark, location))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(_read(spark, location, "pages"))


def token_file_digests(spark: SparkSession, location: str) -> DataFrame:
    """Writes all token ids to bit-packed files and digests what is read back."""
    return token_files.token_file_digests(_read(spark, location), tokenizer_path("word_bpe_49k.json"))


def token_counts_per_document(spark: SparkSession, location: str) -> DataFrame:
    """The number of tokens of every document and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(_read(spark, location), tokenizer_path("piece_bpe_32k.model"))


def mixture_plan(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document a weighted mix of the sources takes."""
    return mixing.mixture_plan(_read(spark, location))


def fingerprint_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint, and how far an edit of a third of the text moves it."""
    return fingerprints.edit_sensitivity(_read(spark, location))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """The probability of every document under a model of the corpus."""
    return language_model.score_texts(_read(spark, location))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document also stands in the benchmark."""
    return decontamination.contamination(_read(spark, location), _read(spark, location, "benchmark"))
