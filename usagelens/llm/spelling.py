"""Spelling variants: words that differ by one letter, and the form they stem from.

Each word's edits, one letter less or another letter, are looked up in Bloom
filters of the vocabulary, one for each word length. Only the few edits that a
filter holds are joined with the vocabulary, which drops those that it doesn't
have. An inserted letter is a deleted one seen from the other word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sinks.tables import keep

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
# Distinct words a task counts before it hands them on.
MAX_COUNTED = 200_000

# A filter is an array of 64-bit blocks; a word sets BITS bits of one block. Words
# longer than LONGEST share a filter. Filters sent at once take at most about
# FILTER_BYTES; more of them take more passes. One filter beyond that gets fuller
# instead, so more edits reach the join, with the same result.
BYTES_A_WORD = 4
BITS = 5
LONGEST = 40
FILTER_BYTES = 32 << 20
MIN_BLOCKS = 64

# A word's hash is the sum of its code points times powers of an odd number, so
# an edit's hash follows from the word's by one addition.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all whole texts.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z lower-cased.
    Null and empty texts have none; repeated documents count each time.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # bytes.lower() changes just A-Z.
                seen.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > MAX_COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: Sequence[str]) -> np.ndarray:
    """A row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [BASE] * (n - 1), np.uint64), dtype=np.uint64)


def place(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the bits it sets there. ``n_blocks`` is a power of two."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = np.uint64(1) << (mixed & np.uint64(63))
    for turn in range(1, BITS):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * turn)) & np.uint64(63))
    return (mixed >> np.uint64(6 * BITS)) & np.uint64(n_blocks - 1), bits


def held_edits(words: Sequence[str], filters: Mapping[int, np.ndarray], alphabet: np.ndarray) -> Iterator[tuple[int, str]]:
    """Edits of words of equal length that a filter holds: the word's index and the edit.

    Of two words that differ by one letter, only the one with the smaller letter
    gives the other. A letter removed from a run of equal ones gives one edit.
    """
    rows, length = letters_of(words), len(words[0])
    powers = _powers(length)
    terms = rows * powers
    hashes = terms.sum(1, dtype=np.uint64)
    same = filters.get(min(length, LONGEST))
    if same is not None:
        for at in range(length):
            edited = hashes[:, None] + (alphabet[None, :] - rows[:, at:at + 1]) * powers[at]
            block, bits = place(edited, len(same))
            held = (same[block] & bits == bits) & (alphabet[None, :] > rows[:, at:at + 1])
            for word, letter in np.argwhere(held).tolist():
                yield word, f"{words[word][:at]}{chr(int(alphabet[letter]))}{words[word][at + 1:]}"
    shorter = filters.get(min(length - 1, LONGEST))
    if shorter is not None:
        upto = np.cumsum(terms, 1, dtype=np.uint64)
        edited = upto - terms + (hashes[:, None] - upto) * np.uint64(INVERSE)
        block, bits = place(edited, len(shorter))
        held = shorter[block] & bits == bits
        held[:, :-1] &= rows[:, :-1] != rows[:, 1:]
        for word, at in np.argwhere(held).tolist():
            yield word, words[word][:at] + words[word][at + 1:]


def _by_length(words: Sequence[str]) -> Iterator[list[int]]:
    groups = defaultdict(list)
    for index, word in enumerate(words):
        groups[len(word)].append(index)
    yield from groups.values()


def build_filters(vocabulary: DataFrame, sizes: Mapping[int, int]) -> dict[int, np.ndarray]:
    """Filters of the words of some lengths, with ``sizes`` blocks each. Spark merges the words' bits by block."""
    def places(words: pa.Array) -> pa.Array:
        texts, found = words.to_pylist(), np.zeros((2, len(words)), np.uint64)
        for group in _by_length(texts):
            rows = letters_of([texts[i] for i in group])
            hashes = (rows * _powers(rows.shape[1])).sum(1, dtype=np.uint64)
            found[:, group] = place(hashes, sizes[min(rows.shape[1], LONGEST)])
        return pa.StructArray.from_arrays([pa.array(found[0].view(np.int64)), pa.array(found[1].view(np.int64))], ["block", "bits"])

    shard = F.least(F.length("word"), F.lit(LONGEST))
    placed = (vocabulary.where(shard.isin(list(sizes)))
              .select(shard.alias("shard"), F.arrow_udf(places, "struct<block: long, bits: long>")(F.col("word")).alias("place")))
    merged = placed.groupBy("shard", "place.block").agg(F.bit_or("place.bits").alias("bits")).toArrow()
    filters = {length: np.zeros(n, np.uint64) for length, n in sizes.items()}
    shards, blocks, bits = (merged.column(c).to_numpy() for c in ("shard", "block", "bits"))
    for length, blocked in filters.items():
        own = shards == length
        blocked[blocks[own]] = bits[own].view(np.uint64)
    return filters


def filter_passes(counts: Mapping[int, int], limit: int = FILTER_BYTES) -> list[dict[int, int]]:
    """Blocks of each length's filter, in passes of at most about ``limit`` bytes."""
    passes, used = [], limit + 1
    for length, words in sorted(counts.items()):
        wanted = max(MIN_BLOCKS, min(words * BYTES_A_WORD, limit) // 8)
        blocks = 1 << (wanted - 1).bit_length()
        if used + blocks * 8 > limit:
            passes.append({})
            used = 0
        passes[-1][length] = blocks
        used += blocks * 8
    return passes


def near_pairs(vocabulary: DataFrame, limit: int = FILTER_BYTES) -> DataFrame:
    """``word`` and ``near``, with their counts ``n`` and ``near_n``, for words that differ by one letter; each pair once."""
    spark = vocabulary.sparkSession
    counts = {r.shard: r.words for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("shard"))
              .agg(F.count("*").alias("words")).collect()}
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in used), np.uint64)
    held = spark.createDataFrame([], "word string, n long, near string")
    for sizes in filter_passes(counts, limit):
        filters = spark.sparkContext.broadcast(build_filters(vocabulary, sizes))

        def look_up(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch.column(0).to_pylist()
                for group in _by_length(words):
                    found = [(group[i], near) for i, near in held_edits([words[i] for i in group], filters.value, alphabet)]
                    of = batch.take(pa.array([i for i, _ in found], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*of.columns, pa.array([near for _, near in found], pa.string())], ["word", "n", "near"])

        held = held.union(vocabulary.select("word", "n").mapInArrow(look_up, held.schema))
    return held.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """Groups the words of ``counts`` (``word`` and ``n``, each word once) by the form they stem from.

    A word's ``form`` is its most frequent near word (ties: the first in code-point
    order), if that is at least ``form_ratio`` times as frequent. Its ``root`` is
    the last form reached from it, or itself. Also returned: ``n``, the number of
    near words ``n_near``, and the form's count ``form_n``. No words, no rows.
    """
    vocabulary = keep(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "vocabulary")
    pairs = keep(near_pairs(vocabulary), "near-words")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= form_ratio * F.col("n")
    words = keep(vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    # Each form is form_ratio times as frequent as the word before, which bounds
    # the steps to a root; every join doubles those taken.
    forms = words.where("form is not null").select("word", F.col("form").alias("root"))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    for _ in range(int(math.log(most, form_ratio) + 1).bit_length()):
        forms = forms.join(forms.toDF("root", "further"), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(forms, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
