"""Quality rules as a bitmask ledger.

Every text is measured once. Every rule is then evaluated once and leaves one
bit in ``failed``. Policies (named, versioned sets of rules) are applied to the
stored bits, and ablations ask what a policy would reject without one of its
rules, so neither reads a text again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import text_blocks

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
ASCII_SPACE = b" \t\n\r\v\f"
ASCII_UPPER = bytes(range(ord("A"), ord("Z") + 1))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition, in SQL over the measures, under which a text fails."""

    name: str
    fails_when: str


# The position of a rule is its bit: add new rules at the end.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("mostly_capitals", "2 * n_upper > word_chars"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

BASE_POLICY = ("too_few_words", "repeated_passages")
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base-1": BASE_POLICY,
    "prose-1": tuple(rule.name for rule in RULES),
}


def repeated_words(codes: np.ndarray, owner: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Which words lie in a window of ``window`` words that occurs twice in its text.

    ``codes`` numbers the words of all texts, ``owner`` the text of each word.
    Windows are numbered by joining the numbers of their two halves, so equal
    numbers mean equal words. ``window`` is a power of two.
    """
    covered = np.zeros(len(codes), dtype=bool)
    if len(codes) < window:
        return covered
    width = 1
    while width < window:
        codes = pd.factorize(codes[:-width] * (codes.max() + 1) + codes[width:])[0]
        width *= 2
    starts = np.flatnonzero(owner[: len(codes)] == owner[window - 1:])
    keys = pd.factorize(codes[starts] * (owner[-1] + 1) + owner[starts])[0]
    starts = starts[np.bincount(keys)[keys] > 1] if len(keys) else starts
    for step in range(window):
        covered[starts + step] = True
    return covered


def measure_block(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """The measures of some texts, an array each."""
    n_words, repeats, rows = np.zeros(len(texts), dtype=np.int64), None, []
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    codes = []
    for i, text in enumerate(texts):
        words = text.split()
        n_words[i] = len(words)
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_spaces = len(text) - len(text.translate(None, ASCII_SPACE))
        rows.append((len(text.decode()) - n_spaces,
                     len(text) - len(text.translate(None, SYMBOLS)),
                     len(text) - len(text.translate(None, ASCII_UPPER)),
                     len(lines), len(lines) - len(set(lines))))
    owner = np.repeat(np.arange(len(texts)), n_words)
    repeats = np.bincount(owner[repeated_words(np.concatenate(codes), owner)], minlength=len(texts))
    return dict(zip(MEASURES, [n_words, *np.array(rows, dtype=np.int64).T, repeats]))


def measure(texts: pa.Array) -> pa.Array:
    """Measure whole texts; a null text is empty."""
    blocks = [measure_block(block) for block in text_blocks(texts)]
    columns = [np.concatenate([b[name] for b in blocks]) if blocks else np.zeros(0, np.int64) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def build_ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger: ``doc`` (the row), ``measures`` and ``failed``, a bit per failed rule.

    One row per row of ``docs``, repeated and null ones included. ``doc`` keeps
    the columns as a struct, so their names can't clash with the ledger's.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds 63 rules at most")
    measures = F.arrow_udf(measure, ", ".join(f"{name} long" for name in MEASURES))
    measured = docs.select(F.struct("*").alias("doc"), measures(F.col(text)).alias("measures"))
    bits = [f"IF({_qualified(rule.fails_when)}, {1 << i}L, 0L)" for i, rule in enumerate(rules)]
    return measured.withColumn("failed", F.expr(" | ".join(bits) or "0L"))


def _qualified(condition: str) -> str:
    return " ".join(f"measures.{word}" if word in MEASURES else word for word in condition.split())


def policy_mask(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules; an unknown rule is an error."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in set(policy))


def passes(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
              rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and that fail it alone.

    ``only_this_rule`` is what the policy would keep in addition without the
    rule. The ledger is first counted by its distinct bit patterns.
    """
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    asked = [(version, name, policy_mask([name], rules), policy_mask(policy, rules))
             for version, policy in sorted(policies.items()) for name in policy]
    failed = F.col("failed")
    each = F.explode(F.array(*[
        F.struct(F.lit(version).alias("policy"), F.lit(name).alias("rule"),
                 F.when(failed.bitwiseAND(F.lit(bit)) != 0, F.col("n")).otherwise(0).alias("fails"),
                 F.when(failed.bitwiseAND(F.lit(mask)) == bit, F.col("n")).otherwise(0).alias("alone"))
        for version, name, bit, mask in asked])).alias("x")
    return (patterns.select(each).groupBy("x.policy", "x.rule")
            .agg(F.sum("x.fails").alias("failed"), F.sum("x.alone").alias("only_this_rule")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its measures, whether it fails the base rules, and the verdict.

    Empty and null texts have no words and fail. Repeated rows are judged each.
    """
    ledger = build_ledger(docs.select("doc_id", "text"))
    return ledger.select(
        "doc.doc_id",
        *[F.col(f"measures.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(POLICIES["prose-1"]).alias("kept"),
        F.col("failed").alias("failed_rules"))


def keep_good(docs: DataFrame, policy: Sequence[str] = POLICIES["prose-1"]) -> DataFrame:
    """The rows that pass a policy, with the columns they had."""
    return build_ledger(docs).where(passes(policy)).select("doc.*")
