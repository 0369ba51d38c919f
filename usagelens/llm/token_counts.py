"""Token counts from a tokenizer compiled to a finite-state transducer.

Byte-pair encoding has a property that makes it finite-state: the last token of
a prefix's encoding is the one token that ends there and doesn't merge with the
last token of what is before it. So a state need only hold, for each suffix that
may grow into a token, the token before it and how many tokens that saves; each
transition then knows by how many tokens the count changes. States and
transitions are compiled when a text first needs them.

Long texts are cut into chunks. A chunk's state map says where it leads from any
state: only the characters before its first boundary depend on the entry state.
Maps compose associatively, so a prefix scan gives the count at every chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import text_blocks

SPACE = "▁"
CHUNK = 65_536
MAX_STATES = 400_000
MAX_UNITS = 600_000
START = 0

_counters: dict[str, TokenCounter] = {}


@dataclass(frozen=True)
class ChunkMap:
    """Where a chunk leads: ``head`` is read from the entry state; after the first
    boundary, if there is one, come ``tokens`` more and the chunk ends in ``end``."""

    head: str
    bounded: bool = False
    tokens: int = 0
    end: int = START


def prefix_scan(items: Sequence, combine: Callable) -> list:
    """All prefixes of ``items`` combined, in rounds whose steps are independent."""
    if len(items) < 2:
        return list(items)
    pairs = prefix_scan([combine(a, b) for a, b in zip(items[::2], items[1::2])], combine)
    return [items[0]] + [pairs[i // 2] if i % 2 else combine(pairs[i // 2 - 1], items[i]) for i in range(1, len(items))]


class TokenCounter:
    """Counts the tokens that a sentencepiece byte-pair model with byte fallback gives."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("a piece of the model crosses the start of a word")
        letters = "".join(map(re.escape, sorted({char for piece in self.scores for char in piece} - {SPACE})))
        self.unit = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|.", re.DOTALL)
        self.letters = re.compile(f"[{SPACE}{letters}]")
        self.prefixes = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.units: dict[str, int] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        # A state: (suffix that may grow, token before it, tokens up to there less those up to now).
        self.states: list[tuple] = [(("", None, 0),)]
        self.numbers = {self.states[0]: START}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding by definition: join the best-scored pair, leftmost first."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, before: str | None, token: str) -> bool:
        key = (before, token)
        if key not in self.pairs:
            self.pairs[key] = self._merge((before or "") + token) == ([before, token] if before else [token])
        return self.pairs[key]

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        grown = [(suffix + char, before, tokens) for suffix, before, tokens in self.states[state]]
        last, change = next((suffix, tokens + 1) for suffix, before, tokens in grown
                            if suffix in self.scores and self._stay_apart(before, suffix))
        reached = (*((s, b, n - change) for s, b, n in grown if s in self.prefixes), ("", last, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            self.steps.append({})
        self.steps[state][char] = number, change
        return number, change

    def run(self, state: int, text: str) -> tuple[int, int]:
        """The state after ``text`` and the tokens it adds; ``text`` lies within one unit."""
        total, steps = 0, self.steps
        for char in text:
            state, change = steps[state].get(char) or self._compile(state, char)
            total += change
        return state, total

    def _count_unit(self, unit: str) -> int:
        """The tokens of a unit by itself; an unknown character takes one for each byte."""
        return self.run(START, unit)[1] if self.letters.match(unit) else len(unit.encode())

    def map_chunk(self, chunk: str) -> ChunkMap:
        units = self.unit.findall(chunk)
        head = units[0] if self.letters.match(units[0]) else ""
        if head and len(units) == 1:
            return ChunkMap(head)
        inner = units[bool(head):-1]
        for unit in set(inner).difference(self.units):
            self.units[unit] = self._count_unit(unit)
        end, tokens = START, 0
        if len(units) > bool(head):
            last = units[-1]
            end, tokens = self.run(START, last) if self.letters.match(last) else (START, len(last.encode()))
        return ChunkMap(head, True, tokens + sum(map(self.units.__getitem__, inner)), end)

    def join(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if not left.bounded:
            return ChunkMap(left.head + right.head, right.bounded, right.tokens, right.end)
        state, tokens = self.run(left.end, right.head)
        return ChunkMap(left.head, True, left.tokens + tokens + right.tokens, right.end if right.bounded else state)

    def running_counts(self, text: str, chunk: int = CHUNK) -> list[int]:
        """The tokens of the text up to the end of each of its chunks."""
        if not text:
            return []
        if len(self.states) > MAX_STATES:
            self._forget_states()
        if len(self.units) > MAX_UNITS:
            self.units.clear()
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.map_chunk(text[i: i + chunk]) for i in range(0, len(text), chunk)]
        return [self.run(START, m.head)[1] + m.tokens for m in prefix_scan(maps, self.join)]

    def count(self, text: str) -> int:
        """The tokens of a whole text."""
        return (self.running_counts(text) or [0])[-1]


def counter(path: str) -> TokenCounter:
    """The counter of a model file; a Python worker compiles it once and keeps it."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    Null and empty texts have no tokens. Every row is counted, repeated ones too.
    """
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(model_file)
        for batch in batches:
            yield pa.array([tokens.count(t.decode()) for block in text_blocks(batch) for t in block], pa.int64())

    counts = F.arrow_udf(count, "long", F.ArrowUDFType.SCALAR_ITER)
    counted = docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                          counts(F.col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
