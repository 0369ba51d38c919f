"""Packing token sequences with non-negative least squares.

Documents are cut into windows of ``window`` tokens; the pieces left over are
combined to fill further windows. For each block of pieces, all combinations of
up to three lengths that fill a window are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the block's
length histogram. The rounded counts are carried out, and what remains is packed
greedily, fullest sequence first. Blocks are bounded, and each task packs its own
rows, so nothing is shuffled and no task holds more than a block.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from usagelens.llm.tokenizing import ID_BYTES, encoder
from usagelens.llm.words import text_blocks

WINDOW = 2048
STEPS = 64
BLOCK_TOKENS = 4_000_000
END_ID = 1

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache
def combinations(steps: int = STEPS) -> np.ndarray:
    """All ways to fill ``steps`` with one to three lengths: a column of counts each."""
    ways = {tuple(sorted(x for x in (a, b, steps - a - b) if x))
            for a in range(1, steps + 1) for b in range(steps - a + 1)}
    matrix = np.zeros((steps, len(ways)))
    for column, way in enumerate(sorted(ways)):
        for length in way:
            matrix[length - 1, column] += 1
    return matrix


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    limit = tolerance * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, target - gram @ x)
        if gradient.max(initial=-np.inf) <= limit:
            break
        active[gradient.argmax()] = True
        while active.any():
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(gram[np.ix_(active, active)], target[active], rcond=None)[0]
            below = active & (trial <= limit / 1e3)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x = x + min(1.0, step) * (trial - x)
            active &= x > limit / 1e3
            x[~active] = 0
    return x


def pack_block(lengths: Sequence[int], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece; pieces are at most a window long."""
    lengths = np.asarray(lengths, dtype=np.int64)
    sequence, offset = np.full(len(lengths), -1, dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    level = -(-lengths * STEPS // window)
    waiting = [np.flatnonzero(level == k + 1).tolist() for k in range(STEPS)]
    ways = combinations()
    repeats = np.rint(nonnegative_least_squares(ways, np.array([len(w) for w in waiting], dtype=float)))
    used: list[int] = []

    def place(piece: int, into: int) -> None:
        sequence[piece], offset[piece] = into, used[into]
        used[into] += int(lengths[piece])

    for column in np.argsort(-repeats, kind="stable"):
        needs = ways[:, column].astype(int)
        members = np.flatnonzero(needs)
        possible = min(len(waiting[k]) // needs[k] for k in members)
        for _ in range(min(int(repeats[column]), possible)):
            used.append(0)
            for k in members:
                for _ in range(needs[k]):
                    place(waiting[k].pop(), len(used) - 1)
    room = sorted((window - n, i) for i, n in enumerate(used) if n < window)
    rest = [piece for pieces in waiting for piece in pieces]
    for piece in sorted(rest, key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (int(lengths[piece]), -1))
        if at < len(room):
            into = room.pop(at)[1]
        else:
            used.append(0)
            into = len(used) - 1
        place(piece, into)
        if used[into] < window:
            insort(room, (window - used[into], into))
    return sequence, offset


def _pieces(docs: Iterator[tuple[object, bytes]], window: int) -> Iterator[list[tuple]]:
    """Blocks of pieces (document, start, ids, tokens of the document)."""
    block, tokens = [], 0
    for doc, ids in docs:
        n = len(ids) // ID_BYTES
        for start in range(0, n, window):
            block.append((doc, start, ids[start * ID_BYTES: (start + window) * ID_BYTES], n))
        tokens += n
        if tokens >= BLOCK_TOKENS:
            yield block
            block, tokens = [], 0
    if block:
        yield block


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``window`` tokens.

    Each document's ids end with ``end_id``, so a null or empty text is one
    token. Per piece: the key, ``start`` in its document, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. Repeated rows are packed each; other columns are left out.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for block in text_blocks(batch.column(1)):
                for ids in encode([t.decode() for t in block]):
                    yield next(keys), ids + end

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = TaskContext.get().partitionId() << 40
        for block in _pieces(encoded(batches), window):
            lengths = [len(ids) // ID_BYTES for _, _, ids, _ in block]
            sequence, offset = pack_block(lengths, window)
            for at in range(0, len(block), 2000):
                part = slice(at, at + 2000)
                keys, starts, ids, totals = zip(*block[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array(lengths[part], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(totals, pa.int64()),
                     pa.array(sequence[part] + n_sequences), pa.array(offset[part])], names=names)
            n_sequences += int(sequence.max()) + 1

    chosen = docs.select(F.col(key), F.col(text))
    kind = chosen.schema[0].dataType
    key_type = to_arrow_type(kind)
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return chosen.mapInArrow(packed, f"`{key}` {kind.simpleString()}, {PIECES}")


def piece_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of a document went, with a checksum in place of its ids."""
    return pack(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
