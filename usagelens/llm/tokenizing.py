"""Token ids of whole texts, each distinct word encoded once per worker.

A text is cut where the tokenizers' own split patterns always cut: before a run
of white space, between a word and ASCII punctuation, and around a single line
feed. So its ids are those of its units, and units repeat a lot. Texts with
white space other than blanks and line feeds are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import compress
from operator import not_

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
UNIT = re.compile(
    rf"(?<![ \n])\n(?=[{_LETTERS}])"  # one line feed before a word
    rf"|[ \n]*[{_LETTERS}]+(?=[ \n!-/:-@\[-`{{-~]|$)"  # a word
    r"|[ \n]*[^ \n]+|[ \n]+")
PLAIN_WORD = re.compile(rf" [{_LETTERS}]+")
OTHER_SPACE = re.compile(r"[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
MAX_KNOWN = 600_000
JOINED_WORDS = 200
ID_BYTES = 4

_encoders: dict[str, UnitEncoder] = {}


class UnitEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _encode_whole(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 1000):
            for encoding in self.tokenizer.encode_batch(texts[start: start + 1000], add_special_tokens=False):
                yield np.array(encoding.ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of plain words. Joined to longer texts, each stays a word of its own."""
        joined = ["".join(words[i: i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        for start in range(0, len(joined), 100):
            for encoding in self.tokenizer.encode_batch(joined[start: start + 100], add_special_tokens=False):
                ids = np.array(encoding.ids, dtype="<u4").tobytes()
                ends = np.flatnonzero(np.diff(encoding.word_ids, append=-1)) + 1
                bounds = [0, *(ends * ID_BYTES).tolist()]
                yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))

    def _learn(self, units: set[str]) -> None:
        words = [unit for unit in units if PLAIN_WORD.fullmatch(unit)]
        self.known.update(zip(words, self._encode_words(words), strict=True))
        rest = list(units.difference(words))
        self.known.update(zip(rest, self._encode_whole(rest), strict=True))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text. Beyond ``MAX_KNOWN`` units the store starts anew."""
        split = [None if OTHER_SPACE.search(text) else UNIT.findall(text) for text in texts]
        found = [units and list(map(self.known.get, units)) for units in split]
        # Units without ids, as some tokenizers drop white space, are learned again.
        new = set().union(*(compress(units, map(not_, ids)) for units, ids in zip(split, found) if units))
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known.clear()
        self._learn(new)
        whole, known = self._encode_whole([text for text, units in zip(texts, split) if units is None]), self.known
        return [next(whole) if units is None else b"".join([i or known[unit] for unit, i in zip(units, ids or ())])
                for units, ids in zip(split, found)]


def encoder(path: str) -> UnitEncoder:
    """The encoder of a tokenizer file; a Python worker loads it once and keeps it."""
    if path not in _encoders:
        _encoders[path] = UnitEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
