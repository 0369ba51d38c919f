"""Words of whole texts, in the shape the operators of this package share.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.split()`` and ``bytes.lower()`` know just these characters and A-Z, so
texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

BLOCK_BYTES = 4 << 20

# The same words as a regular expression for Spark.
WORD = r"[^\x20\x09-\x0D]+"


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes (null: empty), in blocks of bounded size.

    One text longer than ``block_bytes`` makes a block of its own.
    """
    block, size = [], 0
    for value in texts:
        text = (value.as_py() or "").encode()
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block
