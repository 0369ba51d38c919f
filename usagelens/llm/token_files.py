"""Token ids in bit-packed binary files.

Each id takes the fewest bits that hold every id of the vocabulary. A file is a
run of blocks of ``BLOCK_IDS`` ids, each padded to whole bytes, then the byte
offset of every block (unsigned 64-bit), the number of ids and of blocks
(unsigned 64-bit), the bits per id (unsigned 32-bit) and a mark of four bytes; all
little-endian. The ids of any range are found by block number, read with one
request and unpacked with numpy.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from usagelens.llm.tokenizing import encoder
from usagelens.llm.words import text_blocks
from usagelens.session import fresh_dir

BLOCK_IDS = 65_536
MARK = b"IDS1"
FOOTER = struct.Struct("<QQI4s")
END_ID = 1
READ_IDS = 1_000_000


def bits_for(vocabulary_size: int) -> int:
    """The bits that hold the ids 0 to ``vocabulary_size - 1``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a row of ``bits``-bit numbers, highest bit first, padded to a byte."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    as_bytes = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(as_bytes, axis=1)[:, 32 - bits:]).tobytes()


def unpack_ids(data: bytes, n_ids: int, bits: int) -> np.ndarray:
    """The first ``n_ids`` ids of packed data, as unsigned 32-bit numbers."""
    rows = np.unpackbits(np.frombuffer(data, np.uint8), count=n_ids * bits).reshape(n_ids, bits)
    wide = np.zeros((n_ids, 32), np.uint8)
    wide[:, 32 - bits:] = rows
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if re.match(r"file:/+", path):
        path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class IdFileWriter:
    """Writes one file; it appears under its name when it is complete."""

    def __init__(self, path: str, bits: int, attempt: int = 0):
        self.store, self.path = open_store(path)
        self.partial = f"{self.path}.partial-{attempt}"
        self.bits, self.n_ids, self.offsets, self.waiting = bits, 0, [], []
        self.n_waiting, self.position = 0, 0
        self.stream = self.store.open_output_stream(self.partial)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, n_ids: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        for start in range(0, n_ids, BLOCK_IDS):
            data = pack_ids(ids[start: min(start + BLOCK_IDS, n_ids)], self.bits)
            self.stream.write(data)
            self.offsets.append(self.position)
            self.position += len(data)
        self.waiting, self.n_waiting = [ids[n_ids:]], len(ids) - n_ids

    def close(self) -> None:
        self._write(self.n_waiting)
        self.stream.write(np.array(self.offsets, "<u8").tobytes())
        self.stream.write(FOOTER.pack(self.n_ids, len(self.offsets), self.bits, MARK))
        self.stream.close()
        self.store.move(self.partial, self.path)


class IdFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, path = open_store(path)
        self.file = store.open_input_file(path)
        size = self.file.size()
        self.n_ids, n_blocks, self.bits, mark = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        self.end = size - FOOTER.size - 8 * n_blocks
        self.offsets = np.append(np.frombuffer(self.file.read_at(8 * n_blocks, self.end), "<u8"), self.end).astype(np.int64)

    def read(self, start: int, n_ids: int) -> np.ndarray:
        """The ids ``start`` to ``start + n_ids``, from the blocks that hold them."""
        if n_ids == 0:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (start + n_ids - 1) // BLOCK_IDS
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        parts = []
        for block in range(first, last + 1):
            at = int(self.offsets[block] - self.offsets[first])
            size = int(self.offsets[block + 1] - self.offsets[block])
            parts.append(unpack_ids(data[at: at + size], min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS), self.bits))
        return np.concatenate(parts)[start - first * BLOCK_IDS:][:n_ids]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts in ascending key order; return where each went.

    Tasks take ranges of keys and write a file each, so file names sort like the
    keys. A repeated or lost task writes the same file again. The index under
    ``folder`` has per document: the key, ``file``, ``first`` (its position in the
    file), ``n_tokens`` and ``start`` (ids of all documents before it). Null and
    empty texts hold ``end_id`` alone; null keys come first, and rows with equal
    keys follow each other by text.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(key), F.col(text))
    kind = chosen.schema[0].dataType
    key_type = to_arrow_type(kind)
    names = [key, "file", "first", "n_tokens"]
    store, path = open_store(folder)
    store.create_dir(f"{path}/ids")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, task = encoder(tokenizer_file), None, TaskContext.get()
        name = f"{task.partitionId():08d}.ids"
        for batch in batches:
            if writer is None:
                bits = bits_for(max(encode.tokenizer.get_vocab_size(), end_id + 1))
                writer = IdFileWriter(f"{folder}/ids/{name}", bits, task.taskAttemptId())
            firsts, counts = [], []
            for block in text_blocks(batch.column(1)):
                for ids in encode.encode([t.decode() for t in block]):
                    firsts.append(writer.n_ids)
                    writer.append(np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype("<u4"))
                    counts.append(writer.n_ids - firsts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(key_type), pa.array([name] * len(counts)), pa.array(firsts, pa.int64()),
                 pa.array(counts, pa.int64())], names=names)
        if writer is not None:
            writer.close()

    (chosen.repartitionByRange(key).sortWithinPartitions(key, text)
     .mapInArrow(write, f"`{key}` {kind.simpleString()}, file string, first long, n_tokens long")
     .write.parquet(f"{folder}/positions"))
    index = spark.read.schema(f"`{key}` {kind.simpleString()}, file string, first long, n_tokens long").parquet(f"{folder}/positions")
    earlier = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return index.join(files, "file").select(key, "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def read_token_files(index: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read documents back: the key, ``start``, ``n_tokens`` and ``ids_crc32``.

    Neighbouring documents of a file are read together, about ``READ_IDS`` ids at a time.
    """
    chosen = index.select(key, "file", "first", "n_tokens", "start")
    kind = chosen.schema[0].dataType
    names = [key, "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source, ids, at = None, None, np.zeros(0, "<u4"), 0
        for batch in batches:
            counts, checksums = [], []
            rows = zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))
            for file, first, n_tokens in rows:
                if file != name:
                    name, source, ids, at = file, IdFile(f"{folder}/ids/{file}"), np.zeros(0, "<u4"), 0
                if not at <= first <= first + n_tokens <= at + len(ids):
                    ids, at = source.read(first, min(max(n_tokens, READ_IDS), source.n_ids - first)), first
                found = ids[first - at: first - at + n_tokens]
                counts.append(len(found))
                checksums.append(zlib.crc32(found.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(4), pa.array(counts, pa.int64()), pa.array(checksums, pa.int64())], names=names)

    return chosen.mapInArrow(read, f"`{key}` {kind.simpleString()}, start long, n_tokens long, ids_crc32 long")


def token_file_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the corpus to a new folder of token files and digest what is read back."""
    folder = fresh_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder), folder)
