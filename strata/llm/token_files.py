"""Files of token ids in patched blocks, readable from any document on.

A file holds the ids of consecutive documents, cut into blocks of `BLOCK` ids. A block keeps its least
id and the others' differences from it, packed at the width that `PERCENT` of them fit; the few that
need more are listed with their places. The file ends with an index of where blocks and documents
begin, so a reader fetches only the blocks that it needs.

    magic | blocks | document ids | which are null | document ends | block starts | counts | magic

A block is its header, the packed differences, the places of the exceptions and their differences.
Numbers are little-endian.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.packing import tokenizer_path
from strata.llm.word_tokens import load_word_tokenizer
from strata.llm.words import pieces
from strata.workspace import ensure_checkpoint_dir, fresh_folder

MAGIC = b"TOKPFOR1"
BLOCK = 4096
PERCENT = 95
HEADER = np.dtype([("least", "<u4"), ("ids", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
COUNTS = np.dtype([("documents", "<i8"), ("blocks", "<i8")])

END_ID = 1
#: Bytes of text that one file holds, and ids that a reader decodes at a time.
FILE_BYTES = 64 << 20
READ_IDS = 1 << 21


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to `BLOCK` ids."""
    least = ids.min()
    rest = ids - least
    width = int(np.partition(rest, (len(rest) - 1) * PERCENT // 100)[(len(rest) - 1) * PERCENT // 100]).bit_length()
    bits = (rest[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    places = np.flatnonzero(rest.astype(np.uint64) >> np.uint64(width))
    head = np.array([(least, len(ids), len(places), width)], dtype=HEADER)
    return b"".join([head.tobytes(), np.packbits(bits.astype(np.uint8)).tobytes(), places.astype("<u2").tobytes(), rest[places].astype("<u4").tobytes()])


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of the block that `data` begins with."""
    least, ids, exceptions, width = np.frombuffer(data, HEADER, 1)[0].tolist()
    at = HEADER.itemsize
    packed = np.frombuffer(data, np.uint8, (ids * width + 7) // 8, at)
    at += len(packed)
    bits = np.unpackbits(packed, count=ids * width).reshape(ids, width)
    rest = np.zeros(ids, dtype="<u4")
    for k in range(width):
        rest |= bits[:, k].astype(np.uint32) << np.uint32(k)
    places = np.frombuffer(data, "<u2", exceptions, at)
    rest[places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(least)


class TokenFileWriter:
    """Writes documents' ids to `out` in the order they are added."""

    def __init__(self, out: BinaryIO):
        self.out, self.at, self.n_ids = out, 0, 0
        self.waiting: list[np.ndarray] = []
        self.documents: list[int | None] = []
        self.ends: list[np.ndarray] = []
        self.starts: list[int] = []
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, documents: list[int | None], ids: np.ndarray, ends: np.ndarray) -> None:
        """Add documents whose ids lie in `ids` up to each one's entry of `ends`."""
        self.documents += documents
        self.ends.append(self.n_ids + ends)
        self.n_ids += len(ids)
        ids = np.concatenate([*self.waiting, ids])
        whole = len(ids) - len(ids) % BLOCK
        self._blocks(ids[:whole])
        self.waiting = [ids[whole:]]

    def _blocks(self, ids: np.ndarray) -> None:
        for k in range(0, len(ids), BLOCK):
            self.starts.append(self.at)
            self._write(pack_block(ids[k : k + BLOCK]))

    def close(self) -> None:
        """Write the ids that are left and the index."""
        self._blocks(np.concatenate([*self.waiting, np.zeros(0, dtype="<u4")]))
        self._write(np.array([d or 0 for d in self.documents], dtype="<i8").tobytes())
        self._write(np.array([d is None for d in self.documents], dtype="u1").tobytes())
        self._write(np.concatenate([*self.ends, np.zeros(0, dtype=np.int64)]).astype("<i8").tobytes())
        self._write(np.array([*self.starts, self.at], dtype="<i8").tobytes())
        self._write(np.array([(len(self.documents), len(self.starts))], dtype=COUNTS).tobytes() + MAGIC)


class FileIndex(NamedTuple):
    """Where a file's documents and blocks begin; both lists end with the end of the last."""

    documents: list[int | None]
    first_ids: np.ndarray
    blocks: np.ndarray


def read_index(file: pa.NativeFile) -> FileIndex:
    size, tail = file.size(), COUNTS.itemsize + len(MAGIC)
    end = file.read_at(tail, size - tail) if size > tail else b""
    if not end.endswith(MAGIC):
        raise ValueError("not a file of token ids, or one that was cut off")
    documents, blocks = np.frombuffer(end, COUNTS, 1)[0].tolist()
    length = 17 * documents + 8 * (blocks + 1)
    data = file.read_at(length, size - tail - length)
    names, none = np.frombuffer(data, "<i8", documents), np.frombuffer(data, "u1", documents, 8 * documents)
    ends = np.frombuffer(data, "<i8", documents, 9 * documents)
    starts = np.frombuffer(data, "<i8", blocks + 1, 17 * documents)
    # The last start is where the blocks end.
    return FileIndex([None if n else d for d, n in zip(names.tolist(), none)], np.concatenate([[0], ends]), starts)


def read_ids(file: pa.NativeFile, index: FileIndex, first: int, last: int) -> np.ndarray:
    """The ids from number `first` to before `last`, from the blocks that hold them."""
    if first == last:
        return np.zeros(0, dtype="<u4")
    low, high = first // BLOCK, (last - 1) // BLOCK + 1
    begin = int(index.blocks[low])
    data = memoryview(file.read_at(int(index.blocks[high]) - begin, begin))
    ids = np.concatenate([unpack_block(data[int(a) - begin :]) for a in index.blocks[low:high]])
    return ids[first - low * BLOCK : last - low * BLOCK]


def write_token_files(documents: DataFrame, folder: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of all `documents` (doc_id, text) to files in `folder`, in ascending order of
    doc_id, null last, and return (file, path, n_ids) of each, numbered in that order.

    Texts are encoded with the tokenizer file at `path` and end with `end_id`; null texts count as empty.
    Rows that share a doc_id are written once each. Other columns are ignored. A repeated task writes its
    file under a new name, and only the files returned count.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(-(-total // FILE_BYTES), min(spark.sparkContext.defaultParallelism, 1 + (total >> 20)))
    # The order of reading settles ties, so that one id or null in very many rows still fills several files.
    order = [F.col("doc_id").asc_nulls_last(), F.col("_read")]
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("_read"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        tokenizer = load_word_tokenizer(path)
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{root}/{name}") as out:
            writer = TokenFileWriter(out)
            while batch is not None:
                for some, data, offsets in pieces(batch, "text"):
                    ids, first = tokenizer.encode(data, offsets)
                    writer.add(some.column("doc_id").to_pylist(), np.insert(ids, first[1:], end_id), first[1:] + np.arange(1, len(first)))
                batch = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "n_ids": [writer.n_ids]})

    return rows.repartitionByRange(files, *order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(write, "file long, path string, n_ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in `files`, as `write_token_files` returned them.
    `start` counts the ids of all documents before it, and `ids` holds its own as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = FileSystem.from_uri(row["path"])
                with store.open_input_file(name) as file:
                    index = read_index(file)
                    first, a = index.first_ids, 0
                    while a < len(index.documents):
                        b = max(a + 1, int(np.searchsorted(first, first[a] + READ_IDS, side="right")) - 1)
                        ids = read_ids(file, index, int(first[a]), int(first[b])).tobytes()
                        places = pa.array(4 * (first[a : b + 1] - first[a]), pa.int64()).buffers()[1]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(index.documents[a:b], pa.int64()), pa.array(row["start"] + first[a:b]), pa.array(np.diff(first[a : b + 1])),
                            pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, places, pa.py_buffer(ids)]).cast(pa.binary()),
                        ], ["doc_id", "start", "n_tokens", "ids"])
                        a = b

    # One row per file; what is summed here grows with the number of files, not with their ids.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids lie among all, and their checksum, as read back from the files."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_token_files(documents, fresh_folder(spark, "token-files"), tokenizer_path()).checkpoint()
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
