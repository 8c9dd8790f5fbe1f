"""Packing token sequences of a fixed length with next to no padding.

Each task packs the documents of its own partition, so nothing is shuffled. Tokens wait in a window
of bounded size. Documents longer than a sequence are cut; for every further sequence the longest
waiting piece is taken and a minimum-bin-slack search fills the rest: a dynamic program over the
waiting lengths keeps the reachable sums as the bits of an integer, the sum closest to the free room
wins, and walking the program back gives the count of each length. Room that no sum fills takes the
head of another piece. What is left at the end of a partition is laid out in sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.word_tokens import load_word_tokenizer
from strata.llm.words import pieces

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Tokens that wait in a task before sequences are taken from them.
WINDOW_TOKENS = 4 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), rest


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length together come closest to `room` without exceeding it.
    `counts` has the waiting pieces by length; longer ones are tried first."""
    full, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            steps.append((length, sums))
            sums |= sums << length & full
            if sums >> room:
                break
        if sums >> room:
            break
    reached, chosen = sums.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> reached & 1:
            chosen[length] += 1
            reached -= length
    return chosen


class Packer:
    """Takes documents and gives back full sequences, each a list of pieces."""

    def __init__(self, size: int = SEQUENCE_TOKENS, window: int = WINDOW_TOKENS):
        self.size, self.window, self.waiting = size, window, 0
        self.shelves: dict[int, list[Piece]] = {}

    def _put(self, piece: Piece) -> None:
        if len(piece.ids):
            self.shelves.setdefault(len(piece.ids), []).append(piece)
            self.waiting += len(piece.ids)

    def _take(self, length: int) -> Piece:
        shelf = self.shelves[length]
        piece = shelf.pop()
        if not shelf:
            del self.shelves[length]
        self.waiting -= length
        return piece

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            yield [head]
        self._put(piece)
        if self.waiting >= self.window:
            yield from self._full(self.window // 4)

    def _full(self, least: int) -> Iterator[list[Piece]]:
        while self.waiting >= max(least, self.size):
            sequence = [self._take(max(self.shelves))]
            room = self.size - len(sequence[0].ids)
            for length, count in closest_fill({n: len(s) for n, s in self.shelves.items()}, room).items():
                sequence += [self._take(length) for _ in range(count)]
                room -= length * count
            while room:
                piece = self._take(max(self.shelves))
                head, rest = piece.cut(min(room, len(piece.ids)))
                sequence.append(head)
                self._put(rest)
                room -= len(head.ids)
            yield sequence

    def rest(self) -> Iterator[list[Piece]]:
        """The last sequences: full ones, then lengths that are powers of two."""
        yield from self._full(self.size)
        while self.waiting:
            room, sequence = 1 << (self.waiting.bit_length() - 1), []
            while room:
                piece = self._take(max(self.shelves))
                head, rest = piece.cut(min(room, len(piece.ids)))
                sequence.append(head)
                self._put(rest)
                room -= len(head.ids)
            yield sequence


def pack_documents(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, window: int = WINDOW_TOKENS) -> DataFrame:
    """Every token of `documents` in exactly one piece of one sequence of at most `size` tokens.

    `tokenizer` is the path of a word-level BPE tokenizer file that every executor can open. A
    document's ids end with `END_ID`, so null and empty texts are one token. One row per piece: the
    document, where the piece starts in it, its length, its ids as little-endian unsigned 32-bit
    integers, the document's tokens, the sequence and the piece's offset there. Repeated rows are
    packed once each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_word_tokenizer(tokenizer), Packer(size, window)
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        tokens = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for part, data, offsets in pieces(batch, "text"):
                    ids, first = encoder.encode(data, offsets)
                    for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                        own = np.append(ids[first[k] : first[k + 1]], np.uint32(END_ID)).astype("<u4")
                        yield from packer.add(Piece(doc_id, 0, own, len(own)))
            yield from packer.rest()

        for sequence in sequences():
            offset = 0
            for piece in sequence:
                length = len(piece.ids)
                rows.append((piece.doc_id, piece.start, length, piece.ids.tobytes(), piece.doc_tokens, number, offset))
                offset += length
            number, tokens = number + 1, tokens + offset
            if tokens >= 1 << 20:
                yield batch_of(rows)
                rows, tokens = [], 0
        if rows:
            yield batch_of(rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every packed sequence of the documents, its ids as a checksum."""
    return piece_digests(pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path()))


def piece_digests(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
