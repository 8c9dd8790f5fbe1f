"""Words and their 64-bit hashes for whole Arrow columns of text, without a Python loop per word.

Words are maximal runs of bytes other than space and 0x09-0x0D. Text is handled in pieces of whole
documents of about `PIECE_BYTES`, so memory follows the piece and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)

# Odd multipliers that give each place of a window its own weight.
_WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 17)], dtype=np.uint64)


class Words(NamedTuple):
    """Byte spans of the words of several documents; `first[d]:first[d + 1]` are document d's."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of rows whose `column` holds about `size` bytes; one longer
    document makes a piece of its own. Null text counts as empty."""
    text = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(text):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, stop - row), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of each document of a piece; a word never crosses documents."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    loads = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    length = end - start
    h = mix((loads[start] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * _WEIGHTS[0])
    at, more = 8, np.flatnonzero(length > 8)
    while len(more):
        h[more] = mix(h[more] ^ (loads[start[more] + at] & _KEEP[np.minimum(length[more] - at, 8)])) + np.uint64(at)
        at += 8
        more = more[length[more] > at]
    return h


def windows(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` consecutive entries of `h`."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = h[:n] * _WEIGHTS[0]
    for k in range(1, width):
        out += h[k : k + n] * _WEIGHTS[k % len(_WEIGHTS)] + np.uint64(k)
    return out ^ (out >> np.uint64(29))


def documents_of(counts: np.ndarray) -> np.ndarray:
    """The document number of each of the entries that `counts` gives per document."""
    return np.repeat(np.arange(len(counts)), counts)
