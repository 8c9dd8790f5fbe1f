"""A fixed map from 64-bit keys to their positions, looked up for whole arrays."""

from __future__ import annotations

import numpy as np

SLOT_BITS = 18


class PairTable:
    """Positions of `keys`, which must be distinct; each further table holds the keys that found
    their slot taken in the ones before."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables = keys, []
        left = np.arange(len(keys))[::-1]
        while len(left):
            table = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
            slots = self.slot(keys[left], len(self.tables))
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    @staticmethod
    def slot(keys: np.ndarray, level: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level * 0x51ED27)
        return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        at = np.full(len(keys), -1, dtype=np.int64)
        for level, table in enumerate(self.tables):
            found = table[self.slot(keys, level)]
            hit = (found >= 0) & (self.keys[found] == keys)
            at[hit] = found[hit]
        return at
