"""Token ids of many texts at once under a word-level BPE tokenizer file.

The tokenizers this serves lower-case the text, drop white space and never join characters across
it. Each distinct word part of a piece of text is encoded once: parts of ASCII and precomposed Latin
letters by merging pairs for all parts together, the rest by the tokenizer itself, words that hold one
of its added tokens included.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from strata.llm.pair_table import PairTable
from strata.llm.words import LOWER, hash_spans, split_words

#: Longer parts go to the tokenizer itself.
MOST_BYTES = 64
NONE = np.int32(2**31 - 1)

LETTER, DIGIT, MARK, ODD = 1, 2, 3, 4
_KIND = np.full(256, ODD, dtype=np.uint8)
_KIND[33:127] = MARK
_KIND[[*range(65, 91), *range(97, 123)]] = LETTER
_KIND[48:58] = DIGIT
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[39] = ODD  # an apostrophe can begin a contraction


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    odd = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + odd.index(b)) for b in range(256)]


class WordTokenizer:
    """Encodes texts with the tokenizer file at `path`."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parsed = json.load(file)
        model, self.added = parsed["model"], [t["content"].encode() for t in parsed["added_tokens"]]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocabulary[c] for c in _byte_alphabet()], dtype=np.int64)
        self.last = np.array([vocabulary[c + end] for c in _byte_alphabet()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self.pairs = PairTable(np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], dtype=np.int64))

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which each pair of symbols merges, or NONE."""
        ranks = self.pairs.find(a << 20 | b)
        return np.where(ranks < 0, NONE, ranks).astype(np.int32)

    def _merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per part) once no pair merges; in each round every part merges its best pair."""
        part = np.repeat(np.arange(len(counts)), counts)
        ranks = np.full(len(symbols), NONE, dtype=np.int32)
        inside = np.flatnonzero(part[:-1] == part[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            size = np.diff(np.concatenate([first, [len(part)]]))
            best = np.minimum.reduceat(ranks, first)
            going = np.repeat(best != NONE, size)
            if not going.all():
                done.append((part[~going], symbols[~going]))
                best = np.repeat(best, size)[going]
                symbols, part, ranks = symbols[going], part[going], ranks[going]
            else:
                best = np.repeat(best, size)
            at = np.flatnonzero(ranks == best)
            at = at[np.concatenate([[True], part[at[1:]] != part[at[:-1]]])] if len(at) else at
            if not len(at):
                break
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, part, ranks = symbols[keep], part[keep], ranks[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            joined = near[near + 1 < len(part)]
            joined = joined[part[joined] == part[joined + 1]]
            ranks[near] = NONE
            ranks[joined] = self._ranks(symbols[joined], symbols[joined + 1])
        parts, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(parts, kind="stable")
        return ids[order], np.bincount(parts, minlength=len(counts))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first id of each document and the end) for the documents of a piece."""
        if not len(data):
            return np.zeros(0, dtype="<u4"), np.zeros(len(offsets), dtype=np.int64)
        low, kind = LOWER[data], _KIND[data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
        kind[latin] = kind[latin + 1] = LETTER
        upper = latin[data[latin + 1] < 0x9F] + 1
        low[upper] += 0x20
        raw = data.tobytes()
        for token in self.added:
            at = -1
            while (at := raw.find(token, at + 1)) >= 0:
                kind[at] = ODD
                low[at] = 0xFF  # no text has this byte, so the word is told apart from one in other case
        words = split_words(data, offsets)
        odd_word = np.zeros(len(words.start), dtype=bool)
        odd_word[np.searchsorted(words.start, np.flatnonzero(kind == ODD), side="right") - 1] = True
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        begins &= kind > 0
        inside = np.zeros(len(data) + 1, dtype=np.int32)
        inside[words.start[odd_word]] += 1
        inside[words.end[odd_word]] -= 1
        begins &= np.cumsum(inside[:-1], dtype=np.int32) == 0
        begins[words.start] = True
        start = np.flatnonzero(begins)
        word = np.searchsorted(words.start, start, side="right") - 1
        end = np.minimum(np.append(start[1:], len(data)), words.end[word])
        _, sample, which = np.unique(hash_spans(low, start, end), return_index=True, return_inverse=True)

        a, b = start[sample], end[sample]
        hard = odd_word[word[sample]] | (b - a > MOST_BYTES)
        ids, counts = self._encode_parts(low, a[~hard], b[~hard])
        lengths = np.zeros(len(sample), dtype=np.int64)
        lengths[~hard] = counts
        others = [self.tokenizer.encode(data[x:y].tobytes().decode(), add_special_tokens=False).ids for x, y in zip(a[hard], b[hard])]
        lengths[hard] = [len(x) for x in others]
        table = np.concatenate([ids, *[np.array(x, dtype=np.int64) for x in others]]).astype("<u4")
        where = np.zeros(len(sample), dtype=np.int64)
        where[~hard] = np.cumsum(counts) - counts
        where[hard] = len(ids) + np.cumsum(lengths[hard]) - lengths[hard]

        each = lengths[which]
        ends = np.concatenate([[0], np.cumsum(each)])
        out = table[np.repeat(where[which] - ends[:-1], each) + np.arange(ends[-1])]
        return out, ends[np.searchsorted(start, offsets)]

    def _encode_parts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = end - start
        if not len(counts):
            return np.zeros(0, dtype=np.int64), counts
        ends = np.cumsum(counts)
        symbols = data[np.repeat(start - ends + counts, counts) + np.arange(ends[-1])]
        ids = self.inner[symbols]
        ids[ends - 1] = self.last[symbols[ends - 1]]
        return self._merge(ids, counts)


@lru_cache(maxsize=1)
def load_word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer, built once per Python worker."""
    return WordTokenizer(path)
