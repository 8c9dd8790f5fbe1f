"""SentencePiece BPE encoding and decoding as a weighted finite-state transducer.

Three machines are compiled from a model file. The normaliser puts the space mark before the text
and in place of spaces; models whose own normaliser does anything else are refused. The piece machine is the trie of all pieces: reading a piece's characters
from its root emits the piece at cost one. The byte machine turns a character without a piece into
the pieces of its UTF-8 bytes. A piece may follow another only if merging the characters of the two
by the model's scores gives back just these two; any other step costs infinity. That local rule holds
along exactly one path, the BPE encoding, which is the shortest path in the tropical semiring.

Texts are composed with the machines many at a time: pieces never reach across the start of a word,
so each distinct word of a batch is solved once, all words together by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.packing import tokenizer_path
from strata.llm.pair_table import SLOT_BITS, PairTable
from strata.llm.words import hash_spans, pieces

SPACE_MARK = "▁"
NEVER = 1 << 40
#: Bytes of text whose words are solved together.
BLOCK_BYTES = 8 << 20


def only_marks_spaces(model: SentencePieceProcessor) -> bool:
    """Whether the model's normaliser leaves every character as it is but for the space marks."""
    characters = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]))
    probe = f" a  b {characters}  "
    return model.normalize(probe) == SPACE_MARK + probe.replace(" ", SPACE_MARK)


class Transducer:
    """The machines of the BPE model at `path`."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if not only_marks_spaces(model):
            raise ValueError(f"{path}: the model's normaliser changes texts, which is not supported")
        size = model.vocab_size()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        names = {i: model.id_to_piece(i) for i in range(size) if i not in special}
        by_score = sorted(names, key=lambda i: (-model.get_score(i), i))
        ids = {name: i for i, name in names.items()}

        self.character = np.full(0x110000, -1, dtype=np.int32)  # the piece of each single character
        for name, i in ids.items():
            if len(name) == 1:
                self.character[ord(name)] = i
        self.space = ids[SPACE_MARK]

        # A piece exists from its own merge on; a character from the start.
        self.rank = np.full(size, -1, dtype=np.int64)
        scores = {}
        for i in by_score:
            if len(names[i]) > 1:  # equal scores share a rank
                self.rank[i] = scores.setdefault(model.get_score(i), len(scores))
        splits = [(ids[n[:k]], ids[n[k:]], i) for i, n in names.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids]
        self.joins = PairTable(np.array([a << 20 | b for a, b, _ in splits], dtype=np.int64))
        self.joined = np.array([i for _, _, i in splits] + [0], dtype=np.int64)
        self.left, self.right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for i, name in names.items():
            if len(name) > 1:
                self.left[i], self.right[i] = self._last_merge(name, ids)

        self.recent = np.full(1 << SLOT_BITS, -2, dtype=np.int64)

        # The trie of the pieces: states, steps by character piece, and the piece that ends there.
        states, steps, self.accepts = {"": 0}, [], [-1]
        for name in sorted(ids):
            if all(c in ids for c in name):
                for k in range(1, len(name) + 1):
                    if name[:k] not in states:
                        states[name[:k]] = len(states)
                        self.accepts.append(ids.get(name[:k], -1))
                        steps.append(states[name[: k - 1]] << 20 | ids[name[k - 1]])
        self.accepts = np.array(self.accepts)
        self.steps = PairTable(np.array(steps, dtype=np.int64))  # step k leads to state k + 1

        texts = [bytes([b]) for b in range(256)]
        spelled = {int(i): texts[b] for b, i in enumerate(self.bytes)} | {i: n.replace(SPACE_MARK, " ").encode() for i, n in names.items()}
        parts = [spelled.get(i, b"") for i in range(size)]
        self.spelling = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.spelling_end = np.cumsum([len(p) for p in parts])
        self.spelling_size = np.array([len(p) for p in parts])

    def _last_merge(self, name: str, ids: dict[str, int]) -> tuple[int, int]:
        """The two pieces that merging the characters of `name` joins last."""
        parts = list(name)
        while len(parts) > 2:
            options = [(self.rank[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
            if not options:
                break
            k = min(options)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return (ids[parts[0]], ids[parts[1]]) if len(parts) == 2 and all(p in ids for p in parts) else (ids.get(name[0], 0), ids.get(name[-1], 0))

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the second piece can come right after the first; recent answers are remembered."""
        pairs = first << 20 | second
        slots = PairTable.slot(pairs, 0)
        known = self.recent[slots] >> 1 == pairs
        allowed = (self.recent[slots] & 1).astype(bool)
        if not known.all():
            new = ~known
            allowed[new] = self._border_holds(first[new], second[new])
            self.recent[slots[new]] = pairs[new] << 1 | allowed[new]
        return allowed

    def _border_holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins characters across the border of two pieces.

        Walks back through the merges on both sides of the border: at each moment one piece ends
        there and one begins; they would have joined if their merge came before either's next one.
        """
        allowed = np.ones(len(first), dtype=bool)
        at, a, b = np.arange(len(first)), first, second
        until_a, until_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            rank_a, rank_b = self.rank[a], self.rank[b]
            join = self.joins.find(a << 20 | b)
            when = np.maximum(np.maximum(rank_a, rank_b), self.rank[self.joined[join]])
            crossed = (join >= 0) & (when < until_a) & (when <= until_b)
            allowed[at[crossed]] = False
            undo_a = rank_a > rank_b
            undo_b = ~undo_a
            going = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
            until_a, until_b = np.where(undo_a, rank_a, until_a)[going], np.where(undo_b, rank_b, until_b)[going]
            a, b = np.where(undo_a, self.right[a], a)[going], np.where(undo_b, self.left[b], b)[going]
            at = at[going]
        return allowed

    def _arcs(self, symbols: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece that the symbols spell before each one's word stops."""
        start, state, length, found = np.arange(len(symbols)), np.zeros(len(symbols), dtype=np.int64), 0, []
        while len(start):
            step = self.steps.find(state << 20 | symbols[start + length])
            start, state, length = start[step >= 0], step[step >= 0] + 1, length + 1
            ends = self.accepts[state] >= 0
            found.append((start[ends], start[ends] + length, self.accepts[state[ends]]))
            more = start + length < stop[start]
            start, state = start[more], state[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def shortest_paths(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word) of words given as their characters' pieces; word w begins at first[w]."""
        sizes = np.diff(first)
        begin, stop = np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes)
        start, end, piece = self._arcs(symbols, stop)
        depth = end - begin[start]
        order = np.argsort(depth.astype(np.uint16) if len(depth) and depth.max() < 1 << 16 else depth, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        rounds = np.concatenate([[0], np.cumsum(np.bincount(depth)[1:])]) if len(depth) else [0]
        cost = np.full(len(symbols) + 1, NEVER)
        last, back = np.zeros(len(symbols) + 1, dtype=np.int64), np.zeros(len(symbols) + 1, dtype=np.int64)
        # Entry e holds the best path to just before character e of its word; a word's own start costs 0.
        for a, b in zip(rounds[:-1], rounds[1:]):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            opening = s == begin[s]
            before = np.where(opening, 0, cost[s])
            possible = before < NEVER
            s, e, p, opening, before = s[possible], e[possible], p[possible], opening[possible], before[possible]
            fits = opening.copy()
            fits[~opening] = self.may_follow(last[s[~opening]], p[~opening])
            # At most one path to a position is finite, so its cost is the least.
            e = e[fits]
            cost[e], last[e], back[e] = before[fits] + 1, p[fits], s[fits]
        return self._trace(first, last, back)

    @staticmethod
    def _trace(first: np.ndarray, last: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word, at, found = np.arange(len(first) - 1), first[1:], []
        while len(word):
            found.append((word, last[at]))
            at = back[at]
            word, at = word[at > first[word]], at[at > first[word]]
        words, ids = (np.concatenate(x)[::-1] for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
        order = np.argsort(words, kind="stable")
        return ids[order], np.bincount(words, minlength=len(first) - 1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first id of each text and the end)."""
        marked = [SPACE_MARK + t if t else "" for t in texts]
        edges = np.concatenate([[0], np.cumsum([len(t) for t in marked])])
        if not edges[-1]:
            return np.zeros(0, dtype="<i4"), edges
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols = self.character[codes]
        symbols[codes == 32] = self.space
        unknown = symbols < 0
        begins = (symbols == self.space) | unknown
        begins[1:] &= (symbols[1:] != self.space) | (symbols[:-1] != self.space)
        begins[1:] |= unknown[:-1]
        begins[edges[:-1][edges[:-1] < len(codes)]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(codes))
        keys = hash_spans(np.where(unknown[:, None], codes[:, None], symbols[:, None].astype("<u4") | np.uint32(1 << 31)).view(np.uint8).ravel(), start * 4, end * 4)
        _, sample, which = np.unique(keys, return_index=True, return_inverse=True)

        known = ~unknown[start[sample]]
        a, sizes = start[sample][known], (end - start)[sample][known]
        first = np.concatenate([[0], np.cumsum(sizes)])
        ids, counts = self.shortest_paths(symbols[np.repeat(a - first[:-1], sizes) + np.arange(first[-1])].astype(np.int64), first)
        lengths = np.zeros(len(sample), dtype=np.int64)
        lengths[known] = counts
        others = [self.bytes[list(chr(c).encode("utf-8", "replace"))] for c in codes[start[sample][~known]].tolist()]
        lengths[~known] = [len(x) for x in others]
        table = np.concatenate([ids, *others]).astype("<i4")
        where = np.zeros(len(sample), dtype=np.int64)
        where[known] = np.cumsum(counts) - counts
        where[~known] = len(ids) + np.cumsum(lengths[~known]) - lengths[~known]
        each = lengths[which]
        ends = np.concatenate([[0], np.cumsum(each)])
        return table[np.repeat(where[which] - ends[:-1], each) + np.arange(ends[-1])], ends[np.searchsorted(start, edges)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that the ids spell, without the space that encoding puts first."""
        sizes = self.spelling_size[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.spelling_end[ids] - ends, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.spelling[at].tobytes()[1:]


@lru_cache(maxsize=1)
def load_transducer(path: str) -> Transducer:
    """The transducer, compiled once per Python worker."""
    return Transducer(path)


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and round_trip of every row: the piece ids of the whole text, and whether decoding
    them gives it back. Null and empty texts have no ids. A text that itself holds the space mark
    decodes to a space there. `model` is the path of a SentencePiece BPE model that every executor
    can open and whose normaliser only marks spaces, else the job fails; repeated rows are encoded alike."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = load_transducer(model)
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text", BLOCK_BYTES):
                raw = data.tobytes()
                ids, first = machine.encode([t or "" for t in rows.column("text").to_pylist()])
                same = [machine.decode(ids[a:b]) == raw[x:y] for a, b, x, y in zip(first[:-1], first[1:], offsets[:-1], offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, pa.array(same)], ["doc_id", "ids", "round_trip"])

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(encode, "doc_id long, ids array<int>, round_trip boolean")


def run_piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document, their number, and whether they decode to the document."""
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "round_trip")
