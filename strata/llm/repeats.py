"""Removal of passages that already occurred earlier in the corpus.

A window is a run of `WINDOW` bytes. Its anchor is the smallest hash of its `ANCHOR`-byte strings, so
equal windows have equal anchors, and a fragment is a run of neighbouring windows with one anchor.
Fragments are dealt out by anchor: all copies of a window meet in one bucket, whatever their
documents. Equal fragments, by a 64-bit hash of their text, are represented by the earliest. Where
different fragments share an anchor, their windows are put in suffix order, shard by shard. The shards'
orders are then merged by refining how they interleave, symbol by symbol, without sorting a window again.
Both steps show where neighbours stop sharing a whole window, which gives the repeated intervals; all
windows of an interval but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.numbering import NUMBER, number_documents
from strata.llm.own_columns import give_back, set_aside
from strata.llm.words import hash_spans, pieces
from strata.workspace import ensure_checkpoint_dir

WINDOW = 100
ANCHOR = 40
#: Windows whose order is built as one shard.
SHARD_WINDOWS = 1 << 18
#: Characters of all texts per bucket of anchors.
BUCKET_CHARS = 1 << 24

LONGS = pa.list_(pa.int64())


def window_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at each byte, as far as whole windows go, and whether it is the
    window's first string."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    loads = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    n = len(data) - ANCHOR + 1
    h = loads[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, ANCHOR, 8):
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xC2B2AE3D27D4EB4F)
        h += loads[at : at + n]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    strings, span, wanted = h, 1, WINDOW - ANCHOR + 1
    while span * 2 <= wanted:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    h = np.minimum(h[: span - wanted], h[wanted - span :]) if span < wanted else h
    return h, strings[: len(h)] == h


def _fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, start, windows, anchor, content) of the fragments of a piece; starts are offsets in
    the document. The number of windows is negative where one of them may repeat within the fragment:
    then its anchor leaves the window at some point and comes again."""
    if len(data) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchor, leaves = window_anchors(data)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + WINDOW <= offsets[document + 1]
    begins = whole.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (document[1:] != document[:-1])
    last = whole.copy()
    last[:-1] &= begins[1:] | ~whole[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(last) + 1
    content = hash_spans(data, start, stop + WINDOW - 1)
    left = np.concatenate([[0], np.cumsum(leaves)])
    windows = np.where(left[stop - 1] > left[start], start - stop, stop - start)
    return document[start], start - offsets[document[start]], windows, anchor[start], content


def _bucket_rows(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the values of each column that belong there."""
    order = np.argsort(bucket, kind="stable")
    filled, first = np.unique(bucket[order], return_index=True)
    first = pa.array(np.append(first, len(order)), pa.int32())
    lists = [pa.ListArray.from_arrays(first, pa.array(c[order].view(np.int64) if c.dtype == np.uint64 else c[order])) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *lists], ["bucket", *columns])


def _flat(group: pa.Table, name: str) -> np.ndarray:
    return group.column(name).combine_chunks().flatten().to_numpy().astype(np.int64, copy=False)


def _by_document(doc_id: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """The columns as one list per document."""
    order = np.argsort(doc_id, kind="stable")
    ids, first = np.unique(doc_id[order], return_index=True)
    first = pa.array(np.append(first, len(order)), pa.int32())
    return {"doc_id": pa.array(ids, pa.int64())} | {k: pa.ListArray.from_arrays(first, pa.array(c[order], pa.int32())) for k, c in columns.items()}


def anchored_fragments(documents: DataFrame, buckets: int) -> DataFrame:
    """Per bucket and document: the fragments that repeat an earlier one (`known` 1), and those whose
    anchor also occurs with other text or again in the same one (`known` 0)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text"):
                document, start, windows, anchor, content = _fragments(data, offsets)
                if len(start):
                    doc_id = rows.column("doc_id").to_numpy()[document]
                    columns = {"ids": doc_id, "starts": start.astype(np.int32), "windows": windows.astype(np.int32), "anchors": anchor, "contents": content}
                    yield _bucket_rows((anchor % np.uint64(buckets)).astype(np.int64), columns)

    def compare(group: pa.Table) -> pa.Table:
        doc_id, start, windows, anchor, content = (_flat(group, c) for c in ("ids", "starts", "windows", "anchors", "contents"))
        order = np.argsort(anchor, kind="stable")
        several = anchor[order][1:] == anchor[order][:-1]
        shared = windows < 0
        shared[order[1:][several]] = shared[order[:-1][several]] = True
        doc_id, start, windows, anchor, content = (x[shared] for x in (doc_id, start, windows, anchor, content))
        order = np.lexsort((start, doc_id, content, anchor))
        doc_id, start, windows, anchor, content = (x[order] for x in (doc_id, start, windows, anchor, content))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)]
        first = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])[: len(anchor)]
        family = np.cumsum(new_anchor) - 1
        texts = np.bincount(family, first, minlength=1)[family] if len(family) else family
        out = []
        for known, chosen in ((1, ~first), (0, first & ((texts > 1) | (windows < 0)))):
            found = _by_document(doc_id[chosen], {"starts": start[chosen], "windows": np.abs(windows[chosen])})
            n = len(found["doc_id"])
            out.append(pa.table({"bucket": pa.array(np.full(n, group.column("bucket")[0].as_py()), pa.int32()), "known": pa.array(np.full(n, known), pa.int32())} | found))
        return pa.concat_tables(out)

    lists = "ids array<long>, starts array<int>, windows array<int>, anchors array<long>, contents array<long>"
    blobs = documents.mapInArrow(cut, f"bucket int, {lists}")
    return blobs.groupBy("bucket").applyInArrow(compare, "bucket int, known int, doc_id long, starts array<int>, windows array<int>")


def suffix_order(places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`places` (starts of windows in `text`) in suffix order up to a window's length, and whether
    each shares its whole window with the one before. Equal windows keep their order.

    A radix sort from the windows' ends: each round splits the order by what follows by the two bytes
    before it. Places that were apart, or are split now, no longer share a prefix.
    """
    shares = np.ones(len(places), dtype=bool)
    shares[:1] = False
    group = np.zeros(len(places), dtype=np.int64)
    for at in range(WINDOW - 2, -1, -2):
        symbols = text[places + at].astype(np.uint16) << 8 | text[places + at + 1]
        order = np.argsort(symbols, kind="stable")
        places, symbols, group = places[order], symbols[order], group[order]
        shares[1:] = (symbols[1:] == symbols[:-1]) & (group[1:] == group[:-1])
        group = np.cumsum(~shares)
    return places, shares


def merge_shards(shards: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all shards in one suffix order, and whether each shares its whole window with the
    one before. Each shard is in suffix order; equal windows keep the order of their shards.

    The interleave starts as one block, shard after shard. Each round splits the blocks by their next
    bytes. Within a block every shard's places already ascend by those bytes, so that the stable sort
    only merges runs. Blocks of a single place are done; blocks left at the end are equal windows.
    """
    places = np.concatenate(shards)
    shares = np.ones(len(places), dtype=bool)
    shares[:1] = False
    unsettled, at = np.arange(len(places)), 0
    while at < WINDOW and len(unsettled) > 1:
        block = np.cumsum(~shares[unsettled]).astype(np.uint64)
        width = min((64 - int(block[-1]).bit_length()) // 8, WINDOW - at)
        for k in range(at, at + width):
            block = block << np.uint64(8) | text[places[unsettled] + k]
        order = np.argsort(block, kind="stable")
        places[unsettled], block = places[unsettled[order]], block[order]
        shares[unsettled[1:]] = block[1:] == block[:-1]
        in_block = shares[unsettled]
        in_block[:-1] |= in_block[1:]
        unsettled, at = unsettled[in_block], at + width
    return places, shares


def repeated_windows(documents: DataFrame, fragments: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, starts, windows): runs of windows in `fragments` that occur earlier in another one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows: dict[int, list] = {}
            for text, doc_id, own in zip(texts, batch.column("doc_id").to_pylist(), batch.column("fragments").to_pylist()):
                raw = text.encode()
                for part in own:
                    ids, starts, windows, bodies = rows.setdefault(part["bucket"], ([], [], [], []))
                    for start, n in zip(part["starts"], part["windows"]):
                        ids.append(doc_id)
                        starts.append(start)
                        windows.append(n)
                        bodies.append(raw[start : start + n + WINDOW - 1])
            columns = list(zip(*((x[0], x[1], x[2], b"".join(x[3])) for x in rows.values()))) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.int32()), *[pa.array(c, LONGS) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["bucket", "ids", "starts", "windows", "bodies"],
            )

    def compare(group: pa.Table) -> pa.Table:
        doc_id, start, windows = (_flat(group, c) for c in ("ids", "starts", "windows"))
        text = np.frombuffer(b"".join(group.column("bodies").to_pylist()), dtype=np.uint8)
        begins = np.cumsum(windows + WINDOW - 1) - (windows + WINDOW - 1)
        order = np.lexsort((start, doc_id))
        # Places of windows in order of document and start; the first of equal windows is their earliest.
        count = windows[order]
        ends = np.cumsum(count)
        step = np.arange(ends[-1]) - np.repeat(ends - count, count)
        places = np.repeat(begins[order], count) + step
        fragment = np.repeat(order, count)
        by_place = np.zeros(len(text), dtype=np.int64)
        by_place[places] = np.arange(len(places))
        repeat = np.zeros(len(places), dtype=bool)
        shards = []
        for k in range(0, len(places), SHARD_WINDOWS):
            ordered, shares = suffix_order(places[k : k + SHARD_WINDOWS], text)
            repeat[by_place[ordered[shares]]] = True
            shards.append(ordered[~shares])
        merged, shares = merge_shards(shards, text)
        repeat[by_place[merged[shares]]] = True
        starts_run = repeat & ~np.concatenate([[False], repeat[:-1] & (step[1:] > 0)])
        ends_run = repeat & ~np.concatenate([repeat[1:] & (step[1:] > 0), [False]])
        a, b = np.flatnonzero(starts_run), np.flatnonzero(ends_run)
        return pa.table(_by_document(doc_id[fragment[a]], {"starts": start[fragment[a]] + step[a], "windows": b - a + 1}))

    own = fragments.groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "starts", "windows")).alias("fragments"))
    blobs = documents.join(own, "doc_id").select("doc_id", "text", "fragments").mapInArrow(
        cut, "bucket int, ids array<long>, starts array<long>, windows array<long>, bodies binary"
    )
    return blobs.groupBy("bucket").applyInArrow(compare, "doc_id long, starts array<int>, windows array<int>")


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """`documents` with `kept` (the bytes that stay, in order), `n_bytes`, `n_removed` and `n_spans`.

    A byte goes if any window over it starts earlier too: in a document with a smaller doc_id, or
    further ahead in its own. Windows are judged on the input and never cross documents. Null texts
    count as empty; texts shorter than a window stay whole. Rows that share a doc_id and a text are one
    document and are cut alike; documents without doc_id come last, and those that share one, or have
    none, follow each other by their texts' digests. With `whole_characters`, a character that loses
    some of its bytes goes whole, so that `kept` is valid UTF-8. Other columns stay as they are, but own columns
    with the four names are replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = number_documents(documents.drop(*NEW))
    texts = numbered.texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_CHARS)
    fragments = anchored_fragments(texts, buckets).checkpoint()
    merged = repeated_windows(texts, fragments.where("known = 0"), buckets)
    runs = fragments.where("known = 1").select("doc_id", "starts", "windows").unionByName(merged).groupBy(F.col("doc_id").alias(NUMBER)).agg(
        F.flatten(F.collect_list("starts")).alias("_starts"), F.flatten(F.collect_list("windows")).alias("_windows")
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, starts, windows in zip(*(batch.column(c) for c in ("text", "_starts", "_windows"))):
                raw = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                if not starts.is_valid:
                    found.append((raw.tobytes(), len(raw), 0, 0))
                    continue
                a, n = starts.values.to_numpy(), windows.values.to_numpy()
                change = np.bincount(a, minlength=len(raw) + 1) - np.bincount(a + n + WINDOW - 1, minlength=len(raw) + 1)
                gone = np.cumsum(change)[: len(raw)] > 0
                if whole_characters:
                    character = np.cumsum((raw & 0xC0) != 0x80) - 1
                    gone = (np.bincount(character[gone], minlength=character[-1] + 1) > 0)[character]
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                found.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), spans))
            rest = batch.drop_columns([NUMBER, "_starts", "_windows"])
            new = [pa.array(x, t) for x, t in zip(zip(*found), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*rest.columns, *new], [*rest.schema.names, *NEW]) if found else rest

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.drop(*NEW).schema)
    return numbered.rows.join(runs, NUMBER, "left").mapInArrow(strip, f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long")


NEW = ["kept", "n_bytes", "n_removed", "n_spans"]


def without_repeats(documents: DataFrame) -> DataFrame:
    """`documents` with their repeated passages cut from `text` and `n_chars` brought up to date. A
    character that loses some of its bytes goes whole; documents of which nothing is left go too. Other
    columns stay, whatever their names."""
    cut = remove_repeats(set_aside(documents, "doc_id", "text"), whole_characters=True)
    return give_back(cut.withColumn("text", F.col("kept").cast("string")).where("text != ''"), documents, new_text=True)


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how much of it repeats earlier text, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
