"""Near-duplicate documents by an exact Jaccard join over word n-grams, partitioned vertically.

A document is the set of its distinct `WORDS`-word shingles. All shingles have one global order, by
hash with the common ones last, and the order is cut into fragments. Two sets can only reach the
threshold if they share one of the first shingles of each (the prefix), so

1. each fragment gathers the prefix shingles that fall into it and keeps those of several documents;
2. each fragment proposes pairs: first one document of every shingle's list with all others, then, once
   those links have formed components, all pairs that still lie in different ones;
3. the overlap of each proposed pair is counted per fragment and summed.

Documents with equal sets stand behind one of them from the start, and a family of near copies
becomes one component in the first round, so neither yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.numbering import NUMBER, number_documents
from strata.llm.own_columns import give_back, set_aside
from strata.llm.words import LOWER, hash_spans, mix, pieces, split_words, windows
from strata.operators.graph import connected_components
from strata.operators.grouping import latest_per_key
from strata.workspace import ensure_checkpoint_dir

WORDS = 5
PERCENT = 75
#: Prefix shingles that one fragment gathers.
FRAGMENT_SHINGLES = 500_000
#: Fragments that smaller inputs have too, so that their work is shared out as well.
LEAST_FRAGMENTS = 48
#: Parts that a set is cut into to count overlaps.
OVERLAP_PARTS = 8
FIRST_PARTS = 2
#: Whether a round pairs all documents of a list, or one with the others.
ROUNDS = [False, True]
BUCKET_BITS = 22
BITMAP_BITS = 1024
PAIRS_AT_ONCE = 500_000
#: Bytes of text whose sets are made at a time.
PIECE_BYTES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every document of a piece. A document of fewer words has
    one shingle, all its words; one without words has none."""
    low = LOWER[data]
    words = split_words(low, offsets)
    h = hash_spans(low, words.start, words.end)
    shingles = windows(h, WORDS)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        own = np.sort(shingles[a : b - WORDS + 1]) if b - a >= WORDS else windows(h[a:b], b - a) if b > a else h[:0]
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return sets


def _signature(own: np.ndarray) -> bytes | None:
    """128 bits that equal sets share."""
    return np.array([mix(own).sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes() if len(own) else None


def _bitmap(own: np.ndarray) -> bytes:
    """Each shingle flips one bit, so the bits in which two bitmaps differ are at most the shingles in
    which the sets do. Larger sets have wider bitmaps, a power of two from `BITMAP_BITS` on."""
    width = max(BITMAP_BITS, 1 << (len(own) - 1).bit_length()) if len(own) else BITMAP_BITS
    return np.packbits(np.bincount((own % np.uint64(width)).astype(np.int64), minlength=width) & 1 == 1).tobytes()


def _fold(bitmap: bytes, width: int) -> np.ndarray:
    """The bitmap as it would be at a smaller width."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, dtype=np.uint64).reshape(-1, width // 64), axis=0)


def _may_link(bitmaps: list[bytes], widths: np.ndarray, sizes: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which of the pairs (x, y) of documents can still reach the threshold, by their bitmaps."""
    allowed, common = np.ones(len(x), dtype=bool), np.minimum(widths[x], widths[y])
    for width in np.unique(common).tolist():
        at = np.flatnonzero(common == width)
        used = np.unique(np.concatenate([x[at], y[at]]))
        folded = np.stack([_fold(bitmaps[k], width) for k in used.tolist()]).T
        a, b = np.searchsorted(used, x[at]), np.searchsorted(used, y[at])
        differ = np.zeros(len(at), dtype=np.int64)
        for word in folded:
            differ += np.bitwise_count(word[a] ^ word[b])
        both = sizes[x[at]] + sizes[y[at]]
        most = (both - differ) // 2
        allowed[at] = 100 * most >= PERCENT * (both - most)
    return allowed


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def describe_sets(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, signature, bitmap. Rows with a bucket name instead a hash bucket
    whose shingles are common in one task, and their count."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(1 << BUCKET_BITS, dtype=np.int32), 0
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text", PIECE_BYTES):
                sets = shingle_sets(data, offsets)
                every = _buckets(np.concatenate(sets))
                np.add.at(counts, every, 1)
                total += len(every)
                n = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_signature, sets), pa.binary()), pa.array(map(_bitmap, sets), pa.binary()), n, n], names
                )
        mean = total / len(counts)
        common = np.flatnonzero(counts > mean + 6 * np.sqrt(mean) + 6)
        n, b = pa.nulls(len(common), pa.int64()), pa.nulls(len(common), pa.binary())
        yield pa.RecordBatch.from_arrays([n, n, b, b, pa.array(common), pa.array(counts[common], pa.int64())], names)

    names = ["doc_id", "n_shingles", "signature", "bitmap", "bucket", "count"]
    return documents.mapInArrow(describe, "doc_id long, n_shingles long, signature binary, bitmap binary, bucket long, count long")


def shared_prefixes(documents: DataFrame, common: np.ndarray, fragments: int) -> DataFrame:
    """(fragment, doc_id, size, shingles): the prefix shingles that several documents have. `common`
    has (bucket, count) of common shingles, which come last in the global order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        weight[common[:, 0]] = common[:, 1]
        seen = set()
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text", PIECE_BYTES):
                prefixes, ids, sizes = [], [], []
                for doc_id, own in zip(rows.column("doc_id").to_pylist(), shingle_sets(data, offsets)):
                    if not len(own) or (signature := _signature(own)) in seen:
                        continue
                    seen.add(signature)
                    heavy = weight[_buckets(own)]
                    if heavy.any():
                        own = own[np.argsort(heavy, kind="stable")]
                    prefixes.append(own[: len(own) - -(-PERCENT * len(own) // 100) + 1])
                    ids.append(doc_id)
                    sizes.append(len(own))
                if prefixes:
                    yield _by_fragment(prefixes, np.array(ids), np.array(sizes), fragments)

    def keep_shared(group: pa.Table) -> pa.Table:
        shingles, ids, sizes = _unpack(group)
        order = np.argsort(shingles, kind="stable")
        same = shingles[order][1:] == shingles[order][:-1]
        shared = np.zeros(len(shingles), dtype=bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        return _pack(int(group.column("fragment")[0].as_py()), shingles[shared], ids[shared], sizes[shared])

    blobs = documents.mapInArrow(cut, "fragment int, ids array<long>, sizes array<long>, counts array<long>, shingles array<long>")
    return blobs.groupBy("fragment").applyInArrow(keep_shared, "fragment int, doc_id long, size long, shingles array<long>")


def _by_fragment(prefixes: list[np.ndarray], ids: np.ndarray, sizes: np.ndarray, fragments: int) -> pa.RecordBatch:
    """One row per fragment with its shingles of all the documents, in order of the documents."""
    shingles = np.concatenate(prefixes)
    document = np.repeat(np.arange(len(ids)), [len(p) for p in prefixes])
    fragment = ((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(fragment, kind="stable")
    edges = np.searchsorted(fragment[order], np.arange(fragments + 1))
    rows = {"fragment": [], "ids": [], "sizes": [], "counts": [], "shingles": []}
    for k in np.flatnonzero(np.diff(edges)):
        at = order[edges[k] : edges[k + 1]]
        own, counts = np.unique(document[at], return_counts=True)
        for name, value in zip(rows, (k, ids[own], sizes[own], counts, shingles[at].view(np.int64))):
            rows[name].append(value)
    lists = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(rows["fragment"], pa.int32())] + [pa.array(rows[c], lists) for c in list(rows)[1:]], list(rows))


def _unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = lambda c: group.column(c).combine_chunks().flatten().to_numpy()
    counts = flat("counts")
    return flat("shingles"), np.repeat(flat("ids"), counts), np.repeat(flat("sizes"), counts)


def _pack(fragment: int, shingles: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """One row per document; its shingles lie together."""
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, dtype=np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(shingles, pa.int64()))
    return pa.table({"fragment": pa.array(np.full(len(first), fragment), pa.int32()), "doc_id": ids[first], "size": sizes[first], "shingles": lists})


def propose_pairs(shared: DataFrame, every: bool) -> DataFrame:
    """Distinct (a, b), a < b, of documents in different components that share a prefix shingle and
    whose sizes and bitmaps allow the threshold: the first document of each shingle with all others, or `every`
    pair. `shared` also has the document's component, bitmap and richness, by which the first is chosen."""

    def propose(group: pa.Table) -> pa.Table:
        column = lambda c: group.column(c).to_numpy()
        lists = group.column("shingles").combine_chunks()
        row = np.repeat(np.arange(len(group)), lists.value_lengths().to_numpy())
        shingles, ids, sizes, parts = lists.flatten().to_numpy(), column("doc_id")[row], column("size")[row], column("component")[row]
        richness = -column("richness")[row]
        bitmaps = group.column("bitmap").to_pylist()
        widths, sizes_of = np.array([8 * len(b) for b in bitmaps]), column("size")
        order = np.lexsort((ids, parts, shingles) if every else (ids, richness, shingles))
        shingles, ids, sizes, parts, row = shingles[order], ids[order], sizes[order], parts[order], row[order]
        n = len(ids)
        begins = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        lengths = np.diff(np.append(begins, n))
        end_of_list = np.repeat(begins + lengths, lengths)
        if every:  # documents of one component lie together; partners come after its end
            changes = np.concatenate([[True], parts[1:] != parts[:-1]])
            changes[begins] = True
            part_begins = np.flatnonzero(changes)
            first_partner = np.repeat(np.append(part_begins[1:], n), np.diff(np.append(part_begins, n)))
            partners = end_of_list - first_partner
        else:
            first_partner = np.arange(1, n + 1)
            partners = np.zeros(n, dtype=np.int64)
            partners[begins] = lengths - 1
        left, found = np.flatnonzero(partners), []
        while len(left):
            take = max(1, int(np.searchsorted(np.cumsum(partners[left]), PAIRS_AT_ONCE)))
            some, left = left[:take], left[take:]
            count = partners[some]
            x = np.repeat(some, count)
            y = np.arange(len(x)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first_partner[some], count)
            fits = (parts[x] != parts[y]) & (100 * np.minimum(sizes[x], sizes[y]) >= PERCENT * np.maximum(sizes[x], sizes[y]))
            x, y = x[fits], y[fits]
            fits = _may_link(bitmaps, widths, sizes_of, row[x], row[y])
            a, b = ids[x[fits]], ids[y[fits]]
            pairs = np.stack([np.minimum(a, b), np.maximum(a, b)], 1)
            found.append(_distinct(pairs))
        pairs = _distinct(np.concatenate(found)) if found else np.zeros((0, 2), dtype=np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return shared.groupBy("fragment").applyInArrow(propose, "a long, b long").distinct()


def _distinct(pairs: np.ndarray) -> np.ndarray:
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    return pairs[np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(1)])] if len(pairs) else pairs


def set_segments(documents: DataFrame) -> DataFrame:
    """(doc_id, part, shingles): every document's set, cut into `OVERLAP_PARTS` parts of the order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // OVERLAP_PARTS for k in range(1, OVERLAP_PARTS)], dtype=np.uint64)
        for batch in batches:
            for rows, data, offsets in pieces(batch, "text", PIECE_BYTES):
                sets = shingle_sets(data, offsets)
                parts = [p.view(np.int64) for own in sets for p in np.split(own, np.searchsorted(own, edges))]
                ids = np.repeat(rows.column("doc_id").to_numpy(), OVERLAP_PARTS)
                part = np.tile(np.arange(OVERLAP_PARTS, dtype=np.int32), len(sets))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(p) for p in parts]), pa.int32()), pa.array(np.concatenate(parts)))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(part), lists], ["doc_id", "part", "shingles"])

    return documents.mapInArrow(cut, "doc_id long, part int, shingles array<long>")


def linked_pairs(pairs: DataFrame, documents: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs whose overlap reaches the threshold: counted per part of the order, then summed."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    segments = set_segments(documents.join(wanted, "doc_id", "left_semi")).checkpoint()
    size = lambda c: sizes.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"))
    pairs = pairs.join(size("a"), "a").join(size("b"), "b").withColumns({"both": F.lit(0), "left_a": F.col("n_a"), "left_b": F.col("n_b")})
    # The first parts rule out most pairs: what they leave open can add no more than the smaller rest.
    for some in (F.col("part") < FIRST_PARTS, F.col("part") >= FIRST_PARTS):
        one, two = (segments.where(some).select(F.col("doc_id").alias(c), "part", F.col("shingles").alias(f"in_{c}")) for c in ("a", "b"))
        pairs = pairs.join(one, "a").join(two, ["b", "part"]).groupBy("a", "b", "n_a", "n_b").agg(
            (F.first("both") + F.sum(F.size(F.array_intersect("in_a", "in_b")))).alias("both"),
            (F.first("left_a") - F.sum(F.size("in_a"))).alias("left_a"), (F.first("left_b") - F.sum(F.size("in_b"))).alias("left_b"),
        ).where(f"100 * (both + least(left_a, left_b)) >= {PERCENT} * (n_a + n_b - both - least(left_a, left_b))")
    return pairs.select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the size of its document's set, and the
    smallest doc_id that links lead to, its own included.

    Two documents link when their sets' Jaccard similarity is at least `PERCENT` percent. Null texts
    and texts without words have no shingles and no links. Rows that share a doc_id and a text are one
    document. A document without doc_id comes after all others, so component_id is null only where no
    document of the group has one.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    numbered = number_documents(documents.select("doc_id", "text"))
    found = link_documents(numbered.texts)
    if numbered.unique:
        return found
    ids = numbered.rows.select(NUMBER, F.col("doc_id").cast("long"))
    first = ids.distinct().select(F.col(NUMBER).alias("component_id"), F.col("doc_id").alias("first_id"))
    groups = found.join(first, "component_id").select(F.col("doc_id").alias(NUMBER), "n_shingles", F.col("first_id").alias("component_id"))
    return ids.join(groups, NUMBER).select("doc_id", "n_shingles", "component_id")


def link_documents(documents: DataFrame) -> DataFrame:
    """`near_duplicates` of (doc_id, text) with unique ids."""
    described = describe_sets(documents).checkpoint()
    sets = described.where("bucket is null").select("doc_id", "n_shingles", "signature", "bitmap")
    # At most one row per bucket, 2 ** BUCKET_BITS in all.
    common = described.where("bucket is not null").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    common = np.stack([common.column(c).to_numpy() for c in ("bucket", "count")], 1)
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, total * (100 - PERCENT) // 100 // FRAGMENT_SHINGLES)

    heads = sets.where("signature is not null").groupBy("signature").agg(
        F.min("doc_id").alias("head"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")
    ).checkpoint()
    sizes = heads.select(F.col("head").alias("doc_id"), "n_shingles")
    copies = sets.drop("bitmap").join(heads.select("signature", "head"), "signature", "left").select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head"))
    # A task ships one document per set, not always its head.
    shared = shared_prefixes(documents, common, fragments).join(copies.select("doc_id", "head").distinct(), "doc_id")
    shared = shared.select("fragment", F.col("head").alias("doc_id"), "size", "shingles").dropDuplicates(["fragment", "doc_id"])
    shared = shared.join(heads.select(F.col("head").alias("doc_id"), "bitmap"), "doc_id").checkpoint()
    # A document with more shared shingles has fewer of its own, so it stands nearer to its family. All
    # fragments count, so that they choose the same document.
    shared = shared.join(shared.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("richness")), "doc_id").checkpoint()

    links, components = None, None
    for every in ROUNDS:
        placed = shared.withColumn("component", F.col("doc_id"))
        if components is not None:
            placed = shared.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        pairs = propose_pairs(placed, every).checkpoint()
        found = linked_pairs(pairs, documents, sizes).checkpoint()
        links = found if links is None else links.unionByName(found)
        edges = links.select(F.col("a").alias("link"), F.explode(F.array("a", "b")).alias("node"))
        known = None if components is None else components.withColumnRenamed("doc_id", "node")
        components = connected_components(edges, known=known).withColumnRenamed("node", "doc_id")
    return copies.join(components.withColumnRenamed("doc_id", "head"), "head", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, columns unchanged: that of the smallest doc_id, null
    last. Of rows that repeat its doc_id and text, the one with the greatest other columns stays."""
    ensure_checkpoint_dir(documents.sparkSession)
    numbered = number_documents(set_aside(documents, "doc_id", "text"))
    kept = link_documents(numbered.texts).where("component_id = doc_id").select(F.col("doc_id").alias(NUMBER))
    rows = numbered.rows.join(kept, NUMBER, "left_semi")
    return give_back(rows if numbered.unique else latest_per_key(rows, [NUMBER], []), documents)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
