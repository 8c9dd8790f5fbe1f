"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become integers, so results are exact and do not depend on how the rows are dealt out. An
entry's distance from a part is at least the squared difference of their component sums divided by
their length. Entries are therefore kept in order of their sums, and a search starts at the part's own
sum and goes outwards on both sides until that bound rules out all that is left. Parts with close sums
search together, some entries at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.skew import salted_join
from strata.workspace import ensure_checkpoint_dir

SCALE = 1024
PARTS = 4
#: Entries of each part's codebook; a code has one byte per part.
ENTRIES = 256
ROUNDS = 4
#: Parts that search together, and entries they meet at a time on each side.
TILE = 256
STEP = 16


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers, and is as long as that of the
    smallest id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    found = vectors.where(F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    first = found.agg(F.min(F.struct(F.col("id").isNull(), "id", F.size("vector").alias("width")))["width"]).first()[0]
    if first is not None and first % PARTS:
        raise ValueError(f"vectors of {first} components have no {PARTS} equal parts")
    return found.where(F.size("vector") == F.lit(first or 0))


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Parts x rows x components of the vectors as whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(SCALE * flat).reshape(len(vectors), PARTS, -1)
    # Beyond this, sums of squares would no longer be exact.
    if len(flat) and 4 * scaled.shape[2] * np.abs(scaled).max() ** 2 >= 2.0**53:
        raise ValueError("a vector component is too large for an exact search")
    return scaled.transpose(1, 0, 2)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance from, each point's nearest entry; ties go to the lower index."""
    width = points.shape[1]
    order = np.argsort(entries.sum(1), kind="stable")
    ranked = entries[order]
    sums, squares = ranked.sum(1), (ranked**2).sum(1)
    index, distance = np.zeros(len(points), dtype=np.int64), np.zeros(len(points))
    by_sum = np.argsort(points.sum(1), kind="stable")
    for k in range(0, len(points), TILE):
        rows = by_sum[k : k + TILE]
        tile = points[rows]
        own, own_squares = tile.sum(1), (tile**2).sum(1)
        best, chosen = np.full(len(rows), np.inf), np.full(len(rows), len(entries))
        low = high = int(np.searchsorted(sums, own[len(rows) // 2]))
        while True:
            below = low > 0 and (np.maximum(own - sums[low - 1], 0) ** 2 <= best * width).any()
            above = high < len(sums) and (np.maximum(sums[high] - own, 0) ** 2 <= best * width).any()
            if not (below or above):
                break
            for start, stop in ((max(0, low - STEP), low) if below else (0, 0), (high, min(len(sums), high + STEP)) if above else (0, 0)):
                if start == stop:
                    continue
                far = own_squares[:, None] + squares[start:stop] - 2 * (tile @ ranked[start:stop].T)
                nearest = far.min(1)
                first = np.where(far == nearest[:, None], order[start:stop], len(entries)).min(1)
                better = (nearest < best) | ((nearest == best) & (first < chosen))
                best[better], chosen[better] = nearest[better], first[better]
            low, high = max(0, low - STEP) if below else low, min(len(sums), high + STEP) if above else high
        index[rows], distance[rows] = chosen, best
    return index, distance


def _entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(part, entry, n, sums): how many parts each entry is the nearest of, and their sum."""
    count, width = codebooks.shape[1:]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros((PARTS, count), dtype=np.int64), np.zeros((PARTS, count, width), dtype=np.int64)
        for batch in batches:
            for part, points in enumerate(_whole_numbers(batch.column("vector"))):
                index, _ = nearest_entries(points, codebooks[part])
                n[part] += np.bincount(index, minlength=count)
                for c in range(width):
                    sums[part, :, c] += np.bincount(index, points[:, c], minlength=count).astype(np.int64)
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": n[part, entry],
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
        })

    # One row per entry and task; they add up before they are shuffled and after.
    found = vectors.select("vector").mapInArrow(add, "part int, entry int, n long, sums array<long>")
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[c]) for c in range(width)]).alias("sums"))


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Parts x entries x components. The codebooks begin with the vectors of the `ENTRIES` smallest ids;
    each round moves every entry to the floor of the mean of the parts it is the nearest of. An entry
    that is the nearest of none stays. `vectors` is (id, vector) as `usable_vectors` returns it."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    if not len(first):
        return np.zeros((PARTS, 0, 0))
    codebooks = _whole_numbers(first.column("vector").combine_chunks()).copy()
    for _ in range(rounds):
        for row in _entry_sums(vectors, codebooks).collect():
            codebooks[row.part, row.entry] = np.array(row.sums) // row.n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(id, label, code, error) of (id, vector, label): one byte per part naming its nearest entry, and
    the squared distances added up."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(points, own) for points, own in zip(_whole_numbers(batch.column("vector")), codebooks)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            error = sum(distance for _, distance in found).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["id", "label", "code", "error"]
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("id", "vector", "label").mapInArrow(encode, f"id long, label {label}, code binary, error long")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The stored codes (id, label, code, error) of `vectors` (id, vector, label) and their codebooks.

    Vectors that are null or empty, hold null or non-finite components, or differ in length from the
    vector of the smallest id take no part. Rows without id come last; repeated rows each get a code.
    Other columns are ignored. An empty table gives no codes and empty codebooks.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = usable_vectors(vectors.select(F.col("id").cast("long"), "vector", "label"))
    codebooks = train_codebooks(vectors)
    return encode_vectors(vectors, codebooks).checkpoint(), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """`codes` with label_error, the sum of error over the rows of the same label, nulls together."""
    # A label may hold a large share of the rows, and so may null, which a join would not match.
    codes = codes.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    return salted_join(codes, codes.groupBy("_key").agg(F.sum("error").alias("label_error")), "_key").drop("_key")


def run_vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes, codebooks = compress_vectors(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    return with_label_errors(codes).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
