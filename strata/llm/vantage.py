"""Nearest neighbours with vantage-point trees, one per shard of the vectors.

A tree splits its vectors by their distance to a vantage point: the nearer half inside, the rest
outside. By the triangle inequality a half can be left out when the query's distance to the border,
times a factor, exceeds the distance of its current k-th neighbour. Factor 1 gives exact results; a
larger factor skips more. Each task builds the trees of its own shards and answers every query
there; a query's best over all shards are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
FACTOR = 1.0
LEAF = 256
#: Vectors per tree, and queries that one task answers at a time.
SHARD_ROWS = 20_000
QUERY_BLOCK = 20_000


class Tree:
    """A vantage-point tree over `vectors`, whose rows are in order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> np.ndarray | tuple:
        if len(rows) <= self.leaf:
            return rows
        centre = self.vectors[rows[len(rows) // 2]]
        distance = _distances(centre[None], self.vectors[rows])[0]
        border = float(np.median(distance))
        inside = distance <= border
        if inside.all():  # most are equally far, such as copies of one vector
            inside = distance < border
            if not inside.any():
                return rows
        return centre, float(distance[inside].max()), float(distance[~inside].min()), self._build(rows[inside]), self._build(rows[~inside])


class Search:
    """The best `k` of a tree for each of `queries`, leaving out a query's own row."""

    def __init__(self, tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.tree, self.query_ids, self.queries, self.factor = tree, query_ids, queries, factor
        self.scores = np.full((len(queries), k), np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(tree.root, np.arange(len(queries)))

    def _visit(self, node: np.ndarray | tuple, active: np.ndarray) -> None:
        if not len(active):
            return
        if not isinstance(node, tuple):
            for at in range(0, len(node), self.tree.leaf):
                self._compare(node[at : at + self.tree.leaf], active)
            return
        centre, inner, outer, inside, outside = node
        distance = _distances(self.queries[active], centre[None])[:, 0]
        near = distance <= (inner + outer) / 2
        self._visit(inside, active[near])
        self._visit(outside, active[~near])
        self._visit(outside, active[near & self._open(active, outer - distance)])
        self._visit(inside, active[~near & self._open(active, distance - inner)])

    def _open(self, active: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Whether something at least `gap` away can still be among a query's best."""
        return gap * self.factor <= self.scores[active, -1] * (1 + 1e-12)

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        for at in range(0, len(active), 256):
            some = active[at : at + 256]
            score = _distances(self.queries[some], self.tree.vectors[rows])
            ids = np.broadcast_to(self.tree.ids[rows], score.shape)
            score = np.where(ids == self.query_ids[some, None], np.inf, score)
            score = np.concatenate([self.scores[some], score], 1)
            ids = np.concatenate([self.ids[some], ids], 1)
            best = np.lexsort((ids, score))[:, : self.scores.shape[1]]
            self.scores[some] = np.take_along_axis(score, best, 1)
            self.ids[some] = np.take_along_axis(ids, best, 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of `a` to all rows of `b`, from their differences."""
    out = np.empty((len(a), len(b)))
    for k in range(len(a)):
        difference = b - a[k]
        out[k] = np.sqrt(np.einsum("ij,ij->i", difference, difference))
    return out


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """id and vector (doubles) of the rows that take part: not null, not zero, every component finite."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("id").cast("long"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    ).distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = FACTOR, shards: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` rows of `vectors` nearest to each row of `queries`.

    Both have columns id and vector; extra columns are ignored. Score is the Euclidean distance in
    double precision; ties go to the smaller id. A query's own id is no candidate. Vectors that are
    null, zero or not finite take no part, and neither do those of another length than the query's.
    Repeated rows count once.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries).dropDuplicates(["id"])
    shards = shards or max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    left = vectors.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    right = queries.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    # Every block of queries meets every shard: each side is copied once per partner.
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    right = right.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    keys = ["shard", "block", "width"]

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        ids, points = _matrix(ours)
        query_ids, wanted = _matrix(theirs)
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = Search(Tree(ids, points), query_ids, wanted, k, factor)
        real = np.isfinite(found.scores)
        return pa.table({"query_id": np.repeat(query_ids, real.sum(1)), "vec_id": found.ids[real], "score": found.scores[real]})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows, in order of the ids."""
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order] if len(ids) else flat.reshape(0, 0)


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 100 = 0"))
