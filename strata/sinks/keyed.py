"""Tables with one row per key that a merge changes in part only.

Rows lie in buckets by a hash of their key, and every bucket has two slots. A merge writes the buckets
that it changes to their unused slots and then appends one file to the table's log, which makes those
slots the current ones. So buckets without a change are not rewritten, a merge that stops before its
log entry leaves the table as it was, and readers that began before the merge keep their files until
the next merge of the same bucket. One merge may run at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strata.operators.grouping import latest_per_key
from strata.workspace import ensure_checkpoint_dir

#: Rows that a bucket is meant for, and the growth from which the table gets more buckets.
BUCKET_ROWS = 1_000_000
REBUILD_GROWTH = 4

PLACE = ["buckets", "slot", "bucket"]
LOG = "version long, buckets int, bucket int, slot int, row_count long"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        log = spark.read.schema(LOG).parquet(f"{path}/log")
        log.schema
        return log
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def _current(log: DataFrame, buckets: int) -> DataFrame:
    """(buckets, slot, bucket, row_count) of every filled bucket, each in its latest slot."""
    latest = F.max_by(F.struct("slot", "row_count"), "version").alias("latest")
    return log.where(F.col("buckets") == buckets).groupBy("buckets", "bucket").agg(latest).select("buckets", "latest.slot", "bucket", "latest.row_count")


def _state(log: DataFrame) -> tuple[int, int]:
    """The table's latest version and its number of buckets; (0, 0) before the first merge."""
    row = log.agg(F.max("version"), F.max_by("buckets", "version")).first()
    return row[0] or 0, row[1] or 0


def _rows_at(spark: SparkSession, path: str, schema: StructType, places: DataFrame) -> DataFrame:
    """The stored rows of some buckets, with their `PLACE`. Other buckets' files are not read. The
    broadcast side has one small row per bucket, which stands for `BUCKET_ROWS` rows of the table."""
    stored = StructType(schema.fields + [StructField(c, IntegerType()) for c in PLACE])
    return spark.read.schema(stored).parquet(f"{path}/rows").join(F.broadcast(places.select(*PLACE)), PLACE, "left_semi")


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the table at `path` as of its last finished merge; none before the first."""
    log = _log(spark, path)
    version, buckets = _state(log)
    if not version:
        return spark.createDataFrame([], schema)
    # Fixed to this version, so that later merges do not change what a kept DataFrame points to.
    return _rows_at(spark, path, schema, _current(log.where(F.col("version") <= version), buckets)).select(*schema.fieldNames())


def merge_keyed(spark: SparkSession, incoming: DataFrame, path: str, key: str, rank: list[Column], schema: StructType,
                bucket_rows: int = BUCKET_ROWS) -> int:
    """Merge `incoming` into the table at `path`, keeping the greatest row by `rank` per key, and return
    how many buckets were written: none where no row changes. Rows with a null key are left out.

    The number of buckets follows the number of rows; once the table has outgrown it by
    `REBUILD_GROWTH`, one merge writes all rows anew. The files of the fewer buckets stay unused.
    """
    ensure_checkpoint_dir(spark)
    columns = schema.fieldNames()
    log = _log(spark, path)
    version, buckets = _state(log)
    newest = latest_per_key(incoming.select(*columns), [key], rank).checkpoint()
    rows = newest.count() + (_current(log, buckets).agg(F.sum("row_count")).first()[0] or 0)
    wanted = 1 << max(0, -(-rows // bucket_rows) - 1).bit_length()
    rebuild = not version or wanted >= REBUILD_GROWTH * buckets
    before, buckets = buckets, wanted if rebuild else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    # Of equal rows the stored one stays, so that merging the same rows again changes nothing.
    candidates = newest.select(*columns, bucket, F.lit(False).alias("_stored"))
    current = _current(log, buckets)
    if version:
        places = _current(log, before)
        if not rebuild:
            places = places.join(F.broadcast(candidates.select("bucket").distinct()), "bucket", "left_semi")
        candidates = candidates.unionByName(_rows_at(spark, path, schema, places).select(*columns, bucket, F.lit(True).alias("_stored")))
    merged = latest_per_key(candidates, [key], rank).checkpoint()
    changed = merged.groupBy("bucket").agg(F.count(F.lit(1)).alias("row_count"), F.bool_and("_stored").alias("same"))
    if not rebuild:
        changed = changed.where("not same")
    entry = changed.join(current.select("bucket", "slot"), "bucket", "left").select(
        F.lit(version + 1).cast("long").alias("version"), F.lit(buckets).alias("buckets"), "bucket",
        (1 - F.coalesce("slot", F.lit(1))).alias("slot"), "row_count",
    ).checkpoint()
    written = entry.count()
    if written:
        moved = merged.drop("_stored").join(F.broadcast(entry.select(*PLACE)), "bucket").repartition("bucket")
        moved.select(*columns, *PLACE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PLACE).parquet(f"{path}/rows")
        entry.coalesce(1).write.mode("append").parquet(f"{path}/log")  # a single file appears whole or not at all
    return written
