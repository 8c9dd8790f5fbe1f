"""Shared pieces of the streaming jobs: reading a landing folder as a stream, exactly-once batch
writes, and running a query until the available input is consumed.

Batch outputs are written into a `batch_id=<n>` partition with dynamic partition overwrite: if a
micro-batch is executed again after a failure, it replaces its own earlier output instead of
adding to it. Together with the query's checkpointed source offsets, every input row reaches the
output exactly once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in `source_dir`, oldest file first, `files_per_batch` per
    micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store `df` as the output of micro-batch `batch_id`, replacing an earlier attempt of the
    same batch. `partition_by` names columns to partition by before the batch number."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Outputs of all stored micro-batches (or of those before `before`). With a schema, a missing
    or empty output reads as no rows; without one, None is returned when nothing was stored."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        if schema is None:
            return None
        df = spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume its input, surfacing its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  name: str | None = None) -> StreamingQuery:
    """Run `handler(batch, batch_id)` on each micro-batch until the available input is consumed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()
