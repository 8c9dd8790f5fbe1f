"""Daily client update counts from a stream of client records, with late records dropped but
counted.

A record is late when its updated_at is more than `LATE_DAYS` before the greatest updated_at among
records landed strictly earlier. The state keeps the greatest updated_at per landing time and
micro-batch, so a landing spread over several files and batches is never judged against itself.
Each batch stores per-day partial counts plus the distinct (day, client) pairs; the final result
sums the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.schemas import CLIENT_RECORDS
from strata.streaming.core import read_batches, read_stream, run_until_done, start_batches, write_batch


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"state": f"{base}/state", "counts": f"{base}/counts", "pairs": f"{base}/pairs"}


def landing_limits(rows: DataFrame, state: DataFrame) -> DataFrame:
    """(landed_at, limit) for the landing times of `rows`: the greatest updated_at landed strictly
    earlier, in the batch or in `state` (landed_at, max_updated_at)."""
    batch = rows.groupBy("landed_at").agg(F.max("updated_at").alias("max_updated_at")).withColumn("current", F.lit(True))
    first = batch.agg(F.min("landed_at")).first()[0]
    # All landings before the batch's first one count as one.
    before = state.groupBy(F.when(F.col("landed_at") >= F.lit(first), F.col("landed_at")).alias("landed_at")).agg(
        F.max("max_updated_at").alias("max_updated_at")
    ).withColumn("current", F.lit(False))
    landings = batch.unionByName(before).groupBy("landed_at").agg(
        F.max("max_updated_at").alias("max_updated_at"), F.max("current").alias("current")
    )
    earlier = Window.orderBy(F.asc_nulls_first("landed_at")).rowsBetween(Window.unboundedPreceding, -1)
    return landings.withColumn("limit", F.max("max_updated_at").over(earlier)).where("current").select("landed_at", "limit")


def judge_batch(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Rows with `late`. The limits hold one row per landing time of the batch and are broadcast up
    to `BROADCAST_LANDINGS` of them, so rows of one landing stay spread over their tasks."""
    limits = landing_limits(rows, state).persist()
    small = limits.count() <= BROADCAST_LANDINGS
    judged = rows.join(F.broadcast(limits) if small else limits, "landed_at")
    late = F.coalesce(F.col("updated_at") < F.date_sub(F.col("limit"), LATE_DAYS), F.lit(False))
    return judged.withColumn("late", late)


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    paths = _paths(out_dir)
    rows = batch.where(F.col("client_id").isNotNull() & F.col("updated_at").isNotNull()).persist()
    try:
        judged = judge_batch(rows, read_batches(spark, paths["state"], STATE, before=batch_id).drop("batch_id"))
        counts = judged.groupBy(F.col("updated_at").alias("day")).agg(
            F.count(F.when(~F.col("late"), 1)).alias("updates"), F.count(F.when(F.col("late"), 1)).alias("late_rows")
        )
        pairs = judged.where(~F.col("late")).select(F.col("updated_at").alias("day"), "client_id").distinct()
        write_batch(counts, paths["counts"], batch_id)
        write_batch(pairs, paths["pairs"], batch_id)
        landings = rows.groupBy("landed_at").agg(F.max("updated_at").alias("max_updated_at"))
        write_batch(landings.coalesce(1), paths["state"], batch_id)
    finally:
        rows.unpersist()


def start_daily_client_updates(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                               files_per_batch: int = 1):
    stream = read_stream(spark, source_dir, CLIENT_RECORDS, files_per_batch)
    return start_batches(stream, lambda df, bid: count_batch(spark, df, bid, out_dir), checkpoint_dir)


COUNTS = "day date, updates bigint, late_rows bigint, batch_id long"
PAIRS = "day date, client_id string, batch_id long"
STATE = "landed_at timestamp, max_updated_at date, batch_id long"
LATE_DAYS = 30
BROADCAST_LANDINGS = 100_000


def daily_client_updates_result(spark: SparkSession, out_dir: str) -> DataFrame:
    paths = _paths(out_dir)
    counts = read_batches(spark, paths["counts"], COUNTS).groupBy("day").agg(
        F.sum("updates").cast("bigint").alias("updates"), F.sum("late_rows").cast("bigint").alias("late_rows")
    )
    clients = read_batches(spark, paths["pairs"], PAIRS).groupBy("day").agg(F.count_distinct("client_id").alias("clients"))
    return counts.join(clients, "day", "left").select(
        "day", "updates", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"), "late_rows"
    )


def run_daily_client_updates(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1) -> DataFrame:
    run_until_done(start_daily_client_updates(spark, source_dir, out_dir, checkpoint_dir, files_per_batch))
    return daily_client_updates_result(spark, out_dir)
