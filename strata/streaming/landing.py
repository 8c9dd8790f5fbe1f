"""Continuous ingestion of landed files into bronze with a quarantine.

Each micro-batch takes the files it carries, drops file ids already ingested by an earlier batch
(a ledger of ingested file ids is stored with the outputs), parses and judges the new files exactly
as the batch landing job does, and stores valid records in the bronze table of their feed and
failed ones in the quarantine table. A re-executed batch ignores the ledger entries it wrote
itself, so it reproduces the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.landing import typed_records
from strata.schemas import FEEDS, LANDED_FILES
from strata.sources.landing import file_deliveries, parse_and_validate
from strata.streaming.core import read_batches, read_stream, run_until_done, start_batches, write_batch


LEDGER = "file_id long, feed string, batch_id long"
QUARANTINE = "file_id long, feed string, record_no int, reason string, text string, batch_id long"
STORED_ID = "file_id long, batch_id long"


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"ledger": f"{base}/ledger", "quarantine": f"{base}/quarantine",
            **{feed: f"{base}/bronze/{feed}" for feed in FEEDS}}


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    paths = _paths(out_dir)
    seen = read_batches(spark, paths["ledger"], LEDGER, before=batch_id)
    landed = batch if seen is None else batch.join(seen.select("file_id"), "file_id", "left_anti")
    landed = landed.persist()
    try:
        files = file_deliveries(landed).persist()
        judged = parse_and_validate(landed).persist()
        for feed in FEEDS:
            rows = typed_records(judged.where(F.col("valid")), files, feed)
            write_batch(rows, paths[feed], batch_id)
        failed = judged.where(~F.col("valid")).select("file_id", "feed", "record_no", "reason", "text")
        write_batch(failed, paths["quarantine"], batch_id)
        write_batch(files.select("file_id", "feed"), paths["ledger"], batch_id)
        judged.unpersist()
        files.unpersist()
    finally:
        landed.unpersist()


def start_landing_to_bronze(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 1):
    stream = read_stream(spark, source_dir, LANDED_FILES, files_per_batch)
    return start_batches(stream, lambda df, bid: ingest_batch(spark, df, bid, out_dir), checkpoint_dir)


def landing_to_bronze_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per ingested file: feed, records appended to bronze and records quarantined."""
    paths = _paths(out_dir)
    ledger = read_batches(spark, paths["ledger"], LEDGER).select("file_id", "feed")
    appended = None
    for feed in FEEDS:
        part = read_batches(spark, paths[feed], STORED_ID).select("file_id")
        appended = part if appended is None else appended.unionByName(part)
    a = appended.groupBy("file_id").agg(F.count(F.lit(1)).alias("appended"))
    q = read_batches(spark, paths["quarantine"], QUARANTINE).groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined"))
    return ledger.join(a, "file_id", "left").join(q, "file_id", "left").select(
        "file_id", "feed", F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
    )


def run_landing_to_bronze(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    run_until_done(start_landing_to_bronze(spark, source_dir, out_dir, checkpoint_dir, files_per_batch))
    return landing_to_bronze_result(spark, out_dir)
