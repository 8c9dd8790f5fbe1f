"""Address streams: enrichment with current client details, and de-duplication of exact repeats.

Enrichment joins each micro-batch with the fixed current-client table, salting the batch's hot
client ids, and stores the batch's rows in its own partition (exactly once across restarts).
De-duplication compares each micro-batch with the rows already stored. Exact repeats share their
landing time and the stored rows are partitioned by landing date, so a batch reads back only the
dates it carries itself; a landing may be spread over any number of files and micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.skew import salted_join
from strata.plans.current import current_clients
from strata.schemas import ADDRESS_RECORDS
from strata.streaming.core import BATCH, read_batches, read_stream, run_until_done, start_batches, write_batch
from strata.workspace import ensure_checkpoint_dir

CLIENT_DETAILS = ["first_name", "last_name", "email", "phone_number", "status"]
ENRICHED = ("address_id string, client_id string, landed_at timestamp, first_name string, last_name string, "
            "email string, phone_number string, status string, batch_id long")
LANDED_ON = "landed_on"
#: Rows of one landing date that de-duplication compares in one task.
PART_ROWS = 500_000
STORED_ADDRESSES = T.StructType(
    ADDRESS_RECORDS.fields + [T.StructField(LANDED_ON, T.DateType()), T.StructField(BATCH, T.LongType())]
)


def active_client_details(client_records: DataFrame) -> DataFrame:
    return current_clients(client_records).where(F.col("status") == "active").select("client_id", *CLIENT_DETAILS)


def enrich_batch(batch: DataFrame, clients: DataFrame, batch_id: int, out_dir: str) -> None:
    rows = batch.where(F.col("client_id").isNotNull()).select("address_id", "client_id", "landed_at")
    enriched = salted_join(rows, clients, "client_id", "left").select("address_id", "client_id", "landed_at", *CLIENT_DETAILS)
    write_batch(enriched, out_dir, batch_id)


def start_address_enrichment(spark: SparkSession, source_dir: str, client_records: DataFrame, out_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1):
    ensure_checkpoint_dir(spark)
    clients = active_client_details(client_records).checkpoint(eager=True)  # merged once, not per batch
    stream = read_stream(spark, source_dir, ADDRESS_RECORDS, files_per_batch)
    return start_batches(stream, lambda df, bid: enrich_batch(df, clients, bid, out_dir), checkpoint_dir)


def run_address_enrichment(spark: SparkSession, source_dir: str, client_records: DataFrame, out_dir: str,
                           checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    run_until_done(start_address_enrichment(spark, source_dir, client_records, out_dir, checkpoint_dir, files_per_batch))
    return read_batches(spark, out_dir, ENRICHED).drop("batch_id")


def dedup_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the distinct rows of the batch that no earlier batch stored."""
    columns = ADDRESS_RECORDS.fieldNames()
    rows = batch.select(*columns, F.to_date("landed_at").alias(LANDED_ON))
    dates = rows.groupBy(LANDED_ON).count()
    first, last, most = dates.agg(F.min(LANDED_ON), F.max(LANDED_ON), F.max("count")).first()
    stored = read_batches(spark, out_dir, STORED_ADDRESSES, before=batch_id)
    same_dates = stored.where(F.col(LANDED_ON).between(F.lit(first), F.lit(last))).select(*rows.columns)
    candidates = rows.withColumn("_stored", F.lit(False)).unionByName(same_dates.withColumn("_stored", F.lit(True)))
    # Equal rows meet in one part of their date, and a part is written as one file.
    part = F.pmod(F.xxhash64(*columns), F.lit(-(-(most or 1) // PART_ROWS))).alias("_part")
    dealt = candidates.select("*", part).repartition(LANDED_ON, "_part")
    new = dealt.groupBy(*rows.columns, "_part").agg(F.bool_or("_stored").alias("_stored")).where("not _stored")
    write_batch(new.select(*rows.columns), out_dir, batch_id, partition_by=[LANDED_ON])


def start_address_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1):
    stream = read_stream(spark, source_dir, ADDRESS_RECORDS, files_per_batch)
    return start_batches(stream, lambda df, bid: dedup_batch(spark, df, bid, out_dir), checkpoint_dir)


def run_address_dedup(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    run_until_done(start_address_dedup(spark, source_dir, out_dir, checkpoint_dir, files_per_batch))
    return read_batches(spark, out_dir, STORED_ADDRESSES).select(*ADDRESS_RECORDS.fieldNames())
