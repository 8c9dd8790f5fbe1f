"""Writing tables out and reading them back: CSV, JSON Lines and ORC round trips, save modes,
and named catalog tables (plain and partitioned)."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.plans.gold import GOLD_ADDRESS_COLUMNS, gold_clients_address, gold_products, store_silver_products
from strata.plans.silver import silver_addresses, silver_clients
from strata.schemas import CLIENT_FIELDS, GOLD_PRODUCTS, SILVER_ADDRESSES
from strata.sinks.files import write_catalog_table, write_table
from strata.sources.files import read_table
from strata.workspace import fresh_folder


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str, schema=CLIENT_FIELDS) -> DataFrame:
    """Write `df` as CSV with a header (replacing the folder) and read it back under `schema` with
    the same dialect."""
    write_table(df, folder, "csv", "overwrite")
    return read_table(spark, folder, "csv", schema)


def run_sink_csv(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """Write silver clients as CSV to `folder` (a new one by default) and read them back."""
    clients = silver_clients(feeds.clients(spark, feed_dir))
    return csv_round_trip(spark, clients, folder or fresh_folder(spark, "clients-csv"))


def run_sink_json(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """Store gold products, write them as JSON Lines and read them back one record per line."""
    base = folder or fresh_folder(spark, "products-json")
    silver = store_silver_products(spark, feed_dir, f"{base}/silver_products")
    write_table(gold_products(silver), f"{base}/gold_products", "parquet", "overwrite", table="gold products")
    stored = spark.read.schema(GOLD_PRODUCTS).parquet(f"{base}/gold_products")
    write_table(stored, f"{base}/json", "json", "overwrite", options={"ignoreNullFields": "false"})
    return read_table(spark, f"{base}/json", "json", GOLD_PRODUCTS, {"multiLine": "false"})


def run_sink_parquet(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """Write silver clients as Parquet (replacing the folder) and read them back."""
    target = folder or fresh_folder(spark, "clients-parquet")
    write_table(silver_clients(feeds.clients(spark, feed_dir)), target)
    return read_table(spark, target, "parquet", CLIENT_FIELDS)


def run_sink_orc(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """Write silver addresses as ORC to `folder` (a new one by default) and read them back."""
    target = folder or fresh_folder(spark, "addresses-orc")
    write_table(silver_addresses(feeds.addresses(spark, feed_dir)), target, "orc", "overwrite")
    return read_table(spark, target, "orc", SILVER_ADDRESSES)


def save_mode_outcomes(spark: SparkSession, df: DataFrame, base: str, fmt: str = "parquet") -> DataFrame:
    """For each save mode, write `df` twice to a fresh path and report the rows readable after the
    second write and whether that write failed."""
    rows = []
    for mode in ("overwrite", "append", "ignore", "error"):
        path = f"{base}/{mode}"
        write_table(df, path, fmt, mode)
        failed = False
        try:
            write_table(df, path, fmt, mode)
        except AnalysisException:
            failed = True
        rows.append((mode, spark.read.format(fmt).load(path).count(), failed))
    return spark.createDataFrame(rows, "mode string, rows_after bigint, second_write_failed boolean")


def run_sink_save_modes(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """`save_mode_outcomes` over the feed tables in `feed_dir`."""
    return save_mode_outcomes(spark, silver_clients(feeds.clients(spark, feed_dir)), folder or fresh_folder(spark, "modes"))


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def run_sink_catalog_table(spark: SparkSession, feed_dir: str, path: str | None = None,
                           table_name: str | None = None) -> DataFrame:
    """Write silver clients to `path`, register `table_name` over it and read through the name."""
    path = fresh_folder(spark, "clients-table") if path is None else path
    table_name = unique_table_name("silver_clients") if table_name is None else table_name
    write_catalog_table(silver_clients(feeds.clients(spark, feed_dir)), path, table_name)
    return spark.table(table_name)


def partition_sizes(spark: SparkSession, df: DataFrame, path: str, table_name: str, column: str) -> DataFrame:
    """Store `df` as a table partitioned by `column` and count the rows of each partition through
    the table; a null value is the default partition."""
    write_catalog_table(df, path, table_name, partition_by=column)
    return spark.table(table_name).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def run_sink_partitioned_table(spark: SparkSession, feed_dir: str, path: str | None = None,
                               table_name: str | None = None) -> DataFrame:
    """Store gold delivery addresses as a table partitioned by state and count each partition."""
    gold = gold_clients_address(silver_clients(feeds.clients(spark, feed_dir)),
                                silver_addresses(feeds.addresses(spark, feed_dir))).select(*GOLD_ADDRESS_COLUMNS)
    path = fresh_folder(spark, "addresses-by-state") if path is None else path
    table_name = unique_table_name("gold_clients_address") if table_name is None else table_name
    return partition_sizes(spark, gold, path, table_name, "state")




# SQL (DuckDB dialect) stating the same results over the feed tables.
SINK_CSV_SQL = """
SELECT client_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, nullif(phone_number, '') AS phone_number, date_of_birth,
       nullif(gender, '') AS gender, nullif(occupation, '') AS occupation, created_at, updated_at, status
FROM client_records WHERE status = 'active'
"""
SINK_PARTITIONED_TABLE_SQL = """
SELECT nullif(a.state, '') AS state, count(*) AS row_count
FROM address_records a LEFT JOIN (SELECT client_id FROM client_records WHERE status = 'active') c
  ON a.client_id = c.client_id
WHERE a.client_id IS NOT NULL
GROUP BY 1
"""
SINK_SAVE_MODES_SQL = """
WITH n AS (SELECT count(*) AS n FROM client_records WHERE status = 'active')
SELECT 'overwrite' AS mode, n AS rows_after, false AS second_write_failed FROM n
UNION ALL SELECT 'append', 2 * n, false FROM n
UNION ALL SELECT 'ignore', n, false FROM n
UNION ALL SELECT 'error', n, true FROM n
"""
