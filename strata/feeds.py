"""Loading the landed feed tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import FEED_TABLES


def feed_path(feed_dir: str, table: str) -> str:
    return f"{feed_dir.rstrip('/')}/{table}.parquet"


def load_feed(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """Read one feed table (client_records, address_records, product_records, landed_files or product_listings)
    stored as Parquet under `feed_dir`, applying its declared schema."""
    return spark.read.schema(FEED_TABLES[table]).parquet(feed_path(feed_dir, table))


def clients(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed(spark, feed_dir, "client_records")


def addresses(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed(spark, feed_dir, "address_records")


def products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed(spark, feed_dir, "product_records")


def landed_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed(spark, feed_dir, "landed_files")


def listings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_feed(spark, feed_dir, "product_listings")
