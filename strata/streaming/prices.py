"""Price change events from a stream of product extractions.

A product's prices are taken in order of landing time, then price; each price that differs from the
one before it is a change. Every micro-batch stores its distinct (id, landed_at, price) rows with the
price before them. A landing may be spread over several files and batches: a later batch then stores
the product's rows from its own first landing time on again, and the newest version of a row counts.
The stored rows are the state as well, so a restart continues from the last stored batch. Only about
one row per product extraction is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.schemas import PRODUCT_RECORDS
from strata.streaming.core import read_batches, read_stream, run_until_done, start_batches, write_batch

PRICES = "id long, landed_at timestamp, price float, old_price float, batch_id long"
OBSERVED = ["id", "landed_at", "price"]


def observed_prices(products: DataFrame) -> DataFrame:
    """The columns and rows of `products` that count: those with an id and a price."""
    return products.where(F.col("id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")).select(*OBSERVED)


def with_previous_price(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct prices of `batch`, and the stored ones of the same products that landed no earlier than
    the product's first landing in the batch, each with the product's previous price (null for its first)."""
    rows = batch.withColumn("arrived", F.col("landed_at")).unionByName(stored.select(*OBSERVED), allowMissingColumns=True)
    # Dealt out by product once; leaving out repeats and looking back need no other shuffle.
    prices = rows.repartition("id").groupBy(*OBSERVED).agg(F.min("arrived").alias("arrived"))
    product = Window.partitionBy("id")
    return prices.select(
        *OBSERVED, F.lag("price").over(product.orderBy("landed_at", "price")).alias("old_price"), F.min("arrived").over(product).alias("first")
    ).where("landed_at >= first").drop("first")


def store_prices(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    stored = read_batches(spark, out_dir, PRICES, before=batch_id)
    write_batch(with_previous_price(observed_prices(batch), stored), out_dir, batch_id)


def start_price_changes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1):
    # Chosen before the batches are made, so that the products' other columns are never read.
    stream = observed_prices(read_stream(spark, source_dir, PRODUCT_RECORDS, files_per_batch))
    return start_batches(stream, lambda df, bid: store_prices(spark, df, bid, out_dir), checkpoint_dir)


def price_changes_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """(id, landed_at, old_price, new_price) of every change among the prices stored in `out_dir`."""
    newest = read_batches(spark, out_dir, PRICES).groupBy(*OBSERVED).agg(F.max_by("old_price", "batch_id").alias("old_price"))
    return newest.where(F.col("old_price") != F.col("price")).select(
        "id", "landed_at", "old_price", F.col("price").alias("new_price")
    )


def run_price_changes(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    run_until_done(start_price_changes(spark, source_dir, out_dir, checkpoint_dir, files_per_batch))
    return price_changes_result(spark, out_dir)
