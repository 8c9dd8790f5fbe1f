"""Gold tables: delivery addresses with client details, products with their components, and the
package catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.operators.grouping import collect_in_order, smallest_row_per_key
from strata.operators.skew import salted_join
from strata.plans.silver import (
    ADDRESS_COLUMNS,
    CLIENT_COLUMNS,
    SILVER_ADDRESSES_SQL,
    silver_addresses,
    silver_clients,
    silver_products,
)
from strata.schemas import SILVER_PRODUCTS
from strata.sinks.files import write_table
from strata.workspace import fresh_folder

CLIENT_DETAIL_COLUMNS = [c for c in CLIENT_COLUMNS if c != "client_id"]
ADDRESS_DETAIL_COLUMNS = [c for c in ADDRESS_COLUMNS if c != "client_id"]
GOLD_ADDRESS_COLUMNS = ["client_id"] + CLIENT_DETAIL_COLUMNS + ADDRESS_DETAIL_COLUMNS
PACKAGE_MEASURES = ["name", "width", "height", "length", "weight", "volume"]


def gold_clients_address(clients: DataFrame, addresses: DataFrame, hot: list | None = None) -> DataFrame:
    """Every address with a non-null client_id, with the details of each client row whose
    client_id equals it exactly, or null client columns when there is none (inactive, unknown or
    differently spelled clients). Repeated clients or addresses multiply rows.

    Addresses are the preserved side; a client owning a large share of them (a delivery hub) is
    salted so that its rows spread over many join tasks."""
    kept = addresses.where(F.col("client_id").isNotNull())
    joined = salted_join(kept, clients, "client_id", "left", hot=hot)
    return joined.select(*GOLD_ADDRESS_COLUMNS)


def gold_products(silver: DataFrame) -> DataFrame:
    """One row per product_id: the package name at the lowest position, the product's own
    category, url, price and currency, and every component in position order."""
    first = F.min_by(F.struct("name", "category", "url", "price", "currency"), "package_pos")
    return (
        silver.groupBy("product_id")
        .agg(first.alias("f"), collect_in_order("product_components", "package_pos").alias("product_components"))
        .select("product_id", "f.name", "f.category", "f.url", "f.price", "f.currency", "product_components")
    )


def gold_packages(silver: DataFrame, min_stock: int = 1000) -> DataFrame:
    """One row per distinct (package_id, subpackage_id), nulls forming a group: the smallest
    (name, width, height, length, weight, volume) of the group with nulls first, a constant
    `stock_quantity`, ordered by package_id as text then subpackage_id, nulls first."""
    keyed = silver.select(
        F.col("product_components.package_id").alias("package_id"),
        F.col("product_components.subpackage_id").alias("subpackage_id"),
        *PACKAGE_MEASURES,
    )
    return (
        smallest_row_per_key(keyed, ["package_id", "subpackage_id"], PACKAGE_MEASURES)
        .withColumn("stock_quantity", F.lit(int(min_stock)).cast("int"))
        .orderBy(F.asc_nulls_first("package_id"), F.asc_nulls_first("subpackage_id"))
    )


def store_silver_products(spark: SparkSession, feed_dir: str, folder: str) -> DataFrame:
    """Compute silver products, store them (fixing their random ids) and return the stored rows."""
    write_table(silver_products(feeds.products(spark, feed_dir)), folder, "parquet", "overwrite", table="silver products")
    return spark.read.schema(SILVER_PRODUCTS).parquet(folder)


def run_gold_clients_address(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`gold_clients_address` over the feed tables in `feed_dir`."""
    return gold_clients_address(
        silver_clients(feeds.clients(spark, feed_dir)), silver_addresses(feeds.addresses(spark, feed_dir))
    )


def run_gold_products(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Gold products over silver products that were stored first, as the gold layer reads them."""
    lake = lake_dir or fresh_folder(spark, "gold-products")
    return gold_products(store_silver_products(spark, feed_dir, f"{lake}/silver/products"))


def run_gold_packages(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, min_stock: int = 1000) -> DataFrame:
    """Gold packages from stored silver products, stored in catalogue order and read back in it."""
    lake = lake_dir or fresh_folder(spark, "gold-packages")
    silver = store_silver_products(spark, feed_dir, f"{lake}/silver/products")
    target = f"{lake}/gold/packages"
    write_table(gold_packages(silver, min_stock), target, "parquet", "overwrite", table="gold packages")
    return spark.read.parquet(target).orderBy(F.asc_nulls_first("package_id"), F.asc_nulls_first("subpackage_id"))


# SQL (DuckDB dialect) stating the same results over the feed tables.
GOLD_CLIENTS_ADDRESS_SQL = f"""
WITH c AS (SELECT * FROM client_records WHERE status = 'active'),
     a AS ({SILVER_ADDRESSES_SQL})
SELECT a.client_id, {', '.join('c.' + x for x in CLIENT_DETAIL_COLUMNS)},
       {', '.join('a.' + x for x in ADDRESS_DETAIL_COLUMNS)}
FROM a LEFT JOIN c ON a.client_id = c.client_id
WHERE a.client_id IS NOT NULL
"""

GOLD_PACKAGES_SQL = """
WITH el AS (
  SELECT unnest(packages) AS pkg FROM product_records
), rows AS (
  SELECT pkg.itemNo AS package_id, pkg.subitemNo AS subpackage_id, pkg.name AS name,
         pkg.measurements.dimensions.width AS width, pkg.measurements.dimensions.height AS height,
         pkg.measurements.dimensions.length AS length, pkg.measurements.weight.value AS weight,
         pkg.measurements.volume.value AS volume
  FROM el
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY package_id, subpackage_id
      ORDER BY name ASC NULLS FIRST, width ASC NULLS FIRST, height ASC NULLS FIRST,
               length ASC NULLS FIRST, weight ASC NULLS FIRST, volume ASC NULLS FIRST) AS rn
  FROM rows
)
SELECT package_id, subpackage_id, name, width, height, length, weight, volume,
       CAST(1000 AS INTEGER) AS stock_quantity
FROM ranked WHERE rn = 1
ORDER BY package_id ASC NULLS FIRST, subpackage_id ASC NULLS FIRST
"""
