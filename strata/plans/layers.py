"""Bronze, silver and gold layer jobs and the full refresh.

Each layer reads what the previous one stored and replaces its own tables; layers hand over
through storage, so each can be re-run alone. A failed read or write stops the run at once with a
`LayerError` naming the layer and table: tables written earlier stay refreshed, later ones keep
their old contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.plans.gold import gold_clients_address, gold_packages, gold_products
from strata.plans.landing import typed_records
from strata.plans.silver import silver_addresses, silver_clients, silver_products
from strata.schemas import (
    ADDRESS_RECORDS,
    CLIENT_FIELDS,
    CLIENT_RECORDS,
    FEEDS,
    PRODUCT_RECORDS,
    SILVER_ADDRESSES,
    SILVER_PRODUCTS,
)
from strata.sinks.files import write_table
from strata.sources.landing import distinct_files, file_deliveries, json_records
from strata.workspace import fresh_folder

BRONZE = {"clients": ("client_records", CLIENT_RECORDS), "addresses": ("address_records", ADDRESS_RECORDS),
          "products": ("product_records", PRODUCT_RECORDS)}


class LayerError(RuntimeError):
    """A layer job failed on one table."""

    def __init__(self, layer: str, table: str, cause: Exception):
        super().__init__(f"{layer} layer failed on table {table!r}: {cause}")
        self.layer, self.table = layer, table


def table_path(lake_dir: str, layer: str, table: str) -> str:
    return f"{lake_dir.rstrip('/')}/{layer}/{table}"


def _store(df: DataFrame, path: str, layer: str, table: str, fmt: str = "parquet") -> None:
    try:
        write_table(df, path, fmt, "overwrite", table=f"{layer} {table}")
    except Exception as err:
        raise LayerError(layer, table, err) from err


def _read(spark: SparkSession, path: str, layer: str, table: str, schema=None, fmt: str = "parquet") -> DataFrame:
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path)
        df.schema  # resolve the relation now so a missing table fails here
        return df
    except Exception as err:
        raise LayerError(layer, table, err) from err


def stored_counts(spark: SparkSession, layer: str, tables: dict[str, str], fmt: dict[str, str] | None = None) -> DataFrame:
    """(table_name, row_count) of stored tables, counted from the stored files."""
    parts = []
    for name, path in tables.items():
        df = spark.read.format((fmt or {}).get(name, "parquet")).load(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_layer(spark: SparkSession, feed_dir: str, lake_dir: str) -> DataFrame:
    """Store the three feeds, read under their declared schemas, unfiltered as bronze Parquet."""
    paths = {}
    for name, (source, schema) in BRONZE.items():
        src = feeds.feed_path(feed_dir, source)
        dst = table_path(lake_dir, "bronze", name)
        if src.rstrip("/") == dst.rstrip("/"):
            raise ValueError(f"bronze {name}: target equals source {src}")
        df = _read(spark, src, "bronze", name, schema)
        _store(df, dst, "bronze", name)
        paths[name] = dst
    return stored_counts(spark, "bronze", paths)


def bronze_from_json(landed: DataFrame, lake_dir: str) -> DataFrame:
    """Store the landed JSON and JSON Lines files of the three feeds as bronze Parquet, replacing earlier
    contents, and report per table its rows, rows with a key, and list elements (coordinates or
    packages). Fields bind by exact name; missing or mistyped ones are null, and a document that
    does not parse gives one row of nulls. `silver_layer` runs on the result."""
    reports = []
    for name, (_, schema) in BRONZE.items():
        files = landed.where((F.col("feed") == name) & F.col("format").isin("json", "jsonl"))
        no_text = F.lit(None).cast("array<string>")
        records = json_records(distinct_files(files)).select(
            "*", F.lit("json").alias("kind"), no_text.alias("names"), no_text.alias("values")
        )
        path = table_path(lake_dir, "bronze", name)
        _store(typed_records(records, file_deliveries(files), name).select(*schema.fieldNames()), path, "bronze", name)
        key = FEEDS[name][1]
        lists = {"addresses": "coordinates", "products": "packages"}
        elements = F.coalesce(F.sum(F.array_size(lists[name])), F.lit(0)) if name in lists else F.lit(0)
        stored = _read(landed.sparkSession, path, "bronze", name, schema)
        reports.append(stored.agg(F.count(F.lit(1)).alias("row_count"), F.count(key).alias("keyed_rows"),
                                  elements.cast("bigint").alias("list_elements"))
                       .select(F.lit(name).alias("table_name"), "row_count", "keyed_rows", "list_elements"))
    return reduce(DataFrame.unionByName, reports)


def silver_layer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Refresh silver clients, addresses and products from stored bronze."""
    rules = {"clients": (silver_clients, CLIENT_RECORDS), "addresses": (silver_addresses, ADDRESS_RECORDS),
             "products": (silver_products, PRODUCT_RECORDS)}
    # Silver products are stored once with their random ids; gold reads these stored ids.
    paths = {}
    for name, (rule, schema) in rules.items():
        bronze = _read(spark, table_path(lake_dir, "bronze", name), "silver", name, schema)
        dst = table_path(lake_dir, "silver", name)
        _store(rule(bronze), dst, "silver", name)
        paths[name] = dst
    return stored_counts(spark, "silver", paths)


def gold_layer(spark: SparkSession, lake_dir: str, table_format: str = "parquet", min_stock: int = 1000) -> DataFrame:
    """Build gold clients_address (Parquet), products and packages (in `table_format`, for example
    'delta' where that connector is installed) from stored silver."""
    clients = _read(spark, table_path(lake_dir, "silver", "clients"), "gold", "clients_address", CLIENT_FIELDS)
    addresses = _read(spark, table_path(lake_dir, "silver", "addresses"), "gold", "clients_address", SILVER_ADDRESSES)
    paths = {"clients_address": table_path(lake_dir, "gold", "clients_address")}
    _store(gold_clients_address(clients, addresses), paths["clients_address"],
           "gold", "clients_address")
    products = _read(spark, table_path(lake_dir, "silver", "products"), "gold", "products", SILVER_PRODUCTS)
    for name, build in (("products", gold_products), ("packages", lambda s: gold_packages(s, min_stock))):
        paths[name] = table_path(lake_dir, "gold", name)
        _store(build(products), paths[name], "gold", name, table_format)
    return stored_counts(spark, "gold", paths, {"products": table_format, "packages": table_format})


def full_refresh(spark: SparkSession, feed_dir: str, lake_dir: str, table_format: str = "parquet") -> DataFrame:
    """Run bronze, silver and gold in order on one session; returns one row per stored table."""
    out = []
    for layer, run in (("bronze", lambda: bronze_layer(spark, feed_dir, lake_dir)),
                       ("silver", lambda: silver_layer(spark, lake_dir)),
                       ("gold", lambda: gold_layer(spark, lake_dir, table_format))):
        out.append(run().select(F.lit(layer).alias("layer"), "table_name", "row_count"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def run_bronze_layer(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """`bronze_layer` over the feed tables in `feed_dir`."""
    return bronze_layer(spark, feed_dir, lake_dir or fresh_folder(spark, "lake"))


def run_bronze_from_json(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """`bronze_from_json` over the landed files in `feed_dir`."""
    return bronze_from_json(feeds.landed_files(spark, feed_dir), lake_dir or fresh_folder(spark, "lake"))


def run_silver_layer(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver from a lake whose bronze is landed first when the lake is new."""
    lake = lake_dir or fresh_folder(spark, "lake")
    if lake_dir is None:
        bronze_layer(spark, feed_dir, lake)
    return silver_layer(spark, lake)


def run_gold_layer(spark: SparkSession, feed_dir: str, lake_dir: str | None = None,
                   table_format: str = "parquet") -> DataFrame:
    """Gold from a lake whose bronze and silver are built first when the lake is new."""
    lake = lake_dir or fresh_folder(spark, "lake")
    if lake_dir is None:
        bronze_layer(spark, feed_dir, lake)
        silver_layer(spark, lake)
    return gold_layer(spark, lake, table_format)


def run_full_refresh(spark: SparkSession, feed_dir: str, lake_dir: str | None = None,
                     table_format: str = "parquet") -> DataFrame:
    """`full_refresh` over the feed tables in `feed_dir`."""
    return full_refresh(spark, feed_dir, lake_dir or fresh_folder(spark, "lake"), table_format)


# SQL (DuckDB dialect) stating the same row counts over the feed tables.
BRONZE_LAYER_SQL = """
SELECT 'clients' AS table_name, count(*) AS row_count FROM client_records
UNION ALL SELECT 'addresses', count(*) FROM address_records
UNION ALL SELECT 'products', count(*) FROM product_records
"""
SILVER_LAYER_SQL = """
SELECT 'clients' AS table_name, count(*) AS row_count FROM client_records WHERE status = 'active'
UNION ALL SELECT 'addresses', count(*) FROM address_records
UNION ALL SELECT 'products', CAST(coalesce(sum(len(packages)), 0) AS BIGINT) FROM product_records
"""
GOLD_LAYER_SQL = """
SELECT 'clients_address' AS table_name, count(*) AS row_count
FROM address_records a LEFT JOIN (SELECT client_id FROM client_records WHERE status = 'active') c
  ON a.client_id = c.client_id
WHERE a.client_id IS NOT NULL
UNION ALL SELECT 'products', count(*) FROM product_records WHERE len(packages) >= 1
UNION ALL SELECT 'packages', count(*) FROM (
  SELECT DISTINCT p.itemNo, p.subitemNo FROM (SELECT unnest(packages) AS p FROM product_records))
"""
FULL_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, * FROM ({BRONZE_LAYER_SQL})
UNION ALL SELECT 'silver', * FROM ({SILVER_LAYER_SQL})
UNION ALL SELECT 'gold', * FROM ({GOLD_LAYER_SQL})
"""
