"""Current state of each feed: the newest version of every client, address and product, merged
into stored tables, plus the client version history and gold tables built over current state.

Picking the newest version is an aggregation (`max` of a struct of the ranking columns and the
row), not a window: it is combined map-side, so a key with many versions costs one partial row per
map task instead of one sort of all its rows in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import feeds
from strata.operators.grouping import latest_per_key
from strata.operators.skew import hot_keys
from strata.plans.gold import GOLD_ADDRESS_COLUMNS, gold_clients_address, gold_packages
from strata.plans.silver import ADDRESS_COLUMNS, CLIENT_COLUMNS, LAT_SQL, LON_SQL, silver_addresses, silver_products
from strata.schemas import ADDRESS_RECORDS, CLIENT_RECORDS, PRODUCT_RECORDS
from strata.sinks.files import write_table
from strata.sinks.keyed import merge_keyed, read_keyed
from strata.workspace import fresh_folder

CLIENT_RECORD_COLUMNS = CLIENT_COLUMNS + ["landed_at", "source_file"]
ADDRESS_CURRENT_COLUMNS = ["address_id"] + [c for c in ADDRESS_COLUMNS if c != "address_id"] + ["landed_at", "source_file"]


def client_rank() -> list[Column]:
    """Newest client version: latest updated_at (null lowest), then later landing, then greater
    source file, then greatest status."""
    return [F.col("updated_at"), F.col("landed_at"), F.col("source_file"), F.col("status")]


def address_rank() -> list[Column]:
    """Newest address version: latest landing, then greater source file, then greatest house number."""
    return [F.col("landed_at"), F.col("source_file"), F.col("house_number")]


def product_rank() -> list[Column]:
    """Newest product extraction: latest landing, then greater source file, then greatest price."""
    return [F.col("landed_at"), F.col("source_file"), F.col("price")]


def current_clients(records: DataFrame) -> DataFrame:
    """One row per non-null client_id (exact text): its newest version, with landing columns."""
    return latest_per_key(records.select(*CLIENT_RECORD_COLUMNS), ["client_id"], client_rank())


def current_addresses(records: DataFrame) -> DataFrame:
    """One row per non-null address_id: its latest landing, lat and lon still text."""
    return latest_per_key(records, ["address_id"], address_rank()).select(*ADDRESS_CURRENT_COLUMNS)


def current_products(records: DataFrame) -> DataFrame:
    """One row per non-null product id: its latest extraction."""
    return latest_per_key(records, ["id"], product_rank())


@dataclass
class MergeResult:
    table: DataFrame
    written_buckets: int
    rejected_rows: int


def merge_current(spark: SparkSession, incoming: DataFrame, path: str, key: str, rank: list[Column],
                  schema: StructType) -> MergeResult:
    """Merge `incoming` rows into the current-state table stored at `path`, keeping the newest
    version per key. Rows with a null key are rejected and counted. Only buckets of keys that change
    are written, so merging the same rows again writes nothing, and a merge that stops halfway leaves
    the table as it was. `read_keyed` reads the table."""
    rejected = incoming.where(F.col(key).isNull()).count()
    written = merge_keyed(spark, incoming, path, key, rank, schema)
    return MergeResult(read_keyed(spark, path, schema), written, rejected)


def run_client_upsert(spark: SparkSession, feed_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the client feed into a stored current-client table and return the stored rows."""
    path = table_dir or fresh_folder(spark, "current-clients")
    return merge_current(spark, feeds.clients(spark, feed_dir), path, "client_id", client_rank(), CLIENT_RECORDS).table


def run_address_upsert(spark: SparkSession, feed_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the address feed into a stored current-address table and return the stored rows."""
    path = table_dir or fresh_folder(spark, "current-addresses")
    stored = merge_current(spark, feeds.addresses(spark, feed_dir), path, "address_id", address_rank(), ADDRESS_RECORDS).table
    return stored.select(*ADDRESS_CURRENT_COLUMNS)


def run_product_upsert(spark: SparkSession, feed_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the product feed into a stored current-product table and return the stored rows."""
    path = table_dir or fresh_folder(spark, "current-products")
    return merge_current(spark, feeds.products(spark, feed_dir), path, "id", product_rank(), PRODUCT_RECORDS).table


HISTORY_COLUMNS = ["client_id", "valid_from", "valid_to", "is_current", "first_name", "last_name", "email",
                   "phone_number", "status", "landed_at"]


def client_history(records: DataFrame) -> DataFrame:
    """One row per client version (distinct client_id and updated_at), attributes from the row the
    upsert would pick, valid until the client's next updated_at; clients with no dated row get one
    undated current row. The window sorts one client's distinct version dates, not its rows."""
    rows = records.select(*CLIENT_RECORD_COLUMNS).where(F.col("client_id").isNotNull())
    dated = latest_per_key(rows.where(F.col("updated_at").isNotNull()), ["client_id", "updated_at"],
                           [F.col("landed_at"), F.col("source_file"), F.col("status")])
    nxt = F.lead("updated_at").over(Window.partitionBy("client_id").orderBy("updated_at"))
    versions = dated.select(
        "client_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        *[c for c in HISTORY_COLUMNS[4:]],
    ).withColumn("is_current", F.col("valid_to").isNull())
    undated = (
        current_clients(rows)
        .where(F.col("updated_at").isNull())
        .select("client_id", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                F.lit(True).alias("is_current"), *HISTORY_COLUMNS[4:])
    )
    return versions.select(*HISTORY_COLUMNS).unionByName(undated.select(*HISTORY_COLUMNS))


def run_client_history(spark: SparkSession, feed_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the client history and store it as a table replacing the earlier one."""
    path = table_dir or fresh_folder(spark, "client-history")
    write_table(client_history(feeds.clients(spark, feed_dir)), path, "parquet", "overwrite", table="client history")
    return spark.read.parquet(path)


def gold_clients_address_current(client_records: DataFrame, address_records: DataFrame) -> DataFrame:
    """Each current address with a client id once, with the current client's details when that
    client's newest version is exactly 'active', else null client columns."""
    active = current_clients(client_records).where(F.col("status") == "active").select(*CLIENT_COLUMNS)
    addrs = silver_addresses(current_addresses(address_records).select(*ADDRESS_COLUMNS))
    # Hot client ids are found on the raw rows (one cheap column scan) rather than on the merged
    # state, which would evaluate the merge again; salting a superset of the hot keys is harmless.
    hot = hot_keys(address_records.select("client_id"), "client_id")
    return gold_clients_address(active, addrs, hot=hot).select(*GOLD_ADDRESS_COLUMNS)


def run_gold_clients_address_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`gold_clients_address_current` over the feed tables in `feed_dir`."""
    return gold_clients_address_current(feeds.clients(spark, feed_dir), feeds.addresses(spark, feed_dir))


def gold_products_current(product_records: DataFrame) -> DataFrame:
    """One row per current product with at least one package element: 'prod-' plus the product
    number, the first element's name, and one component per element in array order. No explode
    and regroup: the array is mapped in place."""
    cur = current_products(product_records).where(F.size("packages") >= 1)
    comps = F.transform(
        "packages",
        lambda p: F.struct(p["itemNo"].alias("package_id"), p["subitemNo"].alias("subpackage_id"),
                           p["quantity"].alias("package_quantity")),
    )
    return cur.select(
        F.concat(F.lit("prod-"), F.col("id").cast("string")).alias("product_id"),
        F.try_element_at("packages", F.lit(1))["name"].alias("name"),
        "category", "url", "price", "currency",
        comps.alias("product_components"),
    )


def run_gold_products_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`gold_products_current` over the feed tables in `feed_dir`."""
    return gold_products_current(feeds.products(spark, feed_dir))


# SQL (DuckDB dialect) stating the same results over the feed tables.
CLIENT_ORDER_SQL = (
    "updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, source_file DESC NULLS LAST, status DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in CLIENT_RECORD_COLUMNS)
)
CURRENT_CLIENTS_SQL = f"""
SELECT {', '.join(CLIENT_RECORD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY {CLIENT_ORDER_SQL}) AS rn
  FROM client_records WHERE client_id IS NOT NULL) WHERE rn = 1
"""
ADDRESS_ORDER_SQL = (
    "landed_at DESC NULLS LAST, source_file DESC NULLS LAST, house_number DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ADDRESS_COLUMNS)
)
CURRENT_ADDRESSES_SQL = f"""
SELECT {', '.join(ADDRESS_CURRENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY address_id ORDER BY {ADDRESS_ORDER_SQL}) AS rn
  FROM address_records WHERE address_id IS NOT NULL) WHERE rn = 1
"""
PRODUCT_ORDER_SQL = "landed_at DESC NULLS LAST, source_file DESC NULLS LAST, price DESC NULLS LAST, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in PRODUCT_RECORDS.fieldNames()
)
CURRENT_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {PRODUCT_ORDER_SQL}) AS rn
  FROM product_records WHERE id IS NOT NULL) WHERE rn = 1
"""
CLIENT_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM client_records WHERE client_id IS NOT NULL),
dated AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id, updated_at ORDER BY {CLIENT_ORDER_SQL}) AS rn
                 FROM r WHERE updated_at IS NOT NULL) WHERE rn = 1),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY {CLIENT_ORDER_SQL}) AS rn FROM r)
        WHERE rn = 1)
SELECT client_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY client_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY client_id ORDER BY updated_at) IS NULL AS is_current,
       first_name, last_name, email, phone_number, status, landed_at
FROM dated
UNION ALL
SELECT client_id, NULL, NULL, TRUE, first_name, last_name, email, phone_number, status, landed_at
FROM cur WHERE updated_at IS NULL
"""
GOLD_CLIENTS_ADDRESS_CURRENT_SQL = f"""
WITH cc AS ({CURRENT_CLIENTS_SQL}),
c AS (SELECT * FROM cc WHERE status = 'active'),
a0 AS ({CURRENT_ADDRESSES_SQL}),
a AS (SELECT client_id, address_id, neighborhood, coordinates, road, house_number, suburb, city_district, state,
             postcode, country, {{lat}} AS lat, {{lon}} AS lon FROM a0)
SELECT a.client_id, {', '.join('c.' + x for x in CLIENT_COLUMNS if x != 'client_id')},
       {', '.join('a.' + x for x in ADDRESS_COLUMNS if x != 'client_id')}
FROM a LEFT JOIN c ON a.client_id = c.client_id WHERE a.client_id IS NOT NULL
""".replace("{lat}", LAT_SQL).replace("{lon}", LON_SQL)
GOLD_PRODUCTS_CURRENT_SQL = f"""
WITH p AS ({CURRENT_PRODUCTS_SQL})
SELECT 'prod-' || CAST(id AS VARCHAR) AS product_id, packages[1].name AS name, category, url, price, currency,
       list_transform(packages, lambda x: {{'package_id': x.itemNo, 'subpackage_id': x.subitemNo,
                                       'package_quantity': x.quantity}}) AS product_components
FROM p WHERE len(packages) >= 1
"""


def silver_products_current(product_records: DataFrame) -> DataFrame:
    """Silver product rows over current state: one row per package element of each current
    product, with the stable id 'prod-' plus the product number instead of a random one, so that
    re-runs give the same ids."""
    cur = current_products(product_records).withColumn("_pid", F.concat(F.lit("prod-"), F.col("id").cast("string")))
    return silver_products(cur, stable_id_column=None, id_column="_pid")


def run_silver_products_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`silver_products_current` over the feed tables in `feed_dir`."""
    return silver_products_current(feeds.products(spark, feed_dir))


def run_gold_packages_current(spark: SparkSession, feed_dir: str, min_stock: int = 1000) -> DataFrame:
    """The package catalogue built from the current products' package elements."""
    return gold_packages(silver_products_current(feeds.products(spark, feed_dir)), min_stock)


SILVER_PRODUCTS_CURRENT_SQL = f"""
WITH p AS ({CURRENT_PRODUCTS_SQL}),
el AS (SELECT id, category, price, currency, url, unnest(packages) AS pkg,
              generate_subscripts(packages, 1) - 1 AS pos FROM p)
SELECT 'prod-' || CAST(id AS VARCHAR) AS product_id, pkg.name AS name, category, pkg.typeName AS type_name,
       pkg.measurements.dimensions.width AS width, pkg.measurements.dimensions.height AS height,
       pkg.measurements.dimensions.length AS length, pkg.measurements.weight.value AS weight,
       pkg.measurements.volume.value AS volume, pkg.quantity AS package_quantity, price, currency, url,
       {{'package_id': pkg.itemNo, 'subpackage_id': pkg.subitemNo, 'package_quantity': pkg.quantity}}
         AS product_components,
       CAST(pos AS INTEGER) AS package_pos
FROM el
"""
GOLD_PACKAGES_CURRENT_SQL = f"""
WITH s AS ({SILVER_PRODUCTS_CURRENT_SQL}),
r AS (SELECT product_components.package_id AS package_id, product_components.subpackage_id AS subpackage_id,
             name, width, height, length, weight, volume,
             row_number() OVER (PARTITION BY product_components.package_id, product_components.subpackage_id
               ORDER BY name ASC NULLS FIRST, width ASC NULLS FIRST, height ASC NULLS FIRST, length ASC NULLS FIRST,
                        weight ASC NULLS FIRST, volume ASC NULLS FIRST) AS rn
      FROM s)
SELECT package_id, subpackage_id, name, width, height, length, weight, volume, CAST(1000 AS INTEGER) AS stock_quantity
FROM r WHERE rn = 1
ORDER BY package_id ASC NULLS FIRST, subpackage_id ASC NULLS FIRST
"""


ADDRESS_HISTORY_COLUMNS = ["address_id", "valid_from", "valid_to", "is_current", "client_id", "road", "house_number",
                           "postcode", "lat", "lon", "source_file"]


def address_history(records: DataFrame) -> DataFrame:
    """One row per address version: each distinct (address_id, landed_at), attributes from the row
    the address upsert would pick among that landing's rows, valid until the address's next landing,
    the latest flagged current. Versions are aggregated first, so the window sorts one address's
    landing times, not its rows."""
    versions = latest_per_key(records, ["address_id", "landed_at"], [F.col("source_file"), F.col("house_number")])
    nxt = F.lead("landed_at").over(Window.partitionBy("address_id").orderBy("landed_at"))
    return versions.select(
        "address_id", F.col("landed_at").alias("valid_from"), nxt.alias("valid_to"), "client_id", "road",
        "house_number", "postcode", "lat", "lon", "source_file",
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*ADDRESS_HISTORY_COLUMNS)


def run_address_history(spark: SparkSession, feed_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the address history and store it as a table replacing the earlier one."""
    path = table_dir or fresh_folder(spark, "address-history")
    write_table(address_history(feeds.addresses(spark, feed_dir)), path, "parquet", "overwrite", table="address history")
    return spark.read.parquet(path)


ADDRESS_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY address_id, landed_at ORDER BY source_file DESC NULLS LAST,
             house_number DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in ADDRESS_RECORDS.fieldNames())}) AS rn
    FROM address_records WHERE address_id IS NOT NULL) WHERE rn = 1)
SELECT address_id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY address_id ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY address_id ORDER BY landed_at) IS NULL AS is_current,
       client_id, road, house_number, postcode, lat, lon, source_file
FROM v
"""
