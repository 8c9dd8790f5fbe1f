"""Silver rules: active clients, typed coordinates, one row per product package.

All three are narrow projections and filters over the bronze rows: no shuffle, and the client
status filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.functions.numbers import parse_float_text
from strata.operators.basic import build_struct, filter_equals
from strata.schemas import ADDRESS_FIELDS, CLIENT_FIELDS

CLIENT_COLUMNS = CLIENT_FIELDS.fieldNames()
ADDRESS_COLUMNS = ADDRESS_FIELDS.fieldNames()


def silver_clients(clients: DataFrame) -> DataFrame:
    """Client rows whose status is exactly 'active' (case and spaces count), all versions and
    repeats kept, with the eleven client columns unchanged."""
    return filter_equals(clients, "status", "active").select(*CLIENT_COLUMNS)


def silver_address_value(name: str, value: Column) -> Column:
    """The silver value of the address column `name`: `lat` and `lon` as 32-bit floats, others unchanged."""
    return parse_float_text(value, "float") if name in ("lat", "lon") else value


def silver_addresses(addresses: DataFrame) -> DataFrame:
    """Every address row with `lat` and `lon` converted from text to 32-bit floats; text that is not
    a number becomes null, and no range check is made."""
    return addresses.select(
        *[silver_address_value(c, F.col(c)).alias(c) for c in ADDRESS_COLUMNS]
    )


def silver_products(products: DataFrame, stable_id_column: str | None = None, id_column: str | None = None) -> DataFrame:
    """One row per package element of each product row.

    `product_id` is 'prod-' plus a random UUID drawn once per product row, so a product's packages
    share it and identical rows get different ids; it is set in its own projection before the
    explode. With `stable_id_column`, the id is instead 'prod-' plus the MD5 of that column, which
    the caller guarantees unique and non-null; with `id_column`, that column is the id as it is.
    Products with null or empty `packages` give no rows;
    a null element gives a row of nulls. `package_pos` is the 0-based position in the array.
    """
    if id_column is not None:
        pid = F.col(id_column)
    elif stable_id_column is None:
        pid = F.concat(F.lit("prod-"), F.expr("uuid()"))
    else:
        pid = F.concat(F.lit("prod-"), F.md5(F.col(stable_id_column).cast("string")))
    with_id = products.select(pid.alias("product_id"), "category", "price", "currency", "url", "packages")
    exploded = with_id.select(
        "product_id", "category", "price", "currency", "url", F.posexplode("packages").alias("package_pos", "pkg")
    )
    m = "pkg.measurements"
    return exploded.select(
        "product_id",
        F.col("pkg.name").alias("name"),
        "category",
        F.col("pkg.typeName").alias("type_name"),
        F.col(f"{m}.dimensions.width").alias("width"),
        F.col(f"{m}.dimensions.height").alias("height"),
        F.col(f"{m}.dimensions.length").alias("length"),
        F.col(f"{m}.weight.value").alias("weight"),
        F.col(f"{m}.volume.value").alias("volume"),
        F.col("pkg.quantity").alias("package_quantity"),
        "price",
        "currency",
        "url",
        build_struct(
            {"package_id": "pkg.itemNo", "subpackage_id": "pkg.subitemNo", "package_quantity": "pkg.quantity"}
        ).alias("product_components"),
        F.col("package_pos").cast("int").alias("package_pos"),
    )


def run_silver_clients(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`silver_clients` over the feed tables in `feed_dir`."""
    return silver_clients(feeds.clients(spark, feed_dir))


def run_silver_addresses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`silver_addresses` over the feed tables in `feed_dir`."""
    return silver_addresses(feeds.addresses(spark, feed_dir))


def run_silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`silver_products` over the feed tables in `feed_dir`."""
    return silver_products(feeds.products(spark, feed_dir))


# SQL (DuckDB dialect) stating the same results over the feed tables.
SILVER_CLIENTS_SQL = f"""
SELECT {', '.join(CLIENT_COLUMNS)} FROM client_records WHERE status = 'active'
"""


def strip_sql(col: str) -> str:
    """DuckDB expression removing surrounding white space, as `strip_space` does."""
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def float_sql(col: str, sql_type: str = "FLOAT") -> str:
    """DuckDB expression converting number text as `parse_float_text` does."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    top = "3.4028235677973366e38" if sql_type == "FLOAT" else "1.7976931348623157e308"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN "
        f"CASE WHEN abs(CAST({t} AS DOUBLE)) > {top} "
        f"THEN CAST(CASE WHEN CAST({t} AS DOUBLE) > 0 THEN 'inf' ELSE '-inf' END AS {sql_type}) "
        f"ELSE CAST({t} AS {sql_type}) END "
        f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') THEN CAST({t} AS {sql_type}) "
        f"WHEN lower({t}) = 'nan' THEN CAST('nan' AS {sql_type}) END"
    )


LAT_SQL = float_sql("lat")
LON_SQL = float_sql("lon")

SILVER_ADDRESSES_SQL = f"""
SELECT client_id, address_id, neighborhood, coordinates, road, house_number, suburb, city_district,
       state, postcode, country, {LAT_SQL} AS lat, {LON_SQL} AS lon
FROM address_records
"""
