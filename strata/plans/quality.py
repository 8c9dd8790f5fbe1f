"""Data-quality jobs over the landed feeds: rule validation with quarantine tables, orphan and
missing relations, coordinate quality, measurement conflicts and price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import feeds
from strata.functions.numbers import is_finite, parse_float_text, strip_space
from strata.operators.rules import distinct_rows, failures_of_distinct, passing_rows, validate
from strata.operators.skew import hot_keys, salted_join
from strata.plans.current import CURRENT_CLIENTS_SQL, current_clients
from strata.plans.silver import LAT_SQL, LON_SQL, float_sql, strip_sql
from strata.schemas import ADDRESS_RECORDS, CLIENT_RECORDS, PRODUCT_RECORDS
from strata.sinks.files import write_table
from strata.workspace import fresh_folder


def _store_quarantine(spark: SparkSession, failures: DataFrame, name: str, quarantine_dir: str | None) -> DataFrame:
    path = quarantine_dir or fresh_folder(spark, f"quarantine-{name}")
    write_table(failures, path, "parquet", "overwrite", table=f"{name} quarantine")
    return spark.read.parquet(path)


def client_rules() -> dict[str, Column]:
    c = F.col
    return {
        "null_required": c("client_id").isNull() | c("first_name").isNull() | c("last_name").isNull(),
        "updated_before_created": c("updated_at") < c("created_at"),
        "born_after_created": c("date_of_birth") > c("created_at"),
    }


def client_validation(records: DataFrame) -> DataFrame:
    """Failed rules of every client row: required fields, date order, exact repeats."""
    return validate(records, client_rules(), ["client_id", "updated_at", "landed_at", "source_file"])


def run_client_validation(spark: SparkSession, feed_dir: str, quarantine_dir: str | None = None,
                          passed_dir: str | None = None) -> DataFrame:
    """Validate the client feed: store the failures in a quarantine table and pass the rows that
    fail nothing on to a table of validated rows; returns the stored failures."""
    records = feeds.clients(spark, feed_dir)
    passed = passing_rows(distinct_rows(records), client_rules())
    write_table(passed, passed_dir or fresh_folder(spark, "validated-clients"), "parquet", "overwrite",
                table="validated clients")
    return _store_quarantine(spark, client_validation(records), "clients", quarantine_dir)


def known_client_flag(addresses: DataFrame, clients: DataFrame, flag: str = "_known", hot: dict | None = None) -> DataFrame:
    """`addresses` with a boolean column that is true when its client_id equals a client_records
    client_id exactly. The distinct client ids are joined with hot address keys salted."""
    ids = clients.select("client_id").where(F.col("client_id").isNotNull()).distinct().withColumn(flag, F.lit(True))
    return salted_join(addresses, ids, "client_id", "left", hot=hot).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def address_validation(addresses: DataFrame, clients: DataFrame) -> DataFrame:
    """Failed rules of every address row: missing keys, unusable coordinates, unknown clients,
    exact repeats."""
    lat = parse_float_text(F.col("lat"), "float")
    lon = parse_float_text(F.col("lon"), "float")
    # Identical rows are grouped first, so the client lookup joins each distinct row once; the hot
    # client ids are measured on the raw key column.
    hot = hot_keys(addresses.select("client_id"), "client_id")
    flagged = known_client_flag(distinct_rows(addresses), clients, hot=hot)
    rules = {
        "null_required": F.col("client_id").isNull() | F.col("address_id").isNull(),
        "bad_lat": ~is_finite(lat) | (F.abs(lat) > 90),
        "bad_lon": ~is_finite(lon) | (F.abs(lon) > 180),
        "unknown_client": F.col("client_id").isNotNull() & ~F.col("_known"),
    }
    carry = ["address_id", "client_id", "landed_at", "source_file"]
    return failures_of_distinct(flagged, rules, carry)


def run_address_validation(spark: SparkSession, feed_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validate the address feed against the client feed and store the failures in a quarantine table."""
    failures = address_validation(feeds.addresses(spark, feed_dir), feeds.clients(spark, feed_dir))
    return _store_quarantine(spark, failures, "addresses", quarantine_dir)


def product_rules() -> dict[str, Column]:
    pk = F.col("packages")
    price = F.col("price")
    return {
        "no_packages": pk.isNull() | (F.size(pk) == 0),
        "null_package": F.exists(pk, lambda p: p.isNull()),
        "missing_item": F.exists(pk, lambda p: p.isNotNull() & p["itemNo"].isNull()),
        "bad_quantity": F.exists(pk, lambda p: p.isNotNull() & (p["quantity"].isNull() | (p["quantity"] < 1))),
        "bad_price": price.isNull() | F.isnan(price) | (price <= 0),
    }


def product_validation(records: DataFrame) -> DataFrame:
    """Failed rules of every product row: missing or null packages, missing items, bad
    quantities, bad prices, exact repeats (nested values included)."""
    return validate(records, product_rules(), ["id", "landed_at", "source_file"])


def run_product_validation(spark: SparkSession, feed_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """`_store_quarantine` over the feed tables in `feed_dir`."""
    return _store_quarantine(spark, product_validation(feeds.products(spark, feed_dir)), "products", quarantine_dir)


def _lower_trim(c: Column) -> Column:
    return F.lower(strip_space(c))


def orphan_addresses(addresses: DataFrame, clients: DataFrame) -> DataFrame:
    """Address rows whose non-null client_id matches no client id exactly, with the smallest client
    id equal to it after trimming and lower-casing both sides as a suggestion."""
    flagged = known_client_flag(addresses.select("address_id", "client_id", "landed_at"), clients)
    orphans = flagged.where(F.col("client_id").isNotNull() & ~F.col("_known")).drop("_known")
    suggestions = (
        clients.where(F.col("client_id").isNotNull())
        .groupBy(_lower_trim(F.col("client_id")).alias("_norm"))
        .agg(F.min("client_id").alias("near_match"))
    )
    hot = hot_keys(addresses.select(_lower_trim(F.col("client_id")).alias("_norm")), "_norm")
    return salted_join(orphans.withColumn("_norm", _lower_trim(F.col("client_id"))), suggestions, "_norm", "left",
                       hot=hot).select("address_id", "client_id", "near_match", "landed_at")


def run_orphan_addresses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`orphan_addresses` over the feed tables in `feed_dir`."""
    return orphan_addresses(feeds.addresses(spark, feed_dir), feeds.clients(spark, feed_dir))


def active_clients_without_address(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Current clients whose newest version is exactly 'active' and whose client_id appears in no
    address row. The address side is reduced to its distinct client ids first."""
    cur = current_clients(clients).where(F.col("status") == "active")
    owners = addresses.select("client_id").where(F.col("client_id").isNotNull()).distinct()
    return cur.join(owners, "client_id", "left_anti").select("client_id", "email", "updated_at", "landed_at")


def run_active_clients_without_address(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`active_clients_without_address` over the feed tables in `feed_dir`."""
    return active_clients_without_address(feeds.clients(spark, feed_dir), feeds.addresses(spark, feed_dir))


def coordinate_category(text: Column, limit: float) -> Column:
    """Kind of value in a text coordinate, first match wins."""
    value = parse_float_text(text, "float")
    stripped = strip_space(text)
    one_comma = (F.length(stripped) - F.length(F.regexp_replace(stripped, ",", ""))) == 1
    comma_value = parse_float_text(F.regexp_replace(stripped, ",", "."), "float")
    return (
        F.when(text.isNull(), "null")
        .when(stripped == "", "empty")
        .when(value.isNull() & one_comma & comma_value.isNotNull(), "decimal_comma")
        .when(value.isNull(), "other")
        .when(F.isnan(value), "nan")
        .when(F.abs(value) == F.lit(float("inf")), "infinite")
        .when(F.abs(value) > limit, "out_of_range")
        .when(value == 0, "zero")
        .when(stripped != text, "padded")
        .otherwise("valid")
    )


def address_coordinate_quality(addresses: DataFrame) -> DataFrame:
    """Row counts per (column, kind of value) of the text lat and lon columns."""
    kinds = F.array(
        F.struct(F.lit("lat").alias("column_name"), coordinate_category(F.col("lat"), 90.0).alias("category")),
        F.struct(F.lit("lon").alias("column_name"), coordinate_category(F.col("lon"), 180.0).alias("category")),
    )
    return (
        addresses.select(F.explode(kinds).alias("k"))
        .groupBy("k.column_name", "k.category")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def run_address_coordinate_quality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`address_coordinate_quality` over the feed tables in `feed_dir`."""
    return address_coordinate_quality(feeds.addresses(spark, feed_dir))


def _near(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= 0.0001


def coordinates_consistency(addresses: DataFrame) -> DataFrame:
    """Row counts per agreement category between the coordinates array and the text lat/lon."""
    lat = parse_float_text(F.col("lat"), "float").cast("double")
    lon = parse_float_text(F.col("lon"), "float").cast("double")
    c = F.col("coordinates")
    e1, e2 = F.try_element_at(c, F.lit(1)), F.try_element_at(c, F.lit(2))
    cat = (
        F.when(c.isNull(), "missing_array")
        .when(F.size(c) < 2, "short_array")
        .when(~is_finite(lat) | ~is_finite(lon), "missing_text")
        .when(_near(e1, lon) & _near(e2, lat), "lon_lat")
        .when(_near(e1, lat) & _near(e2, lon), "lat_lon")
        .otherwise("mismatch")
    )
    return addresses.select(cat.alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("row_count"))


def run_coordinates_consistency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`coordinates_consistency` over the feed tables in `feed_dir`."""
    return coordinates_consistency(feeds.addresses(spark, feed_dir))


MEASURES = ["width", "height", "length", "dim_unit", "weight", "weight_unit", "volume", "volume_unit"]


def package_elements(products: DataFrame) -> DataFrame:
    """One row per non-null package element with the product id and 0-based position."""
    return products.select("id", F.posexplode("packages").alias("package_pos", "pkg")).where(F.col("pkg").isNotNull())


def package_measure_conflicts(products: DataFrame) -> DataFrame:
    """Catalogue packages (itemNo, subitemNo) listed with more than one measurement tuple."""
    m = "pkg.measurements"
    el = package_elements(products).where(F.col("pkg.itemNo").isNotNull()).select(
        "id",
        F.col("pkg.itemNo").alias("package_id"),
        F.col("pkg.subitemNo").alias("subpackage_id"),
        F.struct(
            F.col(f"{m}.dimensions.width"), F.col(f"{m}.dimensions.height"), F.col(f"{m}.dimensions.length"),
            F.col(f"{m}.dimensions.unit"), F.col(f"{m}.weight.value").alias("w"), F.col(f"{m}.weight.unit").alias("wu"),
            F.col(f"{m}.volume.value").alias("v"), F.col(f"{m}.volume.unit").alias("vu"),
        ).alias("measure"),
    )
    return (
        el.groupBy("package_id", "subpackage_id")
        .agg(
            F.count_distinct("measure").alias("variants"),
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("id").alias("products"),
        )
        .where(F.col("variants") > 1)
    )


def run_package_measure_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`package_measure_conflicts` over the feed tables in `feed_dir`."""
    return package_measure_conflicts(feeds.products(spark, feed_dir))


def product_price_changes(products: DataFrame) -> DataFrame:
    """Products extracted at two or more distinct prices, with first, last and extreme prices."""
    priced = products.where(F.col("id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    return (
        priced.groupBy("id")
        .agg(
            F.min_by("price", F.struct("landed_at", "price")).alias("first_price"),
            F.max_by("price", F.struct("landed_at", "price")).alias("last_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("price").alias("distinct_prices"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("distinct_prices") >= 2)
    )


def run_product_price_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`product_price_changes` over the feed tables in `feed_dir`."""
    return product_price_changes(feeds.products(spark, feed_dir))


# SQL (DuckDB dialect) stating the same results over the feed tables.
CLIENT_ALL = ", ".join(CLIENT_RECORDS.fieldNames())
ADDRESS_ALL = ", ".join(ADDRESS_RECORDS.fieldNames())
PRODUCT_ALL = ", ".join(PRODUCT_RECORDS.fieldNames())

CLIENT_VALIDATION_SQL = f"""
SELECT client_id, updated_at, landed_at, source_file, 'null_required' AS rule FROM client_records
  WHERE client_id IS NULL OR first_name IS NULL OR last_name IS NULL
UNION ALL SELECT client_id, updated_at, landed_at, source_file, 'updated_before_created' FROM client_records
  WHERE updated_at < created_at
UNION ALL SELECT client_id, updated_at, landed_at, source_file, 'born_after_created' FROM client_records
  WHERE date_of_birth > created_at
UNION ALL SELECT client_id, updated_at, landed_at, source_file, 'duplicate_row' FROM (
  SELECT *, row_number() OVER (PARTITION BY {CLIENT_ALL}) AS rn FROM client_records) WHERE rn > 1
"""

ADDRESS_VALIDATION_SQL = f"""
WITH a AS (SELECT *, {LAT_SQL} AS lat_f, {LON_SQL} AS lon_f FROM address_records)
SELECT address_id, client_id, landed_at, source_file, 'null_required' AS rule FROM a
  WHERE client_id IS NULL OR address_id IS NULL
UNION ALL SELECT address_id, client_id, landed_at, source_file, 'bad_lat' FROM a
  WHERE lat_f IS NULL OR isnan(lat_f) OR isinf(lat_f) OR abs(lat_f) > 90
UNION ALL SELECT address_id, client_id, landed_at, source_file, 'bad_lon' FROM a
  WHERE lon_f IS NULL OR isnan(lon_f) OR isinf(lon_f) OR abs(lon_f) > 180
UNION ALL SELECT address_id, client_id, landed_at, source_file, 'unknown_client' FROM a
  WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client_records WHERE client_id IS NOT NULL)
UNION ALL SELECT address_id, client_id, landed_at, source_file, 'duplicate_row' FROM (
  SELECT *, row_number() OVER (PARTITION BY {ADDRESS_ALL}) AS rn FROM address_records) WHERE rn > 1
"""

PRODUCT_VALIDATION_SQL = f"""
SELECT id, landed_at, source_file, 'no_packages' AS rule FROM product_records
  WHERE packages IS NULL OR len(packages) = 0
UNION ALL SELECT id, landed_at, source_file, 'null_package' FROM product_records
  WHERE len(list_filter(packages, lambda p: p IS NULL)) > 0
UNION ALL SELECT id, landed_at, source_file, 'missing_item' FROM product_records
  WHERE len(list_filter(packages, lambda p: p IS NOT NULL AND p.itemNo IS NULL)) > 0
UNION ALL SELECT id, landed_at, source_file, 'bad_quantity' FROM product_records
  WHERE len(list_filter(packages, lambda p: p IS NOT NULL AND (p.quantity IS NULL OR p.quantity < 1))) > 0
UNION ALL SELECT id, landed_at, source_file, 'bad_price' FROM product_records
  WHERE price IS NULL OR isnan(price) OR price <= 0
UNION ALL SELECT id, landed_at, source_file, 'duplicate_row' FROM (
  SELECT *, row_number() OVER (PARTITION BY {PRODUCT_ALL}) AS rn FROM product_records) WHERE rn > 1
"""

ORPHAN_ADDRESSES_SQL = f"""
WITH s AS (SELECT lower({strip_sql('client_id')}) AS k, min(client_id) AS near_match FROM client_records
           WHERE client_id IS NOT NULL GROUP BY 1)
SELECT a.address_id, a.client_id, s.near_match, a.landed_at
FROM address_records a LEFT JOIN s ON lower({strip_sql('a.client_id')}) = s.k
WHERE a.client_id IS NOT NULL
  AND a.client_id NOT IN (SELECT client_id FROM client_records WHERE client_id IS NOT NULL)
"""

ACTIVE_CLIENTS_WITHOUT_ADDRESS_SQL = f"""
SELECT client_id, email, updated_at, landed_at FROM ({CURRENT_CLIENTS_SQL})
WHERE status = 'active'
  AND client_id NOT IN (SELECT client_id FROM address_records WHERE client_id IS NOT NULL)
"""


def _category_sql(col: str, limit: float) -> str:
    v = float_sql(col)
    s = strip_sql(col)
    comma = float_sql(f"replace({s}, ',', '.')")
    return f"""CASE WHEN {col} IS NULL THEN 'null'
      WHEN {s} = '' THEN 'empty'
      WHEN ({v}) IS NULL AND length({s}) - length(replace({s}, ',', '')) = 1 AND ({comma}) IS NOT NULL
        THEN 'decimal_comma'
      WHEN ({v}) IS NULL THEN 'other'
      WHEN isnan({v}) THEN 'nan'
      WHEN isinf({v}) THEN 'infinite'
      WHEN abs({v}) > {limit} THEN 'out_of_range'
      WHEN ({v}) = 0 THEN 'zero'
      WHEN {s} <> {col} THEN 'padded'
      ELSE 'valid' END"""


ADDRESS_COORDINATE_QUALITY_SQL = f"""
SELECT 'lat' AS column_name, {_category_sql('lat', 90.0)} AS category, count(*) AS row_count
FROM address_records GROUP BY 1, 2
UNION ALL
SELECT 'lon', {_category_sql('lon', 180.0)}, count(*) FROM address_records GROUP BY 1, 2
"""

COORDINATES_CONSISTENCY_SQL = f"""
WITH a AS (SELECT coordinates AS c, CAST({LAT_SQL} AS DOUBLE) AS la, CAST({LON_SQL} AS DOUBLE) AS lo
           FROM address_records)
SELECT CASE WHEN c IS NULL THEN 'missing_array'
            WHEN len(c) < 2 THEN 'short_array'
            WHEN la IS NULL OR lo IS NULL OR isnan(la) OR isnan(lo) OR isinf(la) OR isinf(lo) THEN 'missing_text'
            WHEN abs(c[1] - lo) <= 0.0001 AND abs(c[2] - la) <= 0.0001 THEN 'lon_lat'
            WHEN abs(c[1] - la) <= 0.0001 AND abs(c[2] - lo) <= 0.0001 THEN 'lat_lon'
            ELSE 'mismatch' END AS category,
       count(*) AS row_count
FROM a GROUP BY 1
"""

PACKAGE_MEASURE_CONFLICTS_SQL = """
WITH el AS (SELECT id, unnest(packages) AS p FROM product_records),
m AS (SELECT id, p.itemNo AS package_id, p.subitemNo AS subpackage_id,
             {'w': p.measurements.dimensions.width, 'h': p.measurements.dimensions.height,
              'l': p.measurements.dimensions.length, 'u': p.measurements.dimensions.unit,
              'wv': p.measurements.weight.value, 'wu': p.measurements.weight.unit,
              'vv': p.measurements.volume.value, 'vu': p.measurements.volume.unit} AS measure
      FROM el WHERE p IS NOT NULL AND p.itemNo IS NOT NULL)
SELECT package_id, subpackage_id, count(DISTINCT measure) AS variants, count(*) AS occurrences,
       count(DISTINCT id) AS products
FROM m GROUP BY 1, 2 HAVING count(DISTINCT measure) > 1
"""

PRODUCT_PRICE_CHANGES_SQL = """
SELECT id, first(price ORDER BY landed_at, price) AS first_price,
       first(price ORDER BY landed_at DESC, price DESC) AS last_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS distinct_prices,
       max(landed_at) AS last_landed_at
FROM product_records WHERE id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY id HAVING count(DISTINCT price) >= 2
"""


PROFILED_TABLES = {"client_records": CLIENT_RECORDS, "address_records": ADDRESS_RECORDS,
                   "product_records": PRODUCT_RECORDS}


def _sketch_input(df: DataFrame, column: str) -> Column:
    """A column as a sketchable value: strings and integers as they are, other types as text that
    is equal exactly when the values are (JSON for arrays and structs)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.StringType, T.LongType, T.IntegerType)):
        return F.col(column)
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.when(F.col(column).isNotNull(), F.to_json(F.col(column)))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(column))
    return F.col(column).cast("string")


def profile_table(df: DataFrame, table_name: str, approx_sketch_bits: int | None = None) -> DataFrame:
    """One row per top-level column: rows, nulls and distinct non-null values, exact or estimated
    with mergeable HyperLogLog sketches of 2^`approx_sketch_bits` buckets (about 0.8% relative
    error at 14 bits). All columns are profiled in one aggregation over one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"_n_{c}"))
        if approx_sketch_bits is None:
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d_{c}"))
        else:
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), approx_sketch_bits)).alias(f"_d_{c}"))
    wide = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col("_rows") - F.col(f"_n_{c}")).alias("null_count"),
                 F.col(f"_d_{c}").cast("bigint").alias("distinct"))
        for c in df.columns
    ])
    distinct_name = "distinct_count" if approx_sketch_bits is None else "approx_distinct"
    return wide.select(F.col("_rows").alias("row_count"), F.explode(per_column).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "row_count", "p.null_count",
        F.col("p.distinct").alias(distinct_name),
    )


def feed_profile(spark: SparkSession, feed_dir: str, approx_sketch_bits: int | None = None) -> DataFrame:
    out = None
    for table in PROFILED_TABLES:
        part = profile_table(feeds.load_feed(spark, feed_dir, table), table, approx_sketch_bits)
        out = part if out is None else out.unionByName(part)
    return out


def run_feed_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`feed_profile` over the feed tables in `feed_dir`."""
    return feed_profile(spark, feed_dir)


def run_feed_profile_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`feed_profile` over the feed tables in `feed_dir`."""
    return feed_profile(spark, feed_dir, approx_sketch_bits=14)


FEED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t, schema in PROFILED_TABLES.items()
    for c in schema.fieldNames()
)
