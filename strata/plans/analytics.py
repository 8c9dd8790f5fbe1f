"""Analytics over current state: package measures in common units, shipping loads, category and
district statistics, postcode and grid densities, address standardisation, coordinate and weight
imputation, and approximate counts and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import feeds
from strata.functions.numbers import NUMBER_PATTERN, is_finite, parse_float_text, strip_space, valid_lat_lon
from strata.functions.text import (
    clean_text,
    normalize_category,
    normalize_email,
    normalize_phone,
    normalize_postcode,
    normalize_state,
)
from strata.functions.units import LENGTH_TO_CM, VOLUME_TO_L, WEIGHT_TO_KG, convert
from strata.plans.current import (
    CURRENT_ADDRESSES_SQL,
    CURRENT_CLIENTS_SQL,
    CURRENT_PRODUCTS_SQL,
    current_addresses,
    current_clients,
    current_products,
)
from strata.operators.graph import linked_components
from strata.operators.neighbors import k_nearest
from strata.operators.skew import hot_keys, salted_join
from strata.plans.quality import package_elements
from strata.workspace import ensure_checkpoint_dir
from strata.plans.silver import LAT_SQL, LON_SQL, float_sql, strip_sql


def normalized_measures(pkg: Column) -> dict[str, Column]:
    """Width, height and length in cm, weight in kg and volume in litres of one package struct."""
    m = pkg["measurements"]
    d = m["dimensions"]
    return {
        "width_cm": convert(d["width"], d["unit"], LENGTH_TO_CM),
        "height_cm": convert(d["height"], d["unit"], LENGTH_TO_CM),
        "length_cm": convert(d["length"], d["unit"], LENGTH_TO_CM),
        "weight_kg": convert(m["weight"]["value"], m["weight"]["unit"], WEIGHT_TO_KG),
        "volume_l": convert(m["volume"]["value"], m["volume"]["unit"], VOLUME_TO_L),
    }


def package_units_normalized(products: DataFrame) -> DataFrame:
    """One row per non-null package element of every product row with its measures in cm, kg, l."""
    el = package_elements(products)
    pkg = F.col("pkg")
    return el.select(
        "id", "package_pos", pkg["itemNo"].alias("package_id"),
        *[c.alias(n) for n, c in normalized_measures(pkg).items()],
    )


def run_package_units_normalized(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`package_units_normalized` over the feed tables in `feed_dir`."""
    return package_units_normalized(feeds.products(spark, feed_dir))


def product_shipping_load(products: DataFrame) -> DataFrame:
    """Per current product: parcel count, item count, total weight and volume, and whether any
    element lacks a usable quantity or measure. Computed on the package array of each product row
    with higher-order functions, so no explode, shuffle or regroup is needed."""
    cur = current_products(products)
    els = F.filter(F.coalesce(F.col("packages"), F.array()), lambda p: p.isNotNull())
    measured = F.transform(
        els,
        lambda p: F.struct(
            p["quantity"].alias("q"),
            normalized_measures(p)["weight_kg"].alias("w"),
            normalized_measures(p)["volume_l"].alias("v"),
        ),
    )

    def total(field: str) -> Column:
        parts = F.filter(measured, lambda e: (e["q"] >= 1) & e[field].isNotNull())
        summed = F.aggregate(parts, F.lit(0.0), lambda acc, e: acc + e["q"].cast("double") * e[field])
        return F.when(F.size(parts) > 0, summed)

    counted = F.filter(measured, lambda e: e["q"] >= 1)
    return cur.select(
        "id",
        F.size(els).cast("int").alias("packages"),
        F.aggregate(counted, F.lit(0).cast("bigint"), lambda acc, e: acc + e["q"].cast("bigint")).alias("items"),
        total("w").alias("total_weight_kg"),
        total("v").alias("total_volume_l"),
        F.exists(measured, lambda e: e["q"].isNull() | (e["q"] < 1) | e["w"].isNull() | e["v"].isNull()).alias(
            "incomplete"
        ),
    )


def run_product_shipping_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`product_shipping_load` over the feed tables in `feed_dir`."""
    return product_shipping_load(feeds.products(spark, feed_dir))


def _valid_price() -> Column:
    p = F.col("price")
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def products_per_category(products: DataFrame) -> DataFrame:
    """Current products per normalised category with statistics over their positive prices."""
    cur = current_products(products)
    price = F.when(_valid_price(), F.col("price").cast("double"))
    return cur.groupBy(normalize_category(F.col("category")).alias("category")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count(price).alias("priced"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def run_products_per_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`products_per_category` over the feed tables in `feed_dir`."""
    return products_per_category(feeds.products(spark, feed_dir))


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first `n` rows by `order` with a 1-based `rank`. Spark keeps only the top `n` of each
    partition before merging, so only `n` rows per task move; the ranking window sees `n` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_package_items(products: DataFrame, n: int = 20) -> DataFrame:
    """The `n` catalogue items listed by the most current products, with their total quantity."""
    el = package_elements(current_products(products)).where(F.col("pkg.itemNo").isNotNull())
    counts = el.groupBy(F.col("pkg.itemNo").alias("package_id")).agg(
        F.count_distinct("id").alias("products"),
        F.sum(F.col("pkg.quantity").cast("bigint")).alias("total_quantity"),
    )
    ranked = top_n(counts, n, [F.desc("products"), F.asc("package_id")])
    return ranked.select("rank", "package_id", "products", "total_quantity")


def run_top_package_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`top_package_items` over the feed tables in `feed_dir`."""
    return top_package_items(feeds.products(spark, feed_dir))


def _typed_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumn("lat_f", parse_float_text(F.col("lat"), "float")).withColumn(
        "lon_f", parse_float_text(F.col("lon"), "float")
    )


def addresses_per_district(addresses: DataFrame) -> DataFrame:
    """Current addresses per (normalised state, city district): rows, distinct clients and rows with
    usable coordinates."""
    cur = _typed_coordinates(current_addresses(addresses))
    return cur.groupBy(normalize_state(F.col("state")).alias("state"), "city_district").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_distinct("client_id").alias("clients"),
        F.count(F.when(valid_lat_lon(F.col("lat_f"), F.col("lon_f")), 1)).alias("valid_coordinates"),
    )


def run_addresses_per_district(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`addresses_per_district` over the feed tables in `feed_dir`."""
    return addresses_per_district(feeds.addresses(spark, feed_dir))


def top_postcodes(addresses: DataFrame, n: int = 20) -> DataFrame:
    """The `n` normalised postcodes with the most current addresses."""
    pc = current_addresses(addresses).select(normalize_postcode(F.col("postcode")).alias("postcode"))
    counts = pc.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(F.count(F.lit(1)).alias("addresses"))
    return top_n(counts, n, [F.desc("addresses"), F.asc("postcode")]).select("rank", "postcode", "addresses")


def run_top_postcodes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`top_postcodes` over the feed tables in `feed_dir`."""
    return top_postcodes(feeds.addresses(spark, feed_dir))


def hot_clients(addresses: DataFrame, share: float = 0.01) -> DataFrame:
    """Client ids owning more than `share` of all address rows, the keys that skew joins and
    groupings. The total is one number counted first; the grouping is combined map-side."""
    total = addresses.count()
    counts = addresses.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > F.lit(share * total)).select(
        "client_id", "row_count", (F.col("row_count") / F.lit(float(total))).alias("share")
    )


def run_hot_clients(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`hot_clients` over the feed tables in `feed_dir`."""
    return hot_clients(feeds.addresses(spark, feed_dir))


def client_stop_counts(addresses: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client with current addresses: stops, locatable stops, distinct postcodes, and whether
    the client's newest version is active. The hub client's many stops are combined map-side; the
    join is between two tables that are unique per client."""
    cur = _typed_coordinates(current_addresses(addresses)).where(F.col("client_id").isNotNull())
    stops = cur.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(F.when(valid_lat_lon(F.col("lat_f"), F.col("lon_f")), 1)).alias("valid_stops"),
        F.count_distinct(normalize_postcode(F.col("postcode"))).alias("postcodes"),
    )
    active = current_clients(clients).where(F.col("status") == "active").select("client_id", F.lit(True).alias("a"))
    return stops.join(active, "client_id", "left").select(
        "client_id", "stops", "valid_stops", "postcodes", F.coalesce(F.col("a"), F.lit(False)).alias("is_active")
    )


def run_client_stop_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`client_stop_counts` over the feed tables in `feed_dir`."""
    return client_stop_counts(feeds.addresses(spark, feed_dir), feeds.clients(spark, feed_dir))


def geo_grid_density(addresses: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Current addresses and distinct clients per cell of a grid of `cell_degrees`."""
    cur = _typed_coordinates(current_addresses(addresses)).where(valid_lat_lon(F.col("lat_f"), F.col("lon_f")))
    scale = 1.0 / cell_degrees
    cells = cur.select(
        F.floor(F.col("lat_f").cast("double") * scale).cast("bigint").alias("cell_y"),
        F.floor(F.col("lon_f").cast("double") * scale).cast("bigint").alias("cell_x"),
        "client_id",
    )
    return cells.groupBy("cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("addresses"), F.count_distinct("client_id").alias("clients")
    )


def run_geo_grid_density(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`geo_grid_density` over the feed tables in `feed_dir`."""
    return geo_grid_density(feeds.addresses(spark, feed_dir))


SPAIN_NAMES = ["spain", "es", "españa"]


def _coordinate(text: Column, limit: float) -> Column:
    """Double from coordinate text, a single comma read as a decimal point; null unless finite
    and within `limit`. Written so each sub-expression is referenced at most twice, which keeps the
    expression small when the optimizer copies it into pushed-down filters."""
    t = F.regexp_replace(strip_space(text), r"^([^,]*),([^,]*)$", "$1.$2")
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) <= limit, v)


def standardize_addresses(current: DataFrame) -> DataFrame:
    """Clean, standardised address records: text trimmed with inner white space collapsed and empty
    text null, client id lower-cased, state upper-cased, a country code, a normalised postcode and
    double coordinates (a decimal comma accepted) that are null unless finite and in range."""
    return current.select(
        clean_text(F.col("address_id")).alias("address_id"),
        F.lower(clean_text(F.col("client_id"))).alias("client_id"),
        clean_text(F.col("road")).alias("road"),
        clean_text(F.col("house_number")).alias("house_number"),
        clean_text(F.col("city_district")).alias("city_district"),
        F.upper(clean_text(F.col("state"))).alias("state"),
        normalize_postcode(clean_text(F.col("postcode"))).alias("postcode"),
        F.when(F.lower(clean_text(F.col("country"))).isin(SPAIN_NAMES), F.lit("ES")).alias("country_code"),
        _coordinate(F.col("lat"), 90.0).alias("lat"),
        _coordinate(F.col("lon"), 180.0).alias("lon"),
    )


def address_standardize(addresses: DataFrame) -> DataFrame:
    """One standardised record per current address."""
    return standardize_addresses(current_addresses(addresses))


def run_address_standardize(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`address_standardize` over the feed tables in `feed_dir`."""
    return address_standardize(feeds.addresses(spark, feed_dir))


def client_duplicate_emails(clients: DataFrame) -> DataFrame:
    """Normalised email addresses used by two or more client ids."""
    rows = clients.where(F.col("client_id").isNotNull()).select("client_id", normalize_email(F.col("email")).alias("email"))
    return (
        rows.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct("client_id").alias("clients"), F.min("client_id").alias("first_client_id"))
        .where(F.col("clients") >= 2)
    )


def run_client_duplicate_emails(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`client_duplicate_emails` over the feed tables in `feed_dir`."""
    return client_duplicate_emails(feeds.clients(spark, feed_dir))


def duplicate_addresses_across_ids(addresses: DataFrame) -> DataFrame:
    """Places of one client recorded under two or more address ids: standardised client, road and
    house number (case-insensitive) and postcode all equal."""
    std = standardize_addresses(current_addresses(addresses))
    keys = ["client_id", "road", "house_number", "postcode"]
    std = std.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    return (
        std.groupBy("client_id", F.lower("road").alias("road"), F.lower("house_number").alias("house_number"), "postcode")
        .agg(F.count_distinct("address_id").alias("address_count"), F.min("address_id").alias("first_address_id"))
        .where(F.col("address_count") >= 2)
    )


def run_duplicate_addresses_across_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`duplicate_addresses_across_ids` over the feed tables in `feed_dir`."""
    return duplicate_addresses_across_ids(feeds.addresses(spark, feed_dir))


def address_coordinate_imputation(addresses: DataFrame) -> DataFrame:
    """Missing coordinates of standardised current addresses filled with the mean position of the
    addresses sharing their postcode (donors), with the donor count."""
    std = standardize_addresses(current_addresses(addresses))
    donors = (
        std.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.avg("lat").alias("d_lat"), F.avg("lon").alias("d_lon"), F.count(F.lit(1)).alias("donors"))
    )
    targets = std.where((F.col("lat").isNull() | F.col("lon").isNull()) & F.col("postcode").isNotNull())
    # Postcodes holding a large share of the addresses are found on the raw rows (a cheap column
    # scan) and salted in the join of targets to their donors.
    hot = hot_keys(addresses.select(normalize_postcode(clean_text(F.col("postcode"))).alias("postcode")), "postcode")
    return salted_join(targets.select("address_id", "postcode"), donors, "postcode", "left", hot=hot).select(
        "address_id", "postcode", F.col("d_lat").alias("lat"), F.col("d_lon").alias("lon"),
        F.coalesce(F.col("donors"), F.lit(0).cast("bigint")).alias("donors"),
    )


def run_address_coordinate_imputation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`address_coordinate_imputation` over the feed tables in `feed_dir`."""
    return address_coordinate_imputation(feeds.addresses(spark, feed_dir))


def approx_distinct_clients_by_state(addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct clients (HyperLogLog++, relative standard deviation
    `rsd`) per normalised state."""
    return addresses.groupBy(normalize_state(F.col("state")).alias("state")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("client_id", rsd).alias("approx_clients")
    )


def run_approx_distinct_clients_by_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`approx_distinct_clients_by_state` over the feed tables in `feed_dir`."""
    return approx_distinct_clients_by_state(feeds.addresses(spark, feed_dir))


def category_price_quantiles(products: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th-percentile positive price of current products per normalised category, from
    mergeable quantile sketches with rank error about 1/`accuracy` of the group size."""
    cur = current_products(products).where(_valid_price())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return cur.groupBy(normalize_category(F.col("category")).alias("category")).agg(
        F.count(F.lit(1)).alias("priced"), q.alias("q")
    ).select("category", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def run_category_price_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`category_price_quantiles` over the feed tables in `feed_dir`."""
    return category_price_quantiles(feeds.products(spark, feed_dir))


def fit_line(df: DataFrame, x: str, y: str) -> tuple[float | None, float | None]:
    """Ordinary least squares `y = a + b * x` over all rows, from one global aggregation whose
    partial results are merged across tasks; returns (a, b)."""
    row = df.agg(F.covar_samp(x, y).alias("cxy"), F.var_samp(x).alias("vx"), F.avg(x).alias("mx"), F.avg(y).alias("my")).first()
    if row is None or row["vx"] in (None, 0.0):
        return None, None
    b = row["cxy"] / row["vx"]
    return row["my"] - b * row["mx"], b


def package_weight_imputation(products: DataFrame) -> DataFrame:
    """Predicted weight of package elements lacking one, from a straight-line fit of weight on
    volume over the elements where both are known and positive."""
    el = package_units_normalized(products)
    train = el.where(is_finite(F.col("weight_kg")) & (F.col("weight_kg") > 0) & (F.col("volume_l") > 0)
                     & is_finite(F.col("volume_l")))
    a, b = fit_line(train, "volume_l", "weight_kg")
    pred = F.lit(a).cast("double") + F.lit(b).cast("double") * F.col("volume_l")
    return el.where(F.col("weight_kg").isNull() & F.col("volume_l").isNotNull()).select(
        "id", "package_pos", "package_id", "volume_l", pred.alias("predicted_weight_kg")
    )


def run_package_weight_imputation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`package_weight_imputation` over the feed tables in `feed_dir`."""
    return package_weight_imputation(feeds.products(spark, feed_dir))


# SQL (DuckDB dialect) stating the same results over the feed tables.
def _clean(col: str) -> str:
    return f"nullif(regexp_replace({strip_sql(col)}, '\\s+', ' ', 'g'), '')"


def _postcode(col: str) -> str:
    s = strip_sql(col)
    return f"CASE WHEN {s} = '' THEN NULL WHEN regexp_full_match({s}, '[0-9]{{4}}') THEN '0' || {s} ELSE {s} END"


def _factor(unit: str, table: dict[str, float]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v!r}" for k, v in table.items())
    return f"(CASE lower(trim({unit})) {whens} END)"


def _measures(p: str) -> dict[str, str]:
    d = f"{p}.measurements.dimensions"
    m = f"{p}.measurements"
    return {
        "width_cm": f"CAST({d}.width AS DOUBLE) * {_factor(d + '.unit', LENGTH_TO_CM)}",
        "height_cm": f"CAST({d}.height AS DOUBLE) * {_factor(d + '.unit', LENGTH_TO_CM)}",
        "length_cm": f"CAST({d}.length AS DOUBLE) * {_factor(d + '.unit', LENGTH_TO_CM)}",
        "weight_kg": f"CAST({m}.weight.value AS DOUBLE) * {_factor(m + '.weight.unit', WEIGHT_TO_KG)}",
        "volume_l": f"CAST({m}.volume.value AS DOUBLE) * {_factor(m + '.volume.unit', VOLUME_TO_L)}",
    }


def _lat_lon_ok(lat: str, lon: str) -> str:
    return (f"({lat} IS NOT NULL AND NOT isnan({lat}) AND NOT isinf({lat}) AND abs({lat}) <= 90 AND "
            f"{lon} IS NOT NULL AND NOT isnan({lon}) AND NOT isinf({lon}) AND abs({lon}) <= 180)")


PACKAGE_UNITS_NORMALIZED_SQL = f"""
WITH el AS (SELECT id, unnest(packages) AS p, generate_subscripts(packages, 1) - 1 AS pos FROM product_records)
SELECT id, CAST(pos AS INTEGER) AS package_pos, p.itemNo AS package_id,
       {', '.join(f'{v} AS {k}' for k, v in _measures('p').items())}
FROM el WHERE p IS NOT NULL
"""

PRODUCT_SHIPPING_LOAD_SQL = f"""
WITH p AS ({CURRENT_PRODUCTS_SQL}),
el AS (SELECT id, unnest(packages) AS e FROM p),
m AS (SELECT id, e.quantity AS q, {_measures('e')['weight_kg']} AS w, {_measures('e')['volume_l']} AS v
      FROM el WHERE e IS NOT NULL)
SELECT p.id, CAST(count(m.id) AS INTEGER) AS packages,
       CAST(coalesce(sum(CASE WHEN m.q >= 1 THEN m.q END), 0) AS BIGINT) AS items,
       sum(CASE WHEN m.q >= 1 AND m.w IS NOT NULL THEN m.q * m.w END) AS total_weight_kg,
       sum(CASE WHEN m.q >= 1 AND m.v IS NOT NULL THEN m.q * m.v END) AS total_volume_l,
       coalesce(bool_or(m.id IS NOT NULL AND (m.q IS NULL OR m.q < 1 OR m.w IS NULL OR m.v IS NULL)), false)
         AS incomplete
FROM p LEFT JOIN m ON p.id = m.id GROUP BY p.id
"""

PRODUCTS_PER_CATEGORY_SQL = f"""
WITH p AS ({CURRENT_PRODUCTS_SQL}),
q AS (SELECT lower({strip_sql('category')}) AS category,
             CASE WHEN price IS NOT NULL AND NOT isnan(price) AND price > 0 THEN CAST(price AS DOUBLE) END AS v FROM p)
SELECT category, count(*) AS products, count(v) AS priced, avg(v) AS avg_price, min(v) AS min_price,
       max(v) AS max_price
FROM q GROUP BY category
"""

TOP_PACKAGE_ITEMS_SQL = f"""
WITH p AS ({CURRENT_PRODUCTS_SQL}),
el AS (SELECT id, unnest(packages) AS e FROM p),
c AS (SELECT e.itemNo AS package_id, count(DISTINCT id) AS products, CAST(sum(e.quantity) AS BIGINT) AS total_quantity
      FROM el WHERE e IS NOT NULL AND e.itemNo IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY products DESC, package_id) AS INTEGER) AS rank, package_id, products,
       total_quantity
FROM c ORDER BY products DESC, package_id LIMIT 20
"""

ADDRESSES_PER_DISTRICT_SQL = f"""
WITH a AS (SELECT *, {LAT_SQL} AS la, {LON_SQL} AS lo FROM ({CURRENT_ADDRESSES_SQL}))
SELECT upper({strip_sql('state')}) AS state, city_district, count(*) AS addresses, count(DISTINCT client_id) AS clients,
       count(*) FILTER (WHERE {_lat_lon_ok('la', 'lo')}) AS valid_coordinates
FROM a GROUP BY 1, 2
"""

TOP_POSTCODES_SQL = f"""
WITH a AS (SELECT {_postcode('postcode')} AS postcode FROM ({CURRENT_ADDRESSES_SQL})),
c AS (SELECT postcode, count(*) AS addresses FROM a WHERE postcode IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY addresses DESC, postcode) AS INTEGER) AS rank, postcode, addresses
FROM c ORDER BY addresses DESC, postcode LIMIT 20
"""

HOT_CLIENTS_SQL = """
SELECT client_id, count(*) AS row_count, count(*) / (SELECT count(*) FROM address_records) AS share
FROM address_records WHERE client_id IS NOT NULL GROUP BY client_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM address_records)
"""

CLIENT_STOP_COUNTS_SQL = f"""
WITH a AS (SELECT *, {LAT_SQL} AS la, {LON_SQL} AS lo FROM ({CURRENT_ADDRESSES_SQL}) WHERE client_id IS NOT NULL),
act AS (SELECT client_id FROM ({CURRENT_CLIENTS_SQL}) WHERE status = 'active')
SELECT client_id, count(*) AS stops, count(*) FILTER (WHERE {_lat_lon_ok('la', 'lo')}) AS valid_stops,
       count(DISTINCT {_postcode('postcode')}) AS postcodes,
       client_id IN (SELECT client_id FROM act) AS is_active
FROM a GROUP BY client_id
"""

GEO_GRID_DENSITY_SQL = f"""
WITH a AS (SELECT client_id, {LAT_SQL} AS la, {LON_SQL} AS lo FROM ({CURRENT_ADDRESSES_SQL}))
SELECT CAST(floor(CAST(la AS DOUBLE) * 100.0) AS BIGINT) AS cell_y, CAST(floor(CAST(lo AS DOUBLE) * 100.0) AS BIGINT) AS cell_x,
       count(*) AS addresses, count(DISTINCT client_id) AS clients
FROM a WHERE {_lat_lon_ok('la', 'lo')} GROUP BY 1, 2
"""


def _coord_sql(col: str, limit: float) -> str:
    c = _clean(col)
    fixed = f"CASE WHEN length({c}) - length(replace({c}, ',', '')) = 1 THEN replace({c}, ',', '.') ELSE {c} END"
    v = float_sql(fixed, "DOUBLE")
    return f"CASE WHEN NOT isnan({v}) AND NOT isinf({v}) AND abs({v}) <= {limit} THEN {v} END"


ADDRESS_STANDARDIZE_SQL = f"""
SELECT {_clean('address_id')} AS address_id, lower({_clean('client_id')}) AS client_id, {_clean('road')} AS road,
       {_clean('house_number')} AS house_number, {_clean('city_district')} AS city_district,
       upper({_clean('state')}) AS state, {_postcode(_clean('postcode'))} AS postcode,
       CASE WHEN lower({_clean('country')}) IN ('spain', 'es', 'españa') THEN 'ES' END AS country_code,
       {_coord_sql('lat', 90.0)} AS lat, {_coord_sql('lon', 180.0)} AS lon
FROM ({CURRENT_ADDRESSES_SQL})
"""

CLIENT_DUPLICATE_EMAILS_SQL = f"""
WITH r AS (SELECT client_id, lower({strip_sql('email')}) AS email FROM client_records WHERE client_id IS NOT NULL)
SELECT email, count(DISTINCT client_id) AS clients, min(client_id) AS first_client_id
FROM r WHERE contains(email, '@') GROUP BY email HAVING count(DISTINCT client_id) >= 2
"""

DUPLICATE_ADDRESSES_ACROSS_IDS_SQL = f"""
WITH s AS ({ADDRESS_STANDARDIZE_SQL})
SELECT client_id, lower(road) AS road, lower(house_number) AS house_number, postcode,
       count(DISTINCT address_id) AS address_count, min(address_id) AS first_address_id
FROM s WHERE client_id IS NOT NULL AND road IS NOT NULL AND house_number IS NOT NULL AND postcode IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT address_id) >= 2
"""

ADDRESS_COORDINATE_IMPUTATION_SQL = f"""
WITH s AS ({ADDRESS_STANDARDIZE_SQL}),
d AS (SELECT postcode, avg(lat) AS lat, avg(lon) AS lon, count(*) AS donors FROM s
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND postcode IS NOT NULL GROUP BY postcode)
SELECT s.address_id, s.postcode, d.lat, d.lon, coalesce(d.donors, 0) AS donors
FROM s LEFT JOIN d ON s.postcode = d.postcode
WHERE (s.lat IS NULL OR s.lon IS NULL) AND s.postcode IS NOT NULL
"""

PACKAGE_WEIGHT_IMPUTATION_SQL = f"""
WITH el AS ({PACKAGE_UNITS_NORMALIZED_SQL}),
t AS (SELECT regr_intercept(weight_kg, volume_l) AS a, regr_slope(weight_kg, volume_l) AS b FROM el
      WHERE weight_kg IS NOT NULL AND NOT isnan(weight_kg) AND NOT isinf(weight_kg) AND weight_kg > 0
        AND volume_l > 0 AND NOT isinf(volume_l) AND NOT isnan(volume_l))
SELECT id, package_pos, package_id, volume_l, t.a + t.b * volume_l AS predicted_weight_kg
FROM el, t WHERE weight_kg IS NULL AND volume_l IS NOT NULL
"""


def identity_links(clients: DataFrame) -> DataFrame:
    """(client_id, link) rows: each non-null client id with its normalised email and phone."""
    rows = clients.where(F.col("client_id").isNotNull())
    emails = rows.select("client_id", F.concat(F.lit("email:"), normalize_email(F.col("email"))).alias("link"))
    phones = rows.select("client_id", F.concat(F.lit("phone:"), normalize_phone(F.col("phone_number"))).alias("link"))
    return emails.unionByName(phones).where(F.col("link").isNotNull())


def client_identity_clusters(clients: DataFrame) -> DataFrame:
    """Client ids of the same person, linked transitively through shared normalised emails or
    phone numbers: one row per client in a cluster of two or more, with the cluster's smallest
    client id and its size."""
    comps = linked_components(identity_links(clients), "client_id", "link")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return comps.join(sizes, "component").select(
        F.col("node").alias("client_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def run_client_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Identity clusters of the client feed in `feed_dir`; label rounds checkpoint to the session's folder."""
    ensure_checkpoint_dir(spark)
    return client_identity_clusters(feeds.clients(spark, feed_dir))


def nearest_addresses(addresses: DataFrame, k: int = 5) -> DataFrame:
    """For each standardised current address with coordinates and a city district, the `k`
    nearest other addresses of the same district by great-circle distance."""
    std = standardize_addresses(current_addresses(addresses)).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("city_district").isNotNull()
    )
    return k_nearest(std, "city_district", "address_id", "lat", "lon", k).select(
        "address_id", "rank", "neighbor_id", "distance_km"
    )


def run_nearest_addresses(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Five nearest addresses per current address of the feed in `feed_dir`; search rounds checkpoint."""
    ensure_checkpoint_dir(spark)
    return nearest_addresses(feeds.addresses(spark, feed_dir))
