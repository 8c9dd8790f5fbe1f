"""Declared schemas of the landed feeds and of the silver and gold tables.

The feed schemas are the contract with the landing zone: readers apply them instead of inferring,
which saves an inference pass and makes a mistyped field come back as null instead of changing the
table's type. Declared `NOT NULL` fields are not enforced by file sources, so every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDING_COLUMNS = ["landed_at", "source_file"]

CLIENT_FIELDS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("updated_at", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

ADDRESS_FIELDS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("road", T.StringType()),
        T.StructField("house_number", T.StringType()),
        T.StructField("suburb", T.StringType()),
        T.StructField("city_district", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
    ]
)


def _value_unit(value_name: str = "value") -> T.StructType:
    return T.StructType([T.StructField(value_name, T.FloatType()), T.StructField("unit", T.StringType())])


PACKAGE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("typeName", T.StringType()),
        T.StructField("itemNo", T.StringType()),
        T.StructField("articleNumber", T.StringType()),
        T.StructField(
            "measurements",
            T.StructType(
                [
                    T.StructField(
                        "dimensions",
                        T.StructType(
                            [
                                T.StructField("width", T.FloatType()),
                                T.StructField("height", T.FloatType()),
                                T.StructField("length", T.FloatType()),
                                T.StructField("unit", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField("weight", _value_unit()),
                    T.StructField("volume", _value_unit()),
                ]
            ),
        ),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("subitemNo", T.IntegerType()),
    ]
)

PRODUCT_FIELDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.FloatType()),
        T.StructField("currency", T.StringType()),
        T.StructField("measurement_ensembled_text", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("packages", T.ArrayType(PACKAGE)),
    ]
)


def with_landing(fields: T.StructType) -> T.StructType:
    """Append the two landing columns every landed feed row carries."""
    return T.StructType(
        list(fields.fields)
        + [T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
    )


CLIENT_RECORDS = with_landing(CLIENT_FIELDS)
ADDRESS_RECORDS = with_landing(ADDRESS_FIELDS)
PRODUCT_RECORDS = with_landing(PRODUCT_FIELDS)

LANDED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PRODUCT_LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("package_types", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
    ]
)

FEED_TABLES = {
    "client_records": CLIENT_RECORDS,
    "address_records": ADDRESS_RECORDS,
    "product_records": PRODUCT_RECORDS,
    "landed_files": LANDED_FILES,
    "product_listings": PRODUCT_LISTINGS,
}

# Feed name in the landing zone -> (declared record fields, key field of a record).
FEEDS = {
    "clients": (CLIENT_FIELDS, "client_id"),
    "addresses": (ADDRESS_FIELDS, "address_id"),
    "products": (PRODUCT_FIELDS, "id"),
}

SILVER_ADDRESSES = T.StructType(
    [
        f if f.name not in ("lat", "lon") else T.StructField(f.name, T.FloatType())
        for f in ADDRESS_FIELDS.fields
    ]
)

COMPONENT = T.StructType(
    [
        T.StructField("package_id", T.StringType()),
        T.StructField("subpackage_id", T.IntegerType()),
        T.StructField("package_quantity", T.IntegerType()),
    ]
)

SILVER_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("width", T.FloatType()),
        T.StructField("height", T.FloatType()),
        T.StructField("length", T.FloatType()),
        T.StructField("weight", T.FloatType()),
        T.StructField("volume", T.FloatType()),
        T.StructField("package_quantity", T.IntegerType()),
        T.StructField("price", T.FloatType()),
        T.StructField("currency", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("product_components", COMPONENT),
        T.StructField("package_pos", T.IntegerType()),
    ]
)

GOLD_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("currency", T.StringType()),
        T.StructField("product_components", T.ArrayType(COMPONENT)),
    ]
)
