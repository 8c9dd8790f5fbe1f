"""Small made-up inputs for the semantics that are easy to get wrong."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.exports import csv_round_trip, partition_sizes, save_mode_outcomes
from strata.schemas import ADDRESS_FIELDS, CLIENT_FIELDS, PRODUCT_FIELDS
from strata.sinks.files import TableFormatUnavailable, write_table
from strata.sources.files import read_table


def clients(spark, rows):
    full = [tuple(r) + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, CLIENT_FIELDS)


def test_silver_clients_keeps_only_exact_active(spark):
    df = clients(spark, [("a", "x", "y", None, None, None, None, None, None, None, s)
                         for s in ["active", "Active", "inactive", None, " active "]])
    assert [r["status"] for r in silver.silver_clients(df).collect()] == ["active"]


def test_coordinate_text_conversion(spark):
    texts = [" 1.5 ", "", "abc", "1,5", "NaN", "1e40", "-1e40", "inf", "-Infinity", "1.5f", "0x1p3", "-NaN", None, "91.5"]
    df = spark.createDataFrame([(t,) for t in texts], "lat string")
    got = [r["v"] for r in df.select(silver.parse_float_text(F.col("lat"), "float").alias("v")).collect()]
    assert got[0] == 1.5
    assert got[1] is None and got[2] is None and got[3] is None
    assert math.isnan(got[4])
    assert got[5] == math.inf and got[6] == -math.inf and got[7] == math.inf and got[8] == -math.inf
    assert got[9] is None and got[10] is None and got[11] is None and got[12] is None
    assert got[13] == 91.5


def test_gold_join_keeps_unknown_and_multiplies_repeats(spark):
    cl = clients(spark, [("c1", "A", "B", None, None, None, None, None, None, None, "active"),
                         ("c1", "A2", "B", None, None, None, None, None, None, None, "active"),
                         ("c3", "C", "D", None, None, None, None, None, None, None, "active")])
    raw = [("c1", "a1"), ("c2", "a2"), (None, "a3")]
    addr = spark.createDataFrame([r + (None,) * 11 for r in raw], ADDRESS_FIELDS)
    out = gold.gold_clients_address(silver.silver_clients(cl), silver.silver_addresses(addr), hot=[])
    rows = sorted((r["client_id"], r["address_id"], r["first_name"]) for r in out.collect())
    assert rows == [("c1", "a1", "A"), ("c1", "a1", "A2"), ("c2", "a2", None)]
    assert out.columns == gold.GOLD_ADDRESS_COLUMNS


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", 1), (None, 2)], "k string, v int")
    small = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), ("cold", "c")], "k string, w string")
    from strata.operators.skew import salted_join

    plain = sorted(map(tuple, big.join(small, "k", "left").collect()), key=repr)
    listed = sorted(map(tuple, salted_join(big, small, "k", "left", hot=["hot"], buckets=8).collect()), key=repr)
    counted = sorted(map(tuple, salted_join(big, small, "k", "left", hot={"hot": 200}, rows_per_bucket=30).collect()),
                     key=repr)
    measured = sorted(map(tuple, salted_join(big, small, "k", "left", share=0.1).collect()), key=repr)
    assert listed == plain and counted == plain and measured == plain


def product_rows(spark, packages_list):
    rows = []
    for i, packages in enumerate(packages_list):
        rows.append((i, 10.0, "EUR", None, f"u{i}", f"P{i}", "cat", packages))
    return spark.createDataFrame(rows, PRODUCT_FIELDS)


def pkg(name, item, sub, qty=1, weight=1.0):
    return (name, "box", item, None, ((1.0, 2.0, 3.0, "cm"), (weight, "kg"), (4.0, "l")), qty, sub)


def test_silver_products_explode_rules(spark):
    df = product_rows(spark, [None, [], [None], [pkg("Top", "1", 1), pkg("Legs", "2", 2)]])
    out = silver.silver_products(df).collect()
    assert len(out) == 3
    nulls = [r for r in out if r["name"] is None]
    assert len(nulls) == 1 and nulls[0]["product_components"]["package_id"] is None
    desk = [r for r in out if r["name"] in ("Top", "Legs")]
    assert len({r["product_id"] for r in desk}) == 1
    assert desk[0]["product_id"].startswith("prod-")
    assert sorted((r["package_pos"], r["name"]) for r in desk) == [(0, "Top"), (1, "Legs")]


def test_identical_products_get_distinct_ids(spark):
    df = product_rows(spark, [[pkg("A", "1", 1)], [pkg("A", "1", 1)]]).withColumn("id", F.lit(1))
    ids = {r["product_id"] for r in silver.silver_products(df).collect()}
    assert len(ids) == 2


def test_gold_products_first_name_and_component_order(spark):
    df = product_rows(spark, [[pkg(None, "9", 1), pkg("B", "9", 1), pkg("C", "3", 2)]])
    out = gold.gold_products(silver.silver_products(df)).collect()
    assert len(out) == 1
    assert out[0]["name"] is None
    assert [(c["package_id"], c["subpackage_id"]) for c in out[0]["product_components"]] == [("9", 1), ("9", 1), ("3", 2)]


def test_gold_packages_survivor_and_order(spark):
    df = product_rows(spark, [[pkg("X", "9", 1, weight=2.0), pkg("X", "9", 1, weight=1.0), pkg("Y", "10", 1), None, None]])
    out = gold.gold_packages(silver.silver_products(df), min_stock=5).collect()
    assert [(r["package_id"], r["subpackage_id"]) for r in out] == [(None, None), ("10", 1), ("9", 1)]
    assert [r["weight"] for r in out if r["package_id"] == "9"] == [1.0]
    assert {r["stock_quantity"] for r in out} == {5}


def test_csv_round_trip_keeps_hard_text(spark, tmp_path):
    # Made-up client values holding commas, quotes, line breaks, outer spaces and accents.
    tricky = [("c1", 'a, "quoted"', "line\nbreak", "  spaced  ", "ñandú", dt.date(2024, 1, 2))]
    df = spark.createDataFrame(tricky, "client_id string, first_name string, last_name string, email string, "
                                       "phone_number string, date_of_birth date")
    df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                     for c, t in [(f.name, f.dataType.simpleString()) for f in CLIENT_FIELDS.fields]])
    back = csv_round_trip(spark, df, str(tmp_path / "csv")).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


def test_save_modes(spark, tmp_path):
    df = spark.range(3)
    out = {r["mode"]: (r["rows_after"], r["second_write_failed"]) for r in save_mode_outcomes(spark, df, str(tmp_path)).collect()}
    assert out == {"overwrite": (3, False), "append": (6, False), "ignore": (3, False), "error": (3, True)}


def test_partitioned_table_puts_null_in_default_partition(spark, tmp_path):
    df = spark.createDataFrame([("a", "S1"), ("b", None), ("c", "S1")], "x string, state string")
    sizes = {r["state"]: r["row_count"] for r in partition_sizes(spark, df, str(tmp_path / "t"), "edge_parts", "state").collect()}
    assert sizes == {"S1": 2, None: 1}
    assert any(p.startswith("state=__HIVE_DEFAULT_PARTITION__") for p in os.listdir(tmp_path / "t"))
    assert spark.table("edge_parts").columns[-1] == "state"


def test_json_lines_need_line_mode(spark, tmp_path):
    path = tmp_path / "clients.jsonl"
    path.write_text('{"client_id": "a"}\n{"client_id": "b"}\n')
    whole = read_table(spark, str(path), "json", CLIENT_FIELDS).collect()
    lines = read_table(spark, str(path), "json", CLIENT_FIELDS, {"multiLine": "false"}).collect()
    assert [r["client_id"] for r in whole] == ["a"]
    assert sorted(r["client_id"] for r in lines) == ["a", "b"]


def test_missing_table_format_names_the_table(spark, tmp_path):
    with pytest.raises(TableFormatUnavailable, match="gold products"):
        write_table(spark.range(1), str(tmp_path / "d"), "delta", table="gold products")


def test_writer_rejects_bad_arguments(spark):
    with pytest.raises(ValueError):
        write_table(spark.range(1), "", "parquet")
    with pytest.raises(ValueError):
        write_table(spark.range(1), "/tmp/x", "parquet", mode="merge")


def test_hot_keys_finds_only_keys_above_the_share(spark):
    from strata.operators.skew import hot_keys

    rows = [("hub",)] * 400 + [("mid",)] * 15 + [(f"c{i}",) for i in range(600)] + [(None,)] * 300
    hot = hot_keys(spark.createDataFrame(rows, "k string"), "k", share=0.01)
    assert set(hot) == {"hub", "mid"}
    assert hot["hub"] == 400
