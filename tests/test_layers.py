import os
import shutil

import pytest

from strata.plans import layers
from tests.compare import assert_same_rows


def test_full_refresh_counts_match_sql(spark, sf001, tmp_path):
    out = layers.full_refresh(spark, sf001, str(tmp_path / "lake"))
    assert_same_rows(out, sf001, layers.FULL_REFRESH_SQL)


def test_layers_rerun_replace_and_gold_reads_stored_ids(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(map(tuple, layers.full_refresh(spark, sf0001, lake).collect()))
    second = sorted(map(tuple, layers.full_refresh(spark, sf0001, lake).collect()))
    assert first == second
    layers.gold_layer(spark, lake)
    silver_ids = spark.read.parquet(f"{lake}/silver/products").select("product_id").distinct()
    gold_ids = spark.read.parquet(f"{lake}/gold/products").select("product_id")
    assert gold_ids.join(silver_ids, "product_id", "left_anti").count() == 0
    assert gold_ids.count() == gold_ids.distinct().count()


def test_failure_names_layer_and_table(spark, sf0001, tmp_path):
    feed_dir = tmp_path / "feeds"
    feed_dir.mkdir()
    for name in ("client_records", "address_records"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), feed_dir / f"{name}.parquet")
    lake = str(tmp_path / "lake")
    with pytest.raises(layers.LayerError) as err:
        layers.full_refresh(spark, str(feed_dir), lake)
    assert err.value.layer == "bronze" and err.value.table == "products"
    assert spark.read.parquet(f"{lake}/bronze/clients").count() > 0


def test_gold_in_missing_table_format_fails_naming_table(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    layers.bronze_layer(spark, sf0001, lake)
    layers.silver_layer(spark, lake)
    with pytest.raises(layers.LayerError, match="products"):
        layers.gold_layer(spark, lake, table_format="delta")
    assert spark.read.parquet(f"{lake}/gold/clients_address").count() > 0


def test_command_line_full_refresh_and_failure(spark, sf0001, tmp_path, capsys):
    from strata.__main__ import main

    assert main(["full-refresh", sf0001, str(tmp_path / "lake")]) == 0
    lines = [x for x in capsys.readouterr().out.splitlines() if x]
    assert len(lines) == 9 and lines[0].startswith("bronze\tclients\t")
    assert main(["incremental-silver", sf0001, str(tmp_path / "inc")]) == 0
    assert main(["bronze", str(tmp_path / "no-feeds"), str(tmp_path / "lake2")]) == 1


def test_bronze_from_json_files(spark, tmp_path):
    import datetime as dt

    from strata.plans import layers
    from strata.schemas import LANDED_FILES

    # Made-up files: an array, a broken document, JSON Lines with a blank line, and a repeated delivery.
    bodies = [("clients", "json", '[{"client_id": "c1", "status": "active"}, {"status": "active"}]'),
              ("clients", "json", '{"client_id": '),
              ("clients", "csv", "client_id\nc9\n"),
              ("addresses", "jsonl", '{"address_id": "a1", "coordinates": [1.5, null]}\n\n{"address_id": "a2", "coordinates": "1,2"}'),
              ("products", "json", '{"id": "7", "packages": [null, {"itemNo": "x"}]}')]
    at = dt.datetime(2026, 1, 1)
    rows = [(i, f"f{i}", feed, fmt, at, body) for i, (feed, fmt, body) in enumerate(bodies)]
    landed = spark.createDataFrame(rows + rows[:1], LANDED_FILES)
    got = {tuple(r) for r in layers.bronze_from_json(landed, str(tmp_path)).collect()}
    assert got == {("clients", 3, 1, 0), ("addresses", 2, 2, 2), ("products", 1, 0, 2)}
    silver = {tuple(r) for r in layers.silver_layer(spark, str(tmp_path)).collect()}
    assert silver == {("clients", 2), ("addresses", 2), ("products", 2)}
