import csv
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.plans import exports, scans
from strata.schemas import GOLD_PRODUCTS


def test_json_lines_round_trip_is_exact(spark, odd, tmp_path):
    base = str(tmp_path / "p")
    back = exports.run_sink_json(spark, odd, base)
    stored = spark.read.schema(GOLD_PRODUCTS).parquet(f"{base}/gold_products")
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    lines = sum(1 for f in os.listdir(f"{base}/json") if f.endswith(".json")
                for _ in open(os.path.join(base, "json", f)))
    assert lines == stored.count()


def test_orc_round_trip_is_exact(spark, odd, tmp_path):
    from strata import feeds
    from strata.plans.silver import silver_addresses

    back = exports.run_sink_orc(spark, odd, str(tmp_path / "o"))
    want = silver_addresses(feeds.addresses(spark, odd))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_inferred_csv_and_json_reads(spark, odd, tmp_path):
    rows = pq.read_table(os.path.join(odd, "landed_files.parquet")).to_pylist()
    files = {r["file_id"]: r for r in rows}.values()
    csv_dir, json_dir = tmp_path / "csv", tmp_path / "json"
    expected_csv, expected_json, headers = 0, 0, set()
    for f in files:
        if f["format"] == "csv" and f["feed"] == "clients":
            d = csv_dir / f"file_id={f['file_id']}"
            d.mkdir(parents=True)
            (d / "body.csv").write_text(f["body"])
            parsed = [r for r in csv.reader(io.StringIO(f["body"])) if r]
            headers.update(parsed[0])
            expected_csv += len(parsed) - 1
        if f["format"] == "json":
            import json

            d = json_dir / f"file_id={f['file_id']}"
            d.mkdir(parents=True)
            (d / "body.json").write_text(f["body"])
            try:
                doc = json.loads(f["body"])
            except ValueError:
                continue
            expected_json += len(doc) if isinstance(doc, list) else 1
    got_csv = scans.read_csv_inferred(spark, str(csv_dir))
    assert got_csv.count() == expected_csv
    assert set(got_csv.columns) == headers | {"file_id"}
    got_json = scans.read_json_inferred(spark, str(json_dir))
    assert got_json.count() == expected_json
    assert "client_id" in got_json.columns and "packages" in got_json.columns
    assert got_json.where(F.col("record_no") < 0).count() == 0
    assert dict(got_json.dtypes)["packages"].startswith("array<struct<")


def test_inferred_csv_binds_columns_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("client_id,email\nc1,e1\n")
    (tmp_path / "b.csv").write_text("email,client_id\ne2,c2\n")
    got = scans.read_csv_inferred(spark, str(tmp_path)).select("client_id", "email").collect()
    assert sorted(map(tuple, got)) == [("c1", "e1"), ("c2", "e2")]


def test_catalog_table_rejects_empty_names_and_replaces_on_rerun(spark, sf0001, tmp_path):
    import pytest

    path = str(tmp_path / "clients_table")
    with pytest.raises(ValueError):
        exports.run_sink_catalog_table(spark, sf0001, path="", table_name="t_empty_path")
    with pytest.raises(ValueError):
        exports.run_sink_catalog_table(spark, sf0001, path=path, table_name="")
    assert not os.path.exists(path)
    first = exports.run_sink_catalog_table(spark, sf0001, path=path, table_name="clients_rerun").count()
    second = exports.run_sink_catalog_table(spark, sf0001, path=path, table_name="clients_rerun").count()
    assert first == second == spark.read.parquet(path).count()


def test_partitioned_table_sizes_match_sql(spark, sf001, tmp_path):
    from tests.compare import assert_same_rows

    df = exports.run_sink_partitioned_table(spark, sf001, str(tmp_path / "t"), "addresses_by_state_sf")
    assert_same_rows(df, sf001, exports.SINK_PARTITIONED_TABLE_SQL)


def test_client_json_read_under_declared_schema(spark, odd, tmp_path):
    import json

    rows = pq.read_table(os.path.join(odd, "landed_files.parquet")).to_pylist()
    expected = 0
    for f in {r["file_id"]: r for r in rows}.values():
        if f["format"] != "json":
            continue
        d = tmp_path / f"feed={f['feed']}" / f"file_id={f['file_id']}"
        d.mkdir(parents=True)
        (d / "body.json").write_text(f["body"])
        if f["feed"] == "clients":
            try:
                doc = json.loads(f["body"])
            except ValueError:
                expected += 1  # an unparseable document reads as one row of nulls
                continue
            expected += len(doc) if isinstance(doc, list) else 1
    got = scans.read_clients_json(spark, str(tmp_path))
    assert got.count() == expected
    assert got.columns[:11] == ["client_id", "first_name", "last_name", "email", "phone_number", "date_of_birth",
                                "gender", "occupation", "created_at", "updated_at", "status"]
