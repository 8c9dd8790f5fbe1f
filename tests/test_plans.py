"""Physical plan checks: filters reach the scan, silver needs no shuffle, and no job evaluates
Python per row."""

import contextlib
import io

import pytest

from strata.plans import analytics, current, gold, quality, silver


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_status_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan(silver.run_silver_clients(spark, sf001))
    assert "EqualTo(status,active)" in text
    assert "Exchange" not in text


@pytest.mark.parametrize("job", [silver.run_silver_addresses, silver.run_silver_products])
def test_silver_has_no_shuffle(spark, sf001, job):
    assert "Exchange" not in plan(job(spark, sf001))


def test_silver_products_reads_only_needed_columns(spark, sf001):
    text = plan(silver.run_silver_products(spark, sf001))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "measurement_ensembled_text" not in scan and "landed_at" not in scan


JOBS = [
    silver.run_silver_clients, silver.run_silver_addresses, silver.run_silver_products,
    gold.run_gold_clients_address, current.run_gold_clients_address_current, current.run_gold_products_current,
    quality.run_orphan_addresses, quality.run_address_coordinate_quality, quality.run_package_measure_conflicts,
    analytics.run_product_shipping_load, analytics.run_address_standardize, analytics.run_top_postcodes,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_shipping_load_needs_only_the_upsert_shuffle(spark, sf001):
    text = plan(analytics.run_product_shipping_load(spark, sf001))
    assert text.count("Exchange hashpartitioning") <= 1


def test_gold_join_salts_the_hub_client(spark, sf001):
    from strata import feeds
    from strata.operators.skew import hot_keys

    hot = hot_keys(feeds.addresses(spark, sf001).select("client_id"), "client_id")
    assert hot, "the tables hold a delivery hub owning a large share of the addresses"
    text = plan(gold.run_gold_clients_address(spark, sf001))
    assert "_salt" in text and "pmod(xxhash64" in text


def test_merges_aggregate_instead_of_ranking(spark, sf001):
    text = plan(current.run_gold_clients_address_current(spark, sf001))
    assert "Window" not in text
    assert "partial_max" in text
