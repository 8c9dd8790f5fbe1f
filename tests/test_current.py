from pyspark.sql import functions as F

from strata import feeds
from strata.plans import current
from tests.compare import assert_same_rows


def test_client_upsert_matches_sql(spark, sf001):
    assert_same_rows(current.run_client_upsert(spark, sf001), sf001, current.CURRENT_CLIENTS_SQL)


def test_client_upsert_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "cur")
    records = feeds.clients(spark, sf0001)
    first = current.merge_current(spark, records, path, "client_id", current.client_rank(), records.schema)
    before = sorted(map(tuple, first.table.collect()), key=repr)
    second = current.merge_current(spark, records, path, "client_id", current.client_rank(), records.schema)
    after = sorted(map(tuple, second.table.collect()), key=repr)
    assert after == before
    assert second.rejected_rows == records.where(F.col("client_id").isNull()).count()


def test_address_upsert_matches_sql(spark, sf001):
    assert_same_rows(current.run_address_upsert(spark, sf001), sf001, current.CURRENT_ADDRESSES_SQL)


def test_client_history_matches_sql(spark, sf001):
    assert_same_rows(current.run_client_history(spark, sf001), sf001, current.CLIENT_HISTORY_SQL)


def test_gold_clients_address_current_matches_sql(spark, sf001):
    df = current.run_gold_clients_address_current(spark, sf001)
    assert_same_rows(df, sf001, current.GOLD_CLIENTS_ADDRESS_CURRENT_SQL)
    assert df.count() == df.select("address_id").distinct().count()


def test_gold_products_current_matches_sql(spark, sf001):
    assert_same_rows(current.run_gold_products_current(spark, sf001), sf001, current.GOLD_PRODUCTS_CURRENT_SQL)


def test_silver_products_current_matches_sql(spark, sf001):
    assert_same_rows(current.run_silver_products_current(spark, sf001), sf001, current.SILVER_PRODUCTS_CURRENT_SQL)


def test_gold_packages_current_matches_sql_in_order(spark, sf001):
    assert_same_rows(current.run_gold_packages_current(spark, sf001), sf001, current.GOLD_PACKAGES_CURRENT_SQL,
                     ordered=True)


def test_address_history_matches_sql(spark, odd):
    assert_same_rows(current.run_address_history(spark, odd), odd, current.ADDRESS_HISTORY_SQL)
