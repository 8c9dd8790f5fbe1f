from pyspark.sql import functions as F

from strata.plans import gold, silver
from tests.compare import assert_same_rows


def test_silver_clients_matches_sql(spark, sf001):
    assert_same_rows(silver.run_silver_clients(spark, sf001), sf001, silver.SILVER_CLIENTS_SQL)


def test_silver_addresses_matches_sql(spark, sf001):
    assert_same_rows(silver.run_silver_addresses(spark, sf001), sf001, silver.SILVER_ADDRESSES_SQL)


def test_gold_clients_address_matches_sql(spark, sf001):
    assert_same_rows(gold.run_gold_clients_address(spark, sf001), sf001, gold.GOLD_CLIENTS_ADDRESS_SQL)


def test_gold_packages_matches_sql_in_order(spark, sf001):
    assert_same_rows(gold.run_gold_packages(spark, sf001), sf001, gold.GOLD_PACKAGES_SQL, ordered=True)


SILVER_PRODUCTS_NO_ID_SQL = """
WITH el AS (SELECT category, price, currency, url, unnest(packages) AS pkg,
                   generate_subscripts(packages, 1) - 1 AS pos FROM product_records)
SELECT pkg.name, category, pkg.typeName, pkg.measurements.dimensions.width, pkg.measurements.dimensions.height,
       pkg.measurements.dimensions.length, pkg.measurements.weight.value, pkg.measurements.volume.value,
       pkg.quantity, price, currency, url,
       {'package_id': pkg.itemNo, 'subpackage_id': pkg.subitemNo, 'package_quantity': pkg.quantity},
       CAST(pos AS INTEGER)
FROM el
"""

GOLD_PRODUCTS_NO_ID_SQL = """
SELECT packages[1].name, category, url, price, currency,
       list_transform(packages, lambda x: {'package_id': x.itemNo, 'subpackage_id': x.subitemNo,
                                            'package_quantity': x.quantity})
FROM product_records WHERE len(packages) >= 1
"""


def test_silver_products_match_sql_apart_from_ids(spark, odd):
    df = silver.run_silver_products(spark, odd)
    assert df.where(~F.col("product_id").rlike("^prod-[0-9a-f-]{36}$")).count() == 0
    assert_same_rows(df.drop("product_id"), odd, SILVER_PRODUCTS_NO_ID_SQL)


def test_gold_products_match_sql_apart_from_ids(spark, odd):
    df = gold.run_gold_products(spark, odd)
    assert df.select("product_id").distinct().count() == df.count()
    assert_same_rows(df.drop("product_id"), odd, GOLD_PRODUCTS_NO_ID_SQL)


def test_gold_invariants(spark, odd, tmp_path):
    from strata import feeds

    silver_rows = gold.store_silver_products(spark, odd, str(tmp_path / "silver"))
    products = gold.gold_products(silver_rows)
    assert products.select(F.sum(F.size("product_components"))).first()[0] == silver_rows.count()
    packages = gold.gold_packages(silver_rows)
    assert packages.count() == packages.select("package_id", "subpackage_id").distinct().count()
    stable_a = silver.silver_products(feeds.products(spark, odd).withColumn("k", F.concat_ws("|", "id", "landed_at",
                                                                                             "source_file", "url")),
                                      stable_id_column="k").drop("product_id")
    stable_b = silver.silver_products(feeds.products(spark, odd).repartition(7).withColumn(
        "k", F.concat_ws("|", "id", "landed_at", "source_file", "url")), stable_id_column="k").drop("product_id")
    assert stable_a.exceptAll(stable_b).count() == 0 and stable_b.exceptAll(stable_a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    from strata import feeds
    from strata.plans import current

    records = feeds.addresses(spark, odd)
    a = current.current_addresses(records)
    b = current.current_addresses(records.repartition(13, "source_file"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
