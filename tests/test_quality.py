import pytest
from pyspark.sql import functions as F

from strata.operators import rules
from strata.plans import quality
from tests.compare import assert_same_rows

CASES = [
    (quality.run_client_validation, quality.CLIENT_VALIDATION_SQL),
    (quality.run_address_validation, quality.ADDRESS_VALIDATION_SQL),
    (quality.run_product_validation, quality.PRODUCT_VALIDATION_SQL),
    (quality.run_orphan_addresses, quality.ORPHAN_ADDRESSES_SQL),
    (quality.run_active_clients_without_address, quality.ACTIVE_CLIENTS_WITHOUT_ADDRESS_SQL),
    (quality.run_address_coordinate_quality, quality.ADDRESS_COORDINATE_QUALITY_SQL),
    (quality.run_coordinates_consistency, quality.COORDINATES_CONSISTENCY_SQL),
    (quality.run_package_measure_conflicts, quality.PACKAGE_MEASURE_CONFLICTS_SQL),
    (quality.run_product_price_changes, quality.PRODUCT_PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quality_job_matches_sql(spark, job, sql, tables):
    import os

    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same_rows(job(spark, feed_dir), feed_dir, sql)


def test_client_validation_passes_on_clean_rows(spark, odd, tmp_path):
    from tests.compare import assert_same_rows

    quality.run_client_validation(spark, odd, str(tmp_path / "q"), str(tmp_path / "ok"))
    passed = spark.read.parquet(str(tmp_path / "ok"))
    assert_same_rows(passed, odd, """
        SELECT DISTINCT * FROM client_records
        WHERE client_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
          AND NOT coalesce(updated_at < created_at, false) AND NOT coalesce(date_of_birth > created_at, false)""")


def test_failures_repeat_as_often_as_their_row(spark):
    rows = spark.range(25_001).select(F.lit("a").alias("k")).unionByName(spark.createDataFrame([("b",), ("c",)], "k string"))
    found = rules.validate(rows, {"is_a": F.col("k") == "a", "is_b": F.col("k") == "b"}, ["k"])
    counts = {(r.k, r.rule): r["count"] for r in found.groupBy("k", "rule").count().collect()}
    assert counts == {("a", "is_a"): 25_001, ("a", "duplicate_row"): 25_000, ("b", "is_b"): 1}
