import math
import os

import pytest

from strata.plans import analytics as an
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (an.run_package_units_normalized, an.PACKAGE_UNITS_NORMALIZED_SQL),
    (an.run_product_shipping_load, an.PRODUCT_SHIPPING_LOAD_SQL),
    (an.run_products_per_category, an.PRODUCTS_PER_CATEGORY_SQL),
    (an.run_top_package_items, an.TOP_PACKAGE_ITEMS_SQL),
    (an.run_addresses_per_district, an.ADDRESSES_PER_DISTRICT_SQL),
    (an.run_top_postcodes, an.TOP_POSTCODES_SQL),
    (an.run_hot_clients, an.HOT_CLIENTS_SQL),
    (an.run_client_stop_counts, an.CLIENT_STOP_COUNTS_SQL),
    (an.run_geo_grid_density, an.GEO_GRID_DENSITY_SQL),
    (an.run_address_standardize, an.ADDRESS_STANDARDIZE_SQL),
    (an.run_client_duplicate_emails, an.CLIENT_DUPLICATE_EMAILS_SQL),
    (an.run_duplicate_addresses_across_ids, an.DUPLICATE_ADDRESSES_ACROSS_IDS_SQL),
    (an.run_address_coordinate_imputation, an.ADDRESS_COORDINATE_IMPUTATION_SQL),
    (an.run_package_weight_imputation, an.PACKAGE_WEIGHT_IMPUTATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_analytics_job_matches_sql(spark, job, sql, tables):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same_rows(job(spark, feed_dir), feed_dir, sql)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_clients_within_bound(spark, tables):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got = {r["state"]: (r["rows"], r["approx_clients"]) for r in an.run_approx_distinct_clients_by_state(spark, feed_dir).collect()}
    exact = duck_rows(feed_dir, """
        SELECT upper(regexp_replace(state, '^\\s+|\\s+$', '', 'g')), count(*), count(DISTINCT client_id)
        FROM address_records GROUP BY 1""")
    assert len(got) == len(exact)
    for state, rows, n in exact:
        g_rows, g_n = got[state]
        assert g_rows == rows
        assert abs(g_n - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_category_price_quantiles_rank_bound(spark, tables):
    from strata.plans.current import CURRENT_PRODUCTS_SQL

    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got = an.run_category_price_quantiles(spark, feed_dir).collect()
    prices = {}
    for cat, price in duck_rows(feed_dir, f"""
            SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')), price FROM ({CURRENT_PRODUCTS_SQL})
            WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0"""):
        prices.setdefault(cat, []).append(price)
    assert len(got) == len(prices)
    for r in got:
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["priced"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if float(f"{x:.6g}") == float(f"{v:.6g}")]
            assert ranks, "quantile must be a price of the group"
            assert min(abs(k - target) for k in ranks) <= tol
