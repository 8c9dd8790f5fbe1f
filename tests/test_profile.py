import os

import pytest

from strata.plans import quality
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_profile_matches_sql(spark, tables):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same_rows(quality.run_feed_profile(spark, feed_dir), feed_dir, quality.FEED_PROFILE_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_profile_approx_within_bound(spark, tables):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    exact = {(t, c): (r, n, d) for t, c, r, n, d in duck_rows(feed_dir, quality.FEED_PROFILE_SQL)}
    got = quality.run_feed_profile_approx(spark, feed_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        r, n, d = exact[(row["table_name"], row["column_name"])]
        assert (row["row_count"], row["null_count"]) == (r, n)
        assert abs(row["approx_distinct"] - d) <= max(2, 0.05 * d), (row, d)
