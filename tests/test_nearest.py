"""Nearest addresses checked against a brute-force ranking of every pair in each district."""

import math
import os

import pytest

from strata.plans import analytics
import duckdb
from strata.plans.analytics import ADDRESS_STANDARDIZE_SQL

R = 6371.0088


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_nearest_addresses_match_brute_force(spark, tables):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW address_records AS SELECT * FROM read_parquet('{feed_dir}/address_records.parquet')")
    pts = con.execute(f"SELECT address_id, city_district, lat, lon FROM ({ADDRESS_STANDARDIZE_SQL}) "
                      "WHERE lat IS NOT NULL AND lon IS NOT NULL AND city_district IS NOT NULL").fetchall()
    by_d = {}
    for aid, d, la, lo in pts:
        by_d.setdefault(d, []).append((aid, la, lo))
    want = {}
    for members in by_d.values():
        for aid, la, lo in members:
            others = sorted((_hav((la, lo), (b[1], b[2])), b[0]) for b in members if b[0] != aid)
            for r, (dist, nid) in enumerate(others[:5], 1):
                want[(aid, r)] = (nid, dist)
    got = {(r["address_id"], r["rank"]): (r["neighbor_id"], r["distance_km"])
           for r in analytics.run_nearest_addresses(spark, feed_dir).collect()}
    assert got.keys() == want.keys()
    for key, (nid, dist) in want.items():
        g_nid, g_dist = got[key]
        assert math.isclose(g_dist, dist, rel_tol=1e-9, abs_tol=1e-9), key
        assert g_nid == nid or math.isclose(_hav_lookup(by_d, g_nid, key[0]), dist, rel_tol=1e-9), key


def _hav_lookup(by_d, nid, aid):
    coords = {a: (la, lo) for members in by_d.values() for a, la, lo in members}
    return _hav(coords[aid], coords[nid])
