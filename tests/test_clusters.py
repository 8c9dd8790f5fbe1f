"""Identity clusters checked against a union-find over the same client rows."""

import os
import re

import pyarrow.parquet as pq
import pytest

from strata.operators import graph
from strata.operators.graph import connected_components, linked_components
from strata.plans import analytics


def _email(e):
    if e is None:
        return None
    e = re.sub(r"^\s+|\s+$", "", e).lower()
    return e if "@" in e else None


def _phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if d.startswith("0034"):
        d = d[4:]
    elif d.startswith("34") and len(d) == 11:
        d = d[2:]
    return d if len(d) >= 9 else None


def expected(feed_dir):
    rows = pq.read_table(os.path.join(feed_dir, "client_records.parquet")).to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        cid = r["client_id"]
        if cid is None:
            continue
        find(("c", cid))
        for key in (("e", _email(r["email"])), ("p", _phone(r["phone_number"]))):
            if key[1] is not None:
                union(("c", cid), key)
    groups = {}
    for node in list(parent):
        if node[0] == "c":
            groups.setdefault(find(node), []).append(node[1])
    out = set()
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, tables):
    feed_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got = {tuple(r) for r in analytics.run_client_identity_clusters(spark, feed_dir).collect()}
    assert got == expected(feed_dir)


def test_long_chain_collapses_to_smallest_id(spark):
    # Made-up chain a0 - a1 - ... - a39 where neighbours share one link.
    rows = [(f"n{i:02d}", f"l{i}") for i in range(40)] + [(f"n{i + 1:02d}", f"l{i}") for i in range(39)]
    edges = spark.createDataFrame(rows, "node string, link string")
    comps = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(comps.values()) == {"n00"}


def test_links_of_a_single_node_stay_out_of_the_rounds(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(graph, "connected_components", lambda edges, *names: seen.append(edges) or connected_components(edges, *names))
    # Made-up links: a and b share one, c has one of its own twice, d has none.
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "z"), ("c", "z"), ("d", None)]
    comps = linked_components(spark.createDataFrame(rows, "node string, link string"))
    assert {tuple(r) for r in comps.collect()} == {("a", "a"), ("b", "a")}
    assert seen[0].count() == 2


def test_settled_components_take_no_further_rounds(spark, monkeypatch):
    joined = []
    join = graph.salted_join
    monkeypatch.setattr(graph, "salted_join", lambda large, small, key, *a, **b: joined.append(key) or join(large, small, key, *a, **b))
    # Made-up links: a, b and c share one, d and e another.
    rows = [("a", "x"), ("b", "x"), ("c", "x"), ("d", "y"), ("e", "y")]
    comps = connected_components(spark.createDataFrame(rows, "node string, link string"))
    assert {tuple(r) for r in comps.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")}
    assert joined == ["link", "label", "link"]
    more = spark.createDataFrame([*rows, ("f", "y")], "node string, link string")
    assert {tuple(r) for r in connected_components(more, known=comps).collect()} == {*map(tuple, comps.collect()), ("f", "d")}
    bridged = spark.createDataFrame([*rows, ("c", "z"), ("e", "z")], "node string, link string")
    assert {r.component for r in connected_components(bridged, known=comps).collect()} == {"a"}
