"""Order-insensitive comparison of a Spark result with DuckDB running SQL that states the expected result over the
same Parquet feed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["client_records", "address_records", "product_records", "landed_files"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(feed_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _coarse(v):
    if isinstance(v, float) and not math.isinf(v):
        return float(f"{v:.3g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(_coarse(row))


def assert_same_rows(df, feed_dir: str, sql: str, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(feed_dir, sql)
    if ordered:
        assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)), "ordered rows differ"
        return
    g, w = Counter(got), Counter(want)
    if g != w and len(got) == len(want):
        gs, ws = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
        if all(_close(a, b) for a, b in zip(gs, ws)):
            return
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert g == w, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
