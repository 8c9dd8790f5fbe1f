"""Equi-joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key owning a third of a table makes
that task a third of the job. `hot_keys` finds the keys above a row share, with their counts, in
one aggregation that keeps a frequent-items sketch per task and merges the sketches; there can be
at most `1 / share` such keys, so the result is small by construction. `salted_join` then spreads
each hot key of the large side over a number of buckets that grows with the key's row count, by a
hash of the row (so a recomputed task salts the same way), and copies the matching rows of the
other side once per bucket. Rows of other keys join as usual, and adaptive execution can still pick
a broadcast join at run time when a side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, share: float = 0.01, tracked: int = 10_000) -> dict:
    """Non-null key values holding more than `share` of all rows of `df` (null-key rows count in the
    total), with their estimated row counts. One pass: the row count and a mergeable frequent-items
    sketch (`approx_top_k`, `tracked` items kept per task) are computed in the same aggregation. At
    most `1 / share` keys can qualify, so the result is bounded whatever the data size; a key's
    estimate only decides its number of salt buckets, never the join's result."""
    top = int(1 / share) + 1
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{key}`, {top}, {max(tracked, top)})").alias("top"),
    ).first()
    total = row["n"]
    return {t["item"]: t["count"] for t in (row["top"] or []) if t["item"] is not None and t["count"] > share * total}


def salted_join(large: DataFrame, small: DataFrame, key: str, how: str = "left", hot: dict | list | None = None,
                buckets: int = 32, share: float = 0.01, rows_per_bucket: int = 2_000_000,
                max_buckets: int = 8192) -> DataFrame:
    """`large.join(small, key, how)` for `how` in 'left' or 'inner', with the hot keys of `large`
    split over several tasks. `hot` maps hot keys to their row counts (each key then gets about
    `rows_per_bucket` rows per bucket, at least 2 and at most `max_buckets` buckets) or lists them
    (each gets `buckets` buckets); by default the hot keys are measured on `large`. Output columns:
    the key, then `large`'s other columns, then `small`'s; the same rows as the plain join."""
    if how not in ("left", "inner"):
        raise ValueError(f"salted_join supports 'left' and 'inner', not {how!r}")
    if hot is None:
        hot = hot_keys(large, key, share)
    if not hot:
        return large.join(small, key, how)
    if isinstance(hot, dict):
        counts = {k: min(max_buckets, max(2, -(-int(n) // rows_per_bucket))) for k, n in hot.items()}
    else:
        counts = {k: buckets for k in hot}
    pairs = []
    for k, n in counts.items():
        pairs += [F.lit(k), F.lit(n)]
    per_key = F.create_map(*pairs)[F.col(key)]
    salted_large = large.withColumn(
        SALT, F.when(per_key.isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), per_key)).otherwise(F.lit(0))
    )
    salted_small = small.withColumn(
        SALT, F.explode(F.when(per_key.isNotNull(), F.sequence(F.lit(0), per_key - 1)).otherwise(F.array(F.lit(0))))
    )
    return salted_large.join(salted_small, [key, SALT], how).drop(SALT)
