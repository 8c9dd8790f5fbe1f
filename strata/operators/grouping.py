"""Grouping operators with defined results: ordered collection, smallest
surviving row, latest version per key.

They use aggregate functions with a partial (map-side) phase — `min`, `max`, `min_by` on a struct —
so a key that holds a large share of the rows is combined inside each map task before the
shuffle, and no group is ever gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_in_order(value: str | Column, position: str | Column) -> Column:
    """All values of the group ordered by position, duplicates and null structs kept."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(position) if isinstance(position, str) else position,
                                                  (F.col(value) if isinstance(value, str) else value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def smallest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (null keys form a group): the row whose `order` columns are smallest,
    compared left to right with nulls first. Other columns are not carried."""
    return df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_s")).select(*keys, *[F.col(f"_s.{c}").alias(c) for c in order])


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], null_keys: bool = False) -> DataFrame:
    """One row per key: the row with the greatest `rank` tuple (compared left to right, a null
    ranking below any value), ties broken by the greatest whole row compared column by column, so
    the result is the same on every run and for any partitioning. Rows with a null key are dropped
    unless `null_keys`."""
    cols = df.columns
    if not null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    ranked = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], F.struct(*cols).alias("_row"))
    return df.groupBy(*keys).agg(F.max(ranked).alias("_m")).select(*[F.col(f"_m._row.{c}").alias(c) for c in cols])
