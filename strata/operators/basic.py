"""Row-level helpers: exact filters and struct building. None of them shuffles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the literal exactly (case and spaces count); nulls are dropped.
    The comparison is pushed into Parquet and ORC scans."""
    return df.where(F.col(column) == F.lit(value))


def build_struct(fields: Mapping[str, str | Column]) -> Column:
    """A struct column from renamed fields; the struct itself is never null."""
    return F.struct(*[(F.col(p) if isinstance(p, str) else p).alias(n) for n, p in fields.items()])
