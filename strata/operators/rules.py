"""Row validation: one output row per (input row, failed rule).

Rules are boolean column expressions evaluated in one projection; a rule whose expression is
null (for example a date comparison with a null date) does not fail. Identical rows are grouped
once (combined map-side): each distinct row is judged once and its failures are repeated by its
count, and a row present n times also yields n - 1 repeat failures. One scan and one shuffle serve
both, and a group of repeats is never ranked in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DUPLICATE_ROW = "duplicate_row"
#: Failures that are held at once while a row's failures are repeated.
REPEAT_BLOCK = 10_000


def _repeated(failures: DataFrame, times: str) -> DataFrame:
    """Each row of `failures` as often as its column `times` says (at least once), without that column."""
    blocks = failures.withColumn("_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(REPEAT_BLOCK).cast("long"))))
    left = F.least(F.col(times) - F.col("_at"), F.lit(REPEAT_BLOCK)).cast("int")
    return blocks.withColumn("_one", F.explode(F.array_repeat(F.lit(True), left))).drop(times, "_at", "_one")


def distinct_rows(df: DataFrame, count: str = "_n") -> DataFrame:
    """Each distinct row of `df` once, with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count))


def failures_of_distinct(rows: DataFrame, rules: Mapping[str, Column], carry: Sequence[str],
                         count: str = "_n") -> DataFrame:
    """Failures of rows counted by `distinct_rows`: rule failures repeated by each row's count,
    then n - 1 repeat failures for a row present n times."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    per_rule = rows.select(*carry, count, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule"))
    repeats = rows.where(F.col(count) > 1).select(*carry, (F.col(count) - 1).alias(count), F.lit(DUPLICATE_ROW).alias("rule"))
    return _repeated(per_rule, count).unionByName(_repeated(repeats, count))


def validate(df: DataFrame, rules: Mapping[str, Column], carry: Sequence[str]) -> DataFrame:
    """All failures of `df`: rule failures and repeat failures, from one grouping of its rows."""
    return failures_of_distinct(distinct_rows(df), rules, carry)


def passing_rows(rows: DataFrame, rules: Mapping[str, Column], count: str = "_n") -> DataFrame:
    """Rows counted by `distinct_rows` that fail no rule, each once (its other copies are the
    repeat failures), without the count."""
    cond = None
    for c in rules.values():
        failed = F.coalesce(c, F.lit(False))
        cond = failed if cond is None else cond | failed
    kept = rows if cond is None else rows.where(~cond)
    return kept.drop(count)
