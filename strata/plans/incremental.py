"""Incremental silver refresh driven by a committed high-water mark of landing times.

Each run reads the feed rows landed after the marks of the last committed run, applies the silver
rules to them and stores the results in a `run_id=<n>` partition of each silver table (dynamic
partition overwrite). Only then is the run committed: one row with its run id and the new per-feed
marks is written to the commit table. Readers see only committed runs, so a run that stops before
its commit leaves nothing visible; the next run gets the same run id, overwrites the partial
partitions and commits. After any sequence of runs and restarts the committed silver tables hold
every feed row exactly once.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import feeds
from strata.plans.silver import silver_addresses, silver_clients, silver_products
from strata.schemas import CLIENT_FIELDS, SILVER_ADDRESSES, SILVER_PRODUCTS

FEED_RULES = {
    "clients": ("client_records", silver_clients),
    "addresses": ("address_records", silver_addresses),
    "products": ("product_records", silver_products),
}
SILVER_SCHEMAS = {"clients": CLIENT_FIELDS, "addresses": SILVER_ADDRESSES, "products": SILVER_PRODUCTS}
RUN = "run_id"
#: Low bits of a run id that tell the attempts of one run apart.
ATTEMPT_BITS = 40
COMMITS_SCHEMA = "run_id long, clients timestamp, addresses timestamp, products timestamp"


def _commits(spark: SparkSession, lake_dir: str) -> DataFrame | None:
    try:
        df = spark.read.schema(COMMITS_SCHEMA).parquet(f"{lake_dir}/_commits")
        df.schema
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class StagedRun:
    run_id: int
    marks: dict


def last_commit(spark: SparkSession, lake_dir: str) -> tuple[int, dict]:
    """(run id, per-feed marks) of the latest committed run; (0, all None) before the first."""
    commits = _commits(spark, lake_dir)
    row = None if commits is None else commits.orderBy(F.desc(RUN)).limit(1).first()
    if row is None:
        return 0, {name: None for name in FEED_RULES}
    return row[RUN], {name: row[name] for name in FEED_RULES}


def stage_run(spark: SparkSession, feed_dir: str, lake_dir: str, landed_until=None) -> StagedRun:
    """Store the silver rows of every feed row landed after the committed marks (and, when given,
    not after `landed_until`) in the next run's partitions, without committing."""
    last_id, marks = last_commit(spark, lake_dir)
    # A new number for every attempt, above all committed ones: what a stopped run left is never read.
    run_id = ((last_id >> ATTEMPT_BITS) + 1 << ATTEMPT_BITS) + secrets.randbits(ATTEMPT_BITS)
    new_marks = {}
    for name, (table, rule) in FEED_RULES.items():
        rows = feeds.load_feed(spark, feed_dir, table)
        if marks[name] is not None:
            rows = rows.where(F.col("landed_at") > F.lit(marks[name]))
        if landed_until is not None:
            rows = rows.where(F.col("landed_at") <= F.lit(landed_until))
        newest = rows.agg(F.max("landed_at")).first()[0]
        new_marks[name] = newest if newest is not None else marks[name]
        (
            rule(rows).withColumn(RUN, F.lit(run_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN)
            .parquet(f"{lake_dir}/silver/{name}")
        )
    return StagedRun(run_id, new_marks)


def commit_run(spark: SparkSession, lake_dir: str, run: StagedRun) -> None:
    """Make a staged run visible by recording its run id and marks."""
    row = [(run.run_id, run.marks["clients"], run.marks["addresses"], run.marks["products"])]
    (
        spark.createDataFrame(row, COMMITS_SCHEMA)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN)
        .parquet(f"{lake_dir}/_commits")
    )


def refresh_silver(spark: SparkSession, feed_dir: str, lake_dir: str, landed_until=None) -> DataFrame:
    """Run one incremental refresh and return the committed silver tables' row counts."""
    commit_run(spark, lake_dir, stage_run(spark, feed_dir, lake_dir, landed_until))
    return committed_counts(spark, lake_dir)


def committed_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """A silver table as of the last committed run."""
    commits = _commits(spark, lake_dir)
    committed = (spark.createDataFrame([], COMMITS_SCHEMA) if commits is None else commits).select(RUN).distinct()
    schema = T.StructType(SILVER_SCHEMAS[name].fields + [T.StructField(RUN, T.LongType())])
    return spark.read.schema(schema).parquet(f"{lake_dir}/silver/{name}").join(committed, RUN, "left_semi").drop(RUN)


def committed_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    parts = [
        committed_table(spark, lake_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in FEED_RULES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
