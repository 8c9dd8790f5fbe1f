"""Erasing clients from every stored table that holds their data.

The tables are replaced together, in steps that can be repeated after a stop at any point:

1. the rows that stay are staged beside the tables, and then a list of what was staged;
2. the listed tables are emptied, and then listed as emptied;
3. the staged files are moved into their tables;
4. the first list is emptied, and then the second.

A run that finds tables listed finishes their replacement first. Until all tables are emptied the staged
rows are complete, and afterwards each staged file is either still there or in its table, so no stop loses
other clients' rows. Staged rows never include erased ones, so no copy of those is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import strip_space
from strata.plans.layers import table_path
from strata.sinks.files import write_table

#: The stored tables with a client_id.
CLIENT_TABLES = [("bronze", "clients"), ("bronze", "addresses"), ("silver", "clients"), ("silver", "addresses"), ("gold", "clients_address")]
STAGED = "layer string, table_name string"


def _staging(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/_erasure"


def client_key(client_id: Column) -> Column:
    """What requested and stored ids are compared by: no surrounding white space, lower case."""
    return F.lower(strip_space(client_id))


def _listed_tables(spark: SparkSession, lake_dir: str, step: str) -> list[tuple[str, str]]:
    """The tables listed as 'staged' or 'emptied' by a replacement that is not finished."""
    try:
        return [tuple(r) for r in spark.read.schema(STAGED).parquet(f"{_staging(lake_dir)}/{step}").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _list_tables(spark: SparkSession, lake_dir: str, step: str, tables: list[tuple[str, str]]) -> None:
    write_table(spark.createDataFrame(tables, STAGED).coalesce(1), f"{_staging(lake_dir)}/{step}")


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of the table in `source` to the table in `target`."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(path(source)):
        name = status.getPath().getName()
        if name.startswith("part-") and not fs.rename(status.getPath(), path(f"{target}/{name}")):
            raise OSError(f"cannot move {status.getPath()} to {target}")
    spark.catalog.refreshByPath(target)


def stage_erasure(spark: SparkSession, lake_dir: str, requests: DataFrame) -> dict[tuple[str, str], int]:
    """Stage the remaining rows of every table that holds a requested client; returns how many rows of
    each of the `CLIENT_TABLES` belong to requests."""
    keys = requests.select(client_key(F.col("client_id")).alias("_key")).where("_key is not null").distinct().checkpoint()
    removed = {}
    for layer, name in CLIENT_TABLES:
        stored = spark.read.parquet(table_path(lake_dir, layer, name)).withColumn("_key", client_key(F.col("client_id")))
        removed[layer, name] = stored.select("_key").join(keys, "_key", "left_semi").count()
        if removed[layer, name]:
            write_table(stored.join(keys, "_key", "left_anti").drop("_key"), f"{_staging(lake_dir)}/{layer}/{name}", table=f"staged {layer} {name}")
    staged = [table for table in CLIENT_TABLES if removed[table]]
    if staged:
        _list_tables(spark, lake_dir, "staged", staged)
    return removed


def finish_erasure(spark: SparkSession, lake_dir: str) -> None:
    """Replace the tables whose remaining rows are staged. Does nothing where nothing is staged."""
    staged = _listed_tables(spark, lake_dir, "staged")
    emptied = _listed_tables(spark, lake_dir, "emptied")
    if staged and not emptied:
        for layer, name in staged:
            path = table_path(lake_dir, layer, name)
            schema = spark.read.parquet(f"{_staging(lake_dir)}/{layer}/{name}").schema
            write_table(spark.createDataFrame([], schema), path, table=f"{layer} {name}")
        _list_tables(spark, lake_dir, "emptied", staged)
        emptied = staged
    for layer, name in staged:
        _move_files(spark, f"{_staging(lake_dir)}/{layer}/{name}", table_path(lake_dir, layer, name))
    if staged:
        _list_tables(spark, lake_dir, "staged", [])
    if emptied:
        _list_tables(spark, lake_dir, "emptied", [])


def erase_clients(spark: SparkSession, lake_dir: str, requests: DataFrame) -> DataFrame:
    """Remove every stored row of the clients in `requests` (client_id) from the bronze, silver and gold
    tables in `lake_dir`, and report (layer, table_name, removed_rows, kept_rows) per table.

    Ids are compared without case and surrounding white space; null matches nothing. All other rows stay as
    they are, repeats included, so silver and gold are what they would be if refreshed from the remaining
    bronze rows. Tables without a requested client are not rewritten, and a repeated request removes
    nothing. After a stopped run, run it again before any other job writes to the lake.
    """
    finish_erasure(spark, lake_dir)
    removed = stage_erasure(spark, lake_dir, requests)
    finish_erasure(spark, lake_dir)
    reports = []
    for (layer, name), rows in removed.items():
        kept = spark.read.parquet(table_path(lake_dir, layer, name)).agg(F.count(F.lit(1)).alias("kept_rows"))
        reports.append(kept.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(rows).cast("long").alias("removed_rows"), "kept_rows"))
    return reduce(DataFrame.unionByName, reports)


# SQL (DuckDB dialect) stating the same report over the feeds, for requests by all suspended clients.
# {current_clients} stands for the current client table.
CLIENT_ERASURE_SQL = """
WITH requested AS (
  SELECT DISTINCT lower(regexp_replace(client_id, '^\\s+|\\s+$', '', 'g')) AS k FROM ({current_clients}) WHERE status = 'suspended'
),
c AS (SELECT *, coalesce(lower(regexp_replace(client_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT k FROM requested), false) AS gone FROM client_records),
a AS (SELECT *, coalesce(lower(regexp_replace(client_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT k FROM requested), false) AS gone FROM address_records),
g AS (SELECT a.gone FROM a LEFT JOIN (SELECT client_id FROM c WHERE status = 'active') x ON a.client_id = x.client_id WHERE a.client_id IS NOT NULL)
SELECT 'bronze' AS layer, 'clients' AS table_name, count(*) FILTER (gone) AS removed_rows, count(*) FILTER (NOT gone) AS kept_rows FROM c
UNION ALL SELECT 'bronze', 'addresses', count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM a
UNION ALL SELECT 'silver', 'clients', count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM c WHERE status = 'active'
UNION ALL SELECT 'silver', 'addresses', count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM a
UNION ALL SELECT 'gold', 'clients_address', count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM g
"""
