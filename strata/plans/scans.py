"""Readers for feed files stored in a landing or export folder."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from strata.schemas import ADDRESS_RECORDS, CLIENT_FIELDS
from strata.sources.files import read_table


def read_addresses_orc(spark: SparkSession, path: str) -> DataFrame:
    """Address records stored as ORC, read under the declared address schema with landing columns."""
    return read_table(spark, path, "orc", ADDRESS_RECORDS)


def files_by_header(spark: SparkSession, folder: str) -> list[list[str]]:
    """Paths of the CSV files under `folder`, grouped by their header line."""
    lines = spark.read.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.where(F.col("file_block_start") == 0).withColumn("line_no", F.monotonically_increasing_id())
    headers = lines.groupBy("file_path").agg(F.min_by("value", "line_no").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("paths")).orderBy("header")
    return [row["paths"] for row in groups.collect()]


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with column names from each file's own header and column types inferred from the
    values; a column whose type differs between headers is text. Partition folders such as
    `file_id=...` become columns. With no files there is nothing to infer from, and the result has
    no rows and no columns."""
    try:
        groups = files_by_header(spark, folder)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            groups = []
        else:
            raise
    parts = [read_table(spark, paths, "csv", options={"basePath": folder}) for paths in groups]
    if not parts:
        return spark.createDataFrame([], T.StructType([]))
    types = {}
    for part in parts:
        for name, kind in part.dtypes:
            types[name] = kind if types.get(name, kind) == kind else "string"
    parts = [part.select(*[F.col(f"`{name}`").cast(types[name]).alias(name) for name in part.columns]) for part in parts]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)


def json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per JSON record of whole-file documents under `folder` as a VARIANT column `v`
    (an array document gives one row per element), with the partition columns of the folder."""
    docs = read_table(spark, folder, "json", options={"singleVariantColumn": "doc"})
    items = F.when(
        F.schema_of_variant("doc").startswith("ARRAY"), F.expr("try_variant_get(doc, '$', 'array<variant>')")
    ).otherwise(F.array(F.col("doc")))
    keep = [c for c in docs.columns if c != "doc"]
    return docs.where(F.col("doc").isNotNull()).select(*keep, F.posexplode(items).alias("record_no", "v"))


def column_type(json_type: str) -> str:
    """The SQL type for a merged JSON type such as `OBJECT<a: BIGINT, b: ARRAY<VOID>>`. Values that
    were always null become text, objects without any key stay VARIANT."""
    known = re.sub(r"OBJECT<>", "VARIANT", json_type)
    known = re.sub(r"(^|: |<)VOID(?=$|,|>)", r"\1STRING", known)
    return re.sub(r"(^|: |<)OBJECT<", r"\1STRUCT<", known)


def read_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-file JSON documents (an object or an array of objects per file) with a schema inferred
    from every record: one column per top-level key, typed by merging the JSON types of its values
    across all records (one aggregation), nested objects and arrays as structs and arrays.
    Keys are case-sensitive in JSON; among keys equal except for case, the one carried by more
    records keeps its name and the others get a numeric suffix, so the columns stay distinct. Partition folders such as `feed=...` become columns."""
    records = json_documents(spark, folder)
    fields = records.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select("key", "value")
    types = fields.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.expr("schema_of_variant_agg(value)").alias("t"), F.count(F.lit(1)).alias("n")
    ).collect()
    # Among keys equal except for case, the one carried by more records keeps the plain name.
    names, seen = {}, {}
    for row in sorted(types, key=lambda r: (-r["n"], r["key"])):
        n = seen.get(row["key"].lower(), 0)
        names[row["key"]] = row["key"] if n == 0 else f"{row['key']}_{n + 1}"
        seen[row["key"].lower()] = n + 1
    cols = []
    for row in sorted(types, key=lambda r: r["key"]):
        key, t = row["key"], row["t"]
        escaped = key.replace("'", "\\'")
        cols.append(F.try_variant_get(F.col("v"), f"$['{escaped}']", column_type(t)).alias(names[key]))
    keep = [c for c in records.columns if c != "v"]
    return records.select(*keep, *cols)


def read_clients_json(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-file JSON client documents (one object or an array of objects per file) read under the
    declared client schema from a landing folder partitioned by feed and file: unknown fields are
    dropped, a value Spark cannot convert to its declared type becomes null and the row is kept."""
    schema = T.StructType(list(CLIENT_FIELDS.fields) + [T.StructField("feed", T.StringType()),
                                                         T.StructField("file_id", T.LongType())])
    return read_table(spark, folder, "json", schema).where(F.col("feed") == "clients").drop("feed")


def read_stored_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored Parquet layer read under its declared schema; only the declared columns are read."""
    return read_table(spark, path, "parquet", schema)


