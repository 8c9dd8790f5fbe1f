"""One reader for every file format, with per-format defaults that caller options extend.

CSV uses the dialect the landing zone sends: a header line, fields quoted with `"` that may hold
commas, doubled quotes and line breaks, and no trimming. JSON defaults to whole-file documents
(one object or an array of objects); pass `multiLine=False` for JSON Lines. Parquet and ORC need
no options. A declared schema is applied when given; otherwise CSV and JSON infer one, which costs
an extra pass over the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_DEFAULTS = {
    "header": "true",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
JSON_DEFAULTS = {"multiLine": "true", "mode": "PERMISSIVE", "dateFormat": "yyyy-MM-dd"}
FORMAT_DEFAULTS = {"csv": CSV_DEFAULTS, "json": JSON_DEFAULTS, "parquet": {}, "orc": {}}


def _check_path(path) -> None:
    paths = path if isinstance(path, list) else [path]
    if not paths or not all(isinstance(p, str) and p for p in paths):
        raise ValueError("a non-empty path string is required")


def read_table(spark: SparkSession, path: str | list[str], fmt: str = "parquet", schema: StructType | str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read files at `path` (one or a list) in format `fmt` (case-insensitive name). Caller options are merged
    over the format's defaults; with no schema, CSV and JSON infer column types."""
    _check_path(path)
    if not isinstance(fmt, str) or not fmt:
        raise ValueError("a format name is required")
    fmt = fmt.lower()
    opts = dict(FORMAT_DEFAULTS.get(fmt, {}))
    if schema is None and fmt == "csv":
        opts["inferSchema"] = "true"
    opts.update({k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in (options or {}).items()})
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """CSV in the landing dialect under `schema`, or with types inferred when no schema is given."""
    return read_table(spark, path, "csv", schema, options)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Whole-file JSON documents under `schema`, or with the schema inferred, nested fields included."""
    return read_table(spark, path, "json", schema, options)
