"""One writer for paths and one for catalog tables.

CSV output uses the same dialect as the CSV reader (header, `"` quoting with doubled quotes, no
trimming), so what is written reads back unchanged. A format that is not installed in the session,
such as Delta without its connector, raises `TableFormatUnavailable` naming the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

CSV_WRITE_DEFAULTS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
}
WRITE_DEFAULTS = {"csv": CSV_WRITE_DEFAULTS}


class TableFormatUnavailable(RuntimeError):
    """The requested table format has no data source in this session."""


def _options(fmt: str, options: Mapping[str, str] | None) -> dict:
    opts = dict(WRITE_DEFAULTS.get(fmt, {}))
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return opts


def _check(path, mode: str) -> None:
    if not isinstance(path, str) or not path:
        raise ValueError("a non-empty path string is required")
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}")


def _missing_source(err: Exception) -> bool:
    text = str(err)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                options: Mapping[str, str] | None = None, partition_by: str | Sequence[str] | None = None,
                table: str | None = None) -> None:
    """Write `df` to `path`. `mode` decides what happens when data exists: overwrite, append,
    ignore or error. `table` only names the data in error messages."""
    _check(path, mode)
    fmt = fmt.lower()
    writer = df.write.format(fmt).mode(mode).options(**_options(fmt, options))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    try:
        writer.save(path)
    except Exception as err:
        if _missing_source(err):
            raise TableFormatUnavailable(
                f"cannot write table {table or path!r}: format {fmt!r} is not available in this Spark session"
            ) from err
        raise


def write_catalog_table(df: DataFrame, path: str, table_name: str, fmt: str = "parquet", mode: str = "overwrite",
                        partition_by: str | Sequence[str] | None = None) -> None:
    """Write `df` to `path` and register `table_name` as an external catalog table over it.
    Partition columns move to the end of the table's schema."""
    if not isinstance(path, str) or not path:
        raise ValueError("a non-empty path string is required")
    if not isinstance(table_name, str) or not table_name:
        raise ValueError("a non-empty table name is required")
    if partition_by is not None and not isinstance(partition_by, (str, list, tuple)):
        raise ValueError("partition_by must be a column name or a list of names")
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = df.write.format(fmt.lower()).mode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    try:
        writer.saveAsTable(table_name)
    except AnalysisException as err:
        if _missing_source(err):
            raise TableFormatUnavailable(f"cannot write table {table_name!r}: format {fmt!r} is not available") from err
        raise
