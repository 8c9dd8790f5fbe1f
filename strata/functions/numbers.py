"""Strict text-to-number conversion for the coordinate columns, as JVM-side column expressions.

Spark's own string cast is too lenient for the feeds: it also accepts Java suffixes (`1.5f`),
hexadecimal floats and signed NaN. The text is therefore checked against the accepted shapes first
and only then cast, which keeps the whole conversion inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text: an optional sign, digits with at most one decimal point and an optional
# exponent; or `inf` / `infinity` with an optional sign; or `nan`; letters in any case.
NUMBER_PATTERN = r"^(?i)([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|[+-]?inf(inity)?|nan)$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_float_text(text: Column, to: str = "float") -> Column:
    """Convert number text to `float` (32-bit) or `double`.

    Surrounding white space is ignored; decimal numbers become the nearest value, with magnitudes
    beyond the type's range becoming signed infinity; `NaN` and `inf`/`Infinity` (any case, the
    latter with an optional sign) become NaN and infinity; anything else becomes null.
    """
    t = strip_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(to))


def is_finite(value: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def in_range(value: Column, limit: float) -> Column:
    """True for a finite number within [-limit, limit]; false for NaN, infinity or null (Spark
    orders NaN above every number)."""
    return F.coalesce(F.abs(value) <= limit, F.lit(False))


def valid_lat_lon(lat: Column, lon: Column) -> Column:
    """Both coordinates usable: finite, latitude within 90 and longitude within 180 degrees."""
    return in_range(lat, 90.0) & in_range(lon, 180.0)
