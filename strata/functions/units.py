"""Unit conversion of package measurements to centimetres, kilograms and litres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors; units are compared after trimming and lower-casing.
LENGTH_TO_CM = {"cm": 1.0, "mm": 0.1, "m": 100.0, "in": 2.54}
WEIGHT_TO_KG = {"kg": 1.0, "g": 0.001, "lb": 0.45359237}
VOLUME_TO_L = {"l": 1.0, "ml": 0.001, "m³": 1000.0, "m3": 1000.0}


def factor(unit: Column, table: dict[str, float]) -> Column:
    """The factor of a unit from `table`, null for a null or unknown unit."""
    u = F.lower(F.trim(unit))
    expr = None
    for name, value in table.items():
        expr = F.when(u == name, F.lit(value)) if expr is None else expr.when(u == name, F.lit(value))
    return expr


def convert(value: Column, unit: Column, table: dict[str, float]) -> Column:
    """`value` widened to double and multiplied by its unit's factor; null when either is null."""
    return value.cast("double") * factor(unit, table)
