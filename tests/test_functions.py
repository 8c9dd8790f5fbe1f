"""Column functions on small made-up values."""

import math

from pyspark.sql import functions as F
from strata.functions.units import LENGTH_TO_CM, VOLUME_TO_L, WEIGHT_TO_KG, convert


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_unit_conversion(spark):
    df = spark.createDataFrame(
        [(10.0, "mm"), (1.0, " M "), (2.0, "in"), (3.0, "furlong"), (None, "cm"), (5.0, None)], "v float, u string"
    )
    got = [r[0] for r in df.select(convert(F.col("v"), F.col("u"), LENGTH_TO_CM)).collect()]
    assert got[0] == 1.0 and got[1] == 100.0 and math.isclose(got[2], 5.08)
    assert got[3] is None and got[4] is None and got[5] is None
    w = spark.createDataFrame([(1.0, "lb"), (500.0, "g")], "v float, u string")
    assert [round(r[0], 6) for r in w.select(convert(F.col("v"), F.col("u"), WEIGHT_TO_KG)).collect()] == [0.453592, 0.5]
    vol = spark.createDataFrame([(2.0, "m³"), (2.0, "m3"), (250.0, "ml")], "v float, u string")
    assert [r[0] for r in vol.select(convert(F.col("v"), F.col("u"), VOLUME_TO_L)).collect()] == [2000.0, 2000.0, 0.25]
