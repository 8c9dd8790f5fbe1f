"""Documents' own columns kept apart from those that an operator adds, so that names never clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OWN = "own"


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """The columns `used`, and all columns but text in the struct `OWN`."""
    return documents.select(*used, F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias(OWN))


def give_back(rows: DataFrame, documents: DataFrame, new_text: bool = False) -> DataFrame:
    """`rows` with the columns of `documents` again; where there is a `new_text`, n_chars counts its
    characters."""

    def column(name: str) -> F.Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars" and new_text:
            return F.length("text").cast(documents.schema["n_chars"].dataType).alias("n_chars")
        return F.col(f"{OWN}.`{name}`").alias(name)

    return rows.select(*map(column, documents.columns))
