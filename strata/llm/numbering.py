"""Numbers that tell documents apart where doc_id does not.

A document is a doc_id and a text. Rows that repeat both are one document; rows that share a doc_id,
or have none, but differ in text are several.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = "_number"


class Numbered(NamedTuple):
    """`rows` are the given rows with their document's `NUMBER`, `texts` has one (doc_id, text) per
    document with the number as doc_id, and `unique` tells that the numbers are the rows' own ids."""

    rows: DataFrame
    texts: DataFrame
    unique: bool


def number_documents(rows: DataFrame) -> Numbered:
    """Number the documents of `rows` in order of doc_id, null last, and then of the text's digest.

    Ids that are unique and never null serve as they are, which costs one pass over that column.
    """
    doc_id = F.col("doc_id").cast("long")
    if rows.groupBy(doc_id.alias("doc_id")).count().where("doc_id is null or count > 1").isEmpty():
        rows = rows.withColumn(NUMBER, doc_id)
        return Numbered(rows, rows.select(F.col(NUMBER).alias("doc_id"), "text"), True)
    rows = rows.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    # Stored, because the numbers depend on how the sorted rows are partitioned.
    numbers = rows.select(doc_id.alias("_id"), F.col("_digest").alias("_of")).distinct().orderBy(
        F.col("_id").asc_nulls_last(), "_of"
    ).withColumn(NUMBER, F.monotonically_increasing_id()).checkpoint()
    rows = rows.join(numbers, doc_id.eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_of"))).drop("_digest", "_id", "_of")
    texts = rows.select(F.col(NUMBER).alias("doc_id"), "text").dropDuplicates(["doc_id"]).checkpoint()
    return Numbered(rows, texts, False)
