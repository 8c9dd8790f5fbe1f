"""Merging into keyed tables: only changed buckets are written, and stopped merges change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from strata.sinks import keyed

SCHEMA = "key string, at int, value double"


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def merge(spark, path, rows, bucket_rows=10):
    frame = spark.createDataFrame(rows, SCHEMA)
    return keyed.merge_keyed(spark, frame, path, "key", [F.col("at")], frame.schema, bucket_rows)


def stored(spark, path):
    return sorted(map(tuple, keyed.read_keyed(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()))


@pytest.fixture
def path(spark, tmp_path):
    path = str(tmp_path / "table")
    assert merge(spark, path, [(f"k{i}", 1, float(i)) for i in range(80)] + [(None, 1, 0.0)]) == 8
    return path


def test_merge_writes_only_the_buckets_it_changes(spark, path):
    before, rows = files(path), stored(spark, path)
    assert merge(spark, path, [("k5", 2, -1.0), ("k6", 0, -1.0)]) == 1
    assert before < files(path)
    assert stored(spark, path) == sorted([r for r in rows if r[0] != "k5"] + [("k5", 2, -1.0)])
    # The third version of a bucket takes the place of its first.
    assert merge(spark, path, [("k5", 3, -2.0)]) == 1
    assert len(before - files(path)) == 1
    assert stored(spark, path) == sorted([r for r in rows if r[0] != "k5"] + [("k5", 3, -2.0)])


def test_merging_the_same_or_no_rows_writes_nothing(spark, path):
    before = files(path)
    assert merge(spark, path, [("k1", 1, 1.0), ("k1", 1, 1.0), (None, 5, 5.0)]) == 0
    assert merge(spark, path, []) == 0
    assert files(path) == before


def test_a_merge_stopped_before_its_log_entry_changes_nothing(spark, path, monkeypatch):
    rows = stored(spark, path)
    writer = type(spark.range(1).write)
    write = writer.parquet

    def stop_at_log(self, target, *args, **kwargs):
        if target.endswith("/log"):
            raise RuntimeError("stopped")
        return write(self, target, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", stop_at_log)
    with pytest.raises(RuntimeError, match="stopped"):
        merge(spark, path, [(f"k{i}", 9, 9.0) for i in range(40)])
    monkeypatch.undo()
    assert stored(spark, path) == rows
    merge(spark, path, [("k0", 9, 7.0)])
    assert stored(spark, path) == sorted([("k0", 9, 7.0)] + [r for r in rows if r[0] != "k0"])


def test_a_table_that_has_outgrown_its_buckets_gets_more(spark, path):
    assert merge(spark, path, [(f"n{i}", 1, 0.0) for i in range(400)]) == 64
    assert len(stored(spark, path)) == 480
    assert merge(spark, path, [("n1", 2, 1.0)]) == 1
    assert len(stored(spark, path)) == 480


def test_a_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "empty")
    assert stored(spark, path) == []
    assert merge(spark, path, []) == 0
    assert stored(spark, path) == []


def test_reading_some_buckets_prunes_the_others(spark, path):
    plan = keyed.read_keyed(spark, path, spark.createDataFrame([], SCHEMA).schema)._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan.lower()
