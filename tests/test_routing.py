import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest
from strata.plans import routing
from strata.plans.analytics import ADDRESS_STANDARDIZE_SQL
from strata.plans.current import address_rank
from strata.schemas import ADDRESS_RECORDS, CLIENT_RECORDS
from tests.compare import assert_same_rows


def test_gold_address_changes_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(routing.run_gold_address_changes(spark, tables), tables, routing.GOLD_ADDRESS_CHANGES_SQL)


def test_changed_rows_compare_nulls_and_nans_as_equal(spark):
    schema = "k string, x double, xs array<double>, s string"
    nan = float("nan")
    before = spark.createDataFrame([("a", nan, [nan, None], None), ("b", 1.0, [1.0], "x"), ("c", None, None, None), ("d", 1.0, [1.0, 2.0], "x")], schema)
    after = spark.createDataFrame([("a", nan, [nan, None], None), ("b", None, [1.0], "X"), ("e", None, None, None), ("d", 1.0, [2.0, 1.0], "x")], schema)
    found = {r.k: (r.change, r.changed_columns) for r in routing.changed_rows(before, after, "k").collect()}
    assert found == {"b": ("changed", ["x", "s"]), "c": ("removed", []), "e": ("added", []), "d": ("changed", ["xs"])}
    assert routing.changed_rows(after, after, "k").count() == 0


def test_an_address_that_moves_to_another_client(spark):
    # Made-up clients and addresses: one address changes hands, one stays with a client whose name changes, one stays as it is.
    before, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1)
    clients = [{"client_id": c, "first_name": name, "status": "active", "landed_at": at, "source_file": "f"}
               for c, name, at in (("a", "Ana", before), ("b", "Bea", before), ("c", "Cid", before), ("c", "Cyd", later))]
    addresses = [{"address_id": i, "client_id": c, "landed_at": at, "source_file": "f"}
                 for i, c, at in (("1", "a", before), ("1", "b", later), ("2", "c", before), ("3", "b", before), ("3", "b", later))]
    addresses = spark.createDataFrame(addresses, ADDRESS_RECORDS)
    found = routing.gold_address_changes(spark.createDataFrame(clients, CLIENT_RECORDS), addresses).collect()
    assert {r.address_id: (r.change, r.changed_columns) for r in found} == {
        "1": ("changed", ["client_id", "first_name"]), "2": ("changed", ["first_name"])}
    states = routing.states_before_and_now(addresses, "address_id", address_rank(), routing.LAST_PULL)
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # both states from one shuffle
