"""Jobs for route planning: delivery routes over all current addresses, and what changed among the gold
delivery addresses since the last pull."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import feeds
from strata.operators.routes import capacity_routes
from strata.operators.skew import hot_keys, salted_join
from strata.plans.analytics import address_standardize
from strata.plans.current import CLIENT_RECORD_COLUMNS, GOLD_CLIENTS_ADDRESS_CURRENT_SQL, address_rank, client_rank
from strata.plans.gold import ADDRESS_DETAIL_COLUMNS, CLIENT_DETAIL_COLUMNS, GOLD_ADDRESS_COLUMNS
from strata.plans.silver import silver_address_value
from strata.workspace import ensure_checkpoint_dir

VEHICLE_STOPS = 100
LAST_PULL = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def delivery_routes(addresses: DataFrame, vehicle_stops: int = VEHICLE_STOPS) -> DataFrame:
    """Every current address with usable coordinates on one of as few routes as `vehicle_stops` allows:
    (address_id, route_id, stop_no, leg_km)."""
    stops = address_standardize(addresses).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return capacity_routes(stops, "address_id", "lat", "lon", vehicle_stops)


def run_delivery_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`delivery_routes` over the address feed in `feed_dir`."""
    ensure_checkpoint_dir(spark)
    return delivery_routes(feeds.addresses(spark, feed_dir))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns) of the rows in which two states of a table differ: 'added',
    'removed' or 'changed', the latter with the names of the columns that differ. Both states have the
    same columns and one row per non-null `key`. Nulls are equal to each other, and so are NaNs; lists are
    compared element by element."""
    columns = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*columns).alias("_old"))
    new = after.select(key, F.struct(*columns).alias("_new"))
    differs = [F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), F.lit(c)) for c in columns]
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, key, "full")
        .select(key, change.alias("change"), F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    )


def states_before_and_now(records: DataFrame, key: str, rank: list[Column], since: dt.datetime) -> DataFrame:
    """(key, old, new): the newest version per non-null key among the records landed before `since`, and
    among all. Every record is shuffled once, for both."""
    early = F.coalesce(F.col("landed_at") < F.lit(since), F.lit(False))
    version = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], F.struct(*records.columns).alias("row"))
    newest = records.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.when(early, version)).alias("early"), F.max(F.when(~early, version)).alias("late"))
    return newest.select(key, F.col("early.row").alias("old"), F.greatest("early", "late")["row"].alias("new"))


def _differing(columns: list[str], value=lambda name, column: column) -> Column:
    """The names of the fields in which the structs `old` and `new` differ."""
    differs = [F.when(~value(c, F.col(f"old.{c}")).eqNullSafe(value(c, F.col(f"new.{c}"))), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*differs))


def gold_address_changes(clients: DataFrame, addresses: DataFrame, since: dt.datetime = LAST_PULL) -> DataFrame:
    """How the current gold delivery addresses differ from what they were before `since`, when only the
    records landed earlier were known. A client's change shows at each of its addresses. Addresses are
    compared before their clients are looked up, so only ids and column names go through the joins."""
    none = F.array().cast("array<string>")
    states = states_before_and_now(addresses, "address_id", address_rank(), since)
    places = states.select(
        "address_id", F.col("old.client_id").alias("_from"), F.col("new.client_id").alias("client_id"),
        _differing([c for c in ADDRESS_DETAIL_COLUMNS if c != "address_id"], silver_address_value).alias("_place"),
    )
    details = states_before_and_now(clients.select(*CLIENT_RECORD_COLUMNS), "client_id", client_rank(), since).select(
        "client_id", *[F.when(F.col(f"{s}.status") == "active", F.col(s)).alias(s) for s in ("old", "new")])
    client_changes = details.select("client_id", _differing(CLIENT_DETAIL_COLUMNS).alias("_client")).where(F.size("_client") > 0)

    one_sided = places.where(F.col("_from").isNull() != F.col("client_id").isNull()).select(
        "address_id", F.when(F.col("_from").isNull(), "added").otherwise("removed").alias("change"), none.alias("changed_columns"))
    stayed = salted_join(places.where(F.col("_from") == F.col("client_id")), client_changes, "client_id", "left",
                         hot=hot_keys(addresses.select("client_id"), "client_id"))
    moved = (
        places.where(F.col("_from") != F.col("client_id"))
        .join(details.select(F.col("client_id").alias("_from"), "old"), "_from", "left")
        .join(details.select("client_id", "new"), "client_id", "left")
    )
    changed = stayed.select("address_id", F.concat(F.coalesce("_client", none), "_place").alias("changed_columns")).unionByName(
        moved.select("address_id", F.concat(F.array(F.lit("client_id")), _differing(CLIENT_DETAIL_COLUMNS), "_place").alias("changed_columns")))
    return one_sided.unionByName(
        changed.where(F.size("changed_columns") > 0).select("address_id", F.lit("changed").alias("change"), "changed_columns"))


def run_gold_address_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """`gold_address_changes` over the feeds in `feed_dir`."""
    return gold_address_changes(feeds.clients(spark, feed_dir), feeds.addresses(spark, feed_dir))


_EARLIER = f"(SELECT * FROM {{table}} WHERE landed_at < TIMESTAMP '{LAST_PULL:%Y-%m-%d %H:%M:%S}')"
_BEFORE_SQL = GOLD_CLIENTS_ADDRESS_CURRENT_SQL
for _table in ("client_records", "address_records"):
    _BEFORE_SQL = _BEFORE_SQL.replace(f"FROM {_table}", f"FROM {_EARLIER.format(table=_table)}")
_DIFFERENT = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in GOLD_ADDRESS_COLUMNS if c != "address_id")
GOLD_ADDRESS_CHANGES_SQL = f"""
WITH b AS ({_BEFORE_SQL}), a AS ({GOLD_CLIENTS_ADDRESS_CURRENT_SQL}),
d AS (
  SELECT coalesce(a.address_id, b.address_id) AS address_id,
         CASE WHEN b.address_id IS NULL THEN 'added' WHEN a.address_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN a.address_id IS NOT NULL AND b.address_id IS NOT NULL
              THEN [x FOR x IN [{_DIFFERENT}] IF x IS NOT NULL] ELSE [] END AS changed_columns
  FROM b FULL JOIN a ON a.address_id = b.address_id
)
SELECT * FROM d WHERE change != 'changed' OR len(changed_columns) > 0
"""
