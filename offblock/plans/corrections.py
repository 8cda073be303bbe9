"""Deduplicate flights and apply corrections (upserts) and withdrawals (deletes) by flight key.

A flight with a null flight number has no key, so it is never deduplicated or matched by an update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.plans.bronze import with_record_ids
from offblock.plans.silver import MONTHLY, MEASURE_COLUMNS
from offblock.schemas import FLIGHT_MONTH_COLUMNS, FLIGHTS
from offblock.session import run_concurrently
from offblock.sources.lake import Lake
from offblock.sources.partitions import (
    build_partition_filter,
    merge_partitions,
    without_write_sort,
)
from offblock.sources.tables import Table, WriteResult

LATEST_DELIVERIES = "flights_latest"
CURRENT_FLIGHTS = "flights_current"
LATEST_UPDATES = "flight_updates_latest"
UNKEYED_UPDATES = "flight_updates_unkeyed"
MONTHLY_UPDATES = "flights_monthly_updates"

KEY = FLIGHTS.key
HAS_KEY = "flight_number IS NOT NULL"


def get_latest_deliveries(flights: DataFrame) -> DataFrame:
    """Return the latest record for each flight, with counts of its ``deliveries`` and distinct ``versions``.

    Exact duplicates are collapsed first, then the versions of each flight. Both steps use partial aggregation before
    the shuffle, so a heavily duplicated key cannot overload a task.
    """
    versions = flights.filter(HAS_KEY).groupBy(*FLIGHTS.columns)
    versions = versions.agg(
        F.expr("max(record_id) AS record_id"), F.expr("count(*) AS deliveries")
    )
    non_key_sql = ", ".join(name for name in FLIGHTS.columns if name not in KEY)
    latest_df = versions.groupBy(*KEY).agg(
        F.expr(f"max_by(struct(record_id, {non_key_sql}), record_id) AS latest"),
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("count(*) AS versions"),
    )
    passthrough_df = flights.selectExpr(
        "record_id", *FLIGHTS.columns, "1L AS deliveries", "1L AS versions"
    )
    return passthrough_df.filter(f"NOT ({HAS_KEY})").unionByName(
        latest_df.select(*KEY, "latest.*", "deliveries", "versions")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each flight's latest update by ``issued_at``, then ``update_id``. Withdrawals are included."""
    non_key_cols = [name for name in updates.columns if name not in KEY]
    return (
        updates.filter(HAS_KEY)
        .groupBy(*KEY)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(non_key_cols)}), struct(issued_at, update_id)) AS latest"
            )
        )
        .selectExpr(
            *(name if name in KEY else f"latest.{name}" for name in updates.columns)
        )
    )


def to_current_schema(flights: DataFrame) -> DataFrame:
    """Project flights to the ``flights_current`` schema, adding its lineage columns."""
    return flights.selectExpr(
        "'flights' AS source", "record_id AS source_id", *FLIGHTS.columns
    )


def apply_updates(current_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Remove all rows whose key matches an update, then insert the updates that are not withdrawals."""
    unchanged_df = join_lookup(
        current_df,
        latest_updates.select(*KEY),
        KEY,
        "left_anti",
        spread_by=["source_id"],
    )
    upserts_df = latest_updates.filter("NOT withdrawn").selectExpr(
        "*", "'update' AS source", "update_id AS source_id"
    )
    return unchanged_df.select(*current_df.columns).union(
        upserts_df.select(*current_df.columns)
    )


def record_updates(
    table: Table, updates: DataFrame, partition_by: Sequence[str] = FLIGHT_MONTH_COLUMNS
) -> None:
    """Upsert into a table that holds the latest update per flight, rewriting only the affected partitions."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_updates(df).hint("rebalance", *partition_by)

    if table.exists():
        merge_partitions(
            table,
            updates.filter(HAS_KEY),
            lambda existing: deduplicate(existing.unionByName(updates)),
        )
    else:
        table.overwrite(deduplicate(updates), partition_by)


def store_current_flights(lake: Lake, flights: DataFrame) -> WriteResult:
    """Rebuild ``flights_current`` from the source flights, discarding previously applied updates."""
    lake.bronze(LATEST_UPDATES).drop()
    with without_write_sort(to_current_schema(flights)) as df:
        return lake.bronze(CURRENT_FLIGHTS).overwrite(df, FLIGHT_MONTH_COLUMNS)


def merge_updates(lake: Lake, updates: DataFrame) -> None:
    """Merge an update feed into the affected month partitions of ``flights_current``.

    The latest update per flight is persisted in a separate table, so feeds can arrive out of order or be replayed,
    and a stale correction cannot restore a withdrawn flight. Updates without a key are quarantined.
    """
    writers = {
        LATEST_UPDATES: record_updates,
        UNKEYED_UPDATES: _quarantine_unkeyed_updates,
    }
    run_concurrently(
        lake.spark, lambda name: writers[name](lake.bronze(name), updates), writers
    )

    keyed_updates = updates.filter(HAS_KEY)
    latest_updates = (
        lake.bronze(LATEST_UPDATES)
        .read()
        .filter(build_partition_filter(keyed_updates, FLIGHT_MONTH_COLUMNS))
    )
    merge_partitions(
        lake.bronze(CURRENT_FLIGHTS),
        keyed_updates,
        lambda existing: apply_updates(existing, latest_updates),
    )


def update_monthly(lake: Lake, updates: DataFrame) -> DataFrame:
    """Apply this feed and all previous ones to the monthly table, and return it with a ``flights_change`` column.

    The latest update per flight is persisted in a separate table, so feeds can arrive out of order or be replayed.
    Only the affected airline-month groups are recomputed, from bronze rather than from the stored aggregates.
    """
    table = lake.silver(MONTHLY.name)
    updates_table = lake.silver(MONTHLY_UPDATES)
    group_keys = list(MONTHLY.keys)
    required_cols = [*KEY, *MEASURE_COLUMNS]
    record_updates(
        updates_table,
        updates.select("update_id", "issued_at", "withdrawn", *required_cols),
    )
    latest_updates = updates_table.read()
    affected_groups = latest_updates.select(*group_keys).distinct()

    flights = to_current_schema(with_record_ids(lake.bronze("flights").read())).select(
        "source_id", *required_cols
    )
    affected_flights = join_lookup(
        flights, affected_groups, group_keys, "left_semi", spread_by=["source_id"]
    )
    recomputed_df = MONTHLY.of(apply_updates(affected_flights, latest_updates))
    table.overwrite(
        table.read()
        .join(affected_groups, group_keys, "left_anti")
        .unionByName(recomputed_df)
    )

    original_counts = affected_groups.join(
        affected_flights.groupBy(*group_keys).count(), group_keys, "left"
    ).fillna(0, ["count"])
    joined_df = table.read().join(original_counts, group_keys, "left")
    return joined_df.selectExpr(
        *MONTHLY.columns, "coalesce(total_flights - count, 0) AS flights_change"
    )


def _quarantine_unkeyed_updates(table: Table, updates: DataFrame) -> None:
    unkeyed_updates = updates.filter(f"NOT ({HAS_KEY})")
    table.overwrite(
        (
            table.read().unionByName(unkeyed_updates)
            if table.exists()
            else unkeyed_updates
        ).distinct()
    )
