"""Streaming jobs for deduplication and flight corrections.

Duplicates and corrections can arrive arbitrarily late, so Spark's state store would have to retain every flight
indefinitely, and all duplicates of a record would be shuffled to a single task. These jobs use their persisted
tables as state instead: the tables are partitioned by flight day, and each micro-batch reads and writes only the
partitions it has rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.joins import join_lookup
from offblock.plans.corrections import HAS_KEY, KEY, record_updates
from offblock.schemas import FLIGHT_DAY_COLUMNS, FLIGHTS
from offblock.sources.partitions import (
    build_partition_filter,
    list_partitions,
    materialize_with_filter,
)
from offblock.sources.scratch import materialize
from offblock.sources.tables import Table
from offblock.streaming.running import BATCH_ID, start_foreach_batch, store_batch

_MICROS_PER_HOUR = 3_600_000_000


def drop_copies(
    flights: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Deduplicate flights and append them to ``table``. Records are duplicates only if all flight columns match."""

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = (
            _deduplicate_across_batches(batch_df, table, batch_id)
            if table.exists()
            else batch_df.distinct()
        )
        store_batch(table, deduplicated, batch_id, FLIGHT_DAY_COLUMNS)

    return start_foreach_batch(
        flights.select(*FLIGHTS.columns), table, append_new_records, every
    )


def keep_latest_updates(
    updates: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert each flight's latest update. Withdrawals are kept as tombstones so older updates cannot undo them."""
    return start_foreach_batch(
        updates,
        table,
        lambda df, _: record_updates(table, df, FLIGHT_DAY_COLUMNS),
        every,
    )


def match_corrections(
    flights: DataFrame,
    updates: DataFrame,
    table: Table,
    hours: int = 168,
    every: str | None = None,
) -> StreamingQuery:
    """Join each flight record to the updates issued within ``hours`` after it was received, and append the matches.

    Either side may arrive first, so a narrow projection of both streams is persisted in a separate events table.
    Each match is appended by the micro-batch in which its second side arrives.
    """
    events_table = table.sibling(f"{table.name}_events")
    events = flights.selectExpr(
        *KEY, "arrival_delay", "record_id", "unix_micros(received_at) AS micros"
    ).unionByName(
        updates.selectExpr(
            *KEY,
            "arrival_delay",
            "update_id",
            "withdrawn",
            "unix_micros(issued_at) AS micros",
        ),
        allowMissingColumns=True,
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(events_table, batch_df, batch_id, FLIGHT_DAY_COLUMNS)
        all_events = events_table.read()
        is_new = F.col(BATCH_ID) == batch_id
        candidate_events = all_events.filter(
            build_partition_filter(all_events.filter(is_new), FLIGHT_DAY_COLUMNS)
        )
        records = candidate_events.filter("record_id IS NOT NULL")
        distinct_updates = materialize(
            candidate_events.filter("update_id IS NOT NULL")
            .groupBy(*KEY, "update_id", "withdrawn", "micros", "arrival_delay")
            .agg(F.min(BATCH_ID).alias(BATCH_ID))
        )
        new_record_matches = _join_updates_by_time_bucket(
            records.filter(is_new), distinct_updates, hours
        )
        new_update_matches = _join_updates_by_time_bucket(
            records.filter(~is_new), distinct_updates.filter(is_new), hours
        )
        store_batch(table, new_record_matches.union(new_update_matches), batch_id)

    return start_foreach_batch(events.filter(HAS_KEY), table, append_matches, every)


def _deduplicate_across_batches(
    rows: DataFrame, table: Table, batch_id: int
) -> DataFrame:
    """Return the distinct ``rows`` not seen in earlier batches, shuffling stored rows only if their hash matches.

    Only late rows, whose flight day is already in the table, can duplicate a stored row, so only those are hashed.
    Each use of the batch rescans all its columns, so the hashes and partition filter are computed in a single pass.
    """
    is_prior_batch = F.col(BATCH_ID) < batch_id
    has_null_date = F.expr(
        " OR ".join(f"{column} IS NULL" for column in FLIGHT_DAY_COLUMNS)
    )
    late_rows = rows.filter(
        build_partition_filter(
            list_partitions(table).filter(is_prior_batch).dropna(), FLIGHT_DAY_COLUMNS
        )
        | has_null_date
    )
    row_hash = F.xxhash64(*rows.columns).alias("digest")
    hashes, partition_filter = materialize_with_filter(
        late_rows.select(*FLIGHT_DAY_COLUMNS, row_hash).distinct(), FLIGHT_DAY_COLUMNS
    )
    existing = (
        table.read()
        .filter(is_prior_batch & (partition_filter | has_null_date))
        .select(*rows.columns, row_hash)
    )
    hash_matches = join_lookup(
        existing,
        hashes.select("digest"),
        ["digest"],
        "left_semi",
        spread_by=rows.columns,
    )
    combined = rows.selectExpr("*", "true AS is_new").union(
        hash_matches.selectExpr(*rows.columns, "false")
    )
    return (
        combined.groupBy(*rows.columns)
        .agg(F.expr("every(is_new) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _join_updates_by_time_bucket(
    records: DataFrame, updates: DataFrame, hours: int
) -> DataFrame:
    """Join on flight key and time bucket to avoid comparing records and updates that are far apart in time.

    Each update is replicated to its own bucket and the previous one, which together cover all records it can match.
    """
    max_lag_micros = hours * _MICROS_PER_HOUR
    bucket = f"micros - pmod(micros, {max_lag_micros + 1})"
    bucketed_records = records.selectExpr(
        *KEY,
        f"{bucket} AS span",
        "record_id",
        "micros AS received",
        "arrival_delay AS old_arrival_delay",
    )
    candidate_buckets = (
        f"explode(array({bucket}, {bucket} - {max_lag_micros + 1})) AS span"
    )
    bucketed_updates = updates.selectExpr(
        *KEY,
        candidate_buckets,
        "update_id",
        "withdrawn",
        "micros AS issued",
        "arrival_delay AS new_arrival_delay",
    )
    return (
        join_lookup(
            bucketed_records,
            bucketed_updates,
            [*KEY, "span"],
            "inner",
            spread_by=["record_id"],
        )
        .filter(f"issued - received BETWEEN 0 AND {max_lag_micros}")
        .select(
            "record_id",
            "update_id",
            "withdrawn",
            "old_arrival_delay",
            "new_arrival_delay",
        )
        .withColumn("delay_change", F.expr("new_arrival_delay - old_arrival_delay"))
    )
