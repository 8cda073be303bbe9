"""Incremental batch loads that are idempotent and can be resumed at any point.

A batch contains all records received in one UTC calendar month. It may arrive in full, be split across deliveries
or be replayed. Records are identified by ``record_id``.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from offblock.functions.times import utc_month
from offblock.operators.cleaning import conform
from offblock.operators.ordering import with_running_total
from offblock.plans.silver import DAILY, additive_aggregates
from offblock.quality.constraints import null_counts
from offblock.schemas import FLIGHTS, ValidationError
from offblock.sources import files
from offblock.sources.lake import Lake
from offblock.sources.scratch import materialize, temporary_steps
from offblock.sources.tables import Table

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_month"
DAILY_AGGREGATES = "flights_daily_tallies"
LOAD_AUDIT = "loads"

_CHECKSUM = "bit_xor(xxhash64(record_id))"
_CONTENT_AGGREGATES = ("count(*) AS row_count", f"{_CHECKSUM} AS checksum")
# Stored with the daily partial aggregates to detect replays. A delivery is identified by its minimum record ID.
_ID_AGGREGATES = {
    "delivery": "min(record_id)",
    "last_id": "max(record_id)",
    "checksum": _CHECKSUM,
}


def append_batches(table: Table, flights: DataFrame, load_id: str = "initial") -> None:
    """Load flights into ``table`` batch by batch, checkpointing each batch's row count and path after it is written.

    The first batch of a load overwrites the table. Calling again with the same ``load_id`` resumes the load and
    appends only records whose IDs are not yet in their batch, so retries and redeliveries neither lose nor duplicate
    records. A null in a required column aborts the load before any of that batch is written.
    """
    committed = _get_committed_batches(table, load_id)
    batched_df = conform(flights, FLIGHTS).withColumn(
        BATCH_COLUMN, utc_month("received_at")
    )
    incoming = sorted(
        batched_df.groupBy(BATCH_COLUMN)
        .agg(*map(F.expr, _CONTENT_AGGREGATES), *null_counts(FLIGHTS.required))
        .collect()
    )
    if not incoming:
        raise ValidationError("there are no flights to load")
    pending = [
        batch
        for batch in incoming
        if committed.get(str(batch[BATCH_COLUMN]), {}).get("checksum")
        != batch["checksum"]
    ]

    with temporary_steps(table.spark):
        if len(pending) > 1:
            # Stage the data partitioned by batch so that load cost stays linear regardless of the batch count.
            batched_df = materialize(
                batched_df.filter(
                    F.col(BATCH_COLUMN).isin([batch[BATCH_COLUMN] for batch in pending])
                ),
                [BATCH_COLUMN],
            )
        for batch in pending:
            batch_month = str(batch[BATCH_COLUMN])
            if null_cols := [
                column for column in FLIGHTS.required if batch[f"null_{column}"]
            ]:
                raise ValidationError(f"batch {batch_month} has nulls in {null_cols}")
            stats = _store_batch(table, batched_df, batch, is_first=not committed)
            path = f"{table.location}/{BATCH_COLUMN}={batch_month}"
            committed[batch_month] = {
                "rows": stats["row_count"],
                "checksum": stats["checksum"],
                "path": path,
            }
            table.save_notes(LOAD_AUDIT, {"load_id": load_id, "batches": committed})
            total_rows = sum(entry["rows"] for entry in committed.values())
            log.info(
                "batch %s: %d rows at %s, %d so far",
                batch_month,
                stats["row_count"],
                path,
                total_rows,
            )


def is_load_in_progress(table: Table, load_id: str) -> bool:
    """Return whether ``append_batches`` would resume an existing load instead of overwriting the table."""
    return bool(_get_committed_batches(table, load_id))


def audit_batches(table: Table) -> DataFrame:
    """Return the row count, running total and record ID range per batch of a table loaded by ``append_batches``."""
    agg_exprs = (
        "count(*) AS batch_rows",
        "min(record_id) AS min_record_id",
        "max(record_id) AS max_record_id",
    )
    batch_stats = materialize(
        table.read().groupBy(BATCH_COLUMN).agg(*map(F.expr, agg_exprs))
    )
    running_totals = with_running_total(
        batch_stats, "batch_rows", [BATCH_COLUMN], "accumulated_rows"
    )
    return running_totals.select(
        BATCH_COLUMN, "batch_rows", "accumulated_rows", "min_record_id", "max_record_id"
    )


def update_daily(lake: Lake, flights: DataFrame) -> None:
    """Incrementally update the daily table with each batch in ``flights``, oldest first.

    Partial aggregates per delivery and day are persisted in a state table. Affected months are recomputed from them,
    so historical flights are never reread. A delivery is added if its ID range does not overlap previous deliveries
    in its batch, and replaces any that it replays in full. Any other overlap is rejected, as is a daily table created
    by a full rebuild, because there is then no way to tell which records have already been counted.
    """
    table = lake.silver(DAILY.name)
    state_table = lake.silver(DAILY_AGGREGATES)
    if table.exists() and "last_batch" not in table.read().columns:
        raise ValidationError(
            f"{table} was rebuilt from bronze; add the flights to bronze and update it from there"
        )
    batched_df = flights.withColumn(BATCH_COLUMN, utc_month("received_at"))
    id_exprs = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in _ID_AGGREGATES.items()
    )
    daily_aggs = batched_df.groupBy(*DAILY.keys, BATCH_COLUMN).agg(
        *additive_aggregates(), *id_exprs
    )

    with temporary_steps(lake.spark):
        incoming_aggs = materialize(
            daily_aggs.withColumn(
                "delivery", F.min("delivery").over(Window.partitionBy(BATCH_COLUMN))
            )
        )
        months_by_batch = dict(
            incoming_aggs.groupBy(BATCH_COLUMN).agg(F.collect_set("month")).collect()
        )
        existing_aggs = (
            state_table.read() if state_table.exists() else incoming_aggs.limit(0)
        )
        existing_deliveries = _collect_deliveries(existing_aggs)
        replayed_ids = _find_replayed_deliveries(
            existing_deliveries, _collect_deliveries(incoming_aggs), batched_df
        )
        if not table.exists():
            table.overwrite(_sum_daily_aggregates(existing_aggs), DAILY.partition_by)
        state_table.overwrite(
            existing_aggs.filter(~F.col("delivery").isin(replayed_ids)).unionByName(
                incoming_aggs
            )
        )

    partial_aggs = state_table.read()
    high_watermark = max(
        (row[BATCH_COLUMN] for row in existing_deliveries), default=datetime.date.min
    )
    for batch, months in sorted(months_by_batch.items()):
        affected_aggs = partial_aggs.filter(F.col("month").isin(months)).filter(
            f"{BATCH_COLUMN} <= DATE '{max(batch, high_watermark)}'"
        )
        table.replace_partitions(
            _sum_daily_aggregates(affected_aggs), DAILY.partition_by
        )
        log.info("batch %s rewrote months %s", batch, sorted(months))


def _store_batch(
    table: Table, batched_df: DataFrame, batch: Row, is_first: bool
) -> Row:
    """Write the batch's records that are not yet in the table, and return its resulting row count and checksum."""
    batch_filter = f"{BATCH_COLUMN} = DATE '{batch[BATCH_COLUMN]}'"
    incoming_df = batched_df.filter(batch_filter)
    if is_first:
        table.overwrite(incoming_df, [BATCH_COLUMN])
    elif not files.exists(
        table.spark, f"{table.location}/{BATCH_COLUMN}={batch[BATCH_COLUMN]}"
    ):
        table.append(incoming_df, [BATCH_COLUMN])
    else:
        table.append(
            incoming_df.join(
                table.read().filter(batch_filter), "record_id", "left_anti"
            ),
            [BATCH_COLUMN],
        )
        return (
            table.read().filter(batch_filter).selectExpr(*_CONTENT_AGGREGATES).first()
        )
    return batch


def _collect_deliveries(partial_aggs: DataFrame) -> list[Row]:
    id_exprs = ("max(last_id) AS last_id", "bit_xor(checksum) AS checksum")
    return (
        partial_aggs.groupBy(BATCH_COLUMN, "delivery")
        .agg(*map(F.expr, id_exprs))
        .collect()
    )


def _find_replayed_deliveries(
    existing: list[Row], incoming: list[Row], batched_df: DataFrame
) -> list[int]:
    """Return the IDs of existing deliveries that the incoming records replay in full. Raise on any other overlap."""
    overlapping = [
        old
        for old in existing
        for new in incoming
        if old[BATCH_COLUMN] == new[BATCH_COLUMN]
        and old["delivery"] <= new["last_id"]
        and new["delivery"] <= old["last_id"]
    ]
    predicates = [
        f"{BATCH_COLUMN} = DATE '{batch}' AND record_id BETWEEN {min_id} AND {max_id}"
        for batch, min_id, max_id, _ in overlapping
    ]
    checksums = (
        batched_df.selectExpr(
            *(f"{_CHECKSUM} FILTER (WHERE {predicate})" for predicate in predicates)
        ).first()
        if predicates
        else ()
    )
    for old, predicate, checksum in zip(overlapping, predicates, checksums):
        if checksum != old["checksum"]:
            raise ValidationError(
                f"other records than those counted earlier were offered where {predicate}"
            )
    return [old["delivery"] for old in overlapping]


def _sum_daily_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Sum each day's partial aggregates across deliveries, repartitioning so that each month is written as one file."""
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in partial_aggs.columns
        if name not in (*DAILY.keys, BATCH_COLUMN, *_ID_AGGREGATES)
    ]
    batch_exprs = [
        f"count(DISTINCT {BATCH_COLUMN}) AS batches",
        f"max({BATCH_COLUMN}) AS last_batch",
    ]
    daily_aggs = (
        partial_aggs.repartition("month")
        .groupBy(*DAILY.keys)
        .agg(*map(F.expr, sum_exprs + batch_exprs))
    )
    return DAILY.finish(daily_aggs, "batches", "last_batch")


def _get_committed_batches(table: Table, load_id: str) -> dict[str, dict]:
    """Return the batches committed so far under ``load_id``, or an empty dict for a new load."""
    audit = table.notes(LOAD_AUDIT)
    if audit.content.get("load_id") != load_id:
        return {}
    if not audit.current:
        raise ValidationError(
            f"{table} was replaced after load {load_id!r} began; a new load id starts over"
        )
    return audit.content["batches"]
