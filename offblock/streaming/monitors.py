"""Streaming jobs that incrementally maintain flight metrics.

Records can arrive months late and must still be counted, so there is no watermark. State remains small because
it holds one row per day, or per airport and hour, regardless of the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offblock.functions import measures, times
from offblock.plans.silver import DAILY
from offblock.reports.rankings import worst_arrivals
from offblock.sources.partitions import merge_partitions
from offblock.sources.scratch import materialize
from offblock.sources.tables import Table
from offblock.streaming.running import start_streaming_aggregation, start_foreach_batch

WINDOW_MONTH = "window_month"

_WINDOW_KEY = ["origin_airport", "window_start"]
_MAX_DAILY_STATE_STORES = 4


def maintain_daily(
    flights: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily silver aggregates so they match a full rebuild from all flights received so far."""
    return start_streaming_aggregation(
        DAILY.of(flights),
        table,
        table.overwrite,
        every,
        "complete",
        _MAX_DAILY_STATE_STORES,
    )


def maintain_delay_windows(
    flights: DataFrame, table: Table, hours: int = 3, every: str | None = None
) -> StreamingQuery:
    """Maintain per-airport metrics over scheduled departure windows that last ``hours`` and slide every UTC hour.

    Each micro-batch emits only the updated windows, which are upserted into the table's monthly partitions.
    """
    scheduled_ts = F.timestamp_seconds(times.planned_departure() * 60)
    window_date = times.utc_date("window_start")
    window_metrics = (
        flights.filter(times.has_planned_departure())
        .withColumn("planned", scheduled_ts)
        .groupBy(
            "origin_airport",
            F.window("planned", f"{hours} hours", "1 hour").start.alias("window_start"),
        )
        .agg(*measures.departure_measures("departures"))
        .withColumn(WINDOW_MONTH, F.year(window_date) * 100 + F.month(window_date))
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        if not table.exists():
            table.overwrite(batch_df, [WINDOW_MONTH])
            return
        updates = materialize(batch_df)

        def merge_updates(existing: DataFrame) -> DataFrame:
            return (
                existing.join(updates, _WINDOW_KEY, "left_anti")
                .unionByName(updates)
                .hint("rebalance", WINDOW_MONTH)
            )

        merge_partitions(table, updates, merge_updates)

    return start_streaming_aggregation(
        window_metrics,
        table,
        upsert_batch,
        every,
        "update",
        table.spark.sparkContext.defaultParallelism,
    )


def maintain_worst_arrivals(
    flights: DataFrame, table: Table, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain each airline's ``k`` most delayed arrivals, using the target table as the only state."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        top_k = worst_arrivals(batch_df, k)
        if table.exists():
            top_k = worst_arrivals(
                top_k.unionByName(table.read()).drop("position").distinct(), k
            )
        table.overwrite(top_k)

    return start_foreach_batch(flights, table, merge_batch, every)
