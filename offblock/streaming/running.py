"""Helpers for starting streaming queries that write to lake tables.

Each query's checkpoint is stored alongside its target table, so a restarted job resumes where it stopped. Spark
may replay the last micro-batch on restart, so every job in this package writes idempotently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offblock.session import overridden
from offblock.sources.scratch import temporary_steps
from offblock.sources.tables import Table

BATCH_ID = "batch_id"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_stream_writer(
    stream: DataFrame, table: Table, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{table.folder}/_checkpoints/{table.name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    table: Table,
    batch_fn: Callable[[DataFrame, int], object],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its ID, then cleans up intermediate results."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(table.spark):
            batch_fn(batch_df, batch_id)

    return (
        build_stream_writer(stream, table, every)
        .outputMode(mode)
        .foreachBatch(process_batch)
        .start()
    )


def start_streaming_aggregation(
    agg_df: DataFrame,
    table: Table,
    batch_fn: Callable[[DataFrame], object],
    every: str | None,
    mode: str,
    max_state_stores: int,
) -> StreamingQuery:
    """Start a streaming aggregation with at most ``max_state_stores`` state partitions, fixed on the first run."""
    spark = agg_df.sparkSession
    with overridden(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: min(
                max_state_stores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            )
        },
    ):
        return start_foreach_batch(
            agg_df, table, lambda df, _: batch_fn(df), every, mode
        )


def store_batch(
    table: Table, batch_df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch partitioned by batch ID, so a replayed batch overwrites its own output."""
    output_df = batch_df.hint("rebalance", *partition_by) if partition_by else batch_df
    table.replace_partitions(
        output_df.withColumn(BATCH_ID, F.expr(f"{batch_id}L")),
        [*partition_by, BATCH_ID],
    )
