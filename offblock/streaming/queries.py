"""Queries that replay input tables through a streaming job in micro-batches and return its output table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offblock.plans import bronze, gold
from offblock.plans.corrections import KEY, LATEST_UPDATES
from offblock.plans.silver import DAILY, MEASURE_COLUMNS
from offblock.schemas import FLIGHTS, ROUTE_COLUMNS
from offblock.sources import files
from offblock.sources.csv_files import CsvSource
from offblock.sources.inputs import read_input
from offblock.sources.lake import Lake
from offblock.sources.scratch import new_scratch_folder
from offblock.sources.tables import Table
from offblock.streaming import changes, ingest, monitors
from offblock.streaming.replay import replay_input
from offblock.streaming.running import BATCH_ID

NUM_BATCHES = 3


def stream_gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table incrementally from a stream of flights."""
    table = Lake.fresh(spark).gold(gold.GOLD_TABLE)
    flights = _replay_flights(spark, data_dir, *gold.SOURCE_COLUMNS)
    lookups = (read_input(spark, data_dir, name) for name in ("airlines", "airports"))
    return _await_and_read(ingest.enrich_gold(flights, *lookups, table), table)


def stream_flights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily silver aggregates from a stream of flights."""
    table = Lake.fresh(spark).silver(DAILY.name)
    flights = _replay_flights(spark, data_dir, *DAILY.keys, *MEASURE_COLUMNS)
    return _await_and_read(monitors.maintain_daily(flights, table), table)


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-airport delay metrics over sliding three-hour windows from a stream of flights."""
    table = Lake.fresh(spark).silver("airport_delay_windows")
    departure_columns = (
        "origin_airport",
        "scheduled_departure",
        "departure_delay",
        "cancelled",
    )
    flights = _replay_flights(spark, data_dir, *DAILY.keys, *departure_columns)
    return _await_and_read(monitors.maintain_delay_windows(flights, table), table).drop(
        monitors.WINDOW_MONTH
    )


def stream_worst_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each airline's ten worst arrivals from a stream of flights."""
    table = Lake.fresh(spark).gold("worst_arrivals")
    flights = _replay_flights(
        spark, data_dir, "airline", "flight_number", *ROUTE_COLUMNS, "arrival_delay"
    )
    return _await_and_read(monitors.maintain_worst_arrivals(flights, table), table)


def stream_flights_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stream of flights to a table, dropping exact duplicates."""
    table = Lake.fresh(spark).bronze("flights_distinct")
    flights = _replay_flights(spark, data_dir, *FLIGHTS.columns)
    return _await_and_read(changes.drop_copies(flights, table), table).select(
        *FLIGHTS.columns
    )


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each flight's latest update from a stream of corrections and withdrawals."""
    table = Lake.fresh(spark).bronze(LATEST_UPDATES)
    updates = _replay_updates(spark, data_dir, *FLIGHTS.columns)
    return _await_and_read(changes.keep_latest_updates(updates, table), table).select(
        *updates.columns
    )


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of flights to the stream of updates issued within a week after each record was received."""
    table = Lake.fresh(spark).silver("correction_matches")
    flights = _replay_flights(spark, data_dir, *KEY, "arrival_delay", "received_at")
    updates = _replay_updates(spark, data_dir, *KEY, "arrival_delay")
    return _await_and_read(
        changes.match_corrections(flights, updates, table), table
    ).drop(BATCH_ID)


def _run_csv_ingest(lake: Lake, landing_dir: str) -> DataFrame:
    files_per_batch = max(
        1,
        math.ceil(
            files.count_matches(
                lake.spark, f"{landing_dir}/*/{files.VISIBLE_FILE_GLOB}"
            )
            / NUM_BATCHES
        ),
    )
    return _await_and_read(
        ingest.ingest_csv(lake, landing_dir, files_per_batch), lake.bronze(FLIGHTS.name)
    )


def _replay_flights(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay_input(
        spark, data_dir, "flights", ["record_id", *columns], NUM_BATCHES
    )


def _replay_updates(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay_input(
        spark,
        data_dir,
        "flight_updates",
        ["update_id", "issued_at", "withdrawn", *columns],
        NUM_BATCHES,
    )


def _await_and_read(query: StreamingQuery, table: Table) -> DataFrame:
    query.awaitTermination()
    return table.read()
