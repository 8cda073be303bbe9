"""Append-only streaming jobs: CSV ingestion into bronze and flight enrichment into gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.plans.bronze import add_flight_files
from offblock.plans.gold import enrich_flights
from offblock.schemas import FLIGHTS
from offblock.sources.csv_files import CsvSource
from offblock.sources.lake import Lake
from offblock.sources.tables import Table
from offblock.streaming.replay import read_landing
from offblock.streaming.running import start_foreach_batch, build_stream_writer

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_csv(
    lake: Lake, landing_dir: str, files_per_batch: int = 1000, every: str | None = None
) -> StreamingQuery:
    """Ingest flight CSV files as they land, appending valid records to bronze and quarantining the rest.

    Deliveries must land atomically, via a rename. The stream only tracks which files are new. Each micro-batch runs as
    a regular load, parallelized across tasks and logged, so it is idempotent and can extend a batch job's output.
    """
    source = CsvSource(lake.spark, landing_dir)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        if entries := batch_df.distinct().toArrow()["entry"].to_pylist():
            add_flight_files(lake, source.only(entries), quarantine=True)

    file_stream = read_landing(
        lake.spark, landing_dir, _BINARY_FILE_SCHEMA, files_per_batch, "binaryFile"
    )
    entries = source.named(
        file_stream.selectExpr("_metadata.file_path AS path")
    ).select("entry")
    return start_foreach_batch(entries, lake.bronze(FLIGHTS.name), load_batch, every)


def enrich_gold(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append flights to gold with airline and airport names. The file sink's log ensures exactly-once writes."""
    enriched = enrich_flights(flights, airlines, airports, keep=["record_id"])
    table.create_if_absent(enriched)
    return (
        build_stream_writer(enriched, table, every)
        .format("parquet")
        .option("compression", "snappy")
        .start(table.location)
    )
