"""Typed input tables, stored as one Parquet file or folder per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.schemas import AIRLINES, AIRPORTS, FLIGHTS

LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "flights": f"record_id bigint, {FLIGHTS.ddl}, received_at timestamp",
    "flight_updates": f"update_id bigint, issued_at timestamp, withdrawn boolean, {FLIGHTS.ddl}",
    "airlines": AIRLINES.ddl,
    "airports": AIRPORTS.ddl,
    "flight_lines": LINES_SCHEMA,
    "lookup_lines": LINES_SCHEMA,
    "traffic_history": "unique_id string, ds date, y double",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
