"""Entry points that run the timetable analyses on a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.timetable import congestion, connections, realism, rotations
from offblock.sources.inputs import read_input


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between consecutive legs."""
    return rotations.turnarounds(read_input(spark, data_dir, "flights"))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late arrivals whose delay propagated to the aircraft's subsequent legs."""
    return rotations.knock_on_delay_chains(read_input(spark, data_dir, "flights"))


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each departure's taxi-out time with the traffic scheduled in the surrounding hour."""
    return congestion.departure_congestion(read_input(spark, data_dir, "flights"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missed connection rate per airline and airport for layovers of 30 to 120 minutes."""
    return connections.missed_connections(read_input(spark, data_dir, "flights"))


def next_flight_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each cancelled flight to the next operated flight on its route."""
    return connections.next_flight_after_cancellation(
        read_input(spark, data_dir, "flights")
    )


def route_schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's schedule padding and how often late departures still arrive on time."""
    return realism.schedule_padding(read_input(spark, data_dir, "flights"))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each flight number is cancelled or over 30 minutes late, and flag chronic cases."""
    return realism.service_reliability(read_input(spark, data_dir, "flights"))
