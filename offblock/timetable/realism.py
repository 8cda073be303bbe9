"""Schedule adherence metrics: padding per route and chronically delayed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.schemas import FLIGHT_MONTH_COLUMNS, ROUTE_COLUMNS


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Compute each route's average padding: scheduled minus actual gate-to-gate time, in minutes.

    Padding lets a flight depart late and still arrive on time. ``recovered_pct`` is the percentage of late
    departures that did, or null if the route has none. Flights missing either duration are excluded.
    """
    completed_flights = flights.filter(measures.has_arrived()).dropna(
        subset=["scheduled_time", "elapsed_time"]
    )
    late_departures = F.count_if(measures.is_delayed())
    recovered_departures = F.count_if(
        measures.is_delayed() & (F.col("arrival_delay") <= 0)
    )
    return completed_flights.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("flights"),
        F.avg("scheduled_time").alias("avg_scheduled_time"),
        F.expr("avg(scheduled_time - elapsed_time) AS avg_padding"),
        late_departures.alias("late_departures"),
        F.try_divide(100.0 * recovered_departures, late_departures).alias(
            "recovered_pct"
        ),
    )


def service_reliability(
    flights: DataFrame, max_delay_minutes: float = 30, min_flights: int = 10
) -> DataFrame:
    """Compute each flight number's monthly failure rate (cancelled or more than ``max_delay_minutes`` late).

    A service is ``chronic`` in a month if it has at least ``min_flights`` flights and more than half failed.
    """
    is_failed = measures.cancelled() | (F.col("arrival_delay") > max_delay_minutes)
    return (
        flights.filter("flight_number IS NOT NULL")
        .groupBy(*FLIGHT_MONTH_COLUMNS, "airline", "flight_number", *ROUTE_COLUMNS)
        .agg(F.count("*").alias("flights"), F.count_if(is_failed).alias("failed"))
        .withColumn("failed_pct", measures.share_pct("failed", "flights"))
        .withColumn(
            "chronic", F.expr(f"flights >= {min_flights} AND 2 * failed > flights")
        )
    )
