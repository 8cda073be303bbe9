"""Business metric definitions shared by all tables and reports, as predicates and aggregates for any grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum arrival delay, in minutes, that still counts as on time.
ON_TIME_MINUTES = 15


def is_operated() -> Column:
    """True if the flight operated. A null flag counts as neither operated nor cancelled."""
    return F.expr("cancelled = 0")


def cancelled() -> Column:
    return F.expr("cancelled = 1")


def is_delayed() -> Column:
    """True if the departure delay is positive, even if the flight was later cancelled."""
    return F.expr("departure_delay > 0")


def has_arrived() -> Column:
    """True if the flight operated and has a non-null arrival delay."""
    return is_operated() & F.isnotnull("arrival_delay")


def on_time(minutes: float = ON_TIME_MINUTES) -> Column:
    """True if the flight operated and arrived at most ``minutes`` late."""
    return is_operated() & (F.col("arrival_delay") <= minutes)


def if_operated(column: str) -> Column:
    """Return the column's value for operated flights, and null otherwise."""
    return F.when(is_operated(), F.col(column))


def coalesce_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0.0))


def total_minutes(column: str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.sum(coalesce_zero(column))


def percent_of_rows(condition: Column) -> Column:
    """Return the percentage of rows that meet a condition. Rows where it is null count in the denominator."""
    return 100.0 * F.count_if(condition) / F.count("*")


def share_pct(numerator: str, denominator: str) -> Column:
    """Return one column as a percentage of another, or 0 if the denominator is null or not positive."""
    return F.expr(f"IF({denominator} > 0, 100D * {numerator} / {denominator}, 0D)")


def departure_measures(count_name: str = "total_departures") -> list[Column]:
    """Return total, delayed and cancelled counts, and the mean delay of operated flights, including early ones."""
    return [
        F.count("*").alias(count_name),
        F.count_if(is_delayed()).alias("total_delayed"),
        F.count_if(cancelled()).alias("total_cancelled"),
        F.avg(if_operated("departure_delay")).alias("avg_departure_delay"),
    ]


def route_label(separator: str = " → ") -> Column:
    return F.concat("origin_airport", F.lit(separator), "destination_airport")
