"""Ranking and top-k reports for routes, airlines, airports and departures.

Ties are always broken, by code unless stated otherwise, so every ranking is deterministic.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.functions.rounding import rounded_percent
from offblock.operators.joins import join_lookup
from offblock.operators.ordering import top_k, top_k_per_group, with_position, with_rank
from offblock.schemas import ROUTE_COLUMNS
from offblock.sources.scratch import materialize

AIRPORT_DAY = ("year", "month", "day", "origin_airport")
_DEPARTURE_COLUMNS = (
    "flight_number",
    "airline",
    "destination_airport",
    "scheduled_departure",
)


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` directed routes with the most flights."""
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("total_flights"))
    return top_k(
        routes.withColumn("route", measures.route_label()),
        k,
        [F.desc("total_flights"), *ROUTE_COLUMNS],
    )


def top_cancellation_rates(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` airlines with the highest cancellation percentage, ranked by the rounded value."""
    rates = (
        flights.groupBy("airline")
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(measures.cancelled()).alias("total_cancelled"),
        )
        .withColumn(
            "cancellation_percentage",
            rounded_percent(F.col("total_cancelled"), F.col("total_flights")),
        )
    )
    return top_k(rates, k, [F.desc("cancellation_percentage"), "airline"])


def top_weather_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` origin airports with the highest total weather delay."""
    totals = flights.groupBy("origin_airport").agg(
        measures.total_minutes("weather_delay").alias("total_weather_delay")
    )
    return top_k(totals, k, [F.desc("total_weather_delay"), "origin_airport"])


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Count cancellations by non-null reason, most frequent first. Free-text reasons can have high cardinality."""
    with_reason_df = flights.filter("cancellation_reason IS NOT NULL")
    reason_counts = materialize(
        with_reason_df.groupBy("cancellation_reason").agg(
            F.count("*").alias("total_cancelled")
        )
    )
    return with_position(
        reason_counts, [-F.col("total_cancelled"), "cancellation_reason"]
    )


def worst_arrival_per_airline(
    flights: DataFrame, row_id: str = "record_id"
) -> DataFrame:
    """Return each airline's most delayed arrivals, including ties, with their dense rank across airlines.

    If all of an airline's arrival delays are null, all its flights are returned with a null rank.
    """
    max_delays = materialize(
        flights.groupBy("airline").agg(F.max("arrival_delay").alias("worst"))
    )
    columns = [row_id, "airline", "flight_number", *ROUTE_COLUMNS, "arrival_delay"]
    ranked_df = with_rank(max_delays, "worst", dense=True)
    joined_df = join_lookup(
        flights.select(*columns), ranked_df, ["airline"], "inner", spread_by=[row_id]
    )
    return joined_df.filter("arrival_delay <=> worst").select(*columns, "rank")


def first_departures(
    flights: DataFrame,
    origin: str = "LAX",
    date: datetime.date = datetime.date(2015, 1, 1),
    k: int = 5,
    row_id: str = "record_id",
) -> DataFrame:
    """Return an airport's first ``k`` scheduled departures on a date. Ties share a rank; null times are unranked."""
    date_filter = (
        (F.col("year") == date.year)
        & (F.col("month") == date.month)
        & (F.col("day") == date.day)
    )
    earliest_df = top_k(
        flights.filter(date_filter & (F.col("origin_airport") == origin)),
        k,
        _timetable_order(row_id),
    )
    rank = (
        F.dense_rank()
        .over(Window.orderBy(F.asc_nulls_last("scheduled_departure")))
        .cast("bigint")
    )
    return earliest_df.select(
        *_DEPARTURE_COLUMNS,
        "position",
        F.when(F.isnotnull("scheduled_departure"), rank).alias("rank"),
    )


def first_departures_everywhere(
    flights: DataFrame, k: int = 5, row_id: str = "record_id"
) -> DataFrame:
    """Return the first ``k`` scheduled departures per airport and day."""
    earliest_df = top_k_per_group(flights, k, AIRPORT_DAY, _timetable_order(row_id))
    return earliest_df.select(*AIRPORT_DAY, "position", row_id, *_DEPARTURE_COLUMNS)


def worst_arrivals(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return each airline's ``k`` most delayed arrivals, breaking ties by ascending ``record_id``."""
    non_null_df = flights.filter("arrival_delay IS NOT NULL")
    most_delayed_df = top_k_per_group(
        non_null_df, k, ["airline"], [F.desc("arrival_delay"), "record_id"]
    )
    return most_delayed_df.select(
        "airline",
        "position",
        "record_id",
        "flight_number",
        *ROUTE_COLUMNS,
        "arrival_delay",
    )


def airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return each airline's name, flight count, reliability metrics and busiest origin, ranked by on-time rate."""
    arrival_delay = measures.if_operated("arrival_delay")
    origin_totals = flights.groupBy("airline", "origin_airport").agg(
        F.count("*").alias("flights"),
        F.count_if(measures.cancelled()).alias("cancellations"),
        F.count_if(measures.on_time()).alias("on_time"),
        F.sum(arrival_delay).alias("minutes"),
        F.count(arrival_delay).alias("arrivals"),
    )
    metrics = materialize(
        origin_totals.groupBy("airline").agg(
            F.expr("sum(flights) AS total_flights"),
            F.expr("100D * sum(cancellations) / sum(flights) AS cancelled_pct"),
            F.expr("100D * sum(on_time) / sum(flights) AS on_time_pct"),
            F.expr("try_divide(sum(minutes), sum(arrivals)) AS avg_arrival_delay"),
            F.expr(
                "min_by(origin_airport, struct(-flights, origin_airport)) AS busiest_origin"
            ),
        )
    )
    airline_names = (
        airlines.groupBy("iata_code")
        .agg(F.min("airline"))
        .toDF("airline", "airline_name")
    )
    joined_df = with_rank(metrics, "on_time_pct").join(airline_names, "airline", "left")
    return joined_df.select("airline", "airline_name", *metrics.columns[1:], "rank")


def _timetable_order(row_id: str) -> list[Column]:
    columns = (
        "scheduled_departure",
        "airline",
        "flight_number",
        "destination_airport",
        row_id,
    )
    return [F.asc_nulls_last(name) for name in columns]
