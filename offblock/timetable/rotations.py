"""Analyze aircraft rotations: the legs each aircraft flew, ordered by scheduled departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures, times
from offblock.operators.ordering import with_previous
from offblock.sources.scratch import materialize

_AIRCRAFT_KEY = ["tail_number"]
_LEG_ORDER_BY = ["planned", "record_id"]


def turnarounds(flights: DataFrame) -> DataFrame:
    """Compute the scheduled and actual ground time in minutes between each leg and the previous one.

    ``same_airport`` is false when a leg's origin differs from the previous leg's destination.
    """
    leg = F.struct(
        "record_id", "destination_airport", "planned", "scheduled_time", "arrival_delay"
    )
    planned_ground_sql = "planned - previous.planned - previous.scheduled_time"
    return (
        with_previous(
            _get_flown_legs(flights), leg, _LEG_ORDER_BY, "previous", _AIRCRAFT_KEY
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "record_id",
            "tail_number",
            "origin_airport",
            "previous.record_id AS prev_record_id",
            "previous.destination_airport = origin_airport AS same_airport",
            f"{planned_ground_sql} AS planned_ground_minutes",
            f"{planned_ground_sql} + departure_delay - previous.arrival_delay AS actual_ground_minutes",
        )
    )


def knock_on_delay_chains(flights: DataFrame) -> DataFrame:
    """Attribute late-aircraft delay minutes to the leg where the delay originated.

    A leg inherits delay if it reports a late-aircraft delay and the previous leg arrived late at its origin. Returns
    one row per chain of consecutive such legs, along with its root: the leg immediately before the chain.
    """
    arrival = F.struct("destination_airport", "arrival_delay")
    late_inbound_sql = (
        "previous.arrival_delay > 0 AND previous.destination_airport = origin_airport"
    )
    candidate_root_sql = (
        "IF(inherits, NULL, struct(record_id, airline, origin_airport, arrival_delay))"
    )
    # Only legs that inherit delay or arrived late themselves can be part of a chain.
    candidate_legs = materialize(
        with_previous(
            _get_flown_legs(flights), arrival, _LEG_ORDER_BY, "previous", _AIRCRAFT_KEY
        )
        .withColumn(
            "inherits",
            F.expr(f"coalesce(late_aircraft_delay > 0 AND {late_inbound_sql}, false)"),
        )
        .filter("inherits OR arrival_delay > 0")
        .selectExpr(
            *_AIRCRAFT_KEY,
            *_LEG_ORDER_BY,
            "inherits",
            "late_aircraft_delay",
            f"{candidate_root_sql} AS possible_root",
        )
    )
    return (
        with_previous(
            candidate_legs, F.col("possible_root"), _LEG_ORDER_BY, "root", _AIRCRAFT_KEY
        )
        .filter("inherits")
        .groupBy(
            F.col("root.record_id").alias("root_record_id"),
            "tail_number",
            F.col("root.airline").alias("airline"),
            F.col("root.origin_airport").alias("origin_airport"),
            F.col("root.arrival_delay").alias("root_arrival_delay"),
        )
        .agg(
            F.count("*").alias("knock_on_legs"),
            F.sum("late_aircraft_delay").alias("knock_on_minutes"),
            F.max_by("record_id", F.struct(*_LEG_ORDER_BY)).alias("last_record_id"),
        )
    )


def _get_flown_legs(flights: DataFrame) -> DataFrame:
    is_flown_leg = (
        measures.is_operated()
        & F.isnotnull("tail_number")
        & times.has_planned_departure()
    )
    return flights.filter(is_flown_leg).withColumn("planned", times.planned_departure())
