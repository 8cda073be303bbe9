"""Plausibility checks for flight records: cross-field consistency and route distances."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.times import has_flight_date, is_clock_time
from offblock.operators.joins import join_lookup
from offblock.schemas import DELAY_CAUSE_COLUMNS, CLOCK_TIME_COLUMNS, ROUTE_COLUMNS

EARTH_RADIUS_MILES = 3958.8


def consistency_rules(tolerance_minutes: float = 0.5) -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""

    def exceeds_tolerance(left: str, right: str) -> Column:
        return F.expr(f"abs({left} - {right})") > tolerance_minutes

    cause_total_sql = " + ".join(
        f"coalesce({cause}, 0)" for cause in DELAY_CAUSE_COLUMNS
    )
    return {
        "invalid_date": ~has_flight_date(),
        "invalid_clock": reduce(
            or_, (~is_clock_time(column) for column in CLOCK_TIME_COLUMNS)
        ),
        "cancelled_without_reason": F.expr(
            "cancelled = 1 AND cancellation_reason IS NULL"
        ),
        "reason_without_cancellation": F.expr(
            "cancelled = 0 AND cancellation_reason IS NOT NULL"
        ),
        "cancelled_but_arrived": F.expr("cancelled = 1 AND arrival_delay IS NOT NULL"),
        "causes_mismatch": F.coalesce(*DELAY_CAUSE_COLUMNS).isNotNull()
        & exceeds_tolerance(cause_total_sql, "arrival_delay"),
        "elapsed_mismatch": exceeds_tolerance(
            "taxi_out + air_time + taxi_in", "elapsed_time"
        ),
    }


def find_inconsistent_records(
    flights: DataFrame, tolerance_minutes: float = 0.5
) -> DataFrame:
    """Return one row per record and violated rule, using a single scan and no shuffle."""
    violations = [
        F.when(condition, name)
        for name, condition in consistency_rules(tolerance_minutes).items()
    ]
    return flights.select(
        "record_id", F.explode_outer(F.array(*violations)).alias("rule")
    ).filter("rule IS NOT NULL")


def great_circle_miles(start: str, end: str) -> Column:
    """Return the haversine distance in miles between two struct columns of latitude and longitude in degrees."""
    haversine = F.expr(
        f"pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2) + cos(radians({start}.latitude)) "
        f"* cos(radians({end}.latitude)) * pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2)"
    )
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped))


def check_route_distances(
    flights: DataFrame, airports: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Count flights per route whose distance is outside the relative ``tolerance`` of the great-circle distance."""
    coordinates_df = (
        airports.dropna(subset=["latitude", "longitude"])
        .groupBy("iata_code")
        .agg(F.min(F.struct("latitude", "longitude")))
    )
    distances_df = flights.groupBy(*ROUTE_COLUMNS, "distance").count()
    for join_key, endpoint in zip(ROUTE_COLUMNS, ("origin", "destination")):
        distances_df = join_lookup(
            distances_df,
            coordinates_df.toDF(join_key, endpoint),
            [join_key],
            spread_by=[*ROUTE_COLUMNS, "distance"],
        )

    expected_miles = F.col("great_circle_miles")
    deviating_count = F.when(
        F.abs(F.col("distance") - expected_miles) > tolerance * expected_miles,
        F.col("count"),
    ).otherwise(0)
    return (
        distances_df.withColumn(
            "great_circle_miles", great_circle_miles("origin", "destination")
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("count").alias("flights"),
            F.max(expected_miles).alias("great_circle_miles"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
            F.sum(F.when(expected_miles.isNotNull(), deviating_count)).alias(
                "deviating_flights"
            ),
        )
    )
