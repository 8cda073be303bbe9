"""Query entry points that run the reports with default settings on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.plans.gold import enrich_flights
from offblock.plans.queries import flights_monthly
from offblock.reports import breakdowns, rankings, trends
from offblock.sources.inputs import read_input


def flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flight records as a first sanity check after a load."""
    return trends.flight_count(read_input(spark, data_dir, "flights"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten busiest directed routes."""
    return rankings.top_routes(read_input(spark, data_dir, "flights"))


def top_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five airlines with the highest cancellation rates."""
    return rankings.top_cancellation_rates(read_input(spark, data_dir, "flights"))


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by reason."""
    return rankings.cancellations_by_reason(read_input(spark, data_dir, "flights"))


def top_weather_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten airports with the highest total weather delay."""
    return rankings.top_weather_airports(read_input(spark, data_dir, "flights"))


def worst_arrival_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by their maximum arrival delay."""
    return rankings.worst_arrival_per_airline(read_input(spark, data_dir, "flights"))


def first_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five scheduled departures from LAX on 1 January 2015."""
    return rankings.first_departures(read_input(spark, data_dir, "flights"))


def first_departures_everywhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five scheduled departures per airport and day."""
    return rankings.first_departures_everywhere(read_input(spark, data_dir, "flights"))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airlines by on-time rate, cancellation rate and mean delay."""
    return rankings.airline_scorecard(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airlines")
    )


def monthly_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay of late departures for each month."""
    return trends.monthly_departure_delay(read_input(spark, data_dir, "flights"))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in total flights from the stored monthly silver table."""
    return trends.month_over_month(flights_monthly(spark, data_dir))


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in flight count for each route."""
    return trends.route_month_over_month(read_input(spark, data_dir, "flights"))


def weekday_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures and delays by airport, weekday and hour."""
    return trends.weekday_hour_delays(read_input(spark, data_dir, "flights"))


def airport_rolling_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's daily and seven-day rolling on-time rates."""
    return trends.airport_rolling_on_time(read_input(spark, data_dir, "flights"))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which an airport's on-time rate was below 50%."""
    return trends.airport_disruption_spells(read_input(spark, data_dir, "flights"))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delay by cause for each airline and month."""
    return breakdowns.delay_cause_breakdown(read_input(spark, data_dir, "flights"))


def origin_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold rows by origin airport, city, state and overall."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("flights", "airlines", "airports")
    )
    return breakdowns.origin_geography_rollup(enrich_flights(*tables))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact arrival delay percentiles for each route."""
    return breakdowns.route_delay_percentiles(read_input(spark, data_dir, "flights"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per airport and overall in one pass."""
    return breakdowns.approx_delay_percentiles(read_input(spark, data_dir, "flights"))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft serving each airport."""
    return breakdowns.approx_distinct_aircraft(read_input(spark, data_dir, "flights"))


def airline_delay_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each airline's mean arrival delay, without assuming normality."""
    return breakdowns.airline_delay_bootstrap(read_input(spark, data_dir, "flights"))
