"""Traffic and on-time performance trends by month, day and hour of the week.

Flights are aggregated first, so every window function runs over calendar periods rather than individual flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.functions import measures, times
from offblock.functions.rounding import rounded_mean, rounded_percent
from offblock.schemas import FLIGHT_MONTH_COLUMNS, ROUTE_COLUMNS


def flight_count(flights: DataFrame) -> DataFrame:
    """Return a single row with the number of flight records."""
    return flights.agg(F.count("*").alias("total_flights"))


def monthly_totals(
    flights_monthly: DataFrame, period: Sequence[str] = ("month",)
) -> DataFrame:
    """Sum the monthly silver table's flight counts across airlines for each period."""
    return flights_monthly.groupBy(*period).agg(
        F.sum("total_flights").alias("total_flights")
    )


def month_over_month(
    flights_monthly: DataFrame, period: Sequence[str] = ("month",)
) -> DataFrame:
    """Compare each month's flight count with the most recent earlier month that has flights."""
    return _with_month_over_month_change(
        monthly_totals(flights_monthly, period), Window.orderBy(*period)
    )


def route_month_over_month(flights: DataFrame) -> DataFrame:
    """Return each route's monthly flight count, change from its previous active month and rank within the month."""
    monthly_counts = flights.groupBy(*ROUTE_COLUMNS, *FLIGHT_MONTH_COLUMNS).agg(
        F.count("*").alias("total_flights")
    )
    monthly_changes = _with_month_over_month_change(
        monthly_counts,
        Window.partitionBy(*ROUTE_COLUMNS).orderBy(*FLIGHT_MONTH_COLUMNS),
    )
    rank_window = Window.partitionBy(*FLIGHT_MONTH_COLUMNS).orderBy(
        F.desc("total_flights")
    )
    return monthly_changes.withColumn("rank", F.rank().over(rank_window).cast("bigint"))


def monthly_departure_delay(
    flights: DataFrame, period: Sequence[str] = ("month",)
) -> DataFrame:
    """Return the mean delay of late departures for each month, rounded to two decimal places.

    To keep rounding exact, integer parts are summed as doubles, which represent them exactly without overflowing, and
    fractional parts are summed as decimals. Pre-aggregating by delay value reduces the number of decimal casts.
    """
    delay_counts = (
        flights.filter(measures.is_operated() & measures.is_delayed())
        .groupBy(*period, "departure_delay")
        .count()
    )
    integer_sum = F.expr("sum((departure_delay - departure_delay % 1) * count)")
    fractional_sum = F.expr(
        "sum(CAST(departure_delay % 1 AS decimal(10, 9)) * CAST(count AS decimal(15, 0)))"
    )
    mean = rounded_mean(integer_sum, fractional_sum, F.sum("count"))
    means = delay_counts.groupBy(*period).agg(mean.alias("avg_departure_delay"))
    return means.withColumn(
        "position", F.row_number().over(Window.orderBy(*period)).cast("bigint")
    )


def weekday_hour_delays(flights: DataFrame) -> DataFrame:
    """Aggregate each airport's departures and delays by scheduled weekday and hour."""
    scheduled_df = flights.filter(times.has_planned_departure()).withColumn(
        "planned", times.planned_departure()
    )
    time_keys = [
        times.weekday_of(F.col("planned")).alias("weekday"),
        times.hour_of(F.col("planned")).alias("hour"),
    ]
    return scheduled_df.groupBy("origin_airport", *time_keys).agg(
        *measures.departure_measures()
    )


def airport_rolling_on_time(flights: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each airport's on-time rate per day and over the ``window_days`` calendar days ending on that day."""
    window = (
        Window.partitionBy("origin_airport")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - window_days, 0)
    )
    departures = F.sum("departures").over(window)
    on_time = F.sum("on_time").over(window)
    return _aggregate_airport_daily(flights).select(
        "origin_airport",
        "flight_date",
        "departures",
        F.expr("100D * on_time / departures AS on_time_pct"),
        departures.alias(f"departures_{window_days}d"),
        (100.0 * on_time / departures).alias(f"on_time_pct_{window_days}d"),
    )


def airport_disruption_spells(
    flights: DataFrame, on_time_threshold: float = 0.5
) -> DataFrame:
    """Find runs of consecutive days on which an airport's on-time rate was below ``on_time_threshold``."""
    disrupted_df = _aggregate_airport_daily(flights).filter(
        F.col("on_time") < on_time_threshold * F.col("departures")
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    island_id = F.unix_date("flight_date") - F.row_number().over(
        Window.partitionBy("origin_airport").orderBy("flight_date")
    )
    return (
        disrupted_df.withColumn("run", island_id)
        .groupBy("origin_airport", "run")
        .agg(
            F.min("flight_date").alias("start_date"),
            F.max("flight_date").alias("end_date"),
            F.count("*").alias("days"),
            F.sum("departures").alias("departures"),
            F.sum("cancellations").alias("total_cancelled"),
            F.sum("weather_minutes").alias("total_weather_delay"),
        )
        .drop("run")
    )


def _with_month_over_month_change(totals: DataFrame, window: WindowSpec) -> DataFrame:
    return (
        totals.withColumn("prev_month_flights", F.lag("total_flights").over(window))
        .withColumn("abs_change", F.expr("total_flights - prev_month_flights"))
        .withColumn(
            "pct_change",
            rounded_percent(F.col("abs_change"), F.col("prev_month_flights")),
        )
    )


def _aggregate_airport_daily(flights: DataFrame) -> DataFrame:
    return (
        flights.filter(times.has_flight_date())
        .groupBy("origin_airport", times.flight_date().alias("flight_date"))
        .agg(
            F.count("*").alias("departures"),
            F.count_if(measures.on_time()).alias("on_time"),
            F.count_if(measures.cancelled()).alias("cancellations"),
            measures.total_minutes("weather_delay").alias("weather_minutes"),
        )
    )
