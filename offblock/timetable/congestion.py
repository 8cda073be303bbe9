"""Airport congestion metrics around each scheduled departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions import measures, times
from offblock.operators.joins import join_lookup

_SLOT_KEY = ("origin_airport", "planned")


def departure_congestion(flights: DataFrame, minutes: int = 30) -> DataFrame:
    """For each departure, return the count and mean taxi-out of others scheduled within ``minutes`` at its airport.

    To avoid a pairwise self-join, departures are pre-aggregated by airport and minute, then summed over a sliding
    window. Each flight's own contribution is subtracted from the window totals for its minute.
    """
    departures = flights.filter(
        measures.is_operated() & times.has_planned_departure()
    ).select(
        "record_id",
        "origin_airport",
        "taxi_out",
        times.planned_departure().alias("planned"),
    )
    agg_exprs = {
        "flights": "count(*)",
        "taxi_minutes": "sum(taxi_out)",
        "taxi_reports": "count(taxi_out)",
    }
    slot_totals = departures.groupBy(*_SLOT_KEY).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )

    # Partition the window by day as well as airport. Slots near midnight are replicated to the adjacent day.
    day_minutes = times.MINUTES_PER_DAY
    overlapping_days = F.expr(
        f"explode(sequence(floor((planned - {minutes}) / {day_minutes}), floor((planned + {minutes}) / {day_minutes})))"
    )
    sliding_window = (
        Window.partitionBy("origin_airport", "day")
        .orderBy("planned")
        .rangeBetween(-minutes, minutes)
    )
    window_totals = (
        slot_totals.withColumn("day", overlapping_days)
        .withColumns({name: F.sum(name).over(sliding_window) for name in agg_exprs})
        .filter(f"day = floor(planned / {day_minutes})")
        .drop("day")
    )
    other_taxi_sum = "taxi_minutes - coalesce(taxi_out, 0)"
    other_taxi_count = "taxi_reports - int(taxi_out IS NOT NULL)"
    return join_lookup(
        departures, window_totals, _SLOT_KEY, spread_by=["record_id"]
    ).selectExpr(
        "record_id",
        "origin_airport",
        "taxi_out",
        "flights - 1 AS nearby_departures",
        f"try_divide({other_taxi_sum}, {other_taxi_count}) AS nearby_avg_taxi_out",
    )
