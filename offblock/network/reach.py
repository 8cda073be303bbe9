"""Airport reachability: shortest paths, connected components and earliest arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures, times
from offblock.network.solving import PartitionedEdges, run_graph_solver, propagate_min
from offblock.operators.joins import join_lookup
from offblock.schemas import ROUTE_COLUMNS

_AIRLINE_MONTH = ["airline", "month"]


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the minimum number of legs for each airport pair connected by a single airline's operated routes."""

    def search_breadth_first(routes: PartitionedEdges) -> DataFrame:
        nonstop_exprs = (
            "airline",
            "origin_airport AS start",
            "destination_airport AS airport",
            "1L AS value",
        )
        return propagate_min(
            routes, routes.rows.selectExpr(*nonstop_exprs), F.col("value") + 1
        )

    routes = (
        flights.filter(measures.is_operated())
        .select("airline", *ROUTE_COLUMNS)
        .distinct()
    )
    pair_count_sql = (
        "count(DISTINCT origin_airport) * count(DISTINCT destination_airport)"
    )
    shortest_paths = run_graph_solver(
        routes, ["airline"], search_breadth_first, pair_count_sql
    ).filter("start <> airport")
    return shortest_paths.select("airline", "start", "airport", "value").toDF(
        "airline", *ROUTE_COLUMNS, "legs"
    )


def network_components(flights: DataFrame) -> DataFrame:
    """Find the weakly connected components per airline and month, labelling each with its smallest airport code."""

    def propagate_labels(edges: PartitionedEdges) -> DataFrame:
        seeds = edges.rows.selectExpr(
            *_AIRLINE_MONTH,
            "origin_airport AS airport",
            f"least({', '.join(ROUTE_COLUMNS)}) AS value",
        )
        return propagate_min(edges, seeds, F.col("value"))

    reverse = F.struct(
        *(
            F.col(column).alias(name)
            for column, name in zip(reversed(ROUTE_COLUMNS), ROUTE_COLUMNS)
        )
    )
    edges = flights.filter(measures.is_operated()).select(
        *_AIRLINE_MONTH, F.inline(F.array(F.struct(*ROUTE_COLUMNS), reverse))
    )
    labels = run_graph_solver(edges.distinct(), _AIRLINE_MONTH, propagate_labels)
    component_sizes = labels.groupBy(*_AIRLINE_MONTH, "value").agg(
        F.count("*").alias("component_size")
    )
    components = join_lookup(
        labels, component_sizes, [*_AIRLINE_MONTH, "value"], spread_by=["airport"]
    )
    return components.selectExpr(
        *_AIRLINE_MONTH, "airport", "value AS component", "component_size"
    )


def earliest_arrivals(
    flights: DataFrame, hub: str = "LAX", transfer_minutes: float = 30
) -> DataFrame:
    """Return the earliest scheduled arrival at every airport reachable from ``hub`` on each day's flights.

    ``arrival_minute`` is measured from the start of the day and allows any number of transfers; ``nonstop_minute``
    considers only nonstop flights.
    """

    def propagate_arrivals(legs: PartitionedEdges) -> DataFrame:
        hub_departures = legs.rows.filter(F.col("origin_airport") == hub)
        nonstop_arrivals = hub_departures.selectExpr(
            "flight_date", "destination_airport AS airport", "arrives AS value"
        )
        connecting_arrival = F.when(
            F.col("leaves") >= F.col("value") + transfer_minutes, F.col("arrives")
        )
        return propagate_min(legs, nonstop_arrivals, connecting_arrival)

    is_valid = (
        measures.is_operated()
        & times.has_planned_departure()
        & (F.col("scheduled_time") > 0)
    )
    departure_columns = [
        times.flight_date().alias("flight_date"),
        times.minute_of_day("scheduled_departure").alias("leaves"),
    ]
    legs = (
        flights.filter(is_valid & (F.col("destination_airport") != hub))
        .groupBy(*departure_columns, *ROUTE_COLUMNS)
        .agg(F.min("scheduled_time").alias("duration"))
        .selectExpr(
            "flight_date", *ROUTE_COLUMNS, "leaves", "leaves + duration AS arrives"
        )
    )
    arrivals = run_graph_solver(legs, ["flight_date"], propagate_arrivals)
    return arrivals.selectExpr(
        "flight_date", "airport", "value AS arrival_minute", "initial AS nonstop_minute"
    )
