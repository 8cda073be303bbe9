"""PageRank of airports, with routes weighted by flight count."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.network.solving import PartitionedEdges, run_graph_solver
from offblock.operators.joins import join_lookup
from offblock.schemas import ROUTE_COLUMNS
from offblock.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute monthly airport PageRank to a relative error of about ``tolerance``. Each month's scores sum to 1.

    Rank from teleportation and from dangling nodes (airports without departures) is distributed uniformly. Scores are
    therefore proportional to the expected visits of random walks that start once at every airport and stop at their
    first teleport, so normalization is only needed at the end.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    origin_keys = ["month", "origin_airport"]
    routes = materialize(
        flights.filter(measures.is_operated()).groupBy("month", *ROUTE_COLUMNS).count()
    )
    departures = routes.groupBy(*origin_keys).agg(F.sum("count").alias("departures"))
    transitions = join_lookup(
        routes, departures, origin_keys, spread_by=ROUTE_COLUMNS
    ).select(
        "month",
        *ROUTE_COLUMNS,
        (damping * F.expr("count / departures")).alias("chance"),
    )
    # Give each airport a self-loop with a null probability to represent the walk that starts there.
    airports = routes.select(
        "month", F.explode(F.array(*ROUTE_COLUMNS)).alias("airport")
    ).distinct()
    edges = transitions.union(
        airports.selectExpr("month", "airport", "airport", "NULL")
    )
    visits = run_graph_solver(
        edges,
        ["month"],
        partial(_solve_expected_visits, damping=damping, tolerance=tolerance),
    )
    delete_materialized(routes)

    totals = visits.groupBy("month").agg(F.sum("visits").alias("total"))
    visits_with_totals = join_lookup(visits, totals, ["month"], spread_by=["airport"])
    return visits_with_totals.selectExpr("month", "airport", "visits / total AS score")


def _solve_expected_visits(
    edges: PartitionedEdges, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``visits = 1 + incoming visits`` by Jacobi iteration, with one shuffle per step.

    Each job runs many steps. The remaining error decays geometrically, so Aitken extrapolation from the current iterate
    and those two and four steps back removes most of it. The step count is high enough to reduce the error even with a
    worst-case extrapolation.
    """
    max_ratio = damping**2
    steps_per_job = max(5, math.ceil(math.log(0.3 * (1 - max_ratio), damping)))
    ratio = f"least(greatest(try_divide(visits - back_2, back_2 - back_4), 0), {max_ratio!r}D)"
    updates = (
        f"visits + (visits - back_2) * {ratio} / (1 - {ratio}) AS visits",
        "abs(1 - back_2 / visits) AS moved",
    )

    self_loops = edges.rows.filter("chance IS NULL")
    state = materialize(
        self_loops.selectExpr("month", "origin_airport AS airport", "1D AS visits")
    )
    while True:
        visits = state.select("month", "airport", "visits")
        for remaining in range(steps_per_job, 0, -1):
            visits = _step(
                edges,
                (
                    visits.withColumn(f"back_{remaining}", F.col("visits"))
                    if remaining in (2, 4)
                    else visits
                ),
            )
        previous_state = state
        state, metrics = materialize_with_metrics(
            visits.selectExpr("month", "airport", *updates), moved="nvl(max(moved), 0)"
        )
        delete_materialized(previous_state)
        if metrics["moved"] * max_ratio <= tolerance * (1 - max_ratio):
            return state


def _step(edges: PartitionedEdges, state: DataFrame) -> DataFrame:
    """Propagate visits by one hop. Each airport's other columns are preserved through its self-loop."""
    passthrough_exprs = (
        f"max(IF(chance IS NULL, {name}, NULL)) AS {name}" for name in state.columns[3:]
    )
    by_destination = edges.leaving(state).groupBy(
        "month", F.col("destination_airport").alias("airport")
    )
    return by_destination.agg(
        F.expr("sum(nvl(chance * visits, 1)) AS visits"),
        *map(F.expr, passthrough_exprs),
    )
