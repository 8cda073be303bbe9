"""Run iterative algorithms on many graphs at once by repeatedly joining vertex state with edges.

Flights are first reduced to edges, which form independent graphs: one per month, airline or day. The edges are counted,
partitioned and sorted once. Each iteration then joins them in a single job without reshuffling them, and replaces the
materialized state of the previous iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import (
    replicate_per_salt,
    estimate_salts_per_key,
    with_salt,
)
from offblock.session import derive_session
from offblock.settings import ROWS_PER_TASK
from offblock.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
    read_materialized,
    temporary_steps,
)

# Smaller partitions do not justify the overhead of a task in every iteration.
_MIN_ROWS_PER_PARTITION = 20_000


class PartitionedEdges(NamedTuple):
    """Edges partitioned by their ``origin`` columns, with hot keys split across partitions according to ``salts``."""

    rows: DataFrame
    origin: list[str]
    salts: Column | None

    def leaving(self, state: DataFrame) -> DataFrame:
        """Join each state row with the outgoing edges of its ``airport``."""
        state = state.withColumnRenamed("airport", "origin_airport")
        return self.rows.join(
            state if self.salts is None else replicate_per_salt(state, self.salts),
            self.origin,
        )


def run_graph_solver(
    edges: DataFrame,
    graph_keys: Sequence[str],
    solve: Callable[[PartitionedEdges], DataFrame],
    size_sql: str = "count(*)",
) -> DataFrame:
    """Partition the edges and run ``solve`` on them, retaining only the materialized state that it returns.

    ``graph_keys`` are the columns that identify a graph. ``size_sql`` is a SQL aggregate over a graph's edges that
    estimates the rows processed per iteration. Iterations run in a separate session with a fixed join strategy and
    partition count, because adaptive replanning after every stage would cost more than the stages themselves.
    """
    spark = edges.sparkSession
    join_keys = [*graph_keys, "origin_airport"]
    with temporary_steps(spark) as retain:
        materialized, metrics = materialize_with_metrics(edges, edges="count(*)")
        (num_rows,) = (
            materialized.groupBy(*graph_keys)
            .agg(F.expr(f"{size_sql} AS size"))
            .selectExpr("nvl(sum(size), 0)")
            .first()
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_PARTITION
        )
        settings = {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            # Let identical stages reuse compiled code from the codegen cache.
            "spark.sql.codegen.useIdInClassName": False,
            "spark.sql.shuffle.partitions": max(
                1, parallelism, math.ceil(num_rows / ROWS_PER_TASK.default)
            ),
        }
        solver_edges = read_materialized(materialized, derive_session(spark, settings))
        num_salts = (
            estimate_salts_per_key(materialized, join_keys)
            if metrics["edges"] > ROWS_PER_TASK.of(spark)
            else None
        )
        if num_salts is not None:
            solver_edges, join_keys = with_salt(
                solver_edges, num_salts, solver_edges.columns
            ), [*join_keys, "_salt"]
        solver_edges = (
            solver_edges.repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            return retain(
                read_materialized(
                    solve(PartitionedEdges(solver_edges, join_keys, num_salts)), spark
                )
            )
        finally:
            solver_edges.unpersist()


def propagate_min(
    edges: PartitionedEdges, initial_state: DataFrame, message: Column
) -> DataFrame:
    """Propagate the minimum ``value`` along the edges until convergence, keeping the starting value as ``initial``.

    ``initial_state`` contains the graph keys, ``airport``, ``value`` and any additional key columns. ``message`` is the
    candidate value that an edge sends to its destination, given the ``value`` at its origin, or null to send nothing.
    Each iteration relaxes only the outgoing edges of airports whose value improved in the previous iteration.
    """
    keys = [name for name in initial_state.columns if name not in ("airport", "value")]
    min_values = initial_state.groupBy(*keys, "airport").agg(
        F.min("value").alias("value")
    )
    state = materialize(
        min_values.selectExpr("*", "value AS initial", "true AS improved")
    )
    while True:
        frontier = state.filter("improved").select(*keys, "airport", "value")
        outgoing = edges.leaving(frontier).withColumnRenamed(
            "destination_airport", "airport"
        )
        messages = outgoing.select(*keys, "airport", message.alias("offer"))
        next_state = state.unionByName(
            messages.filter("offer IS NOT NULL"), allowMissingColumns=True
        )
        next_state = next_state.groupBy(*keys, "airport").agg(
            F.expr("least(min(value), min(offer)) AS value"),
            F.expr("min(initial) AS initial"),
            F.expr("min(value) IS NULL OR min(offer) < min(value) AS improved"),
        )
        previous_state, (state, metrics) = state, materialize_with_metrics(
            next_state, improved="count_if(improved)"
        )
        delete_materialized(previous_state)
        if not metrics["improved"]:
            return state
