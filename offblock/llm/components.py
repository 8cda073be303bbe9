"""Scalable connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component, given edges from an ``id`` to a smaller ``root``.

    The smallest id of each component has no output row. Adjacency lists are never collected in one place, and the
    number of iterations grows only logarithmically with component size.
    """
    edges = materialize(edges.select("id", "root").distinct())
    while True:
        # Large star: link each id to the smallest root of its root.
        min_roots = edges.groupBy(F.col("id").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = join_lookup(edges, min_roots, ["root"], spread_by=["id"])
        edges, large_star_changes = _checkpoint_edges(
            edges,
            large_star,
            "id",
            "coalesce(lowest, root)",
            moved="lowest IS NOT NULL",
        )
        # Small star: when an id has several roots, the smallest becomes the root of the others.
        min_roots = edges.groupBy("id").agg(F.min("root").alias("lowest"))
        small_star = join_lookup(edges, min_roots, ["id"], spread_by=["root"])
        edges, small_star_changes = _checkpoint_edges(
            edges,
            small_star,
            "if(root = lowest, id, root)",
            "lowest",
            moved="root != lowest",
        )
        if not large_star_changes and not small_star_changes:
            return edges.select("id", "root")


def _checkpoint_edges(
    previous: DataFrame, joined: DataFrame, id_expr: str, root_expr: str, moved: str
) -> tuple[DataFrame, int]:
    """Deduplicate and materialize the new edges, delete ``previous``, and return the edges and how many changed."""
    edges = joined.selectExpr(
        f"{id_expr} AS id", f"{root_expr} AS root", f"{moved} AS moved"
    )
    distinct_edges = edges.groupBy("id", "root").agg(F.max("moved").alias("moved"))
    materialized, metrics = materialize_with_metrics(
        distinct_edges, moves="count_if(moved)"
    )
    delete_materialized(previous)
    return materialized, metrics["moves"]
