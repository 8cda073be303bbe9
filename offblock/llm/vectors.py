"""Helpers for validating embedding tables and ranking nearest-neighbour search results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.ordering import top_k_per_group


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with its ``embedding`` cast to double precision.

    Rows are dropped if the ID is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. For duplicate IDs, the lexicographically smallest vector is kept.
    """
    vector = F.col("embedding")
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark sorts NaN above infinity, so checking the maximum component excludes both.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )
    valid_vectors = embeddings.filter(
        F.isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    )
    grouped = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return grouped.agg(F.min(vector).cast("array<double>").alias("embedding"))


def rank_neighbours(candidates: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top ``k`` neighbours per query with a 1-based ``rank``.

    ``order_by`` must sort the nearest neighbours first. Ties are broken by ascending ``vec_id``.
    """
    top_k = top_k_per_group(candidates, k, ["query_id"], [order_by, "vec_id"])
    return top_k.select(
        "query_id",
        F.col("position").cast("int").alias("rank"),
        *candidates.drop("query_id").columns,
    )
