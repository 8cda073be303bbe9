"""Compute exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.ordering import with_running_total
from offblock.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's non-null count ``n`` and a nearest-rank ``p<percentile>`` column for each percentile.

    Rows are aggregated to counts per distinct value before the shuffle. The p-th percentile is then the smallest
    value whose cumulative count reaches p percent of the group.
    """
    histogram = materialize(
        df.filter(F.col(value).isNotNull()).groupBy(*group_by, value).count()
    )
    group_sizes = histogram.groupBy(*group_by).agg(F.sum("count").alias("n"))
    cumulative_counts = with_running_total(
        histogram, "count", [value], "reached", group_by
    )
    return (
        join_lookup(
            cumulative_counts, group_sizes, group_by, "inner", spread_by=[value]
        )
        .groupBy(*group_by, "n")
        .agg(
            *(
                F.expr(f"min(IF(reached * 100 >= n * {p}, {value}, NULL)) AS p{p}")
                for p in percentiles
            )
        )
    )
