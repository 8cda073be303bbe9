"""Row numbers, running totals, ranks and previous values over groups of any size.

A window function processes each group in a single task. These operators first measure the group sizes. If a group
is too large for one task, the data is range-partitioned into equal-sized slices, the window runs within each slice,
and a one-row summary of each slice is carried forward to later slices. Slice assignment depends only on a row's
values, so a task retried after executor loss produces the same result.

Sort columns are ascending with nulls first; see ``nulls_last``, and negate a numeric column to sort descending.
Together they must uniquely identify each row in a group. The input is scanned more than once, so materialize it
first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.tuning import with_pushdown_barrier, estimate_size_bytes
from offblock.settings import ROWS_PER_TASK

SortOrder = Sequence[Column | str]

# Below these thresholds, counting rows or slicing groups is not worth the overhead.
_MIN_BYTES_TO_MEASURE = 16 << 10
_MIN_SLICE_ROWS = 2000
# Limits the number of slice boundaries and carried summaries, and keeps part file numbers at five digits.
_MAX_SLICES = 50_000
_MAX_SAMPLE_ROWS = 1_000_000
_SAMPLES_PER_SLICE = 200


class _RunningAggregate(NamedTuple):
    """Expressions that compute a running aggregate within a slice and carry it across slices."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Column
    accumulate_summaries: Callable[[Column], Column]
    add_carried: Callable[[Column, Column], Column]


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order ``column`` ascending with nulls last."""
    return [F.isnull(column), F.col(column)]


def top_k(df: DataFrame, k: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``k`` rows for any sort order, with their ``position``. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def top_k_per_group(
    df: DataFrame, k: int, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``position``. Spark limits each group before the shuffle."""
    ranked_df = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("bigint")
    )


def partition_into_slices(df: DataFrame, order_by: SortOrder, rows: int) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_slice``. ``rows`` is the approximate row count."""
    num_slices = _slice_count(df, rows, rows)
    if num_slices == 1:
        return df.withColumn("_slice", F.lit(0))
    key = _sort_key(order_by)
    return _with_slice(
        df, key, _sample_slice_boundaries(df, key, rows, num_slices), num_slices
    ).repartitionById(num_slices, "_slice")


def with_position(
    df: DataFrame,
    order_by: SortOrder,
    name: str = "position",
    group_by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Without ``group_by``, the output is globally sorted.

    If the row count is known, pass it as ``rows`` to skip the scan that measures group sizes.
    """
    aggregate = _RunningAggregate(
        within_slice=lambda window: F.row_number().over(window).cast("bigint"),
        summarize_slice=F.count("*"),
        accumulate_summaries=F.sum,
        add_carried=_add_offset,
    )
    return _with_running_aggregate(df, name, order_by, group_by, aggregate, rows)


def with_running_total(
    df: DataFrame,
    value: str,
    order_by: SortOrder,
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of the non-null column ``value``, including the current row."""
    aggregate = _RunningAggregate(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize_slice=F.sum(value),
        accumulate_summaries=F.sum,
        add_carried=_add_offset,
    )
    return _with_running_aggregate(df, name, order_by, group_by, aggregate)


def with_previous(
    df: DataFrame,
    value: Column,
    order_by: SortOrder,
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the last non-null ``value`` preceding each row, for use as a lag or an as-of join match."""
    aggregate = _RunningAggregate(
        within_slice=lambda window: _last_non_null(value).over(_earlier_rows(window)),
        summarize_slice=F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by))),
        accumulate_summaries=_last_non_null,
        add_carried=F.coalesce,
    )
    return _with_running_aggregate(df, name, order_by, group_by, aggregate)


def with_rank(
    df: DataFrame, value: str, name: str = "rank", dense: bool = False
) -> DataFrame:
    """Rank rows by ``value`` descending. Ties share a rank, and null values get a null rank."""
    if _plan_slices(df, ())[1] == 1:
        rank = (F.dense_rank() if dense else F.rank()).over(
            Window.orderBy(F.desc(value))
        )
        return df.withColumn(name, F.when(F.isnotnull(value), rank.cast("bigint")))
    rank_increment = F.lit(1).cast("bigint") if dense else F.count("*")
    increments_df = (
        df.dropna(subset=[value]).groupBy(value).agg(rank_increment.alias("places"))
    )
    cumulative_df = with_running_total(
        increments_df, "places", [-F.col(value)], "taken"
    )
    ranks_df = cumulative_df.select(value, F.expr("taken - places + 1").alias(name))
    return join_lookup(df, ranks_df, [value], spread_by=df.columns).select(
        *df.columns, name
    )


def _add_offset(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _earlier_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(order_by: SortOrder) -> Column:
    sort_columns = (
        F.col(column) if isinstance(column, str) else column for column in order_by
    )
    return F.struct(
        *(column.alias(f"k{index}") for index, column in enumerate(sort_columns))
    )


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    order_by: SortOrder,
    group_by: Sequence[str],
    aggregate: _RunningAggregate,
    rows: int | None = None,
) -> DataFrame:
    rows, num_slices = (
        _plan_slices(df, group_by)
        if rows is None
        else (rows, _slice_count(df, rows, rows))
    )
    if num_slices == 1:
        return df.withColumn(
            name,
            aggregate.within_slice(Window.partitionBy(*group_by).orderBy(*order_by)),
        )

    key = _sort_key([*group_by, *order_by])
    boundaries = _sample_slice_boundaries(df, key, rows, num_slices)
    sliced_df = _with_slice(df, key, boundaries, num_slices)
    within_slice = aggregate.within_slice(
        Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    )
    return (
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumns({name: within_slice, "_piece": F.struct("_slice", *group_by)})
        .join(
            F.broadcast(_carried(sliced_df, boundaries, group_by, aggregate)),
            "_piece",
            "left",
        )
        .withColumn(name, aggregate.add_carried(F.col(name), F.col("_carried")))
        .drop("_piece", "_slice", "_carried")
    )


def _carried(
    sliced_df: DataFrame,
    boundaries: Column,
    group_by: Sequence[str],
    aggregate: _RunningAggregate,
) -> DataFrame:
    """Compute the aggregate carried into each slice from the preceding slices.

    Only the group that spans a slice's upper boundary carries a value forward. The result therefore has at most one
    row per slice and is small enough to broadcast.
    """
    for index, column in enumerate(group_by):
        sliced_df = sliced_df.filter(
            F.get(boundaries, "_slice")[f"k{index}"].eqNullSafe(F.col(column))
        )
    summaries_df = sliced_df.groupBy(F.expr("_slice + 1 AS _slice"), *group_by).agg(
        aggregate.summarize_slice.alias("_summary")
    )
    cumulative = aggregate.accumulate_summaries(F.col("_summary")).over(
        Window.partitionBy(*group_by).orderBy("_slice")
    )
    return summaries_df.select(
        F.struct("_slice", *group_by).alias("_piece"), cumulative.alias("_carried")
    )


def _plan_slices(df: DataFrame, group_by: Sequence[str]) -> tuple[int, int]:
    """Return the row count and the number of slices, which is 1 if no group exceeds the target rows per task."""
    # Distinct rows take at least one byte each, so the size in bytes is an upper bound on the row count.
    if (size_bytes := estimate_size_bytes(df)) <= min(
        ROWS_PER_TASK.of(df.sparkSession), _MIN_BYTES_TO_MEASURE
    ):
        return size_bytes, 1
    rows, max_group_rows = (
        df.groupBy(*group_by)
        .count()
        .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
        .first()
    )
    return rows, _slice_count(df, rows, max_group_rows)


def _slice_count(df: DataFrame, rows: int, max_group_rows: int) -> int:
    rows_per_core = max(
        _MIN_SLICE_ROWS,
        math.ceil(rows / df.sparkSession.sparkContext.defaultParallelism),
    )
    rows_per_slice = min(rows_per_core, ROWS_PER_TASK.of(df.sparkSession))
    return (
        1
        if max_group_rows <= rows_per_slice
        else min(_MAX_SLICES, math.ceil(rows / rows_per_slice))
    )


def _sample_slice_boundaries(
    df: DataFrame, key: Column, rows: int, num_slices: int
) -> Column:
    """Return a sorted array of slice start keys, computed once from a bounded sample."""
    fraction = min(rows, _MAX_SAMPLE_ROWS, num_slices * _SAMPLES_PER_SLICE) / rows
    boundaries_df = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .selectExpr("sort_array(collect_list(key)) AS keys")
        .selectExpr(
            f"transform(sequence(1L, {num_slices - 1}L), i -> get(keys, int(i * size(keys) div {num_slices}))) AS cuts"
        )
    )
    return df.sparkSession.createDataFrame(boundaries_df.toArrow()).scalar()


def _with_slice(
    df: DataFrame, key: Column, boundaries: Column, num_slices: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row's key, using binary search."""
    df = df.withColumns({"_key": key, "_passed": F.lit(0)})
    for bit in reversed(range((num_slices - 1).bit_length())):
        candidate_slice = F.col("_passed") + (1 << bit)
        at_or_above_boundary = F.col("_key") >= F.get(boundaries, candidate_slice - 1)
        df = df.withColumn(
            "_passed",
            F.when(at_or_above_boundary, candidate_slice).otherwise(F.col("_passed")),
        )
    return with_pushdown_barrier(df, "_slice", F.col("_passed")).drop("_key", "_passed")
