"""Small aids that change how fast a plan runs, never what it returns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From this many bytes per core, an input's own splits keep enough cores busy that a shuffle would not pay.
_SPLIT_BYTES = 32 << 20
# Less input than this is not worth a task.
_MIN_PARTITION_BYTES = 256 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """The planner's estimate of a result's size, from the size of the files it reads. Runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *spread_by: Column | str) -> DataFrame:
    """Deal a small input over the cores ahead of costly work per row. A large input is left as it is.

    A Parquet row group is read by one task, so a table of a few row groups would leave most cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    if not _MIN_PARTITION_BYTES < size < cores * _SPLIT_BYTES:
        return df
    return df.repartition(
        min(cores, math.ceil(size / _MIN_PARTITION_BYTES)), *spread_by
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a one-row generator, so that a later filter cannot copy and repeat the work behind it."""
    return df.withColumn(name, F.explode_outer(F.array(value)))
