"""Deterministic, bounded-size samples for model fitting. They depend only on row values, never on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 53


def uniform_hash(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, key: str, limit: int, total_rows: int) -> DataFrame:
    """Sample ``limit`` of the ``total_rows`` rows in ``df`` (or all if there are fewer), deduplicated by ``key``.

    A hash filter is applied first, so that little more than the sample itself is shuffled and sorted.
    """
    prefiltered = df.filter(
        uniform_hash(key) * total_rows < 1.2 * limit + 100
    ).dropDuplicates([key])
    return prefiltered.orderBy(uniform_hash(key), key).limit(limit)
