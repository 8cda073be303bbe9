"""Tiled joins of two large datasets: each row is hash-bucketed on its own axis and replicated along the other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replicate_to_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row once per bucket ID in ``[0, num_buckets)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets).cast("int") - 1))


def hash_bucket(num_buckets: Column | int, key: str) -> Column:
    """Assign each row a bucket ID in ``[0, num_buckets)`` by hashing ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
