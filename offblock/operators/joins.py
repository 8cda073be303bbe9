"""Join a large fact table with a lookup table that has few rows per key but may have high key cardinality."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from offblock.functions.sql_text import identifier
from offblock.operators.tuning import estimate_size_bytes
from offblock.settings import BROADCAST_BYTES, ROWS_PER_TASK
from offblock.sources.scratch import materialize_with_metrics

# The planner estimates compressed file size, so apply this safety factor before checking the broadcast threshold.
_COMPRESSION_MARGIN = 64
# Keys outside the 1,000 most frequent each hold under 0.1% of the rows, and are joined unsalted.
_MAX_HOT_KEYS = 1000
# Expected number of rows in the hot key sample for a key that fills one task.
_SAMPLES_PER_TASK = 100
# A stream cannot be sampled in advance, so every key gets the same number of salts.
_STREAM_SALTS = 16


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``facts`` with ``lookup``, broadcasting or salting to avoid skew.

    A lookup within ``spark.offblock.broadcastBytes`` is broadcast to avoid shuffling the facts. If the size estimate
    cannot confirm that it fits, the lookup is materialized and measured. Above the threshold, both sides are shuffled
    and hot keys are salted with a hash of ``spread_by`` to distribute their rows across tasks.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    on = list(on)
    broadcast_threshold = BROADCAST_BYTES.of(facts.sparkSession)
    lookup_bytes = estimate_size_bytes(lookup) * _COMPRESSION_MARGIN
    if lookup_bytes > broadcast_threshold:
        lookup, metrics = materialize_with_metrics(
            lookup, size=f"coalesce(sum({_row_bytes_sql(lookup)}), 0)"
        )
        lookup_bytes = metrics["size"]
    if lookup_bytes <= broadcast_threshold:
        return facts.join(F.broadcast(lookup), on, how)

    num_salts = (
        F.lit(_STREAM_SALTS) if facts.isStreaming else estimate_salts_per_key(facts, on)
    )
    if num_salts is None:
        return facts.join(lookup, on, how)
    return (
        with_salt(facts, num_salts, spread_by)
        .join(replicate_per_salt(lookup, num_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def with_salt(
    facts: DataFrame, num_salts: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add a ``_salt`` column in ``[0, num_salts)`` by hashing the ``spread_by`` columns."""
    return facts.withColumn(
        "_salt", F.pmod(F.hash(*map(identifier, spread_by)), num_salts)
    )


def replicate_per_salt(lookup: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once per ``_salt`` value of its key."""
    return lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def estimate_salts_per_key(facts: DataFrame, on: Sequence[str]) -> Column | None:
    """Return the salt count for each row's join key, or None if sampling finds no key above the per-task row limit."""
    rows_per_task = ROWS_PER_TASK.of(facts.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    dtypes = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in on))
    key_counts = (
        facts.select(*on)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") > rows_per_task * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )

    # Bucket keys by power-of-two salt count to keep the expression small.
    keys_by_salt_count = defaultdict(list)
    for row in hot_keys:
        num_tasks = row["count"] / fraction / rows_per_task
        keys_by_salt_count[2 ** math.ceil(math.log2(num_tasks) + 1)].append(row["key"])
    num_salts = F.lit(1)
    for num_tasks, keys in keys_by_salt_count.items():
        num_salts = F.when(key_hash.isin(keys), num_tasks).otherwise(num_salts)
    return num_salts if hot_keys else None


def _row_bytes_sql(df: DataFrame) -> str:
    """Build SQL that estimates a row's in-memory size: a header, eight bytes per column and variable-length data."""
    variable_size_exprs = [
        f"coalesce(octet_length(string({identifier(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType)
    ]
    return " + ".join([f"{8 * (len(df.columns) + 2)}L", *variable_size_exprs])
