"""Helpers for processing DataFrame rows with NumPy in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.operators.tuning import with_pushdown_barrier, repartition_if_small
from offblock.sources.files import list_input_files

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def prepare_text_batches(docs: DataFrame) -> DataFrame:
    """Prepare for expensive text processing: use all cores, and cap Arrow batches at 2 MB unless already configured.

    Processing a batch takes tens of times its size in memory, so Spark's default would cause executor memory pressure.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    has_enough_files = (
        len(list_input_files(docs)) >= docs.sparkSession.sparkContext.defaultParallelism
    )
    return docs if has_enough_files else repartition_if_small(docs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    input_col: Column,
    output_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``batch_fn`` to each Arrow batch of ``input_col``.

    Existing columns with the same names are replaced. All others stay in the JVM, regardless of name or type.
    """
    schema = StructType.fromDDL(output_ddl)

    def compute(values: pa.Array) -> pa.Array:
        results = pa.StructArray.from_arrays(list(batch_fn(values)), schema.names)
        # Workers are reused, and memory retained by Arrow's pool is unavailable to NumPy and Python in later tasks.
        pa.default_memory_pool().release_unused()
        return results

    result_col = unique_column_name(df, "computed")
    computed = with_pushdown_barrier(
        df, result_col, F.arrow_udf(compute, schema)(input_col)
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)
