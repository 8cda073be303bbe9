"""Streaming file sources for live ingestion and for backfilling a streaming job from a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offblock.operators.tuning import estimate_size_bytes
from offblock.sources import files
from offblock.sources.inputs import SCHEMAS, input_path, read_input
from offblock.sources.scratch import new_scratch_folder

_TARGET_FILE_BYTES = 128 << 20
_MIN_FILE_BYTES = 1 << 20
# Moved files keep their modification time, and by default Spark skips files over a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files as a stream from a landing directory and its subdirectories."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.load(path, file_format, schema, **options)


def replay_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    num_batches: int,
) -> DataFrame:
    """Replay the selected columns of an entire input table, unchanged, in roughly ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise, a copy range-partitioned on the first column is used.
    """
    path = input_path(data_dir, name)
    if (
        num_files := files.count_matches(spark, f"{path}/{files.VISIBLE_FILE_GLOB}")
    ) >= num_batches:
        return read_landing(
            spark, path, SCHEMAS[name], math.ceil(num_files / num_batches)
        ).select(*columns)

    df = read_input(spark, data_dir, name).select(*columns)
    batch_bytes = estimate_size_bytes(df) / num_batches
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(batch_bytes / _MIN_FILE_BYTES)
    )
    files_per_batch = max(
        1, target_parallelism, math.ceil(batch_bytes / _TARGET_FILE_BYTES)
    )
    staging_path = new_scratch_folder(spark, "replay")
    df.repartitionByRange(num_batches * files_per_batch, columns[0]).write.parquet(
        staging_path
    )
    return read_landing(spark, staging_path, df.schema, files_per_batch)
