"""Materialize intermediate results to shared storage so that they survive executor loss.

All results are written to one randomly named subfolder per application, which is deleted on exit.
Nothing outside that subfolder is ever deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offblock.sources import files

# Maps each checkpoint directory to this application's scratch subfolder.
_app_scratch_folders: dict[str, str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "steps_of_block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{os.path.realpath(tempfile.gettempdir())}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that is cleaned up when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_folders:
        _app_scratch_folders[checkpoint_dir] = _create_app_scratch_folder(
            spark, checkpoint_dir
        )
    return f"{_app_scratch_folders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    folder = new_scratch_folder(df.sparkSession, "step")
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(folder)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the SQL aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return materialized_df, observation.get


def read_materialized(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a result of ``materialize`` in another session of the same application."""
    return spark.read.schema(materialized_df.schema).parquet(
        _materialized_folders[materialized_df]
    )


def delete_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete results of ``materialize`` that will not be read again, such as the previous iteration's state."""
    for df in materialized_dfs:
        _delete_folder(df.sparkSession, _materialized_folders.pop(df))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete results materialized within a ``with`` block on exit, so long jobs do not accumulate scratch data.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_context = copy_context()
    temp_folders: list[str] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield lambda df: outer_context.run(materialize, df)
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _create_app_scratch_folder(spark: SparkSession, parent_dir: str) -> str:
    folder = f"{parent_dir}/offblock-{uuid.uuid4().hex}"
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
