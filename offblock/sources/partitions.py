"""Read and overwrite only the table partitions affected by a set of changes.

Partition columns are non-null integers, such as year, month and day, so there are few partitions to list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.sql_text import identifier, literals
from offblock.session import derive_session
from offblock.sources import files
from offblock.sources.scratch import materialize_with_metrics
from offblock.sources.tables import Table

_PENDING_MERGES_DIR = "merges"
# Beyond this many partitions, a task falls back to sorting its remaining rows to limit the memory used by open files.
_CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": 32}


@contextmanager
def without_write_sort(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` with concurrent output writers enabled, so a partitioned write can skip the sort.

    By default each task first sorts its rows by partition, using over ten times their Parquet size in memory.
    The config is set in a separate session because other threads may be writing files whose row order matters.
    """
    spark = df.sparkSession
    view_name = f"offblock_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        yield derive_session(spark, _CONCURRENT_WRITERS_CONFIG).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def build_partition_filter(changes_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a partition pruning filter on ``columns`` that selects the partitions present in ``changes_df``."""
    return _partition_filter_from_names(
        _collect_partition_names(changes_df, columns), columns
    )


def materialize_with_filter(
    changes_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Materialize the changes and build their partition filter (see ``build_partition_filter``) in a single pass."""
    materialized_df, metrics = materialize_with_metrics(
        changes_df, names=f"collect_set({_partition_name_sql(columns)})"
    )
    return materialized_df, _partition_filter_from_names(metrics["names"], columns)


def list_partitions(table: Table) -> DataFrame:
    """Return one row of partition values per partition of a built table, from the catalog without scanning data."""
    partition_spec = F.expr("str_to_map(partition, '/', '=')")
    partition_values = [
        partition_spec[name].try_cast("bigint").alias(name)
        for name in table.definition().partition_by
    ]
    return table.spark.sql(f"SHOW PARTITIONS {table.sql_name}").select(
        *partition_values
    )


def merge_partitions(
    table: Table, changes_df: DataFrame, merge_func: Callable[[DataFrame], DataFrame]
) -> None:
    """Overwrite the partitions present in ``changes_df`` with the result of ``merge_func`` on their existing rows.

    The merged rows are fully staged before any partition is overwritten. If a call is interrupted after staging,
    the next call completes it, so no data is lost. Other partitions are neither read nor written.
    """
    _apply_staged_merge(table)
    existing_df = table.read()
    partition_by = table.definition().partition_by
    affected_partitions = _collect_partition_names(changes_df, partition_by)
    if not affected_partitions:
        return
    staging_dir = f"_staged/{table.name}-{uuid.uuid4().hex}"
    merge_func(
        existing_df.filter(
            _partition_filter_from_names(affected_partitions, partition_by)
        )
    ).write.parquet(f"{table.folder}/{staging_dir}")
    table.save_notes(
        _PENDING_MERGES_DIR, {"staging": staging_dir, "partitions": affected_partitions}
    )
    _apply_staged_merge(table)
    file_system, staging_path = files.resolve_hadoop_path(
        table.spark, f"{table.folder}/{staging_dir}"
    )
    file_system.delete(staging_path, True)


def _partition_name_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression for a row's partition name, such as ``year=2015/month=3``."""
    return " || '/' || ".join(f"'{column}=' || {column}" for column in columns)


def _collect_partition_names(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name
        for (name,) in df.select(*columns)
        .distinct()
        .selectExpr(_partition_name_sql(columns))
        .collect()
    ]


def _partition_filter_from_names(
    names: Sequence[str], columns: Sequence[str]
) -> Column:
    return F.expr(
        f"({_partition_name_sql(columns)}) IN ({literals(names)})" if names else "false"
    )


def _apply_staged_merge(table: Table) -> None:
    """Apply any pending merge to the table, unless the table was rebuilt after the merge was staged."""
    pending = table.notes(_PENDING_MERGES_DIR)
    definition = table.definition()
    if not (pending.current and pending.content):
        return
    staged_df = table.spark.read.schema(table.read().schema).parquet(
        f"{table.folder}/{pending.content['staging']}"
    )
    with without_write_sort(staged_df) as output_df:
        table.replace_partitions(output_df, definition.partition_by)
    table.spark.catalog.refreshTable(table.sql_name)

    # Dynamic overwrite skips partitions whose rows were all deleted, so truncate those explicitly.
    select_list = ", ".join(
        identifier(name)
        for name in staged_df.columns
        if name not in definition.partition_by
    )
    for partition in set(pending.content["partitions"]).difference(
        _collect_partition_names(staged_df, definition.partition_by)
    ):
        target = f"{table.sql_name} PARTITION ({partition.replace('/', ', ')})"
        table.spark.sql(
            f"INSERT OVERWRITE {target} SELECT {select_list} FROM {{staged}} WHERE false",
            staged=staged_df,
        )
    table.save_notes(_PENDING_MERGES_DIR, {})
