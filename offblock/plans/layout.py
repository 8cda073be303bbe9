"""Jobs that change the file layout of flights tables without modifying the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.sql_text import identifier
from offblock.functions.times import utc_date
from offblock.operators.joins import join_lookup
from offblock.operators.ordering import nulls_last, with_position
from offblock.plans.loads import LOAD_COLUMN, get_load_numbers
from offblock.schemas import FLIGHT_MONTH_COLUMNS, ValidationError
from offblock.sources import files
from offblock.sources.partitions import without_write_sort
from offblock.sources.scratch import materialize_with_metrics
from offblock.sources.tables import Table, WriteResult

DELIVERY_DAY = "delivery_day"
TIMETABLE = "timetable"
TARGET_FILE_BYTES = 128 << 20

# Files may exceed the target size by this factor, so that hash skew does not produce tiny overflow files.
_FILE_SIZE_TOLERANCE = 1.25


def store_by_delivery_day(table: Table, flights: DataFrame) -> WriteResult:
    """Write flights partitioned by delivery day, reproducing the file layout of daily appends."""
    with_delivery_day = flights.withColumn(DELIVERY_DAY, utc_date("received_at"))
    return table.overwrite(
        with_delivery_day.hint("rebalance", DELIVERY_DAY), [DELIVERY_DAY]
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> WriteResult:
    """Compact a flights table into files of about the target size, partitioned by flight month.

    Each month is split into one day range per output file. The ranges are distributed across tasks and written
    without sorting. The old files stay active until the new ones are validated to have the same row count for every
    month. CSV loads are merged under the latest load number, so that further loads can still be appended.
    """
    df, partition_by = table.read().drop(DELIVERY_DAY), FLIGHT_MONTH_COLUMNS
    if loads := get_load_numbers(table):
        df, partition_by = df.withColumn(LOAD_COLUMN, F.expr(f"{max(loads)}L")), (
            *FLIGHT_MONTH_COLUMNS,
            LOAD_COLUMN,
        )
    date_cols = (*FLIGHT_MONTH_COLUMNS, "day")
    month_window = Window.partitionBy(*FLIGHT_MONTH_COLUMNS)
    counts = df.groupBy(*date_cols).agg(F.expr("count(*) AS _day_rows"))
    counts = counts.withColumn("_month_rows", F.sum("_day_rows").over(month_window))
    counts = counts.withColumn(
        "_earlier_rows",
        F.sum("_day_rows").over(month_window.orderBy("day")) - F.col("_day_rows"),
    )
    day_counts, metrics = materialize_with_metrics(
        counts,
        row_count="coalesce(sum(_day_rows), 0)",
        months="count_if(_earlier_rows = 0)",
    )
    table_bytes = max(1, files.total_bytes(table.spark, table.location))
    rows_per_file = max(1, target_file_bytes * metrics["row_count"] // table_bytes)
    num_tasks = math.ceil(metrics["row_count"] / rows_per_file) + metrics["months"] + 1

    columns = list(map(identifier, df.columns))
    id_cols = [
        name
        for name in ("record_id", "source_id", "file_name", "line_no")
        if name in df.columns
    ] or columns
    files_per_month = f"ceil(_month_rows / {rows_per_file})"
    file_index = F.expr(
        f"(_earlier_rows + pmod(_hash, _day_rows)) * {files_per_month} div _month_rows"
    )
    # A struct join key is null-safe: it matches even when a date field is null.
    keyed_df = df.withColumns(
        {"_date": F.struct(*date_cols), "_hash": F.xxhash64(*id_cols)}
    )
    repartitioned_df = (
        join_lookup(
            keyed_df,
            day_counts.withColumn("_date", F.struct(*date_cols)).drop(*date_cols),
            ["_date"],
            spread_by=["_hash"],
        )
        .repartitionById(
            num_tasks,
            F.pmod(F.hash(*FLIGHT_MONTH_COLUMNS) + file_index, F.lit(num_tasks)).cast(
                "int"
            ),
        )
        .select(*columns)
    )

    def validate_row_counts(written_df: DataFrame) -> None:
        deltas = (
            written_df.groupBy(*FLIGHT_MONTH_COLUMNS)
            .count()
            .union(day_counts.selectExpr(*FLIGHT_MONTH_COLUMNS, "-_day_rows"))
        )
        if (
            not deltas.groupBy(*FLIGHT_MONTH_COLUMNS)
            .agg(F.expr("sum(count) AS gained"))
            .filter("gained <> 0")
            .isEmpty()
        ):
            raise ValidationError(
                f"compaction changed the row counts of {table}; the old files stay in use"
            )

    max_rows_per_file = math.ceil(_FILE_SIZE_TOLERANCE * rows_per_file)
    with without_write_sort(repartitioned_df) as unsorted_df:
        return table.overwrite(
            unsorted_df,
            partition_by,
            validate_row_counts,
            maxRecordsPerFile=max_rows_per_file,
        )


def describe_months(table: Table) -> DataFrame:
    """Return the row count, delivery day count, record ID range and file count for each flight month."""
    per_file_and_day = (
        table.read()
        .groupBy(
            *FLIGHT_MONTH_COLUMNS,
            F.expr("_metadata.file_path AS file"),
            utc_date("received_at").alias("delivered"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(record_id) AS least"),
            F.expr("max(record_id) AS greatest"),
        )
    )
    return per_file_and_day.groupBy(*FLIGHT_MONTH_COLUMNS).agg(
        F.expr("sum(n) AS row_count"),
        F.expr("count(DISTINCT delivered) AS delivery_days"),
        F.expr("min(least) AS min_record_id"),
        F.expr("max(greatest) AS max_record_id"),
        F.expr("count(DISTINCT file) AS files"),
    )


def export_timetable(flights: DataFrame, table: Table) -> WriteResult:
    """Overwrite a table with Parquet files that list all flights in timetable order when read in file name order.

    Adds a ``position`` column with each row's global row number.
    """
    sort_keys = [
        "year",
        "month",
        "day",
        *nulls_last("scheduled_departure"),
        "origin_airport",
        "record_id",
    ]
    return table.overwrite(
        with_position(flights, sort_keys).select(
            "position", *map(identifier, flights.columns)
        )
    )
