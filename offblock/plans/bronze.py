"""The bronze layer: raw CSV records, cast to their declared types and otherwise unchanged.

Every ingestion path preserves undeclared columns as strings and records each input file in the ``load_log`` table.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.sql_text import identifier, literal, literals
from offblock.operators.joins import join_lookup
from offblock.operators.ordering import with_position, with_running_total
from offblock.operators.unions import union_all
from offblock.plans.loads import (
    LOG_ENTRY_COLUMNS,
    LOAD_COLUMN,
    LOAD_LOG,
    QUARANTINE,
    Load,
    is_partitioned_by_load,
)
from offblock.quality.deliveries import audit_records, diff_headers
from offblock.schemas import DATASETS, FLIGHTS, Dataset, ValidationError
from offblock.session import run_concurrently
from offblock.sources.csv_files import DataFolder, CsvSource
from offblock.sources.csv_records import FAULT, MALFORMED, ORIGIN, CsvFiles
from offblock.sources.inputs import input_path, read_input
from offblock.sources.lake import Lake
from offblock.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_steps,
)
from offblock.sources.tables import Table, WriteResult

log = logging.getLogger(__name__)

_LINES_PER_BLOCK = 1 << 14

# Extra columns are prefixed if their name collides with a reserved bronze column or already looks escaped.
_ESCAPE_PREFIX = "extra_"
_NEEDS_ESCAPE = re.compile(
    f"({_ESCAPE_PREFIX})*({'|'.join((*ORIGIN, *FAULT, LOAD_COLUMN))})?"
)

_STATUS_SQL = """CASE WHEN records = 0 THEN 'no_records' WHEN malformed_records > 0 THEN 'malformed'
    WHEN incomplete_records > 0 THEN 'missing_required' ELSE 'loaded' END"""


class BronzeReport(NamedTuple):
    """Write results of a bronze build, with log entries for the rejected flight files."""

    tables: list[WriteResult]
    failed_files: DataFrame


class ValidatedDataset(NamedTuple):
    """Validation result for a dataset: one log entry per file, and the rows from the files that passed."""

    dataset: Dataset
    entries: DataFrame
    failed_files: int
    rows: DataFrame
    row_count: int


def build_bronze(lake: Lake, data_folder: str) -> BronzeReport:
    """Overwrite the three bronze tables with the files in ``data_folder``.

    Each file is loaded in full or rejected. The first pass validates every file and materializes only counts; the
    second writes the valid files. The job aborts before the second pass if a lookup file is missing or invalid, or
    if no flight file passes validation.
    """
    with temporary_steps(lake.spark):
        load = Load.begin(lake)
        return replace_tables(
            load, validate_folder(load, data_folder, list(DATASETS.values()))
        )


def validate_folder(
    load: Load, data_folder: str, datasets: Sequence[Dataset]
) -> list[ValidatedDataset]:
    """Validate the files for ``datasets``. If any dataset cannot be loaded, log the load as stopped and raise."""
    spark = load.lake.spark
    folder = DataFolder(spark, data_folder)
    results = run_concurrently(
        spark,
        lambda dataset: _validate_dataset(folder.read(dataset), dataset),
        filter(folder.has, datasets),
    )
    loadable = [
        result.dataset
        for result in results
        if result.row_count and (result.dataset is FLIGHTS or not result.failed_files)
    ]
    if failed_names := [
        dataset.name for dataset in datasets if dataset not in loadable
    ]:
        if results:
            tables = (load.lake.bronze(result.dataset.name) for result in results)
            row_counts = {
                table.name: table.read().count() if table.exists() else 0
                for table in tables
            }
            entries = union_all(result.entries for result in results).replace(
                "loaded", "stopped", "status"
            )
            load.record(
                entries.withColumn("rows_written", F.expr("0L")),
                row_counts,
                rebuilt=False,
            )
        raise ValidationError(
            f"the files for {failed_names} in {data_folder} are absent or faulty; see {LOAD_LOG}"
        )
    return results


def replace_tables(
    load: Load, validated_datasets: Sequence[ValidatedDataset]
) -> BronzeReport:
    """Overwrite bronze tables with the validated datasets and log the load."""

    def write_dataset(validated: ValidatedDataset) -> WriteResult:
        table = load.lake.bronze(validated.dataset.name)
        if validated.dataset is FLIGHTS:
            return table.overwrite(load.marked(validated.rows), [LOAD_COLUMN])
        return table.overwrite(validated.rows.drop(*ORIGIN))

    results = run_concurrently(load.lake.spark, write_dataset, validated_datasets)
    row_counts = {
        validated.dataset.name: result.row_count
        for validated, result in zip(validated_datasets, results)
    }
    entries = load.record(
        union_all(validated.entries for validated in validated_datasets),
        row_counts,
        rebuilt=True,
    )
    return BronzeReport(results, entries.filter("status <> 'loaded'"))


def load_with_quarantine(lake: Lake, csv: CsvFiles) -> list[WriteResult]:
    """Overwrite bronze flights with the valid records of every file, and the quarantine table with the rest."""
    load, (valid_df, invalid_df) = Load.begin(lake), _split_valid_invalid(csv)
    quarantine_result = lake.bronze(QUARANTINE).overwrite(
        load.marked(invalid_df), [LOAD_COLUMN]
    )
    flights_result = lake.bronze(FLIGHTS.name).overwrite(
        load.marked(valid_df), [LOAD_COLUMN]
    )
    load.record(
        load.stored_entries(csv.headers),
        {FLIGHTS.name: flights_result.row_count},
        rebuilt=True,
    )
    return [flights_result, quarantine_result]


def add_flight_files(
    lake: Lake, source: CsvSource, quarantine: bool = False
) -> DataFrame:
    """Append new files to bronze flights, skipping file names already loaded. Return log entries for all files.

    An invalid file is rejected in full; with ``quarantine``, only its invalid records are. New columns are added to
    the table schema. Previously loaded files are not opened, and existing rows are neither read nor rewritten.
    """
    table = lake.bronze(FLIGHTS.name)
    is_new = not table.exists()
    if not (is_new or is_partitioned_by_load(table)):
        raise ValidationError(
            f"{table} was not built from CSV files, so none can be added to it"
        )
    load = Load.begin(lake)
    loaded_files, total_rows = load.earlier_files()

    with temporary_steps(lake.spark):
        listing = materialize(
            source.listing().join(
                loaded_files.withColumn("known", F.lit(True)), "file_name", "left"
            )
        )
        skipped_exprs = (
            f"'{FLIGHTS.name}'",
            "file_name",
            "'already_loaded'",
            "0L",
            "bigint(NULL)",
        )
        entries = (
            listing.filter("known").selectExpr(*skipped_exprs).toDF(*LOG_ENTRY_COLUMNS)
        )
        if new_files := listing.filter("known IS NULL").toArrow()["entry"].to_pylist():
            new_entries, row_count = (_add_records if quarantine else _add_files)(
                load, source.only(new_files).read()
            )
            entries, total_rows = (
                entries.unionByName(new_entries),
                total_rows + row_count,
            )
        return load.record(entries, {FLIGHTS.name: total_rows}, rebuilt=is_new)


def explode_extra_values(flights: DataFrame) -> DataFrame:
    """Unpivot non-null extra values under their header names. Records with none get one null name/value row."""

    def get_header_name(column: str) -> str:
        return (
            column.removeprefix(_ESCAPE_PREFIX)
            if _NEEDS_ESCAPE.fullmatch(column)
            else column
        )

    extra_cols = [
        column
        for column in flights.columns
        if column not in (*ORIGIN, *FLIGHTS.columns, LOAD_COLUMN)
    ]
    map_args = ", ".join(
        f"{literal(get_header_name(column))}, {identifier(column)}"
        for column in extra_cols
    )
    extras_df = flights.selectExpr(
        *ORIGIN, f"CAST(map({map_args}) AS map<string, string>) AS extras"
    )
    non_null_extras = "map_filter(extras, (name, text) -> text IS NOT NULL)"
    return extras_df.selectExpr(
        *ORIGIN, f"explode_outer({non_null_extras}) AS (column_name, value)"
    )


def register_bronze(lake: Lake, data_dir: str, *names: str) -> None:
    """Register typed Parquet datasets (all three by default) as external bronze tables without copying data."""

    def register_table(name: str) -> None:
        lake.bronze(name).register(
            input_path(data_dir, name), read_input(lake.spark, data_dir, name)
        )

    run_concurrently(lake.spark, register_table, names or DATASETS)


def with_record_ids(flights: DataFrame) -> DataFrame:
    """Add a ``record_id`` that increases in load order to flights loaded from CSV, without shuffling them."""
    if dict(flights.dtypes).get("record_id") == "bigint":
        return flights
    line_counts = materialize(
        flights.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    )
    offsets = with_running_total(line_counts, "lines", ["file_name"], "end").selectExpr(
        "file_name", "end - lines AS _start"
    )
    joined_df = join_lookup(flights, offsets, ["file_name"], spread_by=["line_no"])
    return joined_df.withColumn("record_id", F.expr("_start + line_no")).drop("_start")


def read_first_records(
    csv: CsvFiles, limit: int = 500_000, dataset: Dataset = FLIGHTS
) -> DataFrame:
    """Return the first ``limit`` well-formed records, ordered by file name and line, with their ``position``.

    Per-block line counts are used to parse only the blocks needed. If too many lines are malformed, the read is
    retried with twice as many lines.
    """
    block_keys = ["file_name", "block"]
    lines = csv.lines.withColumn("block", F.expr(f"line_no div {_LINES_PER_BLOCK}"))
    line_counts, totals = materialize_with_metrics(
        lines.groupBy(*block_keys).count(), lines="coalesce(sum(count), 0)"
    )
    blocks = with_running_total(line_counts, "count", block_keys, "lines_so_far")

    scan_limit = limit + limit // 8 + 1
    while True:
        selected_blocks = blocks.filter(f"lines_so_far - count < {scan_limit}").select(
            *block_keys
        )
        selected_csv = CsvFiles(
            join_lookup(
                lines, selected_blocks, block_keys, "left_semi", spread_by=["line_no"]
            ),
            csv.headers,
        )
        well_formed = selected_csv.parse(dataset).filter(
            f"reason IS NULL OR reason NOT IN ({literals(MALFORMED)})"
        )
        records, metrics = materialize_with_metrics(
            well_formed.drop(*FAULT), records="count(*)"
        )
        if metrics["records"] >= limit or scan_limit >= totals["lines"]:
            numbered = with_position(records, ORIGIN, rows=metrics["records"])
            return numbered.filter(f"position <= {limit}").select(
                "position", *records.columns
            )
        scan_limit *= 2


def _validate_dataset(csv: CsvFiles, dataset: Dataset) -> ValidatedDataset:
    audit, metrics = materialize_with_metrics(
        audit_records(csv.headers, csv.parse(dataset), dataset),
        records="coalesce(sum(IF(passed, records, 0)), 0)",
        failed="count_if(NOT passed)",
        first_failed="min(IF(passed, NULL, file_name))",
        extras="flatten(collect_set(IF(passed, extra_columns, NULL)))",
    )
    if metrics["failed"]:
        log.warning(
            "%d files failed validation, first %s; see %s",
            metrics["failed"],
            metrics["first_failed"],
            LOAD_LOG,
        )
    entry_exprs = (
        "dataset",
        "file_name",
        _STATUS_SQL,
        "IF(passed, records, 0)",
        "malformed_records + incomplete_records",
    )
    valid_csv = CsvFiles(
        csv.lines, csv.headers.join(audit.filter("passed"), "file_name", "left_semi")
    )
    valid_df = (valid_csv if metrics["failed"] else csv).convert(
        dataset, _map_extra_columns(metrics["extras"])
    )
    return ValidatedDataset(
        dataset,
        audit.selectExpr(*entry_exprs).toDF(*LOG_ENTRY_COLUMNS),
        metrics["failed"],
        valid_df,
        metrics["records"],
    )


def _split_valid_invalid(csv: CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Split flight records into typed valid rows and invalid rows with their rejection reason and source line."""
    extra_cols = (
        diff_headers(csv.headers, FLIGHTS)
        .selectExpr("flatten(collect_set(extra_columns))")
        .first()[0]
    )
    records = csv.parse(FLIGHTS, _map_extra_columns(extra_cols))
    return records.filter("reason IS NULL").drop(*FAULT), records.filter(
        "reason IS NOT NULL"
    ).select(*ORIGIN, *FAULT)


def _add_files(load: Load, csv: CsvFiles) -> tuple[DataFrame, int]:
    validated = _validate_dataset(csv, FLIGHTS)
    _add_partition(load.lake.bronze(FLIGHTS.name), load.marked(validated.rows))
    return validated.entries, validated.row_count


def _add_records(load: Load, csv: CsvFiles) -> tuple[DataFrame, int]:
    # Write flights last, because a load is considered committed once they are written.
    valid_df, invalid_df = _split_valid_invalid(csv)
    _add_partition(load.lake.bronze(QUARANTINE), load.marked(invalid_df))
    _add_partition(load.lake.bronze(FLIGHTS.name), load.marked(valid_df))
    entries, metrics = materialize_with_metrics(
        load.stored_entries(csv.headers), records="sum(rows_written)"
    )
    return entries, metrics["records"]


def _add_partition(table: Table, df: DataFrame) -> None:
    if not table.exists():
        table.overwrite(df, [LOAD_COLUMN])
        return
    table.widen(df)
    definition = table.definition()
    input_cols = set(df.columns)
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {identifier(name)}"
        for name, dtype in definition.columns
        if name not in input_cols
    )
    table.replace_partitions(df.selectExpr("*", *null_exprs), definition.partition_by)


def _map_extra_columns(names: Iterable[str]) -> dict[str, str]:
    """Map undeclared header names to collision-free column names that are stable across loads."""
    return {
        name: _ESCAPE_PREFIX + name if _NEEDS_ESCAPE.fullmatch(name) else name
        for name in sorted(set(names))
    }
