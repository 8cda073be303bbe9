"""Numbered CSV loads into bronze, the load log, and derived tables that are refreshed incrementally per load.

Bronze flights are partitioned by load number, so a load becomes visible atomically when Spark commits its partition.
Log entries are written afterwards. If a run is interrupted between the two steps, the next load first backfills the
log from the stored data. Files logged as loaded are never reloaded, which makes every job that adds files idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.sql_text import literal
from offblock.schemas import FLIGHTS
from offblock.sources.lake import Lake
from offblock.sources.results import create_result_df
from offblock.sources.tables import JobProgress, Table, WriteResult

LOAD_COLUMN = "load_no"
LOAD_LOG = "load_log"
QUARANTINE = "flights_quarantine"

# Columns logged for each input file of a load.
LOG_ENTRY_COLUMNS = (
    "table_name",
    "file_name",
    "status",
    "rows_written",
    "faulty_records",
)

_SOURCES_KEY = "sources"


@dataclass(frozen=True)
class Load:
    """A single run of a job that ingests CSV files into bronze."""

    lake: Lake
    number: int

    @classmethod
    def begin(cls, lake: Lake) -> Load:
        """Start the next load, first backfilling the log if the previous load was committed but not logged."""
        flights = lake.bronze(FLIGHTS.name)
        max_logged = max(get_load_numbers(lake.bronze(LOAD_LOG)), default=0)
        committed = get_load_numbers(flights)
        latest = cls(lake, max(committed, default=0))
        if latest.number > max_logged:
            latest.record(
                latest.stored_entries(),
                {FLIGHTS.name: flights.read().count()},
                rebuilt=len(committed) == 1,
            )
        return cls(lake, max(max_logged, latest.number) + 1)

    def marked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(LOAD_COLUMN, F.expr(f"{self.number}L"))

    def earlier_files(self) -> tuple[DataFrame, int]:
        """Return each ``file_name`` loaded into bronze flights since the last rebuild, and the total row count."""
        log = self.lake.bronze(LOAD_LOG)
        if not (log.exists() and self.lake.bronze(FLIGHTS.name).exists()):
            return create_result_df(self.lake.spark, [], "file_name string"), 0
        entries = log.read().filter(
            f"table_name = '{FLIGHTS.name}' AND (status = 'loaded' OR rebuilt)"
        )
        last_rebuild, row_count = entries.selectExpr(
            f"max(IF(rebuilt, {LOAD_COLUMN}, 0))", f"max_by(table_rows, {LOAD_COLUMN})"
        ).first()
        return (
            entries.filter(
                f"status = 'loaded' AND {LOAD_COLUMN} >= {last_rebuild or 0}"
            ).select("file_name"),
            row_count or 0,
        )

    def stored_entries(self, input_files: DataFrame | None = None) -> DataFrame:
        """Build one log entry per file from the row counts in this load's flights and quarantine partitions.

        Files in ``input_files`` that appear in neither get the status ``no_records``.
        """
        load_filter = F.col(LOAD_COLUMN) == self.number
        quarantine = self.lake.bronze(QUARANTINE)
        records = (
            self.lake.bronze(FLIGHTS.name)
            .read()
            .filter(load_filter)
            .selectExpr("file_name", "true AS usable")
        )
        if is_partitioned_by_load(quarantine):
            records = records.union(
                quarantine.read().filter(load_filter).selectExpr("file_name", "false")
            )
        if input_files is not None:
            records = records.union(input_files.selectExpr("file_name", "NULL"))
        agg_exprs = (
            "IF(count(usable) > 0, 'loaded', 'no_records') AS status",
            "count_if(usable) AS rows_written",
            "count_if(NOT usable) AS faulty_records",
        )
        return records.groupBy(
            F.lit(FLIGHTS.name).alias("table_name"), "file_name"
        ).agg(*map(F.expr, agg_exprs))

    def record(
        self, entries: DataFrame, row_counts: Mapping[str, int], rebuilt: bool
    ) -> DataFrame:
        """Write and return one log entry per input file, with its table's row count and path after the load."""
        counts = ", ".join(f"'{name}', {count}L" for name, count in row_counts.items())
        paths = ", ".join(
            f"'{name}', {literal(self.lake.bronze(name).location)}"
            for name in row_counts
        )
        table_exprs = (
            f"map({counts})[table_name] AS table_rows",
            f"map({paths})[table_name] AS path",
        )
        log = self.lake.bronze(LOAD_LOG)
        log.replace_partitions(
            self.marked(
                entries.selectExpr(
                    *LOG_ENTRY_COLUMNS, *table_exprs, f"{rebuilt} AS rebuilt"
                )
            ),
            [LOAD_COLUMN],
        )
        return log.read().filter(F.col(LOAD_COLUMN) == self.number)


def is_partitioned_by_load(table: Table) -> bool:
    """Return whether the table has been built and is partitioned by load number."""
    definition = table.definition()
    return bool(definition) and LOAD_COLUMN in definition.partition_by


def get_load_numbers(table: Table) -> set[int]:
    """Return the load numbers for which the table has partitions."""
    if not (is_partitioned_by_load(table) and table.exists()):
        return set()
    partitions = table.spark.sql(f"SHOW PARTITIONS {table.sql_name}").collect()
    return {
        int(re.search(rf"{LOAD_COLUMN}=(\d+)", partition)[1])
        for (partition,) in partitions
    }


def build_derived_table(
    table: Table, sources: Sequence[Table], transform: Callable[..., DataFrame]
) -> WriteResult:
    """Overwrite a table with ``transform`` applied to ``sources``.

    The first source must be bronze flights. If it is partitioned by load, the source versions are recorded.
    """
    if not is_partitioned_by_load(sources[0]):
        return table.overwrite(transform(*(source.read() for source in sources)))
    result = table.overwrite(
        transform(*(source.read() for source in sources)), [LOAD_COLUMN]
    )
    table.save_notes(_SOURCES_KEY, _get_table_versions(sources))
    return result


def refresh_derived_table(
    table: Table, sources: Sequence[Table], transform: Callable[..., DataFrame]
) -> None:
    """Add missing loads to a table created by ``build_derived_table``, rebuilding only if a source was replaced."""
    if table.notes(_SOURCES_KEY) != JobProgress(
        _get_table_versions(sources), current=True
    ):
        build_derived_table(table, sources, transform)
    elif missing := get_load_numbers(sources[0]) - get_load_numbers(table):
        flights, *other_dfs = (source.read() for source in sources)
        table.replace_partitions(
            transform(flights.filter(F.col(LOAD_COLUMN).isin(missing)), *other_dfs),
            [LOAD_COLUMN],
        )


def _get_table_versions(tables: Sequence[Table]) -> dict[str, str]:
    return {
        table.name: definition.version
        for table in tables
        if (definition := table.definition())
    }
