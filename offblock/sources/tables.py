"""Snappy-compressed Parquet tables in the Spark catalog.

Each table's definition is also persisted alongside its data, so a job that starts with an empty catalog can
discover tables built by earlier jobs. Assumes a single writer per table at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offblock.functions.sql_text import identifier
from offblock.sources import catalog, files

log = logging.getLogger(__name__)

_DEFINITIONS_DIR = "tables"
_COMMENT_PREFIX = "offblock version"


class WriteResult(NamedTuple):
    """The table name, row count and output path of a completed write."""

    table_name: str
    row_count: int
    path: str


class TableDefinition(NamedTuple):
    """The metadata needed to register a table in the catalog.

    ``version`` changes each time the table is replaced. A ``location`` inside the database directory is stored as
    a relative path, so the lake can be moved or copied.
    """

    version: str
    location: str
    columns: list[tuple[str, str]]
    partition_by: list[str]


class JobProgress(NamedTuple):
    """A job's saved progress for a table. ``current`` is false once the table has been replaced."""

    content: dict[str, Any]
    current: bool


class MissingTableError(LookupError):
    """Raised when a required table has not been fully built by an upstream job."""


@dataclass(frozen=True)
class Table:
    """A table named ``database.name`` whose files are stored under the database's ``folder``."""

    spark: SparkSession
    database: str
    name: str
    folder: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier() or self.name.startswith("_"):
            raise ValueError(
                f"a table name is a letter and then letters, digits or underscores, unlike {self.name!r}"
            )

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @classmethod
    def all_in(cls, spark: SparkSession, database: str, folder: str) -> list[Table]:
        """Register and return all existing tables under a database directory."""
        definition_files = files.matches(spark, f"{folder}/_{_DEFINITIONS_DIR}/*.json")
        tables = (
            cls(spark, database, entry.name.removesuffix(".json"), folder)
            for entry in definition_files
        )
        return [table for table in tables if table.exists()]

    @property
    def sql_name(self) -> str:
        return f"{identifier(self.database)}.{identifier(self.name)}"

    @property
    def path(self) -> str:
        """The default data directory, used by the first version of the table."""
        return f"{self.folder}/{self.name}"

    @property
    def location(self) -> str:
        """The active data directory."""
        definition = self.definition()
        return self._absolute(definition.location) if definition else self.path

    def sibling(self, name: str) -> Table:
        """Return the table called ``name`` in the same database."""
        return replace(self, name=name)

    def definition(self) -> TableDefinition | None:
        state = files.read_state(self.spark, self._state_path(_DEFINITIONS_DIR))
        return TableDefinition(**state) if state else None

    def notes(self, namespace: str) -> JobProgress:
        """Load the job progress that a previous run saved under ``namespace``."""
        state = files.read_state(self.spark, self._state_path(namespace))
        definition = self.definition()
        return JobProgress(
            state.get("content", {}),
            bool(definition) and state.get("version") == definition.version,
        )

    def save_notes(self, namespace: str, content: dict[str, Any]) -> None:
        state = {"version": self.definition().version, "content": content}
        files.write_state(self.spark, self._state_path(namespace), state)

    def exists(self) -> bool:
        """Return whether the table exists, refreshing its catalog entry if another job has replaced it."""
        definition = self.definition()
        comment = catalog.get_table_comment(self.spark, self.sql_name)
        if not definition:
            # Tables registered outside offblock also count as existing.
            return comment is not None and not comment.startswith(_COMMENT_PREFIX)
        if comment != self._comment_for(definition):
            self._enter_in_catalog(definition)
        return True

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"{self} has not been built under {self.folder}")
        self.spark.catalog.refreshTable(self.sql_name)
        return self.spark.table(self.sql_name)

    def drop(self) -> None:
        """Drop the table from the catalog if it exists. Its data files remain until the next rebuild."""
        if self.definition():
            files.write_state(self.spark, self._state_path(_DEFINITIONS_DIR), {})
        catalog.drop_table(self.spark, self.sql_name)

    def register(
        self, location: str, schema_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Register the Parquet files at ``location`` as this table, using the schema of ``schema_df``."""
        location = files.qualify_path(self.spark, location).removeprefix(
            f"{files.qualify_path(self.spark, self.folder)}/"
        )
        self._define(
            TableDefinition(
                uuid.uuid4().hex, location, schema_df.dtypes, list(partition_by)
            )
        )

    def widen(self, schema_df: DataFrame) -> None:
        """Add new columns from ``schema_df`` to the schema. They are null in existing rows; no files are rewritten."""
        definition = self.definition()
        if new_columns := [
            column
            for column in schema_df.dtypes
            if column[0] not in dict(definition.columns)
        ]:
            self._define(
                definition._replace(columns=[*definition.columns, *new_columns])
            )

    def create_if_absent(
        self, schema_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the given schema and partitioning, or check that the existing table matches."""
        if self.exists():
            definition = self.definition()
            layout = definition and (dict(definition.columns), definition.partition_by)
            if layout != (dict(schema_df.dtypes), list(partition_by)):
                raise ValueError(
                    f"{self} was built by another kind of job, with other columns or partitions"
                )
        elif files.exists(self.spark, self.path):
            self.overwrite(schema_df.limit(0), partition_by)
        else:
            files.make_folder(self.spark, self.path)
            self.register(self.path, schema_df, partition_by)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
        **options: Any,
    ) -> WriteResult:
        """Overwrite the table with ``df``, which may derive from it. Old data stays active until the write completes.

        Writes alternate between two directories, so in-flight queries on the old files can finish. ``verify``
        receives the staged data and can raise to abort the swap.
        """
        staging_path = self._spare_folder()
        result = self._write(df, staging_path, partition_by, **options)
        if verify:
            verify(self.spark.read.schema(df.schema).parquet(staging_path))
        self.register(staging_path, df, partition_by)
        return result

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows, matching columns by name and creating the table if needed."""
        self._insert(df, partition_by, overwrite=False)

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df``. This operation is idempotent."""
        self._insert(df, partition_by, overwrite=True)

    def _state_path(self, namespace: str) -> str:
        return f"{self.folder}/_{namespace}/{self.name}.json"

    def _spare_folder(self) -> str:
        """Return whichever of the table's two data directories is guaranteed to be inactive."""
        definition = self.definition()
        uses_other_location = definition and definition.location != self.name
        return (
            self.path
            if uses_other_location or not files.exists(self.spark, self.path)
            else f"{self.path}.alternate"
        )

    def _insert(
        self, df: DataFrame, partition_by: Sequence[str], overwrite: bool
    ) -> None:
        self.create_if_absent(df, partition_by)
        # Micro-batches run in a separate SparkSession, whose cached table metadata must also be refreshed.
        spark = df.sparkSession
        spark.catalog.refreshTable(self.sql_name)
        df.selectExpr(
            *map(identifier, spark.table(self.sql_name).columns)
        ).write.insertInto(self.sql_name, overwrite)

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str], **options: Any
    ) -> WriteResult:
        metrics = Observation()
        writer = (
            df.observe(metrics, F.expr("count(*) AS row_count"))
            .write.mode("overwrite")
            .partitionBy(*partition_by)
        )
        writer.options(
            compression="snappy", partitionOverwriteMode="static", **options
        ).parquet(path)
        result = WriteResult(str(self), metrics.get["row_count"], path)
        log.info("%s: wrote %d rows to %s", *result)
        return result

    def _absolute(self, location: str) -> str:
        has_scheme = ":/" in location
        return (
            location
            if has_scheme
            else files.qualify_path(self.spark, f"{self.folder}/{location}")
        )

    def _comment_for(self, definition: TableDefinition) -> str:
        """Build the table comment used to detect a stale catalog entry."""
        version = f"{definition.version}.{len(definition.columns)}"
        return f"{_COMMENT_PREFIX} {version} at {self._absolute(definition.location)}"

    def _define(self, definition: TableDefinition) -> None:
        files.write_state(
            self.spark, self._state_path(_DEFINITIONS_DIR), definition._asdict()
        )
        self._enter_in_catalog(definition)

    def _enter_in_catalog(self, definition: TableDefinition) -> None:
        location = self._absolute(definition.location)
        comment = self._comment_for(definition)
        catalog.create_database(
            self.spark,
            identifier(self.database),
            files.qualify_path(self.spark, self.folder),
        )
        catalog.replace_table(
            self.spark,
            self.sql_name,
            location,
            definition.columns,
            definition.partition_by,
            comment,
        )
