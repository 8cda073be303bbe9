"""Parallel reads from and atomic loads into a relational database over JDBC.

Executors read and write rows directly; the driver only handles DDL and counts. Statements are standard SQL, with a few
workarounds for Apache Derby. Loads are atomic on databases with transactional DDL, such as PostgreSQL and Derby.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.sql_text import identifier
from offblock.schemas import Dataset, Field
from offblock.session import run_concurrently
from offblock.sources.files import get_java_class, qualify_path
from offblock.sources.scratch import new_scratch_folder

SETTINGS_PREFIX = "spark.offblock.jdbc."

_SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION"}
_DERBY_MAX_VARCHAR_LENGTH = 32672


def quote_columns(*columns: str) -> str:
    """Return quoted, comma-separated column names. Some, such as ``year``, are SQL reserved words."""
    return ", ".join('"' + column.replace('"', '""') + '"' for column in columns)


def infer_dataset(df: DataFrame, name: str, key: tuple[str, ...]) -> Dataset:
    """Infer a table definition from a DataFrame, sizing each string column to its longest value."""
    text_columns = _text_columns(df)
    max_length_exprs = [
        f"greatest(max(length({identifier(column)})), 1)" for column in text_columns
    ]
    widths = (
        dict(zip(text_columns, df.selectExpr(*max_length_exprs).first()))
        if text_columns
        else {}
    )
    fields = (
        Field(column, data_type, widths.get(column), required=column in key)
        for column, data_type in df.dtypes
    )
    return Dataset(name, key, tuple(fields))


class Transaction:
    """Executes SQL statements within a single JDBC transaction."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def integers(self, sql: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as 0."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def count(self, table: str) -> int:
        return self.integers(f"SELECT COUNT(*) FROM {table}")[0]

    def drop_if_exists(self, table: str) -> None:
        metadata = self._connection.getMetaData()
        normalized_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        with closing(
            metadata.getTables(
                None, self._connection.getSchema(), normalized_name, None
            )
        ) as tables:
            table_names = [
                tables.getString("TABLE_NAME") for _ in iter(tables.next, False)
            ]
        if normalized_name in table_names:
            self.execute(f"DROP TABLE {table}")


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are passed to JDBC, for example ``user`` and ``password``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Configure from ``spark.offblock.jdbc.*``, falling back to an embedded database if ``url`` is unset."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return (
            cls(spark, settings.pop("url"), settings)
            if "url" in settings
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create a temporary embedded Derby database. Tasks can only access it in local mode."""
        scheme, _, folder = qualify_path(
            spark, new_scratch_folder(spark, "database")
        ).partition(":")
        if spark.sparkContext.master.partition("[")[0] != "local" or scheme != "file":
            raise RuntimeError(
                f"an embedded database works only in one process on one disk; set {SETTINGS_PREFIX}url"
            )
        get_java_class(spark, "java.lang.System").getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}.log"
        )
        return cls(spark, f"jdbc:derby:{folder};create=true", connections=4)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits at the end of a ``with`` block and rolls back on error."""
        properties = get_java_class(self.spark, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = get_java_class(self.spark, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def read(self, query: str, partition_column: str | None = None) -> DataFrame:
        """Push a query down to the database and return the result.

        Given a non-null integer ``partition_column``, ranges with roughly equal row counts are read in parallel.
        """
        subquery = f"({query}) answer"
        predicates = (
            self._even_ranges(subquery, quote_columns(partition_column))
            if partition_column
            else None
        )
        properties = {**self.properties, "fetchsize": str(self.batch_size)}
        return self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches over multiple connections. A retried task may insert duplicates."""
        for subset_df in _split_by_null_text_columns(df) if self._is_derby else [df]:
            subset_df.write.format("jdbc").options(
                **self._options(table), batchsize=self.batch_size
            ).mode("append").save()

    def replace(self, tables: Mapping[Dataset, DataFrame]) -> dict[str, int]:
        """Replace tables and return their row counts. Parent tables must be listed first.

        Rows are loaded into staging tables. A single transaction then drops the old tables, renames the staging
        tables and adds key constraints, so readers see either all of the old tables or all of the new ones.
        """
        row_counts = dict(
            zip(
                tables,
                run_concurrently(self.spark, lambda df: df.count(), tables.values()),
            )
        )
        with self.transaction() as transaction:
            for dataset in tables:
                transaction.drop_if_exists(_staged(dataset))
                transaction.execute(self._create(_staged(dataset), dataset))
        for dataset, df in tables.items():
            self.append(df.select(*dataset.columns), _staged(dataset))

        with self.transaction() as transaction:
            for dataset, count in row_counts.items():
                self._verify_staged(transaction, dataset, count)
            for dataset in reversed(tables):
                transaction.drop_if_exists(dataset.name)
            for dataset in tables:
                transaction.execute(self._rename(_staged(dataset), dataset.name))
                for constraint in _constraint_clauses(dataset):
                    transaction.execute(f"ALTER TABLE {dataset.name} ADD {constraint}")
        return {dataset.name: count for dataset, count in row_counts.items()}

    def _even_ranges(self, subquery: str, column: str) -> list[str]:
        """Return up to one range predicate per connection, using quantiles computed in the database as boundaries."""
        sorted_sql = f"SELECT {column} FROM {subquery} ORDER BY {column}"
        with self.transaction() as transaction:
            row_count = transaction.count(subquery)
            offsets = {
                row_count * index // self.connections
                for index in range(1, self.connections)
                if row_count
            }
            bounds = sorted(
                {
                    transaction.integers(
                        f"{sorted_sql} OFFSET {n} ROWS FETCH FIRST ROW ONLY"
                    )[0]
                    for n in offsets
                }
            )
        lower = [f"{column} >= {bound}" for bound in bounds]
        upper = [f"{column} < {bound}" for bound in bounds]
        return [
            f"{low} AND {high}"
            for low, high in zip(["1 = 1", *lower], [*upper, "1 = 1"])
        ]

    def _verify_staged(
        self, transaction: Transaction, dataset: Dataset, expected_count: int
    ) -> None:
        staging_table = _staged(dataset)
        dedup_table = f"{dataset.name}_repeated"
        key_sql = quote_columns(*dataset.key)
        actual_count = transaction.count(staging_table)
        if actual_count > expected_count:
            # An executor was lost after committing its insert and the task was retried. Deduplicate only the affected rows.
            join_condition = " AND ".join(
                f"{staging_table}.{quote_columns(column)} = twice.{quote_columns(column)}"
                for column in dataset.key
            )
            duplicate_keys_sql = f"(SELECT {key_sql} FROM {staging_table} GROUP BY {key_sql} HAVING COUNT(*) > 1)"
            transaction.execute(self._create(dedup_table, dataset))
            transaction.execute(
                f"INSERT INTO {dedup_table} SELECT DISTINCT {staging_table}.* FROM {staging_table} JOIN {duplicate_keys_sql} twice ON {join_condition}"
            )
            transaction.execute(
                f"ALTER TABLE {dedup_table} ADD PRIMARY KEY ({key_sql})"
            )
            transaction.execute(
                f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {dedup_table} twice WHERE {join_condition})"
            )
            transaction.execute(
                f"INSERT INTO {staging_table} SELECT * FROM {dedup_table}"
            )
            transaction.execute(f"DROP TABLE {dedup_table}")
            actual_count = transaction.count(staging_table)
        if actual_count != expected_count:
            raise RuntimeError(
                f"{staging_table} holds {actual_count} rows instead of {expected_count}; the tables in use are unchanged"
            )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _options(self, table: str) -> dict[str, object]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }

    def _rename(self, table: str, new_name: str) -> str:
        return (
            f"RENAME TABLE {table} TO {new_name}"
            if self._is_derby
            else f"ALTER TABLE {table} RENAME TO {new_name}"
        )

    def _create(self, table: str, dataset: Dataset) -> str:
        column_defs = (
            f"{quote_columns(column.name)} {self._sql_type(column)}{' NOT NULL' if column.required else ''}"
            for column in dataset.fields
        )
        return f"CREATE TABLE {table} ({', '.join(column_defs)})"

    def _sql_type(self, column: Field) -> str:
        if column.type != "string":
            return _SQL_TYPES.get(column.type, column.type.upper())
        if not self._is_derby:
            return f"VARCHAR({column.width})"
        # Derby measures length in UTF-16 code units, and a code point takes up to two.
        return (
            f"VARCHAR({2 * column.width})"
            if 2 * column.width <= _DERBY_MAX_VARCHAR_LENGTH
            else "CLOB"
        )


def _staged(dataset: Dataset) -> str:
    return f"{dataset.name}_staged"


def _constraint_clauses(dataset: Dataset) -> Iterator[str]:
    yield f"PRIMARY KEY ({quote_columns(*dataset.key)})"
    for column, parent in dataset.parents.items():
        yield f"FOREIGN KEY ({quote_columns(column)}) REFERENCES {parent}"


def _text_columns(df: DataFrame) -> list[str]:
    return [column for column, data_type in df.dtypes if data_type == "string"]


def _split_by_null_text_columns(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per combination of null string columns, with those columns dropped.

    Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject. Omitted columns default to null.
    """
    text_columns = _text_columns(df)
    null_mask = F.concat_ws(
        "",
        *(
            F.expr(f"IF({identifier(column)} IS NULL, '1', '0')")
            for column in text_columns
        ),
    )
    for (mask,) in df.select(null_mask).distinct().collect():
        yield df.filter(null_mask == mask).drop(
            *(column for column, flag in zip(text_columns, mask) if flag == "1")
        )
