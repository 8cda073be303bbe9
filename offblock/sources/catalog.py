"""Spark catalog helpers for external Parquet tables. Database and table names must be valid SQL identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from offblock.functions.sql_text import identifier, literal


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(location)}"
        )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table from the catalog if it exists."""
    if spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def get_table_comment(spark: SparkSession, table: str) -> str | None:
    """Return a table's comment, or None if the table is not in the catalog."""
    return (
        (spark.catalog.getTable(table).description or "")
        if spark.catalog.tableExists(table)
        else None
    )


def replace_table(
    spark: SparkSession,
    table: str,
    location: str,
    columns: Sequence[tuple[str, str]],
    partition_by: Sequence[str],
    comment: str,
) -> None:
    """Create or replace an external table over existing files, with dynamic partition overwrite enabled."""
    columns_ddl = ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
        if partition_by
        else ""
    )
    drop_table(spark, table)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {partition_clause}
        OPTIONS (compression 'snappy', partitionOverwriteMode 'dynamic')
        LOCATION {literal(location)} COMMENT {literal(comment)}"""
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)
