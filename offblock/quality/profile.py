"""Exact column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.unions import union_all
from offblock.schemas import Dataset
from offblock.sources.results import create_result_df


def profile_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each declared column's null count, distinct count and min/max value (min/max length for strings).

    Columns of the same type are unpivoted and counted per value. Every column is read once, and only its distinct
    values are shuffled. ``passed`` is false for an empty table and for a required column that contains nulls.
    """
    data_types = dict.fromkeys(field.type for field in dataset.fields)
    stats_df = (
        union_all(_value_counts(df, dataset, data_type) for data_type in data_types)
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(size IS NULL, count, 0)) AS null_count"),
            F.expr("count(size) AS distinct_count"),
            F.expr("min(size) AS min_value"),
            F.expr("max(size) AS max_value"),
        )
    )
    declared_columns = (
        {"place": index, "column_name": field.name, "required": field.required}
        for index, field in enumerate(dataset.fields)
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        create_result_df(
            df.sparkSession,
            declared_columns,
            "place int, column_name string, required boolean",
        )
        .join(stats_df, "place", "left")
        .fillna(0, count_columns)
        .select("column_name", *count_columns, "min_value", "max_value", "required")
        .withColumn(
            "passed", F.expr("row_count > 0 AND NOT (required AND null_count > 0)")
        )
    )


def _value_counts(df: DataFrame, dataset: Dataset, data_type: str) -> DataFrame:
    """Return the column index (``place``), ``count`` and ``size`` per distinct value of each ``data_type`` column."""
    structs_sql = ", ".join(
        f"struct({index} AS place, {field.name} AS value)"
        for index, field in enumerate(dataset.fields)
        if field.type == data_type
    )
    size_sql = "length(value)" if data_type == "string" else "value"
    counts_df = (
        df.selectExpr(f"inline(array({structs_sql}))").groupBy("place", "value").count()
    )
    return counts_df.selectExpr("place", "count", f"double({size_sql}) AS size")
