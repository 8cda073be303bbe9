"""Quality checks for supplier deliveries: file validation, schema drift and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions import times
from offblock.functions.sql_text import literal, literals
from offblock.schemas import Dataset, get_dataset
from offblock.sources.csv_records import (
    MALFORMED,
    MISSING_REQUIRED,
    NUMBER,
    CsvFiles,
    is_missing,
)

# Ordered from narrowest to widest. A column is promoted to the widest type that any of its values requires.
_TYPE_PROMOTION_ORDER = ("empty", "bigint", "double", "string")


def audit_files(csv: CsvFiles, dataset_name: str) -> DataFrame:
    """Validate each file against the named dataset and report any failures. Raises if the name is unknown."""
    dataset = get_dataset(dataset_name)
    audit_df = audit_records(csv.headers, csv.parse(dataset), dataset)
    return audit_df.withColumns(
        {name: F.array_join(name, ",") for name in ("missing_columns", "extra_columns")}
    )


def diff_headers(headers: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each file's required ``missing_columns`` and undeclared ``extra_columns`` as sorted arrays."""
    return headers.selectExpr(
        "file_name",
        f"sort_array(array_except(array({literals(dataset.required)}), names)) AS missing_columns",
        f"sort_array(array_except(names, array({literals(dataset.columns)}))) AS extra_columns",
    )


def audit_records(
    headers: DataFrame, records: DataFrame, dataset: Dataset
) -> DataFrame:
    """Audit files whose records are already parsed. A file passes if it has records and all are valid."""
    counts_df = records.groupBy("file_name").agg(
        F.expr("count(*) AS records"),
        F.expr(f"count_if(reason IN ({literals(MALFORMED)})) AS malformed_records"),
        F.expr(f"count_if(reason = {literal(MISSING_REQUIRED)}) AS incomplete_records"),
    )
    return (
        diff_headers(headers, dataset)
        .join(counts_df, "file_name", "left")
        .fillna(0, ["records", "malformed_records", "incomplete_records"])
        .selectExpr(
            f"{literal(dataset.name)} AS dataset",
            "file_name",
            "records",
            "missing_columns",
            "extra_columns",
            "malformed_records",
            "incomplete_records",
            "records > 0 AND malformed_records = 0 AND incomplete_records = 0 AS passed",
        )
    )


def infer_file_types(csv: CsvFiles) -> DataFrame:
    """Infer the type of each column of each file from its values alone."""
    type_rank_sql = f"""CASE
        WHEN {is_missing("value")} THEN 0
        WHEN NOT value RLIKE {literal(NUMBER)} THEN 3
        WHEN contains(value, '.') OR try_cast(value AS bigint) IS NULL THEN 2
        ELSE 1
    END"""
    column_stats_df = (
        csv.split()
        .filter("size(fields) <= width")
        .selectExpr(
            "file_name",
            "posexplode(concat(fields, array_repeat('', width - size(fields)))) AS (place, value)",
        )
        .selectExpr("file_name", "place", f"{type_rank_sql} AS rung")
        .groupBy("file_name", "place")
        .agg(
            F.expr("max(rung) AS rung"),
            F.expr("count_if(rung > 0) AS filled"),
            F.expr("count(*) AS records"),
        )
    )
    columns_df = csv.headers.selectExpr(
        "file_name", "posexplode(names) AS (place, column_name)"
    )
    return columns_df.join(column_stats_df, ["file_name", "place"], "left").selectExpr(
        "file_name",
        "column_name",
        f"array({literals(_TYPE_PROMOTION_ORDER)})[coalesce(rung, 0)] AS inferred_type",
        "coalesce(filled, 0) AS filled_values",
        "coalesce(records - filled, 0) AS missing_values",
    )


def detect_schema_drift(csv: CsvFiles) -> DataFrame:
    """Count files per column and inferred type. Multiple rows for a column indicate schema drift."""
    return (
        infer_file_types(csv)
        .groupBy("column_name", "inferred_type")
        .agg(
            F.count("*").alias("files"),
            F.sum("filled_values").alias("filled_values"),
            F.sum("missing_values").alias("missing_values"),
            F.min("file_name").alias("first_file"),
        )
    )


def delivery_lateness(flights: DataFrame) -> DataFrame:
    """Count records by the days between flight and delivery, with the cumulative percentage received.

    Shows how long late-arriving data keeps changing a day's metrics. Flights without a valid date are excluded.
    """
    lag_days = (
        F.datediff(times.utc_date("received_at"), times.flight_date())
        .cast("bigint")
        .alias("days_after_flight")
    )
    counts_df = (
        flights.filter(times.has_flight_date())
        .groupBy(lag_days)
        .agg(F.count("*").alias("records"))
    )
    running_window = Window.orderBy("days_after_flight")
    global_window = Window.partitionBy()
    return counts_df.withColumn(
        "arrived_pct",
        100.0
        * F.sum("records").over(running_window)
        / F.sum("records").over(global_window),
    )
