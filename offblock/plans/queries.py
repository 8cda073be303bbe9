"""Entry points that run each lake job on a data folder's tables in a fresh lake and return the stored result."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from offblock.plans import (
    analyst_sql,
    bronze,
    corrections,
    editions,
    gold,
    incremental,
    layout,
    silver,
)
from offblock.plans.loads import LOAD_COLUMN, LOAD_LOG, QUARANTINE
from offblock.plans.rebuild import add_delivery, rebuild_lake
from offblock.schemas import DATASETS, FLIGHTS, ValidationError
from offblock.session import run_concurrently
from offblock.sources.csv_files import DataFolder, CsvSource
from offblock.sources.inputs import read_input
from offblock.sources.jdbc import Database
from offblock.sources.lake import Lake
from offblock.sources.scratch import new_scratch_folder

DELIVERIES = 4


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three silver tables and return the totals of each."""
    lake = _create_bronze_lake(spark, data_dir, "flights")
    silver.build_silver(lake)
    return silver.silver_totals(lake)


def flights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily flight, delay and cancellation metrics, partitioned by month."""
    return _build_and_read_summary(spark, data_dir, silver.DAILY)


def flights_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly flight, delay, cancellation and on-time metrics per airline."""
    return _build_and_read_summary(spark, data_dir, silver.MONTHLY)


def flights_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write departures, delays, cancellations and the weather delay percentage per airport."""
    return _build_and_read_summary(spark, data_dir, silver.BY_AIRPORT)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all flights enriched with airline and airport names."""
    lake = _create_bronze_lake(spark, data_dir)
    gold.build_gold(lake)
    return lake.gold(gold.GOLD_TABLE).read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers and reconcile their monthly flight counts."""
    lake = Lake.fresh(spark)
    run_concurrently(
        spark,
        lambda name: lake.bronze(name).overwrite(read_input(spark, data_dir, name)),
        DATASETS,
    )
    _build_silver_and_gold(lake)
    return analyst_sql.reconcile_layers(lake)


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a per-airport overview using a single SQL query across all three layers."""
    lake = _create_bronze_lake(spark, data_dir)
    _build_silver_and_gold(lake)
    return analyst_sql.run_sql(
        lake, analyst_sql.AIRPORT_OVERVIEW, store_as="gold.airport_overview"
    )


def bronze_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flights one delivery month at a time and audit what each batch added."""
    table = Lake.fresh(spark).bronze("flights")
    incremental.append_batches(table, read_input(spark, data_dir, "flights"))
    return incremental.audit_batches(table)


def silver_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily table incrementally per delivery month, rewriting only the affected flight months."""
    lake = Lake.fresh(spark)
    incremental.update_daily(lake, read_input(spark, data_dir, "flights"))
    return (
        lake.silver(silver.DAILY.name)
        .read()
        .select(*silver.DAILY.columns, "batches", "last_batch")
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact daily delivery files into a few files per flight month and return per-month statistics."""
    table = Lake.fresh(spark).bronze("flights")
    layout.store_by_delivery_day(table, read_input(spark, data_dir, "flights"))
    layout.compact(table)
    return layout.describe_months(table)


def flights_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flights in timetable order with a global row number."""
    table = Lake.fresh(spark).gold(layout.TIMETABLE)
    layout.export_timetable(read_input(spark, data_dir, "flights"), table)
    schedule_cols = ("year", "month", "day", "scheduled_departure")
    return table.read().select(
        "position",
        "record_id",
        *schedule_cols,
        "origin_airport",
        "airline",
        "flight_number",
    )


def flights_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights, writing the latest delivered record for each."""
    table = Lake.fresh(spark).bronze(corrections.LATEST_DELIVERIES)
    table.overwrite(
        corrections.get_latest_deliveries(read_input(spark, data_dir, "flights"))
    )
    return table.read()


def flights_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights, then merge in the change feed of updates, inserts and deletes."""
    lake = Lake.fresh(spark)
    corrections.store_current_flights(lake, read_input(spark, data_dir, "flights"))
    corrections.merge_updates(lake, read_input(spark, data_dir, "flight_updates"))
    return (
        lake.bronze(corrections.CURRENT_FLIGHTS)
        .read()
        .select("source", "source_id", *FLIGHTS.columns)
    )


def silver_monthly_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly table, apply the change feed and report the change in each flight count."""
    lake = _create_bronze_lake(spark, data_dir, "flights")
    silver.MONTHLY.store(lake, silver.MONTHLY.of(lake.bronze("flights").read()))
    return corrections.update_monthly(
        lake, read_input(spark, data_dir, "flight_updates")
    )


def _create_bronze_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    lake = Lake.fresh(spark)
    bronze.register_bronze(lake, data_dir, *table_names)
    return lake


def _build_silver_and_gold(lake: Lake) -> None:
    run_concurrently(
        lake.spark, lambda build: build(lake), (silver.build_silver, gold.build_gold)
    )


def _build_and_read_summary(
    spark: SparkSession, data_dir: str, summary: silver.SummarySpec
) -> DataFrame:
    lake = Lake.fresh(spark)
    summary.store(lake, summary.of(read_input(spark, data_dir, "flights")))
    return lake.silver(summary.name).read()
