"""Queries that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.unions import union_all
from offblock.quality import codes, constraints, deliveries, plausibility, profile
from offblock.schemas import DATASETS, FLIGHTS, Dataset
from offblock.session import run_concurrently
from offblock.sources.inputs import read_input


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many days it takes for a day's flight records to arrive."""
    return deliveries.delivery_lateness(read_input(spark, data_dir, "flights"))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table is non-empty and that its required columns exist and contain no nulls."""
    return _check_all_tables(spark, data_dir, constraints.check_required)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, duplicate and conflicting primary keys in each table."""
    return _check_all_tables(spark, data_dir, constraints.check_primary_key)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airline and airport codes referenced by flights but missing from the lookup tables."""
    parent_tables = {
        name: read_input(spark, data_dir, name) for name in ("airlines", "airports")
    }
    return constraints.check_foreign_keys(
        read_input(spark, data_dir, "flights"), FLIGHTS, parent_tables
    )


def check_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string values that exceed their maximum length in the relational schema."""
    return _check_all_tables(spark, data_dir, constraints.check_max_lengths)


def airport_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known airport code for each station number or mistyped code."""
    return codes.suggest_airport_codes(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airports")
    )


def flights_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count and range of every flight column."""
    return profile.profile_columns(read_input(spark, data_dir, "flights"), FLIGHTS)


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records with invalid or inconsistent dates, clock times, flags or durations."""
    return plausibility.find_inconsistent_records(
        read_input(spark, data_dir, "flights")
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and great-circle distances per route to detect values in kilometres instead of miles."""
    flights, airports = (
        read_input(spark, data_dir, name) for name in ("flights", "airports")
    )
    return plausibility.check_route_distances(flights, airports)


def _check_all_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    reports = run_concurrently(
        spark,
        lambda name: check(read_input(spark, data_dir, name), DATASETS[name]),
        DATASETS,
    )
    return union_all(reports)
