"""Monthly series in long format: ``unique_id`` is the series key, ``ds`` the month's first day and ``y`` the value.

Rows are aggregated by month before any per-series processing, so series length is bounded by the number of months,
regardless of the input row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures, times
from offblock.schemas import ROUTE_COLUMNS

YEAR = 2015
TEST_MONTHS = 3
MIN_OBSERVATIONS = 12


def aggregate_monthly_counts(
    counts: DataFrame, keys: Sequence[str], value_sql: str, year: int = YEAR
) -> DataFrame:
    """Sum ``value_sql`` by ``month`` into twelve rows per key, dated in ``year``. Missing months are filled with 0."""
    monthly_sums = ", ".join(
        f"double(coalesce(sum(IF(month = {month}, {value_sql}, 0)), 0))"
        for month in range(1, 13)
    )
    return (
        counts.groupBy(*keys)
        .agg(F.expr(f"array({monthly_sums}) AS months"))
        .selectExpr(*keys, "posexplode(months) AS (index, y)")
        .select(*keys, times.month_start(year, F.col("index") + 1).alias("ds"), "y")
    )


def national_series(flights_monthly: DataFrame, year: int = YEAR) -> DataFrame:
    """Build the national flight count series from the monthly silver table."""
    return aggregate_monthly_counts(
        flights_monthly, [], "total_flights", year
    ).selectExpr("'flights' AS unique_id", "ds", "y")


def airport_series(flights: DataFrame, year: int = YEAR) -> DataFrame:
    """Build a monthly departure count series for each origin airport."""
    return aggregate_monthly_counts(
        flights.selectExpr("origin_airport AS unique_id", "month"),
        ["unique_id"],
        "1",
        year,
    )


def monthly_series(
    flights: DataFrame, year: int = YEAR, test_months: int = TEST_MONTHS
) -> DataFrame:
    """Build the national, airline, airport and route series, with each month's train or test ``phase``."""
    id_by_level = {
        "total": F.lit("flights"),
        "airline": F.col("airline"),
        "airport": F.col("origin_airport"),
        "route": measures.route_label("-"),
    }
    levels = F.array(
        *(
            F.struct(F.lit(level).alias("level"), id_col.alias("unique_id"))
            for level, id_col in id_by_level.items()
        )
    )
    counts = (
        flights.filter("month BETWEEN 1 AND 12")
        .groupBy("month", "airline", *ROUTE_COLUMNS)
        .count()
    )
    series = aggregate_monthly_counts(
        counts.select("month", "count", F.inline(levels)),
        ["level", "unique_id"],
        "count",
        year,
    )
    return series.withColumn(
        "phase", F.when(F.month("ds") > 12 - test_months, "test").otherwise("train")
    )


def resample_monthly(history: DataFrame) -> DataFrame:
    """Resample raw history to the mean per series and calendar month. Months with only null values stay null."""
    grouped = history.groupBy("unique_id", F.trunc("ds", "month").alias("ds"))
    return grouped.agg(F.expr("IF(min(y) = max(y), min(y), avg(y)) AS y"))


def train_test_split(
    history: DataFrame,
    test_months: int = TEST_MONTHS,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Return one row per series with its ``status`` and, if that is ``ok``, its ``train`` and ``test`` arrays.

    ``test`` holds out the last ``test_months`` observations, and ``last_trained`` is the final training month. The
    status is ``short`` if the series has fewer than ``min_observations``, or else ``gap`` if a month is missing
    between its first and last observations.
    """
    if min_observations <= test_months:
        raise ValueError("a series needs more points than are withheld")
    series = (
        resample_monthly(history)
        .groupBy("unique_id")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(y IS NULL, NULL, struct(ds, y)))).y AS points"
            ),
            F.expr("min(IF(y IS NULL, NULL, ds)) AS first"),
            F.expr("max(IF(y IS NULL, NULL, ds)) AS last"),
        )
    )
    status_sql = (
        f"CASE WHEN size(points) < {min_observations} THEN 'short' "
        "WHEN months_between(last, first) >= size(points) THEN 'gap' ELSE 'ok' END"
    )
    return series.withColumn("status", F.expr(status_sql)).selectExpr(
        "unique_id",
        "status",
        f"IF(status = 'ok', add_months(last, {-test_months}), NULL) AS last_trained",
        f"IF(status = 'ok', slice(points, 1, size(points) - {test_months}), NULL) AS train",
        f"IF(status = 'ok', slice(points, size(points) - {test_months} + 1, {test_months}), NULL) AS test",
    )
