"""The silver layer: counts, delays and cancellations per day, per airline and month, and per airport.

All three tables derive from the same additive aggregates. Partial aggregates of separate deliveries sum to the
aggregates of the full dataset, which the incremental and streaming jobs rely on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.functions.measures import ON_TIME_MINUTES
from offblock.operators.unions import union_all
from offblock.plans.loads import (
    LOAD_COLUMN,
    build_derived_table,
    refresh_derived_table,
    is_partitioned_by_load,
)
from offblock.session import run_concurrently
from offblock.sources.lake import Lake
from offblock.sources.scratch import materialize, temporary_steps
from offblock.sources.tables import WriteResult

# Table holding the partial aggregates of each CSV load.
LOAD_AGGREGATES = "load_tallies"

# Flight columns that the aggregates are computed from.
MEASURE_COLUMNS = ("cancelled", "departure_delay", "arrival_delay", "weather_delay")


def additive_aggregates(on_time_minutes: float = ON_TIME_MINUTES) -> list[Column]:
    """Return the additive aggregate expressions for a group of flights."""
    departure_delay = measures.if_operated("departure_delay")
    arrival_delay = measures.if_operated("arrival_delay")
    return [
        F.count("*").alias("total_flights"),
        F.count_if(measures.is_delayed()).alias("total_delayed"),
        F.sum("cancelled").alias("total_cancelled"),
        F.count_if(measures.on_time(on_time_minutes)).alias("total_on_time"),
        F.sum(departure_delay).alias("departure_minutes"),
        F.count(departure_delay).alias("departure_reports"),
        F.sum(arrival_delay).alias("arrival_minutes"),
        F.count(arrival_delay).alias("arrival_reports"),
        measures.total_minutes("weather_delay").alias("weather_minutes"),
        F.sum(F.when(measures.is_delayed(), F.col("departure_delay"))).alias(
            "late_minutes"
        ),
    ]


def _ratio_columns() -> dict[str, Column]:
    """Return the columns derived from the final aggregates."""
    return {
        "total_departures": F.col("total_flights"),
        "avg_departure_delay": F.try_divide("departure_minutes", "departure_reports"),
        "avg_arrival_delay": F.try_divide("arrival_minutes", "arrival_reports"),
        "on_time_pct": measures.share_pct("total_on_time", "total_flights"),
        "pct_weather_delay": measures.share_pct("weather_minutes", "late_minutes"),
    }


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a silver table: its grouping keys, ordered output columns and partition columns."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def of(
        self,
        flights: DataFrame,
        *extra_keys: str,
        on_time_minutes: float = ON_TIME_MINUTES,
    ) -> DataFrame:
        """Summarize a batch or stream of flights. ``extra_keys`` are additional grouping keys, such as ``year``."""
        return self.finish(
            self.tally(flights, *extra_keys, on_time_minutes=on_time_minutes),
            *extra_keys,
        )

    def tally(
        self,
        flights: DataFrame,
        *extra_keys: str,
        on_time_minutes: float = ON_TIME_MINUTES,
    ) -> DataFrame:
        return flights.groupBy(*self.keys, *extra_keys).agg(
            *additive_aggregates(on_time_minutes)
        )

    def finish(self, agg_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Compute the table's output columns from the additive aggregates."""
        return agg_df.withColumns(_ratio_columns()).select(
            *self.columns, *extra_columns
        )

    def store(self, lake: Lake, df: DataFrame) -> WriteResult:
        """Overwrite the table, writing one file per partition."""
        output_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        return lake.silver(self.name).overwrite(output_df, self.partition_by)


_COUNT_COLUMNS = ("total_delayed", "total_cancelled")

DAILY = SummarySpec(
    "flights_daily",
    keys=("year", "month", "day"),
    columns=(
        "year",
        "day",
        "total_flights",
        *_COUNT_COLUMNS,
        "avg_departure_delay",
        "avg_arrival_delay",
        "month",
    ),
    partition_by=("month",),
)
MONTHLY = SummarySpec(
    "flights_monthly",
    keys=("month", "airline"),
    columns=(
        "month",
        "airline",
        "total_flights",
        *_COUNT_COLUMNS,
        "avg_arrival_delay",
        "on_time_pct",
    ),
)
BY_AIRPORT = SummarySpec(
    "flights_by_airport",
    keys=("origin_airport",),
    columns=(
        "origin_airport",
        "total_departures",
        *_COUNT_COLUMNS,
        "avg_departure_delay",
        "pct_weather_delay",
    ),
)
SUMMARIES = (DAILY, MONTHLY, BY_AIRPORT)

_ALL_KEYS = tuple(dict.fromkeys(key for summary in SUMMARIES for key in summary.keys))


def build_silver(lake: Lake) -> list[WriteResult]:
    """Rebuild all three silver tables from a single scan of bronze flights."""
    flights = lake.bronze("flights")
    agg_table = lake.silver(LOAD_AGGREGATES)
    if is_partitioned_by_load(flights):
        build_derived_table(agg_table, [flights], _aggregate_by_load)
        return _store_summaries(lake, _sum_load_aggregates(agg_table.read()))
    with temporary_steps(lake.spark):
        return _store_summaries(
            lake, materialize(_aggregate_grouping_sets(flights.read()))
        )


def update_silver(lake: Lake) -> list[WriteResult]:
    """Incrementally update all three silver tables from new loads in bronze flights."""
    agg_table = lake.silver(LOAD_AGGREGATES)
    refresh_derived_table(agg_table, [lake.bronze("flights")], _aggregate_by_load)
    return _store_summaries(lake, _sum_load_aggregates(agg_table.read()))


def silver_totals(lake: Lake) -> DataFrame:
    """Return one row of totals per silver table. All totals except the row count match across the three tables."""

    def compute_totals(summary: SummarySpec) -> DataFrame:
        summary_df = (
            lake.silver(summary.name)
            .read()
            .withColumnRenamed("total_departures", "total_flights")
        )
        return summary_df.selectExpr(
            f"'{summary.name}' AS table_name",
            "count(*) AS row_count",
            "coalesce(sum(total_flights), 0) AS total_flights",
            "coalesce(sum(total_delayed), 0) AS total_delayed",
            "sum(total_cancelled) AS total_cancelled",
        )

    return union_all(map(compute_totals, SUMMARIES))


def _aggregate_grouping_sets(flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the aggregates for all three tables. ``left_out`` is a bitmask of the keys a row is not grouped by."""
    grouped = flights.groupingSets(
        [(*extra_keys, *summary.keys) for summary in SUMMARIES], *extra_keys, *_ALL_KEYS
    )
    return grouped.agg(F.grouping_id().alias("left_out"), *additive_aggregates())


def _aggregate_by_load(flights: DataFrame) -> DataFrame:
    return _aggregate_grouping_sets(flights, LOAD_COLUMN)


def _sum_load_aggregates(agg_df: DataFrame) -> DataFrame:
    keys = ["left_out", *_ALL_KEYS]
    return agg_df.groupBy(*keys).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in agg_df.drop(LOAD_COLUMN, *keys).columns
        )
    )


def _store_summaries(lake: Lake, agg_df: DataFrame) -> list[WriteResult]:
    def store_summary(summary: SummarySpec) -> WriteResult:
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(reversed(_ALL_KEYS))
            if key not in summary.keys
        )
        return summary.store(
            lake, summary.finish(agg_df.filter(f"left_out = {grouping_id}"))
        )

    return run_concurrently(lake.spark, store_summary, SUMMARIES)
