"""Spark SQL queries across the registered lake layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.plans.gold import GOLD_TABLE
from offblock.plans.silver import SUMMARIES
from offblock.schemas import FLIGHT_DAY_COLUMNS, FLIGHT_MONTH_COLUMNS
from offblock.sources.lake import LAYERS, Lake

RECONCILIATION = f"""
SELECT month, sum(bronze) AS bronze_rows, sum(daily) AS daily_flights, sum(monthly) AS monthly_flights,
       sum(gold) AS gold_rows, sum(unnamed) AS unnamed_gold_rows,
       sum(bronze) = sum(daily) AND sum(bronze) = sum(monthly) AND sum(bronze) = sum(gold) AS balanced
FROM (
    SELECT month, count(*), 0, 0, 0, 0 FROM {{bronze}}.flights GROUP BY month
    UNION ALL SELECT month, 0, total_flights, 0, 0, 0 FROM {{silver}}.flights_daily
    UNION ALL SELECT month, 0, 0, total_flights, 0, 0 FROM {{silver}}.flights_monthly
    UNION ALL SELECT month, 0, 0, 0, count(*),
                     count_if(airline_name IS NULL OR origin_airport_name IS NULL OR destination_airport_name IS NULL)
              FROM {{gold}}.{GOLD_TABLE} GROUP BY month
) AS counts (month, bronze, daily, monthly, gold, unnamed)
GROUP BY month
"""

AIRPORT_OVERVIEW = f"""
WITH service AS (
    SELECT origin_airport, count(DISTINCT airline) AS airlines FROM {{bronze}}.flights GROUP BY origin_airport
), named AS (
    SELECT origin_airport, origin_airport_name, max(arrival_delay) AS worst FROM {{gold}}.{GOLD_TABLE} GROUP BY ALL
), arrivals AS (
    SELECT origin_airport, min(origin_airport_name) AS origin_airport_name, max(worst) AS worst_arrival_delay
    FROM named GROUP BY origin_airport
)
SELECT origin_airport, origin_airport_name, airlines, total_departures, pct_weather_delay, worst_arrival_delay
FROM {{silver}}.flights_by_airport JOIN service USING (origin_airport) JOIN arrivals USING (origin_airport)
"""


def run_sql(
    lake: Lake,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    store_as: str | None = None,
) -> DataFrame:
    """Run Spark SQL on the lake's tables.

    ``{bronze}``, ``{silver}`` and ``{gold}`` are placeholders for the three databases, which can also be referenced
    directly. ``:name`` markers are bound from ``parameters``. If ``store_as`` is set (e.g. ``gold.busy_days``), the
    result overwrites that table, even if the query reads from it, and the written rows are returned.
    """
    lake.register_all()
    for layer in LAYERS:
        sql = sql.replace(f"{{{layer}}}", lake.database(layer))
    result = lake.spark.sql(sql, dict(parameters) if parameters else None)
    if store_as is None:
        return result
    layer, _, table_name = store_as.partition(".")
    table = lake.table(layer, table_name)
    table.overwrite(result)
    return table.read()


def reconcile_layers(lake: Lake) -> DataFrame:
    """Compare monthly flight counts across layers. Duplicate lookup keys can give gold more rows than bronze."""
    return run_sql(lake, RECONCILIATION)


def get_layer_contents(lake: Lake) -> DataFrame:
    """Union the silver tables with monthly flight counts from bronze and gold, filling missing columns with null."""
    detail_tables = {"bronze": lake.bronze("flights"), "gold": lake.gold(GOLD_TABLE)}
    dfs = {
        name: table.read().groupBy(*FLIGHT_MONTH_COLUMNS).count()
        for name, table in detail_tables.items()
    }
    dfs |= {summary.name: lake.silver(summary.name).read() for summary in SUMMARIES}
    renames = dict.fromkeys(("count", "total_departures"), "total_flights")
    labeled_dfs = (
        df.withColumnsRenamed(renames).withColumn("table_name", F.lit(name))
        for name, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    ).select(
        *("table_name", *FLIGHT_DAY_COLUMNS, "airline", "origin_airport"),
        *("total_flights", "total_delayed", "total_cancelled"),
        *(
            "avg_departure_delay",
            "avg_arrival_delay",
            "on_time_pct",
            "pct_weather_delay",
        ),
    )
