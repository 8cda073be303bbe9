"""Delay breakdowns by cause and location, and delay distribution statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.operators.percentiles import exact_percentiles
from offblock.operators.sampling import bootstrap_mean
from offblock.schemas import DELAY_CAUSE_COLUMNS, ROUTE_COLUMNS


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Return minutes, affected flights, share and dense rank for each of the five causes per airline and month."""
    cause_structs = ", ".join(
        f"struct('{cause}' AS cause, sum(coalesce({cause}, 0)) AS minutes, count_if({cause} > 0) AS affected_flights)"
        for cause in DELAY_CAUSE_COLUMNS
    )
    return (
        flights.groupBy("month", "airline")
        .agg(F.expr(f"array({cause_structs}) AS causes"))
        .selectExpr(
            "*",
            "inline(causes)",
            "aggregate(causes.minutes, 0D, (total, part) -> total + part) AS total",
        )
        .withColumn("share_pct", measures.share_pct("minutes", "total"))
        .withColumn(
            "rank",
            F.expr(
                "1L + size(filter(array_distinct(causes.minutes), other -> other > minutes))"
            ),
        )
        .drop("causes", "total")
    )


def origin_geography_rollup(gold: DataFrame) -> DataFrame:
    """Roll up departures by airport, city, state and overall. ``level`` distinguishes subtotals from null locations."""
    location_columns = ("origin_state", "origin_city", "origin_airport")
    level = F.expr(
        "array('airport', 'city', 'state', 'total')[bit_count(grouping_id())] AS level"
    )
    # A rollup of empty input has no grand total row, so add an uncounted placeholder row to guarantee one.
    padded_df = gold.withColumn("real", F.lit(True)).unionByName(
        gold.sparkSession.range(1).select(), True
    )
    departures = F.count("real").alias("total_departures")
    other_measures = measures.departure_measures()[1:]
    totals = (
        padded_df.rollup(*location_columns)
        .agg(departures, *other_measures, level)
        .filter("total_departures > 0 OR level = 'total'")
    )
    return totals.select("level", *totals.columns[:-1])


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum arrival delay for each route."""
    percentiles = exact_percentiles(
        flights.filter(measures.has_arrived()),
        ROUTE_COLUMNS,
        "arrival_delay",
        (50, 90, 99, 100),
    )
    return percentiles.withColumnsRenamed({"n": "flights", "p100": "max_delay"})


def approx_delay_percentiles(
    flights: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate arrival delay percentiles per origin and overall (null origin) using bounded-size sketches."""
    estimates = F.percentile_approx(
        "arrival_delay", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        flights.filter(measures.has_arrived())
        .rollup("origin_airport")
        .agg(F.count("*").alias("flights"), estimates.alias("p"))
        .selectExpr(
            "origin_airport", "flights", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_distinct_aircraft(flights: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct aircraft counts over a cube of origin and month. Rolled-up dimensions are null.

    One HyperLogLog sketch is built per origin and month, and the subtotals and grand total merge those sketches.
    The default precision gives a standard error under 1%.
    """
    aircraft = (
        flights.filter("tail_number IS NOT NULL")
        .groupBy("origin_airport", "month", "tail_number")
        .count()
    )
    sketches = aircraft.groupBy("origin_airport", "month").agg(
        F.sum("count").alias("flights"),
        F.hll_sketch_agg(F.xxhash64("tail_number"), precision_bits).alias("sketch"),
    )
    return sketches.cube("origin_airport", "month").agg(
        F.sum("flights").alias("flights"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
    )


def airline_delay_bootstrap(
    flights: DataFrame, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return each airline's mean arrival delay with a bootstrap standard error and 95% confidence interval."""
    intervals = bootstrap_mean(
        flights.filter(measures.has_arrived()),
        "airline",
        "arrival_delay",
        resamples,
        seed=seed,
    )
    return intervals.withColumnsRenamed({"n": "flights", "mean": "avg_arrival_delay"})
