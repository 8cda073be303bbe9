"""Analyze the impact of delays and cancellations on passenger connections and rebooking."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions import times
from offblock.operators.ordering import with_previous
from offblock.operators.tuning import estimate_size_bytes
from offblock.schemas import ROUTE_COLUMNS

# Sizes of the aligned time blocks in minutes, largest first.
_BLOCK_MINUTES = (16, 4, 1)
# Flights are partitioned by long block: few connections cross a boundary, yet a hub's day spans several blocks.
_LONG_BLOCK_MINUTES = 32 * _BLOCK_MINUTES[0]
_PARTITION_KEY = ("airline", "airport", "long_block")
# Each flight explodes into about 14 blocks; doubled to leave room for pre-aggregating identical flights.
_TILE_EXPANSION_FACTOR = 2 * 14
# Target data size per task after the explode.
_TARGET_TASK_BYTES = 32 << 20
# Index of departures in ``_block_tilings_sql``, after the two arrival kinds.
_DEPARTURE = 2
# Upper bound on scheduled duration: the full supported date range.
_MAX_FLIGHT_MINUTES = 10_000 * 366 * times.MINUTES_PER_DAY


def next_flight_after_cancellation(flights: DataFrame) -> DataFrame:
    """Match each cancelled flight to the next operated flight on its route, with the scheduled wait in minutes.

    The as-of join is a single scan of each route in reverse time order, carrying the last seen operated flight
    over to each cancelled flight.
    """
    timeline = flights.filter("cancelled IN (0, 1)").select(
        "record_id",
        *ROUTE_COLUMNS,
        "airline",
        "cancelled",
        times.planned_departure().alias("planned"),
    )
    operated_flight = F.when(
        F.expr("cancelled = 0 AND planned IS NOT NULL"),
        F.struct("record_id", "airline", "planned"),
    )
    # Null times sort first and so get no match. Within the same minute, cancelled flights also sort first.
    reverse_order = [-F.col("planned"), -F.col("cancelled"), F.bitwise_not("record_id")]
    return (
        with_previous(timeline, operated_flight, reverse_order, "next", ROUTE_COLUMNS)
        .filter("cancelled = 1")
        .selectExpr(
            "record_id",
            *ROUTE_COLUMNS,
            "next.record_id AS next_record_id",
            "next.airline AS next_airline",
            "next.planned - planned AS wait_minutes",
        )
    )


def missed_connections(
    flights: DataFrame, min_layover: int = 30, max_layover: int = 120
) -> DataFrame:
    """Count total and missed connections per airline and airport.

    A connection is an arrival paired with a departure scheduled ``min_layover`` to ``max_layover`` minutes later.
    It is missed if either flight is cancelled or delays reduce the layover to less than ``min_layover`` minutes.

    Pairs grow quadratically with traffic, so they are counted without being materialized. Each arrival's
    connection window is tiled with about a dozen aligned time blocks. Within a block, a running sum ordered by
    actual time counts the departures that left late enough for each arrival. Departures and arrivals are shuffled
    only once: the same task pre-aggregates identical rows, explodes them into blocks and computes the sums.
    """
    # Infinite delays make a cancelled departure too early, and a cancelled arrival too late, for any connection.
    scheduled_flights = flights.filter(times.has_planned_departure()).select(
        "airline",
        *ROUTE_COLUMNS,
        "scheduled_time",
        times.planned_departure().alias("planned"),
        F.expr(
            "IF(cancelled = 1, double('-inf'), coalesce(departure_delay, 0)) AS departure_delay"
        ),
        F.expr(
            "IF(cancelled = 1, double('inf'), coalesce(arrival_delay, 0)) AS arrival_delay"
        ),
    )
    movements = _departures_by_block(scheduled_flights).unionByName(
        _arrivals_by_block(scheduled_flights, min_layover, max_layover)
    )
    movement_counts = (
        movements.repartition(_estimate_partition_count(flights), *_PARTITION_KEY)
        .groupBy(*movements.columns)
        .count()
    )
    events = _explode_into_blocks(movement_counts, max_layover - min_layover)
    # Sorting is fastest with a high-cardinality leading column.
    block_window = Window.partitionBy("start", "span", *_PARTITION_KEY).orderBy(
        F.desc("moment"), "arriving"
    )
    total_departures = F.sum("departing").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    reachable_departures = F.sum("departing").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    connection_counts = events.withColumns(
        {"offered": total_departures, "caught": reachable_departures}
    ).selectExpr(
        "airline",
        "airport",
        "arriving * offered AS connections",
        "arriving * (offered - caught) AS missed",
    )
    return (
        connection_counts.unionByName(
            _self_connection_corrections(scheduled_flights, min_layover, max_layover)
        )
        .groupBy("airline", "airport")
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .filter("connections > 0")
        .withColumn("missed_pct", F.expr("100D * missed / connections"))
    )


def _departures_by_block(scheduled_flights: DataFrame) -> DataFrame:
    """Assign each departure to the long block containing its scheduled time; ``moment`` is its actual time."""
    return scheduled_flights.selectExpr(
        "airline",
        "origin_airport AS airport",
        f"{_DEPARTURE} AS kind",
        f"{_long_block_index_sql('planned')} AS long_block",
        "planned AS first_minute",
        "planned + departure_delay AS moment",
    )


def _arrivals_by_block(
    scheduled_flights: DataFrame, min_layover: int, max_layover: int
) -> DataFrame:
    """Explode each arrival into the long blocks of its connection window; ``moment`` is when passengers are ready."""
    last_minute_sql = f"first_minute + {max_layover - min_layover}"
    return (
        scheduled_flights.filter(f"abs(scheduled_time) < {_MAX_FLIGHT_MINUTES}")
        .selectExpr(
            "airline",
            "destination_airport",
            f"planned + ceil(scheduled_time) + {min_layover} AS first_minute",
            "int(scheduled_time = floor(scheduled_time)) AS on_whole_minute",
            f"planned + scheduled_time + arrival_delay + {min_layover} AS moment",
        )
        .selectExpr(
            "airline",
            "destination_airport AS airport",
            "on_whole_minute AS kind",
            f"explode(sequence({_long_block_index_sql('first_minute')}, {_long_block_index_sql(last_minute_sql)})) AS long_block",
            "first_minute",
            "moment",
        )
    )


def _long_block_index_sql(minute_sql: str) -> str:
    """Return SQL for the index of the long block containing the given minute."""
    return f"floor(({minute_sql}) / {_LONG_BLOCK_MINUTES})"


def _estimate_partition_count(flights: DataFrame) -> int:
    """Estimate the partition count for the exploded tiles, since Spark would size by the much smaller shuffle input.

    Long blocks are skewed, so use at least twice the session's shuffle partitions. The upper bound handles inputs
    without size statistics, which the planner assumes are huge.
    """
    shuffle_partitions = int(
        flights.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = math.ceil(
        estimate_size_bytes(flights) * _TILE_EXPANSION_FACTOR / _TARGET_TASK_BYTES
    )
    return max(
        2 * shuffle_partitions,
        min(required_partitions, _TILE_EXPANSION_FACTOR * shuffle_partitions),
    )


def _explode_into_blocks(movements: DataFrame, window_minutes: int) -> DataFrame:
    """Explode departures and arrivals into time blocks, keeping only the blocks within each row's long block."""
    tiles_sql = f"{_block_tilings_sql(window_minutes)}[kind][int(pmod(first_minute, {_BLOCK_MINUTES[0]}))]"
    return (
        movements.selectExpr("*", f"inline({tiles_sql})")
        .selectExpr(
            *_PARTITION_KEY,
            "span",
            "first_minute + shift AS start",
            "moment",
            f"IF(kind = {_DEPARTURE}, count, 0) AS departing",
            f"IF(kind = {_DEPARTURE}, 0, count) AS arriving",
        )
        .filter(f"{_long_block_index_sql('start')} = long_block")
    )


def _self_connection_corrections(
    scheduled_flights: DataFrame, min_layover: int, max_layover: int
) -> DataFrame:
    """Return negative counts to offset self-matches: flights that return to their origin with a negative duration."""
    self_connections = scheduled_flights.filter(
        f"origin_airport = destination_airport AND -scheduled_time BETWEEN {min_layover} AND {max_layover}"
    )
    missed_sql = (
        f"IF(departure_delay - scheduled_time - arrival_delay < {min_layover}, -1L, 0L)"
    )
    return self_connections.selectExpr(
        "airline",
        "origin_airport AS airport",
        "-1L AS connections",
        f"{missed_sql} AS missed",
    )


def _block_tilings_sql(window_minutes: int) -> str:
    """Return SQL for a lookup array of block tilings, indexed by movement kind and offset within the largest block.

    An arrival on a whole minute includes both endpoints of its window, so it covers one more departure minute than
    other arrivals. Departures come last and map to the one block of each size containing their scheduled minute.
    """

    def tile_interval(start: int, length: int) -> list[dict[str, int]]:
        blocks, shift = [], 0
        while shift < length:
            span = next(
                size
                for size in _BLOCK_MINUTES
                if (start + shift) % size == 0 and shift + size <= length
            )
            blocks.append({"span": span, "shift": shift})
            shift += span
        return blocks

    start_offsets = range(_BLOCK_MINUTES[0])
    tilings = [
        [tile_interval(start, window_minutes + extra) for start in start_offsets]
        for extra in (0, 1)
    ]
    tilings.append(
        [
            [{"span": size, "shift": -(start % size)} for size in _BLOCK_MINUTES]
            for start in start_offsets
        ]
    )
    return f"from_json('{json.dumps(tilings)}', 'array<array<array<struct<span: int, shift: int>>>>')"
