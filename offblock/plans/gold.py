"""The gold layer: one denormalized row per flight, enriched with airline and airport names."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.operators.joins import join_lookup
from offblock.plans.loads import LOAD_COLUMN, build_derived_table, refresh_derived_table
from offblock.schemas import DELAY_CAUSE_COLUMNS, FLIGHTS
from offblock.sources.lake import Lake
from offblock.sources.tables import Table, WriteResult

log = logging.getLogger(__name__)

GOLD_TABLE = "flights_enriched"

GOLD_COLUMNS = (
    "year",
    "month",
    "day",
    "origin_airport",
    "origin_airport_name",
    "origin_city",
    "origin_state",
    "destination_airport",
    "destination_airport_name",
    "airline_name",
    "departure_delay",
    "arrival_delay",
    "cancelled",
    "cancellation_reason",
    "distance",
    *DELAY_CAUSE_COLUMNS,
)

# Flight columns required to build the gold table.
SOURCE_COLUMNS = (
    "airline",
    *(name for name in GOLD_COLUMNS if name in FLIGHTS.columns),
)

PREVIEW_ROWS = 5


def build_gold(lake: Lake, name: str = GOLD_TABLE) -> WriteResult:
    """Rebuild the gold table from the three bronze tables, and log a preview to confirm that it is readable."""
    table = lake.gold(name)
    result = build_derived_table(table, _get_source_tables(lake), _build_gold_rows)
    for row in table.read().take(PREVIEW_ROWS):
        log.info("%s preview: %s", table, row.asDict())
    return result


def update_gold(lake: Lake, name: str = GOLD_TABLE) -> None:
    """Incrementally add new bronze flight loads to the gold table without rewriting existing rows."""
    refresh_derived_table(lake.gold(name), _get_source_tables(lake), _build_gold_rows)


def enrich_flights(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join batch or streaming flights to the lookups, returning the ``keep`` columns followed by the gold columns.

    No flights are dropped: unmatched codes produce null names. Duplicate lookup keys produce duplicate flight rows.
    """
    # Retain row IDs so that a salted join can distribute even identical flights across partitions.
    id_cols = [name for name in ("record_id", "line_no") if name in flights.columns]
    projected_df = flights.select(*dict.fromkeys([*keep, *id_cols, *SOURCE_COLUMNS]))
    enriched_df = join_destination_airport(
        join_origin_airport(join_airline(projected_df, airlines), airports), airports
    )
    return enriched_df.select(*keep, *GOLD_COLUMNS)


def join_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name``."""
    return _join_lookup_columns(flights, airlines, "airline", airline_name="airline")


def join_origin_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_airport_name``, ``origin_city`` and ``origin_state``."""
    names = {
        "origin_airport_name": "airport",
        "origin_city": "city",
        "origin_state": "state",
    }
    return _join_lookup_columns(flights, airports, "origin_airport", **names)


def join_destination_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``destination_airport_name``."""
    return _join_lookup_columns(
        flights, airports, "destination_airport", destination_airport_name="airport"
    )


def _get_source_tables(lake: Lake) -> list[Table]:
    return [lake.bronze(name) for name in ("flights", "airlines", "airports")]


def _build_gold_rows(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Build gold rows, retaining the load column if present so that gold can be partitioned like bronze."""
    return enrich_flights(
        flights,
        airlines,
        airports,
        keep=[LOAD_COLUMN] if LOAD_COLUMN in flights.columns else [],
    )


def _join_lookup_columns(
    flights: DataFrame, lookup: DataFrame, join_key: str, **names: str
) -> DataFrame:
    renamed = lookup.selectExpr(
        f"iata_code AS {join_key}",
        *(f"{source} AS {name}" for name, source in names.items()),
    )
    return join_lookup(flights, renamed, [join_key], "left", spread_by=flights.columns)
