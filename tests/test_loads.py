"""Tests for incremental loads, lookup table refreshes and the load log, using synthetic source files."""

from __future__ import annotations

from pathlib import Path

import pytest

from offblock.plans import editions, queries, rebuild
from offblock.plans.analyst_sql import get_layer_contents
from offblock.plans.bronze import add_flight_files, build_bronze
from offblock.plans.gold import GOLD_TABLE
from offblock.plans.loads import LOAD_LOG, Load
from offblock.schemas import ValidationError
from offblock.sources.csv_files import CsvSource
from offblock.sources.lake import Lake
from tests.support import (
    SAMPLE_CSV_FILES,
    HEADER,
    assert_same,
    list_data_files,
    sorted_rows,
    stopping,
    write_files,
)

SECOND_LOAD_FILES = {
    "flights2.csv": "Gate," + HEADER + "B1,2015,1,1,BB,LAX,JFK,4,0,9\n",
    "flights_bad.csv": HEADER + "2015,x\n",
}
THIRD_LOAD_FILES = {
    "flights3.csv": HEADER + "2015,1,1,AA,LAX,JFK,1,0,5\n2015,3,1,ZZ,SFO,LAX\n"
}


def test_interrupted_and_retried_incremental_loads_match_full_rebuild(
    spark, lake, delivery, tmp_path
):
    rebuild.rebuild_lake(lake, delivery)
    tables = lake.bronze("flights"), lake.gold(GOLD_TABLE)
    initial_files = {
        file for table in tables for file in list_data_files(table.location)
    }
    second_dir = write_files(tmp_path / "second", SECOND_LOAD_FILES)
    third_dir = write_files(tmp_path / "third", THIRD_LOAD_FILES | SAMPLE_CSV_FILES)

    with stopping(Load, "record"):
        rebuild.add_delivery(lake, second_dir)
    with stopping(rebuild, "update_gold"):
        rebuild.add_delivery(lake, third_dir)
    assert lake.gold(GOLD_TABLE).read().count() == 3
    rebuild.add_delivery(lake, second_dir)

    rebuilt_lake = Lake.fresh(spark)
    rebuild.rebuild_lake(
        rebuilt_lake, write_files(Path(delivery), SECOND_LOAD_FILES | THIRD_LOAD_FILES)
    )
    assert_same(get_layer_contents(lake), get_layer_contents(rebuilt_lake))
    assert initial_files < {
        file for table in tables for file in list_data_files(table.location)
    }
    assert sorted_rows(tables[0].read().filter("gate IS NOT NULL"), "gate") == [("B1",)]
    log_df = lake.bronze(LOAD_LOG).read().filter("table_name = 'flights'")
    assert sorted_rows(
        log_df, "load_no", "file_name", "status", "rows_written", "table_rows"
    ) == [
        (1, "flights.csv", "loaded", 3, 3),
        (2, "flights2.csv", "loaded", 1, 4),
        (3, "flights.csv", "already_loaded", 0, 6),
        (3, "flights3.csv", "loaded", 2, 6),
        (4, "flights2.csv", "already_loaded", 0, 6),
        (4, "flights_bad.csv", "malformed", 0, 6),
    ]


def test_file_dropped_by_rebuild_can_be_reloaded(spark, lake, delivery, tmp_path):
    source = CsvSource(spark, write_files(tmp_path / "third", THIRD_LOAD_FILES))
    for load_no in (2, 4):
        build_bronze(lake, delivery)
        assert sorted_rows(
            add_flight_files(lake, source), "load_no", "status", "table_rows"
        ) == [(load_no, "loaded", 5)]

    lake.bronze("flights").overwrite(spark.range(1))
    with pytest.raises(ValidationError, match="not built from CSV files"):
        add_flight_files(lake, source)


def test_lookup_refresh_rejects_invalid_files_and_reports_same_changes_on_retry(
    lake, delivery
):
    rebuild.rebuild_lake(lake, delivery)
    flight_files = list_data_files(lake.bronze("flights").location)
    with pytest.raises(ValidationError, match="airports"):
        editions.refresh_lookups(
            lake, write_files(Path(delivery), {"airports.csv": "IATA_CODE\nLAX\n"})
        )
    assert lake.bronze("airports").read().count() == 2

    write_files(
        Path(delivery),
        SAMPLE_CSV_FILES
        | {"airlines.csv": "IATA_CODE,AIRLINE\nAA,Alpha\nAA,Alpha\nCC,Charlie\n"},
    )
    with stopping(editions, "build_gold"):
        editions.refresh_lookups(lake, delivery)
    assert sorted_rows(editions.refresh_lookups(lake, delivery)) == [
        ("airlines", "AA", "changed", "Alpha", "Alpha", 2),
        ("airlines", "BB", "removed", "Bravo", None, 1),
        ("airlines", "CC", "added", None, "Charlie", 0),
    ]
    assert sorted_rows(lake.gold(GOLD_TABLE).read(), "airline_name") == [
        *[("Alpha",)] * 4,
        (None,),
    ]
    assert list_data_files(lake.bronze("flights").location) == flight_files
