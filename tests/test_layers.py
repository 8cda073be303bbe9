"""Tests for building the bronze, silver and gold layers from synthetic source files, some deliberately malformed."""

from __future__ import annotations

import logging
from pathlib import Path

import pytest

from offblock.plans import rebuild
from offblock.plans.analyst_sql import reconcile_layers, run_sql
from offblock.plans.bronze import (
    build_bronze,
    explode_extra_values,
    load_with_quarantine,
    with_record_ids,
)
from offblock.plans.gold import GOLD_TABLE
from offblock.plans.loads import LOAD_COLUMN, LOAD_LOG, QUARANTINE
from offblock.plans.silver import build_silver
from offblock.schemas import FLIGHTS, ValidationError
from offblock.sources.csv_files import DataFolder
from offblock.sources.tables import MissingTableError
from tests.support import (
    SAMPLE_CSV_FILES,
    HEADER,
    list_data_files,
    sorted_rows,
    stopping,
    write_files,
)

FAULTY_FLIGHTS = (
    HEADER.replace("\n", ",ONLY_HERE\n")
    + "2015,3,1,AA,LAX,JFK,4\n2015,3,x,AA,LAX,JFK,5\n"
)


def test_bronze_preserves_extra_columns_and_reports_rejected_files(
    lake, delivery, caplog
):
    extra_columns_csv = (
        " Gate ,Reason," + HEADER + '"B,\r12",007,2015,4,1,BB,JFK,LAX,6\n'
    )
    extra_files = {
        "flights_extras.csv": extra_columns_csv,
        "flights_faulty.csv": FAULTY_FLIGHTS,
        "flights_void.csv": "",
    }
    report = build_bronze(lake, write_files(Path(delivery), extra_files))

    assert [(Path(table.path).name, table.row_count) for table in report.tables] == [
        ("airlines", 2),
        ("airports", 2),
        ("flights", 4),
    ]
    assert sorted_rows(
        report.failed_files, "file_name", "status", "faulty_records"
    ) == [
        ("flights_faulty.csv", "malformed", 1),
        ("flights_void.csv", "no_records", 0),
    ]
    assert "flights_faulty.csv" in caplog.text
    flights_df = lake.bronze("flights").read()
    assert flights_df.drop(LOAD_COLUMN).dtypes[-2:] == [
        ("gate", "string"),
        ("extra_reason", "string"),
    ]
    rows_in_load_order = sorted_rows(
        with_record_ids(flights_df),
        "record_id",
        "flight_number",
        "gate",
        "extra_reason",
    )
    assert [row[1:] for row in rows_in_load_order] == [
        *((n, None, None) for n in (1, 2, 3)),
        (6, "B,\r12", "007"),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"airlines.csv": None},
        {"flights.csv": None},
        {"airlines.csv": ""},
        {"airports.csv": "IATA_CODE,AIRPORT,CITY\nLAX,West Field,Angel City\n"},
        {"flights.csv": FAULTY_FLIGHTS},
    ],
    ids=[
        "no airlines",
        "no flights",
        "empty airlines",
        "airports without state",
        "no passing flight file",
    ],
)
def test_invalid_input_fails_bronze_build_and_writes_only_the_load_log(
    lake, tmp_path, change
):
    files = {
        name: text
        for name, text in (SAMPLE_CSV_FILES | change).items()
        if text is not None
    }
    with pytest.raises(ValidationError):
        build_bronze(lake, write_files(tmp_path / "unusable", files))
    assert [table.name for table in lake.register_all()] == [LOAD_LOG]
    log_df = lake.bronze(LOAD_LOG).read()
    assert sorted_rows(log_df, "file_name", "rows_written", "table_rows") == [
        (name, 0, 0) for name in sorted(files)
    ]
    assert {
        name
        for (name,) in sorted_rows(log_df.filter("status = 'stopped'"), "file_name")
    } == {*SAMPLE_CSV_FILES} - {*change}


def test_every_record_is_either_loaded_or_quarantined(spark, lake, delivery):
    edge_case_headers_csv = (
        "Line,extra_line,,Load_No," + HEADER + "a,b,c,NA,2015,3,1,AA,LAX,JFK,6\n"
    )
    extra_files = {
        "flights_faulty.csv": FAULTY_FLIGHTS,
        "flights_odd.csv": edge_case_headers_csv,
    }
    csv = DataFolder(spark, write_files(Path(delivery), extra_files)).read(FLIGHTS)
    for _ in range(2):
        load_with_quarantine(lake, csv)
    assert sorted_rows(lake.bronze("flights").read(), "flight_number") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
    ]
    extra_values = sorted_rows(
        explode_extra_values(lake.bronze("flights").read()), "value", "column_name"
    )
    assert extra_values == [
        ("a", "line"),
        ("b", "extra_line"),
        ("c", ""),
        *[(None, None)] * 4,
    ]
    quarantined_row = (
        "flights_faulty.csv",
        3,
        "bad_number",
        "day",
        "2015,3,x,AA,LAX,JFK,5",
        2,
    )
    assert sorted_rows(lake.bronze(QUARANTINE).read()) == [quarantined_row]


def test_silver_requires_bronze(lake):
    with pytest.raises(MissingTableError, match="flights has not been built"):
        build_silver(lake)


def test_interrupted_rebuild_resumes_from_incomplete_layers(lake, delivery, caplog):
    with stopping(rebuild, "build_silver", after=True):
        rebuild.rebuild_lake(lake, delivery)
    assert not lake.gold(GOLD_TABLE).exists()
    bronze_files = list_data_files(f"{lake.root}/bronze")

    with caplog.at_level(logging.INFO, "offblock"):
        written_tables = rebuild.rebuild_lake(lake, delivery)
    assert list_data_files(f"{lake.root}/bronze") == bronze_files
    assert [table.row_count for table in written_tables] == [2, 2, 3, 3, 2, 2, 3]
    assert sorted_rows(reconcile_layers(lake), "month", "gold_rows", "balanced") == [
        (1, 2, True),
        (2, 1, True),
    ]
    daily_table = lake.silver("flights_daily")
    assert [file.parent.name for file in list_data_files(daily_table.location)] == [
        "month=1",
        "month=2",
    ]
    assert caplog.text.count("preview") == 3


def test_interrupted_rebuild_restarts_when_source_files_change(lake, delivery):
    with stopping(rebuild, "build_gold"):
        rebuild.rebuild_lake(lake, delivery)
    rebuild.rebuild_lake(
        lake,
        write_files(Path(delivery), {"flights.csv": HEADER + "2015,7,1,BB,LAX,SFO\n"}),
    )
    assert sorted_rows(reconcile_layers(lake)) == [(7, 1, 1, 1, 1, 1, True)]


def test_run_sql_binds_parameters_and_can_overwrite_its_source_table(spark, lake):
    lake.silver("days").overwrite(spark.range(10))
    run_sql(
        lake,
        "SELECT id FROM {silver}.days WHERE id > :least",
        {"least": 6},
        store_as="gold.late",
    )
    result_df = run_sql(
        lake, "SELECT id * 2 AS id FROM {gold}.late", store_as="gold.late"
    )
    assert sorted_rows(result_df) == [(14,), (16,), (18,)]
