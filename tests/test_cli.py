"""End-to-end tests of typical CLI workflows."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from offblock import cli
from offblock.plans.bronze import register_bronze
from offblock.session import overridden
from offblock.sources.jdbc import Database
from offblock.streaming.jobs import JOBS
from tests.support import (
    SAMPLE_CSV_FILES,
    HEADER,
    at,
    flight,
    make_df,
    sorted_rows,
    update,
    write_files,
    write_inputs,
)


@pytest.fixture(autouse=True)
def time_zone_restored(spark):
    """Restore the session time zone, since CLI commands apply recommended settings that must not leak into other tests."""
    with overridden(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


@pytest.fixture
def on_lake(lake):
    """Provide a function that runs a CLI command against the test lake and returns its exit code."""
    return lambda *args: cli.main(
        [*map(str, args), "--root", lake.root, "--prefix", lake.prefix]
    )


def test_maintenance_commands_on_existing_lake(
    on_lake, lake, delivery, tmp_path, capsys
):
    withdrawal = update(1, 1, at(2, 1), withdrawn=True)
    updates_path = Path(
        write_inputs(tmp_path, flight_updates=[withdrawal]), "flight_updates.parquet"
    )
    assert on_lake("lake", "--data-dir", delivery, "--gold-table", "wide") == 0
    assert (
        on_lake("merge", "--updates", updates_path)
        == on_lake("monthly", "--updates", updates_path)
        == 0
    )
    assert on_lake("compact") == on_lake("dedupe") == on_lake("export") == 0
    assert sorted_rows(lake.bronze("flights_current").read(), "flight_number") == [
        (2,),
        (3,),
    ]
    assert sorted_rows(lake.silver("flights_monthly").read(), "total_flights") == [
        (1,),
        (1,),
    ]
    assert (
        lake.bronze("flights_latest").read().count()
        == lake.gold("timetable").read().count()
        == 3
    )

    incremental_files = {
        "airlines.csv": "IATA_CODE,AIRLINE\nBB,Bravo Again\n",
        "flights2.csv": HEADER + "2015,3,1,BB,JFK,LAX\n",
    }
    for command in ("add", "lookups"):
        assert (
            on_lake(
                command,
                "--data-dir",
                write_files(Path(delivery), incremental_files),
                "--gold-table",
                "wide",
            )
            == 0
        )
    assert on_lake("regression", "--gold-table", "wide") == 0
    capsys.readouterr()
    assert on_lake("sql", "SELECT airline_name FROM {gold}.wide WHERE month > 1") == 0
    assert capsys.readouterr().out.count("Bravo Again") == 2


def test_alternative_bronze_ingestion_commands(on_lake, lake, delivery, tmp_path):
    parquet_path = Path(
        write_inputs(tmp_path, flights=[flight(1), flight(2)]), "flights.parquet"
    )
    landing_dir = write_files(
        tmp_path / "landing", {"today.csv": SAMPLE_CSV_FILES["flights.csv"]}
    )
    for args, exit_code, row_count in [
        (("ingest", "--data-dir", landing_dir), 0, 3),
        (("append", "--flights", parquet_path), 1, 3),
        (("append", "--flights", parquet_path, "--replace"), 0, 2),
        (("quarantine", "--data-dir", delivery), 0, 3),
        (("append", "--flights", parquet_path), 1, 3),
        (
            ("append", "--flights", parquet_path, "--load-id", "second", "--replace"),
            0,
            2,
        ),
    ]:
        assert on_lake(*args) == exit_code
        assert lake.bronze("flights").read().count() == row_count
    assert on_lake("daily", "--flights", parquet_path) == 0
    assert sorted_rows(lake.silver("flights_daily").read(), "total_flights") == [(2,)]


def test_all_streaming_jobs_read_from_landing_directory(
    spark, on_lake, lake, awkward_dir, tmp_path
):
    feeds = {
        "flights": [flight(1, scheduled_departure=900, arrival_delay=5.0)],
        "flight_updates": [update(1, 1, at(1, 4))],
    }
    for name, rows in feeds.items():
        make_df(spark, rows, name).write.parquet(str(tmp_path / name))
    register_bronze(lake, awkward_dir, "airlines", "airports")
    for name, job in JOBS.items():
        assert on_lake("stream", name, "--data-dir", tmp_path) == 0
        assert job.table(lake).read().count()


def test_loads_csv_into_database_and_exports_query_results(spark, delivery, tmp_path):
    url = Database.embedded(spark).url
    assert cli.main(["audit", "--data-dir", delivery]) == 0
    assert cli.main(["relational", "--data-dir", delivery, "--url", url]) == 0
    assert (
        cli.main(["questions", "--url", url, "--output", str(tmp_path / "answers")])
        == 0
    )
    assert list(pd.read_parquet(tmp_path / "answers/top_routes").route) == [
        "LAX → JFK",
        "JFK → LAX",
    ]


def test_failed_job_exits_with_code_1(on_lake, tmp_path):
    assert on_lake("silver") == on_lake("gold") == 1
    assert {
        on_lake(command, "--data-dir", tmp_path)
        for command in ("bronze", "lake", "add", "lookups")
    } == {1}


def test_query_output_does_not_overwrite_existing_directory(
    spark, awkward_dir, delivery
):
    assert (
        cli.main(
            ["query", "top_routes", "--data-dir", awkward_dir, "--output", delivery]
        )
        == 1
    )
    assert {file.name for file in Path(delivery).iterdir()} == set(SAMPLE_CSV_FILES)


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        cli.discover_queries()
    )
