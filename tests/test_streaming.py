"""Tests that streams recover when interrupted after a batch is written but before its checkpoint commit."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offblock.plans import sql as plans_sql
from offblock.plans.bronze import build_bronze
from offblock.plans.loads import QUARANTINE, Load
from offblock.sources.inputs import SCHEMAS, input_path, read_input
from offblock.sources.tables import Table
from offblock.streaming import changes, ingest, monitors, sql
from offblock.streaming.jobs import JOBS
from offblock.streaming.replay import read_landing, replay_input
from tests.support import (
    HEADER,
    arrow_table,
    assert_same,
    at,
    list_data_files,
    flight,
    sorted_rows,
    run_duckdb,
    stopping,
    update,
    write_files,
    write_inputs,
)

NUM_BATCHES = 3


class BatchFeeder:
    """Write an input table's rows to a landing directory in random order, one batch at a time."""

    def __init__(self, spark, data_dir: str, name: str, parent: Path) -> None:
        self.rows = pq.read_table(input_path(data_dir, name))
        self.order = random.Random(0).sample(range(len(self.rows)), len(self.rows))
        self.folder = Path(input_path(str(parent), name))
        self.folder.mkdir()
        self.stream = read_landing(
            spark, str(self.folder), SCHEMAS[name], files_per_batch=1
        )

    def land(self, *batch_ids: int) -> None:
        for batch_id in batch_ids:
            pq.write_table(
                self.rows.take(self.order[batch_id::NUM_BATCHES]),
                self.folder / f"{batch_id}.parquet",
            )


@pytest.mark.parametrize(
    ("start", "inputs", "last_step", "statement"),
    [
        (
            monitors.maintain_daily,
            ["flights"],
            (Table, "overwrite", 2),
            plans_sql.FLIGHTS_DAILY,
        ),
        (
            monitors.maintain_worst_arrivals,
            ["flights"],
            (Table, "overwrite", 2),
            sql.WORST_ARRIVALS,
        ),
        (
            monitors.maintain_delay_windows,
            ["flights"],
            (monitors, "merge_partitions", 1),
            sql.AIRPORT_DELAY_WINDOWS,
        ),
        (
            changes.drop_copies,
            ["flights"],
            (changes, "store_batch", 2),
            sql.DISTINCT_FLIGHTS,
        ),
        (
            changes.keep_latest_updates,
            ["flight_updates"],
            (changes, "record_updates", 2),
            plans_sql.LATEST_UPDATES,
        ),
        (
            changes.match_corrections,
            ["flights", "flight_updates"],
            (changes, "store_batch", 4),
            sql.CORRECTION_MATCHES,
        ),
    ],
    ids=[
        "daily",
        "worst arrivals",
        "delay windows",
        "copies",
        "latest updates",
        "correction matches",
    ],
)
def test_batch_replay_is_idempotent(
    spark, lake, awkward_dir, tmp_path, start, inputs, last_step, statement
):
    table = lake.silver("streamed")
    feeders = [BatchFeeder(spark, awkward_dir, name, tmp_path) for name in inputs]

    def land_and_run(*batch_ids: int) -> None:
        for feeder in feeders:
            feeder.land(*batch_ids)
        start(*(feeder.stream for feeder in feeders), table).awaitTermination()

    with stopping(*last_step, after=True):
        land_and_run(0, 1)
    land_and_run(2)
    expected = run_duckdb(statement, awkward_dir)
    assert_same(table.read().select(*expected.column_names), expected)


@pytest.mark.parametrize("name", ["distinct", "updates", "matches"])
def test_single_day_batch_does_not_read_or_rewrite_other_day_partitions(
    lake, tmp_path, name
):
    def land_and_run(batch_id: int, days: list[int]) -> None:
        flights = [flight(100 * batch_id + day, day=day) for day in days]
        updates = [
            update(row["record_id"], row["flight_number"], at(1, 4), day=row["day"])
            for row in flights
        ]
        for feed, rows in {"flights": flights, "flight_updates": updates}.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(feed, rows), tmp_path / feed / f"{batch_id}.parquet"
            )
        JOBS[name].follow(lake, str(tmp_path)).awaitTermination()

    land_and_run(1, [1, 2, 3])
    # Corrupt the files in the other day partitions so the batch fails if it reads any of them.
    backups = {
        file: file.read_bytes()
        for file in list_data_files(lake.root)
        if {"day=1", "day=3"} & {*file.parts}
    }
    for file in backups:
        file.write_bytes(b"corrupted")
    land_and_run(2, [2])
    assert {file.read_bytes() for file in backups} == {b"corrupted"}
    for file, content in backups.items():
        file.write_bytes(content)
    assert JOBS[name].table(lake).read().count() == 4


def run_dedupe_stream(batches: list[list[dict]], table: Table, landing_dir: Path):
    """Run the deduplication stream with one micro-batch per list of flights and return the finished query."""
    landing_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            arrow_table("flights", rows), landing_dir / f"{batch_id}.parquet"
        )
        os.utime(landing_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id))
    query = changes.drop_copies(
        read_landing(
            table.spark, str(landing_dir), SCHEMAS["flights"], files_per_batch=1
        ),
        table,
    )
    query.awaitTermination()
    return query


def test_dedupe_reads_batch_twice_and_looks_up_only_late_rows(
    lake, tmp_path, monkeypatch
):
    join_input_counts = []
    join_lookup = changes.join_lookup

    def join_lookup_spy(stored, digests, *args, **kwargs):
        join_input_counts.append((stored.count(), digests.count()))
        return join_lookup(stored, digests, *args, **kwargs)

    monkeypatch.setattr(changes, "join_lookup", join_lookup_spy)
    first_batch = [flight(1, day=1), flight(2, day=2)]
    second_batch = [
        flight(2, day=2),
        flight(3, day=2),
        *(flight(record_id, day=3) for record_id in range(8)),
    ]
    table = lake.bronze("streamed")
    query = run_dedupe_stream([first_batch, second_batch], table, tmp_path / "landing")
    # numInputRows counts a batch's rows again on every read.
    assert [progress.numInputRows for progress in query.recentProgress] == [
        len(first_batch),
        2 * len(second_batch),
    ]
    assert join_input_counts == [(1, 2)] and table.read().count() == 11


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_dedupe_handles_nulls_duplicate_ids_and_empty_batches(
    request, lake, tmp_path, session
):
    edge_cases = [
        flight(1),
        flight(1, tail_number=""),
        flight(1, airline=None),
        flight(2, day=-99),
        flight(3, day=None),
    ]
    changed_rows = [row | {"departure_delay": 5.0} for row in edge_cases]
    batches = [
        [],
        edge_cases * 2,
        [flight(4, day=2)],
        [],
        edge_cases + changed_rows * 30,
    ]
    table = replace(lake, spark=request.getfixturevalue(session)).bronze("streamed")
    run_dedupe_stream(batches, table, tmp_path / "landing")
    expected = run_duckdb(
        sql.DISTINCT_FLIGHTS, write_inputs(tmp_path / "whole", flights=sum(batches, []))
    )
    assert_same(table.read().select(*expected.column_names), expected)


def test_gold_stream_appends_incrementally_across_runs(
    spark, lake, awkward_dir, tmp_path
):
    table = lake.gold("streamed")
    feeder = BatchFeeder(spark, awkward_dir, "flights", tmp_path)
    lookups = [
        read_input(spark, awkward_dir, name) for name in ("airlines", "airports")
    ]
    for batch_ids in ([0, 1], [], [2]):
        feeder.land(*batch_ids)
        ingest.enrich_gold(feeder.stream, *lookups, table).awaitTermination()
    assert_same(table.read(), run_duckdb(sql.GOLD_FLIGHTS_WITH_IDS, awkward_dir))


def test_multi_file_input_is_replayed_in_place(spark, lake, awkward_dir, tmp_path):
    BatchFeeder(spark, awkward_dir, "flights", tmp_path).land(*range(NUM_BATCHES))
    table = lake.silver("streamed")
    flights = replay_input(spark, str(tmp_path), "flights", ["*"], NUM_BATCHES)
    query = monitors.maintain_daily(flights, table)
    query.awaitTermination()
    assert (
        query.lastProgress.batchId == NUM_BATCHES - 1
        and str(tmp_path) in query.lastProgress.sources[0].description
    )
    assert_same(table.read(), run_duckdb(plans_sql.FLIGHTS_DAILY, awkward_dir))


def test_each_landed_record_is_loaded_or_quarantined_exactly_once(lake, tmp_path):
    # Synthetic files with different headers and one malformed record.
    initial_files = {
        "a [1].csv": HEADER + "2015,1,1,AA,LAX,JFK,1\n",
        "b.csv": "flight_number,day,month,year,airline,origin_airport,destination_airport\n2,1,1,2015,A,B,C\n9,x\n",
    }
    late_files = {
        "file_name=c.csv/0": HEADER + "2015,1,1,AA,LAX,JFK,3\n",
        "file_name=c.csv/1": "2015,1,1,AA,LAX,JFK,4\n",
    }
    landing_dir = tmp_path / "landing"
    with stopping(Load, "record", call=2):
        ingest.ingest_csv(
            lake, write_files(landing_dir, initial_files), files_per_batch=1
        ).awaitTermination()

    # A file keeps its modification time when it is moved into the landing directory.
    write_files(
        landing_dir, {**late_files, "old.csv": HEADER + "2015,1,1,AA,LAX,JFK,5\n"}
    )
    os.utime(landing_dir / "old.csv", (1e9, 1e9))
    ingest.ingest_csv(lake, str(landing_dir), files_per_batch=1).awaitTermination()
    assert sorted_rows(
        lake.bronze("flights").read(), "flight_number", "file_name", "line_no"
    ) == [
        (1, "a [1].csv", 2),
        (2, "b.csv", 2),
        (3, "c.csv", 2),
        (4, "c.csv", 3),
        (5, "old.csv", 2),
    ]
    assert sorted_rows(lake.bronze(QUARANTINE).read(), "line", "reason") == [
        ("9,x", "bad_number")
    ]


def test_restart_with_smaller_batches_ingests_all_files(lake, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {f"{n}.csv": HEADER + f"2015,1,1,AA,LAX,JFK,{n}\n" for n in range(6)},
    )
    with stopping(ingest, "add_flight_files"):
        ingest.ingest_csv(lake, landing_dir, files_per_batch=6).awaitTermination()
    ingest.ingest_csv(lake, landing_dir, files_per_batch=2).awaitTermination()
    assert sorted_rows(lake.bronze("flights").read(), "flight_number") == [
        (n,) for n in range(6)
    ]


def test_files_in_subdirectory_append_to_existing_table_using_per_file_headers(
    lake, delivery, tmp_path
):
    build_bronze(lake, delivery)
    new_files = {
        "day1/m.csv": HEADER + "2015,1,1,AA,LAX,JFK,11\n",
        "day1/a.csv": "Gate,year,month,day,airline,destination_airport,origin_airport\n0.50,2015,1,1,AA,JFK,LAX\n",
    }
    for name, text in new_files.items():
        ingest.ingest_csv(
            lake, write_files(tmp_path / "landing", {name: text})
        ).awaitTermination()
    actual = sorted_rows(
        lake.bronze("flights").read(), "file_name", "origin_airport", "gate"
    )
    assert (
        actual[:2] == [("day1/a.csv", "LAX", "0.50"), ("day1/m.csv", "LAX", None)]
        and len(actual) == 5
    )
