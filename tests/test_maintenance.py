"""Tests that table maintenance jobs are idempotent and recover from interruptions."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from offblock.plans import corrections, incremental, layout, queries
from offblock.plans.silver import DAILY, MONTHLY
from offblock.plans.sql import FLIGHT_MONTHS
from offblock.schemas import ValidationError
from offblock.sources.inputs import read_input
from offblock.sources.tables import Table
from tests.support import (
    assert_same,
    at,
    list_data_files,
    flight,
    make_df,
    sorted_rows,
    run_duckdb,
    stopping,
    update,
    write_plans,
)

JANUARY = [flight(1, departure_delay=10.0), flight(2, day=2)]
FEBRUARY = [
    flight(3, month=2, received_at=at(2, 3)),
    flight(4, departure_delay=-4.0, received_at=at(2, 20)),
]
MARCH = [flight(5, month=3, received_at=at(3, 1))]
ALL_BATCHES = JANUARY + FEBRUARY + MARCH


def stored_ids(table: Table) -> list[int]:
    return [record_id for (record_id,) in sorted_rows(table.read(), "record_id")]


def test_interrupted_load_resumes_without_losing_or_duplicating_rows(spark, lake):
    table = lake.bronze("flights")
    table.overwrite(spark.range(3))
    with stopping(Table, "append", after=True):
        incremental.append_batches(table, make_df(spark, ALL_BATCHES))
    first_batch_files = list_data_files(f"{table.location}/batch_month=2015-01-01")

    incremental.append_batches(table, make_df(spark, ALL_BATCHES))
    incremental.append_batches(table, make_df(spark, JANUARY))
    assert stored_ids(table) == [1, 2, 3, 4, 5]
    assert set(first_batch_files) < set(list_data_files(table.location))
    audit = table.notes(incremental.LOAD_AUDIT).content["batches"].values()
    assert (
        [batch["rows"] for batch in audit]
        == [pq.read_table(batch["path"]).num_rows for batch in audit]
        == [2, 2, 1]
    )

    table.overwrite(table.read())
    with pytest.raises(
        ValidationError, match="was replaced after load 'initial' began"
    ):
        incremental.append_batches(table, make_df(spark, MARCH))
    assert stored_ids(table) == [1, 2, 3, 4, 5]
    incremental.append_batches(table, make_df(spark, MARCH), load_id="afresh")
    assert stored_ids(table) == [5]


def test_append_keeps_all_deliveries_in_same_month(spark, lake):
    table = lake.bronze("flights")
    for ids in ([1, 2], [3], [2, 3, 4]):
        incremental.append_batches(table, make_df(spark, map(flight, ids)))
    assert stored_ids(table) == [1, 2, 3, 4]
    assert (
        table.notes(incremental.LOAD_AUDIT).content["batches"]["2015-01-01"]["rows"]
        == 4
    )


def test_append_rejects_batch_with_null_in_required_column(spark, lake):
    table = lake.bronze("flights")
    flights = [*ALL_BATCHES, flight(6, airline=None, received_at=at(2, 4))]
    with pytest.raises(ValidationError, match=r"2015-02-01 has nulls in \['airline'\]"):
        incremental.append_batches(table, make_df(spark, flights))
    assert stored_ids(table) == [1, 2]


def test_daily_update_is_idempotent_and_rewrites_only_affected_months(spark, lake):
    table = lake.silver(DAILY.name)
    with stopping(Table, "replace_partitions", call=2):
        incremental.update_daily(lake, make_df(spark, JANUARY + FEBRUARY))
    assert_same(table.read().select(*DAILY.columns), DAILY.of(make_df(spark, JANUARY)))

    incremental.update_daily(lake, make_df(spark, JANUARY + FEBRUARY))
    existing_files = list_data_files(table.path)
    incremental.update_daily(lake, make_df(spark, MARCH))
    assert list_data_files(table.path)[:-1] == existing_files

    incremental.update_daily(lake, make_df(spark, JANUARY))
    assert_same(
        table.read().select(*DAILY.columns), DAILY.of(make_df(spark, ALL_BATCHES))
    )
    assert sorted_rows(table.read(), "month", "day", "batches", "last_batch")[0] == (
        1,
        1,
        2,
        datetime.date(2015, 2, 1),
    )


def test_daily_update_accumulates_same_month_deliveries_and_rejects_ambiguous_ones(
    spark, lake
):
    table = lake.silver(DAILY.name)
    for ids in ([1, 2], [3], [3, 4]):
        incremental.update_daily(lake, make_df(spark, map(flight, ids)))
    with pytest.raises(ValidationError, match="record_id BETWEEN 1 AND 2"):
        incremental.update_daily(lake, make_df(spark, [flight(2)]))
    assert sorted_rows(table.read(), "total_flights", "batches") == [(4, 1)]

    DAILY.store(lake, DAILY.of(make_df(spark, ALL_BATCHES)))
    with pytest.raises(ValidationError, match="was rebuilt from bronze"):
        incremental.update_daily(lake, make_df(spark, [flight(9)]))
    assert_same(table.read(), DAILY.of(make_df(spark, ALL_BATCHES)))


def test_compaction_preserves_each_month_in_one_file(spark, any_dir):
    months = queries.bronze_compaction(spark, any_dir).toArrow()
    assert_same(months.drop_columns("files"), run_duckdb(FLIGHT_MONTHS, any_dir))
    assert set(months["files"].to_pylist()) == {1}


def test_compaction_splits_large_partitions_and_recovers_from_interruption(
    spark, lake, awkward_dir
):
    table = lake.bronze("flights")
    flights = read_input(spark, awkward_dir, "flights")
    layout.store_by_delivery_day(table, flights)
    with stopping(Table, "register"):
        layout.compact(table)
    assert_same(table.read().select(*flights.columns), flights)

    target_bytes = (
        sum(file.stat().st_size for file in list_data_files(table.location)) // 10
    )
    layout.compact(table, target_bytes)
    row_counts = {
        file: pq.read_metadata(file).num_rows
        for file in list_data_files(table.location)
    }
    assert max(row_counts.values()) < 0.14 * flights.count()
    assert 5 <= max(Counter(file.parent for file in row_counts).values()) <= 10
    layout.compact(table)
    assert_same(table.read().select(*flights.columns), flights)


def test_compaction_writes_contiguous_day_ranges_without_sorting(spark, lake):
    table = lake.bronze("flights")
    flights = make_df(
        spark,
        [flight(n, day=n % 29 or None, month=1 if n else None) for n in range(2900)],
    )
    layout.store_by_delivery_day(table, flights)
    with write_plans(spark, table) as plans:
        layout.compact(
            table,
            sum(file.stat().st_size for file in list_data_files(table.location)) // 4,
        )
    assert len(plans) == 1 and " Sort " not in plans[0]
    assert_same(table.read().select(*flights.columns), flights)
    january_files = list_data_files(f"{table.location}/year=2015/month=1")
    days = sorted(
        sorted(pq.read_table(file)["day"].drop_null().to_pylist())
        for file in january_files
    )
    assert len(days) >= 4 and all(
        earlier[-1] <= later[0] for earlier, later in pairwise(days)
    )


def test_export_positions_ascend_in_file_name_order(spark, lake, data_root):
    table = lake.gold(layout.TIMETABLE)
    flights = read_input(spark, str(data_root / "sf0.01"), "flights")
    for _ in range(2):
        layout.export_timetable(flights, table)
    parts = [pq.read_table(file) for file in list_data_files(table.location)]
    assert parts[0].column_names == ["position", *flights.columns]
    assert [
        position for part in parts for position in part["position"].to_pylist()
    ] == [*range(1, flights.count() + 1)]
    assert max(map(len, parts)) < 2 * flights.count() / min(
        8, spark.sparkContext.defaultParallelism
    )


def test_merge_handles_out_of_order_replayed_and_interrupted_feeds(spark, lake):
    older = [
        update(1, 1, at(2, 1), arrival_delay=1.0),
        update(2, 2, at(2, 1)),
        update(3, None, at(2, 1)),
    ]
    newer = [
        update(4, 1, at(2, 2), arrival_delay=4.0),
        update(5, 2, at(2, 2), withdrawn=True),
        update(6, 99, at(2, 2)),
    ]
    flights = [
        flight(1),
        flight(2),
        flight(3, flight_number=1),
        flight(7, month=7),
        flight(8, month=8),
    ]
    current = lake.bronze(corrections.CURRENT_FLIGHTS)
    corrections.store_current_flights(lake, make_df(spark, flights))

    with stopping(Table, "replace_partitions"):
        corrections.merge_updates(lake, make_df(spark, newer, "flight_updates"))
    assert current.read().count() == len(flights)
    for feed in (newer, older, older):
        corrections.merge_updates(lake, make_df(spark, feed, "flight_updates"))
    assert sorted_rows(current.read(), "source", "source_id", "arrival_delay") == [
        ("flights", 7, None),
        ("flights", 8, None),
        ("update", 4, 4.0),
        ("update", 6, None),
    ]
    assert sorted_rows(
        lake.bronze(corrections.UNKEYED_UPDATES).read(), "update_id"
    ) == [(3,)]


def test_flights_are_stored_and_merged_without_sorting(spark, lake):
    current = lake.bronze(corrections.CURRENT_FLIGHTS)
    with write_plans(spark, current) as plans:
        corrections.store_current_flights(
            lake,
            make_df(spark, [flight(n, month=n % 40) for n in range(120)]).coalesce(1),
        )
        assert spark.table(current.sql_name).count() == 120
        corrections.merge_updates(
            lake,
            make_df(spark, [update(1, 1, at(2, 1), withdrawn=True)], "flight_updates"),
        )
    assert len(plans) == 2 and not any(" Sort " in plan for plan in plans)
    assert sorted_rows(spark.table(current.sql_name), "source_id", "month") == [
        (n, n % 40) for n in range(120) if n != 1
    ]


def test_monthly_update_adds_and_removes_groups_idempotently(spark, lake):
    lake.bronze("flights").overwrite(make_df(spark, ALL_BATCHES))
    MONTHLY.store(lake, MONTHLY.of(make_df(spark, ALL_BATCHES)))
    feed = [
        update(1, 5, at(4, 1), month=3, withdrawn=True),
        update(2, 8, at(4, 1), month=4),
        update(3, 8, at(4, 1)),
    ]
    for _ in range(2):
        corrected = corrections.update_monthly(
            lake, make_df(spark, feed, "flight_updates")
        )
        assert sorted_rows(corrected, "month", "total_flights", "flights_change") == [
            (1, 4, 1),
            (2, 1, 0),
            (4, 1, 1),
        ]

    later_feed = make_df(
        spark, [update(4, 1, at(4, 2), withdrawn=True)], "flight_updates"
    )
    corrected = corrections.update_monthly(lake, later_feed)
    assert sorted_rows(corrected, "month", "total_flights", "flights_change") == [
        (1, 3, 0),
        (2, 1, 0),
        (4, 1, 1),
    ]
