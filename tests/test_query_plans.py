"""Tests for physical plan properties that affect scalability but are not visible in query results."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from offblock.plans.corrections import get_latest_deliveries
from offblock.plans.gold import enrich_flights
from offblock.plans.silver import DAILY, MONTHLY
from offblock.quality.plausibility import find_inconsistent_records
from offblock.reports import rankings
from offblock.schemas import FLIGHTS
from offblock.session import overridden
from offblock.sources.csv_files import DataFolder
from offblock.sources.inputs import read_input
from offblock.sources.partitions import build_partition_filter
from offblock.timetable.connections import missed_connections


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [
        read_input(spark, str(data_root / "sf0.01"), name)
        for name in ("flights", "airlines", "airports")
    ]


@pytest.fixture(scope="module")
def flights(tables):
    return tables[0]


def explain_plan(df) -> str:
    truncation_limits = {
        "spark.sql.maxMetadataStringLength": 10_000,
        "spark.sql.debug.maxToStringFields": 1000,
    }
    with overridden(df.sparkSession, truncation_limits), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def columns_read(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1))
    )


def test_gold_uses_three_broadcast_joins_without_shuffle(tables):
    plan = explain_plan(enrich_flights(*tables))
    assert (plan.count("BroadcastHashJoin"), count_shuffles(plan)) == (3, 0)


def test_top_routes_prunes_columns_and_avoids_global_sort(flights):
    plan = explain_plan(rankings.top_routes(flights))
    assert columns_read(plan) == {"origin_airport", "destination_airport"}
    assert (
        "TakeOrderedAndProject" in plan
        and "partial_count" in plan
        and count_shuffles(plan) == 1
    )


def test_first_departures_pushes_down_airport_and_date_filters(flights):
    filters = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema",
        explain_plan(rankings.first_departures(flights)),
    ).group(1)
    assert all(
        f"EqualTo({operands})" in filters
        for operands in ("year,2015", "month,1", "day,1", "origin_airport,LAX")
    )


def test_window_group_limit_is_applied_before_shuffle(flights):
    before_shuffle = explain_plan(
        rankings.first_departures_everywhere(flights)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle


def test_silver_aggregation_reads_only_key_and_measure_columns(flights):
    measure_columns = {"cancelled", "departure_delay", "arrival_delay"}
    assert columns_read(explain_plan(MONTHLY.of(flights))) == {
        *MONTHLY.keys,
        *measure_columns,
    }


def test_consistency_check_and_worst_arrivals_do_not_shuffle_flights(flights):
    assert count_shuffles(explain_plan(find_inconsistent_records(flights))) == 0
    flights_side = explain_plan(rankings.worst_arrival_per_airline(flights)).partition(
        "BroadcastExchange"
    )[0]
    assert "flights.parquet" in flights_side and count_shuffles(flights_side) == 0


def test_connections_are_counted_without_joins(flights):
    assert not re.search("Join|Cartesian", explain_plan(missed_connections(flights)))


def test_connections_are_exploded_and_partially_aggregated_in_same_stage(flights):
    stages = explain_plan(missed_connections(flights)).split("Exchange ")
    assert ["partial_sum" in stage for stage in stages if "inline(" in stage] == [True]


def test_connecting_flights_are_shuffled_once_and_aggregated_before_explode(flights):
    plan = explain_plan(missed_connections(flights))
    # The second shuffle only moves partial aggregates per airline and airport.
    assert count_shuffles(plan) == 2
    assert (
        plan.index("inline(")
        < plan.index("partial_count")
        < plan.index("REPARTITION_BY_NUM")
    )


def test_connections_partition_count_scales_with_input_size(spark, flights):
    def count_partitions(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr(
            *(f"CAST(id AS {dtype}) AS {name}" for name, dtype in flights.dtypes)
        )
        return int(
            re.search(
                r"(\d+)\), REPARTITION_BY_NUM", explain_plan(missed_connections(df))
            ).group(1)
        )

    with overridden(spark, {"spark.sql.shuffle.partitions": 200}):
        assert (
            count_partitions(10**3) < count_partitions(10**7) < count_partitions(10**8)
        )


def test_deliveries_are_deduplicated_without_joins(flights):
    plan = explain_plan(get_latest_deliveries(flights))
    assert "Join" not in plan and count_shuffles(plan) == 2


def test_csv_lines_are_split_once_without_shuffle_or_python_udf(spark, delivery):
    plan = explain_plan(
        DataFolder(spark, delivery)
        .read(FLIGHTS)
        .parse(FLIGHTS)
        .filter("reason IS NULL")
    )
    assert (count_shuffles(plan), plan.count("split(line#")) == (0, 1)
    assert "Python" not in plan


def test_partition_filter_prunes_unaffected_partitions(lake, flights):
    DAILY.store(lake, DAILY.of(flights))
    march = (
        lake.silver(DAILY.name)
        .read()
        .filter(build_partition_filter(flights.filter("month = 3"), ["month"]))
    )
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[.*month=3", explain_plan(march)
    )
