"""Tests comparing sketches, bootstrap estimates and iterative graph algorithms with exact in-memory results."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from offblock.network import pagerank, reach
from offblock.network.queries import airport_pagerank
from offblock.reports import breakdowns, queries
from offblock.session import overridden
from offblock.settings import ROWS_PER_TASK
from offblock.sources.inputs import read_input
from offblock.sources.scratch import new_scratch_folder
from tests.support import assert_same, flight, make_df, sorted_rows


@pytest.fixture(scope="module")
def flights(any_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{any_dir}/flights.parquet")


@pytest.fixture(scope="module")
def arrivals(flights) -> pd.DataFrame:
    return flights[flights.cancelled == 0].dropna(subset="arrival_delay")


def test_approx_percentiles_are_within_rank_error(spark, any_dir, arrivals):
    delays = {
        None: arrivals.arrival_delay,
        **dict(list(arrivals.arrival_delay.groupby(arrivals.origin_airport))),
    }
    rows = queries.approx_delay_percentiles(spark, any_dir).collect()
    assert {row.origin_airport: row.flights for row in rows} == {
        airport: len(values) for airport, values in delays.items()
    }
    for row in rows:
        values = delays[row.origin_airport].to_numpy()
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * len(values) - 1


def test_approx_distinct_aircraft_is_accurate_at_every_grouping_level(
    spark, any_dir, flights
):
    non_null_pdf = flights.dropna(subset="tail_number").assign(all="*")
    expected = {}
    for group_cols in (
        ["origin_airport", "month"],
        ["origin_airport", "all"],
        ["all", "month"],
        ["all", "all"],
    ):
        for key, tail_numbers in non_null_pdf.groupby(group_cols).tail_number:
            cube_key = tuple(None if part == "*" else part for part in key)
            expected[cube_key] = (
                len(tail_numbers),
                pytest.approx(tail_numbers.nunique(), 0.03, 1),
            )
    assert {
        row[:2]: row[2:]
        for row in sorted_rows(queries.approx_distinct_aircraft(spark, any_dir))
    } == expected


def test_approx_distinct_aircraft_is_accurate_at_high_cardinality(spark):
    columns = (
        "'LAX' AS origin_airport",
        "id % 2 AS month",
        "string(id div 3) AS tail_number",
    )
    fleet_df = spark.range(300_000).selectExpr(*columns)
    assert_allclose(
        breakdowns.approx_distinct_aircraft(fleet_df).toPandas().aircraft,
        100_000,
        rtol=0.03,
    )


def test_bootstrap_matches_standard_error_of_the_mean(spark, any_dir, arrivals):
    result = queries.airline_delay_bootstrap(spark, any_dir).toArrow()
    stats = result.to_pandas().set_index("airline").sort_index()
    delays = arrivals.groupby("airline").arrival_delay
    assert stats.flights.to_dict() == delays.size().to_dict()
    assert_allclose(stats.avg_arrival_delay, delays.mean())
    assert (
        (delays.min() <= stats.ci_low)
        & (stats.ci_low <= stats.ci_high)
        & (stats.ci_high <= delays.max())
    ).all()

    large_airlines = stats[stats.flights >= 100]
    expected_std_err = (delays.std(ddof=0) / np.sqrt(delays.size()))[
        large_airlines.index
    ]
    assert_allclose(large_airlines.std_err, expected_std_err, rtol=0.25)
    for margin in (
        large_airlines.avg_arrival_delay - large_airlines.ci_low,
        large_airlines.ci_high - large_airlines.avg_arrival_delay,
    ):
        assert (margin / expected_std_err).between(1, 3.5).all()
    assert_same(
        breakdowns.airline_delay_bootstrap(
            read_input(spark, any_dir, "flights").repartition(7)
        ),
        result,
    )


def reference_pagerank(flights: pd.DataFrame, damping: float) -> dict:
    scores = {}
    for month, month_pdf in flights[flights.cancelled == 0].groupby("month"):
        codes = sorted({*month_pdf.origin_airport, *month_pdf.destination_airport})
        route_counts = pd.crosstab(
            month_pdf.origin_airport, month_pdf.destination_airport
        )
        weights = route_counts.reindex(index=codes, columns=codes).fillna(0)
        transition_matrix = (
            weights.div(weights.sum(axis=1), axis=0).fillna(1 / len(codes)).to_numpy()
        )
        teleport_vector = np.full(len(codes), (1 - damping) / len(codes))
        solution = np.linalg.solve(
            np.eye(len(codes)) - damping * transition_matrix.T, teleport_vector
        )
        scores |= {(month, code): score for code, score in zip(codes, solution)}
    return scores


def test_pagerank_matches_linear_system_solution(spark, any_dir, flights):
    actual = {row[:2]: row[2] for row in sorted_rows(airport_pagerank(spark, any_dir))}
    assert actual == pytest.approx(reference_pagerank(flights, 0.85), rel=1e-9)


def test_pagerank_handles_hubs_split_across_tasks_and_cleans_up_intermediate_results(
    spark,
):
    routes = {1: ["AB", "AB", "AC", "BA", "CC", "CD", "EA"], 2: ["AB"]}
    rows = [
        flight(0, month=m, origin_airport=src, destination_airport=dst)
        for m in routes
        for src, dst in routes[m]
    ]
    with overridden(spark, {ROWS_PER_TASK.key: 1}):
        scratch_root = Path(
            new_scratch_folder(spark, "probe").removeprefix("file:")
        ).parent
        initial_dir_count = len(list(scratch_root.iterdir()))
        actual = sorted_rows(pagerank.airport_pagerank(make_df(spark, rows)))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        reference_pagerank(pd.DataFrame(rows), 0.85), rel=1e-9
    )
    assert len(list(scratch_root.iterdir())) == initial_dir_count + 1


def test_graph_traversals_reach_end_of_long_path(spark):
    stops = [
        "LAX",
        *(f"S{number}" for number in np.random.default_rng(0).permutation(40)),
    ]
    schedules = [
        {
            "scheduled_departure": 35 * leg // 60 * 100 + 35 * leg % 60,
            "scheduled_time": 5.0,
        }
        for leg in range(40)
    ]
    legs = zip(stops, stops[1:], schedules)
    flights_df = make_df(
        spark,
        [
            flight(0, origin_airport=src, destination_airport=dst, **schedule)
            for src, dst, schedule in legs
        ],
    )
    assert set(
        sorted_rows(reach.network_components(flights_df), "component", "component_size")
    ) == {("LAX", 41)}
    assert sorted_rows(reach.fewest_legs(flights_df).where("legs >= 40")) == [
        ("AA", "LAX", stops[-1], 40)
    ]
    last_stop_df = reach.earliest_arrivals(flights_df).where(f"airport = '{stops[-1]}'")
    assert sorted_rows(last_stop_df, "arrival_minute", "nonstop_minute") == [
        (35 * 39 + 5, None)
    ]
