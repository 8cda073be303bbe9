"""Tests for error-prone business definitions, using small synthetic datasets with hand-calculated results."""

from __future__ import annotations

import pytest

from offblock.plans.silver import BY_AIRPORT, DAILY, MONTHLY
from offblock.quality.codes import suggest_airport_codes
from offblock.quality.constraints import check_required
from offblock.quality.profile import profile_columns
from offblock.reports import breakdowns, rankings, trends
from offblock.schemas import FLIGHTS
from tests.support import flight, make_df, sorted_rows


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        flight(
            1,
            departure_delay=1.0,
            arrival_delay=15.0,
            weather_delay=40.0,
            scheduled_departure=10,
        ),
        flight(2, departure_delay=-9.0, arrival_delay=16.0, scheduled_departure=10),
        flight(
            3,
            departure_delay=19.0,
            arrival_delay=16.0,
            cancelled=1,
            scheduled_departure=900,
        ),
        flight(4, cancelled=None, arrival_delay=0.0),
        flight(
            5,
            month=3,
            airline="BB",
            origin_airport="JFK",
            departure_delay=0.0,
            weather_delay=5.0,
        ),
        flight(
            6, year=2016, month=3, airline="BB", origin_airport="JFK", cancelled=None
        ),
    ]
    return make_df(spark, rows)


def test_any_positive_delay_counts_as_delayed_and_averages_use_only_operated_flights(
    flights,
):
    assert sorted_rows(DAILY.of(flights)) == [
        (2015, 1, 1, 0, 0, 0.0, None, 3),
        (2015, 1, 4, 2, 1, -4.0, 15.5, 1),
        (2016, 1, 1, 0, None, None, None, 3),
    ]


def test_cancelled_and_unknown_flights_are_not_counted_as_on_time(flights):
    assert sorted_rows(
        MONTHLY.of(flights), "airline", "total_flights", "on_time_pct"
    ) == [("AA", 4, 25.0), ("BB", 2, 0.0)]
    lenient_by_year_df = MONTHLY.of(flights, "year", on_time_minutes=30)
    assert sorted_rows(lenient_by_year_df, "year", "on_time_pct") == [
        (2015, 0.0),
        (2015, 50.0),
        (2016, 0.0),
    ]


def test_weather_delay_pct_can_exceed_100_and_is_zero_without_late_departures(flights):
    assert sorted_rows(
        BY_AIRPORT.of(flights), "origin_airport", "pct_weather_delay"
    ) == [("JFK", 0.0), ("LAX", 200.0)]


def test_month_over_month_skips_months_without_flights(flights):
    assert sorted_rows(trends.month_over_month(MONTHLY.of(flights))) == [
        (1, 4, None, None, None),
        (3, 2, 4, -2, -50.0),
    ]


def test_worst_arrivals_keep_ties_and_all_flights_of_airlines_with_only_null_delays(
    flights,
):
    actual = sorted_rows(
        rankings.worst_arrival_per_airline(flights), "record_id", "rank"
    )
    assert actual == [(2, 1), (3, 1), (5, None), (6, None)]


def test_tied_departure_times_share_a_rank_and_nulls_sort_last(flights):
    actual = sorted_rows(
        rankings.first_departures(flights), "position", "flight_number", "rank"
    )
    assert actual == [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 4, None)]


def test_average_delay_rounds_half_up_to_two_decimals(spark):
    rows = [flight(n, departure_delay=1.0 if n else 2.0) for n in range(200)]
    assert sorted_rows(trends.monthly_departure_delay(make_df(spark, rows))) == [
        (1, 1.01, 1)
    ]


def test_suggests_most_frequent_airport_of_flight_number_for_unknown_code(spark):
    origins = ["LAX", "LAX", "JFK", "00123", "00123"]
    rows = [
        flight(n, flight_number=7, origin_airport=origin)
        for n, origin in enumerate(origins)
    ]
    rows += [flight(8, origin_airport="00123"), flight(9, destination_airport="NEW")]
    airports_df = make_df(
        spark, [{"iata_code": "LAX"}, {"iata_code": "JFK"}], "airports"
    )
    assert sorted_rows(suggest_airport_codes(make_df(spark, rows), airports_df)) == [
        ("00123", 3, "LAX", 2),
        ("NEW", 1, None, 0),
    ]


def test_empty_table_and_missing_column_fail_quality_checks(spark):
    empty_df = make_df(spark, [])
    violations_df = check_required(empty_df.drop("day"), FLIGHTS).filter(
        "violations > 0"
    )
    assert sorted_rows(violations_df, "rule", "column_name") == [
        ("non_empty", None),
        ("required_column", "day"),
    ]
    assert (
        sorted_rows(profile_columns(empty_df, FLIGHTS), "row_count", "passed")
        == [(0, False)] * 31
    )


def test_average_delay_rounds_half_up_at_any_magnitude(spark):
    delays = {1: [1.0, 1.01], 2: [0.1, 0.2, 0.045], 3: [4e12, *[1.0] * 7], 4: [1e300]}
    rows = [
        flight(0, month=month, departure_delay=delay)
        for month in delays
        for delay in delays[month]
    ]
    actual = sorted_rows(
        trends.monthly_departure_delay(make_df(spark, rows)),
        "month",
        "avg_departure_delay",
    )
    assert actual == [
        (1, 1.01),
        (2, 0.12),
        (3, 500_000_000_000.88),
        (4, pytest.approx(1e300)),
    ]


def test_rollup_of_empty_input_returns_grand_total_row(spark):
    gold_df = make_df(spark, []).selectExpr(
        "*", "'' AS origin_state", "'' AS origin_city"
    )
    assert sorted_rows(breakdowns.origin_geography_rollup(gold_df)) == [
        ("total", None, None, None, 0, 0, 0, None)
    ]
