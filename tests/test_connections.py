"""Test time-bucketed connection counts against a brute-force comparison of all flight pairs."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import permutations

import pytest

from offblock.timetable.connections import missed_connections
from tests.support import flight, make_df, sorted_rows


def generate_edge_case_flights() -> list[dict]:
    """Generate flights around the Unix epoch with null codes and times, fractional minutes and duplicate rows."""
    rng = random.Random(0)
    delays = [None, -20.0, 0.0, 0.5, 45.0, 700.0]
    rows = [
        flight(
            record_id,
            **dict(
                zip(
                    ("year", "month", "day"), rng.choice([(1969, 12, 31), (1970, 1, 1)])
                )
            ),
            airline=rng.choice(["AA", None]),
            origin_airport=(origin := rng.choice(["LAX", "JFK", None])),
            destination_airport=rng.choice(["LAX", "JFK", None if origin else "LAX"]),
            scheduled_departure=rng.choice(
                [None, 2400, *[100 * rng.randrange(24) + rng.randrange(60)] * 18]
            ),
            scheduled_time=rng.choice([None, -60.0, 59.5, 60.0, 61.0, 300.0]),
            departure_delay=rng.choice(delays),
            arrival_delay=rng.choice(delays),
            cancelled=rng.choice([None, 1, 0, 0, 0]),
        )
        for record_id in range(600)
    ]
    return rows + rows[::5]


def brute_force_connection_counts(
    flights: list[dict], min_layover: int, max_layover: int
) -> list[tuple]:
    def get_scheduled_departure_minutes(row: dict) -> int:
        hours, minutes = divmod(row["scheduled_departure"], 100)
        return (
            datetime.date(row["year"], row["month"], row["day"]).toordinal() * 24
            + hours
        ) * 60 + minutes

    connection_counts = Counter()
    missed_counts = Counter()
    for inbound, outbound in permutations(
        [row for row in flights if row["scheduled_departure"] is not None], 2
    ):
        join_key = inbound["airline"], inbound["destination_airport"]
        if inbound["scheduled_time"] is None or join_key != (
            outbound["airline"],
            outbound["origin_airport"],
        ):
            continue
        scheduled_layover = (
            get_scheduled_departure_minutes(outbound)
            - get_scheduled_departure_minutes(inbound)
            - inbound["scheduled_time"]
        )
        if min_layover <= scheduled_layover <= max_layover:
            actual_layover = (
                scheduled_layover
                + (outbound["departure_delay"] or 0)
                - (inbound["arrival_delay"] or 0)
            )
            connection_counts[join_key] += 1
            missed_counts[join_key] += (
                1 in (inbound["cancelled"], outbound["cancelled"])
                or actual_layover < min_layover
            )
    return [
        (*join_key, count, missed_counts[join_key])
        for join_key, count in connection_counts.items()
    ]


@pytest.mark.parametrize(("shortest", "longest"), [(30, 120), (45, 45), (0, 1500)])
def test_connection_counts_match_brute_force_on_edge_cases(spark, shortest, longest):
    connections_df = missed_connections(
        make_df(spark, generate_edge_case_flights()), shortest, longest
    )
    actual = sorted_rows(connections_df, "airline", "airport", "connections", "missed")
    assert actual and Counter(actual) == Counter(
        brute_force_connection_counts(generate_edge_case_flights(), shortest, longest)
    )


def test_counts_connections_for_every_duplicate_flight(spark):
    inbound = flight(1, scheduled_departure=800, scheduled_time=60.0)
    outbound = flight(
        2, origin_airport="JFK", destination_airport="LAX", scheduled_departure=1000
    )
    connections_df = missed_connections(
        make_df(
            spark, [inbound] * 3000 + [outbound] * 2000 + [outbound | {"cancelled": 1}]
        )
    )
    assert sorted_rows(connections_df, "airport", "connections", "missed") == [
        ("JFK", 3000 * 2001, 3000)
    ]


def test_empty_input_returns_no_connections(spark):
    assert missed_connections(make_df(spark, [])).isEmpty()
