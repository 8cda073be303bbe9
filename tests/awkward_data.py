"""A small synthetic edge-case dataset that is far dirtier and more skewed than real input."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

from offblock.schemas import DELAY_CAUSE_COLUMNS, CLOCK_TIME_COLUMNS
from tests.support import at, flight, make_line_rows, write_inputs

AIRLINES = ["AA", "AA", "AA", "BB", "aa", "AA ", "É1", "🛫", "LONGER/THAN/TEN"]
AIRPORTS = [
    "LAX",
    "LAX",
    "LAX",
    "JFK",
    "JFK",
    "SFO",
    "A-B",
    "A",
    "B-A",
    "00123",
    "lax",
    "ÅRE",
    "ｚ",
    "𝒵",
    "",
]
DATES = [(2015, 1, 1)] * 6 + [
    (2015, 1, 2),
    (2015, 1, 3),
    (2015, 1, 9),
    (2014, 12, 31),
    (2015, 2, 28),
    (2015, 3, 1),
]
DATES += [
    (2016, 2, 29),
    (2015, 11, 5),
    (2015, 2, 29),
    (2015, 13, 1),
    (2015, -1, 0),
    (0, 1, 1),
    (10**12, 1, 1),
]
BOUNDARY_DATETIMES = [
    (1, 1, 1, 0),
    (1582, 10, 10, 1200),
    (1969, 12, 31, 2330),
    (9999, 12, 31, 2400),
]
CLOCK_VALUES = [
    0,
    5,
    30,
    30,
    100,
    130,
    200,
    229,
    230,
    300,
    415,
    2300,
    2330,
    2359,
    2400,
    2401,
    1260,
    -5,
]


def flights(rng: random.Random, count: int = 600) -> list[dict]:
    def maybe_null(value, null_rate: float = 0.1):
        return None if rng.random() < null_rate else value

    def random_minutes(low: int, high: int) -> float:
        return rng.randint(low, high) + rng.choice([0, 0, 0, 0.25, 0.5])

    rows = [
        flight(
            0,
            **dict(zip(("year", "month", "day"), rng.choice(DATES))),
            **{
                name: maybe_null(rng.choice(CLOCK_VALUES))
                for name in CLOCK_TIME_COLUMNS
            },
            **{
                name: maybe_null(random_minutes(-2, 30), 0.4)
                for name in DELAY_CAUSE_COLUMNS
            },
            **{
                name: maybe_null(random_minutes(0, 40))
                for name in ("taxi_out", "taxi_in", "air_time", "elapsed_time")
            },
            airline=rng.choice(AIRLINES),
            flight_number=maybe_null(rng.randint(1, 6)),
            tail_number=maybe_null(rng.choice(["N1", "N1", "N1", "N2", "n1", ""])),
            origin_airport=rng.choice(AIRPORTS),
            destination_airport=rng.choice(AIRPORTS),
            departure_delay=maybe_null(
                rng.choice(
                    [-0.0, 0.0, 15.0, random_minutes(-20, 90), random_minutes(-20, 90)]
                )
            ),
            arrival_delay=maybe_null(
                rng.choice(
                    [15.0, 120.0, random_minutes(-30, 100), random_minutes(-30, 100)]
                )
            ),
            scheduled_time=maybe_null(
                rng.choice([30.0, 30.0, 60.0, 29.5, 0.0, -45.0, random_minutes(1, 200)])
            ),
            distance=maybe_null(
                rng.choice([0.0, 2475.0, 3983.0, random_minutes(100, 3000)])
            ),
            cancelled=rng.choice([0] * 12 + [1, 1, 2, None]),
            cancellation_reason=maybe_null(
                rng.choice(["A", "B", "b", "B ", "", "météo " * 400]), 0.8
            ),
            received_at=rng.choice(
                [at(1, 3), at(1, 31, 23), at(2, 1), at(2, 1, 2), at(1, 1, year=2016)]
            ),
        )
        for _ in range(count)
    ]
    hot_key_row = flight(
        0,
        flight_number=1,
        tail_number="N1",
        destination_airport="LAX",
        scheduled_departure=100,
        distance=9.0,
    )
    hot_key_row |= {
        "scheduled_time": 30.0,
        "departure_delay": 7.0,
        "arrival_delay": 20.0,
        "late_aircraft_delay": 20.0,
    }
    rows += [hot_key_row] * (count // 2)
    rows += [
        hot_key_row
        | dict(zip(("year", "month", "day", "scheduled_departure"), boundary))
        for boundary in BOUNDARY_DATETIMES
    ]
    rows += [
        flight(0, airline="NO", flight_number=2**62 + offset, cancelled=None)
        for offset in range(3)
    ]
    return [
        row | {"record_id": record_id}
        for row, record_id in zip(rows, rng.sample(range(-50, 10**13), len(rows)))
    ]


def updates(rng: random.Random) -> list[dict]:
    issue_times = [at(1, 2, 23), at(1, 3), at(1, 10), at(1, 10, 1), at(2, 3), at(2, 8)]
    changes = [
        row
        | {
            "update_id": row["record_id"],
            "issued_at": rng.choice(issue_times),
            "withdrawn": rng.random() < 0.3,
        }
        for row in flights(rng, 160)[:170]
    ]
    return changes + rng.sample(changes, 20)


def generate_flight_files(rng: random.Random) -> dict[str, list[str]]:
    header = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,FLIGHT_NUMBER,DISTANCE,TAIL_NUMBER"
    valid_lines = [
        "2015,1,1,AA,LAX,JFK,0005,2475.5,N1",
        ' 2015 ,+1,2.00,BB,JFK,LAX,-9223372036854775808," 12 ","a ""quoted"", tail"',
        '"2015","2","30","AA","SFO","LAX","","NA","null"',
        "2015,3,1,AA,LAX,SFO",
        "2015,3,2,AA ,LAX,nowhere,7,8, NA",
        "2015,3,3,AA,LAX,JFK,7,8," + "🛫" * 20,
        "2015,3,4,AA,LAX,JFK,7,8," + "x" * 21,
        "",
    ]
    # Deliberately corrupted records.
    malformed_lines = [
        "2015,1,1,AA,LAX,JFK,1,2,N1,",
        "2015,1,1.5,AA,LAX,JFK,9223372036854775808,1e3,N1",
        '2015,1,1,,LAX,JFK,1,"1,000",N1',
        "2015,1,1,AA,LAX,JFK, ,Infinity,N1",
        "NA,1,1,None,LAX",
        " ",
        header,
    ]
    return {
        "flights_big.csv": [header, *rng.choices(valid_lines, k=150)],
        "flights_faulty.csv": [header + ",only_here", *valid_lines, *malformed_lines],
        "Flights 100% + more=é.csv": [header, *malformed_lines, *valid_lines],
        "flights_[1].csv": [
            '" Day ",Line_No,a.b c,airline,year,month,destination_airport,origin_airport',
            '9,3,"x,y",BB,2015,4,LAX,SFO',
        ],
        "flights_header_only.csv": [header],
        "flights_without_month.csv": [
            "year,day,airline,origin_airport,destination_airport",
            "2015,1,AA,LAX,JFK",
        ],
    }


LOOKUP_FILES = {
    "airlines.csv": [
        "AIRLINE, IATA_CODE ",
        '"Alpha, Inc.",AA',
        "Bravo,BB",
        "Bravo Again,BB",
        "Too Long,LONGER/THAN/TEN",
    ],
    "airports.csv": [
        "iata_code,airport,city,state,latitude,runways",
        'LAX,"The ""Big"" One",Angel City,CA,33.9,4',
        "JFK,East Field,York,NY,,4",
        "SFO,Bay Field,Bay City,NOT/A/STATE/CODE,37.6",
    ],
    "notes.csv": ["not,a,lookup"],
}


def generate_traffic_history(rng: random.Random) -> list[dict]:
    def make_series(
        series_id: str, values, skip_index: int | None = None
    ) -> list[dict]:
        return [
            {
                "unique_id": series_id,
                "ds": datetime.date(2010 + t // 12, t % 12 + 1, rng.choice([1, 1, 28])),
                "y": y,
            }
            for t, y in enumerate(values)
            if t != skip_index
        ]

    seasonal_values = [
        100.0 + t + 20 * abs(t % 12 - 6) + rng.randint(-3, 3) for t in range(50)
    ]
    return [
        *make_series("wavy", seasonal_values),
        *make_series("wavy", [None, 1.5, seasonal_values[2]]),
        *make_series("gap", seasonal_values, skip_index=30),
        *make_series("constant", [0.1] * 30),
        *make_series("line", [10.0 + 3 * t for t in range(26)]),
        *make_series("short", seasonal_values[:11]),
        *make_series("unknown", [None] * 14),
    ]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    airline_rows = [
        ("AA", "Alpha"),
        ("AA", "Alpha"),
        ("BB", "Bravo"),
        ("BB", "Another Bravo"),
        ("ZZ", "é" * 256),
    ]
    airport_rows = [
        ("LAX", "West Field", "Twin", "CA", None, 33.94, -118.41),
        ("LAX", "Old West Field", "Twin", "CA", None, None, -200.0),
        ("JFK", "East Field", "Twin", "NY", "Freedonia", 40.64, -73.78),
        ("JFK", "East Field", "Twin", "NY", "Freedonia", 40.64, -73.0),
        ("SFO", "Bay Field", "Bay", "CA", "Freedonia", 37.62, None),
        ("ÅRE", "North Field", "Åre", "MUCH/TOO/LONG", "Freedonia", 63.4, 13.1),
    ]
    airport_columns = (
        "iata_code",
        "airport",
        "city",
        "state",
        "country",
        "latitude",
        "longitude",
    )
    return write_inputs(
        data_dir,
        flights=flights(rng),
        flight_updates=updates(rng),
        airlines=[{"iata_code": code, "airline": name} for code, name in airline_rows],
        airports=[dict(zip(airport_columns, row)) for row in airport_rows],
        flight_lines=make_line_rows(generate_flight_files(rng), first=0, step=1000),
        lookup_lines=make_line_rows(LOOKUP_FILES, first=5),
        traffic_history=generate_traffic_history(rng),
    )
