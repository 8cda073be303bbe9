"""DuckDB fragments shared by each package's reference SQL queries, which the jobs are tested against."""

from __future__ import annotations

TIMED_FLIGHTS = """
dated AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
                   THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS flight_date
    FROM flights
), timed AS (
    SELECT *, CASE WHEN scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
                   THEN flight_date + to_hours(scheduled_departure // 100) + to_minutes(scheduled_departure % 100)
              END AS planned
    FROM dated
)"""

DEPARTURE_MEASURES = """
    count(*) FILTER (departure_delay > 0) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    avg(departure_delay) FILTER (cancelled = 0) AS avg_departure_delay"""

ON_TIME_COUNT = "count(*) FILTER (cancelled = 0 AND arrival_delay <= 15)"


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a quotient half away from zero to two places, using integers scaled by one million."""
    dividend = f"CAST(({numerator}) * 1000000 AS HUGEINT)"
    divisor = f"(CAST({denominator} AS HUGEINT) * 1000000)"
    return f"CAST(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / 100"
