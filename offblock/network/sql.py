"""Reference queries for the reachability analyses, written in recursive DuckDB SQL."""

from __future__ import annotations

from offblock.functions.sql import TIMED_FLIGHTS

FEWEST_LEGS = """
WITH RECURSIVE routes AS (
    SELECT DISTINCT airline, origin_airport, destination_airport FROM flights WHERE cancelled = 0
), within AS (
    SELECT DISTINCT airline, origin_airport AS start, 0::BIGINT AS legs, [origin_airport] AS reached FROM routes
    UNION ALL
    SELECT airline, start, legs + 1, reached || list(DISTINCT destination_airport)
    FROM within JOIN routes USING (airline)
    WHERE list_contains(reached, origin_airport) AND NOT list_contains(reached, destination_airport)
    GROUP BY airline, start, legs, reached
)
SELECT airline, start AS origin_airport, destination_airport, min(legs) AS legs
FROM (SELECT airline, start, legs, unnest(reached) AS destination_airport FROM within)
WHERE destination_airport <> start GROUP BY ALL"""

AIRLINE_NETWORK_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT airline, month, origin_airport AS airport, destination_airport AS neighbour FROM flights WHERE cancelled = 0
    UNION
    SELECT airline, month, destination_airport, origin_airport FROM flights WHERE cancelled = 0
), reached AS (
    SELECT airline, month, airport, airport AS start FROM links
    UNION
    SELECT airline, month, neighbour, start FROM reached JOIN links USING (airline, month, airport)
    WHERE start < neighbour
)
SELECT airline, month, airport, min(start) AS component,
       count(*) OVER (PARTITION BY airline, month, min(start)) AS component_size
FROM reached GROUP BY airline, month, airport"""

EARLIEST_ARRIVALS_FROM_HUB = f"""
WITH RECURSIVE {TIMED_FLIGHTS}, legs AS (
    SELECT flight_date, origin_airport, destination_airport, date_diff('minute', flight_date, planned) AS leaves,
           leaves + scheduled_time AS arrives
    FROM timed WHERE cancelled = 0 AND scheduled_time > 0 AND planned IS NOT NULL
), journeys AS (
    SELECT flight_date, destination_airport AS airport, arrives AS minute, true AS nonstop
    FROM legs WHERE origin_airport = 'LAX'
    UNION
    SELECT flight_date, destination_airport, arrives, false
    FROM journeys JOIN legs USING (flight_date) WHERE origin_airport = airport AND leaves >= minute + 30
)
SELECT flight_date, airport, min(minute) AS arrival_minute, min(minute) FILTER (nonstop) AS nonstop_minute
FROM journeys WHERE airport <> 'LAX' GROUP BY ALL"""
