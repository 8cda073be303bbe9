"""DuckDB reference queries for the timetable analyses, written with naive flight pairing."""

from __future__ import annotations

from offblock.functions.sql import TIMED_FLIGHTS

_LEGS_CTE = f"""{TIMED_FLIGHTS}, legs AS (
    SELECT *, lag(timed) OVER (PARTITION BY tail_number ORDER BY planned, record_id) AS earlier
    FROM timed WHERE cancelled = 0 AND tail_number IS NOT NULL AND planned IS NOT NULL
)"""

AIRCRAFT_TURNAROUNDS = f"""
WITH {_LEGS_CTE}
SELECT record_id, tail_number, origin_airport, earlier.record_id AS prev_record_id,
       earlier.destination_airport = origin_airport AS same_airport,
       date_diff('minute', earlier.planned, planned) - earlier.scheduled_time AS planned_ground_minutes,
       planned_ground_minutes + departure_delay - earlier.arrival_delay AS actual_ground_minutes
FROM legs WHERE earlier IS NOT NULL"""

KNOCK_ON_DELAY_CHAINS = f"""
WITH RECURSIVE {_LEGS_CTE}, links AS (
    SELECT record_id, earlier.record_id AS from_id, late_aircraft_delay FROM legs
    WHERE late_aircraft_delay > 0 AND earlier.arrival_delay > 0 AND earlier.destination_airport = origin_airport
), chains AS (
    SELECT from_id AS root_id, record_id AS last_id, 1 AS depth, late_aircraft_delay AS minutes
    FROM links WHERE from_id NOT IN (SELECT record_id FROM links)
    UNION ALL
    SELECT root_id, record_id, depth + 1, late_aircraft_delay FROM chains JOIN links ON from_id = last_id
)
SELECT root_id AS root_record_id, tail_number, airline, origin_airport, arrival_delay AS root_arrival_delay,
       count(*) AS knock_on_legs, sum(minutes) AS knock_on_minutes, arg_max(last_id, depth) AS last_record_id
FROM chains JOIN flights ON record_id = root_id GROUP BY ALL"""

DEPARTURE_CONGESTION = f"""
WITH {TIMED_FLIGHTS}, used AS (SELECT * FROM timed WHERE cancelled = 0 AND planned IS NOT NULL)
SELECT own.record_id, own.origin_airport, own.taxi_out, count(other.record_id) AS nearby_departures,
       avg(other.taxi_out) AS nearby_avg_taxi_out
FROM used own LEFT JOIN used other
  ON other.origin_airport = own.origin_airport AND other.record_id <> own.record_id
 AND other.planned BETWEEN own.planned - INTERVAL 30 MINUTES AND own.planned + INTERVAL 30 MINUTES
GROUP BY ALL"""

MISSED_CONNECTIONS = f"""
WITH {TIMED_FLIGHTS}, pairs AS (
    SELECT inbound.airline, onward.origin_airport AS airport,
           date_diff('minute', inbound.planned, onward.planned) - inbound.scheduled_time AS gap,
           inbound.cancelled = 1 OR onward.cancelled = 1
               OR gap + coalesce(onward.departure_delay, 0) - coalesce(inbound.arrival_delay, 0) < 30 AS broken
    FROM timed inbound JOIN timed onward
      ON onward.airline = inbound.airline AND onward.origin_airport = inbound.destination_airport
     AND onward.record_id <> inbound.record_id
)
SELECT airline, airport, count(*) AS connections, count(*) FILTER (broken) AS missed,
       100 * missed / connections AS missed_pct
FROM pairs WHERE gap BETWEEN 30 AND 120 GROUP BY airline, airport"""

NEXT_FLIGHT_AFTER_CANCELLATION = f"""
WITH {TIMED_FLIGHTS}
SELECT own.record_id, own.origin_airport, own.destination_airport, later.record_id AS next_record_id,
       later.airline AS next_airline, date_diff('minute', own.planned, later.planned) AS wait_minutes
FROM timed own LEFT JOIN (SELECT * FROM timed WHERE cancelled = 0) later
  ON later.origin_airport = own.origin_airport AND later.destination_airport = own.destination_airport
 AND later.planned > own.planned
WHERE own.cancelled = 1
QUALIFY row_number() OVER (PARTITION BY own.record_id ORDER BY later.planned, later.record_id) = 1"""

ROUTE_SCHEDULE_PADDING = """
SELECT origin_airport, destination_airport, count(*) AS flights, avg(scheduled_time) AS avg_scheduled_time,
       avg(scheduled_time) - avg(elapsed_time) AS avg_padding, count(*) FILTER (departure_delay > 0) AS late_departures,
       avg(IF(arrival_delay <= 0, 100, 0)) FILTER (departure_delay > 0) AS recovered_pct
FROM flights WHERE cancelled = 0 AND arrival_delay + scheduled_time + elapsed_time IS NOT NULL GROUP BY ALL"""

SERVICE_RELIABILITY = """
SELECT year, month, airline, flight_number, origin_airport, destination_airport, count(*) AS flights,
       count(*) FILTER (cancelled = 1 OR arrival_delay > 30) AS failed, 100 * failed / count(*) AS failed_pct,
       count(*) >= 10 AND failed_pct > 50 AS chronic
FROM flights WHERE flight_number IS NOT NULL
GROUP BY year, month, airline, flight_number, origin_airport, destination_airport"""
