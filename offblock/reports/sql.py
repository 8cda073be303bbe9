"""DuckDB reference SQL that computes the reports from the input tables."""

from __future__ import annotations

from offblock.functions.sql import (
    DEPARTURE_MEASURES,
    ON_TIME_COUNT,
    TIMED_FLIGHTS,
    rounded_quotient_sql,
)
from offblock.plans.sql import GOLD_FLIGHTS
from offblock.schemas import DELAY_CAUSE_COLUMNS

_DEPARTURE_ORDER_BY = "scheduled_departure NULLS LAST, airline, flight_number NULLS LAST, destination_airport, record_id"
_CHANGE_COLUMNS = f"""total_flights - prev_month_flights AS abs_change,
       {rounded_quotient_sql("100 * (total_flights - prev_month_flights)", "prev_month_flights")} AS pct_change"""
_AIRPORT_DAILY_CTE = f"""{TIMED_FLIGHTS}, days AS (
    SELECT origin_airport, flight_date, count(*) AS departures, {ON_TIME_COUNT} AS on_time,
           count(*) FILTER (cancelled = 1) AS cancellations, coalesce(sum(weather_delay), 0) AS weather
    FROM dated WHERE flight_date IS NOT NULL GROUP BY ALL
)"""

FLIGHT_COUNT = "SELECT count(*) AS total_flights FROM flights"

TOP_ROUTES = """
SELECT origin_airport, destination_airport, count(*) AS total_flights,
       origin_airport || ' → ' || destination_airport AS route,
       row_number() OVER (ORDER BY count(*) DESC, origin_airport, destination_airport) AS position
FROM flights GROUP BY origin_airport, destination_airport QUALIFY position <= 10"""

TOP_CANCELLATION_RATES = f"""
WITH rates AS (
    SELECT airline, count(*) AS total_flights, count(*) FILTER (cancelled = 1) AS total_cancelled,
           {rounded_quotient_sql("100 * total_cancelled", "total_flights")} AS cancellation_percentage
    FROM flights GROUP BY airline
)
SELECT *, row_number() OVER (ORDER BY cancellation_percentage DESC, airline) AS position
FROM rates QUALIFY position <= 5"""

CANCELLATIONS_BY_REASON = """
SELECT cancellation_reason, count(*) AS total_cancelled,
       row_number() OVER (ORDER BY count(*) DESC, cancellation_reason) AS position
FROM flights WHERE cancellation_reason IS NOT NULL GROUP BY cancellation_reason"""

TOP_WEATHER_AIRPORTS = """
SELECT origin_airport, coalesce(sum(weather_delay), 0) AS total_weather_delay,
       row_number() OVER (ORDER BY total_weather_delay DESC, origin_airport) AS position
FROM flights GROUP BY origin_airport QUALIFY position <= 10"""

WORST_ARRIVAL_PER_AIRLINE = """
SELECT record_id, airline, flight_number, origin_airport, destination_airport, arrival_delay,
       IF(arrival_delay IS NULL, NULL, dense_rank() OVER (ORDER BY arrival_delay DESC NULLS LAST)) AS rank
FROM (SELECT * FROM flights
      QUALIFY arrival_delay IS NOT DISTINCT FROM max(arrival_delay) OVER (PARTITION BY airline))"""

FIRST_DEPARTURES_ALL_AIRPORTS = f"""
SELECT year, month, day, origin_airport,
       row_number() OVER (PARTITION BY year, month, day, origin_airport ORDER BY {_DEPARTURE_ORDER_BY}) AS position,
       record_id, flight_number, airline, destination_airport, scheduled_departure
FROM flights QUALIFY position <= 5"""

FIRST_DEPARTURES = f"""
SELECT flight_number, airline, destination_airport, scheduled_departure, position,
       IF(scheduled_departure IS NULL, NULL, dense_rank() OVER (ORDER BY scheduled_departure NULLS LAST)) AS rank
FROM ({FIRST_DEPARTURES_ALL_AIRPORTS}) WHERE (year, month, day, origin_airport) = (2015, 1, 1, 'LAX')"""

AIRLINE_SCORECARD = f"""
WITH busiest AS (
    SELECT airline, origin_airport AS busiest_origin FROM flights GROUP BY airline, origin_airport
    QUALIFY row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, origin_airport) = 1
), names AS (SELECT iata_code, min(airline) AS airline_name FROM airlines GROUP BY iata_code)
SELECT airline, airline_name, count(*) AS total_flights,
       100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct,
       100 * {ON_TIME_COUNT} / count(*) AS on_time_pct, avg(arrival_delay) FILTER (cancelled = 0) AS avg_arrival_delay,
       busiest_origin, rank() OVER (ORDER BY on_time_pct DESC) AS rank
FROM flights JOIN busiest USING (airline) LEFT JOIN names ON iata_code = airline
GROUP BY airline, airline_name, busiest_origin"""

MONTHLY_DEPARTURE_DELAY = f"""
SELECT month, {rounded_quotient_sql("sum(departure_delay::DECIMAL(24, 6))", "count(*)")} AS avg_departure_delay,
       row_number() OVER (ORDER BY month) AS position
FROM flights WHERE cancelled = 0 AND departure_delay > 0 GROUP BY month"""

MONTH_OVER_MONTH = f"""
SELECT *, {_CHANGE_COLUMNS}
FROM (SELECT month, count(*) AS total_flights, lag(count(*)) OVER (ORDER BY month) AS prev_month_flights
      FROM flights GROUP BY month)"""

ROUTE_MONTH_OVER_MONTH = f"""
SELECT *, {_CHANGE_COLUMNS}, rank() OVER (PARTITION BY year, month ORDER BY total_flights DESC) AS rank
FROM (SELECT origin_airport, destination_airport, year, month, count(*) AS total_flights,
             lag(count(*)) OVER (PARTITION BY origin_airport, destination_airport ORDER BY year, month)
                 AS prev_month_flights
      FROM flights GROUP BY origin_airport, destination_airport, year, month)"""

WEEKDAY_HOUR_DELAYS = f"""
WITH {TIMED_FLIGHTS}
SELECT origin_airport, isodow(planned) AS weekday, hour(planned) AS hour, count(*) AS total_departures,
       {DEPARTURE_MEASURES}
FROM timed WHERE planned IS NOT NULL GROUP BY ALL"""

AIRPORT_ROLLING_ON_TIME = f"""
WITH {_AIRPORT_DAILY_CTE}
SELECT origin_airport, flight_date, departures, 100 * on_time / departures AS on_time_pct,
       (sum(departures) OVER week)::BIGINT AS departures_7d,
       100 * (sum(on_time) OVER week) / departures_7d AS on_time_pct_7d
FROM days WINDOW week AS (PARTITION BY origin_airport ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)"""

AIRPORT_DISRUPTION_SPELLS = f"""
WITH {_AIRPORT_DAILY_CTE}, disrupted AS (
    SELECT *, lag(flight_date) OVER (PARTITION BY origin_airport ORDER BY flight_date) = flight_date - 1 AS continues
    FROM days WHERE 2 * on_time < departures
), spells AS (
    SELECT *, max(IF(continues, NULL, flight_date)) OVER (PARTITION BY origin_airport ORDER BY flight_date)
                  AS start_date
    FROM disrupted
)
SELECT origin_airport, start_date, max(flight_date) AS end_date, count(*) AS days,
       sum(departures)::BIGINT AS departures, sum(cancellations)::BIGINT AS total_cancelled,
       sum(weather) AS total_weather_delay
FROM spells GROUP BY ALL"""

DELAY_CAUSE_BREAKDOWN = f"""
WITH causes AS (
    SELECT month, airline, cause, coalesce(sum(value), 0) AS minutes, count(*) FILTER (value > 0) AS affected_flights
    FROM flights UNPIVOT INCLUDE NULLS (value FOR cause IN ({", ".join(DELAY_CAUSE_COLUMNS)})) GROUP BY ALL
)
SELECT *, IF(sum(minutes) OVER whole > 0, 100 * minutes / sum(minutes) OVER whole, 0) AS share_pct,
       dense_rank() OVER (PARTITION BY month, airline ORDER BY minutes DESC) AS rank
FROM causes WINDOW whole AS (PARTITION BY month, airline)"""

ORIGIN_GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(origin_state, origin_city, origin_airport)
           WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
       origin_state, origin_city, origin_airport, count(*) AS total_departures, {DEPARTURE_MEASURES}
FROM ({GOLD_FLIGHTS}) GROUP BY ROLLUP (origin_state, origin_city, origin_airport)"""

ROUTE_DELAY_PERCENTILES = """
SELECT origin_airport, destination_airport, n AS flights, delays[(50 * n + 99) // 100] AS p50,
       delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99, delays[n] AS max_delay
FROM (SELECT origin_airport, destination_airport, count(*) AS n, list(arrival_delay ORDER BY arrival_delay) AS delays
      FROM flights WHERE cancelled = 0 AND arrival_delay IS NOT NULL GROUP BY ALL)"""
