"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed.

The daily aggregates and latest updates match their batch counterparts in ``offblock.plans.sql``.
"""

from __future__ import annotations

from offblock.functions.sql import DEPARTURE_MEASURES, TIMED_FLIGHTS
from offblock.plans.sql import FLIGHT_COLUMNS, FLIGHT_KEY, enriched_flights_sql
from offblock.schemas import FLIGHTS
from offblock.sources.sql import parsed_csv

VALID_RECORDS = f"""
WITH {parsed_csv(FLIGHTS)}
SELECT file_name, line_no, {FLIGHT_COLUMNS} FROM flights_records WHERE reason IS NULL"""

EXTRA_VALUES = f"""
WITH {parsed_csv(FLIGHTS)}
SELECT file_name, line_no, name AS column_name, value
FROM flights_records
LEFT JOIN (SELECT * FROM flights_cells WHERE name NOT IN {tuple(FLIGHTS.columns)} AND value IS NOT NULL)
    USING (file_name, line_no)
WHERE reason IS NULL"""

GOLD_FLIGHTS_WITH_IDS = enriched_flights_sql(keep="record_id,")

DISTINCT_FLIGHTS = f"SELECT DISTINCT {FLIGHT_COLUMNS} FROM flights"

AIRPORT_DELAY_WINDOWS = f"""
WITH {TIMED_FLIGHTS}
SELECT origin_airport, date_trunc('hour', planned) - to_hours(back) AS window_start, count(*) AS departures,
       {DEPARTURE_MEASURES}
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM timed WHERE planned IS NOT NULL) GROUP BY ALL"""

WORST_ARRIVALS = """
SELECT airline, row_number() OVER (PARTITION BY airline ORDER BY arrival_delay DESC, record_id) AS position,
       record_id, flight_number, origin_airport, destination_airport, arrival_delay
FROM flights WHERE arrival_delay IS NOT NULL QUALIFY position <= 10"""

CORRECTION_MATCHES = f"""
SELECT DISTINCT record_id, update_id, withdrawn, flights.arrival_delay AS old_arrival_delay,
       flight_updates.arrival_delay AS new_arrival_delay, new_arrival_delay - old_arrival_delay AS delay_change
FROM flights JOIN flight_updates USING ({FLIGHT_KEY})
WHERE issued_at BETWEEN received_at AND received_at + INTERVAL 168 HOURS"""
