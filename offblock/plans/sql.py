"""DuckDB reference queries that compute the expected output of the lake jobs from the input tables."""

from __future__ import annotations

from offblock.functions.sql import ON_TIME_COUNT
from offblock.schemas import (
    AIRLINES,
    AIRPORTS,
    DELAY_CAUSE_COLUMNS,
    DATASETS,
    FLIGHTS,
    Dataset,
)
from offblock.sources.sql import PARSED_FILES, PARSED_FLIGHT_FILES

FLIGHT_COLUMNS = ", ".join(FLIGHTS.columns)
FLIGHT_KEY = ", ".join(FLIGHTS.key)

_VALID_FILE_FLIGHTS = "(SELECT * FROM flights_records QUALIFY count(reason) OVER (PARTITION BY file_name) = 0)"
_COUNTS = "count(*) FILTER (departure_delay > 0) AS total_delayed, sum(cancelled)::BIGINT AS total_cancelled"
_BATCH_MONTH = "date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE"
_DAILY = f"""year, day, count(*) AS total_flights, {_COUNTS},
       avg(departure_delay) FILTER (cancelled = 0) AS avg_departure_delay,
       avg(arrival_delay) FILTER (cancelled = 0) AS avg_arrival_delay, month"""
_MONTHLY = f"""month, airline, count(*) AS total_flights, {_COUNTS},
       avg(arrival_delay) FILTER (cancelled = 0) AS avg_arrival_delay,
       100 * {ON_TIME_COUNT} / count(*) AS on_time_pct"""
_BY_AIRPORT = f"""origin_airport, count(*) AS total_departures, {_COUNTS},
       avg(departure_delay) FILTER (cancelled = 0) AS avg_departure_delay,
       coalesce(100 * sum(weather_delay) / sum(departure_delay) FILTER (departure_delay > 0), 0) AS pct_weather_delay"""


def enriched_flights_sql(
    flights: str = "flights", lookup_suffix: str = "", keep: str = ""
) -> str:
    """Return SQL selecting ``keep`` and then the gold columns. Both lookup table names get ``lookup_suffix``."""
    return f"""
SELECT {keep} year, month, day, origin_airport, start.airport AS origin_airport_name, start.city AS origin_city,
       start.state AS origin_state, destination_airport, finish.airport AS destination_airport_name,
       carrier.airline AS airline_name, departure_delay, arrival_delay, cancelled, cancellation_reason, distance,
       {", ".join(DELAY_CAUSE_COLUMNS)}
FROM {flights} flight
LEFT JOIN airlines{lookup_suffix} carrier ON carrier.iata_code = flight.airline
LEFT JOIN airports{lookup_suffix} start ON start.iata_code = origin_airport
LEFT JOIN airports{lookup_suffix} finish ON finish.iata_code = destination_airport"""


def _valid_records_sql(dataset: Dataset) -> str:
    length_checks = " AND ".join(
        f"coalesce(length({name}), 0) <= {width}"
        for name, width in dataset.widths.items()
    )
    return f"{dataset.name}_records WHERE reason IS NULL AND {length_checks}"


def _rejected_records_sql(dataset: Dataset) -> str:
    def first_violation_sql(conditions: dict[str, str]) -> str:
        return (
            "list_min(["
            + ", ".join(
                f"IF({cond}, '{name}', NULL)" for name, cond in conditions.items()
            )
            + "])"
        )

    length_violation = first_violation_sql(
        {name: f"length({name}) > {width}" for name, width in dataset.widths.items()}
    )
    if dataset.parents:
        valid_parents = {
            name: _valid_records_sql(DATASETS[parent])
            for name, parent in dataset.parents.items()
        }
        key_violation = first_violation_sql(
            {
                name: f"{name} NOT IN (SELECT iata_code FROM {source})"
                for name, source in valid_parents.items()
            }
        )
    else:
        first_lines = (
            f"SELECT min(line_no) FROM {_valid_records_sql(dataset)} GROUP BY iata_code"
        )
        key_violation = first_violation_sql(
            {"iata_code": f"line_no NOT IN ({first_lines})"}
        )
    return f"""
SELECT '{dataset.name}' AS dataset, file_name, line_no,
       CASE WHEN reason IS NOT NULL THEN reason WHEN too_long IS NOT NULL THEN 'too_long'
            ELSE '{"unknown_code" if dataset.parents else "repeated_key"}' END AS reason,
       IF(reason IS NULL, coalesce(too_long, key_fault), column_name) AS column_name, line
FROM (SELECT *, {length_violation} AS too_long, {key_violation} AS key_fault FROM {dataset.name}_records)
WHERE coalesce(reason, too_long, key_fault) IS NOT NULL"""


def _file_status_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, file_name, count(line_no) AS records,
       2 * (row_number() OVER (ORDER BY file_name) - 1) < count(*) OVER () AS in_first_half,
       CASE WHEN count(line_no) = 0 THEN 'no_records' WHEN bool_or(malformed) THEN 'malformed'
            WHEN count(reason) > 0 THEN 'missing_required' ELSE 'loaded' END AS status
FROM {name}_headers LEFT JOIN {name}_records USING (file_name) GROUP BY file_name"""


def _changed_codes_sql(dataset: Dataset, name: str, foreign_keys: str) -> str:
    columns = ", ".join(dataset.columns)
    snapshots = [
        f"(SELECT iata_code, min({name}) AS name, list_sort(list(row({columns}))) AS content FROM {table} GROUP BY ALL)"
        for table in (dataset.name, f"{dataset.name}_records")
    ]
    return f"""
SELECT '{dataset.name}' AS table_name, iata_code,
       CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       earlier.name AS old_name, later.name AS new_name,
       (SELECT count(*) FROM flights WHERE iata_code IN ({foreign_keys})) AS flights
FROM {snapshots[0]} earlier FULL JOIN {snapshots[1]} later USING (iata_code)
WHERE earlier.content IS DISTINCT FROM later.content"""


BRONZE_FLIGHTS = f"WITH {PARSED_FLIGHT_FILES} SELECT file_name, line_no, {FLIGHT_COLUMNS} FROM {_VALID_FILE_FLIGHTS}"

QUARANTINED_RECORDS = f"""
WITH {PARSED_FLIGHT_FILES}
SELECT file_name, line_no, reason, column_name, line FROM flights_records WHERE reason IS NOT NULL"""

FIRST_RECORDS = f"""
WITH {PARSED_FLIGHT_FILES}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS position, file_name, line_no, {FLIGHT_COLUMNS}
FROM flights_records WHERE NOT malformed QUALIFY position <= 500000"""

FLIGHTS_DAILY = f"SELECT {_DAILY} FROM flights GROUP BY year, month, day"

FLIGHTS_MONTHLY = f"SELECT {_MONTHLY} FROM flights GROUP BY month, airline"

FLIGHTS_BY_AIRPORT = f"SELECT {_BY_AIRPORT} FROM flights GROUP BY origin_airport"

SILVER_TOTALS = "\nUNION ALL\n".join(
    f"""
    SELECT '{name}' AS table_name, count(DISTINCT row({keys})) AS row_count, count(*) AS total_flights, {_COUNTS}
    FROM flights"""
    for name, keys in {
        "flights_daily": "year, month, day",
        "flights_monthly": "month, airline",
        "flights_by_airport": "origin_airport",
    }.items()
)

GOLD_FLIGHTS = enriched_flights_sql()

GOLD_FLIGHTS_FROM_CSV = (
    f"WITH {PARSED_FILES} {enriched_flights_sql(_VALID_FILE_FLIGHTS, '_records')}"
)

LAYER_CONTENTS_FROM_CSV = f"""
WITH {PARSED_FILES}, loaded AS {_VALID_FILE_FLIGHTS}
SELECT table_name, year, month, day, airline, origin_airport,
       coalesce(total_flights, total_departures) AS total_flights, total_delayed, total_cancelled,
       avg_departure_delay, avg_arrival_delay, on_time_pct, pct_weather_delay
FROM (SELECT 'flights_daily' AS table_name, {_DAILY} FROM loaded GROUP BY year, month, day
      UNION ALL BY NAME SELECT 'flights_monthly' AS table_name, {_MONTHLY} FROM loaded GROUP BY month, airline
      UNION ALL BY NAME SELECT 'flights_by_airport' AS table_name, {_BY_AIRPORT} FROM loaded GROUP BY origin_airport
      UNION ALL BY NAME SELECT 'bronze' AS table_name, year, month, count(*) AS total_flights FROM loaded GROUP BY ALL
      UNION ALL BY NAME SELECT 'gold' AS table_name, year, month, count(*) AS total_flights
                        FROM ({enriched_flights_sql("loaded", "_records")}) GROUP BY ALL)"""

LOG_OF_TWO_LOADS = f"""
WITH {PARSED_FILES}, judged AS ({" UNION ALL ".join(map(_file_status_sql, DATASETS))}),
offered AS (
    SELECT 1::BIGINT AS load_no, table_name, file_name, status, records FROM judged WHERE in_first_half
    UNION ALL
    SELECT 2, table_name, file_name, IF(in_first_half AND status = 'loaded', 'already_loaded', status), records
    FROM judged WHERE table_name = 'flights'
)
SELECT * EXCLUDE (records), IF(status = 'loaded', records, 0) AS rows_written,
       (sum(rows_written) OVER (PARTITION BY table_name ORDER BY load_no))::BIGINT AS table_rows
FROM offered"""

LOOKUP_CHANGES = f"""
WITH {PARSED_FILES}
{_changed_codes_sql(AIRLINES, "airline", "flights.airline")}
UNION ALL
{_changed_codes_sql(AIRPORTS, "airport", "origin_airport, destination_airport")}"""

LAYER_RECONCILIATION = f"""
WITH delivered AS (SELECT month, count(*) AS n FROM flights GROUP BY month)
SELECT month, n AS bronze_rows, n AS daily_flights, n AS monthly_flights, count(*) AS gold_rows,
       count(*) - count(airline_name || origin_airport_name || destination_airport_name) AS unnamed_gold_rows,
       n = count(*) AS balanced
FROM ({GOLD_FLIGHTS}) JOIN delivered USING (month) GROUP BY month, n"""

AIRPORT_OVERVIEW = f"""
SELECT origin_airport, (SELECT min(airport) FROM airports WHERE iata_code = origin_airport) AS origin_airport_name,
       airlines, total_departures, pct_weather_delay, worst_arrival_delay
FROM ({FLIGHTS_BY_AIRPORT})
JOIN (SELECT origin_airport, count(DISTINCT airline) AS airlines, max(arrival_delay) AS worst_arrival_delay
      FROM flights GROUP BY origin_airport) USING (origin_airport)"""

BATCH_AUDIT = f"""
SELECT batch_month, count(*) AS batch_rows, (sum(count(*)) OVER (ORDER BY batch_month))::BIGINT AS accumulated_rows,
       min(record_id) AS min_record_id, max(record_id) AS max_record_id
FROM (SELECT record_id, {_BATCH_MONTH} AS batch_month FROM flights) GROUP BY batch_month"""

FLIGHTS_DAILY_WITH_BATCHES = f"""
SELECT {_DAILY}, count(DISTINCT {_BATCH_MONTH}) AS batches, max({_BATCH_MONTH}) AS last_batch
FROM flights GROUP BY year, month, day"""

FLIGHT_MONTHS = """
SELECT year, month, count(*) AS row_count, count(DISTINCT make_timestamp(epoch_us(received_at))::DATE) AS delivery_days,
       min(record_id) AS min_record_id, max(record_id) AS max_record_id
FROM flights GROUP BY year, month"""

TIMETABLE_ORDER = """
SELECT row_number() OVER (ORDER BY year, month, day, scheduled_departure NULLS LAST, origin_airport, record_id)
           AS position,
       record_id, year, month, day, scheduled_departure, origin_airport, airline, flight_number
FROM flights"""

LATEST_DELIVERIES = f"""
SELECT record_id, {FLIGHT_COLUMNS}, deliveries, versions
FROM flights JOIN (
    SELECT max(record_id) AS record_id, count(*) AS deliveries, count(DISTINCT row({FLIGHT_COLUMNS})) AS versions
    FROM flights GROUP BY {FLIGHT_KEY}, IF(flight_number IS NULL, flights.record_id, NULL)
) USING (record_id)"""

LATEST_UPDATES = f"""
SELECT update_id, issued_at, withdrawn, {FLIGHT_COLUMNS} FROM flight_updates WHERE flight_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY issued_at DESC, update_id DESC) = 1"""

CORRECTED_FLIGHTS = f"""
WITH deciding AS ({LATEST_UPDATES})
SELECT 'flights' AS source, record_id AS source_id, {FLIGHT_COLUMNS}
FROM flights ANTI JOIN deciding USING ({FLIGHT_KEY})
UNION ALL
SELECT 'update', update_id, {FLIGHT_COLUMNS} FROM deciding WHERE NOT withdrawn"""

CORRECTED_MONTHLY = f"""
SELECT corrected.*, total_flights - coalesce(n, 0) AS flights_change
FROM (SELECT {_MONTHLY} FROM ({CORRECTED_FLIGHTS}) GROUP BY month, airline) corrected
LEFT JOIN (SELECT month, airline, count(*) AS n FROM flights GROUP BY month, airline) USING (month, airline)"""

RELATIONAL_FLIGHTS = f"""
WITH {PARSED_FILES}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS flight_id, {FLIGHT_COLUMNS}
FROM {_valid_records_sql(FLIGHTS)}
  AND airline IN (SELECT iata_code FROM {_valid_records_sql(AIRLINES)})
  AND origin_airport IN (SELECT iata_code FROM {_valid_records_sql(AIRPORTS)})
  AND destination_airport IN (SELECT iata_code FROM {_valid_records_sql(AIRPORTS)})"""

REJECTED_RECORDS = f"WITH {PARSED_FILES}" + "\nUNION ALL".join(
    map(_rejected_records_sql, DATASETS.values())
)

LATE_DEPARTURES = """
SELECT record_id, year, month, day, airline, flight_number, origin_airport, destination_airport, departure_delay,
       arrival_delay
FROM flights WHERE cancelled = 0 AND departure_delay > 0"""
