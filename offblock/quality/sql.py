"""DuckDB SQL equivalents of the data quality checks, defined over the input tables."""

from __future__ import annotations

from offblock.functions.sql import TIMED_FLIGHTS
from offblock.functions.sql_text import literals
from offblock.schemas import DELAY_CAUSE_COLUMNS, CLOCK_TIME_COLUMNS, DATASETS, FLIGHTS
from offblock.sources.sql import AS_BIGINT, IS_NUMBER, PARSED_FILES, PARSED_FLIGHT_FILES

_UNION = "\nUNION ALL\n"

CSV_FILE_AUDIT = f"WITH {PARSED_FILES}\n" + _UNION.join(
    f"""
    SELECT '{d.name}' AS dataset, file_name, count(line_no) AS records,
           coalesce(array_to_string([c FOR c IN [{literals(sorted(d.required))}] IF c NOT IN names], ','), '')
               AS missing_columns,
           coalesce(array_to_string([c FOR c IN list_sort(names) IF c NOT IN [{literals(d.columns)}]], ','), '')
               AS extra_columns,
           count(*) FILTER (malformed) AS malformed_records,
           count(*) FILTER (reason = 'missing_required') AS incomplete_records,
           count(line_no) > 0 AND count(reason) = 0 AS passed
    FROM {d.name}_headers LEFT JOIN {d.name}_records USING (file_name) GROUP BY file_name, names"""
    for d in DATASETS.values()
)

CSV_SCHEMA_INFERENCE = f"""
WITH {PARSED_FLIGHT_FILES}, per_file AS (
    SELECT file_name, name, count(value) AS filled, count(line_no) - count(value) AS missing,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN count({AS_BIGINT}) FILTER (value NOT LIKE '%.%') = count(value) THEN 'bigint'
                WHEN bool_and({IS_NUMBER}) THEN 'double' ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, unnest(names) AS name FROM flights_headers)
    LEFT JOIN (SELECT * FROM flights_cells WHERE NOT too_many) USING (file_name, name)
    GROUP BY file_name, name
)
SELECT name AS column_name, inferred_type, count(*) AS files, sum(filled)::BIGINT AS filled_values,
       sum(missing)::BIGINT AS missing_values, min(file_name) AS first_file
FROM per_file GROUP BY name, inferred_type"""

CHECK_REQUIRED_VALUES = _UNION.join(
    f"""
    SELECT '{d.name}' AS table_name, '{rule}' AS rule, {column} AS column_name, ({violations_sql})::BIGINT AS violations
    FROM {d.name}"""
    for d in DATASETS.values()
    for rule, column, violations_sql in [
        ("non_empty", "NULL", "count(*) = 0"),
        *(
            ("required_column", f"'{name}'", f"0 * count({name})")
            for name in d.required
        ),
        *(
            ("not_null", f"'{name}'", f"count(*) - count({name})")
            for name in d.required
        ),
    ]
)

CHECK_PRIMARY_KEYS = _UNION.join(f"""
    SELECT '{d.name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows, count(*) FILTER (keyed) AS distinct_keys,
           count(*) FILTER (keyed AND n > 1) AS repeated_keys,
           coalesce(sum(n - 1) FILTER (keyed), 0)::BIGINT AS surplus_rows,
           count(*) FILTER (keyed AND versions > 1) AS conflicting_keys, null_key_rows + repeated_keys = 0 AS passed
    FROM (SELECT {" AND ".join(f"{name} IS NOT NULL" for name in d.key)} AS keyed, count(*) AS n,
                 count(DISTINCT row({", ".join(d.columns)})) AS versions
          FROM {d.name} GROUP BY {", ".join(d.key)})""" for d in DATASETS.values())

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""
    SELECT '{column}' AS column_name, {column} AS code, count(*) AS violations, min(record_id) AS first_record_id
    FROM flights WHERE {column} NOT IN (SELECT iata_code FROM {parent_table}) GROUP BY {column}"""
    for column, parent_table in FLIGHTS.parents.items()
)

CHECK_MAX_LENGTHS = _UNION.join(
    f"""
    SELECT '{d.name}' AS table_name, '{column}' AS column_name, {max_length}::BIGINT AS max_length,
           count(*) FILTER (length({column}) > {max_length}) AS violations, max(length({column})) AS longest
    FROM {d.name}"""
    for d in DATASETS.values()
    for column, max_length in d.widths.items()
)

FLIGHTS_COLUMN_PROFILE = _UNION.join(
    f"""
    SELECT '{f.name}' AS column_name, count(*) AS row_count, count(*) - count({f.name}) AS null_count,
           count(DISTINCT {f.name}) AS distinct_count,
           min({size_sql})::DOUBLE AS min_value, max({size_sql})::DOUBLE AS max_value,
           {f.required} AS required, row_count > 0 AND (null_count = 0 OR NOT {f.required}) AS passed
    FROM flights"""
    for f in FLIGHTS.fields
    for size_sql in [f"length({f.name})" if f.type == "string" else f.name]
)

FLIGHT_CONSISTENCY_CHECKS = f"WITH {TIMED_FLIGHTS}\n" + _UNION.join(
    f"SELECT record_id, '{rule}' AS rule FROM dated WHERE {condition}"
    for rule, condition in {
        "invalid_date": "flight_date IS NULL",
        "invalid_clock": " OR ".join(
            f"{time} < 0 OR {time} > 2400 OR {time} % 100 >= 60"
            for time in CLOCK_TIME_COLUMNS
        ),
        "cancelled_without_reason": "cancelled = 1 AND cancellation_reason IS NULL",
        "reason_without_cancellation": "cancelled = 0 AND cancellation_reason IS NOT NULL",
        "cancelled_but_arrived": "cancelled = 1 AND arrival_delay IS NOT NULL",
        "causes_mismatch": f"abs(list_sum([{', '.join(DELAY_CAUSE_COLUMNS)}]) - arrival_delay) > 0.5",
        "elapsed_mismatch": "abs(taxi_out + air_time + taxi_in - elapsed_time) > 0.5",
    }.items()
)

ROUTE_DISTANCE_CHECK = """
WITH places AS (
    SELECT iata_code, [cos(radians(latitude)) * cos(radians(longitude)),
                       cos(radians(latitude)) * sin(radians(longitude)),
                       sin(radians(latitude))] AS on_unit_sphere
    FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY latitude, longitude) = 1
), measured AS (
    SELECT origin_airport, destination_airport, distance,
           2 * 3958.8 * asin(list_distance(a.on_unit_sphere, b.on_unit_sphere) / 2) AS miles
    FROM flights
    LEFT JOIN places a ON a.iata_code = origin_airport
    LEFT JOIN places b ON b.iata_code = destination_airport
)
SELECT origin_airport, destination_airport, count(*) AS flights, miles AS great_circle_miles,
       min(distance) AS min_distance, max(distance) AS max_distance,
       IF(miles IS NULL, NULL, count(*) FILTER (abs(distance - miles) > 0.05 * miles)) AS deviating_flights
FROM measured GROUP BY origin_airport, destination_airport, miles"""

DELIVERY_LATENESS = f"""
WITH {TIMED_FLIGHTS}, delays AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE - flight_date AS days_after_flight,
           100 * cume_dist() OVER (ORDER BY days_after_flight) AS arrived_pct
    FROM dated WHERE flight_date IS NOT NULL
)
SELECT days_after_flight, count(*) AS records, arrived_pct FROM delays GROUP BY ALL"""

AIRPORT_CODE_SUGGESTIONS = """
WITH ends AS (
    SELECT *, code IN (SELECT iata_code FROM airports) AS known
    FROM (SELECT airline, flight_number, unnest([0, 1]) AS side, unnest([origin_airport, destination_airport]) AS code
          FROM flights)
), usual AS (
    SELECT airline, flight_number, side, code AS suggested_code FROM ends WHERE known
    GROUP BY airline, flight_number, side, code
    QUALIFY row_number() OVER (PARTITION BY airline, flight_number, side ORDER BY count(*) DESC, code) = 1
)
SELECT code, (sum(count(*)) OVER (PARTITION BY code))::BIGINT AS uses, suggested_code,
       count(suggested_code) AS agreeing_uses
FROM ends LEFT JOIN usual USING (airline, flight_number, side) WHERE NOT known
GROUP BY code, suggested_code
QUALIFY row_number() OVER (PARTITION BY code ORDER BY agreeing_uses DESC, suggested_code) = 1"""
