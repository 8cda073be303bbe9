"""DuckDB SQL fragments that parse archived CSV lines by unnesting them to one row per cell."""

from __future__ import annotations

from offblock.functions.sql_text import literals
from offblock.schemas import DATASETS, FLIGHTS, Dataset
from offblock.sources.csv_records import MISSING_VALUES

IS_NUMBER = r"regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
AS_BIGINT = (
    r"CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+(\.0+)? *') "
    "THEN try_cast(split_part(trim(value), '.', 1) AS BIGINT) END"
)
_CAST_SQL_BY_TYPE = {
    "bigint": AS_BIGINT,
    "double": f"CASE WHEN {IS_NUMBER} THEN try_cast(value AS DOUBLE) END",
    "string": "value",
}


def parsed_csv(dataset: Dataset) -> str:
    """Build the CTEs that parse a dataset: ``<dataset>_headers``, ``_rows``, ``_cells`` and ``_records``."""
    name = dataset.name
    source = (
        "flight_lines"
        if dataset is FLIGHTS
        else f"lookup_lines WHERE file_name = '{name}.csv'"
    )
    typed_columns = ", ".join(
        f"max({_CAST_SQL_BY_TYPE[field.type]}) FILTER (name = '{field.name}') AS {field.name}"
        for field in dataset.fields
    )
    cast_failed = " OR ".join(
        f"(list_contains([{literals(dataset.columns_of(dtype))}], name) AND {_CAST_SQL_BY_TYPE[dtype]} IS NULL)"
        for dtype in ("bigint", "double")
    )
    missing_required = ", ".join(
        f"IF(count(value) FILTER (name = '{column}') = 0, '{column}', NULL)"
        for column in dataset.required
    )
    return f"""
{name}_split AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                             lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM {source}
), {name}_headers AS (
    SELECT file_name, min(line_no) AS header_no,
           list_transform(arg_min(fields, line_no), lambda f: lower(trim(f, ' '))) AS names
    FROM {name}_split GROUP BY file_name
), {name}_rows AS (
    SELECT *, len(fields) > len(names) AS too_many
    FROM {name}_split JOIN {name}_headers USING (file_name) WHERE line_no <> header_no AND line <> ''
), {name}_cells AS (
    SELECT file_name, line_no, too_many, name, IF(text IN ({literals(MISSING_VALUES)}), NULL, text) AS value
    FROM (SELECT file_name, line_no, too_many, unnest(names) AS name, unnest(fields) AS text FROM {name}_rows)
), {name}_typed AS (
    SELECT file_name, line_no, {typed_columns}, list_min([{missing_required}]) AS missing_column,
           min(name) FILTER (value IS NOT NULL AND ({cast_failed})) AS bad_column
    FROM {name}_cells GROUP BY file_name, line_no
), {name}_records AS (
    SELECT typed.*, line, too_many OR bad_column IS NOT NULL AS malformed,
           CASE WHEN too_many THEN 'too_many_fields' WHEN bad_column IS NOT NULL THEN 'bad_number'
                WHEN missing_column IS NOT NULL THEN 'missing_required' END AS reason,
           IF(too_many, NULL, coalesce(bad_column, missing_column)) AS column_name
    FROM {name}_typed typed JOIN {name}_rows USING (file_name, line_no)
)"""


PARSED_FLIGHT_FILES = parsed_csv(FLIGHTS)
PARSED_FILES = ", ".join(map(parsed_csv, DATASETS.values()))
