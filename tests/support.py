"""Helpers for building synthetic test data and comparing results."""

from __future__ import annotations

import datetime
import math
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offblock.sources.inputs import SCHEMAS

UTC = datetime.UTC

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A synthetic batch of valid CSV files.
HEADER = "YEAR,MONTH,DAY,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,FLIGHT_NUMBER,CANCELLED,DEPARTURE_DELAY\n"
SAMPLE_CSV_FILES = {
    "airlines.csv": "IATA_CODE,AIRLINE\nAA,Alpha\nBB,Bravo\n",
    "airports.csv": "IATA_CODE,AIRPORT,CITY,STATE\nLAX,West Field,Angel City,CA\nJFK,East Field,York,NY\n",
    "flights.csv": HEADER
    + "2015,1,1,AA,LAX,JFK,1,0,5\n2015,1,2,AA,LAX,JFK,2,1,\n2015,2,1,BB,JFK,LAX,3,0,-3\n",
}

_FLIGHT_DEFAULTS = {
    "year": 2015,
    "month": 1,
    "day": 1,
    "airline": "AA",
    "origin_airport": "LAX",
    "destination_airport": "JFK",
}


def at(month: int, day: int, hour: int = 0, year: int = 2015) -> datetime.datetime:
    return datetime.datetime(year, month, day, hour, tzinfo=UTC)


def flight(record_id: int, **values) -> dict:
    ingestion_metadata = {"record_id": record_id, "received_at": at(1, 3)}
    return {
        **ingestion_metadata,
        **_FLIGHT_DEFAULTS,
        "flight_number": record_id,
        "cancelled": 0,
        **values,
    }


def update(
    update_id: int, flight_number: int | None, issued_at: datetime.datetime, **values
) -> dict:
    update_metadata = {
        "update_id": update_id,
        "issued_at": issued_at,
        "withdrawn": False,
    }
    return {
        **update_metadata,
        **_FLIGHT_DEFAULTS,
        "flight_number": flight_number,
        "cancelled": 0,
        **values,
    }


def arrow_table(name: str, rows) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def make_df(spark, rows, name: str = "flights"):
    return spark.createDataFrame(arrow_table(name, rows))


def make_line_rows(
    files: dict[str, str | list[str]], first: int = 1, step: int = 1
) -> list[dict]:
    return [
        {"file_name": name, "line_no": first + step * index, "line": line}
        for name, text in files.items()
        for index, line in enumerate(
            text.splitlines() if isinstance(text, str) else text
        )
    ]


def write_inputs(data_dir: Path, **tables) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(data_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (data_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / name).write_bytes(text.encode())
    return str(data_dir)


def list_data_files(location) -> list[Path]:
    """List the Parquet part files under a directory or table location, sorted by path."""
    return sorted(Path(str(location).removeprefix("file:")).rglob("part-*.parquet"))


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plans of queries run in the ``with`` block. The yielded list is populated on exit."""
    plans, start_ms = [], time.time() * 1000
    yield plans
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_ms
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def write_plans(spark, table) -> Iterator[list[str]]:
    """Capture the physical plans of writes to ``table`` in the ``with`` block. The yielded list is populated on exit."""
    writes = []
    with executed_plans(spark) as plans:
        yield writes
    writes.extend(
        plan
        for plan in plans
        if re.search(rf"Arguments: \S*{re.escape(table.path)}[.,]", plan)
    )


class SimulatedFailure(Exception):
    """An injected failure that interrupts a running job."""


@contextmanager
def stopping(owner, name: str, call: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure before or just after a function's n-th call, and assert that the ``with`` block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


def run_duckdb(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def sorted_rows(result, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table in deterministic order, with timestamps as microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    values = [
        (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in table.columns
    ]
    sort_key_indices = sorted(
        range(len(values)),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        zip(*values),
        key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices],
    )


def assert_same(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type).partition("[")[0]) for field in side.schema]
        for side in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    def is_close(left, right) -> bool:
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            if both_doubles
            else left == right
        )

    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
