"""Test CSV ingestion. All files are synthetic, and many lines are deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from offblock.plans import bronze
from offblock.schemas import FLIGHTS, Dataset, Field, ValidationError
from offblock.session import overridden
from offblock.sources.csv_files import DataFolder
from tests.support import HEADER, sorted_rows, write_files

SAMPLE_DATASET = Dataset(
    "sample",
    ("text",),
    (Field("text", "string"), Field("whole", "bigint"), Field("real", "double")),
)
BAD_NUMBER_REASON = "bad_number"


def test_lines_are_numbered_across_splits_parts_and_compression(spark, tmp_path):
    def make_csv_lines(first: int, last: int) -> str:
        return "".join(
            f"2015,1,1,AA,LAX,JFK,{line_no}\n" for line_no in range(first, last + 1)
        )

    contents = {
        "flights/long.csv": HEADER + make_csv_lines(2, 3000),
        "flights/from windows+.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + (HEADER + make_csv_lines(2, 400)).replace("\n", "\r\n"),
        "flights/file_name=in_parts.csv/part-9": HEADER + make_csv_lines(2, 300),
        "flights/file_name=in_parts.csv/part-10": "\n" + make_csv_lines(302, 500),
    }
    folder = DataFolder(spark, write_files(tmp_path, contents))
    (tmp_path / "flights/packed.csv.gz").write_bytes(
        gzip.compress((HEADER + make_csv_lines(2, 900)).encode())
    )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        parsed_rows = sorted_rows(
            folder.read(FLIGHTS).parse(FLIGHTS),
            "file_name",
            "line_no",
            "flight_number",
            "reason",
        )
    assert all(
        line_no == flight_number and reason is None
        for _, line_no, flight_number, reason in parsed_rows
    )
    counts = {
        name: sum(row[0] == name for row in parsed_rows)
        for name in {row[0] for row in parsed_rows}
    }
    assert counts == {
        "long.csv": 2999,
        "from windows+.csv": 399,
        "in_parts.csv": 498,
        "packed.csv.gz": 899,
    }


def test_raises_when_file_changes_between_passes(spark, tmp_path):
    csv_files = DataFolder(
        spark, write_files(tmp_path, {"flights.csv": HEADER + "1234567\n"})
    ).read(FLIGHTS)
    write_files(tmp_path, {"flights.csv": HEADER + "1\n2\n3\n4\n"})
    with pytest.raises(Exception, match="changed while it was being read"):
        csv_files.lines.collect()


def test_raises_when_split_boundaries_change_between_passes(spark, tmp_path):
    csv_files = DataFolder(
        spark, write_files(tmp_path, {"flights.csv": HEADER + "1\n" * 500})
    ).read(FLIGHTS)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 300}), pytest.raises(
        Exception, match="changed while"
    ):
        csv_files.parse(FLIGHTS).count()


def test_rejects_flight_files_in_both_root_and_subdirectory(spark, tmp_path):
    folder = DataFolder(
        spark,
        write_files(tmp_path, {"flights.csv": HEADER, "flights/more.csv": HEADER}),
    )
    with pytest.raises(
        ValidationError, match="both directly and in its flights subfolder"
    ):
        folder.read(FLIGHTS)
