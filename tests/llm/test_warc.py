"""Test WARC round trips, file format and index lookups on synthetic pages."""

from __future__ import annotations

import datetime
import gzip
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offblock.llm.capture_index import find_blocks, url_key
from offblock.llm.storage import Folder
from offblock.llm.warc import read_pages, read_site, write_archive
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import SimulatedFailure, sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
COMMON_TEXT = "é" * 50


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(0)
    hosts = [
        "example.org",
        "www.example.org",
        "example.org.test",
        "examples.org",
        "b.test",
    ]
    rows = [
        (n, f"http://{rng.choice(hosts)}/{n}", generate_text(rng, 40))
        for n in range(100, 300)
    ]
    rows += [(n, "http://hot.test/", COMMON_TEXT) for n in range(300, 400)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "no scheme", "s" * 99),
        (4, "x://a/ b\r\nWARC-Type: x", "s" * 99),
    ]
    rows += [
        (5, "x://ü/", "\r\n\r\nWARC/1.1\r\n" * 200_000),
        (6, "x://a/", "twice"),
        (6, "x://a/", "twice"),
    ]
    return [*sorted(rows, key=lambda row: row[0]), (None, "x://a/", COMMON_TEXT)]


@pytest.fixture(scope="module")
def archive(tight_spark, pages, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(
        table(tight_spark, pages, PAGES_SCHEMA), "payload", "digest", "original"
    )
    date = datetime.datetime(2020, 1, 2, tzinfo=datetime.UTC)
    write_archive(
        pages_df,
        str(archive_dir),
        date,
        file_bytes=20_000,
        block_lines=7,
        shard_lines=60,
    )
    return archive_dir


def test_round_trip_preserves_all_pages_and_payloads(spark, archive, pages):
    requested_df = with_conflicting_columns(
        table(
            spark, [*pages, (7, "x://a/"), (100, "http://b.test/other")], PAGES_SCHEMA
        ),
        "prefix",
    )
    revisit_ids = {*range(301, 400), None}
    assert sorted_rows(read_pages(requested_df, str(archive))) == [
        (
            n,
            url,
            *(("revisit", 300) if n in revisit_ids else ("response", None)),
            (html or "").encode(),
        )
        for n, url, html in pages
    ]


def test_read_site_returns_only_domain_and_subdomains(spark, archive, pages):
    expected = [
        (n,)
        for n, url, _ in pages
        if re.match(r"http://(www\.)?example\.org/", url or "")
    ]
    assert (
        sorted_rows(read_site(spark, "Example.org", str(archive)), "page_id")
        == expected
    )
    assert read_site(spark, "hot.test", str(archive)).count() == 100


def test_files_parse_sequentially_as_standard_warc(archive, pages):
    records = []
    for file in archive.glob("warc/*"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers["Content-Length"]))
                assert (version, block[:12], stream.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1 200",
                    b"\r\n\r\n",
                )
                records.append(headers)
    assert len(records) == len(pages) and {
        record["WARC-Date"] for record in records
    } == {"2020-01-02T00:00:00Z"}
    (original,) = (record for record in records if record.get("Page-ID") == "300")
    assert {record.get("WARC-Refers-To") for record in records} == {
        None,
        original["WARC-Record-ID"],
    }


def test_sparse_index_limits_lookup_to_few_blocks(spark, archive, pages):
    shards = sorted(
        gzip.decompress(file.read_bytes()).splitlines()
        for file in archive.glob("index/*.cdxj.gz")
    )
    lines = sum(shards, [])
    assert (
        lines == sorted(lines)
        and len(lines) == len(pages)
        and max(map(len, shards)) < 100
    )
    assert (
        sum(len(file.read_bytes().splitlines()) for file in archive.glob("index/*.idx"))
        < len(pages) / 5
    )
    prefixes = table(spark, [("test,hot)/ 350 ",)], "prefix string")
    assert find_blocks(prefixes, f"{archive}/index").count() in (1, 2)
    key = (
        spark.range(1)
        .select(url_key(F.lit("https://user@WWW.example.org:81/A?b c#d")))
        .first()[0]
    )
    assert key == "org,example,www)/A?b%20c"


def test_reading_corrupt_archive_raises(spark, archive, tmp_path):
    corrupt_archive = Path(shutil.copytree(archive, tmp_path / "damaged"))
    for file in corrupt_archive.glob("warc/*"):
        file.write_bytes(file.read_bytes().replace(b"a", b"b"))
    with pytest.raises(Exception, match="CRC|decompress|Compressed file"):
        read_site(spark, "org", str(corrupt_archive)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(
    spark, pages, tmp_path
):
    write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"))
    assert (
        read_pages(
            table(spark, pages[:3], PAGES_SCHEMA), str(tmp_path / "empty")
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archive(table(spark, pages[:3], PAGES_SCHEMA), str(tmp_path / "empty"))


def test_failed_and_retried_writes_leave_one_complete_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise SimulatedFailure

    folder = Folder(tmp_path.as_uri())
    with pytest.raises(SimulatedFailure):
        folder.write(yield_chunk_then_fail(), ".gz")
    (name,) = {folder.write([b"half", b" and half"], ".gz") for _ in range(2)}
    assert [file.name for file in tmp_path.glob("*.gz")] == [name] and folder.read(
        name
    ) == b"half and half"
