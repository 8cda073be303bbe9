"""Write pages to WARC files with a capture index, and read them back using that index.

An archive is a folder accessible to all executors, with the records in ``warc`` and their index in ``index``. Pages are
written by the tasks that read them. Only digests and index lines are shuffled, unless the table of duplicate payloads
is too large to broadcast.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.llm.arrays import batch_slices
from offblock.llm.batches import prepare_text_batches
from offblock.llm.capture_index import (
    find_blocks,
    host_key,
    read_lines,
    url_key,
    write_index,
)
from offblock.llm.storage import Folder
from offblock.llm.warc_records import WarcRecord, format_record, parse_record
from offblock.operators.joins import join_lookup
from offblock.sources import files
from offblock.sources.scratch import materialize_with_metrics, temporary_steps

_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_CAPTURES_SCHEMA = f"page_id bigint, url string, digest string, size bigint, role string, place {_LOCATION_TYPE}"
_INDEX_SCHEMA = (
    f"url string, size bigint, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
)
_PAGES_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)
_MAX_RECORDS_PER_FILE = 100_000
_PAYLOAD_BYTES_PER_BATCH = 8 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
    shard_lines: int = 2_000_000,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records that refer to it. ``captured_at`` defaults to the current time.

    A null ``html`` is written as an empty payload. A null URL or id is stored as missing, and a page without an id is
    never the target of a revisit. Duplicate rows each get a record, and other columns are ignored. The index is
    committed last and references only complete files, so a failed task or aborted job never exposes a partial archive.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; an archive is written into a new folder"
        )
    folder = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    columns = (
        F.col("page_id").cast("bigint"),
        _utf8_url().alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )

    with temporary_steps(spark):
        original_page = F.min(
            F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
        ).alias("original")
        by_digest = (
            pages.select(*columns)
            .where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
        )
        duplicates = (
            by_digest.agg(original_page, F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        rows = join_lookup(
            prepare_text_batches(pages).select(*columns),
            duplicates,
            ["digest"],
            spread_by=["page_id"],
        )
        write = partial(
            _write_files,
            Folder(f"{folder}/warc"),
            date,
            file_bytes,
            _ddl_to_arrow_schema(_CAPTURES_SCHEMA),
        )
        captures, metrics = materialize_with_metrics(
            rows.mapInArrow(write, _CAPTURES_SCHEMA), records="count(*)"
        )

        originals = (
            captures.where("role = 'original'")
            .groupBy("digest")
            .agg(F.min("place").alias("original"))
        )
        revisit_targets = originals.withColumn("role", F.lit("revisit"))
        resolved = join_lookup(
            captures, revisit_targets, ["digest", "role"], spread_by=["page_id"]
        )
        line = F.concat(
            _capture_key(), F.to_json(F.struct("url", "size", "place", "original"))
        ).alias("line")
        write_index(
            resolved.select(line),
            metrics["records"],
            f"{folder}/index",
            block_lines,
            shard_lines,
        )


def read_pages(requested_pages: DataFrame, folder: str) -> DataFrame:
    """Look up each distinct ``url`` and ``page_id`` pair in the index and read only the matching byte ranges.

    Returns one row per record with ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a revisit)
    and the full ``payload``, which for a revisit is read from the original. Pages missing from the archive are omitted.
    Raises an error if a payload does not match its record's digest.
    """
    folder = files.qualify_path(requested_pages.sparkSession, folder)
    # Sort by key so that each task needs only a few directories and reads each of its blocks once.
    keys = (
        requested_pages.select(_capture_key().alias("prefix"))
        .distinct()
        .orderBy("prefix")
    )
    return _read_records(find_blocks(keys, f"{folder}/index"), folder)


def read_site(spark: SparkSession, domain: str, folder: str) -> DataFrame:
    """Read all records of a domain and its subdomains like ``read_pages``, scanning index blocks in parallel."""
    folder = files.qualify_path(spark, folder)
    host = host_key(F.lit(domain.lower()))
    prefixes = spark.range(1).select(
        F.explode(F.array(*(F.concat(host, F.lit(sep)) for sep in "),"))).alias(
            "prefix"
        )
    )
    blocks = find_blocks(prefixes, f"{folder}/index")
    return _read_records(
        blocks.repartition(spark.sparkContext.defaultParallelism, "file", "offset"),
        folder,
    )


def _utf8_url() -> Column:
    return F.make_valid_utf8(F.col("url").cast("string"))


def _capture_key() -> Column:
    """Build the key prefix of an index line. The page id distinguishes captures of one URL so they can span shards."""
    return F.concat_ws(
        " ",
        url_key(_utf8_url()),
        F.nvl(F.col("page_id").cast("string"), F.lit("-")),
        F.lit(""),
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _read_records(blocks: DataFrame, folder: str) -> DataFrame:
    index_entry = F.from_json(F.split("line", " ", 3)[2], _INDEX_SCHEMA).alias(
        "capture"
    )
    captures = read_lines(blocks, f"{folder}/index").select(
        F.inline(F.array(index_entry))
    )
    # Partition by file and offset range so that each task reads nearby records sequentially.
    num_partitions = max(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1
    )
    partitioned = captures.repartition(
        num_partitions,
        "place.file",
        F.expr(f"place.offset div {_PAYLOAD_BYTES_PER_BATCH // 32}"),
    )
    read = partial(
        _read_ranges, Folder(f"{folder}/warc"), _ddl_to_arrow_schema(_PAGES_SCHEMA)
    )
    return partitioned.sortWithinPartitions("place").mapInArrow(read, _PAGES_SCHEMA)


def _write_files(
    folder: Folder,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to size-limited WARC files and yield each record's metadata and location."""
    pages = (page for batch in batches for page in batch.to_pylist())

    def generate_records(first_page: dict, captures: list[dict]) -> Iterator[bytes]:
        offset = 0
        for page in chain([first_page], pages):
            original = page.pop("original")
            role = original and (
                "original" if original["page_id"] == page["page_id"] else "revisit"
            )
            record = format_record(
                **page, original=original if role == "revisit" else None, date=date
            )
            size = len(page.pop("payload"))
            captures.append(
                page
                | {
                    "size": size,
                    "role": role,
                    "place": {"offset": offset, "length": len(record)},
                }
            )
            yield record
            offset += len(record)
            if offset >= file_bytes or len(captures) >= _MAX_RECORDS_PER_FILE:
                return

    for first_page in pages:
        captures = []
        file_name = folder.write(generate_records(first_page, captures), ".warc.gz")
        for capture in captures:
            capture["place"]["file"] = file_name
        yield pa.RecordBatch.from_pylist(captures, schema)


def _read_ranges(
    folder: Folder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(maxsize=8)(folder.open)

    def read_record(location: dict) -> WarcRecord:
        return parse_record(
            open_cached(location["file"]).read_at(
                location["length"], location["offset"]
            )
        )

    def read_page(capture: dict) -> dict:
        record = read_record(capture["place"])
        response = read_record(capture["original"]) if capture["original"] else record
        if (
            record.fields["WARC-Payload-Digest"]
            != f"sha256:{hashlib.sha256(response.payload).hexdigest()}"
        ):
            raise ValueError(
                f"the payload of the record at {capture['place']} does not have its digest"
            )
        refers_to = None if response is record else response.page_id
        values = (
            record.page_id,
            capture["url"],
            record.fields["WARC-Type"],
            refers_to,
            response.payload,
        )
        return dict(zip(schema.names, values))

    for batch in batches:
        for row_slice in batch_slices(
            batch["size"].to_numpy(), _PAYLOAD_BYTES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [read_page(capture) for capture in batch[row_slice].to_pylist()], schema
            )
