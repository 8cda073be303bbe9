"""A two-level index of sorted text lines, laid out like the ZipNum indexes of web archives.

Lines start with a URL key whose host is reversed, so all captures of a site and its subdomains are contiguous. They are
range-partitioned into sorted shards, each a file of gzip blocks with a sparse directory of the blocks' first lines.
A lookup is a binary search in the directory, one range read of a block, and a binary search in that block.
"""

from __future__ import annotations

import gzip
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import with_batch_columns
from offblock.llm.storage import Folder
from offblock.llm.url_filter import url_host

_SHARDS_SCHEMA = "first_line binary, blocks string, directory string"
# Limits the size of the shard manifest, which is sent to every lookup task.
_MAX_SHARDS = 20_000
# Sorts after every valid UTF-8 byte.
_PREFIX_END_SENTINEL = b"\xff"


def host_key(host: Column) -> Column:
    """``www.example.org`` as ``org,example,www``."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """Convert a URL to its index key, replacing spaces and control characters with %20.

    For example, ``https://user@WWW.example.org:81/a?b#c`` becomes ``org,example,www)/a?b``.
    """
    host = F.regexp_replace(url_host(url), r"^.*@|:\d*$", "")
    key = F.concat_ws(
        "", host_key(host), F.lit(")"), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def write_index(
    lines: DataFrame, line_count: int, folder: str, block_lines: int, shard_lines: int
) -> None:
    """Sort ``line_count`` rows by ``line`` and write them as a new index. The shard manifest is written last."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        _MAX_SHARDS,
        max(
            math.ceil(line_count / shard_lines),
            min(parallelism, line_count // block_lines),
            1,
        ),
    )
    sorted_lines = (
        lines.select(F.col("line").cast("binary"))
        .repartitionByRange(num_shards, "line")
        .sortWithinPartitions("line")
    )
    sorted_lines.mapInArrow(
        partial(_write_shard, Folder(folder), block_lines), _SHARDS_SCHEMA
    ).write.parquet(f"{folder}/shards")


def find_blocks(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return the ``file``, ``offset`` and ``length`` of every block that may contain lines matching each ``prefix``."""
    shards = sorted(
        map(
            tuple,
            prefixes.sparkSession.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{folder}/shards")
            .collect(),
        )
    )
    blocks_schema = "blocks array<struct<file: string, offset: bigint, length: bigint>>"
    candidates = with_batch_columns(
        prefixes,
        partial(_search_shards, Folder(folder), shards),
        F.col("prefix").cast("binary"),
        blocks_schema,
    )
    return candidates.select(F.col("prefix").cast("binary"), F.inline("blocks"))


def read_lines(blocks: DataFrame, folder: str) -> DataFrame:
    """Read each ``line`` matching its prefix from ``find_blocks`` output. Adjacent rows reuse cached blocks."""
    return blocks.mapInArrow(partial(_read_blocks, Folder(folder)), "line string")


def _write_shard(
    folder: Folder, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = batched(
        (line for batch in batches for line in batch["line"].to_pylist()), block_lines
    )
    if (first_block := next(blocks, None)) is None:
        return
    entries = []

    def compress_blocks() -> Iterator[bytes]:
        offset = 0
        for block in chain([first_block], blocks):
            member = gzip.compress(b"\n".join((*block, b"")), 6, mtime=0)
            entries.append(b"%d %d %b\n" % (offset, len(member), block[0]))
            offset += len(member)
            yield member

    blocks_file = folder.write(compress_blocks(), ".cdxj.gz")
    yield pa.record_batch(
        {
            "first_line": [first_block[0]],
            "blocks": [blocks_file],
            "directory": [folder.write(entries, ".idx")],
        }
    )


def _find_prefix_range(first_lines: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of shards or blocks that may contain a prefix, given their sorted first lines."""
    return slice(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + _PREFIX_END_SENTINEL),
    )


def _search_shards(
    folder: Folder, shards: list[tuple[bytes, str, str]], prefixes: pa.Array
) -> list[pa.Array]:
    @lru_cache(maxsize=4)
    def read_directory(
        blocks_file: str, directory_file: str
    ) -> tuple[list[bytes], list[tuple[str, int, int]]]:
        entries = [
            entry.split(b" ", 2)
            for entry in folder.read(directory_file).split(b"\n")[:-1]
        ]
        return [first_line for _, _, first_line in entries], [
            (blocks_file, int(offset), int(length)) for offset, length, _ in entries
        ]

    shard_starts = [bytes(first_line) for first_line, _, _ in shards]
    candidates = []
    for prefix in prefixes.to_pylist():
        directories = (
            read_directory(blocks_file, directory_file)
            for _, blocks_file, directory_file in shards[
                _find_prefix_range(shard_starts, prefix)
            ]
        )
        candidates.append(
            [
                block
                for first_lines, blocks in directories
                for block in blocks[_find_prefix_range(first_lines, prefix)]
            ]
        )
    return [
        pa.array(
            candidates,
            pa.list_(
                pa.struct(
                    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
                )
            ),
        )
    ]


def _read_blocks(
    folder: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def read_block(file: str, offset: int, length: int) -> list[bytes]:
        with folder.open(file) as stream:
            return gzip.decompress(stream.read_at(length, offset)).split(b"\n")[:-1]

    def iter_matching_lines() -> Iterator[bytes]:
        for batch in batches:
            for prefix, *location in zip(*batch.to_pydict().values()):
                lines = read_block(*location)
                yield from lines[
                    bisect_left(lines, prefix) : bisect_left(
                        lines, prefix + _PREFIX_END_SENTINEL
                    )
                ]

    for lines in batched(iter_matching_lines(), 4096):
        yield pa.record_batch({"line": pa.array(lines, pa.string())})
