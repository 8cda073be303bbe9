"""Read CSV deliveries as numbered lines, splitting each file across tasks according to its size.

A data folder contains ``airlines.csv``, ``airports.csv`` and the flight files, which either match ``flights*.csv`` or
are stored at any depth under a ``flights`` subfolder. Each plain or compressed file is a separate delivery, identified
by its relative path. The exception is a Spark partition folder ``file_name=<name>``: its part files form a single
delivery, ordered by name, with the header in the first part.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.functions.sql_text import literal
from offblock.operators.joins import join_lookup
from offblock.schemas import DATASETS, FLIGHTS, Dataset, ValidationError
from offblock.sources import files
from offblock.sources.csv_records import CsvFiles, header_names
from offblock.sources.scratch import materialize

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_FOLDER_PREFIX = "file_name="


@dataclass(frozen=True)
class CsvSource:
    """The CSV deliveries in a folder, found recursively from the paths matching the glob ``patterns``."""

    spark: SparkSession
    folder: str
    patterns: Sequence[str] = ("",)

    @property
    def paths(self) -> list[str]:
        return [f"{self.folder}/{pattern}" for pattern in self.patterns]

    def only(self, entries: Sequence[str]) -> CsvSource:
        return CsvSource(
            self.spark, self.folder, [files.escape_glob(entry) for entry in entries]
        )

    def named(self, paths_df: DataFrame) -> DataFrame:
        """Add the delivery's ``file_name`` and ``entry`` (its path relative to the folder) for each ``path`` URI."""
        depth = len(
            [
                part
                for part in files.qualify_path(self.spark, self.folder).split("/")
                if part
            ]
        )
        relative_path_sql = _url_decode_sql(
            f"regexp_replace(path, {literal('^' + '[^/]+/+' * depth)}, '')"
        )
        multipart_regex = literal(f"(?s)^((?:[^/]+/)*?){_FOLDER_PREFIX}([^/]*)/.*")
        parent_sql, name_sql = (
            f"regexp_extract(entry, {multipart_regex}, {group})" for group in (1, 2)
        )
        return paths_df.withColumn("entry", F.expr(relative_path_sql)).withColumns(
            {
                "file_name": F.expr(
                    f"IF(entry RLIKE {multipart_regex}, {parent_sql} || {_url_decode_sql(name_sql)}, entry)"
                ),
                "entry": F.expr(
                    f"regexp_replace(entry, {multipart_regex}, '$1{_FOLDER_PREFIX}$2')"
                ),
            }
        )

    def listing(self) -> DataFrame:
        """List each delivery's ``file_name`` and ``entry`` without opening any files."""
        return (
            self.named(_list_input_paths(self._text()))
            .select("file_name", "entry")
            .distinct()
        )

    def read(self) -> CsvFiles:
        """Read the files as LF-delimited lines. An empty file gets a header with no column names.

        A first pass records the line count and first line of each split. This gives each file's header and each
        split's starting line number, so later passes can number lines without a shuffle.
        """
        # All passes need identical splits, so pin the split count instead of letting it vary with the active executors.
        if self.spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
            self.spark.conf.set(
                _MIN_PARTITION_NUM_KEY, self.spark.sparkContext.defaultParallelism
            )
        text_df = self._text()
        lines_df = text_df.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS id",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )

        agg_exprs = (
            "count(*) AS lines",
            "min(id) AS first_id",
            "min_by(line, id) AS first_line",
        )
        # Scans skip empty files, so append an empty sentinel split to every listed file.
        sentinels_df = _list_input_paths(text_df).selectExpr("path", "0L AS lines")
        split_stats_df = (
            lines_df.groupBy("path", "start")
            .agg(*map(F.expr, agg_exprs))
            .unionByName(sentinels_df, True)
        )
        file_window = Window.partitionBy("file_name").orderBy(
            F.isnull("start"), F.length("path"), "path", "start"
        )
        splits_df = materialize(
            self.named(split_stats_df)
            .withColumn(
                "lines_before", F.sum("lines").over(file_window) - F.col("lines")
            )
            .withColumn("is_first", F.row_number().over(file_window) == 1)
        )
        headers_df = splits_df.filter("is_first").selectExpr(
            "file_name",
            "1L AS header_no",
            f"coalesce({header_names('first_line')}, array()) AS names",
        )
        return CsvFiles(
            _with_line_numbers(lines_df, splits_df.filter("lines > 0")), headers_df
        )

    def _text(self) -> DataFrame:
        return self.spark.read.text(self.paths, lineSep="\n", recursiveFileLookup=True)


@dataclass(frozen=True)
class DataFolder:
    """An input folder containing the CSV deliveries for all three datasets."""

    spark: SparkSession
    path: str

    def has(self, dataset: Dataset) -> bool:
        return bool(self._places(dataset))

    def deliveries(self, dataset: Dataset) -> CsvSource:
        """Return a dataset's CSV source. Raises ``ValidationError`` unless its files are in exactly one location."""
        sources = self._places(dataset)
        if not sources:
            raise ValidationError(f"{self.path} holds no {dataset.name} file")
        if len(sources) > 1:
            raise ValidationError(
                f"{self.path} holds flight files both directly and in its flights subfolder"
            )
        return sources[0]

    def read(self, dataset: Dataset) -> CsvFiles:
        return self.deliveries(dataset).read()

    def fingerprint(self) -> int | None:
        """Return a metadata hash that changes when a file is added, removed or modified. No files are opened."""
        paths = [
            path
            for dataset in DATASETS.values()
            for source in self._places(dataset)
            for path in source.paths
        ]
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def _places(self, dataset: Dataset) -> list[CsvSource]:
        stem = f"{dataset.name}*" if dataset is FLIGHTS else dataset.name
        subfolder = f"{self.path}/{dataset.name}"
        pattern = "{," + _FOLDER_PREFIX + "}" + stem + ".csv{,.gz,.bz2}"
        sources = []
        if files.count_matches(self.spark, f"{self.path}/{pattern}"):
            sources.append(CsvSource(self.spark, self.path, [pattern]))
        if dataset is FLIGHTS and files.count_matches(
            self.spark, f"{subfolder}/{files.VISIBLE_FILE_GLOB}"
        ):
            sources.append(CsvSource(self.spark, subfolder))
        return sources


def _list_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file that Spark has listed for ``df``."""
    return df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(files.list_input_files(df), pa.string())})
    )


def _with_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add line numbers using each split's offset. The job fails on any line not seen in the first pass."""

    # Apply the check to both columns; otherwise a filter on the unchecked one would silently drop such lines.
    def with_range_check(value_sql: str) -> str:
        error_sql = "raise_error('a file changed while it was being read: ' || path)"
        return f"IF(id BETWEEN first_id AND last_id, {value_sql}, {error_sql})"

    # Joining on a hash instead of the path fits several times as many splits into a broadcast.
    join_key_sql = "xxhash64(path, start) AS split"
    ranges_df = splits_df.selectExpr(
        join_key_sql,
        "file_name",
        "lines_before",
        "first_id",
        "first_id + lines - 1 AS last_id",
    )
    joined_df = join_lookup(
        lines_df.selectExpr("*", join_key_sql), ranges_df, ["split"], spread_by=["id"]
    )
    line_no_sql = "lines_before + id - first_id + 1"
    return joined_df.selectExpr(
        f"{with_range_check('file_name')} AS file_name",
        f"{with_range_check(line_no_sql)} AS line_no",
        "line",
    )


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
