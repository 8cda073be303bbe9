"""Helpers for file metadata and small state files on any Hadoop-compatible file system (local, HDFS, object store).

PySpark has no file system API, so this module calls the Hadoop classes that Spark itself uses.
"""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any, NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

# Matches the file names Spark treats as data, excluding markers, checksums and temporary files.
VISIBLE_FILE_GLOB = "[^_.]*"


class FileEntry(NamedTuple):
    """The name and size of a file or folder."""

    name: str
    size: int


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the driver JVM."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def matches(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders that match a glob pattern, sorted by name."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return sorted(
        FileEntry(status.getPath().getName(), status.getLen()) for status in statuses
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched from the JVM in one call instead of one per file."""
    string_utils = get_java_class(df.sparkSession, "org.apache.hadoop.util.StringUtils")
    return string_utils.join("\r\n", df._jdf.inputFiles()).splitlines()


def read_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON state file, returning an empty dict if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_state(spark: SparkSession, path: str, state: dict[str, Any]) -> None:
    """Write a JSON state file via a temporary file and a rename, so a crash leaves either the old or the new state."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(json.dumps(state).encode())
    if not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    ):
        return
    # FileContext is slower, but it is the only API that can rename over an existing file on every file system.
    rename_enum = get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, target_path, options)
