"""Tests for lake table overwrites, catalog lookup and recovery from interrupted writes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offblock.sources import scratch
from offblock.sources.partitions import merge_partitions
from offblock.sources.tables import MissingTableError, Table
from tests.support import SimulatedFailure, list_data_files, sorted_rows, stopping


def numbers(spark, *months: int, value: int = 0):
    return spark.createDataFrame(
        pa.table({"value": [value] * len(months), "month": months})
    )


@pytest.fixture
def table(spark, lake) -> Table:
    table = lake.silver("numbers")
    table.overwrite(numbers(spark, 1, 2, 3, 4, 5), ["month"])
    return table


def as_unregistered_table(table: Table) -> Table:
    """Return a table backed by the same files, under a database name not registered in the catalog."""
    return replace(table, database=f"other_{table.database}")


def test_overwrite_removes_stale_partitions(spark, table):
    assert table.overwrite(numbers(spark, 2, 9, value=1), ["month"]) == (
        str(table),
        2,
        f"{table.path}.alternate",
    )
    assert sorted_rows(spark.sql(f"SELECT * FROM {table}")) == [(1, 2), (1, 9)]
    data_files = list_data_files(table.location)
    assert [file.parent.name for file in data_files] == ["month=2", "month=9"]
    assert (
        pq.read_metadata(data_files[0]).row_group(0).column(0).compression == "SNAPPY"
    )


def test_other_job_discovers_table_and_sees_overwrite(spark, table):
    reader = as_unregistered_table(table)
    assert reader.read().dtypes == [("value", "bigint"), ("month", "bigint")]
    assert reader.read().count() == 5
    table.overwrite(table.read().filter("month = 5"))
    assert sorted_rows(reader.read()) == [(0, 5)]


def test_exists_is_false_for_same_name_under_different_root(table, tmp_path):
    assert not replace(table, folder=str(tmp_path / "elsewhere")).exists()


def test_externally_registered_table_can_be_read_and_overwritten(spark, lake):
    external_table = lake.bronze("flights")
    spark.sql(f"CREATE DATABASE {external_table.database}")
    spark.range(3).write.saveAsTable(str(external_table), path=external_table.path)
    external_table.overwrite(external_table.read().filter("id > 0"))
    assert sorted_rows(external_table.read()) == [(1,), (2,)]


def test_copied_lake_uses_its_own_files(spark, table, tmp_path):
    copied_table = replace(
        table, folder=str(shutil.copytree(table.folder, tmp_path / "copy"))
    )
    copied_table.replace_partitions(numbers(spark, 1, value=7), ["month"])
    assert sorted_rows(copied_table.read().filter("month = 1")) == [(7, 1)]
    assert sorted_rows(table.read().filter("month = 1")) == [(0, 1)]


def test_interrupted_overwrite_preserves_previous_table_state(spark, table):
    with stopping(Table, "register"):
        table.overwrite(numbers(spark, 7))
    assert table.read().count() == as_unregistered_table(table).read().count() == 5

    with stopping(Table, "register"):
        table.sibling("first").overwrite(numbers(spark, 7))
    with pytest.raises(MissingTableError):
        table.sibling("first").read()


def test_schema_evolution_preserves_files_and_is_visible_to_other_jobs(spark, table):
    reader = as_unregistered_table(table)
    original_files = list_data_files(table.location)
    assert reader.read().columns == ["value", "month"]
    table.widen(numbers(spark, 1).selectExpr("*", "'x' AS `a.b, c`"))
    assert (
        sorted_rows(reader.read(), "a.b, c") == [(None,)] * 5
        and list_data_files(table.location) == original_files
    )


def test_overwrite_preserves_existing_rows_when_validation_fails(table):
    def fail_validation(written_df):
        raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        table.overwrite(table.read().limit(1), verify=fail_validation)
    assert table.read().count() == 5


def test_replace_partitions_rejects_mismatched_partition_columns(spark, table):
    with pytest.raises(ValueError, match="another kind of job"):
        table.replace_partitions(numbers(spark, 1), ["value"])
    table.append(numbers(spark, 1, 6).select("month", "value"), ["month"])
    assert [month for (month,) in sorted_rows(table.read(), "month")] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("name", ["", "../up", "a.b", "_tables"])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="table name"):
        lake.gold(name)


@pytest.mark.parametrize("stop_after_overwriting", [False, True])
def test_next_merge_recovers_interrupted_merge_and_preserves_other_partitions(
    spark, table, stop_after_overwriting
):
    def increment_month_1_and_delete_month_2(existing_df):
        return existing_df.filter("month = 1").selectExpr("value + 1 AS value", "month")

    untouched_files = list_data_files(table.path)[2:]
    with stopping(Table, "replace_partitions", after=stop_after_overwriting):
        merge_partitions(
            table, numbers(spark, 1, 2), increment_month_1_and_delete_month_2
        )
    merge_partitions(
        table, numbers(spark, 1).limit(0), increment_month_1_and_delete_month_2
    )
    assert sorted_rows(table.read(), "month", "value") == [
        (1, 1),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    assert list_data_files(table.location)[-3:] == untouched_files


def test_merging_most_partitions_preserves_others_and_leaves_no_extra_files(
    spark, table
):
    untouched_file = list_data_files(table.location)[-1]
    merge_partitions(
        table,
        numbers(spark, 1, 2, 3, 4),
        lambda df: df.selectExpr("1L AS value", "month"),
    )
    assert sorted_rows(table.read(), "month", "value") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 0),
    ]
    assert len(
        list_data_files(table.folder)
    ) == 5 and untouched_file in list_data_files(table.location)


def test_rows_staged_before_overwrite_are_discarded(spark, table):
    with stopping(Table, "replace_partitions"):
        merge_partitions(
            table, numbers(spark, 1), lambda df: numbers(spark, 1, value=-1)
        )
    table.overwrite(numbers(spark, 1, value=8), ["month"])
    merge_partitions(table, numbers(spark, 1), lambda df: df)
    assert sorted_rows(table.read()) == [(8, 1)]


def test_intermediate_results_remain_in_checkpoint_dir_until_context_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.temporary_steps(spark) as retain:
        retained_df = retain(spark.range(3))
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert file.exists() and file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.parent.exists()
    assert unscoped_df.count() == retained_df.count() == 3
    scratch.delete_materialized(retained_df)
    assert not Path(retained_df.inputFiles()[0].removeprefix("file:")).exists()


def test_cluster_requires_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_checkpoint_dir(fake_spark) == "hdfs:///shared"
