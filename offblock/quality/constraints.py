"""Checks that report violations of relational constraints, which the tables themselves do not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.sql_text import literal
from offblock.operators.joins import join_lookup
from offblock.operators.unions import union_all
from offblock.schemas import DATASETS, Dataset
from offblock.sources.scratch import materialize


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Return a null count aggregate for each column, aliased as ``null_<column>``."""
    return [F.expr(f"count_if({name} IS NULL) AS null_{name}") for name in columns]


def check_required(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count violations of the three load rules in one pass: ``non_empty``, ``required_column`` and ``not_null``."""
    rules = [("non_empty", "string(NULL)", "IF(count(*) = 0, 1L, 0L)")]
    for name in dataset.required:
        has_column = name in df.columns
        rules.append(("required_column", literal(name), "0L" if has_column else "1L"))
        rules.append(
            (
                "not_null",
                literal(name),
                f"count_if({name} IS NULL)" if has_column else "count(*)",
            )
        )
    row_exprs = (
        f"'{rule}' AS rule, {name} AS column_name, {count} AS violations"
        for rule, name, count in rules
    )
    return _build_report(df, dataset, row_exprs)


def check_max_lengths(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per string column with the count of values over its length limit and the longest length found."""
    row_exprs = (
        f"'{name}' AS column_name, {width}L AS max_length, count_if(length({name}) > {width}) AS violations, "
        f"bigint(max(length({name}))) AS longest"
        for name, width in dataset.widths.items()
    )
    return _build_report(df, dataset, row_exprs)


def check_primary_key(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a single row with counts of null, duplicate and conflicting primary keys.

    Only key columns are shuffled to find duplicates, and only rows with duplicate keys are then compared in full.
    """
    key_cols = dataset.key
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    duplicate_key_expr = (
        f"IF({key_not_null} AND count > 1, struct({', '.join(key_cols)}), NULL)"
    )
    # Keep one row per duplicate key. Unique keys are aggregated into a single row, as are keys containing a null.
    key_stats = materialize(
        df.groupBy(*key_cols)
        .count()
        .groupBy(
            F.expr(f"{key_not_null} AS complete"),
            F.expr(f"{duplicate_key_expr} AS repeated"),
        )
        .agg(F.expr("count(*) AS keys"), F.expr("sum(count) AS records"))
    )
    duplicate_keys = key_stats.filter("repeated IS NOT NULL").select("repeated.*")
    duplicates = join_lookup(
        df, duplicate_keys, key_cols, "left_semi", spread_by=df.columns
    )
    conflicts = (
        duplicates.select(*dataset.columns)
        .distinct()
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
    )
    return (
        key_stats.unionByName(
            conflicts.selectExpr("true AS conflicting"), allowMissingColumns=True
        )
        .selectExpr(
            f"'{dataset.name}' AS table_name",
            "coalesce(sum(records), 0) AS row_count",
            "coalesce(sum(IF(complete, 0, records)), 0) AS null_key_rows",
            "coalesce(sum(IF(complete, keys, 0)), 0) AS distinct_keys",
            "count(repeated) AS repeated_keys",
            "coalesce(sum(IF(complete, records - keys, 0)), 0) AS surplus_rows",
            "count(conflicting) AS conflicting_keys",
        )
        .withColumn("passed", F.expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def check_foreign_keys(
    df: DataFrame,
    dataset: Dataset,
    parents: Mapping[str, DataFrame],
    id_col: str = "record_id",
) -> DataFrame:
    """Return foreign key values missing from their parent table.

    Rows are aggregated by code first, so only distinct codes are joined.
    """
    stack_args = ", ".join(
        f"'{column}', '{parent}', {column}"
        for column, parent in dataset.parents.items()
    )
    code_counts = (
        df.selectExpr(
            id_col,
            f"stack({len(dataset.parents)}, {stack_args}) AS (column_name, parent, code)",
        )
        .filter("code IS NOT NULL")
        .groupBy("column_name", "parent", "code")
        .agg(
            F.expr("count(*) AS violations"), F.expr(f"min({id_col}) AS first_{id_col}")
        )
    )
    parent_keys = union_all(
        parent_df.selectExpr(f"'{name}' AS parent", f"{DATASETS[name].key[0]} AS code")
        for name, parent_df in parents.items()
    )
    unmatched_df = code_counts.join(parent_keys, ["parent", "code"], "left_anti")
    return unmatched_df.select("column_name", "code", "violations", f"first_{id_col}")


def _build_report(
    df: DataFrame, dataset: Dataset, row_exprs: Iterable[str]
) -> DataFrame:
    """Compute all report aggregates in one pass and explode them into rows labeled with the table name."""
    structs = ", ".join(f"struct({expr})" for expr in row_exprs)
    return df.selectExpr(f"array({structs}) AS report").selectExpr(
        f"'{dataset.name}' AS table_name", "inline(report)"
    )
