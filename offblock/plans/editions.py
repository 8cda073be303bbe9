"""Refresh the lookup tables of an existing lake from a new version of the airline and airport files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.unions import union_all
from offblock.plans.bronze import ValidatedDataset, replace_tables, validate_folder
from offblock.plans.gold import GOLD_TABLE, build_gold
from offblock.plans.loads import Load
from offblock.schemas import AIRLINES, AIRPORTS, FLIGHTS
from offblock.sources.lake import Lake
from offblock.sources.scratch import materialize, temporary_steps

LOOKUP_CHANGES = "lookup_changes"

_NAME_COLUMNS = {AIRLINES: "airline", AIRPORTS: "airport"}


def refresh_lookups(
    lake: Lake, data_folder: str, gold_table: str = GOLD_TABLE
) -> DataFrame:
    """Overwrite both lookup tables from ``data_folder``, rebuild gold, and return the persisted change report.

    The report has one row per ``added``, ``removed`` or ``changed`` code, with its old and new name (the minimum, if
    there are several) and the number of flights that reference it. Nothing changes unless both files are valid. The
    report is written before the lookups and tagged with a checksum of the new data, so a retry preserves the changes
    detected by an interrupted run.
    """
    report_table = lake.silver(LOOKUP_CHANGES)
    load = Load.begin(lake)
    with temporary_steps(lake.spark):
        lookups = validate_folder(load, data_folder, list(_NAME_COLUMNS))
        hashes = union_all(
            lookup.rows.select(F.hash(*lookup.dataset.columns).alias("hash"))
            for lookup in lookups
        )
        checksum = hashes.agg(F.sum("hash")).first()[0]
        changes = materialize(
            union_all(
                _diff_lookup(lake.bronze(lookup.dataset.name).read(), lookup)
                for lookup in lookups
            )
        )
        joined_df = changes.join(
            _count_flights_per_code(lake.bronze(FLIGHTS.name).read()),
            ["table_name", "iata_code"],
            "left",
        )
        report_df = joined_df.fillna(0, ["flights"]).withColumn(
            "edition", F.expr(f"{checksum}L")
        )
        if report_table.exists():
            applied_changes = (
                report_table.read()
                .filter(f"edition = {checksum}")
                .join(changes, "table_name", "left_anti")
            )
            report_df = report_df.unionByName(applied_changes)
        report_table.overwrite(report_df)
        replace_tables(load, lookups)
    build_gold(lake, gold_table)
    return report_table.read().drop("edition")


def _diff_lookup(existing: DataFrame, incoming: ValidatedDataset) -> DataFrame:
    """Return the codes whose rows or duplicate counts differ between the existing and incoming lookup."""
    columns = incoming.dataset.columns
    name_col = _NAME_COLUMNS[incoming.dataset]
    combined_df = existing.selectExpr(*columns, "false AS is_new").union(
        incoming.rows.selectExpr(*columns, "true")
    )
    row_counts = combined_df.groupBy(*columns).agg(
        F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    )
    diff_df = row_counts.groupBy(
        F.lit(incoming.dataset.name).alias("table_name"), "iata_code"
    ).agg(
        F.expr(
            "CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed' "
            "WHEN any(old <> new) THEN 'changed' END AS change"
        ),
        F.expr(f"min(IF(old > 0, {name_col}, NULL)) AS old_name"),
        F.expr(f"min(IF(new > 0, {name_col}, NULL)) AS new_name"),
    )
    return diff_df.filter("change IS NOT NULL")


def _count_flights_per_code(flights: DataFrame) -> DataFrame:
    """Count flights per airline and airport code. An airport that is both origin and destination counts once."""
    key_structs = (
        f"struct('{table}' AS table_name, {column} AS iata_code)"
        for column, table in FLIGHTS.parents.items()
    )
    route_counts = flights.groupBy(*FLIGHTS.parents).count()
    code_counts = route_counts.selectExpr(
        "count", f"inline(array_distinct(array({', '.join(key_structs)})))"
    )
    return code_counts.groupBy("table_name", "iata_code").agg(
        F.sum("count").alias("flights")
    )
