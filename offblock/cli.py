"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.plans import (
    analyst_sql,
    bronze,
    corrections,
    gold,
    incremental,
    layout,
    rebuild,
    relational,
    silver,
)
from offblock.plans.editions import refresh_lookups
from offblock.quality.deliveries import audit_files
from offblock.regression.gold_study import store_study
from offblock.schemas import DATASETS, FLIGHTS, ValidationError
from offblock.session import build_session
from offblock.sources.csv_files import DataFolder
from offblock.sources.inputs import SCHEMAS
from offblock.sources.jdbc import Database
from offblock.sources.lake import Lake
from offblock.sources.scratch import materialize
from offblock.streaming.ingest import ingest_csv
from offblock.streaming.jobs import JOBS
from offblock.study import questions, run_study

log = logging.getLogger("offblock")

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], None]

_QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "timetable",
    "network",
    "regression",
    "forecasting",
    "learning",
    "streaming",
)

_OPTIONS = {
    "--root": {"required": True, "help": "folder that holds the lake"},
    "--prefix": {
        "default": "flights",
        "help": "start of the three database names (default: flights)",
    },
    "--data-dir": {"required": True, "help": "folder that holds the input"},
    "--flights": {
        "required": True,
        "help": "Parquet file or folder of delivered flights",
    },
    "--updates": {"required": True, "help": "Parquet file or folder of flight updates"},
    "--table": {
        "default": "flights",
        "help": "name of the bronze table (default: flights)",
    },
    "--gold-table": {
        "default": gold.GOLD_TABLE,
        "help": f"name of the gold table (default: {gold.GOLD_TABLE})",
    },
    "--load-id": {
        "default": "initial",
        "help": "the same id resumes a load, a new one starts over",
    },
    "--replace": {
        "action": "store_true",
        "help": "let a new load replace a table that exists",
    },
    "--file-mb": {
        "type": int,
        "default": layout.TARGET_FILE_BYTES >> 20,
        "help": "target file size",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--user": {"help": "database user"},
    "--password-variable": {
        "help": "name of the environment variable that holds the user's password"
    },
    "--max-flights": {
        "type": int,
        "help": "load only this many flights, the first in file order",
    },
    "--sample": {
        "type": float,
        "default": 1.0,
        "help": "share of flights for the regression (default: all)",
    },
    "--store-as": {"help": "table to replace with the result, such as gold.busy_days"},
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are printed"
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting; may be repeated",
    },
    "statement": {
        "help": "Spark SQL, in which {bronze}, {silver} and {gold} stand for the databases"
    },
    "job": {"choices": list(JOBS), "help": "which table to keep current"},
    "query": {"help": "a name from the output of 'offblock queries'"},
}

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"offblock.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="offblock", description="Flight operations analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    arguments = parser.parse_args(argv)

    if arguments.command == "queries":
        print(
            "\n".join(
                f"{name:32}{query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    if arguments.command == "query" and arguments.query not in discover_queries():
        parser.error(
            f"there is no query named {arguments.query!r}; 'offblock queries' lists them"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    handler, _ = _COMMANDS[arguments.command]
    try:
        config = dict(setting.split("=", 1) for setting in arguments.conf)
        handler(build_session(f"offblock {arguments.command}", config), arguments)
    except Exception:
        log.exception("%s stopped", arguments.command)
        return 1
    return 0


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (
            handler,
            (*options, "--prefix") if "--root" in options else options,
        )
        return handler

    return register


def _get_lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    return Lake(spark, arguments.root.rstrip("/"), arguments.prefix)


def _get_database(spark: SparkSession, arguments: argparse.Namespace) -> Database:
    properties = {"user": arguments.user} if arguments.user else {}
    if arguments.password_variable:
        properties["password"] = os.environ[arguments.password_variable]
    return Database(spark, arguments.url, properties)


def _read_bronze_flights(lake: Lake) -> DataFrame:
    return bronze.with_record_ids(lake.bronze("flights").read())


def _typed(spark: SparkSession, path: str, table: str = "flights") -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _write_or_show(
    result_df: DataFrame, output_dir: str | None, name: str = ""
) -> None:
    if output_dir:
        result_df.write.parquet(f"{output_dir}/{name}")
    else:
        print(name)
        result_df.show(truncate=40)


@_register_command("audit", "--data-dir", "--output")
def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report which CSV files pass validation, without loading them."""
    for name, dataset in DATASETS.items():
        audit_df = audit_files(
            DataFolder(spark, arguments.data_dir).read(dataset), name
        )
        _write_or_show(audit_df.orderBy("passed", "file_name"), arguments.output, name)


@_register_command("bronze", "--data-dir", "--root")
def _bronze(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV files into the bronze tables, skipping invalid flight files."""
    report = bronze.build_bronze(_get_lake(spark, arguments), arguments.data_dir)
    _write_or_show(
        report.failed_files.select("file_name", "status", "faulty_records"),
        None,
        "files left out",
    )


@_register_command("quarantine", "--data-dir", "--root")
def _quarantine(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load valid flight records into bronze and quarantine the rest."""
    bronze.load_with_quarantine(
        _get_lake(spark, arguments), DataFolder(spark, arguments.data_dir).read(FLIGHTS)
    )


@_register_command("silver", "--root")
def _silver(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the silver tables from bronze."""
    silver.build_silver(_get_lake(spark, arguments))


@_register_command("gold", "--root", "--gold-table")
def _gold(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the gold table from bronze."""
    gold.build_gold(_get_lake(spark, arguments), arguments.gold_table)


@_register_command("lake", "--data-dir", "--root", "--gold-table")
def _all_layers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build bronze, silver and gold from CSV files, resuming any interrupted run."""
    rebuild.rebuild_lake(
        _get_lake(spark, arguments), arguments.data_dir, arguments.gold_table
    )


@_register_command("add", "--data-dir", "--root", "--gold-table")
def _add(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally load a folder's new flight files into all three layers of an existing lake."""
    load_log_df = rebuild.add_delivery(
        _get_lake(spark, arguments), arguments.data_dir, arguments.gold_table
    )
    _write_or_show(load_log_df.select("file_name", "status", "rows_written"), None)


@_register_command("lookups", "--data-dir", "--root", "--gold-table", "--output")
def _lookups(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh an existing lake's airline and airport lookups from new files, and show which codes changed."""
    _write_or_show(
        refresh_lookups(
            _get_lake(spark, arguments), arguments.data_dir, arguments.gold_table
        ),
        arguments.output,
    )


@_register_command("ingest", "--data-dir", "--root", "--every")
def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest the flight files that have landed in a folder since the last run into bronze."""
    ingest_csv(
        _get_lake(spark, arguments), arguments.data_dir, every=arguments.every
    ).awaitTermination()


@_register_command("stream", "job", "--data-dir", "--root", "--every")
def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update a live table by streaming Parquet files from the flights and flight_updates subfolders."""
    JOBS[arguments.job].follow(
        _get_lake(spark, arguments), arguments.data_dir, arguments.every
    ).awaitTermination()


@_register_command("append", "--flights", "--root", "--table", "--load-id", "--replace")
def _append(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load typed flights into a bronze table, one batch per delivery month."""
    table = _get_lake(spark, arguments).bronze(arguments.table)
    if table.exists() and not (
        arguments.replace or incremental.is_load_in_progress(table, arguments.load_id)
    ):
        raise ValidationError(
            f"a new load would replace {table}; pass --replace if that is meant"
        )
    incremental.append_batches(
        table, _typed(spark, arguments.flights), arguments.load_id
    )


@_register_command("daily", "--flights", "--root")
def _daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally update the daily silver table from a delivery of typed flights."""
    incremental.update_daily(
        _get_lake(spark, arguments), _typed(spark, arguments.flights)
    )


@_register_command("merge", "--updates", "--root")
def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge corrections and deletes into the corrected flights table, initializing it from bronze if needed."""
    lake = _get_lake(spark, arguments)
    if not lake.bronze(corrections.CURRENT_FLIGHTS).exists():
        corrections.store_current_flights(lake, _read_bronze_flights(lake))
    corrections.merge_updates(lake, _typed(spark, arguments.updates, "flight_updates"))


@_register_command("monthly", "--updates", "--root", "--output")
def _monthly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply an update feed and all earlier feeds to the monthly silver table, and show how its counts changed."""
    updates_df = _typed(spark, arguments.updates, "flight_updates")
    _write_or_show(
        corrections.update_monthly(_get_lake(spark, arguments), updates_df),
        arguments.output,
    )


@_register_command("dedupe", "--root")
def _dedupe(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Deduplicate bronze flights into a separate table, keeping the latest delivered record for each flight."""
    lake = _get_lake(spark, arguments)
    lake.bronze(corrections.LATEST_DELIVERIES).overwrite(
        corrections.get_latest_deliveries(_read_bronze_flights(lake))
    )


@_register_command("export", "--root")
def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export all bronze flights to a gold table, sorted in timetable order."""
    lake = _get_lake(spark, arguments)
    layout.export_timetable(_read_bronze_flights(lake), lake.gold(layout.TIMETABLE))


@_register_command("compact", "--root", "--table", "--file-mb")
def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a bronze flights table into a few large files per month."""
    layout.compact(
        _get_lake(spark, arguments).bronze(arguments.table), arguments.file_mb << 20
    )


@_register_command("sql", "statement", "--root", "--store-as", "--output")
def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run SQL across the three layers."""
    result_df = analyst_sql.run_sql(
        _get_lake(spark, arguments), arguments.statement, store_as=arguments.store_as
    )
    _write_or_show(result_df, arguments.output)


@_register_command("regression", "--root", "--gold-table", "--output")
def _regression(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fit the delay regression on gold, and write its coefficients, residuals, Q-Q points and summary to that layer."""
    _write_or_show(
        store_study(_get_lake(spark, arguments), arguments.gold_table), arguments.output
    )


@_register_command("study", "--root", "--gold-table", "--sample", "--output")
def _study(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the standard reports, fit the delay regression and forecast traffic on an existing lake."""
    for name, result_df in run_study(
        _get_lake(spark, arguments), arguments.sample, arguments.gold_table
    ):
        _write_or_show(result_df, arguments.output, name)


@_register_command(
    "relational",
    "--data-dir",
    "--url",
    "--user",
    "--password-variable",
    "--max-flights",
)
def _relational(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV files into a relational database with keys and constraints."""
    relational.load_relational(
        _get_database(spark, arguments), arguments.data_dir, arguments.max_flights
    )


@_register_command("questions", "--url", "--user", "--password-variable", "--output")
def _questions(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the standard reports on the flights in a relational database."""
    flights_df = materialize(relational.read_flights(_get_database(spark, arguments)))
    for name, result_df in questions(flights_df, row_id="flight_id"):
        _write_or_show(result_df, arguments.output, name)


@_register_command("query", "query", "--data-dir", "--output")
def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a folder of typed Parquet tables."""
    _write_or_show(
        discover_queries()[arguments.query](spark, arguments.data_dir), arguments.output
    )
