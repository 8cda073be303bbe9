"""Resumable jobs that rebuild or incrementally update all three layers from CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from offblock.plans.bronze import add_flight_files, build_bronze
from offblock.plans.gold import GOLD_TABLE, build_gold, update_gold
from offblock.plans.silver import build_silver, update_silver
from offblock.schemas import DATASETS, FLIGHTS
from offblock.sources import files
from offblock.sources.csv_files import DataFolder
from offblock.sources.lake import Lake
from offblock.sources.tables import MissingTableError, WriteResult

log = logging.getLogger(__name__)


def rebuild_lake(
    lake: Lake, data_folder: str, gold_table: str = GOLD_TABLE
) -> list[WriteResult]:
    """Build bronze, silver and gold in order, and return the write results of all their tables.

    If a layer fails, downstream layers are not built. The next run skips completed layers unless an input file has
    changed. After a successful run, the next one rebuilds everything.
    """
    steps = {
        "bronze": lambda: build_bronze(lake, data_folder).tables,
        "silver": lambda: build_silver(lake),
        "gold": lambda: [build_gold(lake, gold_table)],
    }
    progress_path = f"{lake.root}/_rebuild.json"
    progress = files.read_state(lake.spark, progress_path)
    fingerprint = DataFolder(lake.spark, data_folder).fingerprint()
    completed_layers = (
        progress["finished"]
        if progress and progress["fingerprint"] == fingerprint
        else {}
    )
    if progress and not completed_layers:
        files.write_state(lake.spark, progress_path, {})

    for layer, build in steps.items():
        if layer in completed_layers:
            log.info("%s was finished by the stopped run", layer)
            continue
        completed_layers[layer] = build()
        files.write_state(
            lake.spark,
            progress_path,
            {"fingerprint": fingerprint, "finished": completed_layers},
        )
    files.write_state(lake.spark, progress_path, {})
    return [
        WriteResult(*result)
        for results in completed_layers.values()
        for result in results
    ]


def add_delivery(
    lake: Lake, data_folder: str, gold_table: str = GOLD_TABLE
) -> DataFrame:
    """Load a data folder's new flight files into all three layers of an existing lake and return their log entries.

    The cost scales with the size of the delivery rather than the lake, and the result matches a full rebuild from all
    files so far. Silver and gold process every load they are missing, so they also recover from an interrupted run
    and pick up data streamed into bronze.
    """
    if missing_tables := [name for name in DATASETS if not lake.bronze(name).exists()]:
        raise MissingTableError(
            f"the lake under {lake.root} must be built first; it lacks {missing_tables}"
        )
    entries = add_flight_files(
        lake, DataFolder(lake.spark, data_folder).deliveries(FLIGHTS)
    )
    update_silver(lake)
    update_gold(lake, gold_table)
    return entries
