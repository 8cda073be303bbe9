"""Registry of the streaming jobs that read typed Parquet feeds, and their target lake tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from offblock.sources.inputs import SCHEMAS
from offblock.sources.lake import Lake
from offblock.sources.tables import Table
from offblock.streaming import changes, ingest, monitors
from offblock.streaming.replay import read_landing


class StreamingJob(NamedTuple):
    """A job definition. ``start`` takes one stream per feed, then the bronze ``lookups``, then the target table."""

    start: Callable[..., StreamingQuery]
    layer: str
    table_name: str
    feeds: tuple[str, ...] = ("flights",)
    lookups: tuple[str, ...] = ()

    def table(self, lake: Lake) -> Table:
        return lake.table(self.layer, self.table_name)

    def follow(
        self, lake: Lake, landing_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, reading each feed from its own subdirectory, such as ``<landing_dir>/flights``."""
        streams = (
            read_landing(lake.spark, f"{landing_dir}/{feed}", SCHEMAS[feed])
            for feed in self.feeds
        )
        lookups = (lake.bronze(name).read() for name in self.lookups)
        return self.start(*streams, *lookups, self.table(lake), every=every)


JOBS = {
    "gold": StreamingJob(
        ingest.enrich_gold, "gold", "live_flights", lookups=("airlines", "airports")
    ),
    "daily": StreamingJob(monitors.maintain_daily, "silver", "live_daily"),
    "windows": StreamingJob(
        monitors.maintain_delay_windows, "silver", "live_delay_windows"
    ),
    "worst": StreamingJob(
        monitors.maintain_worst_arrivals, "gold", "live_worst_arrivals"
    ),
    "distinct": StreamingJob(changes.drop_copies, "bronze", "live_distinct_flights"),
    "updates": StreamingJob(
        changes.keep_latest_updates,
        "bronze",
        "live_latest_updates",
        feeds=("flight_updates",),
    ),
    "matches": StreamingJob(
        changes.match_corrections,
        "silver",
        "live_corrections",
        feeds=("flights", "flight_updates"),
    ),
}
