"""Spark session helpers and recommended config. The config affects performance only, not results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wide rows run faster through many small methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Batched jobs repeat the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Splits small inputs into one task per row group.
    "spark.sql.files.openCostInBytes": "1m",
    # Keeps per-airport sketches in hash aggregation instead of falling back to a sort after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the legacy INT96 default, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 4


def build_session(
    app_name: str = "offblock", config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config and any overrides in ``config``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONFIG, **(config or {})})
        .getOrCreate()
    )


def derive_session(spark: SparkSession, config: Mapping[str, object]) -> SparkSession:
    """Create a session with the settings of ``spark`` plus ``config`` overrides, without affecting other threads."""
    session = spark.newSession()
    inherited_config = session.conf.getAll
    for key, value in {**spark.conf.getAll, **config}.items():
        if inherited_config.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def overridden(spark: SparkSession, config: Mapping[str, object]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs can use the cores a large one leaves idle.

    Waits for all items even if one fails, so no write is still in progress when the error is raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
