"""Size thresholds for choosing execution strategies, tunable per cluster through the Spark config."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session config option with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast lookup table.
BROADCAST_BYTES = Setting("spark.offblock.broadcastBytes", 64 << 20)

# Maximum number of rows per key or group that a single task processes.
ROWS_PER_TASK = Setting("spark.offblock.rowsPerTask", 2_000_000)
