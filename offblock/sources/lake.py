"""A medallion data lake with bronze, silver and gold databases under one root folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from offblock.sources.scratch import new_scratch_folder
from offblock.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """Three layers under one ``root``, registered as the databases ``<prefix>_bronze``, ``_silver`` and ``_gold``."""

    spark: SparkSession
    root: str
    prefix: str = "flights"

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake with unique database names. It lasts until the application exits."""
        return cls(
            spark, new_scratch_folder(spark, "lake"), f"flights_{uuid.uuid4().hex[:12]}"
        )

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, self.database(layer), name, f"{self.root}/{layer}")

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def register_all(self) -> list[Table]:
        """Register all built tables under the root in the session catalog and return them."""
        tables_per_layer = (
            Table.all_in(self.spark, self.database(layer), f"{self.root}/{layer}")
            for layer in LAYERS
        )
        return [table for tables in tables_per_layer for table in tables]
