"""Build DataFrames from small driver-side results computed from aggregates, such as model coefficients."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_result_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string. Missing values become null.

    Using Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema))
