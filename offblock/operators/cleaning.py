"""Conform a DataFrame from any source (pandas, JDBC, external Parquet) to a dataset's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.sql_text import identifier
from offblock.schemas import Dataset, ValidationError


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise count as a delay."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({identifier(name)}, NULL)") for name in float_columns}
    )


def conform_types(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast declared columns by name and add missing optional columns as nulls. Other columns pass through."""
    dtypes = dict(df.dtypes)
    missing_columns = [name for name in dataset.required if name not in dtypes]
    if missing_columns:
        raise ValidationError(
            f"{dataset.name} lacks the required columns {missing_columns}"
        )
    return df.withColumns(
        {
            field.name: F.expr(
                f"CAST({field.name if field.name in dtypes else 'NULL'} AS {field.type})"
            )
            for field in dataset.fields
            if dtypes.get(field.name) != field.type
        }
    )


def conform(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalize column names, replace NaN with null and cast to the dataset's schema."""
    return conform_types(nan_to_null(normalize_columns(df)), dataset)
