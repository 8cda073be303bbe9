"""Fit the delay regression once on the stored gold table and write the results and diagnostics as gold tables."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.operators.sampling import bernoulli_sample
from offblock.plans.gold import GOLD_TABLE
from offblock.regression import diagnostics
from offblock.regression.delay_model import LABEL, Regression, prepare_modelling_rows
from offblock.session import run_concurrently, overridden
from offblock.settings import ROWS_PER_TASK
from offblock.sources import files
from offblock.sources.lake import Lake
from offblock.sources.results import create_result_df

COEFFICIENTS = "regression_coefficients"
RESIDUALS = "regression_residuals"
QUANTILES = "regression_qq"
SUMMARY = "regression_summary"

# The gold table has no ID column, so its rows are identified and ordered by file path and row index.
STORAGE_ORDER_COLUMNS = ("gold_file", "gold_row")

# Each task buffers its slice of residuals twice, for the sort and the window, using about 200 bytes per row in total.
_SLICE_FRACTION = 1 / 8

_SUMMARY_METRICS = (
    *(
        "r2",
        "adj_r2",
        "rmse",
        "f_value",
        "f_p_value",
        "log_likelihood",
        "aic",
        "bic",
        "range_min",
        "range_max",
    ),
    "condition_number",
    *(
        "skew",
        "kurtosis",
        "jarque_bera",
        "jarque_bera_p",
        "omnibus",
        "omnibus_p",
        "durbin_watson",
        "qq_correlation",
    ),
)


def fit_on_gold(
    lake: Lake, gold_table: str = GOLD_TABLE, sample_fraction: float = 1.0
) -> Regression:
    """Fit the delay regression on a fraction of the stored gold rows, retaining ``STORAGE_ORDER_COLUMNS``."""
    metadata_columns = dict(
        zip(
            STORAGE_ORDER_COLUMNS,
            (F.col("_metadata.file_path"), F.col("_metadata.row_index")),
        )
    )
    df = prepare_modelling_rows(
        lake.gold(gold_table).read().withColumns(metadata_columns),
        *STORAGE_ORDER_COLUMNS,
    )
    return Regression.of(
        df
        if sample_fraction == 1
        else bernoulli_sample(df, sample_fraction, key=STORAGE_ORDER_COLUMNS)
    )


def store_study(lake: Lake, gold_table: str = GOLD_TABLE) -> DataFrame:
    """Overwrite the coefficient, residual, Q-Q and summary tables, and return the summary.

    A singular design matrix logs a warning and produces null coefficients and three empty tables.
    """
    regression = fit_on_gold(lake, gold_table)
    encoded_regression = _encode_file_paths(regression)
    with _use_small_slices(lake.spark):
        quantiles_df = diagnostics.residual_qq(
            encoded_regression, STORAGE_ORDER_COLUMNS
        )
    results = {
        COEFFICIENTS: regression.coefficients(),
        RESIDUALS: regression.scored().select(
            *STORAGE_ORDER_COLUMNS, LABEL, "predicted", "residual"
        ),
        QUANTILES: quantiles_df,
    }
    run_concurrently(
        lake.spark, lambda name: lake.gold(name).overwrite(results[name]), results
    )

    rows = []
    if regression.fit:
        with _use_small_slices(lake.spark):
            diagnostics_df = diagnostics.residual_diagnostics(
                encoded_regression, STORAGE_ORDER_COLUMNS
            )
        metric_dfs = (
            regression.summary(),
            regression.collinearity(),
            diagnostics_df,
            lake.gold(QUANTILES)
            .read()
            .selectExpr("corr(sample_quantile, normal_quantile) AS qq_correlation"),
        )
        rows.append(
            {
                name: value
                for df in metric_dfs
                for name, value in df.first().asDict().items()
            }
        )
    schema = ", ".join(["n bigint", *(f"{name} double" for name in _SUMMARY_METRICS)])
    lake.gold(SUMMARY).overwrite(create_result_df(lake.spark, rows, schema))
    return lake.gold(SUMMARY).read()


def _use_small_slices(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce ``ROWS_PER_TASK`` so that sorts planned in the ``with`` block use smaller slices."""
    return overridden(
        spark, {ROWS_PER_TASK.key: math.ceil(ROWS_PER_TASK.of(spark) * _SLICE_FRACTION)}
    )


def _encode_file_paths(regression: Regression) -> Regression:
    """Encode ``gold_file`` as an order-preserving integer, since a path is many times larger than a residual."""
    # Normalize URIs: a file listing may use file:/// where the row metadata uses file:/.
    paths = sorted(
        path.replace(":///", ":/", 1)
        for path in files.list_input_files(regression.rows)
    )
    file_lookup_df = create_result_df(
        regression.rows.sparkSession,
        ({"gold_file": path, "file_no": index} for index, path in enumerate(paths)),
        "gold_file string, file_no int",
    )
    joined_df = join_lookup(
        regression.rows, file_lookup_df, ["gold_file"], spread_by=["gold_row"]
    )
    file_index = F.expr(
        "coalesce(file_no, raise_error('gold has changed during the study: ' || gold_file))"
    )
    return replace(
        regression, rows=joined_df.withColumn("gold_file", file_index).drop("file_no")
    )
