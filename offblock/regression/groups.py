"""Per-group regressions and leave-one-group-out cross-validation, each fitting all its models in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.regression.delay_model import FEATURES, LABEL
from offblock.regression.least_squares import Fit, Moments, compute_moments_by_key
from offblock.sources.results import create_result_df

MAX_FOLDS = 1000


def fit_by_group(
    df: DataFrame,
    group_column: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    singularity_threshold: float = 1e-6,
) -> DataFrame:
    """Fit a regression per group on its non-constant features. ``status`` is ``ok``, ``too_few`` or ``singular``.

    Each task pre-aggregates its rows into one matrix factor per group, so the rows of a skewed key, such as the
    busiest airport, are never shuffled to a single task.
    """
    coef_columns = [f"coef_{name}" for name in features]
    numeric_columns = ["intercept", *coef_columns, "rmse", "r2"]

    def fit_group(row: dict) -> dict:
        moments = Moments.from_row(row)
        result = {group_column: row["key"], "n": moments.n}
        if moments.n <= len(features) + 1:
            return result | {"status": "too_few"}
        varying_indices = np.flatnonzero(moments.varies[:-1])
        fit = Fit.solve(moments, varying_indices, singularity_threshold)
        if not fit:
            return result | {"status": "singular"}
        term_names = ["intercept", *(coef_columns[index] for index in varying_indices)]
        return (
            result
            | {"status": "ok", "rmse": fit.rmse, "r2": fit.r2}
            | dict(zip(term_names, fit.coefficients))
        )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(fit_group, batch.to_dict("records")),
                columns=[group_column, "n", "status", *numeric_columns],
            )

    numeric_ddl = ", ".join(f"{name} double" for name in numeric_columns)
    schema = f"{group_column} {dict(df.dtypes)[group_column]}, n bigint, status string, {numeric_ddl}"
    return compute_moments_by_key(
        df, F.col(group_column), [*features, label]
    ).mapInPandas(fit_batches, schema)


def cross_validate(
    df: DataFrame,
    fold_column: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Evaluate each fold with a model trained on all other folds. ``fold_column`` must not contain nulls.

    Takes two passes regardless of the number of folds: one for the per-fold matrix factors and one for the errors.
    """
    moment_rows = compute_moments_by_key(
        df, F.col(fold_column), [*features, label]
    ).take(MAX_FOLDS + 1)
    if len(moment_rows) > MAX_FOLDS:
        raise ValueError(
            f"{fold_column} has more than {MAX_FOLDS} values, too many to use as folds"
        )
    moments_by_fold = {row["key"]: Moments.from_row(row) for row in moment_rows}

    models = []
    for test_fold in moments_by_fold:
        train_moments = [
            moments for fold, moments in moments_by_fold.items() if fold != test_fold
        ]
        fit = Fit.solve(reduce(add, train_moments)) if train_moments else None
        coefficients = fit.coefficients.tolist() if fit else None
        models.append(
            {
                fold_column: test_fold,
                "train_rows": sum(moments.n for moments in train_moments),
                "coefficients": coefficients,
            }
        )
    schema = f"{fold_column} {dict(df.dtypes)[fold_column]}, train_rows bigint, coefficients array<double>"

    prediction_sql = " + ".join(
        f"coefficients[{index}] * {name}" for index, name in enumerate(["1", *features])
    )
    return (
        join_lookup(
            df,
            create_result_df(df.sparkSession, models, schema),
            [fold_column],
            spread_by=df.columns,
        )
        .withColumn("error", F.expr(f"{label} - ({prediction_sql})"))
        .groupBy(fold_column, "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr(
                f"1 - try_divide(avg(error * error), IF(min({label}) < max({label}), var_pop({label}), 0)) AS r2"
            ),
        )
    )
