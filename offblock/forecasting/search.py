"""Automatic model selection for any number of series.

The search space is a table with one row per series and candidate form. Rows are shuffled into blocks that share a
form, each block is fitted with vectorized operations, and an aggregation selects the best form per series and
model. Untried neighbours of the best form are then fitted iteratively until none improves the score. This
parallelizes the work across both series and forms, and each task holds only one block at a time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from statistics import NormalDist
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.forecasting.models import arima, ets, theta
from offblock.forecasting.models.fitting import SeriesBlock, FitResult
from offblock.operators.unions import union_all
from offblock.sources.scratch import delete_materialized, materialize_with_metrics


class ModelFamily(NamedTuple):
    """A model family's form type, functions to generate and fit candidate forms, and selection criterion."""

    form: Callable[..., Any]
    forms: Callable[[np.ndarray, int], list[Any]]
    fit: Callable[[SeriesBlock, Any], FitResult]
    criterion: str
    neighbours: Callable[[Any, int, int], list[Any]] | None = None


MODELS = {
    "AutoETS": ModelFamily(ets.Form, ets.forms, ets.fit, "aicc"),
    "AutoARIMA": ModelFamily(
        arima.ModelSpec, arima.forms, arima.fit, "aicc", arima.neighbours
    ),
    "AutoTheta": ModelFamily(theta.Form, theta.forms, theta.fit, "mse"),
}

SEASON_LENGTH = 12
HORIZON = 9

_SERIES_PER_BLOCK = 4096
_FITS_PER_TASK = 3 * _SERIES_PER_BLOCK
# Series are padded to a multiple of this, so that those of similar length share a block.
_WIDTH_STEP = 12
_SPEC_KEY = ("model", "spec", "width")
_BLOCK_KEY = (*_SPEC_KEY, "shard")

_CANDIDATES_SCHEMA = "unique_id string, train array<double>, candidates array<struct<model: string, spec: string>>"
_FITS_SCHEMA = """unique_id string, model string, spec string, form string, seasonal boolean, parameters map<string, double>,
    converged boolean, criterion string, score double, mean array<double>, deviation array<double>,
    neighbours array<string>"""


def select_models(
    series: DataFrame,
    models: Sequence[str] = tuple(MODELS),
    period: int = SEASON_LENGTH,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit each model's best form for each row of ``series``, which has a ``unique_id`` and a ``train`` array.

    Returns one row per series and model with a valid fit. Each row contains the ``form``, a ``seasonal`` flag, the
    ``parameters``, a ``converged`` flag, the selection ``criterion`` and ``score``, the number of ``candidates``
    evaluated, and ``mean`` and ``deviation`` arrays with the forecast and its standard deviation at each step.
    """
    if unknown := sorted(set(models) - set(MODELS)):
        raise ValueError(f"unknown models {unknown}; expected some of {sorted(MODELS)}")
    families = {name: MODELS[name] for name in models}

    def fit_block(key: tuple, rows: pa.Table) -> pa.Table:
        model, spec, width, _ = (scalar.as_py() for scalar in key)
        family = families[model]
        block = SeriesBlock.of(rows["train"].to_numpy(), width, period, horizon)
        return _fit_block(
            family,
            family.form(*json.loads(spec)),
            block,
            rows.select(["unique_id", "model", "spec"]),
        )

    def fit_candidates(candidates: DataFrame, n_fits: int) -> DataFrame:
        blocks = _assign_blocks(candidates).repartition(
            max(parallelism, math.ceil(n_fits / _FITS_PER_TASK)), *_BLOCK_KEY
        )
        fits = blocks.groupBy(*_BLOCK_KEY).applyInArrow(fit_block, _FITS_SCHEMA)
        fit_struct = F.struct(fits.columns[3:]).alias("best")
        return fits.select(
            "unique_id", "model", F.array("spec").alias("tried"), fit_struct
        )

    series, parallelism = (
        series.select("unique_id", "train"),
        series.sparkSession.sparkContext.defaultParallelism,
    )
    n_series = max(1, series.count())
    n_shards = math.ceil(n_series / _SERIES_PER_BLOCK)
    generate_candidates = partial(
        _generate_candidates, families=families, period=period
    )
    candidate_lists = series.repartition(
        max(n_shards, min(n_series, parallelism)), "unique_id"
    ).mapInPandas(generate_candidates, _CANDIDATES_SCHEMA)
    candidate_lists, metrics = materialize_with_metrics(
        candidate_lists, forms="nvl(sum(size(candidates)), 0)"
    )
    initial_candidates = candidate_lists.selectExpr(
        "unique_id", "train", "inline(candidates)"
    )
    best_fits, n_untried = _select_best_fits(
        fit_candidates(initial_candidates, metrics["forms"])
    )
    delete_materialized(candidate_lists)
    completed = []
    while n_untried:
        completed.append(best_fits.where("size(untried) = 0"))
        pending = best_fits.where("size(untried) > 0")
        next_candidates = pending.selectExpr(
            "unique_id", "model", "explode(untried) AS spec"
        ).join(series, "unique_id")
        best_fits, n_untried = _select_best_fits(
            fit_candidates(next_candidates, n_untried).unionByName(
                pending.drop("untried")
            )
        )
    valid_fits = union_all([*completed, best_fits]).where("best IS NOT NULL")
    return valid_fits.selectExpr(
        "unique_id", "model", "best.*", "bigint(size(tried)) AS candidates"
    ).drop("neighbours")


def explode_forecast_steps(best_fits: DataFrame, level: int = 90) -> DataFrame:
    """Explode forecasts into one row per ``step`` with ``yhat`` and the bounds ``lo_<level>`` and ``hi_<level>``."""
    margin_sql = f"{NormalDist().inv_cdf(0.5 + level / 200)!r}D * deviation[ahead]"
    return (
        best_fits.selectExpr("*", "posexplode(mean) AS (ahead, yhat)")
        .selectExpr(
            "*",
            "ahead + 1L AS step",
            f"yhat - {margin_sql} AS lo_{level}",
            f"yhat + {margin_sql} AS hi_{level}",
        )
        .drop("mean", "deviation", "ahead")
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Add ``width`` and ``shard`` columns, minimizing the shards per form because each block has fixed overhead."""
    with_width = candidates.selectExpr(
        "*", f"ceil(size(train) / {_WIDTH_STEP}) * {_WIDTH_STEP} AS width"
    )
    shard_counts = with_width.groupBy(*_SPEC_KEY).agg(
        F.expr(f"ceil(count(*) / {_SERIES_PER_BLOCK}) AS shards")
    )
    with_shard_counts = with_width.join(F.broadcast(shard_counts), list(_SPEC_KEY))
    return with_shard_counts.withColumn(
        "shard", F.expr("pmod(xxhash64(unique_id), shards)")
    ).drop("shards")


def _select_best_fits(fits: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the best fit and ``tried`` forms per series and model, and count the ``untried`` neighbours."""
    # Break ties by the shortest form name, which corresponds to the simplest form.
    sort_key = (
        "IF(best.score IS NULL, NULL, struct(best.score, length(best.form), best.form))"
    )
    agg_exprs = (
        f"min_by(best, {sort_key}) AS best",
        "flatten(collect_list(tried)) AS tried",
    )
    best_fits = fits.groupBy("unique_id", "model").agg(*map(F.expr, agg_exprs))
    untried = F.expr("array_except(nvl(best.neighbours, array()), tried)")
    materialized, metrics = materialize_with_metrics(
        best_fits.withColumn("untried", untried), forms="nvl(sum(size(untried)), 0)"
    )
    return materialized, metrics["forms"]


def _generate_candidates(
    batches: Iterator[pd.DataFrame], families: Mapping[str, ModelFamily], period: int
) -> Iterator[pd.DataFrame]:
    """Add a ``candidates`` column listing each series' forms to fit, each as a model name and a JSON spec."""

    @cache
    def serialize_candidate(model: str, form: Any) -> dict[str, str]:
        return {"model": model, "spec": json.dumps(form)}

    def list_candidates(y: np.ndarray) -> list[dict[str, str]]:
        # A constant series needs no search: each model's first (simplest) form fits it exactly.
        max_forms = 1 if np.ptp(y) == 0 else None
        return [
            serialize_candidate(model, form)
            for model, family in families.items()
            for form in family.forms(y, period)[:max_forms]
        ]

    for batch in batches:
        yield batch.assign(candidates=batch["train"].map(list_candidates))


def _fit_block(
    family: ModelFamily, form: Any, block: SeriesBlock, keys: pa.Table
) -> pa.Table:
    """Fit one form to a block. Series whose fit fails numerically get a null score."""
    with np.errstate(all="ignore"):
        result = family.fit(block, form)
        is_constant = ((block.y == block.y[:, :1]) | ~block.seen).all(
            axis=1, keepdims=True
        )
        mean = np.where(is_constant, block.y[:, :1], result.mean) * block.scale[:, None]
        stddev = np.where(is_constant, 0.0, result.deviation) * block.scale[:, None]
    is_valid = (np.isfinite(mean) & np.isfinite(stddev)).all(axis=1)
    lengths, length_idx = np.unique(block.n, return_inverse=True)
    neighbours_by_length = [
        family.neighbours(form, n, block.period) if family.neighbours else []
        for n in lengths.tolist()
    ]
    neighbour_specs = pa.array(
        [
            [json.dumps(neighbour) for neighbour in neighbours]
            for neighbours in [*neighbours_by_length, []]
        ],
        pa.list_(pa.string()),
    )

    def flatten_to_arrow(matrix: np.ndarray) -> tuple[pa.Array, pa.Array]:
        offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
        return offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)

    n_series = len(keys)
    param_names = list(result.parameters)
    offsets, values = flatten_to_arrow(
        np.reshape(list(result.parameters.values()), (len(param_names), n_series)).T
    )
    result_columns = {
        "form": pa.repeat(str(form), n_series),
        "seasonal": pa.repeat(form.seasonal, n_series),
        "parameters": pa.MapArray.from_arrays(
            offsets, pa.array(param_names * n_series, pa.string()), values
        ),
        "converged": result.converged,
        "criterion": pa.repeat(family.criterion, n_series),
        "score": pa.array(np.where(is_valid, result.score, np.nan), from_pandas=True),
        "mean": pa.ListArray.from_arrays(*flatten_to_arrow(mean)),
        "deviation": pa.ListArray.from_arrays(*flatten_to_arrow(stddev)),
        "neighbours": neighbour_specs.take(
            np.where(is_constant[:, 0], len(neighbours_by_length), length_idx)
        ),
    }
    return pa.table(dict(zip(keys.column_names, keys.columns)) | result_columns)
