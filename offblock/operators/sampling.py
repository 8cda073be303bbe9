"""Deterministic sampling and bootstrapping based on a seed and row values, independent of partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.hashing import GOLDEN_GAMMA, mix64


def bernoulli_sample(
    df: DataFrame, fraction: float, key: Sequence[str], seed: int = 0
) -> DataFrame:
    """Keep each row with probability ``fraction``. Rows with different ``key`` values are sampled independently."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(1 << 53)
    return df.where(uniform < fraction)


def bootstrap_mean(
    df: DataFrame,
    group_col: str,
    value_col: str,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n`` and ``mean``, with Poisson bootstrap ``std_err``, ``ci_low`` and ``ci_high``.

    Each resample gives every row a Poisson(1) weight, so a value that occurs k times has a Poisson(k) weight.
    Drawing weights per distinct value makes the cost of resampling independent of the row count.
    """
    histogram = (
        df.selectExpr(f"{group_col} AS key", f"{value_col} AS value")
        .where("value IS NOT NULL")
        .groupBy("key", "value")
        .count()
        .selectExpr("*", f"shiftrightunsigned(xxhash64({seed}, key, value), 1) AS seed")
    )
    schema = f"key {dict(df.dtypes)[group_col]}, resample int, n bigint, total double, least double, greatest double"
    # Clamp the mean so that floating-point error cannot push it outside the range of the input values.
    mean_sql = (
        "least(greatest(try_divide(sum(total), sum(n)), min(least)), max(greatest))"
    )
    means = (
        histogram.mapInPandas(
            partial(_compute_resample_sums, resamples=resamples), schema
        )
        .groupBy("key", "resample")
        .agg(F.expr("sum(n) AS n"), F.expr(f"{mean_sql} AS mean"))
        .where("n > 0")
    )
    resample_mean = F.expr("IF(resample > 0, mean, NULL)")
    return means.groupBy(F.col("key").alias(group_col)).agg(
        F.min_by("n", "resample").alias("n"),
        F.min_by("mean", "resample").alias("mean"),
        F.stddev_samp(resample_mean).alias("std_err"),
        F.greatest(
            F.percentile(resample_mean, (1 - confidence) / 2), F.min(resample_mean)
        ).alias("ci_low"),
        F.least(
            F.percentile(resample_mean, (1 + confidence) / 2), F.max(resample_mean)
        ).alias("ci_high"),
    )


def _compute_resample_sums(
    batches: Iterator[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield partial aggregates per key and resample for each histogram batch. Resample 0 is the original data."""
    for batch in batches:
        counts = batch["count"].to_numpy()
        weights = np.column_stack(
            [
                counts,
                _draw_poisson(
                    counts, _draw_uniform(batch["seed"].to_numpy(), resamples)
                ),
            ]
        )
        for key, group_pdf in batch.reset_index(drop=True).groupby("key", dropna=False):
            group_weights = weights[group_pdf.index]
            values = group_pdf["value"].to_numpy()
            yield pd.DataFrame(
                {
                    "key": key,
                    "resample": np.arange(resamples + 1),
                    "n": group_weights.sum(axis=0),
                    "total": values @ group_weights,
                    "least": values.min(),
                    "greatest": values.max(),
                }
            )


def _draw_uniform(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Return the first ``num_draws`` values of each seed's SplitMix64 sequence, scaled to [0, 1)."""
    states = (
        seeds.astype(np.uint64)[:, None]
        + np.arange(1, num_draws + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (mix64(states) >> 11) / float(1 << 53)


def _draw_poisson(means: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Convert each row of uniform draws to Poisson counts by inverse transform sampling, with one CDF per mean."""
    draws = np.empty(uniform.shape, np.int64)
    for mean in np.unique(means):
        half_width = 9 * math.isqrt(mean) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        cdf = np.cumsum(np.exp(np.cumsum(np.log(mean / np.maximum(support, 1)))))
        draws[means == mean] = support[
            np.searchsorted(cdf / cdf[-1], uniform[means == mean])
        ]
    return draws
