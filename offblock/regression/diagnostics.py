"""Residual diagnostics that check the assumptions behind a regression's standard errors, as tables ready to plot."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.distributions import normal_quantile
from offblock.operators.ordering import partition_into_slices, with_position
from offblock.regression.delay_model import Regression, zero_negligible_p_value
from offblock.sources.results import create_result_df

_DIAGNOSTICS_SCHEMA = """n bigint, skew double, kurtosis double, jarque_bera double, jarque_bera_p double, omnibus double,
    omnibus_p double, durbin_watson double"""


def residual_diagnostics(
    regression: Regression, row_id: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return one row with residual skewness, kurtosis, two normality tests and Durbin-Watson in ``row_id`` order."""
    rows = []
    if regression.fit and not regression.fit.residual_squares:
        rows.append({"n": regression.fit.n})
    elif regression.fit:
        row = _compute_residual_stats(regression, row_id)
        for name, normality_test in {
            "jarque_bera": jarque_bera,
            "omnibus": omnibus,
        }.items():
            row[name] = normality_test(row["n"], row["skew"], row["kurtosis"])
            if row[name] is not None:
                row[f"{name}_p"] = zero_negligible_p_value(math.exp(-row[name] / 2))
        rows.append(row)
    return create_result_df(regression.rows.sparkSession, rows, _DIAGNOSTICS_SCHEMA)


def residual_qq(
    regression: Regression, row_id: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return Q-Q plot points that pair the sorted, standardized residuals with theoretical normal quantiles."""
    n, std_dev = (regression.fit.n, regression.fit.rmse) if regression.fit else (0, 0.0)
    ranked_df = with_position(
        regression.scored().select("residual", *row_id), ["residual", *row_id], rows=n
    )
    # With an intercept the residuals have mean zero, which makes the RMSE their standard deviation.
    return ranked_df.select(
        "position",
        F.try_divide("residual", F.lit(std_dev)).alias("sample_quantile"),
        normal_quantile("position", f"{n + 1} - position").alias("normal_quantile"),
    )


def residuals_by_prediction(
    regression: Regression, band_minutes: int = 10
) -> DataFrame:
    """Aggregate actual values and residuals by prediction bucket, as an alternative to two scatter plots."""
    band_start = F.floor(F.col("predicted") / band_minutes) * band_minutes
    return (
        regression.scored()
        .groupBy(band_start.alias("band_start"))
        .agg(
            F.count("*").alias("flights"),
            F.avg("predicted").alias("avg_predicted"),
            F.avg(regression.label).alias("avg_actual"),
            F.expr("sqrt(avg(residual * residual)) AS rmse"),
            F.min("residual").alias("min_residual"),
            F.max("residual").alias("max_residual"),
        )
    )


def jarque_bera(n: int, skew: float, kurtosis: float) -> float:
    return n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)


def omnibus(n: int, skew: float, kurtosis: float) -> float | None:
    """Return the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990), or None if it is undefined."""
    kurtosis_score = _kurtosis_z_score(n, kurtosis) if n >= 8 else None
    return (
        None
        if kurtosis_score is None
        else _skew_z_score(n, skew) ** 2 + kurtosis_score**2
    )


def _compute_residual_stats(
    regression: Regression, row_id: Sequence[str]
) -> dict[str, float]:
    """Compute the residual count, skewness, kurtosis and Durbin-Watson statistic from partial aggregates.

    Powers and squared successive differences are summed per slice. Differences across slice boundaries need only
    the first and last residual of each slice.
    """
    # With an intercept the residuals have mean zero, so the sums give central moments. Scaling keeps values near 1.
    residuals_df = regression.scored().select(
        *row_id, (F.col("residual") / regression.fit.rmse).alias("r")
    )
    residual_diff = F.col("r") - F.lag("r").over(
        Window.partitionBy("_slice").orderBy(*row_id)
    )
    power_sums = (
        "count(*) AS n",
        "sum(r * r) AS r2",
        "sum(r * r * r) AS r3",
        "sum(r * r * r * r) AS r4",
    )
    slice_stats_df = (
        partition_into_slices(residuals_df, row_id, regression.fit.n)
        .withColumn("step", residual_diff)
        .groupBy("_slice")
        .agg(
            *map(F.expr, power_sums),
            F.expr("sum(step * step) AS steps"),
            F.min_by("r", F.struct(*row_id)).alias("first"),
            F.max_by("r", F.struct(*row_id)).alias("last"),
        )
        .withColumn(
            "entry", F.col("first") - F.lag("last").over(Window.orderBy("_slice"))
        )
    )
    stats_df = slice_stats_df.selectExpr(
        "sum(n) AS n",
        "sqrt(sum(n)) * sum(r3) / pow(sum(r2), 1.5) AS skew",
        "sum(n) * sum(r4) / pow(sum(r2), 2) AS kurtosis",
        "(nvl(sum(steps), 0) + nvl(sum(entry * entry), 0)) / sum(r2) AS durbin_watson",
    )
    return stats_df.first().asDict()


def _skew_z_score(n: int, skew: float) -> float:
    """Convert skewness to a z-score using D'Agostino's transformation."""
    # Subtract in integer arithmetic to preserve precision, since the excess approaches zero for large n.
    scale = (n - 2) * (n + 5) * (n + 7) * (n + 9)
    excess = 3 * ((n * n + 27 * n - 70) * (n + 1) * (n + 3) - scale) / scale
    w2_minus_1 = 2 * excess / (math.sqrt(4 + 2 * excess) + 2)
    standardized = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    return math.asinh(standardized * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_z_score(n: int, kurtosis: float) -> float | None:
    """Convert kurtosis to a z-score using the Anscombe-Glynn transformation."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    kurtosis_skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    divisor = 1 + standardized * math.sqrt(2 / (dof - 4))
    return (
        (1 - 2 / (9 * dof) - math.cbrt((1 - 2 / dof) / divisor))
        / math.sqrt(2 / (9 * dof))
        if divisor
        else None
    )
