"""Classical time series methods that need no model search, implemented with window functions over each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.forecasting.series import resample_monthly
from offblock.functions.times import month_number

# Errors that differ by less than this are rounding noise.
_EPSILON = 1e-9

# Baseline forecasts, sorted by name. Each expression predicts `step` months ahead from an origin with value `y`.
_BASELINES = {
    "drift": "y + step * slope",
    "mean": "mean",
    "naive": "y",
    "seasonal_naive": "year_before",
}


def baseline_backtest(history_df: DataFrame, horizon: int = 3) -> DataFrame:
    """Run a rolling-origin backtest of four baseline forecasts on each series, up to ``horizon`` months ahead.

    All four are scored on the same cases: those where both the target month and the month a year earlier have a value.
    Ties for ``is_best`` are broken by model name.
    """
    expanding_window = _series_window().rangeBetween(Window.unboundedPreceding, 0)
    slope = F.try_divide(
        F.col("y") - F.first("y").over(expanding_window),
        F.col("t") - F.min("t").over(expanding_window),
    )
    targets = [
        F.struct(
            F.lit(step).alias("step"),
            _point_at_offset(step).alias("target"),
            _point_at_offset(step - 12).alias("year_before"),
        )
        for step in range(1, horizon + 1)
    ]
    cases_df = (
        _prepare_monthly_points(history_df)
        .withColumns(
            {
                "mean": F.avg("y").over(expanding_window),
                "slope": slope,
                "targets": F.array(*targets),
            }
        )
        .selectExpr("*", "inline(targets)")
        .filter("target IS NOT NULL AND year_before IS NOT NULL")
    )
    mae_exprs = {
        name: f"avg(abs(target - ({forecast})))"
        for name, forecast in _BASELINES.items()
    }
    score_exprs = (
        f"struct('{name}' AS model, IF({mae} < {_EPSILON}, 0, {mae}) AS mae)"
        for name, mae in mae_exprs.items()
    )
    best_model_expr = f"filter(scores, score -> score.mae <= array_min(scores.mae) + {_EPSILON})[0].model"
    return (
        cases_df.groupBy("unique_id")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr(f"array({', '.join(score_exprs)}) AS scores"),
        )
        .selectExpr(
            "unique_id", "cases", "inline(scores)", f"{best_model_expr} AS best"
        )
        .selectExpr("unique_id", "model", "cases", "mae", "model = best AS is_best")
    )


def seasonal_decomposition(history_df: DataFrame) -> DataFrame:
    """Decompose each series into a centred twelve-month ``trend``, a fixed yearly ``seasonal`` and a ``remainder``."""
    centred_window = _series_window().rangeBetween(-6, 6)
    weighted_sum = (
        F.sum("y").over(centred_window)
        - (_point_at_offset(-6) + _point_at_offset(6)) / 2
    )
    trend = F.when(F.count("y").over(centred_window) == 13, weighted_sum / 12)
    series_window = Window.partitionBy("unique_id")
    month_window = Window.partitionBy("unique_id", F.month("ds"))
    # Use only the first row for each month of the year, so that each counts once in the series average.
    monthly_effect = F.when(F.col("t") == F.col("first_t"), F.col("effect"))
    return (
        _prepare_monthly_points(history_df)
        .withColumn("trend", trend)
        .withColumns(
            {
                "effect": F.avg(F.expr("y - trend")).over(month_window),
                "first_t": F.min("t").over(month_window),
            }
        )
        .withColumn(
            "seasonal",
            F.when(
                F.count(monthly_effect).over(series_window) == 12,
                F.col("effect") - F.avg(monthly_effect).over(series_window),
            ),
        )
        .selectExpr(
            "unique_id",
            "ds",
            "y",
            "trend",
            "seasonal",
            "y - trend - seasonal AS remainder",
        )
    )


def _prepare_monthly_points(history_df: DataFrame) -> DataFrame:
    return resample_monthly(history_df.filter("y IS NOT NULL")).withColumn(
        "t", month_number("ds")
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy("unique_id").orderBy("t")


def _point_at_offset(months: int) -> Column:
    """Return the series value at an offset of ``months`` calendar months, or null if that month is missing."""
    return F.max("y").over(_series_window().rangeBetween(months, months))
