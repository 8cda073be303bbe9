"""Forecasts evaluated on a holdout period.

Each model is fitted once, on the training months only. Its first steps are scored against the holdout values and
its remaining steps forecast future months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.forecasting.search import (
    HORIZON,
    MODELS,
    SEASON_LENGTH,
    explode_forecast_steps,
    select_models,
)
from offblock.forecasting.series import TEST_MONTHS, train_test_split
from offblock.operators.joins import join_lookup
from offblock.sources.scratch import materialize, temporary_steps


@dataclass(frozen=True)
class Forecasts:
    """Selected models for many series. ``series`` is the train/test split; ``models`` has one row per fitted model."""

    series: DataFrame
    models: DataFrame
    names: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        models: Sequence[str] = tuple(MODELS),
        period: int = SEASON_LENGTH,
        horizon: int = HORIZON,
        test_months: int = TEST_MONTHS,
    ) -> Forecasts:
        """Fit every valid series in ``history_df`` and add each model's holdout ``mae`` and an ``is_best`` flag.

        The results are materialized, so the other methods can be called repeatedly without refitting.
        """
        if test_months > horizon:
            raise ValueError("the horizon must cover the withheld months")
        series_df = materialize(train_test_split(history_df, test_months))
        valid_df = series_df.filter("status = 'ok'")
        context_df = valid_df.selectExpr(
            "unique_id",
            "last_trained",
            "test",
            "bigint(size(train)) AS points",
            "element_at(train, -1) AS last_point",
        )
        abs_errors_expr = (
            "transform(test, (actual, ahead) -> abs(actual - mean[ahead]))"
        )
        mae = F.expr(
            f"try_divide(aggregate({abs_errors_expr}, 0D, (total, error) -> total + error), size(test))"
        )
        is_best = (
            F.row_number().over(Window.partitionBy("unique_id").orderBy("mae", "model"))
            == 1
        )
        with temporary_steps(history_df.sparkSession) as materialize_result:
            selected_df = select_models(valid_df, models, period, horizon).join(
                context_df, "unique_id"
            )
            return cls(
                series_df,
                materialize_result(
                    selected_df.withColumn("mae", mae).withColumn("is_best", is_best)
                ),
                tuple(models),
            )

    def steps(self, level: int = 90) -> DataFrame:
        """Return one row per fitted series, model and step, with its month, ``phase``, ``actual`` and forecast."""
        forecast_cols = ("yhat", f"lo_{level}", f"hi_{level}")
        steps_df = self._dated_steps(level)
        return steps_df.select(
            "unique_id",
            "model",
            "step",
            "ds",
            "phase",
            "actual",
            *forecast_cols,
            "mae",
            "is_best",
        )

    def side_by_side(self, level: int = 90) -> DataFrame:
        """Pivot to one row per fitted series and step, with each model's forecast and interval, and the best model."""
        suffixes = {
            "yhat": "",
            f"lo_{level}": f"_lo_{level}",
            f"hi_{level}": f"_hi_{level}",
        }
        pivot_cols = [
            F.expr(
                f"max(IF(model = '{name}', {value_col}, NULL)) AS {name.removeprefix('Auto').lower()}{suffix}"
            )
            for name in self.names
            for value_col, suffix in suffixes.items()
        ]
        best_model_cols = [
            F.expr("max(IF(is_best, model, NULL)) AS best_model"),
            F.expr("min(mae) AS best_mae"),
        ]
        return (
            self.steps(level)
            .groupBy("unique_id", "step", "ds", "actual")
            .agg(*pivot_cols, *best_model_cols)
        )

    def timeline(self, level: int = 90) -> DataFrame:
        """Return every month of each fitted series with its ``phase``, actual value and all forecasts, for plotting."""
        exploded_df = self.series.selectExpr(
            "*", "posexplode(train) AS (place, actual)"
        )
        month_expr = "add_months(last_trained, place + 1 - size(train))"
        train_df = exploded_df.selectExpr(
            "unique_id", f"{month_expr} AS ds", "'train' AS phase", "actual"
        )
        forecast_df = self.side_by_side(level).withColumn(
            "phase", F.expr("IF(actual IS NULL, 'future', 'test')")
        )
        return train_df.unionByName(forecast_df.drop("step"), allowMissingColumns=True)

    def accuracy(self, level: int = 90) -> DataFrame:
        """Compute each model's holdout accuracy metrics across all series.

        ``error_vs_naive`` is its total absolute error relative to repeating the last training value. ``coverage_pct``
        is the percentage of holdout values within its prediction interval, which should be close to ``level``.
        """
        holdout_df = self._dated_steps(level).filter("phase = 'test'")
        return holdout_df.groupBy("model").agg(
            F.expr("count_if(step = 1) AS series"),
            F.expr("count_if(step = 1 AND is_best) AS wins"),
            F.expr("avg(abs(actual - yhat)) AS mae"),
            F.expr(
                "try_divide(sum(abs(actual - yhat)), sum(abs(actual - last_point))) AS error_vs_naive"
            ),
            F.expr(
                f"100D * count_if(actual BETWEEN lo_{level} AND hi_{level}) / count(*) AS coverage_pct"
            ),
        )

    def details(self) -> DataFrame:
        """Return the selected specification for each model and fitted series; ``parameters`` is a JSON object."""
        selection_cols = (
            "form",
            "seasonal",
            "to_json(parameters) AS parameters",
            "converged",
            "criterion",
            "score",
        )
        return self.models.selectExpr(
            "unique_id",
            "model",
            "points",
            *selection_cols,
            "candidates",
            "mae",
            "is_best",
        )

    def with_unfitted(self, fitted_df: DataFrame, **fill_values: object) -> DataFrame:
        """Add a ``status`` column to ``fitted_df`` and append one row for each series that could not be fitted.

        A series for which every candidate specification failed numerically has the status ``failed``.
        """
        unfitted_df = self.series.join(self.models, "unique_id", "left_anti").replace(
            "ok", "failed", "status"
        )
        unfitted_df = unfitted_df.select(
            "unique_id",
            *(F.lit(value).alias(name) for name, value in fill_values.items()),
            "status",
        )
        return unfitted_df.unionByName(
            fitted_df.withColumn("status", F.lit("ok")), allowMissingColumns=True
        )

    def _dated_steps(self, level: int) -> DataFrame:
        return explode_forecast_steps(self.models, level).selectExpr(
            "*",
            "add_months(last_trained, int(step)) AS ds",
            "IF(step <= size(test), 'test', 'future') AS phase",
            "get(test, int(step) - 1) AS actual",
        )


def reconcile_forecasts(components: Forecasts, total: Forecasts) -> DataFrame:
    """Scale the best forecasts of ``components`` to sum each month to the best forecast of the single ``total`` series.

    Negative forecasts are clipped to 0. If all components are 0 in a month, the total is split equally among them.
    """
    base_df = (
        components.steps()
        .filter("is_best")
        .selectExpr("unique_id", "ds", "actual", "model", "yhat AS base_yhat")
    )
    monthly_sums_df = base_df.groupBy("ds").agg(
        F.expr("sum(greatest(base_yhat, 0)) AS base_total"), F.expr("count(*) AS parts")
    )
    total_df = (
        total.steps()
        .filter("is_best")
        .selectExpr("ds", "model AS total_model", "yhat AS total_yhat")
    )
    share_expr = "coalesce(try_divide(greatest(base_yhat, 0), base_total), 1 / parts)"
    joined_df = join_lookup(
        base_df,
        monthly_sums_df.join(total_df, "ds"),
        ["ds"],
        "inner",
        spread_by=["unique_id"],
    )
    return joined_df.selectExpr(
        *base_df.columns,
        "total_model",
        "total_yhat",
        f"greatest(total_yhat, 0) * {share_expr} AS yhat",
    )
