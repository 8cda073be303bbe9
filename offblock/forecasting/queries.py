"""Time series and forecast queries, run with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.forecasting import classical, series
from offblock.forecasting.forecasts import Forecasts, reconcile_forecasts
from offblock.plans.queries import flights_monthly
from offblock.plans.silver import MONTHLY
from offblock.session import run_concurrently
from offblock.sources.inputs import read_input

_FORECAST_COLUMNS = ("yhat", "lo_90", "hi_90")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly flight count series at the national, airline, airport and route levels."""
    return series.monthly_series(read_input(spark, data_dir, "flights"))


def national_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total flights from October onward with all three models, flagging the best on the holdout quarter."""
    steps = Forecasts.fit(
        series.national_series(flights_monthly(spark, data_dir))
    ).steps()
    return steps.select(
        "model", "ds", "phase", "actual", *_FORECAST_COLUMNS, "mae", "is_best"
    )


def national_traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine monthly flight totals with all three forecasts and their prediction intervals for charting."""
    return (
        Forecasts.fit(series.national_series(flights_monthly(spark, data_dir)))
        .timeline()
        .drop("unique_id")
    )


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's departures from October onward, using its best model on the holdout quarter."""
    steps = Forecasts.fit(
        series.airport_series(read_input(spark, data_dir, "flights"))
    ).steps()
    return steps.filter("is_best").selectExpr(
        "unique_id AS origin_airport",
        "ds",
        "actual",
        "model",
        "mae",
        *_FORECAST_COLUMNS,
    )


def reconciled_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the airport forecasts so that they sum to the national forecast in each month."""
    flights = read_input(spark, data_dir, "flights")
    histories = series.airport_series(flights), series.national_series(
        MONTHLY.of(flights)
    )
    column_mapping = {
        "unique_id": "origin_airport",
        "total_model": "national_model",
        "total_yhat": "national_yhat",
    }
    return reconcile_forecasts(
        *run_concurrently(spark, Forecasts.fit, histories)
    ).withColumnsRenamed(column_mapping)


def forecast_ets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every traffic series nine months ahead using exponential smoothing."""
    return _forecast_with_model(spark, data_dir, "AutoETS")


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every traffic series nine months ahead using ARIMA."""
    return _forecast_with_model(spark, data_dir, "AutoARIMA")


def forecast_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every traffic series nine months ahead using the Theta method."""
    return _forecast_with_model(spark, data_dir, "AutoTheta")


def forecast_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models' forecasts side by side for each traffic series and identify the most accurate."""
    forecasts = Forecasts.fit(read_input(spark, data_dir, "traffic_history"))
    return forecasts.with_unfitted(forecasts.side_by_side(), step=0)


def forecast_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each model ranks best, its improvement over a naive forecast and its interval coverage."""
    return Forecasts.fit(read_input(spark, data_dir, "traffic_history")).accuracy()


def forecast_model_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected form, parameters and score for each model and traffic series."""
    forecasts = Forecasts.fit(read_input(spark, data_dir, "traffic_history"))
    return forecasts.with_unfitted(forecasts.details())


def forecast_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline methods on each traffic series as a benchmark for the models."""
    return classical.baseline_backtest(read_input(spark, data_dir, "traffic_history"))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each traffic series into trend, seasonal and remainder components."""
    return classical.seasonal_decomposition(
        read_input(spark, data_dir, "traffic_history")
    )


def _forecast_with_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    forecasts = Forecasts.fit(read_input(spark, data_dir, "traffic_history"), [model])
    return forecasts.with_unfitted(
        forecasts.steps().select(
            "unique_id", "step", "ds", "actual", *_FORECAST_COLUMNS
        ),
        step=0,
    )
