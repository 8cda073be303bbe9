"""The standard analysis of a populated lake: eight reports, the delay regression and the traffic forecast."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from offblock.forecasting.forecasts import Forecasts
from offblock.forecasting.series import national_series
from offblock.plans.bronze import with_record_ids
from offblock.plans.gold import GOLD_TABLE
from offblock.plans.silver import MONTHLY
from offblock.regression import diagnostics
from offblock.regression.gold_study import STORAGE_ORDER_COLUMNS, fit_on_gold
from offblock.reports import rankings, trends
from offblock.sources.lake import Lake


def questions(
    flights: DataFrame, row_id: str = "record_id"
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the reports that need only ``flights``, which can also be a relational table keyed by ``flight_id``."""
    yield "flight_count", trends.flight_count(flights)
    yield "top_routes", rankings.top_routes(flights)
    yield "top_cancellation_rates", rankings.top_cancellation_rates(flights)
    yield "cancellations_by_reason", rankings.cancellations_by_reason(flights)
    yield "monthly_departure_delay", trends.monthly_departure_delay(flights)
    yield "top_weather_airports", rankings.top_weather_airports(flights)
    yield "worst_arrival_per_airline", rankings.worst_arrival_per_airline(
        flights, row_id
    ).orderBy("airline", row_id)
    yield "first_departures", rankings.first_departures(flights, row_id=row_id)


def run_study(
    lake: Lake, sample: float = 1.0, gold_table: str = GOLD_TABLE
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each result as ``(name, DataFrame)``. ``sample`` is the fraction of flights used for the regression."""
    flights = with_record_ids(lake.bronze("flights").read())
    monthly = lake.silver(MONTHLY.name).read()
    yield from questions(flights)
    yield "month_over_month", trends.month_over_month(monthly)

    regression = fit_on_gold(lake, gold_table, sample)
    yield "regression_coefficients", regression.coefficients()
    yield "regression_fit_summary", regression.summary()
    yield "regression_collinearity", regression.collinearity()
    yield "residual_diagnostics", diagnostics.residual_diagnostics(
        regression, STORAGE_ORDER_COLUMNS
    )
    yield "residuals_by_prediction", diagnostics.residuals_by_prediction(
        regression
    ).orderBy("band_start")
    yield "residual_qq", diagnostics.residual_qq(regression, STORAGE_ORDER_COLUMNS)

    forecasts = Forecasts.fit(national_series(monthly))
    yield "traffic_forecast", forecasts.timeline().orderBy("ds")
    yield "forecast_accuracy", forecasts.accuracy().orderBy("mae", "model")
