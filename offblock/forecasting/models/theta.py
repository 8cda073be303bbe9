"""The standard, optimized and dynamic Theta models (Fiorucci, Pellegrini, Louzada, Petropoulos and Koehler, 2016)."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np

from offblock.forecasting.models.fitting import (
    PERFECT_FIT_TOLERANCE,
    SeriesBlock,
    FitResult,
    ParameterSpec,
    ParameterValues,
    is_flat,
    minimize_squares,
    moving_trend,
    seasonal_means,
    prediction_variance,
    move_time_axis_last,
)

# Normal critical value for the 90% test of autocorrelation at the seasonal lag.
_SEASONALITY_CRITICAL_VALUE = 1.645
# Trend weight, 1 - 1/theta, of the standard model (theta = 2).
_DEFAULT_TREND_WEIGHT = 0.5


class Form(NamedTuple):
    """Theta model form. Dynamic forms refit the trend at every time step, and optimized forms estimate theta."""

    dynamic: bool = False
    optimized: bool = False
    season: str | None = None

    def __str__(self) -> str:
        variant = ("dynamic " if self.dynamic else "") + (
            "optimized" if self.optimized else "standard"
        )
        return (
            f"Theta({variant}, {self.season} season)"
            if self.seasonal
            else f"Theta({variant})"
        )

    @property
    def seasonal(self) -> bool:
        return self.season is not None


def forms(y: np.ndarray, period: int) -> list[Form]:
    """Return the four Theta variants, with seasonal adjustment if seasonality is detected."""
    season = (
        ("multiplicative" if y.min() > 0 else "additive")
        if _has_seasonality(y, period)
        else None
    )
    return [
        Form(dynamic, optimized, season)
        for dynamic in (False, True)
        for optimized in (False, True)
    ]


def fit(block: SeriesBlock, form: Form) -> FitResult:
    """Fit a smoothed level plus a weighted linear trend by minimizing the squared one-step-ahead errors."""
    extended = block.extended()
    factor, offset = _seasonal_components(extended, form)
    adjusted = extended._replace(y=(extended.y - offset) / factor * extended.seen)

    param_specs = {
        "level": ParameterSpec(adjusted.y[:, 0] / 2),
        "alpha": ParameterSpec(0.5, 0.1, 0.99),
    }
    if form.optimized:
        param_specs["share"] = ParameterSpec(_DEFAULT_TREND_WEIGHT, 0, 0.9999)
    values, _, converged = minimize_squares(
        adjusted, param_specs, partial(_residuals, form=form)
    )

    predictions = _predict(adjusted, values, form)[0]
    mask = _scoring_mask(adjusted)
    sse = ((adjusted.y - predictions) ** 2 * mask).sum(-1)
    n_obs = mask.sum(-1)
    sigma2 = prediction_variance(
        sse, n_obs, len(param_specs) + (block.period - 1 if form.seasonal else 0)
    )
    stddev = np.sqrt(
        sigma2[:, None] * (1 + np.arange(block.horizon) * values["alpha"].T ** 2)
    ) * block.future(factor)
    trend_weight = (
        values["share"][0]
        if form.optimized
        else np.full(len(n_obs), _DEFAULT_TREND_WEIGHT)
    )
    parameters = {"alpha": values["alpha"][0], "theta": 1 / (1 - trend_weight)}
    score = np.maximum(sse / n_obs, PERFECT_FIT_TOLERANCE) * block.scale**2
    return FitResult(
        score,
        block.future(predictions * factor + offset),
        stddev,
        parameters,
        converged,
    )


def _has_seasonality(y: np.ndarray, period: int) -> bool:
    """Test for seasonal autocorrelation after detrending, since a trend can mimic or mask seasonality."""
    if not 1 < period <= len(y) // 2:
        return False
    detrended = y - moving_trend(y, period)
    if is_flat(detrended, y):
        return False
    centred = detrended - detrended.mean()
    acf = np.correlate(centred, centred, "full")[len(y) : len(y) + period] / (
        centred @ centred
    )
    standard_error = np.sqrt((1 + 2 * (acf[:-1] ** 2).sum()) / len(y))
    return (
        acf[-1] * len(y) / (len(y) - period)
        > _SEASONALITY_CRITICAL_VALUE * standard_error
    )


def _seasonal_components(
    block: SeriesBlock, form: Form
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the seasonal factor and offset at each time step by classical decomposition."""
    factor = np.ones_like(block.y)
    offset = np.zeros_like(block.y)
    for row, n_obs in enumerate(block.n if form.seasonal else ()):
        y = block.y[row, :n_obs]
        trend = moving_trend(y, block.period)
        if form.season == "multiplicative":
            seasonal_indices = seasonal_means(y / trend.clip(y.min()), block.period)
            factor[row] = np.resize(
                seasonal_indices / seasonal_indices.mean(), block.width
            )
        else:
            seasonal_indices = seasonal_means(y - trend, block.period)
            offset[row] = np.resize(
                seasonal_indices - seasonal_indices.mean(), block.width
            )
    return factor, offset


def _predict(block: SeriesBlock, values: ParameterValues, form: Form) -> np.ndarray:
    """Compute one-step-ahead predictions. Past the end of a series, predictions are fed back as observations."""
    level = values["level"]
    alpha = values["alpha"]
    trend_weight = values.get("share", _DEFAULT_TREND_WEIGHT)
    n, time = block.n, np.arange(1, block.width + 1)
    mean = slope = 0.0
    if not form.dynamic:
        mean = block.y.sum(-1) / n
        slope = (
            ((time - (n[:, None] + 1) / 2) * block.y).sum(-1)
            * 12
            / np.maximum(n**3 - n, 1)
        )

    predictions = np.empty((block.width, *level.shape))
    decay = 1.0
    decay_factor = 1 - alpha
    min_length = n.min()
    for t, actual, predicted in zip(time.tolist(), block.y.T.copy(), predictions):
        intercept = mean - slope * (t if form.dynamic else n + 1) / 2
        next_decay = decay * decay_factor
        np.add(
            level,
            trend_weight * (decay * intercept + (1 - next_decay) / alpha * slope),
            out=predicted,
        )
        y_t = actual if t <= min_length else np.where(t <= n, actual, predicted)
        level = level + alpha * (y_t - level)
        decay = next_decay
        if form.dynamic:
            delta = y_t - mean
            slope = ((t - 2) * slope + 6 / t * delta) / (t + 1) if t > 1 else 0.0
            mean = mean + delta / t
    return move_time_axis_last(predictions)


def _scoring_mask(block: SeriesBlock) -> np.ndarray:
    """Return a mask of the observations used to compare variants. A dynamic trend needs the first two as warm-up."""
    return block.seen & (np.arange(block.width) >= np.minimum(2, block.n[:, None] - 1))


def _residuals(block: SeriesBlock, values: ParameterValues, form: Form) -> np.ndarray:
    mask = _scoring_mask(block) if form.dynamic else block.seen
    return (block.y - _predict(block, values, form)) * mask
