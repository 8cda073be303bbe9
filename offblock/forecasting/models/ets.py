"""Exponential smoothing in state space form (Hyndman, Koehler, Snyder and Grose, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np

from offblock.forecasting.models.fitting import (
    SeriesBlock,
    FitResult,
    ParameterSpec,
    ParameterValues,
    geometric_mean,
    minimize_squares,
    prediction_variance,
    move_time_axis_last,
)

# Minimum observations for the AICc to be defined, by trend type. Seasonal forms need one additional period.
_MIN_OBSERVATIONS = {"N": 5, "A": 7, "Ad": 8}


class Form(NamedTuple):
    """ETS model form. Each component is none (N), additive (A), additive damped (Ad) or multiplicative (M)."""

    error: str = "A"
    trend: str = "N"
    season: str = "N"

    def __str__(self) -> str:
        return f"ETS({self.error},{self.trend},{self.season})"

    @property
    def seasonal(self) -> bool:
        return self.season != "N"


def forms(y: np.ndarray, period: int) -> list[Form]:
    """Return the forms the series is long enough to fit, simplest first. Multiplicative forms require y > 0."""

    def is_admissible(form: Form) -> bool:
        if form.seasonal and not 1 < period <= len(y) // 2:
            return False
        # Additive errors with multiplicative seasonality have infinite forecast variance.
        is_stable = y.min() > 0 if form.error == "M" else form.season != "M"
        return (
            is_stable
            and len(y) >= _MIN_OBSERVATIONS[form.trend] + period * form.seasonal
        )

    candidates = map(Form._make, product("AM", _MIN_OBSERVATIONS, "NAM"))
    return [form for form in candidates if form == Form() or is_admissible(form)]


def fit(block: SeriesBlock, form: Form) -> FitResult:
    """Jointly estimate the smoothing weights and initial states by maximum likelihood."""
    param_specs = _build_parameter_specs(block, form)
    values, sse, converged = minimize_squares(
        block, param_specs, partial(_residuals, form=form)
    )

    extended = block.extended()
    weights = _smoothing_weights({name: value.T for name, value in values.items()})
    predictions = _predict(extended, values, form)[0]
    mean = block.future(predictions)
    is_relative = form.error == "M"
    errors = np.where(
        extended.seen,
        (extended.y - predictions) / (predictions if is_relative else 1),
        0,
    )
    sigma2 = prediction_variance((errors**2).sum(-1), block.n, len(param_specs))

    # psi[j - 1] is the effect on the forecast of a unit error j steps earlier.
    lags = np.arange(1, block.horizon + 1)
    trend_effect = weights["beta"] * np.cumsum(weights["phi"] ** lags, -1)
    psi = (
        weights["alpha"] + trend_effect + weights["gamma"] * (lags % block.period == 0)
    )
    variance = (
        sigma2[:, None]
        * (1 + np.cumsum(psi**2, -1) - psi**2)
        * (mean**2 if is_relative else 1)
    )
    parameters = {
        name: weight[:, 0] for name, weight in weights.items() if name in param_specs
    }
    return FitResult(
        block.aicc(sse, len(param_specs)),
        mean,
        np.sqrt(variance),
        parameters,
        converged,
    )


def _build_parameter_specs(block: SeriesBlock, form: Form) -> dict[str, ParameterSpec]:
    """Build the form's parameter specs, initializing the states from the first observations."""
    y = block.y
    season_length = block.period if form.seasonal else 1
    initial_mean = y[:, :season_length].mean(-1)
    slope = 0.0
    if form.trend != "N":
        slope = (
            (y[:, season_length : 2 * season_length].mean(-1) - initial_mean)
            / season_length
            if form.seasonal
            else (y[:, 6] - y[:, 0]) / 6
        )
    level = initial_mean - slope * (season_length + 1) / 2

    param_specs = {
        "alpha": ParameterSpec(0.2, 1e-4, 0.9999),
        "level": ParameterSpec(level),
    }
    if form.trend != "N":
        param_specs.update(beta=ParameterSpec(0.1, 1e-4, 1), slope=ParameterSpec(slope))
    if form.trend == "Ad":
        param_specs["phi"] = ParameterSpec(0.95, 0.8, 0.98)
    if form.seasonal:
        param_specs["gamma"] = ParameterSpec(0.05, 1e-4, 1)
    # The seasonal offsets sum to 0, so the last one is not a free parameter.
    for phase in range(season_length - 1):
        offset = y[:, phase] - level - slope * (phase + 1)
        param_specs[f"season{phase}"] = ParameterSpec(
            offset / initial_mean if form.season == "M" else offset
        )
    return param_specs


def _smoothing_weights(values: ParameterValues) -> ParameterValues:
    """Return the smoothing weights. Beta and gamma are fitted as fractions of their upper bounds, alpha and 1 - alpha."""
    alpha = values["alpha"]
    beta = values.get("beta", 0.0) * alpha
    gamma = values.get("gamma", 0.0) * (1 - alpha)
    return {"alpha": alpha, "beta": beta, "gamma": gamma, "phi": values.get("phi", 1.0)}


def _predict(block: SeriesBlock, values: ParameterValues, form: Form) -> np.ndarray:
    """Compute one-step-ahead predictions. Past the end of a series, states are propagated with zero error."""
    weights = _smoothing_weights(values)
    is_multiplicative = form.season == "M"
    has_trend = form.trend != "N"
    offsets = [value for name, value in values.items() if name.startswith("season")]
    seasons = [offset + is_multiplicative for offset in (*offsets, -sum(offsets))]
    level = values["level"].copy()
    slope = np.copy(values.get("slope", 0.0))
    min_length = block.n.min()
    predictions, (error, correction) = np.empty((block.width, *level.shape)), np.empty(
        (2, *level.shape)
    )
    for t, (actual, predicted) in enumerate(zip(block.y.T.copy(), predictions)):
        if form.trend == "Ad":
            slope *= weights["phi"]
        if has_trend:
            level += slope
        season = seasons[t % len(seasons)]
        (np.multiply if is_multiplicative else np.add)(level, season, out=predicted)

        np.subtract(actual, predicted, out=error)
        if t >= min_length:
            error *= t < block.n
        trend_error, season_error = (
            (error / season, error / level) if is_multiplicative else (error, error)
        )
        level += np.multiply(weights["alpha"], trend_error, out=correction)
        if has_trend:
            slope += np.multiply(weights["beta"], trend_error, out=correction)
        if form.seasonal:
            season += np.multiply(weights["gamma"], season_error, out=correction)
    return move_time_axis_last(predictions)


def _residuals(block: SeriesBlock, values: ParameterValues, form: Form) -> np.ndarray:
    predictions = _predict(block, values, form)
    padding_mask = ~block.seen
    errors = block.y - predictions
    errors[:, padding_mask] = 0
    if form.error == "M":
        # Scaling relative errors by the predictions' geometric mean reduces maximum likelihood to least squares.
        magnitude = np.abs(predictions, out=predictions)
        magnitude[:, padding_mask] = 1
        errors /= magnitude
        errors *= geometric_mean(magnitude, block)
    return errors
