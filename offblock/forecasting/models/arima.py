"""Seasonal ARIMA with differencing chosen by tests (Hyndman and Khandakar, 2008), fitted by Gaussian likelihood."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np

from offblock.forecasting.models.fitting import (
    SeriesBlock,
    FitResult,
    ParameterSpec,
    ParameterValues,
    geometric_mean,
    is_flat,
    minimize_squares,
    moving_trend,
    seasonal_means,
    move_time_axis_last,
    empty_aligned,
)

# The 5% critical value of the KPSS level test, and the seasonal strength above which seasonal differencing is applied.
_KPSS_CRITICAL = 0.463
_SEASONAL_STRENGTH_THRESHOLD = 0.64

# Initial (ar, ma, sar, sma) orders for the search: all low orders, plus those of the stepwise algorithm.
_INITIAL_ORDERS = [
    *(
        orders
        for orders in product(range(3), range(3), range(2), range(2))
        if sum(orders) <= 3
    ),
    (2, 2, 0, 0),
    (2, 2, 1, 1),
]

# The four lag polynomials are parameterized by their partial autocorrelations, starting from these values. Within
# the bound, every trial is stationary and invertible.
_INITIAL_PARAMS = {"ar": 0.1, "ma": 0.2, "sar": 0.1, "sma": 0.5}
_PARAM_BOUND = 0.99

_TRIAL_BATCH_SIZE = 640
_FORECAST_BATCH_SIZE = 256
_SPECTRA_PER_TILE, _TILES_AT_ONCE = 24, 6


class ModelSpec(NamedTuple):
    """A seasonal ARIMA specification: lag polynomial orders, differencing orders and whether to fit a constant."""

    ar: int = 0
    differences: int = 0
    ma: int = 0
    sar: int = 0
    seasonal_differences: int = 0
    sma: int = 0
    constant: bool = False

    def __str__(self) -> str:
        seasonal_order = (
            f"({self.sar},{self.seasonal_differences},{self.sma})"
            if self.seasonal
            else ""
        )
        constant_suffix = f" with {self.constant_name}" if self.constant else ""
        return f"ARIMA({self.ar},{self.differences},{self.ma}){seasonal_order}{constant_suffix}"

    @property
    def seasonal(self) -> bool:
        return bool(self.sar or self.seasonal_differences or self.sma)

    @property
    def constant_name(self) -> str:
        return "drift" if self.differences or self.seasonal_differences else "mean"


def forms(y: np.ndarray, period: int) -> list[ModelSpec]:
    """Select the differencing orders and return the feasible initial specifications, with and without a constant."""
    has_two_seasons = 1 < period <= len(y) // 2
    seasonal_differences = int(
        has_two_seasons and _seasonal_strength(y, period) > _SEASONAL_STRENGTH_THRESHOLD
    )
    y_diff = y[period:] - y[:-period] if seasonal_differences else y
    differences = 0
    max_differences = 2 - seasonal_differences
    while (
        differences < max_differences
        and len(y_diff) > 3
        and not is_flat(y_diff, y)
        and _kpss(y_diff) > _KPSS_CRITICAL
    ):
        y_diff = np.diff(y_diff)
        differences = differences + 1
    return list(_initial_specs(differences, seasonal_differences, len(y), period))


def neighbours(form: ModelSpec, points: int, period: int) -> list[ModelSpec]:
    """Return the specifications adjacent to ``form`` in the stepwise search. Only series length limits their orders."""
    order_deltas = list(product((-1, 0, 1), repeat=2))
    candidates = [
        *(form._replace(ar=form.ar + ar, ma=form.ma + ma) for ar, ma in order_deltas),
        *(
            form._replace(sar=form.sar + sar, sma=form.sma + sma)
            for sar, sma in order_deltas
        ),
        form._replace(constant=not form.constant),
    ]
    return [
        candidate
        for candidate in candidates
        if candidate != form and _is_feasible(candidate, points, period)
    ]


def fit(block: SeriesBlock, form: ModelSpec) -> FitResult:
    """Fit a stationary process to the differenced series, forecast it and invert the differencing."""
    extended, diff_matrix = block.extended(), np.eye(block.width + block.horizon)
    for lag in [block.period] * form.seasonal_differences + [1] * form.differences:
        extended = extended._replace(
            y=extended.y[:, lag:] - extended.y[:, :-lag], n=extended.n - lag
        )
        diff_matrix = diff_matrix[lag:] - diff_matrix[:-lag]
    observed = extended._replace(y=extended.y[:, : -block.horizon])

    param_specs = {
        f"{name}{lag}": ParameterSpec(initial_value, -_PARAM_BOUND, _PARAM_BOUND)
        for name, initial_value in _INITIAL_PARAMS.items()
        for lag in range(1, getattr(form, name) + 1)
    }
    if form.constant:
        param_specs["constant"] = ParameterSpec(
            (observed.y * observed.seen).sum(-1) / observed.n
        )
    values, sse, converged = minimize_squares(
        observed, param_specs, _residuals, _TRIAL_BATCH_SIZE
    )

    # A unit root indicates the wrong differencing order, except in "sma", where deterministic seasonality causes one.
    score = observed.aicc(sse, len(param_specs))
    for name in values.keys() - {"sma1", "constant"}:
        score[np.abs(values[name][0]) >= _PARAM_BOUND] = np.inf
    integration_matrix = np.linalg.inv(diff_matrix[-block.horizon :, -block.horizon :])
    forecasts = [
        _forecast(
            extended.take(rows),
            {name: value[:, rows] for name, value in values.items()},
            integration_matrix,
        )
        for rows in np.array_split(
            np.arange(len(score)), 1 + len(score) // _FORECAST_BATCH_SIZE
        )
    ]
    return FitResult(
        score,
        *map(np.concatenate, zip(*forecasts)),
        _extract_parameters(block, values, form),
        converged,
    )


@lru_cache(maxsize=1024)
def _initial_specs(
    differences: int, seasonal_differences: int, points: int, period: int
) -> tuple[ModelSpec, ...]:
    candidates = (
        ModelSpec(ar, differences, ma, sar, seasonal_differences, sma, constant)
        for (ar, ma, sar, sma), constant in product(_INITIAL_ORDERS, (True, False))
    )
    return tuple(form for form in candidates if _is_feasible(form, points, period))


def _is_feasible(form: ModelSpec, points: int, period: int) -> bool:
    if min(form) < 0 or (
        form.constant and form.differences + form.seasonal_differences > 1
    ):
        return False
    if form.seasonal and not 1 < period <= points // 2:
        return False
    n_coefficients = form.ar + form.ma + form.sar + form.sma
    n_lost_points = form.differences + period * (
        form.seasonal_differences + max(form.sar, form.sma)
    )
    return (
        not n_coefficients
        or points - n_lost_points >= n_coefficients + form.constant + 4
    )


def _kpss(y: np.ndarray) -> float:
    deviations = y - y.mean()
    lags = int(3 * np.sqrt(len(y)) / 13)
    autocov_sum = sum(
        2 * (1 - k / (lags + 1)) * deviations[k:] @ deviations[:-k]
        for k in range(1, lags + 1)
    )
    return (np.cumsum(deviations) ** 2).sum() / (
        len(y) * (deviations @ deviations + autocov_sum)
    )


def _seasonal_strength(y: np.ndarray, period: int) -> float:
    """Return the fraction of detrended variance explained by seasonal means, adjusted for degrees of freedom."""
    detrended = y - moving_trend(y, period)
    remainder = detrended - np.resize(seasonal_means(detrended, period), len(y))
    return (
        0.0
        if is_flat(detrended, y)
        else 1 - remainder.var(ddof=period) / detrended.var(ddof=1)
    )


def _lag_polynomial(values: ParameterValues, name: str) -> list[np.ndarray | float]:
    """Convert partial autocorrelations to lag polynomial coefficients, from lag 0, by Durbin-Levinson recursion."""
    terms = [1.0]
    while (pacf := values.get(f"{name}{len(terms)}")) is not None:
        terms = [
            term - pacf * reversed_term
            for term, reversed_term in zip([*terms, 0], [0, *reversed(terms)])
        ]
    return terms


@lru_cache(maxsize=64)
def _cosine_basis(angles: int, lags: int, spacing: int) -> np.ndarray:
    """Return the cosine basis for ``lags`` evenly spaced lags at angles from 0 to pi, shaped (lag, angle)."""
    return np.cos(np.outer(np.arange(lags) * spacing, np.linspace(0, np.pi, angles)))


@lru_cache(maxsize=4)
def _cosine_transform(angles: int, lags: int) -> np.ndarray:
    """Return the matrix that converts a spectrum to autocovariances using the trapezoid rule."""
    cosines = np.cos(np.outer(np.linspace(0, np.pi, angles), np.arange(lags))) / (
        angles - 1
    )
    cosines[[0, -1]] /= 2
    return cosines


def _autocovariances(
    block: SeriesBlock, values: ParameterValues, points: int
) -> np.ndarray:
    """Compute autocovariances from the spectrum for unit-variance innovations, shaped (lag, trial, series).

    If all series have the same coefficients, as they do initially, the result is computed for a single series.
    """
    angles = 3 * block.period * ((points + block.horizon) // block.period + 2) + 1
    cosines = _cosine_transform(angles, block.width)
    coefficients = {name: value for name, value in values.items() if name != "constant"}
    if not coefficients:
        return (np.ones(angles) @ cosines)[:, None, None]
    if all((value == value[:, :1]).all() for value in coefficients.values()):
        coefficients = {name: value[:, :1] for name, value in coefficients.items()}
    n_trials, n_series = next(iter(coefficients.values())).shape

    # Fixed-size tiles keep a row's rounding independent of the rest of the batch, unlike an FFT or one large matmul.
    n_tiles = math.ceil(n_trials * n_series / _SPECTRA_PER_TILE)
    gain_factors = {}
    for name in _INITIAL_PARAMS:
        terms = _lag_polynomial(coefficients, name)
        if len(terms) > 1:
            weights = np.eye(1, len(terms)).repeat(n_tiles * _SPECTRA_PER_TILE, axis=0)
            for k in range(len(terms)):
                weights[: n_trials * n_series, k] = sum(
                    a * b for a, b in zip(terms, terms[k:])
                ).ravel() * (2 if k else 1)
            basis = _cosine_basis(
                angles, len(terms), block.period if name in ("sar", "sma") else 1
            )
            gain_factors[name] = weights.reshape(n_tiles, _SPECTRA_PER_TILE, -1), basis

    covariances = np.empty((block.width, n_tiles, _SPECTRA_PER_TILE))
    for start in range(0, n_tiles, _TILES_AT_ONCE):
        tile_slice = slice(start, start + _TILES_AT_ONCE)
        spectrum = None
        for name, (weights, basis) in gain_factors.items():
            gain = weights[tile_slice] @ basis
            if name in ("ar", "sar"):
                np.divide(1.0 if spectrum is None else spectrum, gain, out=gain)
            elif spectrum is not None:
                gain *= spectrum
            spectrum = gain
        covariances[:, tile_slice] = (spectrum @ cosines).transpose(2, 0, 1)
    return covariances.reshape(block.width, -1)[:, : n_trials * n_series].reshape(
        -1, n_trials, n_series
    )


def _residuals(block: SeriesBlock, values: ParameterValues) -> np.ndarray:
    """Return standardized one-step errors from the Schur recursion, scaled so their squares give the likelihood."""
    errors, factor = _whiten(
        block, values, _autocovariances(block, values, block.width), block.n.max()
    )
    errors, variances, padding = (
        move_time_axis_last(errors),
        move_time_axis_last(np.broadcast_to(factor[:, 0], errors.shape)),
        ~block.seen,
    )
    variances[:, padding] = 1
    errors *= np.sqrt(
        np.divide(geometric_mean(variances, block), variances, out=variances),
        out=variances,
    )
    errors[:, padding] = 0
    return errors


def _whiten(
    block: SeriesBlock,
    values: ParameterValues,
    covariances: np.ndarray,
    steps: int,
    lags: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute prediction errors for the first ``steps`` entries of each series, given the preceding observations.

    Returns the errors, shaped (time, trial, series), and the covariances of each innovation with the ``lags`` entries
    starting at its time step, shaped (time, lag, trial, series). Lag 0 holds the innovation variance.
    """
    centred = block.y.T[:, None] - values.get("constant", 0.0)
    min_length = block.n.min()
    errors = empty_aligned(np.broadcast_shapes(centred.shape, covariances.shape))
    forward, backward, backward_buffer = (
        empty_aligned(covariances[:steps].shape) for _ in range(3)
    )
    errors[:], forward[:], backward[:] = (
        centred,
        covariances[:steps],
        covariances[:steps],
    )
    factor = np.ones((block.width, lags, *forward.shape[1:]))
    prediction_buffer = empty_aligned(errors.shape)
    forward_buffer = prediction_buffer.ravel()[: forward.size].reshape(forward.shape)
    with np.errstate():
        # With the default buffer size, NumPy would copy the rows into larger chunks before multiplying them.
        np.setbufsize(128)
        for t, remaining in enumerate(range(steps - 1, 0, -1)):
            variance, later_errors, backward = (
                forward[0],
                errors[t + 1 : steps],
                backward[1:],
            )
            factor[t, : remaining + 1], weight = forward[:lags], errors[t] / variance
            if t >= min_length:
                weight = np.where(t < block.n, weight, 0)
            later_errors -= np.multiply(
                forward[1:], weight, out=prediction_buffer[:remaining]
            )
            forward, reflection_coef = forward[:-1], backward[0] / variance
            backward_update = np.multiply(
                forward, reflection_coef, out=backward_buffer[:remaining]
            )
            forward -= np.multiply(
                backward, reflection_coef, out=forward_buffer[:remaining]
            )
            backward -= backward_update
    factor[steps - 1, 0] = forward[0]
    return errors, factor


def _forecast(
    extended: SeriesBlock, values: ParameterValues, integration_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast mean and standard deviation per step. ``integration_matrix`` inverts the differencing.

    Extending the Schur recursion over the horizon gives both the conditional mean, from past innovations, and the
    loadings on future innovations.
    """
    covariances = _autocovariances(extended, values, extended.width - extended.horizon)
    covariances[0] *= 1 + 1e-10
    errors, factor = _whiten(
        extended,
        values,
        covariances,
        extended.n.max() + extended.horizon,
        extended.horizon,
    )
    errors = move_time_axis_last(errors)[0]
    factor = np.broadcast_to(
        factor[:, :, 0].transpose(2, 0, 1), (*errors.shape, extended.horizon)
    )
    squared_errors = np.divide(
        errors**2, factor[..., 0], out=np.zeros_like(errors), where=extended.seen
    )
    noise_variance = squared_errors.sum(-1) / np.maximum(extended.n - len(values), 1)

    future_factor, (step, shock) = extended.future(factor), np.tril_indices(
        extended.horizon
    )
    loadings = np.zeros(future_factor.shape)
    loadings[:, step, shock] = future_factor[:, shock, step - shock] / np.sqrt(
        future_factor[:, shock, 0]
    )
    variance = noise_variance[:, None] * ((integration_matrix @ loadings) ** 2).sum(-1)
    # Past its last observation, a differenced series holds the observed values' contribution to each future difference.
    return (integration_matrix * -extended.future(errors)[:, None]).sum(-1), np.sqrt(
        variance
    )


def _extract_parameters(
    block: SeriesBlock, values: ParameterValues, form: ModelSpec
) -> dict[str, np.ndarray]:
    """Return the coefficients with conventional signs, and the constant in the series' original units per step."""
    parameters = {}
    for name in _INITIAL_PARAMS:
        for lag, term in enumerate(_lag_polynomial(values, name)[1:], 1):
            parameters[f"{name}{lag}"] = -term[0] if name in ("ar", "sar") else term[0]
    if form.constant:
        steps = block.period if form.seasonal_differences else 1
        parameters[form.constant_name] = block.scale * values["constant"][0] / steps
    return parameters
