"""Fitting utilities shared by the model families. Arrays hold one series per row, and rows are independent."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Series are scaled to a magnitude near 1, so a variance below this counts as a perfect fit.
PERFECT_FIT_TOLERANCE = 1e-16

_MOST_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-4
_FINITE_DIFFERENCE_STEP = 1e-6
_MAX_DERIVATIVE = 1e8
# Number of doubles per CPU cache line. Rows that span whole cache lines are the fastest to process.
_CACHE_LINE = 8

# Parameter values by name, each shaped (trial, series), so that many trials are evaluated in one pass over time.
ParameterValues = dict[str, np.ndarray]


class SeriesBlock(NamedTuple):
    """Series zero-padded to a common width: row i has ``n[i]`` observations and was divided by ``scale[i]``."""

    y: np.ndarray
    n: np.ndarray
    scale: np.ndarray
    period: int
    horizon: int

    @classmethod
    def of(
        cls, series: Sequence[np.ndarray], width: int, period: int, horizon: int
    ) -> SeriesBlock:
        y = np.zeros((len(series), width))
        for row, values in enumerate(series):
            y[row, : len(values)] = values
        # Dividing by a power of two loses no precision.
        scale = np.ldexp(1.0, np.frexp(np.abs(y).max(axis=1))[1] - 1)
        return cls(
            y / scale[:, None],
            np.array([len(values) for values in series]),
            scale,
            period,
            horizon,
        )

    @property
    def width(self) -> int:
        return self.y.shape[1]

    @property
    def seen(self) -> np.ndarray:
        """Boolean mask over ``y`` that is true for observations and false for padding."""
        return np.arange(self.width) < self.n[:, None]

    def take(self, rows: np.ndarray) -> SeriesBlock:
        return self._replace(y=self.y[rows], n=self.n[rows], scale=self.scale[rows])

    def extended(self) -> SeriesBlock:
        """Return the block right-padded by the forecast horizon."""
        return self._replace(y=np.pad(self.y, ((0, 0), (0, self.horizon))))

    def future(self, path: np.ndarray) -> np.ndarray:
        """Return the ``horizon`` entries of each row of ``path`` that follow that series' last observation."""
        return path[
            np.arange(len(self.n))[:, None], self.n[:, None] + np.arange(self.horizon)
        ]

    def aicc(self, sse: np.ndarray, parameters: int) -> np.ndarray:
        """Compute the corrected AIC of a Gaussian fit, counting the variance as an additional parameter."""
        n, k = self.n, parameters + 1
        log_variance = np.log(np.maximum(sse / n, PERFECT_FIT_TOLERANCE)) + 2 * np.log(
            self.scale
        )
        return n * (np.log(2 * np.pi) + log_variance + 1) + 2 * k * n / np.maximum(
            n - k - 1, 1
        )


class FitResult(NamedTuple):
    """Per-series score (lower is better), scaled forecasts and standard deviations, parameters and convergence flag."""

    score: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    parameters: dict[str, np.ndarray]
    converged: np.ndarray


class ParameterSpec(NamedTuple):
    """Initial value (shared or per series) and bounds of a parameter to estimate."""

    start: float | np.ndarray
    low: float = -np.inf
    high: float = np.inf


def minimize_squares(
    block: SeriesBlock,
    param_specs: dict[str, ParameterSpec],
    residual_fn: Callable[[SeriesBlock, ParameterValues], np.ndarray],
    trials_per_batch: int = 2048,
) -> tuple[ParameterValues, np.ndarray, np.ndarray]:
    """Minimize each series' sum of squared errors (SSE) with Levenberg-Marquardt.

    ``residual_fn`` must return a new array shaped (trial, series, time). It is called with about ``trials_per_batch``
    trials at a time so that its arrays fit in the CPU cache. Converged series are dropped from later iterations, and
    derivatives are computed only at points where another step starts.

    Returns the parameter values, SSE and convergence flag for each series.
    """
    n_series = len(block.y)
    n_params = len(param_specs)
    low = np.array([spec.low for spec in param_specs.values()])
    high = np.array([spec.high for spec in param_specs.values()])
    best_params = np.empty((n_series, n_params))
    for column, spec in enumerate(param_specs.values()):
        best_params[:, column] = spec.start
    # The first evaluation is unperturbed; each of the others perturbs one parameter for its finite difference.
    perturbations = (
        _FINITE_DIFFERENCE_STEP * np.eye(n_params + 1, n_params, -1)[:, None]
    )
    diag_idx = np.arange(n_params)

    def unpack_params(params: np.ndarray) -> ParameterValues:
        return {
            name: params[..., column].copy() for column, name in enumerate(param_specs)
        }

    def split_batches(rows: np.ndarray, n_trials: int) -> list[np.ndarray]:
        cache_lines = math.ceil(
            len(rows)
            / max(1, round(len(rows) * n_trials / trials_per_batch))
            / _CACHE_LINE
        )
        batch_size = _CACHE_LINE * max(1, cache_lines)
        return [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]

    def evaluate_trial(rows: np.ndarray, trial: np.ndarray) -> np.ndarray:
        """Accept the trial parameters where they improve the fit, and return the rows that have not converged."""
        # For small batches, a second pass over time would cost more than the derivative evaluations it saves.
        single_pass = 2 * len(rows) * (n_params + 1) <= trials_per_batch
        residuals = residual_fn(
            block.take(rows),
            unpack_params(
                trial + (perturbations if single_pass else perturbations[:1])
            ),
        )
        trial_sse = (residuals[0] ** 2).sum(-1)
        improved = trial_sse < sse[rows]
        converged = (
            (np.abs(sse[rows] - trial_sse) <= _CONVERGENCE_TOLERANCE * trial_sse)
            | (trial_sse < PERFECT_FIT_TOLERANCE**1.5)
            | (n_params == 0)
        )

        for batch in split_batches(np.flatnonzero(improved & ~converged), n_params):
            errors = residuals[0, batch]
            perturbed = (
                residuals[1:, batch]
                if single_pass
                else residual_fn(
                    block.take(rows[batch]),
                    unpack_params(trial[batch] + perturbations[1:]),
                )
            )
            is_valid, new_hessian, new_gradient = _linearize(perturbed, errors)
            improved[batch], accepted_rows = is_valid, rows[batch[is_valid]]
            hessian[accepted_rows], gradient[accepted_rows] = (
                new_hessian[is_valid],
                new_gradient[is_valid],
            )
        best_params[rows[improved]], sse[rows[improved]] = (
            trial[improved],
            trial_sse[improved],
        )
        damping[rows] = np.maximum(damping[rows] * np.where(improved, 0.25, 8), 1e-8)
        return rows[~converged & (damping[rows] < 1e5)]

    def propose_trial(rows: np.ndarray) -> np.ndarray:
        # Parameters with an active bound constraint are held fixed for this step.
        is_free = ~np.where(
            gradient[rows] > 0, best_params[rows] <= low, best_params[rows] >= high
        )
        system = hessian[rows]
        system[~is_free], system.mT[~is_free] = 0, 0
        diagonal = system[:, diag_idx, diag_idx]
        system[:, diag_idx, diag_idx] = diagonal + damping[rows, None] * (
            diagonal + sse[rows, None].clip(1e-30, 1)
        )
        step = np.linalg.solve(system, (gradient[rows] * is_free)[..., None])[..., 0]
        return np.clip(best_params[rows] - step, low, high)

    rows, sse, damping = (
        np.arange(n_series),
        np.full(n_series, np.inf),
        np.full(n_series, 0.3),
    )
    hessian = np.zeros((n_series, n_params, n_params))
    gradient = np.zeros((n_series, n_params))
    for iteration in range(_MOST_STEPS):
        if not len(rows):
            break
        rows = np.concatenate(
            [
                evaluate_trial(
                    batch, propose_trial(batch) if iteration else best_params[batch]
                )
                for batch in split_batches(rows, 1)
            ]
        )
    return unpack_params(best_params[None]), sse, ~np.isin(np.arange(n_series), rows)


def _linearize(
    perturbed: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each series' Jacobian validity flag, Gauss-Newton Hessian and gradient. Overwrites ``perturbed``."""
    perturbed -= errors
    perturbed /= _FINITE_DIFFERENCE_STEP
    jacobian = perturbed.swapaxes(0, 1)
    hessian = jacobian @ jacobian.mT
    # Skip the element-wise check where the sum of squared derivatives is already below the limit.
    is_valid = np.trace(hessian, axis1=1, axis2=2) < _MAX_DERIVATIVE
    is_valid[~is_valid] = (np.abs(jacobian[~is_valid]) < _MAX_DERIVATIVE).all((1, 2))
    perturbed *= errors
    return is_valid, hessian, perturbed.sum(-1).T


def prediction_variance(
    sse: np.ndarray, n_obs: np.ndarray, n_params: int
) -> np.ndarray:
    """Compute Akaike's final prediction error, which corrects for in-sample bias and parameter estimation error."""
    return sse / np.maximum(n_obs - n_params, 1) * (1 + n_params / n_obs)


def geometric_mean(values: np.ndarray, block: SeriesBlock) -> np.ndarray:
    """Compute each series' geometric mean. ``values`` must be positive, shaped (trial, series, time), padded with 1."""
    return np.exp(np.log(values).sum(-1, keepdims=True) / block.n[:, None])


def empty_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line boundary."""
    size = math.prod(shape)
    buffer = np.empty(size + _CACHE_LINE)
    start = -buffer.ctypes.data // buffer.itemsize % _CACHE_LINE
    return buffer[start : start + size].reshape(shape)


def move_time_axis_last(values: np.ndarray) -> np.ndarray:
    """Return a contiguous copy of a time-major array, transposed to (trial, series, time)."""
    return values.transpose(1, 2, 0).copy()


def moving_trend(y: np.ndarray, period: int) -> np.ndarray:
    """Compute a series' centred moving average over one period, extrapolated to both ends using its mean slope."""
    weights = np.convolve(np.ones(period), np.ones(2 - period % 2))
    trend = np.convolve(y, weights / weights.sum(), "valid")
    offsets = np.arange(1, period // 2 + 1)
    slope = (trend[-1] - trend[0]) / (len(trend) - 1)
    return np.concatenate(
        [trend[0] - slope * offsets[::-1], trend, trend[-1] + slope * offsets]
    )


def seasonal_means(values: np.ndarray, period: int) -> np.ndarray:
    """Compute a series' mean at each position in the seasonal period, such as each month of the year."""
    phase = np.arange(len(values)) % period
    return np.bincount(phase, values) / np.bincount(phase)


def is_flat(component: np.ndarray, y: np.ndarray) -> bool:
    """Return whether ``component``, derived from the series ``y``, is constant up to rounding error."""
    return np.ptp(component) <= 1e-9 * np.abs(y).max()
