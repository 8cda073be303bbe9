"""Huber regression with a fixed threshold, which MLlib does not support because it estimates the scale itself."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.regression.delay_model import INTERCEPT, Regression
from offblock.regression.least_squares import linear_combination
from offblock.sources.results import create_result_df

_MAX_ITERATIONS = 200
# Hessian weight of residuals in the linear tails, as a fraction of their iteratively reweighted least squares weight.
_INITIAL_DAMPING = 1e-3
_MIN_DAMPING = 1e-6


class _NewtonState(NamedTuple):
    """Optimizer state: the coefficients, their loss, the next Newton step and its expected loss reduction."""

    coefficients: np.ndarray
    loss: float
    step: np.ndarray
    expected_gain: float


def huber_regression(
    regression: Regression, threshold: float = 15.0, tolerance: float = 1e-11
) -> DataFrame:
    """Refit with a loss that is linear beyond ``threshold`` and return the OLS and Huber coefficients per term."""
    rows = []
    if regression.fit:
        best = _minimize(regression, threshold, tolerance)
        terms = zip(
            (INTERCEPT, *regression.features),
            regression.fit.coefficients,
            best.coefficients,
        )
        rows = [
            {"term": term, "ols_coef": ols, "coef": coef, "loss": best.loss}
            for term, ols, coef in terms
        ]
    return create_result_df(
        regression.rows.sparkSession,
        rows,
        "term string, ols_coef double, coef double, loss double",
    )


def _minimize(
    regression: Regression, threshold: float, tolerance: float
) -> _NewtonState:
    """Run damped Newton's method from the OLS fit, with one aggregation per step and typically about five steps.

    The linear tails contribute nothing to the Hessian. Their damping weight is increased whenever a step overshoots,
    up to the point where the step equals an iteratively reweighted least squares (IRLS) step, which guarantees descent.
    """
    damping = _INITIAL_DAMPING
    best = _evaluate(regression, regression.fit.coefficients, threshold, damping)
    for _ in range(_MAX_ITERATIONS):
        if (
            best.expected_gain <= tolerance * best.loss
            or not regression.fit.residual_squares
        ):
            return best
        reduced_damping = max(damping / 10, _MIN_DAMPING)
        candidate = _evaluate(
            regression, best.coefficients + best.step, threshold, reduced_damping
        )
        if candidate.loss < best.loss:
            best, damping = candidate, reduced_damping
        elif damping < 1:
            damping = min(1.0, damping * 100)
            best = _evaluate(regression, best.coefficients, threshold, damping)
        else:
            return best
    raise ArithmeticError(
        f"the Huber fit had not converged after {_MAX_ITERATIONS} passes"
    )


def _evaluate(
    regression: Regression, coefficients: np.ndarray, threshold: float, damping: float
) -> _NewtonState:
    """Aggregate the loss, gradient and damped Hessian at ``coefficients`` and solve for the next Newton step.

    The sums are computed in an orthonormal basis of the terms, so outliers cannot make the columns nearly collinear.
    """
    threshold_sql = f"{float(threshold)!r}D"
    features = regression.features
    basis = np.linalg.inv(regression.moments.factor[:-1, :-1])
    basis_columns = {
        f"z{i}": linear_combination(basis[: i + 1, i], features[:i])
        for i in range(len(basis))
    }
    upper_indices = np.triu_indices(len(basis))
    loss, negative_gradient, hessian_entries = (
        regression.rows.withColumns(
            {
                "r": F.col(regression.label)
                - linear_combination(coefficients, features),
                **basis_columns,
            }
        )
        .selectExpr(
            "*",
            f"greatest(-{threshold_sql}, least({threshold_sql}, r)) AS pull",
            f"IF(abs(r) <= {threshold_sql}, 1D, {damping!r}D * {threshold_sql} / abs(r)) AS weight",
        )
        .selectExpr(
            "avg(pull * (r - pull / 2))",
            f"array({', '.join(f'sum(pull * {column})' for column in basis_columns)})",
            f"array({', '.join(f'sum(weight * z{i} * z{j})' for i, j in zip(*upper_indices))})",
        )
        .first()
    )
    hessian = np.empty_like(basis)
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_entries
    step = np.linalg.solve(hessian, negative_gradient)
    return _NewtonState(
        coefficients,
        loss,
        basis @ step,
        float(step @ negative_gradient) / (2 * regression.moments.n),
    )
