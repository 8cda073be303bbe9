"""Linear model of arrival delay as a function of departure delay, distance and the five delay causes.

The causes are recorded after landing and roughly sum to the delay, so they leak the label: the model is explanatory,
not predictive. See ``offblock.learning`` for predictive models.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.functions.distributions import f_survival, t_critical, t_two_sided_p_value
from offblock.regression.least_squares import (
    Fit,
    Moments,
    linear_combination,
    compute_moments,
)
from offblock.schemas import DELAY_CAUSE_COLUMNS
from offblock.sources.results import create_result_df

log = logging.getLogger(__name__)

LABEL = "arrival_delay"
FEATURES = ("departure_delay", "distance", *DELAY_CAUSE_COLUMNS)
INTERCEPT = "const"

_MIN_P_VALUE = 1e-12

_COEFFICIENTS_SCHEMA = """term string, coef double, std_err double, t_value double, p_value double, ci_low double,
    ci_high double, position bigint"""
_SUMMARY_SCHEMA = """n bigint, df_resid bigint, r2 double, adj_r2 double, rmse double, f_value double, f_p_value double,
    log_likelihood double, aic double, bic double, range_min double, range_max double"""
_COLLINEARITY_SCHEMA = (
    "feature string, label_correlation double, vif double, condition_number double"
)


def prepare_modelling_rows(flights: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, the label and the features for operated flights.

    Rows with a null arrival delay, departure delay or distance are dropped. Null delay causes are filled with 0.
    """
    valid_df = flights.filter(measures.is_operated()).dropna(
        subset=[LABEL, "departure_delay", "distance"]
    )
    cause_columns = (
        measures.coalesce_zero(cause).alias(cause) for cause in DELAY_CAUSE_COLUMNS
    )
    return valid_df.select(
        *passthrough_columns, LABEL, "departure_delay", "distance", *cause_columns
    )


def zero_negligible_p_value(p_value: float) -> float:
    """Return the p-value, or 0 if it is too small to be meaningful."""
    return p_value if p_value >= _MIN_P_VALUE else 0.0


@dataclass(frozen=True)
class Regression:
    """A regression model and its training data. ``fit`` is None if the coefficients are not identifiable."""

    rows: DataFrame
    features: tuple[str, ...]
    label: str
    moments: Moments
    fit: Fit | None

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
    ) -> Regression:
        """Regress ``label`` on ``features`` and an intercept in one pass. The columns must be non-null doubles."""
        moments = compute_moments(df, [*features, label])
        fit = Fit.solve(moments)
        if fit:
            log.info(
                "fitted %s on %d rows: R squared %s, RMSE %.4f",
                label,
                fit.n,
                fit.r2,
                fit.rmse,
            )
        else:
            constant_features = [
                name for name, varies in zip(features, moments.varies) if not varies
            ]
            log.warning(
                "singular design: %d rows do not determine %d terms (features that never vary: %s)",
                moments.n,
                len(features) + 1,
                constant_features or "none",
            )
        return cls(df, tuple(features), label, moments, fit)

    def coefficients(self, confidence_level: float = 0.95) -> DataFrame:
        """Return each term's estimate, standard error, t-test and confidence interval.

        ``position`` ranks the features by ascending coefficient.
        """
        terms = [{"term": name} for name in (INTERCEPT, *self.features)]
        if fit := self.fit:
            critical_value = t_critical(confidence_level, fit.residual_df)
            for term, coef, std_err in zip(
                terms, fit.coefficients, fit.standard_errors
            ):
                term.update(
                    coef=coef,
                    std_err=std_err,
                    ci_low=coef - critical_value * std_err,
                    ci_high=coef + critical_value * std_err,
                )
                if std_err:
                    term.update(
                        t_value=coef / std_err,
                        p_value=zero_negligible_p_value(
                            t_two_sided_p_value(coef / std_err, fit.residual_df)
                        ),
                    )
            for position, term in enumerate(
                sorted(terms[1:], key=lambda row: (row["coef"], row["term"])), 1
            ):
                term["position"] = position
        return create_result_df(self.rows.sparkSession, terms, _COEFFICIENTS_SCHEMA)

    def scored(self) -> DataFrame:
        """Return the training rows with ``predicted`` and ``residual`` columns, or no rows if there is no fit."""
        if not self.fit:
            return self.rows.selectExpr(
                "*", "double(NULL) AS predicted", "double(NULL) AS residual"
            ).filter("false")
        predictions_df = self.rows.withColumn(
            "predicted", linear_combination(self.fit.coefficients, self.features)
        )
        return predictions_df.withColumn(
            "residual", F.expr(f"{self.label} - predicted")
        )

    def summary(self) -> DataFrame:
        """Return one row of goodness-of-fit statistics, with the combined range of actual and predicted values."""
        rows = []
        if self.fit:
            range_df = self.scored().selectExpr(
                f"min(least({self.label}, predicted)) AS range_min",
                f"max(greatest({self.label}, predicted)) AS range_max",
            )
            rows.append(_goodness_of_fit(self.fit) | range_df.first().asDict())
        return create_result_df(self.rows.sparkSession, rows, _SUMMARY_SCHEMA)

    def collinearity(self) -> DataFrame:
        """Return each feature's label correlation and variance inflation factor, and the design's condition number."""
        correlation = self.moments.correlation
        rows = [
            {
                "feature": name,
                "label_correlation": value if np.isfinite(value) else None,
            }
            for name, value in zip(self.features, correlation[-1])
        ]
        if self.moments.independent():
            condition_number = np.linalg.cond(self.moments.factor[:-1, :-1])
            for row, vif in zip(
                rows,
                (np.linalg.inv(self.moments.standardized[:-1, :-1]) ** 2).sum(axis=1),
            ):
                row.update(vif=vif, condition_number=condition_number)
        return create_result_df(self.rows.sparkSession, rows, _COLLINEARITY_SCHEMA)


def _goodness_of_fit(fit: Fit) -> dict[str, float | None]:
    """Compute goodness-of-fit statistics. The F-test and likelihood are undefined for a perfect fit and omitted."""
    num_terms = len(fit.coefficients)
    statistics = {
        "n": fit.n,
        "df_resid": fit.residual_df,
        "r2": fit.r2,
        "rmse": fit.rmse,
    }
    if fit.r2 is not None:
        statistics["adj_r2"] = 1 - (1 - fit.r2) * (fit.n - 1) / fit.residual_df
    if fit.residual_squares:
        f_value = (
            (fit.total_squares / fit.residual_squares - 1)
            * fit.residual_df
            / (num_terms - 1)
        )
        deviance = fit.n * (math.log(2 * math.pi * fit.rmse**2) + 1)
        statistics.update(
            f_value=f_value,
            f_p_value=zero_negligible_p_value(
                f_survival(f_value, num_terms - 1, fit.residual_df)
            ),
            log_likelihood=-deviance / 2,
            aic=deviance + 2 * num_terms,
            bic=deviance + num_terms * math.log(fit.n),
        )
    return statistics
