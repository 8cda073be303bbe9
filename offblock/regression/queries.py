"""Query entry points that run the arrival delay regression and its diagnostics on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.operators.sampling import bernoulli_sample
from offblock.plans.bronze import register_bronze
from offblock.plans.gold import build_gold
from offblock.regression import diagnostics, gold_study, groups, robust
from offblock.regression.delay_model import LABEL, Regression, prepare_modelling_rows
from offblock.sources.inputs import read_input
from offblock.sources.lake import Lake

SAMPLE_FRACTION = 0.05


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression on the stored gold table and return its coefficients, in minutes of arrival delay."""
    return gold_study.fit_on_gold(_create_gold_lake(spark, data_dir)).coefficients()


def gold_regression_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression once on the stored gold table, write all results and return their summary."""
    return gold_study.store_study(_create_gold_lake(spark, data_dir))


def regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the modelling rows for single-machine analysis."""
    return bernoulli_sample(
        _rows(spark, data_dir, "record_id"), SAMPLE_FRACTION, key=["record_id"]
    )


def regression_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the arrival delay regression."""
    return _fit_regression(spark, data_dir).summary()


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual delay, predicted delay and residual for each flight."""
    return (
        _fit_regression(spark, data_dir)
        .scored()
        .select("record_id", LABEL, "predicted", "residual")
    )


def regression_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multicollinearity diagnostics for the features."""
    return _fit_regression(spark, data_dir).collinearity()


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals for normality and for autocorrelation in load order."""
    return diagnostics.residual_diagnostics(_fit_regression(spark, data_dir))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a normal Q-Q plot of the residuals."""
    return diagnostics.residual_qq(_fit_regression(spark, data_dir))


def residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual statistics binned by predicted delay."""
    return diagnostics.residuals_by_prediction(_fit_regression(spark, data_dir))


def regression_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression for each origin airport."""
    return groups.fit_by_group(
        _rows(spark, data_dir, "origin_airport"), "origin_airport"
    )


def regression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regression with leave-one-month-out cross-validation."""
    return groups.cross_validate(_rows(spark, data_dir, "month"), "month")


def robust_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with the Huber loss to show how outliers affect the coefficients."""
    return robust.huber_regression(_fit_regression(spark, data_dir))


def _create_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.fresh(spark)
    register_bronze(lake, data_dir)
    build_gold(lake)
    return lake


def _rows(spark: SparkSession, data_dir: str, passthrough_column: str) -> DataFrame:
    return prepare_modelling_rows(
        read_input(spark, data_dir, "flights"), passthrough_column
    )


def _fit_regression(spark: SparkSession, data_dir: str) -> Regression:
    return Regression.of(_rows(spark, data_dir, "record_id"))
