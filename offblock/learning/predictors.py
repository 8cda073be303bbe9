"""Models that are trained on the first months of the year and score the rest with a column expression."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.learning.features import (
    CATEGORIES,
    EFFECTS,
    CategoryEffects,
    split_by_month,
    with_categories,
)
from offblock.regression.least_squares import Fit, linear_combination, compute_moments
from offblock.sources.scratch import materialize

LAST_TRAINING_MONTH = 9

_TAKEOFF_FEATURES = ("taxi_out", "departure_delay", "scheduled_time")
# A feature is treated as collinear if adding it gives the correlation matrix an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-10


def late_arrival_probability(
    flights: DataFrame,
    minutes: float = measures.ON_TIME_MINUTES,
    last_training_month: int = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Predict each held-out flight's probability of arriving more than ``minutes`` late, from the schedule alone."""
    arrivals = flights.filter(measures.has_arrived()).withColumn(
        "late", F.col("arrival_delay") > minutes
    )
    scored = predict_outcome_probability(arrivals, F.col("late"), last_training_month)
    return scored.select("record_id", "late", "probability")


def cancellation_probability(
    flights: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Predict each held-out flight's probability of cancellation, from the schedule alone."""
    scored = predict_outcome_probability(
        flights.filter("cancelled IN (0, 1)"), measures.cancelled(), last_training_month
    )
    return scored.select("record_id", "cancelled", "probability")


def predict_outcome_probability(
    flights: DataFrame, outcome: Column, last_training_month: int
) -> DataFrame:
    """Return the held-out flights with an outcome's ``probability``, using logistic regression on category effects.

    Flights with the same month, categories and outcome are aggregated into one weighted row, so the training table
    stops growing once the schedule is covered. Classes are not rebalanced, which keeps the probabilities of rare
    outcomes calibrated.
    """
    training, scoring = split_by_month(with_categories(flights), last_training_month)
    grouped = materialize(
        training.groupBy(
            "month", *CATEGORIES, outcome.cast("double").alias("label")
        ).count()
    )
    row_count, positive_count = grouped.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
    ).first()
    if positive_count in (0, row_count):
        return scoring.withColumn(
            "probability", F.lit((positive_count + 1) / (row_count + 2))
        )

    effects = CategoryEffects.fit(
        grouped, "label", positive_count / row_count, weight="count"
    )
    examples = effects.add_to(grouped, grouped.columns).withColumn(
        "features", array_to_vector(F.array(*EFFECTS))
    )
    model = LogisticRegression(weightCol="count", regParam=1 / row_count).fit(examples)
    log_odds = linear_combination(
        [model.intercept, *model.coefficients.toArray()], EFFECTS
    )
    return effects.add_to(scoring, ["record_id"]).withColumn(
        "probability", 1 / (1 + F.exp(-log_odds))
    )


def arrival_delay_at_takeoff(
    flights: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DataFrame:
    """Predict each held-out flight's arrival delay from the features available at takeoff.

    Least squares estimates the difference between arrival and departure delay. Missing values are imputed with
    the training mean, and collinear features are dropped.
    """
    valid_flights = (
        with_categories(flights)
        .filter(measures.has_arrived())
        .dropna(subset=["departure_delay", "distance"])
    )
    splits = split_by_month(
        valid_flights.withColumn("added", F.expr("arrival_delay - departure_delay")),
        last_training_month,
    )
    means = (
        splits[0]
        .selectExpr(
            *(f"coalesce(avg({c}), 0) AS {c}" for c in (*_TAKEOFF_FEATURES, "added"))
        )
        .first()
    )
    effects = CategoryEffects.fit(splits[0], "added", means["added"])
    training, scoring = (
        effects.add_to(split.fillna(means.asDict()), ["record_id"]) for split in splits
    )

    features = [*_TAKEOFF_FEATURES, *EFFECTS]
    moments, selected, coefficients = (
        compute_moments(training, [*features, "added"]),
        [],
        [means["added"]],
    )
    for candidate in range(len(features)):
        if fit := Fit.solve(
            moments, np.array([*selected, candidate]), _COLLINEARITY_TOLERANCE
        ):
            selected, coefficients = [*selected, candidate], fit.coefficients
    added_delay = linear_combination(
        coefficients, [features[index] for index in selected]
    )
    return scoring.select(
        "record_id",
        "arrival_delay",
        (F.col("departure_delay") + added_delay).alias("predicted"),
    )
