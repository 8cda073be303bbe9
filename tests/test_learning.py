"""Tests for the ML models, with accuracy evaluated on holdout months."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from offblock.learning import clusters, predictors, queries
from offblock.schemas import DELAY_CAUSE_COLUMNS
from offblock.sources.inputs import read_input
from tests.support import assert_same, flight, make_df, sorted_rows


def area_under_roc(labels: pd.Series, probability: pd.Series) -> float:
    positives = labels.sum()
    return (probability.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_late_arrival_classifier_auc_and_calibration(spark, data_root):
    flights = pd.read_parquet(data_root / "sf0.01/flights.parquet")
    flights = flights[flights.cancelled == 0].dropna(subset="arrival_delay")
    predictions = queries.late_arrival_classifier(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    assert sorted(predictions.record_id) == sorted(flights.record_id[flights.month > 9])
    assert area_under_roc(predictions.late, predictions.probability) > 0.63
    assert predictions.probability.mean() == pytest.approx(
        (flights.arrival_delay[flights.month <= 9] > 15).mean(), abs=0.02
    )


def test_cancellation_risk_auc_and_calibration(spark, data_root):
    flights = pd.read_parquet(data_root / "sf0.1/flights.parquet").dropna(
        subset="cancelled"
    )
    predictions = queries.cancellation_risk(spark, str(data_root / "sf0.1")).toPandas()
    assert sorted(predictions.record_id) == sorted(flights.record_id[flights.month > 9])
    assert area_under_roc(predictions.cancelled == 1, predictions.probability) > 0.58
    assert predictions.probability.mean() == pytest.approx(
        flights.cancelled[flights.month <= 9].mean(), rel=0.2
    )


def test_takeoff_prediction_outperforms_departure_delay_baseline(spark, data_root):
    departures = pd.read_parquet(
        data_root / "sf0.01/flights.parquet", columns=["record_id", "departure_delay"]
    )
    predictions = (
        queries.arrival_delay_at_takeoff(spark, str(data_root / "sf0.01"))
        .toPandas()
        .merge(departures)
    )
    errors = predictions[["predicted", "departure_delay"]].sub(
        predictions.arrival_delay, axis=0
    )
    assert np.isfinite(predictions.predicted).all()
    assert np.linalg.norm(errors.predicted) < 0.7 * np.linalg.norm(
        errors.departure_delay
    )


@pytest.mark.parametrize(
    ("predict", "output", "unknown"),
    [
        (
            predictors.late_arrival_probability,
            "probability",
            ("departure_delay", "taxi_out"),
        ),
        (
            predictors.cancellation_probability,
            "probability",
            ("departure_delay", "taxi_out", "cancelled"),
        ),
        (predictors.arrival_delay_at_takeoff, "predicted", ()),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, predict, output, unknown
):
    flights_df = read_input(spark, awkward_dir, "flights")
    future_cols = (
        *unknown,
        "arrival_delay",
        "air_time",
        "elapsed_time",
        "taxi_in",
        *DELAY_CAUSE_COLUMNS,
    )
    perturbed_df = flights_df.withColumns(
        {name: F.expr(f"IF(month > 9, 1 - {name}, {name})") for name in future_cols}
    )
    baseline = predict(flights_df).select("record_id", output).toArrow()
    assert baseline.num_rows and np.isfinite(baseline[output].to_numpy()).all()
    assert_same(
        predict(perturbed_df).select("record_id", output), baseline, tolerance=1e-5
    )


@pytest.mark.parametrize("training_rows", [0, 1, 2, 3])
def test_scores_unseen_categories_with_little_or_no_training_data(spark, training_rows):
    features = {"departure_delay": 5.0, "distance": 100.0}
    rows = [
        flight(i, arrival_delay=40.0 * i, cancelled=i // 2, **features)
        for i in range(training_rows)
    ]
    unseen_row = flight(
        9, month=12, airline="NEW", origin_airport="NEW", arrival_delay=1.0, **features
    )
    flights_df = make_df(spark, [*rows, unseen_row])
    for predict in (
        predictors.late_arrival_probability,
        predictors.cancellation_probability,
    ):
        assert 0 <= predict(flights_df).first().probability <= 1
    assert np.isfinite(
        predictors.arrival_delay_at_takeoff(flights_df).first().predicted
    )


def test_clustering_converges(spark, any_dir):
    flights = pd.read_parquet(f"{any_dir}/flights.parquet")
    indicators = pd.concat(
        [
            flights.departure_delay > 0,
            flights.cancelled == 1,
            flights.weather_delay > 0,
        ],
        axis=1,
    )
    by_airport = indicators.groupby(flights.origin_airport)
    result = (
        queries.airport_delay_clusters(spark, any_dir)
        .toPandas()
        .set_index("origin_airport")
        .sort_index()
    )
    assert_allclose(
        result.iloc[:, :4],
        np.column_stack([by_airport.size(), 100 * by_airport.mean()]),
    )

    features = result.iloc[:, :4].assign(
        total_departures=np.log(result.total_departures)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        features.to_numpy()[:, None]
        - features.groupby(result.cluster).mean().to_numpy(),
        axis=2,
    )
    assert list(result.cluster.unique()) == [1, 2, 3, 4, 5]
    assert_allclose(
        result.centre_distance,
        distances[np.arange(len(result)), result.cluster - 1],
        atol=1e-9,
    )
    assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-6)


def test_handles_fewer_distinct_airports_than_clusters(spark):
    rows = [
        flight(1, origin_airport="B"),
        flight(2, origin_airport="C", cancelled=1),
        flight(3, origin_airport="A"),
    ]
    result_df = clusters.airport_delay_clusters(make_df(spark, rows))
    assert sorted_rows(result_df, "origin_airport", "cluster", "centre_distance") == [
        ("A", 1, 0),
        ("B", 1, 0),
        ("C", 2, 0),
    ]
    assert clusters.airport_delay_clusters(make_df(spark, [])).count() == 0
