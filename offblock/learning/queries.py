"""Entry points that run each model with default settings on the flights in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.learning import clusters, predictors
from offblock.sources.inputs import read_input


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a schedule-based late arrival classifier on January to September and score the rest of the year."""
    return predictors.late_arrival_probability(read_input(spark, data_dir, "flights"))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a schedule-based cancellation classifier on January to September and score the rest of the year."""
    return predictors.cancellation_probability(read_input(spark, data_dir, "flights"))


def arrival_delay_at_takeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to September to predict arrival delay at takeoff, and score the rest of the year."""
    return predictors.arrival_delay_at_takeoff(read_input(spark, data_dir, "flights"))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into five clusters by size and reliability."""
    return clusters.airport_delay_clusters(read_input(spark, data_dir, "flights"))
