"""Run the network analyses with default settings on the flights in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.network import pagerank, reach
from offblock.sources.inputs import read_input


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality per month."""
    return pagerank.airport_pagerank(read_input(spark, data_dir, "flights"))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between airports on a single airline."""
    return reach.fewest_legs(read_input(spark, data_dir, "flights"))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's monthly route network."""
    return reach.network_components(read_input(spark, data_dir, "flights"))


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each airport per day, starting from LAX."""
    return reach.earliest_arrivals(read_input(spark, data_dir, "flights"))
