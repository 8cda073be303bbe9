"""K-means clustering of airports by size and reliability."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import measures
from offblock.sources.scratch import materialize

_FEATURE_EXPRESSIONS = (
    "ln(total_departures)",
    "delayed_pct",
    "cancelled_pct",
    "weather_pct",
)
_MAX_INITIALIZATIONS = 20
_MAX_ITERATIONS = 1000


def airport_delay_clusters(flights: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Assign each origin airport to one of ``k`` clusters, numbered in order of their smallest airport code.

    Features are standardized so that they have equal weight. ``centre_distance`` is the Euclidean distance to the
    cluster centre, which measures how atypical an airport is of its cluster.
    """
    airports = materialize(
        flights.groupBy("origin_airport").agg(
            F.count("*").alias("total_departures"),
            measures.percent_of_rows(measures.is_delayed()).alias("delayed_pct"),
            measures.percent_of_rows(measures.cancelled()).alias("cancelled_pct"),
            measures.percent_of_rows(F.col("weather_delay") > 0).alias("weather_pct"),
        )
    )
    points = _standardize_features(airports)
    for centres in _iter_clusterings(points, k, seed):
        assigned = _assign_nearest_centre(points, centres)
        clusters = (
            assigned.groupBy("cluster")
            .agg(F.min("origin_airport").alias("first"))
            .take(k)
        )
        if len(clusters) == len(centres):
            sorted_ids = F.lit(
                [
                    row["cluster"]
                    for row in sorted(clusters, key=lambda row: row["first"])
                ]
            )
            return assigned.withColumn(
                "cluster",
                F.array_position(sorted_ids.cast("array<bigint>"), F.col("cluster")),
            )
    raise RuntimeError(
        f"k-means did not converge, or left a group empty, from each of {_MAX_INITIALIZATIONS} starts"
    )


def _standardize_features(airports: DataFrame) -> DataFrame:
    """Add ``point``, an array of feature z-scores. Constant features are set to 0."""
    moments = airports.selectExpr(
        *(
            f"array(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in _FEATURE_EXPRESSIONS
        )
    )
    z_scores = (
        f"({x} - {mean!r}D) / {sd!r}D" if sd else "0D"
        for x, (mean, sd) in zip(_FEATURE_EXPRESSIONS, moments.first())
    )
    return airports.selectExpr("*", f"array({', '.join(z_scores)}) AS point")


def _iter_clusterings(
    points: DataFrame, k: int, seed: int
) -> Iterator[list[list[float]]]:
    """Run k-means with successive seeds and yield the centres of each run that converges."""
    distinct_points = points.select("point").distinct().take(k + 1)
    if len(distinct_points) <= k:
        yield [row["point"] for row in distinct_points]
        return
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    for attempt in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=k, seed=seed + attempt, maxIter=_MAX_ITERATIONS, tol=0.0).fit(
            vectors
        )
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and len(centres := model.clusterCenters()) == k
        ):
            yield [centre.tolist() for centre in centres]


def _assign_nearest_centre(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Replace each ``point`` with the 1-based index of its nearest centre and the distance to it."""

    def distance_sql(centre: list[float]) -> str:
        return (
            "sqrt("
            + " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            + ")"
        )

    return (
        points.selectExpr(
            "*",
            f"CAST(array({', '.join(map(distance_sql, centres))}) AS array<double>) AS distances",
        )
        .withColumn(
            "cluster", F.expr("array_position(distances, array_min(distances))")
        )
        .withColumn("centre_distance", F.array_min("distances"))
        .drop("point", "distances")
    )
