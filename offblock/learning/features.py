"""Features derived from the published schedule, the only information available well before a flight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import times
from offblock.operators.joins import join_lookup
from offblock.sources.scratch import materialize

CATEGORIES = ("airline", "origin_airport", "destination_airport", "weekday", "hour")
EFFECTS = tuple(f"{category}_effect" for category in CATEGORIES)

# Pseudo-count of flights at the global mean, added to each category value to shrink its effect towards zero.
_SMOOTHING_WEIGHT = 100


def with_categories(flights: DataFrame) -> DataFrame:
    """Add the scheduled departure's weekday and hour as strings, using "unknown" for missing or invalid times."""
    departure = times.planned_departure()
    time_features = {
        "weekday": times.weekday_of(departure),
        "hour": times.hour_of(departure),
    }
    unknown = F.lit("unknown")
    return flights.withColumns(
        {
            name: F.coalesce(col.cast("string"), unknown)
            for name, col in time_features.items()
        }
    )


def split_by_month(
    flights: DataFrame, last_training_month: int
) -> tuple[DataFrame, DataFrame]:
    """Split flights into a training set through ``last_training_month`` and a scoring set of later months."""
    is_training = F.col("month") <= last_training_month
    return flights.filter(is_training), flights.filter(~is_training)


@dataclass(frozen=True)
class CategoryEffects:
    """Smoothed target encoding: the target's deviation from its mean for each airline, airport, weekday and hour.

    A row's effects exclude its own month to prevent target leakage. Training and scoring rows are therefore both
    encoded out of sample, and a one-off event such as a storm is not mistaken for a persistent airport effect.
    """

    effects: DataFrame

    @classmethod
    def fit(
        cls, training: DataFrame, target: str, mean: float, weight: str = "1"
    ) -> CategoryEffects:
        """Estimate the overall and leave-one-month-out effects of each category value."""
        stack_args = ", ".join(f"'{category}', {category}" for category in CATEGORIES)
        leave_one_out_sql = f"(total - own.total) / (n - own.n + {_SMOOTHING_WEIGHT})"
        effects = (
            training.selectExpr(
                "*", f"stack({len(CATEGORIES)}, {stack_args}) AS (category, value)"
            )
            .groupBy("category", "value", "month")
            .agg(
                F.expr(f"sum({weight}) AS n"),
                F.expr(f"sum({weight} * ({target} - {mean!r}D)) AS total"),
            )
            .groupBy("category", "value")
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(total) AS total"),
                F.expr(
                    "map_from_entries(collect_list(struct(month, struct(n, total)))) AS months"
                ),
            )
            .selectExpr(
                "category",
                "value",
                f"total / (n + {_SMOOTHING_WEIGHT}) AS overall",
                f"transform_values(months, (month, own) -> {leave_one_out_sql}) AS without_month",
            )
        )
        return cls(materialize(effects))

    def add_to(self, df: DataFrame, spread_by: list[str]) -> DataFrame:
        """Add the ``EFFECTS`` columns. Category values not seen in training get an effect of 0."""
        for category, effect in zip(CATEGORIES, EFFECTS):
            lookup = (
                self.effects.filter(f"category = '{category}'")
                .drop("category")
                .withColumnRenamed("value", category)
            )
            df = join_lookup(df, lookup, [category], spread_by=spread_by).selectExpr(
                *df.columns,
                f"coalesce(try_element_at(without_month, month), overall, 0) AS {effect}",
            )
        return df
