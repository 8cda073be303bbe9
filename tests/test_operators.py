"""Tests that skew-resistant operators match their standard equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offblock.functions.rounding import rounded_quotient
from offblock.operators import ordering
from offblock.operators.cleaning import conform
from offblock.operators.joins import join_lookup
from offblock.schemas import AIRPORTS, ValidationError
from offblock.session import overridden
from offblock.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.support import assert_same, sorted_rows

ROWS = 3000


def make_skewed_df(spark):
    """Build a DataFrame in which about a third of the rows have key 0 and a tenth have a null key."""
    rng = random.Random(0)
    keys = [
        None if n % 10 == 1 else 0 if n % 3 == 0 else rng.randint(1, 300)
        for n in range(ROWS)
    ]
    values = [rng.choice([None, rng.randint(-50, 50)]) for _ in keys]
    sparse_values = [n if rng.random() < 0.01 else None for n in range(ROWS)]
    return spark.createDataFrame(
        pa.table(
            {"id": range(ROWS), "key": keys, "value": values, "rare": sparse_values}
        )
    )


def largest_partition_share(df) -> float:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


@pytest.mark.parametrize("group_by", [[], ["key"]], ids=["overall", "per key"])
def test_running_values_match_window_functions(tight_spark, group_by):
    df = make_skewed_df(tight_spark)
    order = [*ordering.nulls_last("value"), -F.col("id")]
    window = Window.partitionBy(*group_by).orderBy(
        F.asc_nulls_last("value"), F.desc("id")
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = [
        (
            ordering.with_position(df, order, "x", group_by),
            F.row_number().over(window).cast("bigint"),
        ),
        (
            ordering.with_running_total(df, "id", order, "x", group_by),
            F.sum("id").over(window),
        ),
        (
            ordering.with_previous(df, F.col("rare"), order, "x", group_by),
            F.last("rare", True).over(preceding),
        ),
    ]
    for actual_df, expected_col in cases:
        assert_same(actual_df, df.withColumn("x", expected_col))
    assert largest_partition_share(cases[0][0]) < 0.02


@pytest.mark.parametrize("dense", [False, True])
def test_ranks_match_pandas(spark, tight_spark, dense):
    for session in (spark, tight_spark):
        actual = ordering.with_rank(
            make_skewed_df(session).where("id < 200"), "value", dense=dense
        ).toPandas()
        expected = actual.value.rank(
            method="dense" if dense else "min", ascending=False
        )
        pd.testing.assert_series_equal(actual["rank"], expected, check_names=False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(tight_spark, how):
    facts = make_skewed_df(tight_spark)
    lookup = tight_spark.range(300).selectExpr("int(id div 2) AS key", "id AS name")
    expected = facts.join(lookup, "key", how)
    assert_same(
        join_lookup(facts, lookup, ["key"], how, spread_by=["id"]).select(
            *expected.columns
        ),
        expected,
    )


def test_join_salts_hot_key_when_lookup_exceeds_broadcast_threshold(spark):
    settings = {
        BROADCAST_BYTES.key: 1000,
        ROWS_PER_TASK.key: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    settings |= {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with overridden(spark, settings):
        facts = make_skewed_df(spark).coalesce(1).dropna(subset="key")
        lookup = spark.range(301).toDF("key")
        assert largest_partition_share(facts.join(lookup, "key")) > 0.3
        assert (
            largest_partition_share(
                join_lookup(facts, lookup, ["key"], spread_by=["id"])
            )
            < 0.12
        )


def test_quotients_round_half_away_from_zero(spark):
    pairs = [
        (num, denom)
        for num in (0, 1, 201, -201, 1005, 2675, 10**12 + 5)
        for denom in (3, 8, 200, 1000)
    ]
    df = spark.createDataFrame(
        pa.table(dict(zip(("top", "bottom"), zip(*pairs, (1, 0)))))
    )
    for num, denom, actual in df.withColumn(
        "q", rounded_quotient(df.top, df.bottom)
    ).collect():
        assert actual == (
            float((Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if denom
            else None
        )


def test_conform_normalizes_input_to_declared_schema(spark):
    columns = {
        " IATA_Code": [123],
        "Airport ": ["a"],
        "CITY": ["b"],
        "state": ["c"],
        "latitude": [math.nan],
        "x": [1],
    }
    raw_df = spark.createDataFrame(pa.table(columns))
    conformed_df = conform(raw_df, AIRPORTS)
    assert dict(conformed_df.dtypes) == {
        "x": "bigint",
        **{field.name: field.type for field in AIRPORTS.fields},
    }
    assert sorted_rows(conformed_df, "iata_code", "latitude", "longitude") == [
        ("123", None, None)
    ]
    with pytest.raises(ValidationError, match=r"lacks the required columns \['city'\]"):
        conform(raw_df.drop("CITY"), AIRPORTS)
