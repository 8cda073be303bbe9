"""Suggested replacements for airport codes missing from the lookup table, such as station numbers and typos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.joins import join_lookup
from offblock.sources.scratch import materialize

# Identifies the origin or destination of a flight number, which is normally the same airport every day.
_FLIGHT_ENDPOINT_KEY = ("airline", "flight_number", "side")


def suggest_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Suggest a known airport for each unknown code, based on the routes of the same flight numbers on other days.

    Each occurrence of an unknown code votes for the most frequent known airport at the same flight endpoint.
    ``suggested_code`` is the code with the most votes, with ties broken alphabetically, or null if there are no votes.
    ``agreeing_uses`` is its vote count; compare it with ``uses`` to gauge confidence.
    """
    endpoints = flights.selectExpr(
        "airline",
        "flight_number",
        "posexplode(array(origin_airport, destination_airport)) AS (side, code)",
    )
    known_codes = airports.selectExpr("iata_code AS code", "true AS known").distinct()
    code_counts = endpoints.groupBy(*_FLIGHT_ENDPOINT_KEY, "code").count()
    usage = materialize(
        join_lookup(code_counts, known_codes, ["code"], spread_by=_FLIGHT_ENDPOINT_KEY)
    )

    top_codes = (
        usage.filter("known")
        .groupBy(*_FLIGHT_ENDPOINT_KEY)
        .agg(F.expr("min_by(code, struct(-count, code)) AS usual"))
    )
    votes = (
        join_lookup(
            usage.filter("known IS NULL"),
            top_codes,
            _FLIGHT_ENDPOINT_KEY,
            spread_by=["code"],
        )
        .groupBy("code", "usual")
        .agg(F.expr("sum(count) AS votes"))
    )
    return votes.groupBy("code").agg(
        F.expr("sum(votes) AS uses"),
        F.expr("min_by(usual, struct(usual IS NULL, -votes, usual)) AS suggested_code"),
        F.expr("max(IF(usual IS NULL, 0, votes)) AS agreeing_uses"),
    )
