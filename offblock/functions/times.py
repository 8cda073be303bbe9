"""Date and time expressions for flights.

Instants are epoch minutes: whole minutes since 1970-01-01 UTC. Plain arithmetic keeps them independent of the
session time zone, and an invalid date or clock time returns null whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

_LEAP_YEAR = "year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0)"
_MONTH_LENGTH = f"CASE WHEN month = 2 THEN IF({_LEAP_YEAR}, 29, 28) WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END"


def has_flight_date() -> Column:
    """True when ``year``, ``month`` and ``day`` form a valid date in the years 1 to 9999."""
    return F.expr(
        f"year >= 1 AND year <= 9999 AND month >= 1 AND month <= 12 AND day >= 1 AND day <= {_MONTH_LENGTH}"
    )


def is_clock_time(column: str) -> Column:
    """True for an hhmm value from 0 to 2400 with minutes under 60."""
    return F.expr(f"{column} >= 0 AND {column} <= 2400 AND {column} % 100 < 60")


def has_planned_departure() -> Column:
    return has_flight_date() & is_clock_time("scheduled_departure")


def flight_date() -> Column:
    return F.when(
        has_flight_date(), F.expr("make_date(int(year), int(month), int(day))")
    )


def minute_of_day(column: str) -> Column:
    """Convert an hhmm value to minutes since midnight; 2400 becomes 1440."""
    return F.when(
        is_clock_time(column), F.expr(f"{column} div 100 * 60 + {column} % 100")
    )


def planned_departure() -> Column:
    """Return the scheduled departure in epoch minutes."""
    return F.unix_date(flight_date()).cast("bigint") * MINUTES_PER_DAY + minute_of_day(
        "scheduled_departure"
    )


def weekday_of(epoch_minutes: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). The Unix epoch was a Thursday."""
    return F.pmod(F.floor(epoch_minutes / MINUTES_PER_DAY) + 3, F.lit(7)) + 1


def hour_of(epoch_minutes: Column) -> Column:
    return F.floor(F.pmod(epoch_minutes, F.lit(MINUTES_PER_DAY)) / 60)


def utc_date(timestamp: str) -> Column:
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(timestamp), "month")


def month_start(year: int, month: Column) -> Column:
    return F.make_date(F.lit(year), month.cast("int"), F.lit(1))


def month_number(date: str) -> Column:
    """Return a sequential month index for a date, so that subtracting two gives a number of calendar months."""
    return F.expr(f"year({date}) * 12 + month({date})")
