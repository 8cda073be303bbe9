"""Exact rounding of quotients to two decimal places.

A quotient such as 1.005 has no exact double representation, so rounding after a floating-point division can
break ties in the wrong direction. These expressions round with integer division on decimals instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide an integer or decimal by a count and round half away from zero to two places. Null if the count is 0."""
    return _rounded_hundredths(numerator, denominator) / 100.0


def rounded_mean(integer_sum: Column, fractional_sum: Column, count: Column) -> Column:
    """Like ``rounded_quotient``, for a positive total of any size split into an integer-valued double and a decimal."""
    remainder = integer_sum % count
    return (
        (integer_sum - remainder) / count * 100
        + _rounded_hundredths(remainder.cast("bigint") + fractional_sum, count)
    ) / 100.0


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_quotient(count * 100, total)


def _rounded_hundredths(numerator: Column, denominator: Column) -> Column:
    dividend = numerator.try_cast("decimal(33, 12)")
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(19, 0)")
    return F.call_function(
        "div",
        dividend * 200 + F.when(dividend < 0, -divisor).otherwise(divisor),
        divisor * 2,
    )
