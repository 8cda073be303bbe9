"""Normal, Student's t and F distribution functions for regression inference."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three rational approximations to the normal quantile in Wichura (1988), Algorithm AS 241. Entries are
# (numerator, denominator) coefficient pairs in ascending order of degree.
_CENTRAL_COEFFICIENTS = (
    (3.3871328727963666080, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.18700749205790830),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.895800092710610),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.4952788528545610),
)
_TAIL_COEFFICIENTS = (
    (1.42343711074968357734, 1.0),
    (4.63033784615654529590, 2.05319162663775882187),
    (5.76949722146069140550, 1.67638483018380384940),
    (3.64784832476320460504, 0.689767334985100004550),
    (1.27045825245236838258, 0.148103976427480074590),
    (0.241780725177450611770, 0.0151986665636164571966),
    (0.0227238449892691845833, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.65790464350110377720, 1.0),
    (5.46378491116411436990, 0.599832206555887937690),
    (1.78482653991729133580, 0.136929880922735805310),
    (0.296560571828504891230, 0.0148753612908506148525),
    (0.0265321895265761230930, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)

_MAX_SHAPE_PARAMETER = 1e8


def normal_quantile(lower_weight: str, upper_weight: str) -> Column:
    """Return the standard normal quantile at ``lower_weight / (lower_weight + upper_weight)``.

    Both weights are positive SQL expressions. Passing them separately preserves full precision in the upper tail,
    where the probability would be very close to 1.
    """
    total = f"double(({lower_weight}) + ({upper_weight}))"
    offset = f"((({lower_weight}) - ({upper_weight})) / {total} / 2)"
    tail_distance = f"sqrt(-ln(least({lower_weight}, {upper_weight}) / {total}))"
    return F.expr(f"""CASE
            WHEN abs({offset}) <= 0.425D THEN {offset} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {offset} * {offset}")}
            WHEN {tail_distance} <= 5 THEN sign({offset}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"{tail_distance} - 1.6D")}
            ELSE sign({offset}) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"{tail_distance} - 5D")}
        END""")


def f_survival(value: float, numerator_df: float, denominator_df: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``value``."""
    if value <= 0:
        return 1.0
    a, b = denominator_df / 2, numerator_df / 2
    odds = numerator_df * value / denominator_df
    if a > _MAX_SHAPE_PARAMETER:
        # Cap the shape parameter: the distribution has converged to its limit, and x would lose precision near 1.
        a, odds = _MAX_SHAPE_PARAMETER, math.expm1(
            math.log1p(odds) * a / _MAX_SHAPE_PARAMETER
        )
    x = 1 / (1 + odds)
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if x < (a + 1) / (a + b + 2):
        return prefactor * _beta_continued_fraction(a, b, x) / a
    return 1 - prefactor * _beta_continued_fraction(b, a, odds * x) / b


def t_two_sided_p_value(value: float, df: float) -> float:
    """Return the two-sided p-value of the t-statistic ``value``."""
    return f_survival(value * value, 1, df)


def t_critical(level: float, df: float) -> float:
    """Find the two-sided critical t-value for a confidence ``level`` by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, df) > 1 - level:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if t_two_sided_p_value(middle, df) > 1 - level
            else (low, middle)
        )
    return high


def _rational_function_sql(coefficients: Sequence[tuple[float, float]], x: str) -> str:
    """Build SQL for the ratio of two polynomials in ``x`` using Horner's rule."""
    numerator, denominator = (f"{leading_coef!r}D" for leading_coef in coefficients[-1])
    for numerator_coef, denominator_coef in reversed(coefficients[:-1]):
        numerator = f"({numerator_coef!r}D + ({x}) * {numerator})"
        denominator = f"({denominator_coef!r}D + ({x}) * {denominator})"
    return f"{numerator} / {denominator}"


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for the difference of two log-gammas to avoid catastrophic cancellation.
    lgamma_diff = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(a + b) - 1)
        - small / (12 * large * (a + b))
    )
    return math.lgamma(small) - lgamma_diff


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 400) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    tail = 1.0
    for m in range(depth, -1, -1):
        tail = (
            1 + (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / tail
        )
        tail = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / tail
    return 1 / tail
