"""Statistical column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# erfc is evaluated inside the JVM: below the switch point from the
# positive-term series erf(x) = 2/sqrt(pi) e^(-x^2) sum 2^k x^(2k+1)/(2k+1)!!,
# above it from the continued fraction
# erfc(x) = e^(-x^2)/sqrt(pi) / (x + (1/2)/(x + (2/2)/(x + (3/2)/(x + ...)))),
# evaluated from its tail.  Relative error stays below 1e-12 up to underflow.
ERFC_SWITCH = 2.0
ERFC_SERIES_TERMS = 80
ERFC_FRACTION_TERMS = 120


def _erfc_nonnegative(x: Column) -> Column:
    x2 = x * x
    start = F.struct(x.alias("t"), x.alias("s"))

    def add_term(acc, k):
        t = acc["t"] * F.lit(2.0) * x2 / (F.lit(2.0) * k + F.lit(1.0))
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(ERFC_SERIES_TERMS - 1)), start, add_term, lambda acc: acc["s"])
    near = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-x2) * series
    fraction = F.aggregate(
        F.sequence(F.lit(ERFC_FRACTION_TERMS), F.lit(1), F.lit(-1)),
        x,
        lambda acc, k: x + (k.cast("double") / F.lit(2.0)) / acc,
    )
    far = F.exp(-x2) / (F.lit(math.sqrt(math.pi)) * fraction)
    return F.when(x < F.lit(ERFC_SWITCH), near).otherwise(far)


def erfc(c: Column) -> Column:
    """Complementary error function as a column expression, accurate far
    into the tail (p-values of 1e-300 keep their digits)."""
    x = c.cast("double")
    pos = _erfc_nonnegative(F.abs(x))
    return F.when(x.isNull() | F.isnan(x), x).when(x >= 0, pos).otherwise(F.lit(2.0) - pos)


def two_sided_normal_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Bound to [lo, hi]; NULL and NaN pass through unchanged."""
    return (
        F.when(c.isNull() | F.isnan(c), c)
        .when(c < F.lit(lo), F.lit(lo))
        .when(c > F.lit(hi), F.lit(hi))
        .otherwise(c)
    )


def linear_score(intercept: float, terms: list[tuple[float, Column]]) -> Column:
    """``intercept + sum(weight * column)``."""
    out = F.lit(float(intercept))
    for weight, col in terms:
        out = out + F.lit(float(weight)) * col
    return out
