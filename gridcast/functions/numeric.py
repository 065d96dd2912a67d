"""Numeric helpers: rounded means, cyclical terms and guarded correlations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL so that "missing" has one representation."""
    return F.when(~F.isnan(value), value)


def rounded_mean(value: Column, scale: int) -> Column:
    """Mean of the non-NULL values rounded once, half away from zero, to ``scale`` places.

    The sum and count are aggregated separately and divided once, so a decimal input
    is not rounded to an intermediate scale first. NULL when there are no values.
    """
    total = F.sum(value)
    count = F.count(value)
    return F.when(count > 0, F.round(total / count, scale))


def as_decimal(value: Column, precision: int, scale: int, what: str) -> Column:
    """Cast to DECIMAL(precision, scale), failing the job when the value does not fit."""
    limit = 10 ** (precision - scale)
    return F.when(
        F.abs(value) >= F.lit(limit),
        F.raise_error(F.concat(F.lit(f"{what} does not fit DECIMAL({precision},{scale}): "), value.cast("string"))),
    ).otherwise(value.cast(f"decimal({precision},{scale})"))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = F.lit(2 * math.pi) * value / F.lit(period)
    return F.sin(angle), F.cos(angle)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL when fewer than two
    pairs or either side is constant, and clamped to [-1, 1] against rounding."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    r = F.corr(xs, ys)
    valid = (F.count(xs) >= 2) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return F.when(valid & ~F.isnan(r), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
