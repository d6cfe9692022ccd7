"""Numeric helpers: which values count as usable measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """The value as a double, with NaN and the two infinities turned into NULL."""
    as_double = value.cast("double")
    bad = F.isnan(as_double) | (F.abs(as_double) == F.lit(float("inf")))
    return F.when(~bad, as_double)


def not_nan_or_null(value: Column) -> Column:
    """The value as a double, with NaN turned into NULL (infinities kept)."""
    as_double = value.cast("double")
    return F.when(~F.isnan(as_double), as_double)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
