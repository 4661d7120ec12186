"""Ratio and sum expressions. Division by zero returns null.

The order of operations is deliberate: 23 / 160 * 100 rounds to 14.37, 23 * 100 / 160 to 14.38.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, try_divide, when


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def or_nan(comparison: Column, value: Column | str) -> Column:
    """Extend a comparison to match NaN explicitly, making it safe for Parquet predicate pushdown.

    Parquet statistics may exclude NaN, so a plain comparison can skip a row group that contains
    one.
    """
    return comparison | isnan(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `percent` rounded to two decimal places, with ties rounded away from zero."""
    return F.round(percent(numerator, denominator), 2)


def growth_percent(current: str, base: str) -> Column:
    """Return the percentage change from `base` to `current`. A negative base flips the sign."""
    return percent(col(current) - col(base), base)


def per_hour(amount: Column | str, seconds: Column) -> Column:
    """Return the hourly rate of `amount` over a duration in seconds."""
    return try_divide(amount, seconds / 3600.0)


def sum_counts(counts: Column | str) -> Column:
    """Sum counts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(counts), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`]. Null stays null and NaN becomes `high`."""
    return when(value < low, low).when(value > high, high).otherwise(value)
