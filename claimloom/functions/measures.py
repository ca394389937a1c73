"""Exact monetary totals, means and percentages.

Spark's ``avg`` and ``/`` either use doubles or introduce double rounding, and both can change a
result by 0.01: 23 of 160 comes out as 14.37% instead of 14.38%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The type of every reported sum, mean and percentage.
TOTAL = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def sum_or_zero(count: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide to two decimal places, rounding half away from zero; null if the denominator is 0.

    Truncating to three places by integer division does not affect the rounded result.
    """
    thousandths = F.call_function(
        "div",
        _to_column(numerator).cast("decimal(32,2)") * 1000,
        F.nullif(_to_column(denominator), F.lit(0)),
    )
    return (thousandths.cast("decimal(20,0)") / 1000).cast(TOTAL)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded like :func:`ratio`."""
    return ratio(_to_column(numerator) * 100, denominator)


def mean(value: Column | str) -> Column:
    """Average a column's non-null values, rounded like :func:`ratio`."""
    return ratio(F.sum(value), F.count(value))
