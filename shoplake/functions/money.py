"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean_half_up(total: Column, count: Column, scale: int = 2,
                       precision: int = 14) -> Column:
    """Mean of a sum of decimals, rounded half away from zero exactly once.

    ``total`` is the exact decimal sum with at most ``scale`` places and
    ``count`` the number of summed values. The quotient is an integer
    division in units of 10^-scale, so no intermediate rounding can tip a
    half the wrong way. Null when ``count`` is 0.
    """
    units = F.abs(total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = units * 2 + n
    den = n * 2
    whole = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(total < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})"))


def mean_as_double(total: Column, count: Column) -> Column:
    """Decimal sum divided by a count as a double; null when the count is 0."""
    return F.try_divide(total.cast("double"), count)
