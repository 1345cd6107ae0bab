"""Division, sums and standard deviation with explicit handling of nulls, zeros and rounding ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles. Return null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_int_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers, truncating toward zero. Return null if the denominator is zero."""
    return F.call_function("div", numerator, F.nullifzero(F.lit(denominator)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_stddev(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the population standard deviation of integers, rounded half up to a whole number.

    A floating-point square root can round the wrong way near .5, so it is used only for the
    floor. Exact decimal arithmetic then decides whether to round up.
    """
    decimal_type = "decimal(38,0)"
    scaled_variance = (
        count * sum_of_squares.cast(decimal_type) - total.cast(decimal_type) * total
    )
    stddev_floor = F.floor(F.try_divide(F.sqrt(scaled_variance), count))
    scaled_midpoint = (2 * stddev_floor + 1).cast(decimal_type) * count
    return (
        stddev_floor
        + (4 * scaled_variance >= scaled_midpoint * scaled_midpoint).cast("int")
    ).cast("double")
