"""Exact decimal arithmetic on amounts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, try_add, try_multiply, when

MONEY_TYPE = "decimal(38,9)"


def multiply(amount: Column, rate: Column) -> Column:
    """Return ``amount * rate`` rounded half away from zero to nine decimal places, or null on overflow.

    The direct product has scale 18, leaving only 20 integer digits. If it overflows, the amount's integer and
    fractional parts are multiplied separately; only the fractional product needs rounding.
    """

    def multiply_by_rate(factor: Column) -> Column:
        return try_multiply(factor, rate).cast(MONEY_TYPE)

    fraction = amount % 1
    split_product = try_add(
        multiply_by_rate((amount - fraction).cast("decimal(29,0)")),
        multiply_by_rate(fraction),
    )
    return coalesce(multiply_by_rate(amount), split_product)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0).cast(MONEY_TYPE))


def inflow(amount: Column) -> Column:
    """Return the amount if it is positive, otherwise null."""
    return when(amount > 0, amount)


def outflow(amount: Column) -> Column:
    """Return the absolute amount if it is negative, otherwise null."""
    return when(amount < 0, negate(amount))


def negate(amount: Column) -> Column:
    """Return ``-amount`` with full 38-digit precision. Spark's unary minus and ``abs`` round decimals to 34 digits."""
    return 0 - amount


def abs_amount(amount: Column) -> Column:
    """Return the absolute value of the amount without losing precision."""
    return greatest(amount, negate(amount))
