"""Date and time expressions. Day and month boundaries use the session time zone, UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hour, lit, pmod, trunc


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp, "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its quarter."""
    return trunc(timestamp, "quarter")


def day_start(day: date) -> Column:
    """Return the timestamp at the start of the given day."""
    return lit(day).cast("timestamp")


def is_night(timestamp: Column | str) -> Column:
    """Return whether a timestamp falls between 00:00 (inclusive) and 04:00 (exclusive)."""
    return hour(timestamp) < 4


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
