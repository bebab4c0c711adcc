"""Parse raw string values into typed columns. Malformed values become null.

Spark's casts are more lenient than the feed formats (``2001`` as a date, ``1e3`` as a number), so each value is first
validated with a regex and the cast only has to reject invalid dates and times. Leading and trailing spaces are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

from ledgermart.functions.money import MONEY_TYPE

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_DOTTED_DATE_PATTERN = rf"(\d\d?)\.(\d\d?)\.({_YEAR_PATTERN})"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?"
)
_NUMBER_PATTERN = r"[+-]?\d{1,29}(?:\.\d+)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def parse_date(text: Column) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_dotted_date(text: Column) -> Column:
    """Parse a date in ``DD.MM.YYYY`` format. Leading zeros in the day and month are optional."""
    return when(
        _matches_pattern(text, _DOTTED_DATE_PATTERN),
        regexp_replace(text, _DOTTED_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator, up to six fractional digits and optional offset."""
    # The session is in UTC, so a trailing Z is redundant. Removing it avoids a per-row time zone lookup in the cast.
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN),
        replace(text, lit("Z")).try_cast("timestamp"),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to nine decimal places."""
    return when(_matches_pattern(text, _NUMBER_PATTERN), text.try_cast(MONEY_TYPE))
