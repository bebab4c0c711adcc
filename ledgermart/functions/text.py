"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

# The characters with the Unicode White_Space property, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's default ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def proper_name(text: Column) -> Column:
    """Trim a name and title-case each space- or hyphen-separated part."""
    parts = split(strip(text), "(?<=[ -])")
    capitalized_parts = transform(
        parts,
        lambda part: concat(upper(substring(part, 1, 1)), lower(substr(part, lit(2)))),
    )
    return array_join(capitalized_parts, "")


def digits_only(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]", "")


def letters_only(text: Column) -> Column:
    """Remove all characters except Unicode letters."""
    return regexp_replace(text, r"\P{L}", "")


def strip_prefix(text: Column, *prefixes: str) -> Column:
    """Remove the first matching prefix in ``prefixes``, at most once."""
    stripped = text
    for prefix in reversed(prefixes):
        stripped = when(
            text.startswith(prefix), substr(text, lit(len(prefix) + 1))
        ).otherwise(stripped)
    return stripped


def substring_before(text: Column, *separators: str) -> Column:
    """Return the text before the first occurrence of any separator, or the whole text if none is found."""
    for separator in separators:
        text = substring_index(text, separator, 1)
    return text
