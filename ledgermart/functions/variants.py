"""Typed accessors for parsed JSON. Each takes a variant column and a JSON path such as ``$.details.device``.

Parsing to a variant normalizes numbers (1.50 becomes 1.5) and rounds long ones. To preserve the original literals,
:func:`quote_json_numbers` first converts each number to a marker-prefixed string, which the accessors read as a number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    create_map,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from ledgermart.functions.money import MONEY_TYPE
from ledgermart.functions.parsing import parse_number

JsonReader = Callable[[Column, str], Column]

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# Two Unicode noncharacters, which are reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0\ufdef"
# Matches a digit where a JSON value can start. Most messages have none, and this is much cheaper than the next pattern.
_NUMBER_PREFILTER_PATTERN = r"[:,\[](?<!\d:)\s*+-?\d"
# Captures the text since the previous match, then the next number outside a string unless it is used as an object key.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'


def quote_json_numbers(text: Column) -> Column:
    """Convert every JSON number to a marker-prefixed string. The output is valid JSON if and only if the input is."""
    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return when(
        concat(lit("["), text).rlike(_NUMBER_PREFILTER_PATTERN), quoted
    ).otherwise(text)


def json_value(document: Column, path: str) -> Column:
    """Return the value as a variant, or null if the path is missing."""
    return document if path == "$" else try_variant_get(document, path, "variant")


def json_type(document: Column, path: str = "$") -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing path."""
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    type_name = try_element_at(
        type_map,
        regexp_extract(schema_of_variant(json_value(document, path)), "^[A-Z]+", 0),
    )
    return when(
        _get_string_or_number(document, path).startswith(_NUMBER_MARKER), "number"
    ).otherwise(type_name)


def json_text(document: Column, path: str) -> Column:
    """Return a string value or the original literal of a number or boolean, or null for any other type."""
    cast_text = try_variant_get(document, path, "string")
    original_text = replace(_get_string_or_number(document, path), lit(_NUMBER_MARKER))
    return coalesce(original_text, when(cast_text.isin("true", "false"), cast_text))


def json_string(document: Column, path: str) -> Column:
    """Return a string value, or null for any other type, including numbers."""
    text = _get_string_or_number(document, path)
    return when(~text.startswith(_NUMBER_MARKER), text)


def json_number(document: Column, path: str) -> Column:
    """Parse a JSON number or a valid numeric string as a decimal, or return null for anything else."""
    text = _get_string_or_number(document, path)
    literal = replace(text, lit(_NUMBER_MARKER))
    # An exponent of 6+ digits means zero or overflow. Cast via double, since an exact conversion could take hours.
    huge_exponent_value = when(
        literal.rlike(r"[eE][+-]?0*+\d{6}"),
        literal.try_cast("double").try_cast(MONEY_TYPE),
    )
    decimal_value = huge_exponent_value.otherwise(literal.try_cast(MONEY_TYPE))
    return when(text.startswith(_NUMBER_MARKER), decimal_value).otherwise(
        parse_number(text)
    )


def json_boolean(document: Column, path: str) -> Column:
    """Return a boolean value, or null for any other type, including the string ``"true"``."""
    return when(
        _has_type(document, path, "BOOLEAN"), try_variant_get(document, path, "boolean")
    )


def json_elements(document: Column, path: str) -> Column:
    """Return an array's elements as variants, or null for any other type."""
    return try_variant_get(document, path, "array<variant>")


def json_length(document: Column, path: str) -> Column:
    """Return an array's length, or null for any other type."""
    return array_size(json_elements(document, path)).cast("long")


def json_members(document: Column, path: str) -> Column:
    """Return an object as a map from key to variant, or null for any other type."""
    return try_variant_get(document, path, "map<string,variant>")


def json_source(document: Column, path: str) -> Column:
    """Serialize the value as JSON text, or return null if the path is missing."""
    # Casting to string is cheaper than to_json, but it leaves strings unquoted and turns JSON null into SQL null.
    non_string_json = when(
        _get_string_or_number(document, path).isNull(),
        try_variant_get(document, path, "string"),
    )
    serialized = coalesce(non_string_json, to_json(json_value(document, path)))
    return regexp_replace(serialized, f'"{_NUMBER_MARKER}([-+.eE0-9]+)"', "$1")


def _get_string_or_number(document: Column, path: str) -> Column:
    # Only string variants can be cast to binary, and the cast is much faster than checking the variant's type.
    return try_variant_get(document, path, "binary").cast("string")


def _has_type(document: Column, path: str, variant_type: str) -> Column:
    return schema_of_variant(json_value(document, path)) == variant_type
