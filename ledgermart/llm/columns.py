"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, make_valid_utf8


def text_or_empty(column: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    text = (col(column) if isinstance(column, str) else column).cast("string")
    return coalesce(make_valid_utf8(text), lit(""))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map of bounded size from a single literal, rather than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
