"""Extract typed columns from JSON strings, parsing each payload only once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgermart.functions.variants import JsonReader, json_elements, quote_json_numbers
from ledgermart.operators.columns import with_pushdown_barrier

JsonFields = Mapping[str, tuple[str, JsonReader]]


def flatten_json(
    rows: DataFrame, payload: str, fields: JsonFields, is_valid: str | None = None
) -> DataFrame:
    """Add a column for each of ``fields``, given as ``name: (path, reader)``.

    All fields are null unless ``payload`` is exactly one valid JSON value. ``is_valid`` optionally names a boolean
    column for the result of that check. Spark's parser also rejects strings longer than 20 million characters and
    values nested a thousand levels deep.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload in an array with its
    # own hash appended as a sentinel: the hash is the second element only if the payload was a single value.
    sentinel = xxhash64(payload)
    quoted_json = quote_json_numbers(col(payload))
    wrapped_document = try_parse_json(
        concat(lit("["), quoted_json, lit(","), sentinel.cast("string"), lit("]"))
    )
    document = col("_document")
    valid_document = when(
        try_variant_get(document, "$[1]", "long") == sentinel, document
    )
    parsed_df = with_pushdown_barrier(
        rows.withColumn("_document", wrapped_document), "_document", valid_document
    )

    columns = {
        name: reader(document, f"$[0]{path.removeprefix('$')}")
        for name, (path, reader) in fields.items()
    }
    if is_valid:
        columns[is_valid] = document.isNotNull()
    return parsed_df.withColumns(columns).drop("_document")


def explode_json_array(
    rows: DataFrame, payload: str, fields: JsonFields, path: str = "$"
) -> DataFrame:
    """Explode the JSON array at ``path`` into one row per element, extracting ``fields`` from each.

    The parent row's columns are kept. A payload that is invalid or has no array at ``path`` produces no rows.
    """
    arrays_df = flatten_json(rows, payload, {"_element": (path, json_elements)})
    elements_df = arrays_df.withColumn("_element", explode("_element"))
    columns = {
        name: reader(col("_element"), field_path)
        for name, (field_path, reader) in fields.items()
    }
    return elements_df.withColumns(columns).drop("_element")
