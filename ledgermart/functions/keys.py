"""Surrogate keys derived from business keys, so they need no coordination and are stable across rebuilds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, regexp_extract, xxhash64

# Up to 18 trailing digits, the most that are guaranteed to fit in a signed 64-bit integer.
_NUMERIC_SUFFIX_PATTERN = r"\d{1,18}\z"


def hash_key(*columns: Column) -> Column:
    """Hash the given columns into a non-null 64-bit key.

    Spark's hash skips nulls, so each column's null flag is also hashed to distinguish ("a", null) from (null, "a").
    """
    return xxhash64(*columns, *(column.isNull() for column in columns))


def serial_key(identifier: Column) -> Column:
    """Derive a 64-bit key from a string id that stays unique across trillions of sequential ids.

    Plain 64-bit hashes start to collide at a few billion values. This hashes only the prefix and the length of the
    numeric suffix, then XORs in the suffix, so ids in the same sequence never collide. Other ids get a plain hash.
    """
    suffix = regexp_extract(identifier, _NUMERIC_SUFFIX_PATTERN, 0)
    prefix = left(identifier, length(identifier) - length(suffix))
    return xxhash64(prefix, length(suffix)).bitwiseXOR(
        concat(lit("0"), suffix).cast("long")
    )
