"""Look up a single record in a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def trace_record(
    df: DataFrame,
    key: str,
    value: object,
    columns: Sequence[Column | str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` from the rows where ``key`` equals ``value``, sorted by ``order_by`` if given."""
    matched_df = df.where(col(key) == lit(value)).select(*columns)
    return matched_df.orderBy(*order_by) if order_by else matched_df
