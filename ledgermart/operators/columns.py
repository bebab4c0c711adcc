"""Narrow transformations that add or reshape columns without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull

from ledgermart.functions.keys import hash_key, serial_key

ColumnRule = str | tuple[str, Callable[[Column], Column]]


def standardize(
    df: DataFrame, rules: Mapping[str, ColumnRule], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Rename, clean and cast columns in a single projection.

    ``rules`` maps each output column to its source column, or to a tuple of the source column and a cleaning
    function. The columns in ``keep`` are appended unchanged; all others are dropped.
    """

    def apply_rule(rule: ColumnRule) -> Column:
        if isinstance(rule, str):
            return col(rule)
        source_col, clean_fn = rule
        return clean_fn(col(source_col))

    return df.select(
        *(apply_rule(rule).alias(name) for name, rule in rules.items()), *keep
    )


def with_surrogate_key(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> DataFrame:
    """Prepend a deterministic 64-bit surrogate key derived only from the values of ``columns``."""
    return df.select(surrogate_key(columns).alias(key_col), "*")


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return the key expression used by :func:`with_surrogate_key`, for deriving a foreign key without a join."""
    if len(columns) == 1:
        return serial_key(col(columns[0]).cast("string"))
    return hash_key(*map(col, columns))


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from recomputing it in downstream filters.

    Spark pushes a filter below a projection by inlining the projected expression once per reference. It does not do
    this for generator output, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(col_name, explode(array(expr)))


def filter_on_computed_column(
    df: DataFrame, col_name: str, condition: Callable[[Column], Column] = isnotnull
) -> DataFrame:
    """Filter on an expensive derived column while evaluating it only once. Keeps non-null values by default."""
    return with_pushdown_barrier(df, col_name, col(col_name)).where(
        condition(col(col_name))
    )
