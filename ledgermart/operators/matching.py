"""Equi-joins that tolerate skewed keys.

None of them forces a broadcast. Spark broadcasts a side that is below its broadcast threshold, and otherwise
shuffles both sides and splits skewed partitions across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, and on ``extra_condition`` if given."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined_df = rows.join(
        other.withColumnsRenamed(aliases),
        conditions if extra_condition is None else [*conditions, extra_condition],
        how,
    )
    return joined_df.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per key. Null keys never match.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, and a table just grouped
    by the join key would reuse its existing partitioning. The null-safe comparison partitions by a different
    expression, which forces a separate shuffle on that side.
    """
    return join_null_safe(
        rows, filter_not_null(lookup_df, *keys), keys, how, extra_condition
    )


def matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using a null-safe left semi join.

    Spark cannot split skewed partitions on the right side, so its keys are deduplicated first unless ``unique`` is set.
    """
    return join_null_safe(
        rows, _select_distinct_keys(other, keys, unique), keys, "left_semi"
    )


def not_matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows that :func:`matching` excludes, using a null-safe left anti join."""
    return join_null_safe(
        rows, _select_distinct_keys(other, keys, unique), keys, "left_anti"
    )


def _select_distinct_keys(
    rows: DataFrame, keys: Sequence[str], unique: bool
) -> DataFrame:
    return rows.select(*keys) if unique else rows.select(*keys).distinct()


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this can be pushed down to a Parquet scan."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
