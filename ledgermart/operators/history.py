"""Build history tables from a change log of full row images. The log must have one row per key and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    nullif,
    sequence,
    struct,
)

from ledgermart.functions.dates import month_start
from ledgermart.operators.matching import lookup_join
from ledgermart.operators.ranking import latest_per_key
from ledgermart.operators.timeline import Timeline


def drop_unchanged(
    changelog_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[Column | str],
) -> DataFrame:
    """Keep each key's first row and every row whose ``tracked_cols`` differ from the previous row.

    The comparison is null-safe. If a value changes and then reverts, all three rows are kept.
    """
    return _filter_changed_rows(
        Timeline.of(changelog_df, keys, [time_col]), tracked_cols
    ).rows.select(changelog_df.columns)


def build_scd2(
    changelog_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[Column | str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history, replacing ``time_col`` with ``valid_from``, ``valid_to`` and ``is_current``.

    Each row is a version, valid from its own timestamp (inclusive) to the next version's (exclusive), so a key's
    versions have no overlaps or gaps. Untracked columns come from the version's first row. See :class:`Timeline` for
    ``key_source``.
    """
    versions_df = (
        _filter_changed_rows(
            Timeline.of(changelog_df, keys, [time_col], key_source), tracked_cols
        )
        .with_next("_next", time_col)
        .rows
    )
    return versions_df.select(
        *(name for name in changelog_df.columns if name != time_col),
        col(time_col).alias("valid_from"),
        col("_next")[time_col].alias("valid_to"),
        col("_next").isNull().alias("is_current"),
    )


def backdate_first_versions(
    versions_df: DataFrame, keys: Sequence[str], valid_from: str = "valid_from"
) -> DataFrame:
    """Set ``valid_from`` to null on each key's first version, so that it also covers all earlier times."""
    min_valid_from_df = versions_df.groupBy(*keys).agg(
        F.min(valid_from).alias("_first")
    )
    return (
        lookup_join(versions_df, min_valid_from_df, keys)
        .withColumn(valid_from, nullif(valid_from, "_first"))
        .drop("_first")
    )


def _filter_changed_rows(
    timeline: Timeline, tracked_cols: Sequence[Column | str]
) -> Timeline:
    return timeline.with_previous("_before", *tracked_cols).where(
        ~struct(*tracked_cols).eqNullSafe(col("_before"))
    )


def build_month_end_snapshots(
    changelog_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return each key's latest row as of every month end in a range, with the month's first day as ``month``.

    The first ``order_by`` column is the timestamp and the rest are tiebreakers. A key has no snapshots before its
    first row.
    """
    start_month = lit(first_month.replace(day=1))
    end_month = lit(last_month.replace(day=1))
    before_cutoff_df = changelog_df.where(col(order_by[0]) < add_months(end_month, 1))
    with_month_df = before_cutoff_df.withColumn(
        "month", greatest(month_start(order_by[0]), start_month)
    )
    month_end_df = latest_per_key(with_month_df, [*keys, "month"], order_by)
    # Each key now has at most one row per month in the range, so every window partition is small.
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    month_ranges_df = month_end_df.withColumn(
        "_until", coalesce(add_months(next_month, -1), end_month)
    )
    months = sequence("month", "_until", expr("INTERVAL 1 MONTH"))
    return month_ranges_df.withColumn("month", explode(months)).drop("_until")
