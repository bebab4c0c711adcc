"""Skew-tolerant window functions over each key's ordered rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from ledgermart.functions.dates import floor_div
from ledgermart.operators.matching import join_null_safe
from ledgermart.operators.slices import IS_HOT, SLICE, slice_hot_keys

_BLOCK_LENGTH_IN_FRAMES = 64


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key.

    A standard window sends all of a key's rows to one task. A timeline evaluates the window on each slice of a hot key,
    then joins each slice to a one-row summary of the preceding or following slices. The results match a standard
    window, and if there are no hot keys, so does the query plan.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order_by: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        key_source: DataFrame | None = None,
    ) -> Timeline:
        """Create a timeline ordered ascending, nulls first. ``order_by`` should be unique within each key.

        Hot keys are detected in ``key_source`` if given: a table with similar per-key counts that is cheaper to read.
        """
        return cls(
            slice_hot_keys(df, keys, order_by, key_source), tuple(keys), tuple(order_by)
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the columns added so far, excluding the internal slice columns."""
        return self._rows.drop(IS_HOT, SLICE)

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Subsequent calculations use only the rows that remain."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, *fields: Column | str) -> Timeline:
        """Add a struct of ``fields`` from the previous row; it is null on a key's first row."""
        return self._with_neighbour(name, fields, lag, max_by)

    def with_next(self, name: str, *fields: Column | str) -> Timeline:
        """Add a struct of ``fields`` from the next row; it is null on a key's last row."""
        return self._with_neighbour(name, fields, lead, min_by)

    def with_position(self, name: str) -> Timeline:
        """Add a 1-based row number within each key."""
        return self.with_running_sums(**{name: lit(1)})

    def with_running_sums(self, **values: Column) -> Timeline:
        """Add the running sum of each value, including the current row and treating nulls as zero."""
        zero = lit(0)
        return self._calculate(
            values,
            within=lambda value, window: coalesce(
                F.sum(value).over(_cumulative_window(window, 0)), zero
            ),
            summary=F.sum,
            across=lambda summary, window: F.sum(summary).over(
                _cumulative_window(window, -1)
            ),
            combine=lambda local, carry: local + coalesce(carry, zero),
        )

    def with_running_max(
        self, name: str, value: Column, include_current: bool = True
    ) -> Timeline:
        """Add the running maximum of ``value``, ignoring nulls."""
        return self._calculate(
            {name: value},
            within=lambda value, window: F.max(value).over(
                _cumulative_window(window, 0 if include_current else -1)
            ),
            summary=F.max,
            across=lambda summary, window: F.max(summary).over(
                _cumulative_window(window, -1)
            ),
            combine=greatest,
        )

    def _with_neighbour(
        self,
        name: str,
        fields: Sequence[Column | str],
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> Timeline:
        def apply_offset(value: Column, window: WindowSpec) -> Column:
            return offset_fn(value).over(window)

        return self._calculate(
            {name: struct(*fields)},
            within=apply_offset,
            summary=lambda value: boundary_agg(value, struct(*self.order_by)),
            across=apply_offset,
            combine=coalesce,
        )

    def _calculate(
        self,
        values: Mapping[str, Column],
        within: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Apply ``within`` to each slice, ``across`` to the per-slice summaries, and ``combine`` to the two results."""
        is_sliced = SLICE in self._rows.columns
        window = Window.partitionBy(
            *self.keys, *([IS_HOT, SLICE] if is_sliced else [])
        ).orderBy(*self.order_by)
        df = self._rows.withColumns(
            {name: within(value, window) for name, value in values.items()}
        )
        if not is_sliced:
            return replace(self, _rows=df)

        slice_keys = [*self.keys, SLICE]
        carry_cols = {name: f"_carried_{name}" for name in values}
        hot_slices = self._rows.where(IS_HOT).groupBy(*slice_keys)
        summaries_df = hot_slices.agg(
            *(summary(value).alias(name) for name, value in values.items())
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_exprs = (
            across(col(name), cross_slice_window).alias(carry_cols[name])
            for name in values
        )
        carry_df = summaries_df.select(*slice_keys, *carry_exprs)
        # Safe to broadcast: there is one row per hot-key slice, and the shuffle partition count bounds the slice count.
        df = join_null_safe(df, broadcast(carry_df), slice_keys, "left")
        df = df.withColumns(
            {name: combine(col(name), col(carry_cols[name])) for name in values}
        )
        return replace(self, _rows=df.drop(*carry_cols.values()))


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    gap: timedelta,
    name: str,
    end: str | None = None,
) -> DataFrame:
    """Split each key's rows into sessions at gaps longer than ``gap``, and add the session start time as ``name``.

    The first ``order_by`` column is the timestamp. If the rows are intervals, ``end`` names their end time column.
    """
    start = col(order_by[0])
    timeline = Timeline.of(df, keys, order_by).with_running_max(
        "_reach", col(end or order_by[0]), False
    )
    is_session_start = col("_reach").isNull() | (start > col("_reach") + lit(gap))
    return timeline.with_running_max(name, when(is_session_start, start)).rows.drop(
        "_reach"
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over a trailing window of up to ``window_size`` rows, excluding the current row.

    Each key's rows are split into blocks by row number, and the last rows of each block are replicated into the next.
    """
    row_number = col("_position")
    block_size = window_size * _BLOCK_LENGTH_IN_FRAMES
    primary_block = floor_div(row_number, block_size)
    last_block = floor_div(row_number + window_size, block_size)
    numbered_df = Timeline.of(df, keys, order_by).with_position("_position").rows
    replicated_df = numbered_df.withColumn(
        "_block", explode(sequence(primary_block, last_block))
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_number)
        .rowsBetween(-window_size, -1)
    )
    aggregated_df = replicated_df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    return aggregated_df.where(col("_block") == primary_block).drop(
        "_position", "_block"
    )
