"""Temporal joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from ledgermart.functions.dates import floor_div
from ledgermart.operators.columns import with_pushdown_barrier
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize, materialize_with_metrics

_MAX_VERSIONS_COMPARED = 128
_VERSIONS_PER_BIN = 16
_BRANCHING_FACTOR = 64


def point_in_time_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    at: Column,
    how: str = "left",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Join each fact to the version of its key for which ``valid_from <= at < valid_to``.

    A null bound is open-ended, a null timestamp never matches, and a key's versions must not overlap. ``versions_df``
    is read more than once, so it should be a stored or materialized table.

    Joining on the key alone would compare each fact with its key's entire history. Long histories are therefore split
    into equal-width time bins of a few versions each, and the bin becomes part of the join key. A bin that is still
    oversized, because its versions arrived in a burst, is subdivided. Short histories, the usual case, are not binned.
    """
    facts_df = with_pushdown_barrier(facts_df, "_at", at)
    start = col(valid_from)
    event_time = col("_at")
    end = col(valid_to)
    zero = lit(0).cast("long")
    covered_bins = sequence(
        coalesce(_bin_index(start), zero),
        coalesce(_bin_index(end), "_grid.last_cell", zero),
    )
    bin_cols: list[str] = []
    while True:
        join_keys = [*keys, *bin_cols]
        bin_specs_df, metrics = materialize_with_metrics(
            _build_time_bins(versions_df, join_keys, start, end)
        )
        if not metrics["rows"]:
            is_effective = (coalesce(start, event_time) <= event_time) & (
                end.isNull() | (event_time < end)
            )
            return lookup_join(
                facts_df, versions_df, join_keys, how, is_effective
            ).drop("_at", *bin_cols)
        bin_cols.append(f"_cell_{len(bin_cols)}")
        versions_df = materialize(
            lookup_join(versions_df, bin_specs_df, join_keys)
            .withColumn(bin_cols[-1], explode(covered_bins))
            .drop("_grid")
        )
        facts_df = (
            lookup_join(facts_df, bin_specs_df, join_keys)
            .withColumn(bin_cols[-1], coalesce(_bin_index(event_time), zero))
            .drop("_grid")
        )


def _build_time_bins(
    versions_df: DataFrame, join_keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return a bin spec for each join key with too many versions, spanning its first to its last version change."""
    first_change = F.min(unix_micros(end))
    last_change = F.max(unix_micros(start))
    num_bins = ceil(count("*") / _VERSIONS_PER_BIN)
    bin_spec = struct(
        first_change.alias("origin"),
        ((last_change - first_change + 1) / num_bins).alias("width"),
        (num_bins - 1).alias("last_cell"),
    )
    needs_binning = (count("*") > _MAX_VERSIONS_COMPARED) & (first_change < last_change)
    return filter_not_null(
        versions_df.groupBy(*join_keys).agg(
            when(needs_binning, bin_spec).alias("_grid")
        ),
        "_grid",
    )


def _bin_index(timestamp: Column) -> Column:
    """Return the timestamp's bin index, clamped to the valid range, or null if the bin spec or timestamp is null."""
    bin_spec = col("_grid")
    index = floor((unix_micros(timestamp) - bin_spec["origin"]) / bin_spec["width"])
    return (
        when(index < 0, 0)
        .when(index > bin_spec["last_cell"], bin_spec["last_cell"])
        .otherwise(index)
    )


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Inner join rows with equal keys whose timestamps are at most ``tolerance`` apart.

    Timestamps are binned at twice the tolerance, so each left row has to probe only two bins.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    bin_width = max(2 * tolerance_micros, 1)
    left_micros = unix_micros(left_time_col)
    right_micros = unix_micros(right_time_col)
    candidate_bins = sequence(
        floor_div(left_micros - tolerance_micros, bin_width),
        floor_div(left_micros + tolerance_micros, bin_width),
    )
    left = left.withColumn("_cell", explode(candidate_bins))
    right = right.withColumn("_cell", floor_div(right_micros, bin_width))
    return (
        left.join(right, [*keys, "_cell"])
        .where(F.abs(left_micros - right_micros) <= tolerance_micros)
        .drop("_cell")
    )


def sum_over_periods(
    periods_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    at: str,
    **values: Column,
) -> DataFrame:
    """For each distinct period, sum ``values`` over its key's events from ``start`` to ``end`` inclusive.

    Periods may overlap. Each sum is the difference between the running totals at the period's two boundaries, so an
    event is processed once no matter how many periods contain it.
    """
    start_side, event_side, end_side = -1, 0, 1
    event_sums_df = events_df.groupBy(
        *keys, col(at).alias("_at"), lit(event_side).alias("_side")
    ).agg(*(F.sum(value).alias(name) for name, value in values.items()))
    boundaries = (
        struct(time.alias("_at"), lit(side).alias("_side"))
        for time, side in ((start, start_side), (end, end_side))
    )
    boundaries_df = periods_df.select(
        *keys, struct("*").alias("_period"), inline(array(*boundaries))
    )
    combined_df = materialize(
        event_sums_df.unionByName(boundaries_df, allowMissingColumns=True)
    )
    timeline = Timeline.of(combined_df, keys, ["_at", "_side", "_period"])
    running_totals_df = timeline.with_running_sums(
        **{f"_total_{name}": col(name) for name in values}
    ).rows
    period_sums = (
        F.sum(col(f"_total_{name}") * col("_side")).alias(name) for name in values
    )
    return (
        running_totals_df.where(col("_side") != event_side)
        .groupBy("_period")
        .agg(*period_sums)
        .select("_period.*", *values)
    )


def asof_join_with_min_size(
    requests_df: DataFrame,
    offers_df: DataFrame,
    keys: Sequence[str],
    at: str,
    size_col: str,
    id_col: str,
) -> DataFrame:
    """For each request, find the latest offer with the same key, at or before its time and at least as large.

    Both inputs have the non-null columns ``keys``, ``at``, ``size_col`` and a unique ``id_col``. Timestamp ties between
    offers go to the greatest id. Returns the ``id_col`` of each matched request, with the offer's ``at``, ``size_col``
    and ``id_col`` in the struct ``offer``.

    Each key's offers are numbered in time order and indexed in a 64-ary tree whose nodes store the maximum size in
    their subtree. A request descends one level per join and probes two blocks of sibling nodes per level: the one
    containing its own position, and the latest earlier one known to contain a large enough offer.
    """
    columns = [*keys, at, size_col, id_col]
    combined_df = offers_df.select(*columns, lit(False).alias("_asks")).unionByName(
        requests_df.select(*columns, lit(True).alias("_asks"))
    )
    timeline = Timeline.of(materialize(combined_df), keys, [at, "_asks", id_col])
    timeline = timeline.with_running_sums(_offers=(~col("_asks")).cast("int"))
    numbered_df, metrics = materialize_with_metrics(
        timeline.rows, most_offers=F.max("_offers")
    )
    leaves_df = numbered_df.where(~col("_asks")).select(
        *keys,
        (col("_offers") - 1).alias("_node"),
        col(size_col).alias("_largest"),
        struct(at, size_col, id_col).alias("offer"),
    )
    request_cols = [*keys, id_col, size_col, "_offers"]
    search_state_df = numbered_df.where("_asks").select(
        *request_cols, lit(None).cast("long").alias("_best")
    )

    def join_candidates(nodes_df: DataFrame, span: int, how: str) -> DataFrame:
        """Join requests to the nodes of ``span`` offers that fully precede them and contain a large enough offer."""
        blocks = array_compact(
            array("_best", floor_div(col("_offers"), span * _BRANCHING_FACTOR))
        )
        is_candidate = (col("_node") < floor_div(col("_offers"), span)) & (
            col("_largest") >= col(size_col)
        )
        children_df = nodes_df.withColumn(
            "_block", floor_div(col("_node"), _BRANCHING_FACTOR)
        )
        return lookup_join(
            search_state_df.withColumn("_block", explode(blocks)),
            children_df,
            [*keys, "_block"],
            how,
            is_candidate,
        )

    span = 1
    while span * _BRANCHING_FACTOR <= (metrics["most_offers"] or 0):
        span *= _BRANCHING_FACTOR
    while span > 1:
        leaves_by_node = leaves_df.groupBy(
            *keys, floor_div(col("_node"), span).alias("_node")
        )
        nodes_df = leaves_by_node.agg(F.max("_largest").alias("_largest"))
        search_state_df = (
            join_candidates(nodes_df, span, "left")
            .groupBy(*request_cols)
            .agg(F.max("_node").alias("_best"))
        )
        span //= _BRANCHING_FACTOR
    return (
        join_candidates(leaves_df, 1, "inner")
        .groupBy(id_col)
        .agg(max_by("offer", "_node").alias("offer"))
    )
