"""Range-partition the rows of hot keys into slices of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ledgermart.operators.columns import with_pushdown_barrier
from ledgermart.operators.matching import join_null_safe, matching, not_matching
from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.runtime.sizes import get_shuffle_partitions

IS_HOT, SLICE = "_is_hot", "_slice"

MIN_SLICE_ROWS_CONF = "spark.ledgermart.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``_is_hot`` and ``_slice`` if any key exceeds the target slice size; otherwise return ``df`` unchanged.

    Hot keys are detected by sampling the key columns (from ``key_source`` if given), and only their rows are written
    to scratch storage. ``df`` may therefore be evaluated more than once, so materialize it first if it is expensive.
    A hot key's slices are numbered in ``order_by`` order; every other key has a single slice, 0. Slice boundaries are
    also sampled, so they adapt to the data's distribution over time. Sampling affects only how work is partitioned.
    """
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    sample_fraction = min(_SAMPLES_PER_SLICE / min_slice_rows, 1.0)
    sample_df = (
        (df if key_source is None else key_source)
        .select(*keys)
        .sample(sample_fraction, seed=0)
    )
    key_counts_df = sample_df.groupBy(*keys).agg(
        (count("*") / sample_fraction).alias("_rows")
    )
    total_rows, max_key_rows = key_counts_df.agg(
        zeroifnull(F.sum("_rows")), zeroifnull(F.max("_rows"))
    ).collect()[0]
    rows_per_slice = max(
        min_slice_rows,
        int(total_rows) // (_SLICES_PER_PARTITION * get_shuffle_partitions(df)),
    )
    if max_key_rows <= rows_per_slice:
        return df

    # Safe to broadcast: there are only a few hot keys and boundaries per shuffle partition, regardless of data size.
    hot_keys_df = broadcast(
        materialize(key_counts_df.where(col("_rows") > rows_per_slice))
    )
    hot_df = materialize(matching(df, hot_keys_df, keys, unique=True))
    boundaries_df, metrics = materialize_with_metrics(
        _compute_slice_boundaries(hot_df, keys, order_by, rows_per_slice),
        longest=F.max(size("_cuts")),
    )
    sliced_df = _assign_slice_index(
        join_null_safe(hot_df, broadcast(boundaries_df), keys, "left"),
        order_by,
        metrics["longest"] or 0,
    )
    non_hot_df = not_matching(df, hot_keys_df, keys, unique=True).withColumns(
        {IS_HOT: lit(False), SLICE: lit(0)}
    )
    return non_hot_df.unionByName(sliced_df)


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return a sorted array per hot key of the ``order_by`` values at which a new slice starts."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.select(*keys, struct(*order_by).alias("_position")).sample(
        stride / rows_per_slice, seed=0
    )
    numbered_df = sample_df.withColumn(
        "_number", row_number().over(Window.partitionBy(*keys).orderBy("_position"))
    )
    boundaries_df = numbered_df.where(col("_number") % stride == 0)
    return boundaries_df.groupBy(*keys).agg(
        sort_array(collect_list("_position")).alias("_cuts")
    )


def _assign_slice_index(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Find each row's slice by binary search over its key's boundaries, one projection per step to stay in codegen."""
    sort_key = struct(*order_by)
    slice_index = col(SLICE)
    df = df.withColumns({IS_HOT: lit(True), SLICE: lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = slice_index + (1 << bit)
        df = df.withColumn(
            SLICE,
            when(
                get("_cuts", candidate_index - 1) <= sort_key, candidate_index
            ).otherwise(slice_index),
        )
    return with_pushdown_barrier(df.drop("_cuts"), SLICE, slice_index)
