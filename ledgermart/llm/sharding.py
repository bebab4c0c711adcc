"""Split a corpus into shards of nearly equal byte size using histogram sort.

Rows are ordered by a hash of their text and then of their id, which randomizes the corpus and co-locates duplicates.
Splitters are found by counting the exact bytes below candidate keys and iteratively refining the histogram around each
target boundary (Kalé and Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993). The full rows are shuffled
only once, after the splitters are known.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgermart.llm.columns import collection_literal, text_or_empty, unique_column_name
from ledgermart.runtime.scratch import materialize_with_metrics, scratch_scope
from ledgermart.runtime.sizes import get_shuffle_partitions

# A sort key is 40 bits of the text hash followed by 20 bits of the id hash.
_KEY_BITS, _ID_BITS = 60, 20
_PROBES_PER_PASS = 1 << 16
_MAX_BITS_PER_PASS = 12
_MAX_BYTES_PER_TASK = 256 << 20


class Boundary(NamedTuple):
    """A sort key with the exact number of rows and bytes that sort below it."""

    rows: int
    size: int
    key: int


class _KeyRange(NamedTuple):
    """The half-open key range between two boundaries."""

    low: Boundary
    high: Boundary

    def can_be_cut(self, whole_group_bytes: float) -> bool:
        first_key = self.low.key
        last_key = self.high.key - 1
        if first_key >> _ID_BITS != last_key >> _ID_BITS:
            return True
        return (
            first_key != last_key and self.high.size - self.low.size > whole_group_bytes
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_overhead: int = 8,
    tolerance: float = 0.005,
    whole_group_share: float = 0.05,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and ``slot`` (its consecutive zero-based position in the shard).

    The size is the text's UTF-8 byte length plus ``row_overhead``. Each boundary is within ``tolerance`` (a fraction of
    the shard size) of its ideal position, or else at the nearer end of the row or group of duplicate texts spanning
    that position. Duplicate texts stay in one shard unless together they exceed ``whole_group_share`` of its size. Each
    shard is sorted in as many partitions as the cluster and data size require, so a few large shards still use every
    core. The result keeps those partitions, in order. ``docs`` is read twice and must be deterministic.

    Null text is treated as empty, and a null id like any other id. Duplicate rows each get their own slot. Other
    columns are preserved, but the three new columns overwrite any with the same name. Empty input returns no rows, and
    input with few rows leaves some shards empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty(text_column)
    size = octet_length(text).cast("long") + row_overhead
    text_hash = shiftrightunsigned(xxhash64(text), 64 - _KEY_BITS + _ID_BITS)
    key = shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64(id_column), 64 - _ID_BITS
    )

    with scratch_scope(docs.sparkSession):
        keyed_df, totals = materialize_with_metrics(
            docs.select(key.alias("key"), size.alias("size")), size=F.sum("size")
        )
        end = Boundary(totals["rows"], totals["size"] or 0, 1 << _KEY_BITS)
        partitions_per_shard = ceil(
            max(get_shuffle_partitions(docs), end.size / _MAX_BYTES_PER_TASK)
            / num_shards
        )
        num_partitions = num_shards * partitions_per_shard
        splitters = find_splitters(
            keyed_df,
            end,
            num_partitions,
            tolerance,
            whole_group_share * end.size / num_shards,
        )

    key_column = unique_column_name(docs, "key")
    partition_column = unique_column_name(docs, "piece")
    partition = col(partition_column)
    slot_offsets = [
        splitter.rows - splitters[i - i % partitions_per_shard].rows
        for i, splitter in enumerate(splitters)
    ]
    row_index = (
        row_number().over(Window.partitionBy(partition).orderBy(key_column, id_column))
        - 1
    )
    df = docs.withColumns({key_column: key, "size": size})
    df = df.withColumn(
        partition_column, _find_partition_index(col(key_column), splitters)
    ).repartitionById(num_partitions, partition)
    slot = get(collection_literal(slot_offsets, "array<long>"), partition) + row_index
    return df.withColumns(
        {"shard": floor(partition / partitions_per_shard).cast("int"), "slot": slot}
    ).drop(key_column, partition_column)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_splitters(
    keyed_df: DataFrame,
    end: Boundary,
    num_partitions: int,
    tolerance: float,
    whole_group_bytes: float,
) -> list[Boundary]:
    """Return the lower boundary of each partition, given rows of ``key`` and ``size`` and their totals in ``end``.

    Each pass narrows the key range around every unresolved splitter, so there is at most one pass per key bit.
    """
    start = Boundary(0, 0, 0)
    if not end.size:
        return [start] * num_partitions
    splitters, bits = [start], _KEY_BITS
    pending = {
        _KeyRange(start, end): [
            end.size * i / num_partitions for i in range(1, num_partitions)
        ]
    }
    while pending:
        step = min(
            max((_PROBES_PER_PASS // len(pending)).bit_length() - 1, 1),
            _MAX_BITS_PER_PASS,
        )
        next_bits = max(bits - step, _ID_BITS if bits > _ID_BITS else 0)
        subranges = _subdivide_ranges(keyed_df, pending, bits, next_bits)
        next_pending = defaultdict(list)
        for key_range, targets in pending.items():
            for target in targets:
                subrange = subranges[key_range][
                    bisect_left(subranges[key_range], target, key=lambda r: r.high.size)
                ]
                nearest = (
                    subrange.low
                    if target - subrange.low.size <= subrange.high.size - target
                    else subrange.high
                )
                if abs(
                    nearest.size - target
                ) > tolerance * end.size / num_partitions and subrange.can_be_cut(
                    whole_group_bytes
                ):
                    next_pending[subrange].append(target)
                else:
                    splitters.append(nearest)
        pending, bits = next_pending, next_bits
    return sorted(splitters)


def _subdivide_ranges(
    keyed_df: DataFrame, key_ranges: Iterable[_KeyRange], bits: int, next_bits: int
) -> dict[_KeyRange, list[_KeyRange]]:
    """Split ranges whose keys differ only in the low ``bits`` into subranges differing only in the low ``next_bits``."""
    ranges_by_prefix = {
        key_range.low.key >> bits: key_range for key_range in key_ranges
    }
    in_range_df = keyed_df.where(
        expr(
            f"shiftright(key, {bits}) IN ({', '.join(f'{prefix}L' for prefix in ranges_by_prefix)})"
        )
    )
    bins_df = in_range_df.groupBy(shiftright("key", next_bits)).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size")
    )
    subranges = defaultdict(list)
    for _, first_key, last_key, row_count, size in sorted(bins_df.collect()):
        key_range = ranges_by_prefix[first_key >> bits]
        low = subranges[key_range][-1].high if subranges[key_range] else key_range.low
        high = Boundary(low.rows + row_count, low.size + size, last_key + 1)
        subranges[key_range].append(_KeyRange(low._replace(key=first_key), high))
    return subranges


def _find_partition_index(key: Column, splitters: list[Boundary]) -> Column:
    """Binary search for the last partition whose lower boundary is at or below ``key``."""
    keys = collection_literal([splitter.key for splitter in splitters], "array<long>")
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(keys, index + step) <= key, index + step
        ).otherwise(index),
    )
