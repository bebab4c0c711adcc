"""Upsert strategies for keyed tables. Each compares a batch with the stored rows and writes only the changes.

The target table is first filtered to the batch's month partitions and keys, so it is never shuffled for a small batch.
A batch must have one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, year

from ledgermart.functions.dates import month_start
from ledgermart.operators.matching import join_null_safe, matching, not_matching
from ledgermart.runtime.scratch import materialize
from ledgermart.sources.parts import ADDED, CHANGE, REMOVED, REPLACED
from ledgermart.sources.tables import StoredTable


def upsert(
    table: StoredTable,
    rows: DataFrame,
    rank_by: Sequence[str],
    batch_id: str | None = None,
    least_wins: bool = False,
) -> None:
    """Insert new keys and update existing rows when the new ``rank_by`` values are greater (smaller if ``least_wins``).

    The operation is idempotent and independent of batch order.
    """
    new_rank, old_rank = (
        struct(*(col(side)[name].alias(name) for name in rank_by))
        for side in ("new", "old")
    )
    _upsert(
        table,
        rows,
        new_rank < old_rank if least_wins else new_rank > old_rank,
        batch_id,
    )


def put_changed(
    table: StoredTable, rows: DataFrame, batch_id: str | None = None
) -> None:
    """Insert new keys and update existing rows whose values have changed."""
    _upsert(table, rows, col("new") != col("old"), batch_id)


def _upsert(
    table: StoredTable, rows: DataFrame, update_condition: Column, batch_id: str | None
) -> None:
    if not table.exists():
        table.merge(rows, batch_id)
    elif not table.has_batch(batch_id):
        rows = materialize(rows)
        joined_df = _join_old_and_new(
            table, read_matching_rows(table, rows, table.keys), rows, "left"
        )
        table.merge(
            _build_changeset(
                table, joined_df.where(col("old").isNull() | update_condition)
            ),
            batch_id,
        )


def revise(
    table: StoredTable, before: DataFrame, after: DataFrame, batch_id: str | None = None
) -> None:
    """Merge the diff between the stored rows ``before`` and the desired rows ``after``, leaving other rows unchanged."""
    joined_df = _join_old_and_new(table, before, after, "full")
    table.merge(
        _build_changeset(table, joined_df.where(~col("new").eqNullSafe(col("old")))),
        batch_id,
    )


def _join_old_and_new(
    table: StoredTable, before: DataFrame, after: DataFrame, how: str
) -> DataFrame:
    row = struct(*after.columns)
    new_df = after.select(*table.keys, row.alias("new"))
    old_df = before.select(*table.keys, row.alias("old"))
    return join_null_safe(new_df, old_df, table.keys, how)


def _build_changeset(table: StoredTable, joined_df: DataFrame) -> DataFrame:
    """Build change records from ``old``/``new`` pairs. A row that changes partition becomes a delete and an insert."""
    old, new = col("old"), col("new")
    is_update = old.isNotNull() & new.isNotNull()
    if table.by_month:
        is_update &= month_start(old[table.by_month]).eqNullSafe(
            month_start(new[table.by_month])
        )
    upsert_record = struct(
        new.alias("row"), when(is_update, REPLACED).otherwise(ADDED).alias(CHANGE)
    )
    delete_record = struct(
        when(~is_update, old).alias("row"), lit(REMOVED).alias(CHANGE)
    )
    return (
        joined_df.select(inline(array(upsert_record, delete_record)))
        .where(col("row").isNotNull())
        .select("row.*", CHANGE)
    )


def append_unseen(table: StoredTable, rows: DataFrame, batch_id: str) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return them."""
    if not table.has_batch(batch_id):
        existing_df = read_matching_rows(table, rows, rows.columns)
        table.append(
            not_matching(rows.distinct(), existing_df, rows.columns, unique=True),
            batch_id,
        )
    return table.written_by(batch_id)


def with_deletes(rows: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Build a changeset that upserts ``rows`` and deletes the keys in ``deletes_df``, which has a subset of the columns."""
    upserts_df = (
        rows if CHANGE in rows.columns else rows.withColumn(CHANGE, lit(REPLACED))
    )
    return upserts_df.unionByName(
        deletes_df.withColumn(CHANGE, lit(REMOVED)), allowMissingColumns=True
    )


def read_or_empty(table: StoredTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return table.read() if table.exists() else template_df.limit(0)


def read_matching_rows(
    table: StoredTable, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the stored rows that match ``rows`` on ``columns``, reading only the partitions that can contain a match.

    If ``columns`` does not include the ``by_month`` column, the partitions are first looked up using ``columns`` alone.
    """
    if not table.exists() or not table.by_month:
        return matching(read_or_empty(table, rows), rows, columns)
    dated_df = (
        rows
        if table.by_month in columns
        else matching(
            filter_to_key_range(table.read(), rows, columns[0]), rows, columns
        )
    )
    return matching(table.read(collect_months(dated_df, table.by_month)), rows, columns)


def filter_to_key_range(stored_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Keep stored rows whose key is null or within the key range of ``rows``. With sequential IDs, scans skip older files."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return stored_df.where(col(key).between(min_key, max_key) | col(key).isNull())


def collect_months(rows: DataFrame, timestamp_col: Column | str) -> set[date | None]:
    """Collect the distinct months of ``timestamp_col`` (at most 12 per year). Nulls and out-of-range years map to None."""
    month = when(
        year(timestamp_col).between(date.min.year, date.max.year),
        month_start(timestamp_col),
    )
    return {value for (value,) in rows.select(month).distinct().collect()}
