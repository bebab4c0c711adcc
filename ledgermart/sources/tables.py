"""Parquet tables with atomic replace, append and merge operations that tolerate a job failing at any point.

Overwriting a Parquet directory in place is not atomic, and retrying an append duplicates rows. Each write therefore
goes to a new subdirectory and becomes visible only once it is committed to the table's journal, along with the list of
directories that make up the new version. Interrupted writes are never visible, replayed batches are skipped, and no
data is overwritten.

A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgermart.functions.dates import month_start
from ledgermart.operators.matching import join_null_safe
from ledgermart.runtime.files import Folder, generate_unique_name
from ledgermart.runtime.journal import Journal
from ledgermart.runtime.scratch import SCRATCH_PARQUET_OPTIONS
from ledgermart.sources.parts import (
    ADDED,
    CHANGE,
    REMOVED,
    REPLACED,
    WRITE,
    Part,
    Reading,
    due_for_folding,
)
from ledgermart.sources.schemas import validate_schema

_SNAPSHOT = "snapshot"
_APPEND = "append"
_MERGE = "merge"
_FOLD = "fold"
_BATCH_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class Commit(NamedTuple):
    """A committed write: the parts it wrote (``own``), all active ``parts`` after it, and the latest ``snapshot`` number."""

    number: int
    kind: str
    batch_id: str | None
    snapshot: int
    schema: StructType
    own: list[Part]
    parts: list[Part]


class StoredTable:
    """A versioned table at ``path``. ``keys`` identify a row using null-safe equality and are only required for merges.

    With ``by_month``, data is partitioned by the month of that column and sorted by key, and a merge only touches the
    partitions of its rows. A column named ``...month`` is itself the partition column, so filters on it prune partitions.
    Write methods take an optional ``batch_id`` for idempotency and do nothing if that batch is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        by_month: str | None = None,
        on_write: Callable[[StoredTable], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.by_month = by_month
        self.month_column = by_month and (
            by_month if by_month.endswith("month") else "_month"
        )
        self._on_write = on_write
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_writes")

    @property
    def location(self) -> str:
        """The fully qualified table path, including the file system scheme."""
        return self._folder.location

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return 1 in self._journal

    def has_batch(self, batch_id: str | None) -> bool:
        """Return whether the batch has been committed."""
        return batch_id is not None and self._write_of(batch_id) is not None

    def last_write(self) -> Commit | None:
        """Return the latest commit, or None if there is none."""
        return self._numbered(len(self._journal)) if self.exists() else None

    def months(self) -> set[date | None]:
        """Return the table's month partitions. None represents rows with a null timestamp."""
        return {part.month for part in self._current().parts}

    def read(
        self, months: Container[date | None] | None = None, up_to: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``months`` or as of commit ``up_to``. Later writes do not affect the result."""
        commit = self._current() if up_to is None else self._numbered(up_to)
        parts = [
            part for part in commit.parts if months is None or part.month in months
        ]
        return self._rows(Reading.of(parts, parts), commit.schema)

    def before(
        self, batch_id: str, months: Container[date | None] | None = None
    ) -> DataFrame:
        """Read the table as it was just before the batch was committed."""
        commit = self._write_of(batch_id)
        return (
            self.read(months, commit.number - 1)
            if commit.number > 1
            else self.read(months=())
        )

    def written_by(
        self, batch_id: str, change_types: Container[str] = (ADDED, REPLACED, REMOVED)
    ) -> DataFrame:
        """Return the rows that the batch added, replaced or removed."""
        commit = self._write_of(batch_id)
        parts = [part for part in commit.own if part.change in change_types]
        return self._scan(parts, commit.schema).select(commit.schema.names)

    def appended(self, after: int, up_to: int) -> DataFrame | None:
        """Return the rows appended by commits in the range ``(after, up_to]``, or None if there were no appends."""
        commits = [
            commit
            for commit in map(self._numbered, range(after + 1, up_to + 1))
            if commit.kind == _APPEND
        ]
        parts = [part for commit in commits for part in commit.own]
        return (
            self._rows(Reading(parts, [], []), commits[0].schema) if commits else None
        )

    def create(self, schema: StructType, replace: bool = False) -> None:
        """Create an empty table. An existing table is left unchanged unless ``replace`` is set."""
        if replace or not self.exists():
            self._publish(_SNAPSHOT, None, schema, [], [])

    def replace(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        """Replace the table contents. ``check`` validates the written rows and can raise to abort the commit.

        Set ``arranged`` if ``df`` is already partitioned by month, to avoid another shuffle.
        """
        if not self.has_batch(batch_id):
            new_parts = self._write(df, arranged)
            if check:
                check(self._scan(new_parts, df.schema))
            self._publish(_SNAPSHOT, batch_id, df.schema, new_parts, [])

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows, which must match the table's schema."""
        self._extend(_APPEND, df, batch_id)

    def merge(self, changes_df: DataFrame, batch_id: str | None = None) -> None:
        """Atomically insert, update or delete rows by key. Keys must be unique per month in ``changes_df``.

        The optional ``_change`` column marks deletes as ``removed`` and known inserts as ``added``; the latter add no
        read overhead. This is merge-on-read: only the changes are written, and readers apply them until a partition
        has accumulated enough to be compacted.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to merge on")
        tagged_df = (
            changes_df
            if CHANGE in changes_df.columns
            else changes_df.withColumn(CHANGE, lit(REPLACED))
        )
        if self.exists():
            self._extend(_MERGE, tagged_df, batch_id)
        else:
            self.replace(tagged_df.where(col(CHANGE) != REMOVED).drop(CHANGE), batch_id)

    def compact(self) -> None:
        """Rewrite the partitions that have merged changes, so that no active file contains superseded or deleted rows."""
        parts = self._current().parts
        months = {part.month for part in parts if part.change != ADDED}
        self._fold([part for part in parts if part.month in months])

    def obsolete_folders(self) -> list[str]:
        """List subdirectories with superseded or uncommitted data. Only delete them while no reader or writer is active."""
        return _find_unreferenced_paths(
            self.spark,
            self.path,
            [part.folder.split("/") for part in self._current().parts],
        )

    def _numbered(self, version: int) -> Commit:
        kind, batch_id, snapshot, schema, *part_lists = self._journal[version]
        new_parts, parts = (
            [Part(*part) for part in part_list] for part_list in part_lists
        )
        return Commit(
            version,
            kind,
            batch_id,
            snapshot,
            StructType.fromJson(schema),
            new_parts,
            parts,
        )

    def _current(self) -> Commit:
        if not (commit := self.last_write()):
            raise FileNotFoundError(f"no rows have been stored at {self.path}")
        return commit

    def _write_of(self, batch_id: str) -> Commit | None:
        if not _BATCH_ID_PATTERN.fullmatch(batch_id):
            raise ValueError(
                f"a batch id may hold only letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        attempted_versions = map(
            int,
            filter(
                str.isdigit,
                Folder(self.spark, f"{self.path}/_batches/{batch_id}").names(),
            ),
        )
        commits = (
            self._numbered(version)
            for version in attempted_versions
            if version in self._journal
        )
        return next((commit for commit in commits if commit.batch_id == batch_id), None)

    def _scan(self, parts: list[Part], schema: StructType) -> DataFrame:
        month_ddl = (
            [f"{self.month_column} date"]
            if self.by_month and self.month_column not in schema.names
            else []
        )
        partition_schema = StructType.fromDDL(
            ", ".join([f"{WRITE} string", f"{CHANGE} string", *month_ddl])
        )
        read_schema = StructType([*schema, *partition_schema])
        if not parts:
            return (
                self.spark.range(0)
                .select(
                    *(lit(None).cast(c.dataType).alias(c.name) for c in read_schema)
                )
                .limit(0)
            )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{part.folder}" for part in parts))

    def _rows(self, read_plan: Reading, schema: StructType) -> DataFrame:
        df = self._scan(read_plan.plain, schema).select(schema.names)
        if not read_plan.overridden:
            return df
        join_keys = [*self.keys, *filter(None, [self.month_column])]
        overrides_df = self._scan(read_plan.overrides, schema).select(
            *join_keys, col(WRITE).alias("_overridden_by")
        )
        is_older = col(WRITE) < col("_overridden_by")
        current_df = join_null_safe(
            self._scan(read_plan.overridden, schema),
            overrides_df,
            join_keys,
            "left_anti",
            is_older,
        )
        return df.union(current_df.select(schema.names))

    def _extend(self, kind: str, df: DataFrame, batch_id: str | None) -> None:
        if self.has_batch(batch_id):
            return
        schema = df.drop(CHANGE).schema
        retained_parts = []
        if last_commit := self.last_write():
            validate_schema(schema, last_commit.schema, self.path)
            self._fold(due_for_folding(last_commit.parts))
            schema = last_commit.schema
            retained_parts = self._current().parts
        self._publish(kind, batch_id, schema, self._write(df), retained_parts)

    def _fold(self, parts: list[Part]) -> None:
        if parts:
            last_commit = self._current()
            compacted = set(parts)
            df = self._rows(Reading.of(parts, last_commit.parts), last_commit.schema)
            new_parts = self._write(df if self.by_month else df.hint("rebalance"))
            self._publish(
                _FOLD,
                None,
                last_commit.schema,
                new_parts,
                [part for part in last_commit.parts if part not in compacted],
            )

    def _write(self, df: DataFrame, arranged: bool = False) -> list[Part]:
        folder = f"{WRITE}={len(self._journal) + 1:010d}-{generate_unique_name()}"
        partition_cols = [CHANGE]
        if CHANGE not in df.columns:
            folder = f"{folder}/{CHANGE}={ADDED}"
            partition_cols = []
        if self.by_month:
            partition_cols.append(self.month_column)
            df = df.withColumn(self.month_column, month_start(self.by_month))
            if not arranged:
                # Rebalance to avoid small files: otherwise every task would write a file for every month.
                df = df.hint("rebalance", self.month_column)
            df = df.sortWithinPartitions(*partition_cols, *self.keys)
        df.write.options(**SCRATCH_PARQUET_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(f"{self.path}/{folder}")
        folders = [folder]
        for _ in partition_cols:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in _list_partition_folders(self.spark, f"{self.path}/{parent}")
            ]
        return [Part(name, self._folder.size_of(name)) for name in folders]

    def _publish(
        self,
        kind: str,
        batch_id: str | None,
        schema: StructType,
        new_parts: list[Part],
        retained_parts: list[Part],
    ) -> None:
        last_commit = self.last_write()
        version = last_commit.number + 1 if last_commit else 1
        if batch_id is not None and not self._folder.holds(
            marker_path := f"_batches/{batch_id}/{version}"
        ):
            self._folder.publish_text(marker_path, "")
        snapshot = (
            last_commit.snapshot if last_commit and kind != _SNAPSHOT else version
        )
        self._journal.append(
            [
                kind,
                batch_id,
                snapshot,
                schema.jsonValue(),
                new_parts,
                retained_parts + new_parts,
            ]
        )
        if self._on_write:
            self._on_write(self)


def _list_partition_folders(spark: SparkSession, path: str) -> list[str]:
    return [name for name in Folder(spark, path).names() if "=" in name]


def _find_unreferenced_paths(
    spark: SparkSession, path: str, referenced: list[list[str]]
) -> list[str]:
    unreferenced = []
    for name in _list_partition_folders(spark, path):
        subpaths = [rest for first, *rest in referenced if first == name]
        unreferenced += (
            [
                f"{name}/{child}"
                for child in _find_unreferenced_paths(spark, f"{path}/{name}", subpaths)
            ]
            if subpaths
            else [name]
        )
    return unreferenced
