"""Raw layer: append-only storage of all source data, from which every downstream table can be rebuilt."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, lit

from ledgermart.functions.dates import day_start, quarter_start
from ledgermart.runtime.files import Folder
from ledgermart.session import configure, run_concurrently
from ledgermart.sources.names import get_layer_table
from ledgermart.sources.schemas import FEEDS, Feed, validate_schema
from ledgermart.sources.tables import StoredTable

Batch = Mapping[str, DataFrame]


class RawLayer:
    """Read and write the raw tables of the warehouse at ``location``.

    Until a feed is first ingested, reads fall back to the export ``<table>.parquet`` in ``archive`` (default:
    ``location``). The first ingestion copies the export into the table, so its rows stay visible and the export itself
    is never modified.
    """

    def __init__(
        self, spark: SparkSession, location: str, archive: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self.location = location
        self.archive = archive or location

    def table(self, feed: Feed) -> StoredTable:
        """Return the feed's raw table."""
        return get_layer_table(self.spark, self.location, "raw", feed.table)

    def quarantine(self, feed: Feed) -> StoredTable:
        """Return the quarantine table for the feed's invalid JSON payloads."""
        return get_layer_table(self.spark, self.location, "quarantine", feed.table)

    def read(self, feed: Feed) -> DataFrame:
        """Read the feed's raw table, falling back to its export if the table does not exist."""
        table = self.table(feed)
        return (
            table.read()
            if table.exists()
            else self.spark.read.schema(feed.schema).parquet(self._export(feed))
        )

    def check(self, feed: Feed) -> None:
        """Raise if the feed's data is missing or does not match the declared schema."""
        table = self.table(feed)
        source = (
            table.last_write()
            if table.exists()
            else self.spark.read.parquet(self._export(feed))
        )
        validate_schema(source.schema, feed.schema, feed.table)

    def state(self, feed: Feed) -> tuple[int, ...]:
        """Return a change-detection fingerprint: the latest commit number, or the export's size and modification time."""
        if commit := self.table(feed).last_write():
            return (commit.number,)
        archive = Folder(self.spark, self.archive)
        name = f"{feed.table}.parquet"
        return archive.size_of(name), archive.changed_at(name)

    def create(self, table_names: Iterable[str] = FEEDS) -> None:
        """Create the given raw tables and their quarantine tables if missing, loading exports where available."""
        run_concurrently(
            self.spark, [partial(self._create, FEEDS[name]) for name in table_names]
        )

    def _create(self, feed: Feed) -> None:
        table = self.table(feed)
        if not table.exists() and Folder(self.spark, self.archive).holds(
            f"{feed.table}.parquet"
        ):
            self.check(feed)
            table.replace(self.read(feed))
        table.create(feed.schema)
        if feed.payload:
            self.quarantine(feed).create(feed.schema)

    def _export(self, feed: Feed) -> str:
        return f"{self.archive}/{feed.table}.parquet"

    def append(self, feed: Feed, df: DataFrame, batch_id: str) -> None:
        """Append rows with audit columns as is, unless the batch is already committed. Raises on a schema mismatch."""
        self._create(feed)
        self.table(feed).append(df, batch_id)

    def append_batch(self, batch: Batch, batch_id: str) -> None:
        """Append a batch to multiple tables, keyed by table name. A retry skips the tables that already committed it."""
        run_concurrently(
            self.spark,
            [
                partial(self.append, FEEDS[name], df, batch_id)
                for name, df in batch.items()
            ],
        )

    def inventory(self) -> DataFrame:
        """Return row counts and first and last ingestion times per table, quarter and source system."""
        audit_dfs = (
            self.table(feed)
            .read()
            .select(lit(name).alias("table_name"), "_ingested_at", "_source_system")
            for name, feed in FEEDS.items()
        )
        quarter = quarter_start("_ingested_at").alias("batch_quarter")
        return (
            reduce(DataFrame.union, audit_dfs)
            .groupBy("table_name", quarter, "_source_system")
            .agg(
                count("*").alias("row_count"),
                F.min("_ingested_at").alias("first_ingested_at"),
                F.max("_ingested_at").alias("last_ingested_at"),
            )
        )


def add_audit_columns(
    df: DataFrame, source_system: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp (default: the current time) and source system columns."""
    if loaded_at is not None and loaded_at.tzinfo is None:
        raise ValueError("the load time needs a time zone")
    ingested_at = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumns(
        {"_ingested_at": ingested_at, "_source_system": lit(source_system)}
    )


def split_into_quarterly_batches(raw_tables: Batch) -> dict[date, Batch]:
    """Split raw tables into one batch per ingestion quarter, oldest first, to backfill an archive incrementally."""
    quarter_dfs = (
        df.select(quarter_start("_ingested_at")) for df in raw_tables.values()
    )
    # Safe to collect: only four rows per year of history.
    start_dates = sorted(
        day for (day,) in reduce(DataFrame.union, quarter_dfs).distinct().collect()
    )

    def filter_to_quarter(df: DataFrame, start_date: date) -> DataFrame:
        ingested_at = col("_ingested_at")
        start = day_start(start_date)
        return df.where(
            (ingested_at >= start) & (ingested_at < start + expr("INTERVAL 3 MONTHS"))
        )

    return {
        day: {name: filter_to_quarter(df, day) for name, df in raw_tables.items()}
        for day in start_dates
    }
