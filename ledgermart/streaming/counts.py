"""Streaming aggregation of hourly app message counts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_trunc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgermart.operators.matching import filter_not_null
from ledgermart.session import run_concurrently
from ledgermart.sources.schemas import APP_EVENTS
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import revise, read_matching_rows
from ledgermart.staging.events import parse_messages
from ledgermart.streaming.runner import start
from ledgermart.warehouse import Warehouse

# A message is on time if its event time is at most this far behind, or ahead of, its ingestion time.
MAX_DELAY = timedelta(hours=24)
MAX_CLOCK_SKEW = timedelta(minutes=5)


def start_event_counts(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count on-time messages in :func:`hourly_counts_table` and quarantine the rest in :func:`mistimed_messages_table`.

    Timeliness depends only on each message's event time and ingestion time, not on micro-batch boundaries.
    """
    counts_table = hourly_counts_table(warehouse)
    event_time = col("event_timestamp")
    ingested_at = col("_ingested_at")

    def update_counts(on_time_df: DataFrame, batch_id: str) -> None:
        hourly_groups = on_time_df.groupBy(
            date_trunc("hour", event_time).alias("window_start"), "event_type"
        )
        new_df = hourly_groups.agg(
            count("*").alias("message_count"), F.max(event_time).alias("last_event_at")
        )
        existing_df = read_matching_rows(counts_table, new_df, counts_table.keys)
        aggregations = F.sum("message_count").alias("message_count"), F.max(
            "last_event_at"
        ).alias("last_event_at")
        revise(
            counts_table,
            existing_df,
            new_df.unionByName(existing_df)
            .groupBy(counts_table.keys)
            .agg(*aggregations),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        writes = [
            partial(update_counts, batch_df.where(col("mistimed").isNull()), batch_id),
            partial(
                mistimed_messages_table(warehouse).append,
                filter_not_null(batch_df, "mistimed").select("mistimed.*"),
                batch_id,
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    is_on_time = event_time.between(
        ingested_at - lit(MAX_DELAY), ingested_at + lit(MAX_CLOCK_SKEW)
    )
    mistimed_record = (
        when(is_on_time, None)
        .otherwise(struct(*APP_EVENTS.schema.names))
        .alias("mistimed")
    )
    classified_df = parse_messages(messages).select(
        "event_type", event_time, mistimed_record
    )
    return start(warehouse, "event_counts", classified_df, process_batch, interval)


def hourly_counts_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of on-time message counts and latest event times per hour and event type.

    Redelivered messages are counted again.
    """
    return warehouse.store(
        "mart",
        "hourly_event_counts",
        ["window_start", "event_type"],
        by_month="window_start",
    )


def mistimed_messages_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table for streamed messages that have no event time, arrived too late or are future-dated."""
    return warehouse.store("quarantine", "mistimed_messages")
