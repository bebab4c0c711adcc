"""Feed monitoring: ingestion lag and schema drift in app event messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, to_date, unix_micros, when

from ledgermart.functions.dates import floor_div
from ledgermart.functions.variants import json_members, json_type
from ledgermart.operators.matching import lookup_join
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize
from ledgermart.staging.events import parse_messages
from ledgermart.warehouse import Warehouse


def ingestion_lag(
    spark: SparkSession, source: str, late_after_seconds: int = 86_400
) -> DataFrame:
    """Return exact lag percentiles and counts of early, late and null-timestamp records per feed and load date.

    Percentiles come from a cumulative count over each day's lag histogram, which avoids holding a full day in memory.
    """
    warehouse = Warehouse(spark, source)
    group_keys = ["feed", "load_date"]
    lag = col("lag")
    record_count = col("records")
    lags = _compute_ingestion_lag(
        "transactions", warehouse["stg_transactions"], "transaction_timestamp"
    ).union(
        _compute_ingestion_lag(
            "app_events", warehouse["stg_app_events"], "event_timestamp"
        )
    )
    histogram = materialize(
        lags.groupBy(*group_keys, "lag").agg(count("*").alias("records"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, record_count).otherwise(0))

    counts = histogram.groupBy(group_keys).agg(
        F.sum(record_count).alias("row_count"),
        count_where(lag.isNull()).alias("untimed_rows"),
        count_where(lag < 0).alias("early_rows"),
        count_where(lag > late_after_seconds).alias("late_rows"),
    )
    cumulative = (
        Timeline.of(histogram, group_keys, ["lag"])
        .with_running_sums(reached=when(lag.isNotNull(), record_count))
        .rows
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                100 * col("reached")
                >= percent * (col("row_count") - col("untimed_rows")),
                lag,
            )
        )

    return (
        lookup_join(cumulative, counts, group_keys)
        .groupBy(counts.columns)
        .agg(
            percentile(50).alias("median_lag_seconds"),
            percentile(95).alias("p95_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def _compute_ingestion_lag(
    feed: str, rows: DataFrame, event_time_column: str
) -> DataFrame:
    seconds = floor_div(
        unix_micros("_ingested_at") - unix_micros(event_time_column), 1_000_000
    )
    return rows.select(
        lit(feed).alias("feed"),
        to_date("_ingested_at").alias("load_date"),
        seconds.alias("lag"),
    )


def event_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return the detail keys and JSON types observed per event type, with their first and last ingestion times."""
    messages = parse_messages(
        Warehouse(spark, source)["raw_app_events"],
        {"details": ("$.details", json_members)},
    )
    details = messages.select(
        "event_type", "_ingested_at", explode("details").alias("detail_key", "value")
    )
    return details.groupBy(
        "event_type", "detail_key", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("message_count"),
        F.min("_ingested_at").alias("first_seen"),
        F.max("_ingested_at").alias("last_seen"),
    )
