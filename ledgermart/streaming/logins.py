"""Streaming alerts on bursts of failed logins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from ledgermart.functions.dates import month_start
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.timeline import sessionize
from ledgermart.runtime.scratch import materialize
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import append_unseen, revise
from ledgermart.staging.events import parse_messages
from ledgermart.streaming.runner import start
from ledgermart.warehouse import Warehouse

_FAILURE_COLUMNS = ["customer_id", "event_id", "event_timestamp"]
_BURST_KEY_COLUMNS = ["customer_id", "burst_start"]


def start_login_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    max_pause: timedelta = timedelta(minutes=5),
    min_failures: int = 5,
) -> StreamingQuery:
    """Maintain :func:`login_alerts_table`: bursts of at least ``min_failures`` failed logins with no gap over ``max_pause``.

    The job maintains three tables, each derived from the previous one: deduplicated failures, bursts of any size, and
    alerts. New failures are merged with adjacent stored bursts, so a late-arriving one can extend a burst or merge two.
    """
    failures_table = failed_logins_table(warehouse)
    bursts_table = failure_bursts_table(warehouse)
    alerts_table = login_alerts_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_bursts_df = _failures_to_bursts(
            append_unseen(failures_table, batch_df, batch_id)
        )
        if bursts_table.has_batch(batch_id):
            return
        existing_df = materialize(
            _find_adjacent_bursts(bursts_table, new_bursts_df, max_pause)
        )
        merged_df = materialize(
            _merge_bursts(existing_df.unionByName(new_bursts_df), max_pause)
        )
        meets_threshold = col("failure_count") >= min_failures
        # Write alerts first: until the bursts are written, a replay of the batch reads the same ``existing_df``.
        revise(
            alerts_table,
            existing_df.where(meets_threshold),
            merged_df.where(meets_threshold),
            batch_id,
        )
        revise(bursts_table, existing_df, merged_df, batch_id)

    failures_df = filter_on_computed_column(
        parse_messages(messages),
        "event_type",
        lambda event_type: event_type == "login_failed",
    )
    return start(
        warehouse,
        "login_alerts",
        filter_not_null(failures_df.select(_FAILURE_COLUMNS), *_FAILURE_COLUMNS),
        process_batch,
        interval,
    )


def failed_logins_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of deduplicated failed logins."""
    return warehouse.store("staging", "failed_logins", by_month="event_timestamp")


def failure_bursts_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of all failed-login bursts, including those below the alert threshold."""
    return warehouse.store(
        "staging", "failed_login_runs", _BURST_KEY_COLUMNS, by_month="burst_end"
    )


def login_alerts_table(warehouse: Warehouse) -> StoredTable:
    """Return the alerts table: one row per burst that meets the threshold, with its start, end and failure count."""
    return warehouse.store(
        "mart", "failed_login_alerts", _BURST_KEY_COLUMNS, by_month="burst_end"
    )


def _failures_to_bursts(failures_df: DataFrame) -> DataFrame:
    grouped_failures = failures_df.groupBy(
        "customer_id", col("event_timestamp").alias("burst_start")
    )
    return grouped_failures.agg(
        F.max("event_timestamp").alias("burst_end"), count("*").alias("failure_count")
    )


def _find_adjacent_bursts(
    bursts_table: StoredTable, new_bursts_df: DataFrame, max_pause: timedelta
) -> DataFrame:
    """Return the stored bursts within ``max_pause`` of the time range of the same customer's new bursts."""
    if not bursts_table.exists():
        return new_bursts_df.limit(0)
    (first_month,) = new_bursts_df.select(
        month_start(F.min("burst_start") - lit(max_pause))
    ).first()
    existing_df = bursts_table.read(
        {
            month
            for month in bursts_table.months()
            if not month or (first_month and month >= first_month)
        }
    )
    time_ranges_df = new_bursts_df.groupBy("customer_id").agg(
        (F.min("burst_start") - lit(max_pause)).alias("earliest"),
        (F.max("burst_end") + lit(max_pause)).alias("latest"),
    )
    overlaps_range = (col("burst_end") >= col("earliest")) & (
        col("burst_start") <= col("latest")
    )
    return lookup_join(
        existing_df, time_ranges_df, ["customer_id"], "left_semi", overlaps_range
    )


def _merge_bursts(bursts_df: DataFrame, max_pause: timedelta) -> DataFrame:
    order_columns = ["burst_start", "burst_end", "failure_count"]
    sessionized_df = sessionize(
        bursts_df,
        ["customer_id"],
        order_columns,
        max_pause,
        "joined_start",
        end="burst_end",
    )
    grouped_bursts = sessionized_df.groupBy(
        "customer_id", col("joined_start").alias("burst_start")
    )
    return grouped_bursts.agg(
        F.max("burst_end").alias("burst_end"),
        F.sum("failure_count").alias("failure_count"),
    )
