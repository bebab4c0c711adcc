"""Streaming jobs that stage the app event and customer feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from ledgermart.operators.ranking import latest_per_key
from ledgermart.plans.incremental import load_batch
from ledgermart.plans.progress import EVENTS_FLOW
from ledgermart.sources.schemas import APP_EVENTS, CUSTOMERS
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import upsert
from ledgermart.staging.transforms import clean_customers, get_image_order_columns
from ledgermart.streaming.runner import start
from ledgermart.warehouse import Warehouse


def start_event_staging(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest and stage every message, and deduplicate events into ``unique_app_events`` however late duplicates arrive.

    Messages that are malformed or have no event ID are also written to ``unidentified_messages``.
    """
    warehouse.raw.create(EVENTS_FLOW.feeds)
    for name in EVENTS_FLOW.tables:
        if not warehouse.has_stored(name):
            warehouse.refresh(name)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        load_batch(warehouse, {APP_EVENTS.table: batch_df}, batch_id)

    return start(warehouse, "event_staging", messages, process_batch, interval)


def start_customer_state(
    warehouse: Warehouse, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert customer CDC row images, which may arrive out of order, into :func:`customer_states_table`.

    Each row stores its raw values alongside the cleaned ones, to break ties with row images from later batches.
    """
    order_columns = get_image_order_columns(CUSTOMERS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_df = clean_customers(
            latest_per_key(batch_df, ["id"], order_columns),
            struct(*order_columns).alias("as_landed"),
        )
        upsert(customer_states_table(warehouse), latest_df, ["as_landed"], batch_id)

    return start(warehouse, "customer_state", changes, process_batch, interval)


def current_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest cleaned record for each customer streamed so far."""
    return customer_states_table(warehouse).read().drop("as_landed")


def customer_states_table(warehouse: Warehouse) -> StoredTable:
    """Return the table backing :func:`current_customers`, which also holds each record's raw values."""
    return warehouse.store("staging", "current_customers", ["customer_id"])
