"""Parse raw app messages into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from ledgermart.functions.parsing import parse_time
from ledgermart.functions.variants import (
    json_boolean,
    json_length,
    json_number,
    json_source,
    json_text,
)
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.payloads import JsonFields, flatten_json
from ledgermart.operators.ranking import first_per_key
from ledgermart.sources.schemas import APP_EVENTS, AUDIT_COLUMNS

EVENT_FIELDS = {
    "event_id": ("$.eventId", json_text),
    "customer_id": ("$.customerId", json_text),
    "event_type": ("$.eventType", json_text),
    "event_timestamp": (
        "$.timestamp",
        lambda message, path: parse_time(json_text(message, path)),
    ),
    "device": ("$.details.device", json_text),
    "ip_address": ("$.details.ipAddress", json_text),
    "feature_name": ("$.details.featureName", json_text),
    "details_payload": ("$.details", json_source),
}
EVENT_COLUMNS = [*EVENT_FIELDS, *AUDIT_COLUMNS]

# Detail fields that are only present for some event types.
DETAIL_FIELDS = {
    "screen": ("$.details.screen", json_text),
    "success": ("$.details.success", json_boolean),
    "reason": ("$.details.reason", json_text),
    "account_type": ("$.details.accountType", json_text),
    "initial_credit_limit": ("$.details.initialCreditLimit", json_number),
    "from_account": ("$.details.fromAccount", json_text),
    "to_card": ("$.details.toCard", json_text),
    "from_name": ("$.details.fromName", json_text),
    "amount": ("$.details.amount", json_number),
    "currency": ("$.details.currency", json_text),
    "topic": ("$.details.topic", json_text),
    "transaction_id": ("$.details.transactionId", json_text),
    "old_limit": ("$.details.oldLimit", json_number),
    "new_limit": ("$.details.newLimit", json_number),
    "month": ("$.details.month", json_text),
    "category_count": ("$.details.selectedCategories", json_length),
}

# Deduplication order for messages with the same ID: keep the earliest ingested, breaking ties by payload, then source.
DELIVERY_ORDER_COLUMNS = ["_ingested_at", "event_payload", "_source_system"]


def parse_messages(raw: DataFrame, extra_fields: JsonFields | None = None) -> DataFrame:
    """Add the event columns and any ``extra_fields`` to each raw message. Supports batch and streaming input."""
    return flatten_json(raw, "event_payload", {**EVENT_FIELDS, **(extra_fields or {})})


def stage_app_events(raw: DataFrame) -> DataFrame:
    """Parse every message into a typed event, including duplicates. Malformed messages yield null event fields."""
    return parse_messages(raw).select(EVENT_COLUMNS)


def deduplicate_events(parsed_df: DataFrame) -> DataFrame:
    """Keep the first delivery of each event, including its payload. Messages without an event ID are dropped."""
    return first_per_key(
        filter_on_computed_column(parsed_df, "event_id"),
        ["event_id"],
        DELIVERY_ORDER_COLUMNS,
    )


def filter_unidentified_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the messages that are malformed or have no event ID, in their raw form."""
    return filter_on_computed_column(parsed_df, "event_id", isnull).select(
        APP_EVENTS.schema.names
    )


def with_details(events_df: DataFrame, fields: JsonFields = DETAIL_FIELDS) -> DataFrame:
    """Extract additional fields from event payloads. For best performance, filter to the relevant event types first."""
    return flatten_json(events_df, "event_payload", fields)
