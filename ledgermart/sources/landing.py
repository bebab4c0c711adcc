"""Ingestion of deliveries into the raw layer. Each load is atomic and idempotent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.operators.payloads import flatten_json
from ledgermart.session import run_concurrently
from ledgermart.sources.raw import RawLayer, add_audit_columns
from ledgermart.sources.readers import (
    read_delimited,
    read_json_lines,
    read_messages,
    read_responses,
)
from ledgermart.sources.schemas import (
    ACCOUNTS,
    APP_EVENTS,
    CUSTOMERS,
    FX_RATES,
    MCC_CODES,
    TRANSACTIONS,
    Feed,
)

Reader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Delivery:
    """A batch of input files at ``path``. ``batch_id`` is the idempotency key used to detect redelivery."""

    path: str
    batch_id: str
    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def land_customer_dump(
    layer: RawLayer, delivery: Delivery, delimiter: str = ","
) -> None:
    """Load customer CSV dumps into the customer change log."""
    ingest_delivery(
        layer,
        CUSTOMERS,
        delivery,
        partial(read_delimited, schema=CUSTOMERS.delivered, delimiter=delimiter),
    )


def land_account_changes(layer: RawLayer, delivery: Delivery) -> None:
    """Load CDC files (JSON Lines, one account row image per line) into the account change log."""
    ingest_delivery(
        layer, ACCOUNTS, delivery, partial(read_json_lines, schema=ACCOUNTS.delivered)
    )


def land_ledger_dump(layer: RawLayer, delivery: Delivery, delimiter: str = ",") -> None:
    """Load transaction CSV dumps into the ledger, preserving amounts and descriptions exactly."""
    reader = partial(read_delimited, schema=TRANSACTIONS.delivered, delimiter=delimiter)
    ingest_delivery(layer, TRANSACTIONS, delivery, reader)


def land_mcc_file(layer: RawLayer, delivery: Delivery) -> None:
    """Load one version of the merchant category code CSV file."""
    ingest_delivery(
        layer, MCC_CODES, delivery, partial(read_delimited, schema=MCC_CODES.delivered)
    )


def land_app_messages(
    layer: RawLayer, delivery: Delivery, separator: str = "\n"
) -> None:
    """Load app messages as raw payloads, quarantining invalid JSON."""
    ingest_delivery(
        layer, APP_EVENTS, delivery, partial(read_messages, separator=separator)
    )


def land_rate_responses(layer: RawLayer, delivery: Delivery) -> None:
    """Load exchange-rate responses as raw payloads with their requested date, quarantining invalid JSON."""
    ingest_delivery(layer, FX_RATES, delivery, read_responses)


def ingest_delivery(
    layer: RawLayer, feed: Feed, delivery: Delivery, reader: Reader
) -> None:
    """Load the output of ``reader(spark, path)`` with audit columns. The source can also be a database or a broker."""
    tables = (
        [layer.table(feed), layer.quarantine(feed)]
        if feed.payload
        else [layer.table(feed)]
    )
    if all(table.has_batch(delivery.batch_id) for table in tables):
        return
    layer.create([feed.table])
    df = add_audit_columns(
        reader(layer.spark, delivery.path), feed.source_system, delivery.loaded_at
    )
    splits = _split_by_json_validity(df, feed.payload) if feed.payload else [df]
    run_concurrently(
        layer.spark,
        [
            partial(table.append, split, delivery.batch_id)
            for table, split in zip(tables, splits)
        ],
    )


def _split_by_json_validity(df: DataFrame, payload_col: str) -> list[DataFrame]:
    flagged = flatten_json(df, payload_col, {}, is_valid="is_json")
    return [
        flagged.where(col("is_json") == is_valid).drop("is_json")
        for is_valid in (True, False)
    ]
