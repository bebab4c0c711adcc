"""Ingestion of ledger dumps from an inbox: valid ones are loaded, malformed ones quarantined, and all are logged.

The inbox has one directory per month, with a name ending in ``YYYY-MM``. Each file or subdirectory in it is one
delivery attempt for that month, and attempt names sort in delivery order.
"""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from functools import partial, reduce
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, zeroifnull

from ledgermart.functions.money import zero_if_null
from ledgermart.runtime.files import Folder
from ledgermart.session import run_concurrently
from ledgermart.sources.names import get_layer_table
from ledgermart.sources.raw import RawLayer, add_audit_columns
from ledgermart.sources.readers import (
    MalformedDeliveryError,
    read_delimited,
    read_lines,
)
from ledgermart.sources.schemas import TRANSACTIONS
from ledgermart.sources.tables import StoredTable


class DeliveryAttempt(NamedTuple):
    """One attempt to deliver a month of data. Attempts are numbered from 1 within each month."""

    month: date
    number: int
    path: str
    batch_id: str


def delivery_log_table(layer: RawLayer) -> StoredTable:
    """Return the log of processed attempts. ``fault`` and ``reason`` (the error message) are null on success."""
    return get_layer_table(
        layer.spark, layer.location, "quarantine", "delivery_register"
    )


def refused_deliveries(layer: RawLayer) -> StoredTable:
    """Return the quarantine table that holds the raw lines of every rejected attempt."""
    return get_layer_table(
        layer.spark, layer.location, "quarantine", "refused_deliveries"
    )


def list_delivery_attempts(spark: SparkSession, inbox: str) -> list[DeliveryAttempt]:
    """List an inbox's attempts, oldest month first. Names starting with ``.`` or ``_`` are skipped as incomplete."""
    attempts = []
    for folder in Folder(spark, inbox).names():
        if month_match := re.search(r"\d{4}-\d\d$", folder):
            names = [
                name
                for name in Folder(spark, f"{inbox}/{folder}").names()
                if name[0] not in "._"
            ]
            for number, name in enumerate(names, 1):
                batch_id = f"inbox-{month_match[0]}-{crc32(name.encode()):08x}"
                month_start = date.fromisoformat(f"{month_match[0]}-01")
                attempts.append(
                    DeliveryAttempt(
                        month_start, number, f"{inbox}/{folder}/{name}", batch_id
                    )
                )
    return attempts


def process_inbox(
    layer: RawLayer, inbox: str, loaded_at: datetime | None = None
) -> None:
    """Validate each unprocessed attempt on its content alone, then either load or quarantine it in full.

    The log entry is written last, so an interrupted attempt is retried on the next run and still loaded only once.
    """
    spark, delivery_log, loaded_at = (
        layer.spark,
        delivery_log_table(layer),
        loaded_at or datetime.now(UTC),
    )

    def try_read(attempt: DeliveryAttempt) -> DataFrame | MalformedDeliveryError:
        try:
            return read_delimited(spark, attempt.path, TRANSACTIONS.delivered)
        except MalformedDeliveryError as error:
            return error

    def build_log_entry(
        attempt: DeliveryAttempt, error: MalformedDeliveryError | None
    ) -> DataFrame:
        error_cols = (
            lit(value).cast("string")
            for value in (error and error.fault, error and str(error))
        )
        entry = spark.range(1, numPartitions=1).select(
            *map(lit, attempt), lit(loaded_at), *error_cols
        )
        return entry.toDF(
            "delivery_month",
            "attempt",
            "path",
            "batch_id",
            "handled_at",
            "fault",
            "reason",
        )

    layer.create([TRANSACTIONS.table])
    delivery_log.create(
        build_log_entry(DeliveryAttempt(date.today(), 0, "", ""), None).schema
    )
    pending = [
        attempt
        for attempt in list_delivery_attempts(spark, inbox)
        if not delivery_log.has_batch(attempt.batch_id)
    ]
    for attempt, result in zip(
        pending,
        run_concurrently(spark, [partial(try_read, attempt) for attempt in pending]),
    ):
        error = result if isinstance(result, MalformedDeliveryError) else None
        if error:
            lines = read_lines(spark, attempt.path).withColumn(
                "batch_id", lit(attempt.batch_id)
            )
            refused_deliveries(layer).append(lines, attempt.batch_id)
        else:
            layer.append(
                TRANSACTIONS,
                add_audit_columns(result, TRANSACTIONS.source_system, loaded_at),
                attempt.batch_id,
            )
        delivery_log.append(build_log_entry(attempt, error), attempt.batch_id)


def intake_report(layer: RawLayer, inbox: str) -> DataFrame:
    """Return each logged attempt that is still in the inbox, with its fault and control totals for its loaded rows."""
    ledger = layer.table(TRANSACTIONS)
    batch_ids = [
        attempt.batch_id for attempt in list_delivery_attempts(layer.spark, inbox)
    ]
    batches = (
        ledger.written_by(batch_id).withColumn("batch_id", lit(batch_id))
        for batch_id in filter(ledger.has_batch, batch_ids)
    )
    loaded_rows = reduce(
        DataFrame.union, batches, ledger.read(months=()).withColumn("batch_id", lit(""))
    )
    totals = loaded_rows.groupBy("batch_id").agg(
        count("*").alias("rows"),
        F.sum("amount").alias("amount"),
        F.sum(length("description")).alias("characters"),
    )
    log_entries = (
        delivery_log_table(layer).read().where(col("batch_id").isin(batch_ids))
    )
    return log_entries.join(totals, "batch_id", "left").select(
        "delivery_month",
        "attempt",
        "fault",
        zeroifnull("rows").alias("landed_rows"),
        zero_if_null("amount").alias("total_amount"),
        zeroifnull("characters").alias("description_length"),
    )
