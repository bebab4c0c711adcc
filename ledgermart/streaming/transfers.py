"""Reconcile transfers that the app reports as sent (claims) against ledger transactions (bookings)."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, upper
from pyspark.sql.streaming import StreamingQuery

from ledgermart.functions.dates import month_start
from ledgermart.functions.money import negate
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.matching import filter_not_null, not_matching
from ledgermart.operators.temporal import join_within_tolerance
from ledgermart.runtime.scratch import materialize
from ledgermart.session import run_concurrently
from ledgermart.sources.parts import ADDED, CHANGE
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import append_unseen, collect_months, with_deletes
from ledgermart.staging.events import DETAIL_FIELDS, parse_messages
from ledgermart.staging.transforms import stage_transactions
from ledgermart.streaming.runner import start
from ledgermart.warehouse import Warehouse

_PAYMENT_JOIN_KEYS = ["account_id", "amount", "currency_code"]
_CLAIM_COLUMNS = ["event_id", "event_timestamp", *_PAYMENT_JOIN_KEYS]
_BOOKING_COLUMNS = [*_PAYMENT_JOIN_KEYS, "transaction_id", "transaction_timestamp"]


def start_transfer_confirmation(
    warehouse: Warehouse,
    messages: DataFrame,
    transactions: DataFrame,
    interval: str | None = None,
    tolerance: timedelta = timedelta(seconds=60),
) -> StreamingQuery:
    """Maintain :func:`transfer_confirmations` by joining two streams, either of which may be arbitrarily late.

    A claim matches a transaction that debits the same amount from the same account within ``tolerance`` of the event
    time. Both sides are stored, and each batch joins only its new claims and new transactions to the other side.
    """
    claims_table = transfer_claims_table(warehouse)
    bookings_table = warehouse.store(
        "staging", "transfer_bookings", by_month="transaction_timestamp"
    )

    def match_claims(claims_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
        time_columns = "event_timestamp", "transaction_timestamp"
        return join_within_tolerance(
            claims_df,
            bookings_df.select(_BOOKING_COLUMNS),
            _PAYMENT_JOIN_KEYS,
            *time_columns,
            tolerance,
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        bookings_df = filter_not_null(batch_df, *_BOOKING_COLUMNS).select(
            _BOOKING_COLUMNS
        )
        appends = [
            partial(
                append_unseen,
                claims_table,
                filter_not_null(batch_df, *_CLAIM_COLUMNS).select(_CLAIM_COLUMNS),
                batch_id,
            ),
            partial(bookings_table.append, bookings_df, batch_id),
        ]
        new_claims_df, _ = run_concurrently(warehouse.spark, appends)
        new_bookings_df = bookings_table.written_by(batch_id)
        existing_claims_df = claims_table.before(
            batch_id,
            _get_months_within_tolerance(
                new_bookings_df, "transaction_timestamp", tolerance
            ),
        )
        candidate_bookings_df = bookings_table.read(
            _get_months_within_tolerance(new_claims_df, "event_timestamp", tolerance)
        )
        matched_df = materialize(
            match_claims(new_claims_df, candidate_bookings_df).union(
                match_claims(existing_claims_df, new_bookings_df)
            )
        )
        unmatched_df = not_matching(new_claims_df, matched_df, _CLAIM_COLUMNS)
        resolved_claims_df = (
            not_matching(matched_df, new_claims_df, _CLAIM_COLUMNS, unique=True)
            .select(_CLAIM_COLUMNS)
            .distinct()
        )
        inserts_df = unmatched_df.unionByName(
            matched_df, allowMissingColumns=True
        ).withColumn(CHANGE, lit(ADDED))
        transfer_confirmations(warehouse).merge(
            with_deletes(inserts_df, resolved_claims_df), batch_id
        )

    combined_df = _extract_claims(messages).unionByName(
        _extract_bookings(transactions), allowMissingColumns=True
    )
    return start(
        warehouse, "transfer_confirmation", combined_df, process_batch, interval
    )


def transfer_claims_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of deduplicated transfers that the app has reported as sent."""
    return warehouse.store("staging", "transfer_claims", by_month="event_timestamp")


def transfer_confirmations(warehouse: Warehouse) -> StoredTable:
    """Return the table with one row per claim and matching transaction. Unmatched claims have a null transaction."""
    return warehouse.store(
        "mart",
        "transfer_confirmations",
        [*_CLAIM_COLUMNS, "transaction_id"],
        by_month="event_timestamp",
    )


def _get_months_within_tolerance(
    df: DataFrame, time_column: str, tolerance: timedelta
) -> set[date | None]:
    """Return the month partitions on the other side of the join that could contain matches for ``df``."""
    timestamp = col(time_column)
    offset = lit(tolerance)
    months = sequence(
        month_start(timestamp - offset),
        month_start(timestamp + offset),
        expr("INTERVAL 1 MONTH"),
    )
    return collect_months(df.select(explode(months).alias("month")), "month")


def _extract_claims(messages: DataFrame) -> DataFrame:
    events_df = parse_messages(
        messages,
        {name: DETAIL_FIELDS[name] for name in ("from_account", "amount", "currency")},
    )
    transfers_df = filter_on_computed_column(
        events_df, "event_type", lambda event_type: event_type == "p2p_transfer_success"
    )
    return transfers_df.withColumns(
        {"account_id": col("from_account"), "currency_code": upper("currency")}
    ).select(_CLAIM_COLUMNS)


def _extract_bookings(transactions: DataFrame) -> DataFrame:
    return (
        stage_transactions(transactions)
        .withColumn("amount", negate(col("amount")))
        .select(_BOOKING_COLUMNS)
    )
