"""Fraud indicators: disputed transactions, transfers after new-device logins and spend outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ledgermart.functions.money import abs_amount
from ledgermart.functions.variants import json_string
from ledgermart.mart.ledger import with_owner
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.matching import filter_not_null, lookup_join, matching
from ledgermart.operators.temporal import sum_over_periods
from ledgermart.operators.timeline import with_trailing_aggregates
from ledgermart.runtime.scratch import materialize
from ledgermart.staging.events import with_details
from ledgermart.warehouse import Warehouse


def get_dispute_chats(events: DataFrame) -> DataFrame:
    """Return support chat events that reference a transaction, with the extracted ``transaction_id``."""
    chats = events.where(col("event_type") == "support_chat_initiated")
    fields = {"transaction_id": ("$.details.transactionId", json_string)}
    disputes = filter_not_null(with_details(chats, fields), "transaction_id")
    return disputes.select(
        "event_id", "customer_id", "event_timestamp", "transaction_id", "_ingested_at"
    )


def disputed_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Join each dispute to its transaction, with a ``finding`` on whether the customer owns that transaction."""
    warehouse = Warehouse(spark, source)
    chats = materialize(
        get_dispute_chats(warehouse["unique_app_events"]).drop("_ingested_at")
    )
    filtered_warehouse = warehouse.using(
        stg_transactions=matching(
            warehouse["stg_transactions"], chats, ["transaction_id"]
        )
    )
    detail_cols = [
        "transaction_timestamp",
        "transaction_type",
        "merchant_name",
        "amount_uah",
    ]
    transactions = with_owner(
        filtered_warehouse["described_transactions"], warehouse["stg_accounts"]
    ).select("transaction_id", *detail_cols, col("customer_id").alias("owner_id"))
    finding = (
        when(col("transaction_type").isNull(), "unknown_transaction")
        .when(col("owner_id") == col("customer_id"), "own")
        .when(col("owner_id") != col("customer_id"), "other_customer")
        .otherwise("unknown_customer")
    )
    return lookup_join(chats, transactions, ["transaction_id"]).select(
        *chats.columns, *detail_cols, finding.alias("finding")
    )


def new_device_transfers(
    spark: SparkSession, source: str, within: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find possible account takeovers: P2P transfers sent soon after a customer's first login from a new device."""
    warehouse = Warehouse(spark, source)
    first_login = col("first_login_at")
    logins = filter_not_null(warehouse["customer_events"], "device").where(
        col("event_type") == "user_login"
    )
    devices = materialize(
        logins.groupBy("customer_id", "device").agg(
            F.min("event_timestamp").alias("first_login_at")
        )
    )
    earliest_logins = devices.groupBy("customer_id").agg(
        F.min(first_login).alias("earliest")
    )
    new_devices = lookup_join(
        devices,
        earliest_logins,
        ["customer_id"],
        "left_semi",
        first_login > col("earliest"),
    )

    debits = warehouse["described_transactions"].where(col("amount") < 0)
    transfers = filter_on_computed_column(
        debits, "transaction_type", lambda txn_type: txn_type == "P2P Transfer"
    )
    customer_transfers = with_owner(
        filter_on_computed_column(transfers, "transaction_timestamp"),
        warehouse["stg_accounts"],
        "inner",
    )
    transfer_totals = sum_over_periods(
        new_devices,
        customer_transfers,
        ["customer_id"],
        start=first_login,
        end=first_login + lit(within),
        at="transaction_timestamp",
        transfer_count=lit(1),
        sent_uah=abs_amount(col("amount_uah")),
    )
    return transfer_totals.where(col("transfer_count") > 0)


def spend_outliers(
    spark: SparkSession,
    source: str,
    history: int = 30,
    min_history: int = 10,
    factor: int = 10,
) -> DataFrame:
    """Find purchases above ``factor`` times the account's trailing mean over up to ``history`` previous purchases."""
    order_by = ["transaction_timestamp", "transaction_id"]
    spend = col("spend_uah")
    purchases = filter_not_null(
        Warehouse(spark, source)["purchases"], "account_id"
    ).select("account_id", *order_by, spend)
    with_history = with_trailing_aggregates(
        purchases,
        ["account_id"],
        order_by,
        history,
        history_count=count("*"),
        before=F.sum(spend),
    )
    history_count = col("history_count")
    history_sum = col("before")
    return with_history.where(
        (history_count >= min_history) & (spend * history_count > history_sum * factor)
    ).select(
        "transaction_id",
        "account_id",
        spend,
        history_count,
        (history_sum.cast("double") / history_count).alias("history_mean_uah"),
    )
