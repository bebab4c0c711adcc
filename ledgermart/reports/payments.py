"""Reports on related payments: duplicate charges, refund matching and recurring payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    lower,
    max_by,
    struct,
)

from ledgermart.functions.money import negate
from ledgermart.mart.ledger import filter_named_merchants, with_shop
from ledgermart.mart.rules import REFUND_PREFIX
from ledgermart.operators.columns import (
    filter_on_computed_column,
    with_pushdown_barrier,
)
from ledgermart.operators.matching import filter_not_null, lookup_join, matching
from ledgermart.operators.temporal import asof_join_with_min_size
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize
from ledgermart.warehouse import Warehouse

_MONTHLY_GAP_RANGE_DAYS = (27, 33)
_MIN_RECURRING_PAYMENTS = 4
_MIN_MONTHLY_SHARE = 0.75


def duplicate_charges(
    spark: SparkSession, source: str, within: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find charges made at most ``within`` after another with the same account, amount, currency and description."""
    keys = ["account_id", "amount", "currency_code", "description"]
    order_by = ["transaction_timestamp", "transaction_id"]
    charges = filter_not_null(
        Warehouse(spark, source)["stg_transactions"], *keys
    ).where(col("amount") < 0)
    timestamped = filter_on_computed_column(charges, "transaction_timestamp").select(
        *keys, *order_by
    )
    charge_pairs = (
        Timeline.of(timestamped, keys, order_by)
        .with_previous("previous", *order_by)
        .rows
    )
    is_duplicate = col("transaction_timestamp") <= col(
        "previous.transaction_timestamp"
    ) + lit(within)
    return charge_pairs.where(is_duplicate).select(
        "transaction_id",
        "account_id",
        "amount",
        "currency_code",
        "transaction_timestamp",
        col("previous.transaction_id").alias("previous_transaction_id"),
        col("previous.transaction_timestamp").alias("previous_timestamp"),
    )


def refund_matching(
    spark: SparkSession, source: str, within: timedelta = timedelta(days=90)
) -> DataFrame:
    """Match each refund to the latest charge of at least the same amount for its account, currency and shop.

    Refunds with no such charge in the ``within`` lookback window are kept, with null charge columns.
    """
    ledger = Warehouse(spark, source)["stg_transactions"]
    keys = ["account_id", "currency_code", "shop"]
    ts_col = "transaction_timestamp"
    amount = col("amount")

    def prepare_for_join(df: DataFrame) -> DataFrame:
        return with_pushdown_barrier(
            with_shop(df).select(*keys, ts_col, amount, "transaction_id"),
            "shop",
            col("shop"),
        )

    refunds = prepare_for_join(
        ledger.where((amount > 0) & lower("description").startswith(REFUND_PREFIX))
    )
    refunds = materialize(filter_on_computed_column(refunds, ts_col))
    keyed_refunds = filter_not_null(refunds, *keys)
    charges = matching(
        prepare_for_join(ledger.where(amount < 0)), keyed_refunds, keys
    ).withColumn("amount", negate(amount))

    matches = asof_join_with_min_size(
        keyed_refunds,
        filter_on_computed_column(charges, ts_col),
        keys,
        ts_col,
        "amount",
        "transaction_id",
    )
    is_recent = col("offer")[ts_col] >= col(ts_col) - lit(within)
    return lookup_join(refunds, matches, ["transaction_id"], "left", is_recent).select(
        col("transaction_id").alias("refund_id"),
        "account_id",
        amount.alias("refund_amount"),
        col("offer.transaction_id").alias("charge_id"),
        negate(col("offer.amount")).alias("charge_amount"),
        col("offer")[ts_col].alias("charged_at"),
    )


def recurring_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find account-merchant pairs with at least four payments, where at least 75% of the gaps are about a month."""
    keys = ["account_id", "merchant_name"]
    day = col("transaction_date")
    purchases = filter_named_merchants(
        filter_not_null(Warehouse(spark, source)["purchases"], "account_id")
    )
    daily = purchases.groupBy(*keys, day).agg(
        count("*").alias("payments"),
        F.sum("spend_uah").alias("spend_uah"),
        max_by("spend_uah", struct("transaction_timestamp", "transaction_id")).alias(
            "last_spend_uah"
        ),
    )
    # Same-day gaps are zero and never monthly, so one row per day is enough and keeps window partitions small.
    gap_days = datediff(day, lag(day).over(Window.partitionBy(*keys).orderBy(day)))
    payment_stats = (
        daily.withColumn("is_monthly", gap_days.between(*_MONTHLY_GAP_RANGE_DAYS))
        .groupBy(keys)
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum("spend_uah").alias("spend_uah"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            max_by("last_spend_uah", day).alias("last_spend_uah"),
            count_if("is_monthly").alias("monthly_gaps"),
        )
    )
    payment_count = col("payment_count")
    is_recurring = (payment_count >= _MIN_RECURRING_PAYMENTS) & (
        col("monthly_gaps") >= _MIN_MONTHLY_SHARE * (payment_count - 1)
    )
    return payment_stats.where(is_recurring).drop("monthly_gaps")
