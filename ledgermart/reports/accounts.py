"""Account statement and credit exposure reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgermart.functions.money import inflow, negate, outflow, sum_or_zero
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.history import build_month_end_snapshots
from ledgermart.operators.matching import filter_not_null
from ledgermart.operators.timeline import Timeline
from ledgermart.reports.period import PERIOD_START, PERIOD_END
from ledgermart.sources.schemas import ACCOUNTS
from ledgermart.staging.transforms import clean_accounts, get_image_order_columns
from ledgermart.warehouse import Warehouse


def account_running_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return one statement line per transaction, with the account's running total and trailing 24-hour outflow."""
    return build_statement_lines(Warehouse(spark, source)["stg_transactions"])


def build_statement_lines(transactions: DataFrame) -> DataFrame:
    """Compute line numbers, running totals and trailing 24-hour outflow per account and currency in time order.

    A sliding window frame would re-aggregate a high-volume account's entire day for every row. Instead, each outflow is
    added to a running sum at its timestamp and subtracted 24 hours later. Statement lines sort after all deltas with
    the same timestamp, so the sum includes them.
    """
    keys = ["account_id", "currency_code"]
    txn_ts = col("transaction_timestamp")
    amount = col("amount")

    def make_entry(timestamp: Column, is_line: bool, value: Column) -> Column:
        return struct(
            timestamp.alias("transaction_timestamp"),
            lit(is_line).alias("is_line"),
            value.alias("amount"),
        )

    line = make_entry(txn_ts, True, amount)
    add_delta = make_entry(txn_ts, False, negate(amount))
    expire_delta = make_entry(txn_ts + expr("INTERVAL 24 HOURS"), False, amount)
    valid_txns = filter_on_computed_column(
        filter_not_null(transactions, *keys, "amount"), "transaction_timestamp"
    )
    entries = valid_txns.select(
        "transaction_id",
        *keys,
        inline(
            when(amount < 0, array(add_delta, line, expire_delta)).otherwise(
                array(line)
            )
        ),
    )
    is_line = col("is_line")
    order_by = ["transaction_timestamp", "is_line", "transaction_id"]
    timeline = Timeline.of(
        entries, keys, order_by, key_source=transactions
    ).with_running_sums(
        line_no=is_line.cast("int"),
        running_total=when(is_line, amount),
        outflow_24h=when(~is_line, amount),
    )
    return timeline.rows.where(is_line).drop("is_line")


def month_end_credit_exposure(
    spark: SparkSession,
    source: str,
    first_month: date = PERIOD_START,
    last_month: date = PERIOD_END,
) -> DataFrame:
    """Return deposits, debt and credit limits by account type and currency as of each month end."""
    change_log = Warehouse(spark, source)["raw_accounts"]
    account_images = clean_accounts(
        change_log, struct(*get_image_order_columns(ACCOUNTS)).alias("as_landed")
    )
    balance = col("balance")
    return (
        build_month_end_snapshots(
            account_images,
            ["account_id"],
            ["_ingested_at", "as_landed"],
            first_month,
            last_month,
        )
        .groupBy("month", "account_type", "currency_code")
        .agg(
            count("*").alias("account_count"),
            sum_or_zero("credit_limit").alias("total_limit"),
            sum_or_zero(inflow(balance)).alias("deposits"),
            sum_or_zero(outflow(balance)).alias("debt"),
            count_if(balance < negate(col("credit_limit"))).alias(
                "over_limit_accounts"
            ),
        )
    )
