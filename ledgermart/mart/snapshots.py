"""Point-in-time snapshots of each month's facts as of month-end close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lit, struct, when

from ledgermart.functions.dates import month_start
from ledgermart.functions.money import sum_or_zero
from ledgermart.mart.ledger import get_daily_rates, with_amount_uah
from ledgermart.operators.history import build_month_end_snapshots
from ledgermart.operators.matching import lookup_join
from ledgermart.reports.period import PERIOD_START, PERIOD_END
from ledgermart.sources.schemas import ACCOUNTS
from ledgermart.staging.transforms import get_image_order_columns
from ledgermart.warehouse import Warehouse


def month_close_restatement(
    spark: SparkSession,
    source: str,
    first_month: date = PERIOD_START,
    last_month: date = PERIOD_END,
) -> DataFrame:
    """Reconcile each month's facts as of month-end close with the current facts and classify the differences.

    A transaction is ``late`` if ingested after the close, ``resolved`` or ``removed`` if it has since entered or left
    the fact table, ``reassigned`` if its customer changed, ``revalued`` if its rate changed, and otherwise ``unchanged``.

    Months are not rebuilt. A fact's only time-dependent inputs are its account owner and exchange rate, so a single
    pass over the ledger looks up both their values at close and their current values.
    """
    warehouse = Warehouse(spark, source)
    transaction_ts = col("transaction_timestamp")
    ingested_at = col("_ingested_at")
    first_loads = (
        warehouse["raw_customers"]
        .groupBy(col("id").alias("customer_id"))
        .agg(F.min(ingested_at).alias("since"))
    )

    def get_owners(accounts: DataFrame, owner_col: str, *keys: str) -> DataFrame:
        matched = lookup_join(
            accounts.select(*keys, "customer_id"), first_loads, ["customer_id"], "inner"
        )
        return matched.select(*keys, struct("customer_id", "since").alias(owner_col))

    def month_close_ts(date_col: str) -> Column:
        return add_months(month_start(date_col), 1).cast("timestamp")

    def is_fact(owner_col: str) -> Column:
        return coalesce(col(owner_col)["since"] <= transaction_ts, lit(False))

    df = warehouse["stg_transactions"].withColumn("month", month_start(transaction_ts))
    df = df.where(
        col("month").between(first_month.replace(day=1), last_month.replace(day=1))
    )
    rates_at_close = get_daily_rates(
        warehouse["stg_currency_rates"].where(ingested_at < month_close_ts("rate_date"))
    )
    for amount_col, rates in {
        "worth_then": rates_at_close,
        "worth_now": warehouse["daily_rates"],
    }.items():
        df = (
            with_amount_uah(df, rates)
            .withColumnRenamed("amount_uah", amount_col)
            .drop("rate_to_uah")
        )
    accounts_at_close = build_month_end_snapshots(
        warehouse["raw_accounts"],
        ["id"],
        get_image_order_columns(ACCOUNTS),
        first_month,
        last_month,
    )
    join_keys = ["account_id", "month"]
    df = lookup_join(
        df,
        get_owners(
            accounts_at_close.withColumnRenamed("id", "account_id"), "then", *join_keys
        ),
        join_keys,
    )
    df = lookup_join(
        df, get_owners(warehouse["stg_accounts"], "now", "account_id"), ["account_id"]
    )

    is_late = ingested_at >= month_close_ts("month")
    is_fact_at_close = ~is_late & is_fact("then")
    is_fact_now = is_fact("now")
    outcome = (
        when(is_late, "late")
        .when(~is_fact_at_close, "resolved")
        .when(~is_fact_now, "removed")
        .when(col("then.customer_id") != col("now.customer_id"), "reassigned")
        .when(~col("worth_then").eqNullSafe(col("worth_now")), "revalued")
        .otherwise("unchanged")
    )
    totals = (
        df.where(is_fact_at_close | is_fact_now)
        .groupBy("month", outcome.alias("outcome"))
        .agg(
            count("*").alias("transaction_count"),
            sum_or_zero(when(is_fact_at_close, col("worth_then"))).alias("closed_uah"),
            sum_or_zero(when(is_fact_now, col("worth_now"))).alias("final_uah"),
        )
    )
    return totals.withColumn("adjustment_uah", col("final_uah") - col("closed_uah"))
