"""Completeness checks for staging tables: orphaned foreign keys and missing exchange rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from ledgermart.functions.money import sum_or_zero
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.staging.transforms import UNKNOWN_MCC
from ledgermart.warehouse import Warehouse


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Return foreign keys in staging tables that have no parent row, with the number of rows referencing each."""
    warehouse = Warehouse(spark, source)
    customers = warehouse["stg_customers"]
    accounts = warehouse["stg_accounts"]
    transactions = warehouse["stg_transactions"]
    txns_with_mcc = transactions.where(col("mcc") != UNKNOWN_MCC)
    orphan_dfs = [
        find_orphan_keys("account_customer", accounts, customers, "customer_id"),
        find_orphan_keys("transaction_account", transactions, accounts, "account_id"),
        find_orphan_keys(
            "transaction_mcc", txns_with_mcc, warehouse["stg_mcc_directory"], "mcc"
        ),
        find_orphan_keys(
            "event_customer", warehouse["stg_app_events"], customers, "customer_id"
        ),
    ]
    return reduce(DataFrame.union, orphan_dfs)


def find_orphan_keys(
    relation: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return non-null ``key`` values in ``child`` that are missing from ``parent``, counted before the anti join."""
    key_counts = (
        child.groupBy(key)
        .agg(count(key).alias("row_count"))
        .where(col("row_count") > 0)
    )
    orphans = key_counts.join(parent, key, "left_anti")
    return orphans.select(
        lit(relation).alias("relation"), col(key).alias("missing_id"), "row_count"
    )


def missing_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return currencies and dates that have transactions but no exchange rate, with the latest prior rate date."""
    warehouse = Warehouse(spark, source)
    foreign_txns = warehouse["stg_transactions"].where(
        col("currency_code") != warehouse.rules.base_currency
    )
    dated_txns = filter_on_computed_column(
        foreign_txns, "transaction_timestamp"
    ).withColumn("transaction_date", to_date("transaction_timestamp"))
    daily_totals = dated_txns.groupBy("currency_code", "transaction_date").agg(
        count("*").alias("transaction_count"),
        sum_or_zero("amount").alias("total_amount"),
    )
    rate_dates = warehouse["daily_rates"].select(
        "currency_code", col("rate_date").alias("transaction_date"), "rate_date"
    )
    # Both inputs have one row per currency and date, so window partition size is bounded by the date range.
    currency_window = Window.partitionBy("currency_code").orderBy("transaction_date")
    return (
        daily_totals.unionByName(rate_dates, allowMissingColumns=True)
        .withColumn("last_rate_date", F.max("rate_date").over(currency_window))
        .where(~col("last_rate_date").eqNullSafe(col("transaction_date")))
        .drop("rate_date")
    )
