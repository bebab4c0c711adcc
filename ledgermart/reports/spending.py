"""Spending reports by day, period and category, customer status, and merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    zeroifnull,
)

from ledgermart.functions.dates import month_start
from ledgermart.functions.money import (
    inflow,
    negate,
    zero_if_null,
    outflow,
    sum_or_zero,
)
from ledgermart.mart.ledger import filter_named_merchants, with_category
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.ranking import top_n_per_key
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.warehouse import Warehouse


def daily_operations(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transaction count, active accounts, and UAH inflow and outflow by day and transaction type."""
    amount = col("amount_uah")
    return (
        Warehouse(spark, source)["described_transactions"]
        .groupBy("transaction_date", "transaction_type")
        .agg(
            F.count("*").alias("transaction_count"),
            count_distinct("account_id").alias("account_count"),
            sum_or_zero(inflow(amount)).alias("inflow_uah"),
            sum_or_zero(outflow(amount)).alias("outflow_uah"),
            count_if(amount.isNull()).alias("unconverted_count"),
        )
    )


def activity_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return transaction count, inflow and outflow for every calendar day, zero-filling days with no activity."""
    warehouse = Warehouse(spark, source)
    calendar = warehouse["dim_datetime"]
    amount = col("transaction_amount_uah")
    by_date = warehouse["fact_transactions"].groupBy(
        col("transaction_date_key").alias("full_date")
    )
    totals = by_date.agg(
        F.count("*").alias("facts"),
        F.sum(inflow(amount)).alias("in"),
        F.sum(outflow(amount)).alias("out"),
    )
    return calendar.join(totals, "full_date", "left").select(
        *calendar.columns,
        zeroifnull("facts").alias("transaction_count"),
        zero_if_null("in").alias("inflow_uah"),
        zero_if_null("out").alias("outflow_uah"),
    )


def spend_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up outflow by year, quarter, month and merchant category. ``level`` is a row's number of grouping columns.

    Facts are pre-aggregated by customer, month and category, so the five grouping sets expand fewer rows.
    """
    warehouse = Warehouse(spark, source)
    rollup_cols = ["year", "quarter", "month", "category"]
    calendar = warehouse["dim_datetime"].withColumnRenamed(
        "full_date", "transaction_date_key"
    )
    dated_facts = lookup_join(
        _get_outgoing_facts(warehouse),
        broadcast_if_small(calendar),
        ["transaction_date_key"],
        "inner",
    )
    per_customer = (
        with_category(dated_facts, warehouse["mcc_categories"])
        .groupBy(*rollup_cols, "customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("outflow_uah").alias("outflow_uah"),
        )
    )
    totals = per_customer.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("level"),
        F.sum("transaction_count").alias("transaction_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("outflow_uah").alias("outflow_uah"),
    )
    return totals.select(
        "level", *rollup_cols, "transaction_count", "customer_count", "outflow_uah"
    )


def spend_by_status_then_and_now(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly outflow by account type, customer status at transaction time and current customer status."""
    warehouse = Warehouse(spark, source)
    dim_customer = warehouse.settled("dim_customer")
    current_status = dim_customer.where("is_current").select(
        "customer_id", col("status").alias("status_now")
    )
    monthly = (
        _get_outgoing_facts(warehouse.using(dim_customer=dim_customer))
        .groupBy(
            month_start("transaction_date_key").alias("month"),
            "customer_id",
            "customer_key",
            "account_key",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("outflow_uah").alias("outflow_uah"),
        )
    )
    monthly = lookup_join(
        monthly,
        warehouse["dim_account"].select("account_key", "account_type"),
        ["account_key"],
    )
    monthly = lookup_join(
        monthly,
        dim_customer.select("customer_key", col("status").alias("status_then")),
        ["customer_key"],
    )
    return (
        lookup_join(monthly, current_status, ["customer_id"])
        .groupBy("month", "status_then", "status_now", "account_type")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("outflow_uah").alias("outflow_uah"),
        )
    )


def top_merchants(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` merchants by spend per month and category, with their share of the group's spend."""
    warehouse = Warehouse(spark, source)
    group_cols = ["month", "category"]
    merchant_purchases = filter_named_merchants(warehouse["purchases"])
    purchases = filter_not_null(
        with_category(merchant_purchases, warehouse["mcc_categories"]), "category"
    )
    merchants = materialize(
        purchases.withColumn("month", month_start("transaction_date"))
        .groupBy(*group_cols, "merchant_name")
        .agg(
            F.count("*").alias("purchase_count"), F.sum("spend_uah").alias("spend_uah")
        )
    )
    totals = merchants.groupBy(group_cols).agg(F.sum("spend_uah").alias("group_spend"))
    ranked = top_n_per_key(
        merchants, group_cols, [desc("spend_uah"), "merchant_name"], count
    ).join(totals, group_cols)
    share = col("spend_uah").cast("double") / col("group_spend").cast("double")
    return ranked.select(
        *group_cols,
        "rank",
        "merchant_name",
        "purchase_count",
        "spend_uah",
        share.alias("spend_share"),
    )


def _get_outgoing_facts(warehouse: Warehouse) -> DataFrame:
    amount = col("transaction_amount_uah")
    return (
        warehouse["fact_transactions"]
        .where(amount < 0)
        .withColumn("outflow_uah", negate(amount))
    )
