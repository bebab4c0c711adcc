"""Customer reports: monthly counts, profiles, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    months_between,
    struct,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import floor_div, month_start
from ledgermart.functions.money import MONEY_TYPE, zero_if_null
from ledgermart.mart.ledger import with_category, with_owner
from ledgermart.operators.history import build_month_end_snapshots
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.timeline import Timeline
from ledgermart.reports.period import PERIOD_START, PERIOD_END, REPORT_DATE
from ledgermart.runtime.scratch import materialize_with_metrics
from ledgermart.warehouse import Warehouse

_SCORE_LEVELS = 5


def customer_base_by_month(
    spark: SparkSession,
    source: str,
    first_month: date = PERIOD_START,
    last_month: date = PERIOD_END,
) -> DataFrame:
    """Count customers at each month end by their status in that month and the previous month."""
    first_month = first_month.replace(day=1)
    previous_month_end = date.fromordinal(first_month.toordinal() - 1)
    versions = Warehouse(spark, source)["dim_customer"].select(
        "customer_id", "valid_from", "status"
    )
    snapshots = build_month_end_snapshots(
        versions, ["customer_id"], ["valid_from"], previous_month_end, last_month
    )
    # At most one row per customer and month in the range, so every window partition is small.
    previous_state = lag(struct("status")).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    transitions = snapshots.withColumn("before", previous_state).where(
        col("month") >= first_month
    )
    return transitions.groupBy(
        "month",
        col("before").isNull().alias("is_new"),
        col("before.status").alias("previous_status"),
        "status",
    ).agg(count("*").alias("customer_count"))


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return one profile per customer summarizing accounts, transactions, top spending category and app usage."""
    warehouse = Warehouse(spark, source)
    account_counts = (
        warehouse["stg_accounts"]
        .groupBy("customer_id")
        .agg(count("*").alias("account_count"))
    )
    has_timestamp_and_device = (
        col("event_timestamp").isNotNull() & col("device").isNotNull()
    )
    latest_event = F.max(
        when(has_timestamp_and_device, struct("event_timestamp", "event_id", "device"))
    )
    events = warehouse["unique_app_events"].groupBy("customer_id")
    app_usage = events.agg(
        count("*").alias("event_count"), latest_event["device"].alias("last_device")
    )

    profiles = warehouse["stg_customers"]
    for summary in (account_counts, _summarize_ledger(warehouse), app_usage):
        profiles = profiles.join(summary, "customer_id", "left")
    return profiles.select(
        "customer_id",
        "status",
        zeroifnull("account_count").alias("account_count"),
        zeroifnull("transaction_count").alias("transaction_count"),
        "last_transaction_at",
        zero_if_null("spend_uah").alias("spend_uah"),
        "top_category",
        zeroifnull("event_count").alias("event_count"),
        "last_device",
    )


def _summarize_ledger(warehouse: Warehouse) -> DataFrame:
    agg_exprs = [
        F.sum("transaction_count").alias("transaction_count"),
        F.max("last_transaction_at").alias("last_transaction_at"),
        F.sum("spend_uah").alias("spend_uah"),
    ]
    transactions = with_category(
        warehouse["described_transactions"], warehouse["mcc_categories"]
    ).withColumns(
        {
            "transaction_count": lit(1),
            "last_transaction_at": col("transaction_timestamp"),
        }
    )
    per_account = transactions.groupBy("account_id", "category").agg(*agg_exprs)
    per_category = with_owner(per_account, warehouse["stg_accounts"], "inner").groupBy(
        "customer_id", "category"
    )
    has_category_spend = col("category").isNotNull() & col("spend_uah").isNotNull()
    top_category = F.min(
        when(has_category_spend, struct(0 - col("spend_uah"), "category"))
    )["category"]
    return (
        per_category.agg(*agg_exprs)
        .groupBy("customer_id")
        .agg(*agg_exprs, top_category.alias("top_category"))
    )


def customer_rfm(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score purchasing customers from 1 to 5 on recency, frequency and spend, by the share of customers ranked lower."""
    purchases = Warehouse(spark, source)["customer_purchases"].where(
        col("transaction_date") < report_date
    )
    customers, metrics = materialize_with_metrics(
        purchases.groupBy("customer_id").agg(
            datediff(lit(report_date), F.max("transaction_date"))
            .cast("long")
            .alias("recency_days"),
            count("*").alias("purchase_count"),
            F.sum("spend_uah").alias("spend_uah"),
        )
    )
    rank_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_count"),
        "spend_score": col("spend_uah"),
    }
    unpivoted = customers.unpivot(
        customers.columns,
        [expr.cast(MONEY_TYPE).alias(name) for name, expr in rank_exprs.items()],
        "measure",
        "merit",
    )
    # Rank distinct values instead of customers so that ties get the same score and there are fewer rows to sort.
    histogram = unpivoted.groupBy("measure", "merit").agg(count("*").alias("equal"))
    ranked = (
        Timeline.of(histogram, ["measure"], ["merit"])
        .with_running_sums(no_better=col("equal"))
        .rows
    )
    score = 1 + floor_div(
        _SCORE_LEVELS * (col("no_better") - col("equal")), max(metrics["rows"], 1)
    )
    scored = lookup_join(
        unpivoted,
        ranked.select("measure", "merit", score.cast("int").alias("score")),
        ["measure", "merit"],
    )
    return scored.groupBy(customers.columns).agg(
        *(
            F.max(when(col("measure") == name, col("score"))).alias(name)
            for name in rank_exprs
        )
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of each monthly cohort that made a purchase in its registration month and each later month."""
    warehouse = Warehouse(spark, source)
    registered_customers = filter_not_null(
        warehouse["stg_customers"], "registration_date"
    )
    cohorts = registered_customers.select(
        "customer_id", month_start("registration_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity_month = month_start("transaction_date").alias("activity_month")
    purchase_months = (
        warehouse["purchases"].select("account_id", activity_month).distinct()
    )
    active_counts = (
        lookup_join(
            with_owner(purchase_months, warehouse["stg_accounts"], "inner"),
            cohorts,
            ["customer_id"],
            "inner",
        )
        .where(col("activity_month") >= col("cohort_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(count_distinct("customer_id").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        months_between("activity_month", "cohort_month")
        .cast("int")
        .alias("months_since"),
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
    )
