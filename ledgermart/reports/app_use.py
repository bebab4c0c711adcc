"""Mobile app usage reports. All reports deduplicate redelivered messages."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import month_start
from ledgermart.functions.money import zero_if_null
from ledgermart.functions.variants import json_elements, json_string
from ledgermart.mart.dimensions import build_date_range
from ledgermart.mart.ledger import with_category
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.ranking import latest_per_key
from ledgermart.operators.timeline import sessionize
from ledgermart.reports.period import PERIOD_START, PERIOD_END
from ledgermart.runtime.scratch import materialize
from ledgermart.staging.events import with_details
from ledgermart.warehouse import Warehouse

ACTIVITY_WINDOW_DAYS = (1, 7, 28)

# Ordered onboarding steps, mapped to the event type that completes each. Purchases have no app event.
ONBOARDING_STEPS = {
    "opened_account": "account_creation_success",
    "logged_in": "user_login",
    "purchased": None,
    "chose_cashback": "cashback_selection_updated",
}


def app_sessions(
    spark: SparkSession, source: str, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each customer's events, starting a new session after an inactivity gap longer than ``timeout``."""
    order_by = ["event_timestamp", "event_id"]
    events = Warehouse(spark, source)["customer_events"].select(
        "customer_id", *order_by, "event_type", "feature_name"
    )
    return (
        sessionize(
            materialize(events), ["customer_id"], order_by, timeout, "session_start"
        )
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("event_timestamp").alias("session_end"),
            count("*").alias("event_count"),
            count_distinct("feature_name").alias("feature_count"),
            min_by("event_type", struct(*order_by)).alias("first_event_type"),
            max_by("event_type", struct(*order_by)).alias("last_event_type"),
        )
    )


def app_active_customers(
    spark: SparkSession,
    source: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active customer counts for each date.

    On any date, a customer is counted only through their most recent active day. Customers can therefore be aggregated
    by active day and gap to the next one, so that counts rather than customer rows are exploded over the gap.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    day = col("day")
    events = Warehouse(spark, source)["customer_events"]
    events = events.select("customer_id", to_date("event_timestamp").alias("day"))
    active_days = events.where(
        day.between(first_day - timedelta(days=max_window_days), last_day)
    ).distinct()
    # At most one row per customer and day in the range, so every window partition is small.
    next_active_day = lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    gaps = active_days.select(
        day, least(datediff(next_active_day, day), lit(max_window_days)).alias("pause")
    )
    exploded = (
        gaps.groupBy(day, "pause")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("pause") - 1)))
    )
    window_sizes = {f"active_{days}d": days for days in ACTIVITY_WINDOW_DAYS}
    counts = exploded.groupBy(date_add(day, "age").alias("activity_date")).agg(
        *(
            F.sum(when(col("age") < days, col("count"))).alias(name)
            for name, days in window_sizes.items()
        )
    )
    daily_counts = build_date_range(spark, first_day, last_day, "activity_date").join(
        counts, "activity_date", "left"
    )
    return daily_counts.select(
        "activity_date", *(zeroifnull(name).alias(name) for name in window_sizes)
    )


def feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Return usage, first-time users and share of monthly active users for each month and feature."""
    events = Warehouse(spark, source)["customer_events"].withColumn(
        "month", month_start("event_timestamp")
    )
    usage = materialize(events.groupBy("customer_id", "feature_name", "month").count())
    monthly_users = usage.groupBy("month").agg(
        count_distinct("customer_id").alias("users")
    )
    # One row per customer, feature and month, so window partition size is bounded by the number of months.
    first_month = F.min("month").over(Window.partitionBy("customer_id", "feature_name"))
    features = (
        filter_not_null(usage, "feature_name")
        .withColumn("is_first", col("month") == first_month)
        .groupBy("month", "feature_name")
        .agg(
            F.sum("count").alias("event_count"),
            count("*").alias("customer_count"),
            count_if("is_first").alias("first_time_customers"),
        )
    )
    return (
        features.join(monthly_users, "month")
        .withColumn("reach", col("customer_count") / col("users"))
        .drop("users")
    )


def onboarding_funnel(
    spark: SparkSession, source: str, since: date = PERIOD_START, days: int = 30
) -> DataFrame:
    """Count new customers per monthly cohort who completed each step, in order, within ``days`` of registration."""
    warehouse = Warehouse(spark, source)
    registration_date = col("registration_date")
    new_customers = (
        warehouse["stg_customers"]
        .where(registration_date >= since)
        .select("customer_id", registration_date)
    )
    in_window = (col("at") >= registration_date) & (
        col("at") < date_add(registration_date, days)
    )
    actions = materialize(
        lookup_join(
            _get_onboarding_actions(warehouse),
            new_customers,
            ["customer_id"],
            "inner",
            in_window,
        )
    )

    step_dfs = [
        new_customers.select(registration_date, lit("registered").alias("step"))
    ]
    previous_step_df = None
    for step in ONBOARDING_STEPS:
        step_actions = actions.where(col("step") == step)
        if previous_step_df is not None:
            step_actions = lookup_join(
                step_actions,
                previous_step_df,
                ["customer_id"],
                "inner",
                col("at") >= col("reached_at"),
            )
        completions = step_actions.groupBy(
            "customer_id", registration_date, "step"
        ).agg(F.min("at").alias("reached_at"))
        step_dfs.append(completions.select(registration_date, "step"))
        previous_step_df = completions.select("customer_id", "reached_at")

    cohorts = reduce(DataFrame.union, step_dfs).groupBy(
        month_start(registration_date).alias("cohort_month")
    )
    return cohorts.agg(
        *(
            count_if(col("step") == step).alias(step)
            for step in ("registered", *ONBOARDING_STEPS)
        )
    )


def _get_onboarding_actions(warehouse: Warehouse) -> DataFrame:
    step = coalesce(
        *(
            when(col("event_type") == event_type, name)
            for name, event_type in ONBOARDING_STEPS.items()
            if event_type
        )
    )
    event_ts = col("event_timestamp").alias("at")
    events = warehouse["customer_events"].select(
        "customer_id", step.alias("step"), event_ts
    )
    purchases = warehouse["customer_purchases"].select(
        "customer_id", lit("purchased"), "transaction_timestamp"
    )
    return filter_not_null(events, "step").union(purchases)


def cashback_category_spend(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's monthly spend in the cashback categories from their latest selection that month."""
    warehouse = Warehouse(spark, source)
    keys = ["customer_id", "month", "category"]
    selections = warehouse["customer_events"].where(
        col("event_type") == "cashback_selection_updated"
    )
    monthly_selections = selections.withColumn("month", month_start("event_timestamp"))
    latest_selections = latest_per_key(
        monthly_selections, ["customer_id", "month"], ["event_timestamp", "event_id"]
    )
    selected_categories = (
        with_details(
            latest_selections,
            {"chosen": ("$.details.selectedCategories", json_elements)},
        )
        .withColumn("chosen", explode("chosen"))
        .withColumn("category", json_string(col("chosen"), "$"))
    )
    spend = (
        with_category(warehouse["customer_purchases"], warehouse["mcc_categories"])
        .withColumn("month", month_start("transaction_date"))
        .groupBy(keys)
        .agg(count("*").alias("purchase_count"), F.sum("spend_uah").alias("spend_uah"))
    )
    return (
        filter_not_null(selected_categories, "category")
        .select(keys)
        .distinct()
        .join(spend, keys, "left")
        .select(
            *keys,
            zeroifnull("purchase_count").alias("purchase_count"),
            zero_if_null("spend_uah").alias("spend_uah"),
        )
    )
