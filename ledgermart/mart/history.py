"""Change history views for customers, accounts and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from ledgermart.operators.history import build_scd2
from ledgermart.operators.timeline import Timeline
from ledgermart.staging.transforms import (
    deduplicate_account_images,
    deduplicate_customer_images,
)
from ledgermart.warehouse import Warehouse

TRACKED_ACCOUNT_COLUMNS = [
    "customer_id",
    "account_type",
    "currency_code",
    "credit_limit",
]
AUDITED_CUSTOMER_COLUMNS = [
    "first_name",
    "last_name",
    "phone_number",
    "status",
    "registration_date",
]


def dim_account_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the SCD Type 2 account history for looking up past owners and limits. Balance changes are not tracked."""
    images = deduplicate_account_images(Warehouse(spark, source)["raw_accounts"])
    change_log = images.select("account_id", *TRACKED_ACCOUNT_COLUMNS, "_ingested_at")
    return build_scd2(
        change_log, ["account_id"], "_ingested_at", TRACKED_ACCOUNT_COLUMNS
    )


def customer_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return an audit trail with one row per customer field whose cleaned value changed between consecutive loads."""
    images = deduplicate_customer_images(
        Warehouse(spark, source)["raw_customers"]
    ).drop("_source_system")
    timeline = Timeline.of(images, ["customer_id"], ["_ingested_at"]).with_previous(
        "before", *AUDITED_CUSTOMER_COLUMNS
    )
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            col("before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in AUDITED_CUSTOMER_COLUMNS
    )
    return (
        timeline.rows.where(col("before").isNotNull())
        .select(
            "customer_id",
            col("_ingested_at").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def daily_rates_filled(spark: SparkSession, source: str) -> DataFrame:
    """Return one rate per currency and day, forward-filled up to the latest quote date across all currencies."""
    return forward_fill_rates(Warehouse(spark, source)["daily_rates"])


def forward_fill_rates(daily_rates: DataFrame) -> DataFrame:
    """Forward-fill gaps in the daily rates, adding each rate's quote date (``quoted_on``) and age (``age_days``)."""
    quotes = daily_rates.withColumnRenamed("rate_date", "quoted_on")
    max_quote_date = quotes.select(F.max("quoted_on")).scalar()
    # A currency has at most one quote per day, so window partitions are bounded by the number of calendar days.
    next_quote_date = lead("quoted_on").over(
        Window.partitionBy("currency_code").orderBy("quoted_on")
    )
    intervals = quotes.withColumn("next_quote", next_quote_date).withColumn(
        "until", coalesce(date_sub("next_quote", 1), max_quote_date)
    )
    filled_df = intervals.withColumn(
        "rate_date", explode(sequence("quoted_on", "until"))
    )
    age_days = datediff("rate_date", "quoted_on").cast("long")
    return filled_df.select(
        "currency_code",
        "rate_date",
        "rate_to_uah",
        "quoted_on",
        age_days.alias("age_days"),
    )
