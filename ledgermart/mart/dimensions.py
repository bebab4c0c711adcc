"""Builders for the five dimension tables of the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    year,
)

from ledgermart.mart.ledger import (
    has_merchant,
    with_category,
    with_classification,
    with_merchant,
)
from ledgermart.mart.rules import STANDARD_RULES, BusinessRules
from ledgermart.operators.columns import with_surrogate_key
from ledgermart.operators.history import build_scd2
from ledgermart.staging.transforms import deduplicate_customer_images

# Natural keys used to compute the transaction type and merchant surrogate keys.
TYPE_NATURAL_KEY = ["transaction_type", "transaction_category"]
MERCHANT_NATURAL_KEY = ["mcc", "merchant_name"]

# A change to any of these columns creates a new SCD Type 2 customer version.
TRACKED_CUSTOMER_COLUMNS = ["first_name", "last_name", "status"]


def build_date_range(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(column_name)
    )


def build_calendar_dimension(
    spark: SparkSession, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Build the date dimension: one row per day in the configured range, with the attributes that reports group by."""
    day = col("full_date")
    return build_date_range(
        spark, rules.calendar_start, rules.calendar_end, "full_date"
    ).select(
        day,
        year(day).cast("long").alias("year"),
        quarter(day).cast("long").alias("quarter"),
        month(day).cast("long").alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).cast("long").alias("day"),
        date_format(day, "EEEE").alias("day_of_week"),
    )


def build_customer_dimension(
    raw_customers: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Build the SCD Type 2 customer dimension. It uses the raw change log because staging keeps only the latest state."""
    raw_values = array(
        *(coalesce(name, lit("")) for name in TRACKED_CUSTOMER_COLUMNS)
    ).alias("as_landed")
    images = deduplicate_customer_images(raw_customers, raw_values).drop(
        "phone_number", "_source_system"
    )
    tracked_columns = (
        TRACKED_CUSTOMER_COLUMNS if rules.compare_cleaned_customers else ["as_landed"]
    )
    customer_ids = raw_customers.select(col("id").alias("customer_id"))
    versions = build_scd2(
        images,
        ["customer_id"],
        "_ingested_at",
        tracked_columns,
        key_source=customer_ids,
    ).drop("as_landed")
    return with_surrogate_key(versions, "customer_key", ["customer_id", "valid_from"])


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    """Build the account dimension from the current staged state, excluding account numbers and monetary amounts."""
    attributes_df = accounts.select(
        "account_id", "customer_id", "account_type", "currency_code", "created_at"
    )
    return with_surrogate_key(attributes_df, "account_key", ["account_id"])


def build_transaction_type_dimension(
    transactions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Build the transaction type dimension from the distinct (type, direction) pairs in the staged transactions."""
    transaction_types = (
        with_classification(transactions, rules).select(TYPE_NATURAL_KEY).distinct()
    )
    return with_surrogate_key(
        transaction_types, "transaction_type_key", TYPE_NATURAL_KEY
    )


def build_merchant_dimension(
    transactions: DataFrame,
    categories: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Build the merchant dimension from the distinct (MCC, name) pairs in the staged transactions, with MCC categories."""
    merchants = (
        with_merchant(transactions.where(has_merchant(rules)), rules)
        .select(MERCHANT_NATURAL_KEY)
        .distinct()
    )
    return with_surrogate_key(
        with_category(merchants, categories, rules),
        "merchant_key",
        MERCHANT_NATURAL_KEY,
    )
