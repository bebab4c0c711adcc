"""Transform raw feeds into staging tables. Unparseable values become null and are reported by ``rejects``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from ledgermart.functions.parsing import (
    parse_date,
    parse_dotted_date,
    parse_number,
    parse_time,
)
from ledgermart.functions.text import digits_only, proper_name, strip
from ledgermart.functions.variants import json_number, json_text
from ledgermart.operators.columns import standardize
from ledgermart.operators.payloads import explode_json_array
from ledgermart.operators.ranking import latest_per_key
from ledgermart.sources.schemas import ACCOUNTS, AUDIT_COLUMNS, CUSTOMERS, Feed

# Placeholder for a missing merchant category code.
UNKNOWN_MCC = "UNKNOWN"

CUSTOMER_COLUMNS = {
    "customer_id": "id",
    "first_name": ("first_name", proper_name),
    "last_name": ("last_name", proper_name),
    "phone_number": ("phone_number", digits_only),
    "status": ("status", upper),
    "registration_date": ("registration_date", parse_date),
}

ACCOUNT_COLUMNS = {
    "account_id": "id",
    "customer_id": "customer_id",
    "account_number": "account_number",
    "account_type": ("account_type", upper),
    "currency_code": ("currency", upper),
    "credit_limit": ("credit_limit", parse_number),
    "balance": ("balance", parse_number),
    "created_at": ("created_at", parse_time),
}

TRANSACTION_COLUMNS = {
    "transaction_id": "transaction_id",
    "account_id": "account_id",
    "amount": "amount",
    "currency_code": ("currency", upper),
    "description": ("description", strip),
    "mcc": ("mcc", lambda code: coalesce(code, lit(UNKNOWN_MCC))),
    "transaction_timestamp": ("transaction_date", parse_time),
}

QUOTE_FIELDS = {
    "exchange_date": (
        "$.exchangedate",
        lambda quote, path: parse_dotted_date(json_text(quote, path)),
    ),
    "currency_code": ("$.cc", lambda quote, path: upper(json_text(quote, path))),
    "rate_to_uah": ("$.rate", json_number),
}


def get_image_order_columns(cdc_feed: Feed) -> list[str]:
    """Return the columns that order the CDC row images of an ID. The highest-sorting image is treated as the latest.

    The change logs have no sequence number, so ties within a load are broken by raw column values. This order is
    arbitrary but deterministic.
    """
    return [
        "_ingested_at",
        *(name for name in cdc_feed.delivered.names if name != "id"),
        "_source_system",
    ]


def clean_customers(raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Clean every customer row image, appending any ``extra_columns`` computed from the raw values."""
    return standardize(raw_df, CUSTOMER_COLUMNS, [*AUDIT_COLUMNS, *extra_columns])


def clean_accounts(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Clean and cast every account row image, keeping any ``extra_columns``."""
    return standardize(raw_df, ACCOUNT_COLUMNS, [*AUDIT_COLUMNS, *extra_columns])


def deduplicate_customer_images(raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the cleaned customer change log with one row image per customer and ingestion time."""
    return clean_customers(
        latest_per_key(
            raw_df, ["id", "_ingested_at"], get_image_order_columns(CUSTOMERS)
        ),
        *extra_columns,
    )


def deduplicate_account_images(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned account change log with one row image per account and ingestion time."""
    return clean_accounts(
        latest_per_key(
            raw_df, ["id", "_ingested_at"], get_image_order_columns(ACCOUNTS)
        )
    )


def stage_customers(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each customer, cleaned."""
    return clean_customers(
        latest_per_key(raw_df, ["id"], get_image_order_columns(CUSTOMERS))
    )


def stage_accounts(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each account, cleaned and cast to the staging types."""
    return clean_accounts(
        latest_per_key(raw_df, ["id"], get_image_order_columns(ACCOUNTS))
    )


def stage_transactions(raw_df: DataFrame) -> DataFrame:
    """Standardize every ledger row and parse its transaction date as a timestamp."""
    return standardize(raw_df, TRANSACTION_COLUMNS, AUDIT_COLUMNS)


def stage_currency_rates(raw_df: DataFrame) -> DataFrame:
    """Explode rate responses into one row per quote, with the requested and quoted dates. Reloads produce duplicates."""
    quotes_df = explode_json_array(raw_df, "rates_payload", QUOTE_FIELDS)
    return quotes_df.select(
        col("_request_date").alias("rate_date"), *QUOTE_FIELDS, "_ingested_at"
    )


def stage_mcc_directory(raw_df: DataFrame) -> DataFrame:
    """Return every loaded merchant category code and description, renamed to the warehouse's column names."""
    return standardize(
        raw_df,
        {"mcc": "mcc_code", "mcc_category_description": "category_description"},
        ["_ingested_at"],
    )
