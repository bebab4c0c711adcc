"""Jobs that build a single star schema table or expose one step of the transaction-to-fact pipeline.

Each job reads the raw tables in ``source``. Jobs that persist a table write it under ``target``, or to scratch space if
no target is given, and return the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.mart.dimensions import MERCHANT_NATURAL_KEY, TYPE_NATURAL_KEY
from ledgermart.mart.facts import FACT_PARTITION_COLUMN
from ledgermart.mart.ledger import (
    has_merchant,
    with_amount_uah,
    with_classification,
    with_merchant,
)
from ledgermart.plans.incremental import resume_interrupted_load
from ledgermart.plans.rebuild import refresh_mart
from ledgermart.warehouse import FACT_TABLE, FACTS_BY_OWNER_TABLE, Warehouse


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with a new version for each name or status change."""
    return Warehouse.for_writing(spark, source, target).refresh(
        "dim_customer", verify_key=True
    )


def dim_account(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the account dimension: the current state of each account, with a stable surrogate key."""
    return Warehouse.for_writing(spark, source, target).refresh(
        "dim_account", verify_key=True
    )


def dim_transaction_type(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the transaction type dimension: the distinct (type, direction) pairs in the ledger."""
    return Warehouse.for_writing(spark, source, target).refresh(
        "dim_transaction_type", verify_key=True
    )


def dim_merchant(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the merchant dimension: the merchants extracted from transaction descriptions, with their categories."""
    return Warehouse.for_writing(spark, source, target).refresh(
        "dim_merchant", verify_key=True
    )


def fact_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one fact per transaction with a matching account and customer version, including its keys and UAH amount."""
    return (
        Warehouse.for_writing(spark, source, target)
        .refresh(FACT_TABLE)
        .drop(FACT_PARTITION_COLUMN)
    )


def fact_transactions_lossless(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one fact per transaction, with null keys for unmatched dimensions, so totals reconcile with the ledger.

    These facts reference different customer versions and merchants than the standard facts, so a separate star schema
    is written to the target's ``lossless`` subfolder. Later rebuilds and incremental loads keep it up to date.
    """
    warehouse = Warehouse.for_writing(spark, source, target)
    # Finish any interrupted load first; resuming it later would duplicate its transactions in the lossless mart.
    resume_interrupted_load(warehouse)
    lossless_warehouse = warehouse.lossless()
    refresh_mart(lossless_warehouse)
    return lossless_warehouse[FACT_TABLE].drop(FACT_PARTITION_COLUMN)


def facts_by_owner_at_the_time(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a separate fact table that attributes each transaction to the account owner at transaction time."""
    return (
        Warehouse.for_writing(spark, source, target)
        .refresh(FACTS_BY_OWNER_TABLE)
        .drop(FACT_PARTITION_COLUMN)
    )


def classify_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's type and direction, based on the first rule that matches its description."""
    return with_classification(Warehouse(spark, source)["stg_transactions"]).select(
        "transaction_id", *TYPE_NATURAL_KEY
    )


def extract_merchants(spark: SparkSession, source: str) -> DataFrame:
    """Extract the merchant from each transaction's description, excluding transfers and rows without an MCC."""
    transactions = Warehouse(spark, source)["stg_transactions"].where(has_merchant())
    return with_merchant(transactions).select("transaction_id", *MERCHANT_NATURAL_KEY)


def transactions_in_uah(spark: SparkSession, source: str) -> DataFrame:
    """Convert each transaction to the base currency using the exchange rate for its transaction date."""
    warehouse = Warehouse(spark, source)
    converted_df = with_amount_uah(
        warehouse["stg_transactions"], warehouse["daily_rates"]
    )
    return converted_df.select(
        "transaction_id",
        "transaction_date",
        "amount",
        "currency_code",
        "rate_to_uah",
        "amount_uah",
    )


def transactions_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return every transaction with its UAH amount, type, merchant and point-in-time customer attributes."""
    return Warehouse(spark, source)["enriched_transactions"]
