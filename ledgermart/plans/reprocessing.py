"""Historical reprocessing for exchange rate corrections and classification rule changes."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from ledgermart.functions.money import multiply
from ledgermart.mart.ledger import with_amount_uah, with_classification
from ledgermart.mart.rules import STANDARD_RULES, BusinessRules
from ledgermart.operators.matching import filter_not_null, lookup_join, not_matching
from ledgermart.operators.ranking import first_per_key
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import collect_months, read_or_empty
from ledgermart.warehouse import Warehouse

# Classify refunds from subscription services as refunds, and always treat outflows as debits.
REFUNDS_FIRST_RULES = replace(
    STANDARD_RULES,
    type_rules=tuple(
        sorted(STANDARD_RULES.type_rules, key=lambda rule: rule.label != "Refund")
    ),
    direction_from_sign=True,
)


def converted_amounts(warehouse: Warehouse) -> StoredTable:
    """Return the table of booked UAH amounts and applied rates for foreign-currency transactions."""
    return warehouse.store(
        "finance", "converted_amounts", ["transaction_id"], by_month="rate_date"
    )


def rate_adjustments(warehouse: Warehouse) -> StoredTable:
    """Return the journal table that records every restatement of a converted amount."""
    return warehouse.store("finance", "rate_adjustments")


def book_initial_conversions(warehouse: Warehouse) -> None:
    """Append unbooked foreign-currency transactions, converted at the first rate published for their date."""
    rates = filter_not_null(warehouse["stg_currency_rates"], "rate_to_uah")
    first_rates = first_per_key(
        rates, ["currency_code", "rate_date"], ["_ingested_at", desc("rate_to_uah")]
    )
    foreign_txns = warehouse["stg_transactions"].where(
        col("currency_code") != warehouse.rules.base_currency
    )
    converted = filter_not_null(
        with_amount_uah(foreign_txns, first_rates, warehouse.rules),
        "amount",
        "rate_to_uah",
    )
    rate_date = col("transaction_date").alias("rate_date")
    conversions = converted.select(
        "transaction_id",
        "amount",
        "currency_code",
        rate_date,
        "rate_to_uah",
        "amount_uah",
    )
    amounts_table = converted_amounts(warehouse)
    amounts_table.append(
        not_matching(
            conversions,
            read_or_empty(amounts_table, conversions),
            amounts_table.keys,
            unique=True,
        )
    )


def restate_amounts(warehouse: Warehouse) -> DataFrame:
    """Restate booked amounts whose rate differs from the latest rate, and return the adjustments.

    The journal is written before the amounts table, so the next run recovers from a failure between the two writes.
    Only month partitions that contain a date with multiple distinct rates for a currency are read.
    """
    amounts_table = converted_amounts(warehouse)
    journal = rate_adjustments(warehouse)
    if journal.exists():
        _post_latest_adjustments(journal, amounts_table)
    latest_rates = broadcast_if_small(
        warehouse["daily_rates"].withColumnRenamed("rate_to_uah", "new_rate")
    )
    rate_keys = ["currency_code", "rate_date"]
    rate_counts = (
        warehouse["stg_currency_rates"]
        .groupBy(rate_keys)
        .agg(count_distinct("rate_to_uah").alias("rates"))
    )
    booked = amounts_table.read(
        collect_months(rate_counts.where(col("rates") > 1), "rate_date")
    )
    outdated = lookup_join(
        booked, latest_rates, rate_keys, "inner", col("rate_to_uah") != col("new_rate")
    )
    adjustments = outdated.select(
        "transaction_id",
        "amount",
        "currency_code",
        "rate_date",
        col("rate_to_uah").alias("old_rate"),
        "new_rate",
        col("amount_uah").alias("old_amount_uah"),
        multiply(col("amount"), col("new_rate")).alias("new_amount_uah"),
    )
    difference = col("new_amount_uah") - col("old_amount_uah")
    journal.append(
        adjustments.withColumn("adjustment_uah", difference),
        f"restatement-{uuid4().hex}",
    )
    return _post_latest_adjustments(journal, amounts_table).drop("amount")


def _post_latest_adjustments(
    journal: StoredTable, amounts_table: StoredTable
) -> DataFrame:
    batch_id = journal.last_write().batch_id
    entries = journal.written_by(batch_id)
    restated = entries.withColumnsRenamed(
        {"new_rate": "rate_to_uah", "new_amount_uah": "amount_uah"}
    )
    amounts_table.merge(
        restated.drop("old_rate", "old_amount_uah", "adjustment_uah"), batch_id
    )
    return entries


def rate_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Book foreign-currency amounts at their initial rates, apply rate corrections and return the adjustments."""
    warehouse = Warehouse.for_writing(spark, source, target)
    book_initial_conversions(warehouse)
    return restate_amounts(warehouse)


def reclassify_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    new_rules: BusinessRules = REFUNDS_FIRST_RULES,
) -> DataFrame:
    """Reclassify all transactions with ``new_rules``, store the result and return counts by old and new class."""
    warehouse = Warehouse.for_writing(spark, source, target)
    transactions = warehouse["stg_transactions"]
    for prefix, rules in (("old", warehouse.rules), ("new", new_rules)):
        renames = {
            "transaction_type": f"{prefix}_type",
            "transaction_category": f"{prefix}_category",
        }
        transactions = with_classification(transactions, rules).withColumnsRenamed(
            renames
        )

    class_columns = ["old_type", "old_category", "new_type", "new_category"]
    table = warehouse.store("mart", "reclassified_transactions")
    table.replace(transactions.select("transaction_id", "account_id", *class_columns))
    grouped = table.read().groupBy(class_columns)
    return grouped.agg(
        count("*").alias("transaction_count"),
        count_distinct("account_id").alias("account_count"),
    )
