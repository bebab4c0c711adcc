"""Builders for the fact table and for the denormalized table used by reports that must include every transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgermart.functions.dates import month_start
from ledgermart.mart.dimensions import MERCHANT_NATURAL_KEY, TYPE_NATURAL_KEY
from ledgermart.mart.ledger import (
    has_merchant,
    with_category,
    with_customer_version,
    with_owner_version,
)
from ledgermart.mart.rules import STANDARD_RULES, BusinessRules
from ledgermart.operators.columns import surrogate_key
from ledgermart.operators.history import backdate_first_versions, build_scd2
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.runtime.scratch import materialize
from ledgermart.staging.transforms import deduplicate_account_images

# Fact tables are partitioned by this column so that queries filtering on month benefit from partition pruning.
FACT_PARTITION_COLUMN = "transaction_month"


def build_transaction_facts(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Build one fact row per transaction that matches an account and a customer version in the given dimensions.

    ``transactions`` must already have its derived columns, so descriptions are reduced to a type and a merchant name
    before any shuffle. The type and merchant keys are computed from the row itself, so those dimensions need no join
    and cannot duplicate facts.
    """
    return _build_facts(
        transactions,
        accounts.select("account_id", "account_key", "customer_id"),
        customers,
        rules,
    )


def build_facts_by_historical_owner(
    transactions: DataFrame,
    raw_accounts: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Build facts attributed to the account owner at transaction time, with the current owner as ``current_customer_id``.

    ``transactions`` must already have its derived columns. An ownership period starts at the load that introduced the
    owner, except for the first owner's, which has no lower bound.
    """
    change_log = materialize(
        deduplicate_account_images(raw_accounts).select(
            "account_id", "customer_id", "_ingested_at"
        )
    )
    owner_history = backdate_first_versions(
        materialize(
            build_scd2(change_log, ["account_id"], "_ingested_at", ["customer_id"])
        ),
        ["account_id"],
    )
    current_owners = accounts.select(
        "account_id", "account_key", col("customer_id").alias("current_customer_id")
    )
    owner_history = materialize(
        lookup_join(owner_history.drop("is_current"), current_owners, ["account_id"])
    )
    return _build_facts(
        transactions, owner_history, customers, rules, "current_customer_id"
    )


def _build_facts(
    transactions: DataFrame,
    owners: DataFrame,
    customers: DataFrame,
    rules: BusinessRules,
    *extra_columns: str,
) -> DataFrame:
    how = "left" if rules.keep_unresolved else "inner"
    version_columns = ["customer_key", col("valid_from").alias("customer_valid_from")]
    return with_owner_version(
        transactions,
        owners,
        customers,
        version_columns,
        how,
        rules.backdate_first_version,
    ).select(
        surrogate_key(["transaction_id"]).alias("transaction_key"),
        "customer_key",
        "account_key",
        when(has_merchant(rules), surrogate_key(MERCHANT_NATURAL_KEY)).alias(
            "merchant_key"
        ),
        surrogate_key(TYPE_NATURAL_KEY).alias("transaction_type_key"),
        col("transaction_date").alias("transaction_date_key"),
        col("amount").alias("transaction_amount"),
        "currency_code",
        col("amount_uah").alias("transaction_amount_uah"),
        "transaction_id",
        "account_id",
        "customer_id",
        "customer_valid_from",
        when(has_merchant(rules), col("mcc")).alias("mcc"),
        "merchant_name",
        *TYPE_NATURAL_KEY,
        *extra_columns,
        month_start("transaction_date").alias(FACT_PARTITION_COLUMN),
    )


def find_excluded_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Return the staged transactions excluded from the fact table, with the first applicable reason as ``outcome``.

    Customer versions are contiguous and the latest is open-ended, so only the earliest ``valid_from`` needs checking.
    """
    first_loads = customers.groupBy("customer_id").agg(
        F.min("valid_from").alias("first_load")
    )
    account_exists = lit(True).alias("known")
    owners = lookup_join(accounts, first_loads, ["customer_id"]).select(
        "account_id", account_exists, "first_load"
    )
    event_time = col("transaction_timestamp")
    first_load = col("first_load")
    exclusion_reason = (
        when(col("known").isNull(), "unknown_account")
        .when(first_load.isNull(), "unknown_customer")
        .when(event_time.isNull(), "no_time")
        .when(
            (event_time < first_load) & lit(not rules.backdate_first_version),
            "before_first_version",
        )
    )
    flagged_df = lookup_join(
        transactions, materialize(owners), ["account_id"]
    ).withColumn("outcome", exclusion_reason)
    return (
        filter_not_null(flagged_df, "outcome")
        .where(lit(not rules.keep_unresolved))
        .select(*transactions.columns, "outcome")
    )


def enrich_transactions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Left join the category, account and point-in-time customer status to transactions that have derived columns."""
    owners = accounts.select("account_id", "customer_id", "account_type")
    joined_df = lookup_join(
        with_category(transactions, categories, rules), owners, ["account_id"]
    )
    status_columns = [col("status").alias("customer_status")]
    return with_customer_version(
        joined_df, customers, status_columns, "left", backdate=True
    ).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "account_type",
        "customer_status",
        "transaction_timestamp",
        "transaction_type",
        "mcc",
        "merchant_name",
        "category",
        "amount",
        "currency_code",
        "amount_uah",
        "spend_uah",
    )
