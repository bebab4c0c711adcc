"""Transformations that enrich staged transactions according to the business rules. None of them duplicates rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    to_date,
    when,
    zeroifnull,
)

from ledgermart.functions.money import outflow
from ledgermart.functions.text import substring_before, strip, strip_prefix
from ledgermart.mart.rules import REFUND_PREFIX, STANDARD_RULES, BusinessRules
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.enrichment import (
    MERCHANT_NAME_TERMINATORS,
    classify,
    convert_currency,
    extract_merchant,
)
from ledgermart.operators.history import backdate_first_versions
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.ranking import latest_per_key
from ledgermart.operators.temporal import point_in_time_join
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small, would_be_broadcast
from ledgermart.staging.transforms import UNKNOWN_MCC

# Up to this average fan-out, pre-joining accounts to customer versions is cheaper than shuffling transactions again.
_MAX_VERSIONS_PER_ACCOUNT = 16


def get_daily_rates(staged_rates: DataFrame) -> DataFrame:
    """Return the most recently ingested rate per currency and requested date, breaking ties by highest rate."""
    quotes = filter_not_null(staged_rates, "currency_code", "rate_to_uah")
    latest_df = latest_per_key(
        quotes, ["currency_code", "rate_date"], ["_ingested_at", "rate_to_uah"]
    )
    return latest_df.select("currency_code", "rate_date", "rate_to_uah")


def get_latest_mcc_categories(mcc_directory: DataFrame) -> DataFrame:
    """Return the most recently ingested description per merchant category code (MCC), breaking ties by greatest value."""
    latest_df = latest_per_key(
        mcc_directory, ["mcc"], ["_ingested_at", "mcc_category_description"]
    )
    return latest_df.select("mcc", col("mcc_category_description").alias("category"))


def has_merchant(rules: BusinessRules = STANDARD_RULES) -> Column:
    """Return a predicate that is true unless the transaction's MCC is unknown or a non-merchant code."""
    return ~col("mcc").isin(UNKNOWN_MCC, *rules.codes_without_merchant)


def with_classification(
    transactions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add ``transaction_type`` and ``transaction_category`` (the credit or debit direction)."""
    classified_df = classify(
        transactions, "description", rules.type_rules, "Other", "transaction_type"
    )
    if rules.direction_from_sign:
        return classified_df.withColumn(
            "transaction_category", when(col("amount") > 0, "Credit").otherwise("Debit")
        )
    return classify(
        classified_df,
        "description",
        rules.direction_rules,
        "Debit",
        "transaction_category",
    )


def with_merchant(
    transactions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add ``merchant_name``, which is null for non-merchant MCCs."""
    extracted_df = extract_merchant(
        transactions,
        "description",
        rules.merchant_prefixes,
        ignore_case=rules.ignore_prefix_case,
    )
    return extracted_df.withColumn(
        "merchant_name", when(has_merchant(rules), col("merchant_name"))
    )


def with_shop(
    transactions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add ``shop``, a normalized lowercase merchant name that matches a refund to its charge regardless of MCC."""
    prefixes = [REFUND_PREFIX, *(prefix.lower() for prefix in rules.merchant_prefixes)]
    shop = strip(
        substring_before(
            strip_prefix(col("shop"), *prefixes), *MERCHANT_NAME_TERMINATORS
        )
    )
    return transactions.withColumn("shop", lower("description")).withColumn(
        "shop", shop
    )


def filter_named_merchants(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``merchant_name`` is neither null nor empty."""
    return filter_on_computed_column(df, "merchant_name", lambda name: name != "")


def with_category(
    df: DataFrame, categories: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add ``category`` by MCC lookup. It is null for unmatched and non-merchant MCCs."""
    return lookup_join(
        df, broadcast_if_small(categories.where(has_merchant(rules))), ["mcc"]
    )


def with_amount_uah(
    transactions: DataFrame, rates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add ``transaction_date``, that day's ``rate_to_uah`` and the converted ``amount_uah``."""
    return convert_currency(
        transactions.withColumn("transaction_date", to_date("transaction_timestamp")),
        rates.withColumnRenamed("rate_date", "transaction_date"),
        amount="amount",
        currency="currency_code",
        day="transaction_date",
        rate="rate_to_uah",
        output="amount_uah",
        base=rules.base_currency,
    )


def with_owner(df: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``customer_id`` of the account's current owner. An inner join drops rows without an owner."""
    return lookup_join(
        df,
        filter_not_null(accounts, "customer_id").select("account_id", "customer_id"),
        ["account_id"],
        how,
    )


def with_customer_version(
    transactions: DataFrame,
    customers: DataFrame,
    columns: list[Column | str],
    how: str,
    backdate: bool,
) -> DataFrame:
    """Add ``columns`` from the customer version that was valid at transaction time, using a point-in-time join.

    Versions start at their ingestion time, so a transaction can predate all of them. With ``backdate``, such a
    transaction matches the first version.
    """
    versions = _prepare_customer_versions(customers, columns, backdate)
    event_time = col("transaction_timestamp")
    return point_in_time_join(
        transactions, versions, ["customer_id"], event_time, how, "_from", "_to"
    ).drop("_from", "_to")


def with_owner_version(
    transactions: DataFrame,
    owners: DataFrame,
    customers: DataFrame,
    columns: list[Column | str],
    how: str,
    backdate: bool,
) -> DataFrame:
    """Join ``owners`` on ``account_id``, then add the owner's ``columns`` as in :func:`with_customer_version`.

    If ``owners`` has ``valid_from`` and ``valid_to``, the row valid at transaction time is used.

    For an inner join, accounts are pre-joined to their owners' versions so that transactions are shuffled once rather
    than twice. The pre-join is skipped if either table would be broadcast anyway, or if customers with both many
    accounts and many versions would cause too much fan-out.
    """
    event_time = col("transaction_timestamp")
    is_scd2 = "valid_from" in owners.columns
    owners = owners.withColumnsRenamed({"valid_from": "_since", "valid_to": "_until"})
    if how == "inner" and not any(
        map(
            would_be_broadcast,
            [owners, _prepare_customer_versions(customers, columns, backdate=False)],
        )
    ):
        owners = materialize(owners)
        if _has_low_join_fanout(owners, customers):
            intervals = lookup_join(
                owners,
                _prepare_customer_versions(customers, columns, backdate),
                ["customer_id"],
                how,
            )
            if is_scd2:
                overlaps = intervals.withColumns(
                    {
                        "_from": greatest("_from", "_since"),
                        "_to": least("_to", "_until"),
                    }
                )
                intervals = overlaps.where(
                    coalesce(col("_from") < col("_to"), lit(True))
                ).drop("_since", "_until")
            joined_df = point_in_time_join(
                transactions,
                materialize(intervals),
                ["account_id"],
                event_time,
                how,
                "_from",
                "_to",
            )
            return joined_df.drop("_from", "_to")
    if is_scd2:
        with_owner_df = point_in_time_join(
            transactions, owners, ["account_id"], event_time, how, "_since", "_until"
        )
    else:
        with_owner_df = lookup_join(transactions, owners, ["account_id"], how)
    return with_customer_version(
        with_owner_df.drop("_since", "_until"), customers, columns, how, backdate
    )


def _prepare_customer_versions(
    customers: DataFrame, columns: list[Column | str], backdate: bool
) -> DataFrame:
    bounds = col("valid_from").alias("_from"), col("valid_to").alias("_to")
    versions = customers.select("customer_id", *columns, *bounds)
    return (
        materialize(backdate_first_versions(versions, ["customer_id"], "_from"))
        if backdate
        else versions
    )


def _has_low_join_fanout(owners: DataFrame, customers: DataFrame) -> bool:
    version_counts = lookup_join(
        owners, customers.groupBy("customer_id").count(), ["customer_id"], "inner"
    )
    return (
        version_counts.agg(zeroifnull(avg("count"))).collect()[0][0]
        <= _MAX_VERSIONS_PER_ACCOUNT
    )


def with_derived_columns(
    transactions: DataFrame, rates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add the classification, merchant and converted amount, plus ``spend_uah``, the amount spent on each purchase.

    A purchase has a non-null timestamp, a purchase transaction type and a negative converted amount.
    """
    enriched_df = with_amount_uah(
        with_merchant(with_classification(transactions, rules), rules), rates, rules
    )
    is_purchase = col("transaction_timestamp").isNotNull() & col(
        "transaction_type"
    ).isin(*rules.purchase_types)
    return enriched_df.withColumn(
        "spend_uah", when(is_purchase, outflow(col("amount_uah")))
    )
