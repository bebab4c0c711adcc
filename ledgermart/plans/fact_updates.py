"""Incrementally update the fact tables from a batch's changes to the staging and dimension tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from ledgermart.functions.dates import month_start
from ledgermart.mart.facts import FACT_PARTITION_COLUMN
from ledgermart.mart.ledger import get_daily_rates
from ledgermart.operators.matching import lookup_join, matching, not_matching
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.session import run_concurrently
from ledgermart.sources.parts import ADDED, CHANGE, REMOVED, REPLACED
from ledgermart.sources.upserts import collect_months, revise, with_deletes
from ledgermart.staging.transforms import deduplicate_account_images
from ledgermart.warehouse import (
    FACT_TABLE,
    FACTS_BY_OWNER_TABLE,
    UNRESOLVED_TABLE,
    Warehouse,
)


def update_facts(
    warehouse: Warehouse, batch_id: str, raw_accounts: DataFrame | None = None
) -> None:
    """Derive facts for the transactions staged under ``batch_id`` and recompute the prior ones that the batch affects.

    Transactions that cannot become facts yet are stored as unresolved and retried when their account or customer changes.
    ``raw_accounts`` holds the batch's account change records, which may change an account's ownership retroactively.
    """
    transactions_table = warehouse.table("stg_transactions")
    unresolved_table = warehouse.table(UNRESOLVED_TABLE)
    new_transactions = (
        transactions_table.written_by(batch_id)
        if transactions_table.has_batch(batch_id)
        else transactions_table.read(months=())
    )
    prior_transactions, prior_unresolved = _find_affected_prior_transactions(
        warehouse, batch_id, raw_accounts
    )
    batch = _filter_to_transactions(
        warehouse, new_transactions.union(prior_transactions)
    )

    tasks = [
        partial(batch.derive, FACT_TABLE),
        lambda: materialize(batch.derive(UNRESOLVED_TABLE)),
    ]
    facts, unresolved = run_concurrently(warehouse.spark, tasks)
    reprocessed = prior_transactions.select(
        "transaction_id", lit(REPLACED).alias(CHANGE)
    )
    facts = lookup_join(facts, reprocessed, ["transaction_id"]).fillna(ADDED, CHANGE)
    prior_resolved = not_matching(
        prior_transactions, prior_unresolved, unresolved_table.keys, unique=True
    )
    newly_unresolved = matching(
        unresolved, prior_resolved, unresolved_table.keys, unique=True
    )
    deletes = newly_unresolved.select(
        "transaction_id",
        month_start("transaction_timestamp").alias(FACT_PARTITION_COLUMN),
    )
    writes = [
        partial(
            warehouse.table(FACT_TABLE).merge, with_deletes(facts, deletes), batch_id
        ),
        partial(revise, unresolved_table, prior_unresolved, unresolved, batch_id),
    ]
    if warehouse.has_stored(FACTS_BY_OWNER_TABLE):
        writes.append(partial(_update_facts_by_owner, warehouse, batch, batch_id))
    run_concurrently(warehouse.spark, writes)


def _update_facts_by_owner(
    warehouse: Warehouse, batch: Warehouse, batch_id: str
) -> None:
    """Recompute the by-owner facts for the batch's transactions, using the full change log of only their accounts."""
    table = warehouse.table(FACTS_BY_OWNER_TABLE)
    transactions = batch["stg_transactions"]
    if table.has_batch(batch_id):
        return
    change_log = materialize(
        matching(
            warehouse["raw_accounts"],
            transactions.select(col("account_id").alias("id")),
            ["id"],
        )
    )
    owners = materialize(
        matching(warehouse["dim_customer"], change_log, ["customer_id"])
    )
    existing_facts = matching(
        table.read(collect_months(transactions, "transaction_timestamp")),
        transactions,
        table.keys,
    )
    revise(
        table,
        existing_facts,
        batch.using(raw_accounts=change_log, dim_customer=owners).derive(
            FACTS_BY_OWNER_TABLE
        ),
        batch_id,
    )


def _filter_to_transactions(warehouse: Warehouse, transactions: DataFrame) -> Warehouse:
    """Return a warehouse view limited to the given transactions, their accounts and the owners' customer versions.

    Each dimension is scanned once, so downstream work is proportional to the number of transactions.
    """
    accounts = materialize(
        matching(warehouse["dim_account"], transactions, ["account_id"])
    )
    customers = materialize(
        matching(warehouse["dim_customer"], accounts, ["customer_id"])
    )
    return warehouse.using(
        stg_transactions=transactions, dim_account=accounts, dim_customer=customers
    )


def _read_before_batch(
    warehouse: Warehouse,
    name: str,
    batch_id: str,
    months: set[date | None] | None = None,
) -> DataFrame:
    table = warehouse.table(name)
    return (
        table.before(batch_id, months)
        if table.has_batch(batch_id)
        else table.read(months)
    )


def _read_written_by_batch(
    warehouse: Warehouse, name: str, batch_id: str, *change_types: str
) -> DataFrame:
    table = warehouse.table(name)
    return (
        table.written_by(batch_id, change_types)
        if table.has_batch(batch_id)
        else table.read(months=())
    )


def _find_affected_prior_transactions(
    warehouse: Warehouse, batch_id: str, raw_accounts: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the previously staged transactions that the batch affects, and their rows in the unresolved table."""
    lookup_tables = map(
        warehouse.table, ["stg_currency_rates", "dim_account", "dim_customer"]
    )
    if not any(table.has_batch(batch_id) for table in lookup_tables):
        return warehouse.table("stg_transactions").read(months=()), warehouse.table(
            UNRESOLVED_TABLE
        ).read(months=())
    changes = [
        _find_changed_rates(warehouse, batch_id),
        _find_affected_accounts(warehouse, batch_id, raw_accounts),
    ]
    rates, accounts = run_concurrently(
        warehouse.spark, [partial(materialize, df) for df in changes]
    )
    months = _find_affected_fact_months(warehouse, rates, accounts)
    other_months = warehouse.table("stg_transactions").months() - months
    candidates = _read_before_batch(warehouse, "stg_transactions", batch_id, months)
    candidates = candidates.union(
        _read_before_batch(warehouse, UNRESOLVED_TABLE, batch_id, other_months).drop(
            "outcome"
        )
    )
    affected = [
        _filter_affected_transactions(df, rates, accounts)
        for df in (
            candidates,
            _read_before_batch(warehouse, UNRESOLVED_TABLE, batch_id),
        )
    ]
    return tuple(
        run_concurrently(warehouse.spark, [partial(materialize, df) for df in affected])
    )


def _find_changed_rates(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return the daily rates that the batch added or corrected."""
    previous_rates = get_daily_rates(
        _read_before_batch(warehouse, "stg_currency_rates", batch_id)
    )
    return not_matching(
        warehouse["daily_rates"], previous_rates, previous_rates.columns, unique=True
    )


def _find_affected_accounts(
    warehouse: Warehouse, batch_id: str, raw_accounts: DataFrame | None
) -> DataFrame:
    """Return accounts whose transactions may be affected, either ``throughout`` their history or ``since`` a timestamp.

    Facts depend only on an account's owner and on the start times of a customer's versions. A new first version also
    changes the reason why earlier transactions are unresolved. ``reassigned`` flags accounts whose owner changed.
    """
    changed_versions = _read_written_by_batch(
        warehouse, "dim_customer", batch_id, ADDED, REMOVED
    )
    changed_customers = changed_versions.groupBy("customer_id").agg(
        F.min("valid_from").alias("since")
    )
    versions = lookup_join(
        warehouse["dim_customer"], changed_customers, ["customer_id"], "inner"
    )
    owners = versions.groupBy("customer_id", "since").agg(
        (col("since") <= F.min("valid_from")).alias("throughout")
    )
    affected_by_owner = lookup_join(
        warehouse["dim_account"], owners, ["customer_id"], "inner"
    )

    inserted, updated = (
        _read_written_by_batch(warehouse, "dim_account", batch_id, change_type)
        for change_type in (ADDED, REPLACED)
    )
    ownership_keys = ["account_id", "customer_id"]
    same_owner = matching(
        _read_before_batch(warehouse, "dim_account", batch_id),
        updated,
        ownership_keys,
        unique=True,
    )
    reassigned = not_matching(
        updated, same_owner, ownership_keys, unique=True
    ).withColumn("reassigned", lit(True))
    new_or_reassigned = inserted.unionByName(
        reassigned, allowMissingColumns=True
    ).withColumn("throughout", lit(True))
    affected_dfs = [affected_by_owner, new_or_reassigned]
    if warehouse.has_stored(FACTS_BY_OWNER_TABLE):
        affected_dfs += _find_affected_reassigned_accounts(
            warehouse, owners, raw_accounts
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), affected_dfs)
        .groupBy("account_id")
        .agg(
            *(F.max(flag).alias(flag) for flag in ("throughout", "reassigned")),
            F.min("since").alias("since"),
        )
    )


def _find_affected_reassigned_accounts(
    warehouse: Warehouse, changed_customers: DataFrame, raw_accounts: DataFrame | None
) -> list[DataFrame]:
    """Return accounts that have had multiple owners and have an owner in ``changed_customers`` or a new change record.

    An account's first record also sets the owner of all earlier transactions, so a new first record reassigns them.
    """
    account_records = deduplicate_account_images(warehouse["raw_accounts"])
    ownership_history = account_records.groupBy("account_id", "customer_id").agg(
        F.min("_ingested_at").alias("first_load")
    )
    accounts = ownership_history.groupBy("account_id").agg(
        count("*").alias("owners"), F.min("first_load").alias("first_load")
    )
    multi_owner_accounts = accounts.where(col("owners") > 1).select(
        "account_id", "first_load"
    )
    ownership_history = materialize(
        ownership_history.drop("first_load").join(multi_owner_accounts, "account_id")
    )
    affected_dfs = [
        lookup_join(ownership_history, changed_customers, ["customer_id"], "inner")
    ]
    if raw_accounts is not None:
        batch_accounts = (
            deduplicate_account_images(raw_accounts)
            .groupBy("account_id")
            .agg(F.min("_ingested_at").alias("since"))
        )
        first_record_flags = dict.fromkeys(
            ["throughout", "reassigned"], col("since") <= col("first_load")
        )
        affected_dfs.append(
            lookup_join(
                ownership_history, batch_accounts, ["account_id"], "inner"
            ).withColumns(first_record_flags)
        )
    return affected_dfs


def _find_affected_fact_months(
    warehouse: Warehouse, rates: DataFrame, accounts: DataFrame
) -> set[date | None]:
    """Return the month partitions of the staged transactions that must be scanned.

    Transactions that a new account or customer resolves are in the unresolved table, unless the rules already loaded
    them as facts. Under the standard rules, only a change of owner therefore requires a scan of the full history.
    """
    stored_months = warehouse.table("stg_transactions").months()
    rules = warehouse.rules
    full_scan_column = (
        "throughout"
        if rules.keep_unresolved or rules.backdate_first_version
        else "reassigned"
    )
    needs_full_scan, first_month = accounts.agg(
        F.max(full_scan_column), month_start(F.min("since"))
    ).first()
    if needs_full_scan:
        return stored_months
    return collect_months(rates, "rate_date") | {
        month
        for month in stored_months
        if first_month and month and month >= first_month
    }


def _filter_affected_transactions(
    transactions: DataFrame, rates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the transactions affected by rate or account changes. Small change sets are broadcast to avoid a shuffle."""
    timestamp = col("transaction_timestamp")
    with_rate_date = transactions.withColumn("rate_date", to_date(timestamp))
    joined = lookup_join(
        lookup_join(
            with_rate_date, broadcast_if_small(rates), ["currency_code", "rate_date"]
        ),
        accounts,
        ["account_id"],
    )
    is_affected = (
        col("rate_to_uah").isNotNull() | col("throughout") | (timestamp >= col("since"))
    )
    return joined.where(is_affected).select(transactions.columns)
