"""Reconciliation checks between warehouse layers, and between account balances and the ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import month_start
from ledgermart.functions.money import negate, zero_if_null, sum_or_zero
from ledgermart.operators.history import build_scd2
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.temporal import point_in_time_join
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.session import run_concurrently
from ledgermart.staging.transforms import deduplicate_account_images
from ledgermart.warehouse import UNRESOLVED_TABLE, Warehouse


def ledger_fact_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count and sum ledger rows by fact load outcome and currency, and store the unresolved rows.

    Loaded totals are computed as the full ledger minus the unresolved rows, so the ledger is joined only once.
    """
    warehouse = Warehouse.for_writing(spark, source, target)
    ledger = warehouse["stg_transactions"]
    unresolved = warehouse.refresh(UNRESOLVED_TABLE)
    loaded_outcome = lit("loaded")
    amount = col("amount")
    entries = (
        unresolved.select("outcome", "currency_code", lit(1).alias("rows"), amount)
        .union(ledger.select(loaded_outcome, "currency_code", lit(1), amount))
        .union(
            unresolved.select(loaded_outcome, "currency_code", lit(-1), negate(amount))
        )
    )
    return (
        entries.groupBy("outcome", "currency_code")
        .agg(
            F.sum("rows").alias("transaction_count"),
            sum_or_zero(amount).alias("total_amount"),
        )
        .where(col("transaction_count") > 0)
    )


def fact_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return each fact's fan-out if it were joined on type alone, on MCC alone and to rates without deduplication.

    Joining on non-unique keys is a common mistake in hand-written SQL and inflates every total. The fan-out is computed
    by multiplying group sizes, without generating the duplicate rows.
    """
    facts = _with_fanout_counts(Warehouse(spark, source))
    return facts.select(
        "transaction_id",
        "type_matches",
        "merchant_matches",
        "rate_matches",
        "joined_rows",
    )


def fanout_overstatement(spark: SparkSession, source: str) -> DataFrame:
    """Compare the actual monthly fact count and net amount with the values inflated by join fan-out.

    This explains why figures change when a report migrates from SQL with such joins to this warehouse.
    """
    amount = col("transaction_amount_uah")
    fanout = col("joined_rows")
    return (
        _with_fanout_counts(Warehouse(spark, source))
        .groupBy(month_start("transaction_date_key").alias("month"))
        .agg(
            count("*").alias("transaction_count"),
            F.sum(fanout).alias("joined_rows"),
            sum_or_zero(amount).alias("net_uah"),
            sum_or_zero(amount * fanout).alias("joined_net_uah"),
        )
    )


def _with_fanout_counts(warehouse: Warehouse) -> DataFrame:
    mcc_descriptions = (
        warehouse["stg_mcc_directory"]
        .select("mcc", "mcc_category_description")
        .distinct()
    )
    rates = warehouse["stg_currency_rates"].withColumnRenamed(
        "rate_date", "transaction_date_key"
    )
    fanout_joins = {
        "types": (warehouse["dim_transaction_type"], ["transaction_type"]),
        "merchants": (warehouse["dim_merchant"], ["mcc"]),
        "wordings": (mcc_descriptions, ["mcc"]),
        "quotes": (rates, ["currency_code", "transaction_date_key"]),
    }
    count_dfs = (
        df.groupBy(keys).agg(count("*").alias(name))
        for name, (df, keys) in fanout_joins.items()
    )
    # Materialize the counts so their size is known and they can be broadcast, avoiding a fact shuffle per join.
    tasks = [
        lambda: warehouse["fact_transactions"],
        *(partial(materialize, df) for df in count_dfs),
    ]
    facts, *materialized_counts = run_concurrently(warehouse.spark, tasks)
    for key_counts, (_, keys) in zip(materialized_counts, fanout_joins.values()):
        facts = lookup_join(facts, broadcast_if_small(key_counts), keys)
    one = lit(1)
    matches = facts.select(
        "*",
        col("types").alias("type_matches"),
        (coalesce("merchants", one) * coalesce("wordings", one)).alias(
            "merchant_matches"
        ),
        coalesce("quotes", one).alias("rate_matches"),
    )
    return matches.withColumn(
        "joined_rows",
        col("type_matches") * col("merchant_matches") * col("rate_matches"),
    )


def reassigned_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions made under a previous account owner, with both the previous and current owner.

    The star schema keeps no account history, so it attributes these transactions to the current owner.
    """
    warehouse = Warehouse(spark, source)
    change_log = deduplicate_account_images(warehouse["raw_accounts"]).select(
        "account_id", col("customer_id").alias("owner_then"), "_ingested_at"
    )
    current_owners = warehouse["stg_accounts"].select(
        "account_id", col("customer_id").alias("owner_now")
    )
    owner_changed = ~col("owner_then").eqNullSafe(col("owner_now"))
    owner_history = build_scd2(
        change_log, ["account_id"], "_ingested_at", ["owner_then"]
    )
    former_owners = materialize(
        lookup_join(
            owner_history, current_owners, ["account_id"], "inner", owner_changed
        )
    )
    txn_ts = col("transaction_timestamp")
    reassigned = point_in_time_join(
        warehouse["stg_transactions"], former_owners, ["account_id"], txn_ts, "inner"
    )
    return reassigned.select(
        "transaction_id",
        "account_id",
        txn_ts,
        "amount",
        "currency_code",
        "owner_then",
        "owner_now",
    )


def customer_lineage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's raw load statistics, SCD2 version count and whether staging matches the mart."""
    warehouse = Warehouse(spark, source)
    raw = warehouse["raw_customers"]
    image_counts = raw.groupBy(raw.columns).agg(count("*").alias("copies"))
    loads = image_counts.groupBy("id", "_ingested_at").agg(
        F.sum("copies").alias("copies"), count("*").alias("images")
    )
    raw_stats = loads.groupBy(col("id").alias("customer_id")).agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("load_times"),
        count_if(col("images") > 1).alias("conflicting_loads"),
    )
    profile = struct("first_name", "last_name", "status", "registration_date")
    staged = warehouse["stg_customers"].select("customer_id", profile.alias("staged"))
    versions = warehouse["dim_customer"].groupBy("customer_id")
    mart_stats = versions.agg(
        count("*").alias("version_count"),
        max_by(profile, "valid_from").alias("current"),
    )
    return (
        raw_stats.join(staged, "customer_id", "left")
        .join(mart_stats, "customer_id", "left")
        .select(
            *raw_stats.columns,
            zeroifnull("version_count").alias("version_count"),
            col("staged.status").alias("staged_status"),
            col("current.status").alias("current_status"),
            col("staged").eqNullSafe(col("current")).alias("layers_agree"),
        )
    )


def balance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the change between consecutive reported account balances with the transactions in that period."""
    warehouse = Warehouse(spark, source)
    periods = materialize(
        _build_balance_periods(deduplicate_account_images(warehouse["raw_accounts"]))
    )
    bounds = periods.select(
        "account_id", "period_start", "period_end", "account_currency"
    )
    # Balance periods are (start, end] while SCD2 intervals are [start, end), so shift back by one microsecond.
    shifted_ts = col("transaction_timestamp") - expr("INTERVAL 1 MICROSECOND")
    period_txns = point_in_time_join(
        warehouse["stg_transactions"],
        bounds,
        ["account_id"],
        shifted_ts,
        "inner",
        "period_start",
        "period_end",
    )
    same_currency_amount = when(
        col("currency_code") == col("account_currency"), col("amount")
    )
    ledger_totals = period_txns.groupBy("account_id", "period_end").agg(
        F.sum(same_currency_amount).alias("ledger_change"),
        count_if(same_currency_amount.isNull()).alias("other_transactions"),
    )
    return periods.join(ledger_totals, ["account_id", "period_end"], "left").select(
        "account_id",
        "period_start",
        "period_end",
        "balance_change",
        zero_if_null("ledger_change").alias("ledger_change"),
        zeroifnull("other_transactions").alias("other_transactions"),
        try_subtract("balance_change", zero_if_null("ledger_change")).alias(
            "difference"
        ),
    )


def _build_balance_periods(account_images: DataFrame) -> DataFrame:
    balances = filter_not_null(account_images, "balance").select(
        "account_id", "_ingested_at", "balance", "currency_code"
    )
    timeline = Timeline.of(balances, ["account_id"], ["_ingested_at"]).with_previous(
        "before", "_ingested_at", "balance"
    )
    return filter_not_null(timeline.rows, "before").select(
        "account_id",
        col("before._ingested_at").alias("period_start"),
        col("_ingested_at").alias("period_end"),
        try_subtract("balance", "before.balance").alias("balance_change"),
        col("currency_code").alias("account_currency"),
    )
