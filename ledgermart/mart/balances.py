"""End-of-day account balances. Once written, the table is kept up to date by rebuilds and incremental loads."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
)

from ledgermart.functions.dates import day_start, month_start
from ledgermart.functions.money import zero_if_null
from ledgermart.mart.history import forward_fill_rates
from ledgermart.mart.ledger import get_daily_rates
from ledgermart.operators.columns import surrogate_key
from ledgermart.operators.enrichment import convert_currency
from ledgermart.operators.matching import filter_not_null
from ledgermart.operators.ranking import latest_per_key
from ledgermart.operators.temporal import point_in_time_join
from ledgermart.reports.period import PERIOD_START, PERIOD_END
from ledgermart.runtime.journal import Journal
from ledgermart.runtime.scratch import materialize_with_metrics
from ledgermart.sources.raw import Batch
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import revise
from ledgermart.staging.transforms import deduplicate_account_images
from ledgermart.warehouse import Warehouse

_ACCOUNT_DAYS_PER_TASK = 750_000


def fact_daily_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Write each account's closing balance for every day of a period, in the account currency and in UAH.

    The closing balance is the latest balance snapshot as of end of day, plus the account's same-currency transactions
    since that snapshot. An account has no rows before its first snapshot. Missing exchange rates are forward-filled.
    """
    warehouse = Warehouse.for_writing(spark, source, target)
    table = get_balances_table(warehouse)
    table.replace(compute_daily_balances(warehouse, first_day, last_day), arranged=True)
    _get_period_journal(table).update([first_day.isoformat(), last_day.isoformat()])
    return table.read()


def get_balances_table(warehouse: Warehouse) -> StoredTable:
    """Return a handle to the daily balances table."""
    return warehouse.store(
        "mart",
        "fact_daily_balances",
        ["account_id", "balance_date"],
        by_month="balance_date",
    )


def refresh_balances(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Fully refresh the daily balances table, if it exists, for its recorded period."""
    table = get_balances_table(warehouse)
    if (period := _period(table)) and not table.has_batch(run_id):
        table.replace(compute_daily_balances(warehouse, *period), run_id, arranged=True)


def update_balances(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    """Incrementally update the daily balances table, if it exists, from the first day affected by a staged batch."""
    table = get_balances_table(warehouse)
    if not (period := _period(table)) or table.has_batch(batch_id):
        return
    first_day, last_day = period
    if start_day := _find_first_affected_day(
        warehouse, batch, batch_id, first_day, last_day
    ):
        existing_df = table.read(
            {month for month in table.months() if month >= start_day.replace(day=1)}
        )
        recomputed_df = compute_daily_balances(warehouse, start_day, last_day)
        revise(
            table,
            existing_df.where(col("balance_date") >= start_day),
            recomputed_df,
            batch_id,
        )


def compute_daily_balances(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Compute the rows of :func:`fact_daily_balances`, reading only transactions after the oldest effective snapshot."""
    key_columns = ["account_id", "balance_date"]
    period_end = day_start(last_day + timedelta(days=1))

    def with_balance_date(df: DataFrame, timestamp_column: str) -> DataFrame:
        """Add ``balance_date``, clamping earlier rows to the period's first day and dropping rows after its end."""
        day = greatest(to_date(timestamp_column), lit(first_day))
        return df.where(col(timestamp_column) < period_end).withColumn(
            "balance_date", day
        )

    snapshots = with_balance_date(
        filter_not_null(
            deduplicate_account_images(warehouse["raw_accounts"]), "balance"
        ),
        "_ingested_at",
    )
    # After deduplication an account has at most one row per day of the period, so window partitions are small.
    next_snapshot_date = lead("balance_date").over(
        Window.partitionBy("account_id").orderBy("balance_date")
    )
    daily_snapshots = latest_per_key(snapshots, key_columns, ["_ingested_at"]).select(
        *key_columns,
        "customer_id",
        "currency_code",
        "balance",
        col("_ingested_at").alias("reported_at"),
        coalesce(date_sub(next_snapshot_date, 1), lit(last_day)).alias("until"),
    )
    daily_snapshots, metrics = materialize_with_metrics(
        daily_snapshots, oldest=unix_micros(F.min("reported_at"))
    )

    event_time = col("transaction_timestamp")
    transactions = with_balance_date(
        warehouse["stg_transactions"], "transaction_timestamp"
    )
    transactions = transactions.where(
        event_time > timestamp_micros(lit(metrics["oldest"]))
    )
    converted_df = convert_currency(
        _explode_to_daily(_compute_balance_intervals(daily_snapshots, transactions)),
        forward_fill_rates(warehouse["daily_rates"]).withColumnRenamed(
            "rate_date", "balance_date"
        ),
        amount="closing_balance",
        currency="currency_code",
        day="balance_date",
        rate="rate_to_uah",
        output="closing_balance_uah",
        base=warehouse.rules.base_currency,
    )
    columns = [
        *key_columns,
        "customer_id",
        "currency_code",
        "reported_at",
        "closing_balance",
        "closing_balance_uah",
    ]
    return converted_df.select("account_key", *columns)


def _compute_balance_intervals(
    snapshots: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute ``closing_balance`` for each day with a snapshot or transaction, with its last valid day as ``until``."""
    event_time = col("transaction_timestamp")
    join_keys = ["account_id", "currency_code"]
    snapshot_intervals = snapshots.drop("balance_date").withColumn(
        "valid_to", date_add("until", 1).cast("timestamp")
    )
    transactions = transactions.select(*join_keys, event_time, "balance_date", "amount")
    joined_df = point_in_time_join(
        transactions, snapshot_intervals, join_keys, event_time, "inner", "reported_at"
    )
    post_snapshot_df = joined_df.where(event_time > col("reported_at")).select(
        *snapshots.columns, "amount"
    )
    changes = post_snapshot_df.unionByName(snapshots, allowMissingColumns=True)
    daily_deltas = changes.groupBy(snapshots.columns).agg(
        F.sum("amount").alias("moved")
    )
    snapshot_window = Window.partitionBy("account_id", "reported_at").orderBy(
        "balance_date"
    )
    return daily_deltas.withColumns(
        {
            "closing_balance": col("balance")
            + zero_if_null(F.sum("moved").over(snapshot_window)),
            "until": coalesce(
                date_sub(lead("balance_date").over(snapshot_window), 1), "until"
            ),
        }
    ).drop("balance", "moved")


def _explode_to_daily(intervals: DataFrame) -> DataFrame:
    """Explode each balance interval into one row per day, range-partitioned and sorted by month and account.

    Spark estimates exploded output to be no larger than its input, and would broadcast it or use too few partitions.
    To avoid this, the days are counted first and exploded only after the last shuffle.
    """
    intervals, metrics = materialize_with_metrics(
        intervals, days=F.sum(datediff("until", "balance_date") + 1)
    )
    months = sequence(
        month_start("balance_date"), month_start("until"), expr("INTERVAL 1 MONTH")
    )
    monthly_df = intervals.withColumn(
        "account_key", surrogate_key(["account_id"])
    ).withColumn("month", explode(months))
    num_partitions = max(
        (metrics["days"] or 0) // _ACCOUNT_DAYS_PER_TASK + 1,
        intervals.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = monthly_df.repartitionByRange(
        num_partitions, "month", "account_id"
    )
    days = sequence(
        greatest("balance_date", "month"), least("until", F.last_day("month"))
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "month", "account_id", "balance_date"
    )
    return sorted_df.withColumn("balance_date", explode(days))


def _get_period_journal(table: StoredTable) -> Journal:
    return Journal(table.spark, f"{table.path}/_period")


def _period(table: StoredTable) -> list[date]:
    return list(map(date.fromisoformat, _get_period_journal(table).latest() or ()))


def _find_first_affected_day(
    warehouse: Warehouse, batch: Batch, batch_id: str, first_day: date, last_day: date
) -> date | None:
    """Return the first day of the period affected by the batch, or None if there is none.

    Transactions that predate all snapshots change no balance, so an implausibly early timestamp causes no recomputation.
    """
    date_dfs = []
    if "raw_accounts" in batch:
        date_dfs.append(batch["raw_accounts"].select(to_date("_ingested_at")))
    if "raw_transactions" in batch:
        event_time = col("transaction_timestamp")
        first_snapshot = warehouse["raw_accounts"].select(F.min("_ingested_at"))
        staged_df = warehouse.table("stg_transactions").written_by(batch_id)
        date_dfs.append(
            staged_df.where(event_time > first_snapshot.scalar()).select(
                to_date(event_time)
            )
        )
    if "raw_fx_rates" in batch:
        old_rates = forward_fill_rates(
            get_daily_rates(warehouse.table("stg_currency_rates").before(batch_id))
        )
        new_rates = forward_fill_rates(warehouse["daily_rates"])
        date_dfs.append(
            new_rates.subtract(old_rates)
            .union(old_rates.subtract(new_rates))
            .select("rate_date")
        )
    if not date_dfs:
        return None
    affected_days = (
        reduce(DataFrame.union, date_dfs).toDF("day").where(col("day") <= last_day)
    )
    return affected_days.select(F.min(greatest("day", lit(first_day)))).first()[0]
