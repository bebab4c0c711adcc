"""Record-level lineage for a customer or transaction across the raw, staging and mart layers.

On a built warehouse, a trace reads the stored tables. If only the raw archive exists, the downstream layers are derived
for the requested record only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
)

from ledgermart.functions.dates import month_start
from ledgermart.operators.timeline import Timeline
from ledgermart.operators.tracing import trace_record
from ledgermart.warehouse import FACT_TABLE, Warehouse


def trace_raw_customer(
    warehouse: Warehouse, customer_id: str, in_order: bool = True
) -> DataFrame:
    """Return every ingested status for a customer, oldest first by default."""
    columns = [col("id").alias("customer_id"), "status", "_ingested_at"]
    return trace_record(
        warehouse["raw_customers"],
        "id",
        customer_id,
        columns,
        ["_ingested_at"] if in_order else [],
    )


def trace_staged_customer(warehouse: Warehouse, customer_id: str) -> DataFrame:
    """Return a customer's cleaned, current staging row."""
    columns = [
        "customer_id",
        "first_name",
        "status",
        "registration_date",
        "_ingested_at",
    ]
    return trace_record(warehouse["stg_customers"], "customer_id", customer_id, columns)


def trace_customer_versions(
    warehouse: Warehouse, customer_id: str, in_order: bool = True
) -> DataFrame:
    """Return a customer's SCD2 versions from the dimension, oldest first by default."""
    versions = _filter_raw_table(warehouse, "raw_customers", "id", customer_id)[
        "dim_customer"
    ]
    columns = [
        "customer_key",
        "customer_id",
        "status",
        "valid_from",
        "valid_to",
        "is_current",
    ]
    return trace_record(
        versions,
        "customer_id",
        customer_id,
        columns,
        ["valid_from"] if in_order else [],
    )


def trace_raw_transaction(warehouse: Warehouse, transaction_id: str) -> DataFrame:
    """Return a raw transaction as received from the ledger."""
    columns = [
        "transaction_id",
        "amount",
        "currency",
        "description",
        "transaction_date",
    ]
    return trace_record(
        warehouse["raw_transactions"], "transaction_id", transaction_id, columns
    )


def trace_staged_transaction(warehouse: Warehouse, transaction_id: str) -> DataFrame:
    """Return a transaction after type casting and cleaning, but before currency conversion."""
    columns = [
        "transaction_id",
        "amount",
        "currency_code",
        "description",
        "transaction_timestamp",
    ]
    return trace_record(
        warehouse["stg_transactions"], "transaction_id", transaction_id, columns
    )


def trace_mart_transaction(
    warehouse: Warehouse, transaction_id: str, current_only: bool = True
) -> DataFrame:
    """Return a transaction's fact row with its original and UAH amounts, customer first name and month name.

    With ``current_only``, the row is returned only if it references the current customer version.
    """
    return _denormalize_fact(
        filter_to_transaction(warehouse, transaction_id), transaction_id, current_only
    )


def _denormalize_fact(
    warehouse: Warehouse, transaction_id: str, current_only: bool
) -> DataFrame:
    fact_columns = [
        "transaction_id",
        "transaction_amount",
        "currency_code",
        "transaction_amount_uah",
    ]
    join_keys = ["customer_key", col("transaction_date_key").alias("full_date")]
    fact = trace_record(
        warehouse["fact_transactions"],
        "transaction_id",
        transaction_id,
        [*fact_columns, *join_keys],
    )
    versions = warehouse["dim_customer"].where(
        col("is_current") | lit(not current_only)
    )
    # Transaction ids are unique, so at most one row is broadcast.
    fact_with_date = broadcast(fact.join(warehouse["dim_datetime"], "full_date"))
    return fact_with_date.join(versions, "customer_key").select(
        *fact_columns, "first_name", "month_name"
    )


def trace_customer(
    spark: SparkSession, source: str, customer_id: str = "cu1000000"
) -> DataFrame:
    """Return a customer's rows from all three layers, numbered chronologically within each layer."""
    warehouse = Warehouse(spark, source)
    renames = {"_ingested_at": "recorded_at", "valid_from": "recorded_at"}
    layers = _union_layers(
        raw=trace_raw_customer(
            warehouse, customer_id, in_order=False
        ).withColumnsRenamed(renames),
        staging=trace_staged_customer(warehouse, customer_id).withColumnsRenamed(
            renames
        ),
        mart=trace_customer_versions(
            warehouse, customer_id, in_order=False
        ).withColumnsRenamed(renames),
    )
    # Duplicate raw rows are identical in every column, so an arbitrary tiebreaker does not affect the result.
    with_tiebreaker = layers.withColumn("copy", monotonically_increasing_id())
    # The customer's raw row count is an upper bound on their row count in any layer.
    key_source = trace_raw_customer(warehouse, customer_id, False).select(
        explode(lit(["raw", "mart"])).alias("layer")
    )
    timeline = Timeline.of(
        with_tiebreaker,
        ["layer"],
        ["recorded_at", "status", "copy"],
        key_source=key_source,
    )
    return timeline.with_position("row_no").rows.select(
        "layer",
        "row_no",
        "customer_id",
        "first_name",
        "status",
        "registration_date",
        "recorded_at",
        "customer_key",
        "valid_to",
        "is_current",
    )


def trace_transaction(
    spark: SparkSession, source: str, transaction_id: str = "tx1000000000"
) -> DataFrame:
    """Return a transaction's rows from all three layers, from the raw strings to the converted amount."""
    warehouse = filter_to_transaction(Warehouse(spark, source), transaction_id)
    renames = {
        "currency_code": "currency",
        "transaction_amount": "amount",
        "transaction_amount_uah": "amount_uah",
    }
    return _union_layers(
        raw=trace_raw_transaction(warehouse, transaction_id),
        staging=trace_staged_transaction(warehouse, transaction_id).withColumnsRenamed(
            renames
        ),
        mart=_denormalize_fact(
            warehouse, transaction_id, current_only=True
        ).withColumnsRenamed(renames),
    )


def _union_layers(**layers: DataFrame) -> DataFrame:
    """Union the layers by column name, tagging each row with its layer and filling missing columns with null."""
    tagged_dfs = (
        df.select(lit(layer).alias("layer"), "*") for layer, df in layers.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def _filter_raw_table(
    warehouse: Warehouse, raw_table: str, key: str, value: str | None
) -> Warehouse:
    return warehouse.using(
        **{raw_table: trace_record(warehouse[raw_table], key, value, ["*"])}
    )


def filter_to_transaction(warehouse: Warehouse, transaction_id: str) -> Warehouse:
    """Scope the warehouse to one transaction, scanning the raw ledger once and pruning stored tables to its month.

    If facts must be derived, also collect its account and the single customer version it can reference.
    """

    def collect_to_local(df: DataFrame) -> DataFrame:
        """Collect the result of a unique-key lookup into a local DataFrame that can be reused without a rescan."""
        return warehouse.spark.createDataFrame(df.toArrow(), df.schema)

    raw_txn = collect_to_local(
        trace_record(
            warehouse["raw_transactions"], "transaction_id", transaction_id, ["*"]
        )
    )
    warehouse = warehouse.using(raw_transactions=raw_txn)
    txn_ts = col("transaction_timestamp")
    row = (
        warehouse.derive("stg_transactions")
        .select("account_id", month_start(txn_ts), unix_micros(txn_ts))
        .first()
    )
    account_id, month, txn_micros = row or (None, None, None)
    stored_tables = filter(warehouse.has_stored, ["stg_transactions", FACT_TABLE])
    warehouse = warehouse.using(
        **{name: warehouse.table(name).read({month}) for name in stored_tables}
    )
    if warehouse.has_stored(FACT_TABLE):
        return warehouse

    account = collect_to_local(
        trace_record(warehouse["dim_account"], "account_id", account_id, ["*"])
    )
    (owner_id,) = account.select("customer_id").first() or (None,)
    versions = _filter_raw_table(warehouse, "raw_customers", "id", owner_id)[
        "dim_customer"
    ].where(col("customer_id") == owner_id)
    not_expired = col("valid_to").isNull() | (
        col("valid_to") > timestamp_micros(lit(txn_micros))
    )
    version = collect_to_local(
        versions.where(not_expired).orderBy("valid_from").limit(1)
    )
    return warehouse.using(dim_account=account, dim_customer=version)
