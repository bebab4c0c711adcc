"""Graph analysis of transfers between the bank's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lower, regexp_extract

from ledgermart.functions.money import abs_amount, sum_or_zero
from ledgermart.mart.ledger import with_amount_uah, with_owner
from ledgermart.operators.graphs import find_nearest_sources, page_rank
from ledgermart.warehouse import Warehouse

# Lowercase description prefix of a transfer to an account at this bank, followed by the payee's account ID.
INTERNAL_TRANSFER_PREFIX = "perekaz na kartu #"


def transfer_edges(spark: SparkSession, source: str) -> DataFrame:
    """Return one edge per payer and payee, with the transfer count, total amount, and first and last timestamps."""
    warehouse = Warehouse(spark, source)
    transfers = with_amount_uah(
        _get_internal_transfers(warehouse), warehouse["daily_rates"]
    )
    edges = transfers.groupBy("payer_id", "payee_id").agg(
        count("*").alias("transfer_count"),
        sum_or_zero(abs_amount(col("amount_uah"))).alias("sent_uah"),
        F.min("transaction_timestamp").alias("first_at"),
        F.max("transaction_timestamp").alias("last_at"),
    )
    pair_window = Window.partitionBy(
        least("payer_id", "payee_id"), greatest("payer_id", "payee_id")
    )
    return edges.withColumn("is_mutual", count("*").over(pair_window) == 2)


def transfer_rank(spark: SparkSession, source: str, iterations: int = 20) -> DataFrame:
    """Compute each customer's PageRank, weighted by transfer count. Customers who receive many transfers rank high."""
    ranks = page_rank(_build_weighted_edges(Warehouse(spark, source)), iterations)
    return ranks.toDF("customer_id", "score", "payer_count", "payee_count")


def review_exposure(
    spark: SparkSession, source: str, status: str = "UNDER_REVIEW"
) -> DataFrame:
    """Find customers reachable by transfers from those with ``status``, with the nearest source and its hop count."""
    warehouse = Warehouse(spark, source)
    flagged = (
        warehouse["stg_customers"]
        .where(col("status") == status)
        .select(col("customer_id").alias("node"))
    )
    return find_nearest_sources(_build_weighted_edges(warehouse), flagged).toDF(
        "customer_id", "hops", "nearest_source"
    )


def _get_internal_transfers(warehouse: Warehouse) -> DataFrame:
    accounts = warehouse["stg_accounts"]
    description = lower("description")
    outgoing = warehouse["stg_transactions"].where(
        (col("amount") < 0) & description.startswith(INTERNAL_TRANSFER_PREFIX)
    )
    with_payer = with_owner(outgoing, accounts, "inner").withColumnRenamed(
        "customer_id", "payer_id"
    )
    with_payee_account = with_payer.withColumn(
        "account_id",
        regexp_extract(description, f"^{INTERNAL_TRANSFER_PREFIX}([a-z0-9]*)", 1),
    )
    with_payee = with_owner(with_payee_account, accounts, "inner").withColumnRenamed(
        "customer_id", "payee_id"
    )
    return with_payee.where(col("payer_id") != col("payee_id"))


def _build_weighted_edges(warehouse: Warehouse) -> DataFrame:
    transfer_counts = (
        _get_internal_transfers(warehouse).groupBy("payer_id", "payee_id").count()
    )
    return transfer_counts.toDF("source", "target", "weight")
