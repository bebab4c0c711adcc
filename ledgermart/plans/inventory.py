"""Daily row counts of the stored tables, for verifying that a batch or streaming load has reached every layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, to_date

from ledgermart.functions.money import sum_or_zero
from ledgermart.warehouse import CORE_TABLES, FACT_TABLE, Warehouse

_DATE_COLUMNS = ("_ingested_at", "valid_from", "transaction_date_key")


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_day(warehouse: Warehouse) -> DataFrame:
    """Count rows per day in each raw, staging and mart table. Facts also get a total amount and customer version count.

    The day is the ingestion date, a customer version's start date or a fact's transaction date. It is null for the
    other dimensions.
    """
    total_amount = sum_or_zero("transaction_amount_uah")
    version_count = count_distinct("customer_key")
    measures = total_amount.alias("amount_uah"), version_count.alias(
        "customer_versions"
    )
    daily_counts = []
    for name in CORE_TABLES:
        df = warehouse.table(name).read()
        day = next(
            (col(column) for column in _DATE_COLUMNS if column in df.columns), lit(None)
        )
        grouped = df.groupBy(
            lit(name).alias("table_name"), day.cast("date").alias("day")
        )
        daily_counts.append(
            grouped.agg(
                count("*").alias("row_count"), *(measures if name == FACT_TABLE else ())
            )
        )
    return _union_by_name(daily_counts)


def count_streamed_rows_by_day(warehouse: Warehouse) -> DataFrame:
    """Count raw, staged and fact rows per load date for the transaction and app event feeds."""
    staged_transactions = warehouse.table("stg_transactions").read()
    layers = {
        ("transactions", "raw_rows"): warehouse.table("raw_transactions").read(),
        ("transactions", "staged_rows"): staged_transactions,
        ("transactions", "fact_rows"): warehouse.table(FACT_TABLE)
        .read()
        .join(staged_transactions, "transaction_id"),
        ("app_events", "raw_rows"): warehouse.table("raw_app_events").read(),
        ("app_events", "staged_rows"): warehouse.table("stg_app_events").read(),
    }
    labeled_dfs = [
        df.select(
            lit(feed).alias("feed"),
            to_date("_ingested_at").alias("load_date"),
            lit(layer).alias("layer"),
            *(["transaction_amount_uah"] if layer == "fact_rows" else []),
        )
        for (feed, layer), df in layers.items()
    ]
    counts = (
        count_if(col("layer") == layer).alias(layer)
        for layer in ("raw_rows", "staged_rows", "fact_rows")
    )
    return (
        _union_by_name(labeled_dfs)
        .groupBy("feed", "load_date")
        .agg(*counts, sum_or_zero("transaction_amount_uah").alias("amount_uah"))
    )
