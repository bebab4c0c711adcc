"""Archive the ledger and app streams in the raw layer and load them into the staging and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgermart.operators.matching import matching, not_matching
from ledgermart.operators.ranking import first_per_key
from ledgermart.plans.incremental import load_batch
from ledgermart.runtime.scratch import materialize_with_metrics
from ledgermart.sources.schemas import APP_EVENTS, TRANSACTIONS
from ledgermart.sources.upserts import filter_to_key_range
from ledgermart.streaming.runner import start
from ledgermart.warehouse import Warehouse


def start_fact_loading(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load streamed transactions with new IDs into the raw, staging, transaction type, merchant and fact tables.

    Micro-batches use the same load path as any other batch, so a later rebuild gives the same result and a later load
    can update their facts. Transactions with no matching account or customer version are written to
    ``unresolved_transactions`` with the reason.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        load_batch(
            warehouse,
            {TRANSACTIONS.table: _deduplicate_new_transactions(warehouse, batch_df)},
            batch_id,
        )

    return start(warehouse, "fact_loading", transactions, process_batch, interval)


def start_archiving(
    warehouse: Warehouse,
    transactions: DataFrame,
    messages: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load transactions like :func:`start_fact_loading`, and ingest and stage every app message.

    Malformed and duplicate messages are included.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        feeds = TRANSACTIONS, APP_EVENTS
        transactions_df, events_df = (
            batch_df.where(col("feed") == feed.table).select(feed.schema.names)
            for feed in feeds
        )
        load_batch(
            warehouse,
            {
                TRANSACTIONS.table: _deduplicate_new_transactions(
                    warehouse, transactions_df
                ),
                APP_EVENTS.table: events_df,
            },
            batch_id,
        )

    combined_df = transactions.withColumn("feed", lit(TRANSACTIONS.table)).unionByName(
        messages.withColumn("feed", lit(APP_EVENTS.table)), allowMissingColumns=True
    )
    return start(warehouse, "archiving", combined_df, process_batch, interval)


def _deduplicate_new_transactions(
    warehouse: Warehouse, batch_df: DataFrame
) -> DataFrame:
    """Return the earliest-ingested row for each transaction ID that is not yet in the raw ledger.

    Existing and duplicate IDs are detected from the ID column alone, so full rows are shuffled only when there are
    many such IDs.
    """
    warehouse.raw.create([TRANSACTIONS.table])
    key_columns = ["transaction_id"]
    existing_ids_df = filter_to_key_range(
        warehouse[TRANSACTIONS.table].select(key_columns), batch_df, *key_columns
    ).withColumn("known", lit(True))
    grouped_ids = existing_ids_df.union(
        batch_df.select(*key_columns, lit(False))
    ).groupBy(key_columns)
    id_counts_df = grouped_ids.agg(
        F.max("known").alias("known"), count_if(~col("known")).alias("offers")
    )
    is_duplicate = col("offers") > when(col("known"), 0).otherwise(1)
    duplicate_ids_df, metrics = materialize_with_metrics(
        id_counts_df.where(is_duplicate), repeated=count_if(~col("known"))
    )
    unique_df = (
        not_matching(batch_df, duplicate_ids_df, key_columns, unique=True)
        if metrics["rows"]
        else batch_df
    )
    if not metrics["repeated"]:
        return unique_df
    batch_duplicates_df = matching(
        batch_df, duplicate_ids_df.where(~col("known")), key_columns, unique=True
    )
    return unique_df.union(
        first_per_key(
            batch_duplicates_df, key_columns, ["_ingested_at", *batch_df.columns]
        )
    )
