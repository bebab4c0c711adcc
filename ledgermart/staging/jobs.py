"""Staging layer jobs.

Each job reads the raw tables in ``source``. Jobs that persist a table write it under ``target``, or to scratch space if
no target is given, and return the persisted data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from ledgermart.operators.matching import matching, not_matching
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.session import run_concurrently
from ledgermart.staging.events import DETAIL_FIELDS, EVENT_COLUMNS, with_details
from ledgermart.staging.rejects import REJECT_CHECKS, validate_loads
from ledgermart.warehouse import Warehouse


def stg_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the latest record for each customer, with cleaned names, phone number, status and date."""
    return Warehouse.for_writing(spark, source, target).refresh("stg_customers")


def stg_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the latest record for each account, with typed credit limit, balance and creation time."""
    return Warehouse.for_writing(spark, source, target).refresh("stg_accounts")


def stg_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every ledger row, standardized and typed."""
    return Warehouse.for_writing(spark, source, target).refresh("stg_transactions")


def stg_currency_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one typed row per quote in the daily exchange-rate responses."""
    return Warehouse.for_writing(spark, source, target).refresh("stg_currency_rates")


def stg_app_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every app message as a typed event, keeping its details as JSON."""
    return Warehouse.for_writing(spark, source, target).refresh("stg_app_events")


def stg_mcc_directory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the merchant category code (MCC) lookup table."""
    return Warehouse.for_writing(spark, source, target).refresh("stg_mcc_directory")


def staging_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine every malformed raw value that staging converts to null."""
    return Warehouse.for_writing(spark, source, target).refresh("rejected_values")


def staging_load_gate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reject daily loads that contain malformed values, accept the rest, and return the validation results."""
    return route_loads_by_validity(Warehouse.for_writing(spark, source, target))


def route_loads_by_validity(
    warehouse: Warehouse, batch_id: str | None = None
) -> DataFrame:
    """Write each validated raw table's valid loads to the ``accepted`` layer and its rejected loads to ``held``."""
    raw_tables = {name: warehouse[name] for name in REJECT_CHECKS}
    results_table = warehouse.store("quarantine", "load_verdicts")
    results_table.replace(validate_loads(raw_tables), batch_id)
    results_df = results_table.read()

    write_tasks = []
    for name, df in raw_tables.items():
        rejected_loads_df = broadcast_if_small(
            results_df.where((col("table_name") == name) & ~col("accepted"))
        )
        dated_df = df.withColumn("load_date", to_date("_ingested_at"))
        for layer, filter_fn in (("accepted", not_matching), ("held", matching)):
            routed_df = filter_fn(
                dated_df, rejected_loads_df, ["load_date"], unique=True
            ).drop("load_date")
            write_tasks.append(
                partial(warehouse.store(layer, name).replace, routed_df, batch_id)
            )
    run_concurrently(warehouse.spark, write_tasks)
    return results_df


def app_events_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return the first delivery of each app event, so that duplicates do not inflate behavior reports."""
    return Warehouse(spark, source)["unique_app_events"].select(EVENT_COLUMNS)


def app_event_details(spark: SparkSession, source: str) -> DataFrame:
    """Return each event's type-specific details as typed columns."""
    return with_details(Warehouse(spark, source)["unique_app_events"]).select(
        "event_id", "event_type", *DETAIL_FIELDS
    )
