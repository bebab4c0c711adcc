"""Full refreshes of the staging layer, the mart, or the whole warehouse from its raw archive."""

from __future__ import annotations

from collections.abc import Iterable
from enum import StrEnum
from functools import partial, reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from ledgermart.mart.balances import refresh_balances
from ledgermart.mart.rules import STANDARD_RULES, BusinessRules
from ledgermart.operators.matching import lookup_join
from ledgermart.plans.progress import (
    EVENTS_FLOW,
    FLOWS,
    STAR_FLOW,
    Flow,
    Progress,
    get_latest_offsets,
    pin_to_offsets,
    record_progress,
)
from ledgermart.runtime.scratch import scratch_scope
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.session import run_concurrently
from ledgermart.sources.schemas import FEEDS
from ledgermart.staging.jobs import route_loads_by_validity
from ledgermart.staging.rejects import REJECT_CHECKS, require_well_formed
from ledgermart.warehouse import (
    TABLE_DEFINITIONS,
    DIMENSION_TABLES,
    FACT_TABLE,
    FACTS_BY_OWNER_TABLE,
    MART_FEEDS,
    STAGING_TABLES,
    UNRESOLVED_TABLE,
    Warehouse,
)

# Maps each staging table to its raw source table and the column whose distinct values the report counts.
_STAGING_REPORT_SOURCES = {
    "stg_customers": ("raw_customers", "customer_id"),
    "stg_accounts": ("raw_accounts", "account_id"),
    "stg_transactions": ("raw_transactions", "transaction_id"),
    "stg_currency_rates": ("raw_fx_rates", "rate_date"),
    "stg_app_events": ("raw_app_events", "event_id"),
    "stg_mcc_directory": ("raw_mcc_codes", "mcc"),
}
_MART_INPUTS = [
    "stg_accounts",
    "stg_transactions",
    "stg_currency_rates",
    "stg_mcc_directory",
]


class OnMalformed(StrEnum):
    """How a rebuild handles a raw value that cannot be cast to its target type."""

    # Stage the value as null.
    NULL = "null"
    # Quarantine the entire daily load that contains the value.
    HOLD = "hold"
    # Fail before any staging or mart table is overwritten.
    FAIL = "fail"


def rebuild(
    warehouse: Warehouse,
    run_id: str | None = None,
    staging_only: bool = False,
    on_malformed: OnMalformed = OnMalformed.NULL,
) -> None:
    """Overwrite every staging and mart table in dependency order. Raw tables are not modified.

    An interrupted run resumes where it stopped, unless the options, the raw tables or ``run_id`` have changed. The
    default ID changes whenever the fact table is written, which is the last step, so a completed run is rerun in full.
    ``staging_only`` pauses the run before the mart. Optional tables are also refreshed if they exist.
    """
    warehouse.check_raw_schemas()
    if run_id is None:
        last_fact_write = warehouse.table(FACT_TABLE).last_write()
        run_id = f"rebuild-{last_fact_write.number if last_fact_write else 0}"
    offsets = get_latest_offsets(warehouse, FEEDS)
    inputs = (
        warehouse.source,
        warehouse.rules,
        on_malformed,
        offsets,
        list(map(warehouse.raw.state, FEEDS.values())),
    )
    run_id, warehouse = f"{run_id}-{crc32(repr(inputs).encode()):08x}", pin_to_offsets(
        warehouse, offsets
    )

    if warehouse.has_stored("rejected_values"):
        warehouse.refresh("rejected_values", run_id)
    if on_malformed == OnMalformed.FAIL:
        require_well_formed({name: warehouse[name] for name in REJECT_CHECKS})
    elif on_malformed == OnMalformed.HOLD:
        route_loads_by_validity(warehouse, run_id)
        warehouse = warehouse.using(
            **{name: warehouse.store("accepted", name).read() for name in REJECT_CHECKS}
        )
    _refresh_concurrently(
        warehouse,
        {*STAGING_TABLES, *filter(warehouse.has_stored, EVENTS_FLOW.tables)},
        run_id,
    )
    warehouse.record_origin()
    if not staging_only:
        refresh_mart(warehouse, run_id)
        for flow in FLOWS:
            flow_offsets = {name: offsets[name] for name in flow.feeds}
            record_progress(
                warehouse,
                flow,
                Progress(None if on_malformed == OnMalformed.HOLD else flow_offsets),
            )


def build_flow(warehouse: Warehouse, flow: Flow) -> None:
    """Rebuild one flow's tables from all ingested data and write a checkpoint for later incremental loads."""
    offsets = get_latest_offsets(warehouse, flow.feeds)
    warehouse = pin_to_offsets(warehouse, offsets)
    non_mart_tables = [
        name for name in flow.tables if name not in (*DIMENSION_TABLES, FACT_TABLE)
    ]
    _refresh_concurrently(
        warehouse,
        [
            name
            for name in non_mart_tables
            if name in STAGING_TABLES or warehouse.has_stored(name)
        ],
    )
    if flow is STAR_FLOW:
        refresh_mart(warehouse)
    record_progress(warehouse, flow, Progress(offsets))


def refresh_mart(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Overwrite the dimensions and then the facts. A table with duplicate keys fails validation and is not published.

    Optional tables and the lossless star schema are also refreshed if they exist.
    """
    warehouse.require_same_rules()
    _refresh_concurrently(warehouse, DIMENSION_TABLES, run_id, verify_key=True)
    if optional_tables := list(
        filter(warehouse.has_stored, [UNRESOLVED_TABLE, FACTS_BY_OWNER_TABLE])
    ):
        _refresh_concurrently(warehouse, optional_tables, run_id)
    with scratch_scope(warehouse.spark):
        refresh_balances(warehouse, run_id)
    if (lossless := warehouse.lossless()).has_stored(FACT_TABLE):
        refresh_mart(lossless, run_id)
    _refresh_concurrently(warehouse, [FACT_TABLE], run_id, verify_key=True)


def _refresh_concurrently(
    warehouse: Warehouse,
    table_names: Iterable[str],
    run_id: str | None = None,
    verify_key: bool = False,
) -> None:
    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.refresh, name, run_id, verify_key)
                for name in table_names
            ],
        )


def warehouse_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Rebuild staging and mart from the raw archive, and return the denormalized facts from the stored star schema.

    The run stops after staging and resumes with a new ``Warehouse``, as if the layers were separate nightly job steps.
    """
    staging_warehouse = Warehouse.for_writing(spark, source, target, rules)
    rebuild(staging_warehouse, staging_only=True)
    warehouse = Warehouse(spark, source, staging_warehouse.target, rules)
    rebuild(warehouse)
    return denormalize_facts(warehouse)


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Join each fact to its dimension attributes, dropping facts outside the range of the date dimension."""
    calendar = warehouse["dim_datetime"].select(
        col("full_date").alias("transaction_date_key"), "year", "month_name"
    )
    facts = warehouse[FACT_TABLE].drop("transaction_type", "merchant_name")
    facts = lookup_join(
        facts, broadcast_if_small(calendar), ["transaction_date_key"], "inner"
    )
    transaction_types = warehouse["dim_transaction_type"].select(
        "transaction_type_key", "transaction_type"
    )
    facts = lookup_join(
        facts, broadcast_if_small(transaction_types), ["transaction_type_key"]
    )
    attributes = {
        "dim_account": ["account_type"],
        "dim_customer": ["first_name", "status"],
        "dim_merchant": ["merchant_name", "category"],
    }
    for name, columns in attributes.items():
        key = TABLE_DEFINITIONS[name].key
        facts = lookup_join(facts, warehouse[name].select(key, *columns), [key])
    return facts.select(
        "transaction_id",
        "transaction_amount",
        "currency_code",
        "transaction_amount_uah",
        "first_name",
        "status",
        "account_type",
        "transaction_type",
        "merchant_name",
        "category",
        "year",
        "month_name",
    )


def staging_layer_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the six staging tables and the quarantine table of malformed values, and return the staging report."""
    warehouse = Warehouse.for_writing(spark, source, target)
    warehouse.check_raw_schemas()
    _refresh_concurrently(warehouse, [*STAGING_TABLES, "rejected_values"])
    return staging_report(warehouse)


def staging_report(warehouse: Warehouse) -> DataFrame:
    """Return each staging table's raw and staged row counts, distinct key count and latest ingestion time."""
    table_stats = (
        warehouse[name]
        .agg(
            count("*").alias("row_count"),
            count_distinct(key_column).alias("distinct_keys"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .select(
            lit(name).alias("table_name"),
            warehouse[raw_table].select(count("*")).scalar().alias("raw_rows"),
            "*",
        )
        for name, (raw_table, key_column) in _STAGING_REPORT_SOURCES.items()
    )
    return reduce(DataFrame.union, table_stats)


def mart_layer_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the staging tables, building any that are missing, and return the mart report."""
    warehouse = Warehouse.for_writing(spark, source, target)
    warehouse.check_raw_schemas(MART_FEEDS)
    _refresh_concurrently(
        warehouse, [name for name in _MART_INPUTS if not warehouse.has_stored(name)]
    )
    refresh_mart(warehouse)
    return mart_report(warehouse)


def mart_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct keys, rows referenced by facts and orphaned facts for each star schema table.

    A single scan of the fact table covers all the tables.
    """
    table_names = [*DIMENSION_TABLES, FACT_TABLE]

    def build_key_struct(
        name: str, date_column: str, row_count: int, fact_count: int
    ) -> Column:
        key = (
            unix_date(date_column).cast("long")
            if name == "dim_datetime"
            else col(TABLE_DEFINITIONS[name].key)
        )
        counts = lit(row_count).alias("rows"), lit(fact_count).alias("facts")
        return struct(lit(name).alias("table_name"), key.alias("key"), *counts)

    fact_keys = (
        build_key_struct(
            name,
            "transaction_date_key",
            row_count=int(name == FACT_TABLE),
            fact_count=1,
        )
        for name in table_names
    )
    key_dfs = [
        warehouse[FACT_TABLE]
        .select(inline(array(*fact_keys)))
        .where(col("key").isNotNull())
    ]
    key_dfs += [
        warehouse[name].select(inline(array(build_key_struct(name, "full_date", 1, 0))))
        for name in DIMENSION_TABLES
    ]
    # Add a placeholder row per table so that empty tables still appear in the report.
    key_dfs.append(
        warehouse.spark.range(1).select(
            explode(lit(table_names)), lit(None), lit(0), lit(0)
        )
    )

    row_count = col("rows")
    fact_count = col("facts")
    grouped_by_key = reduce(DataFrame.union, key_dfs).groupBy("table_name", "key")
    return (
        grouped_by_key.agg(
            F.sum(row_count).alias("rows"), F.sum(fact_count).alias("facts")
        )
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_if(row_count > 0).alias("distinct_keys"),
            F.sum(when(fact_count > 0, row_count).otherwise(0)).alias("rows_used"),
            F.sum(when(row_count == 0, fact_count).otherwise(0)).alias(
                "dangling_facts"
            ),
        )
    )
