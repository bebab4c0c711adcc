"""Load the staging and mart layers incrementally, with the same result as a full rebuild.

A batch is first appended to the raw layer idempotently. Downstream tables then process everything ingested since their
last build or load. The offset range is checkpointed beforehand, every table records the batches it has applied, and
each step reads only the persisted output of earlier steps, so the next call can resume an interrupted load.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from ledgermart.mart.balances import update_balances
from ledgermart.mart.ledger import with_category
from ledgermart.operators.matching import matching
from ledgermart.plans.fact_updates import update_facts
from ledgermart.plans.progress import (
    EVENTS_FLOW,
    FLOWS,
    REJECTS_FLOW,
    STAR_FLOW,
    Flow,
    Progress,
    get_latest_offsets,
    record_progress,
    read_progress,
)
from ledgermart.plans.rebuild import build_flow
from ledgermart.runtime.scratch import materialize, scratch_scope
from ledgermart.session import run_concurrently
from ledgermart.sources.raw import Batch
from ledgermart.sources.schemas import CUSTOMERS
from ledgermart.sources.upserts import put_changed, revise, read_or_empty, upsert
from ledgermart.staging import events
from ledgermart.staging.rejects import find_rejects
from ledgermart.staging.transforms import stage_accounts
from ledgermart.warehouse import FACT_TABLE, UNRESOLVED_TABLE, Warehouse


def load_batch(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    """Append a batch of ingestion-timestamped rows, keyed by raw table name, and update all downstream tables."""
    warehouse.raw.append_batch(batch, batch_id)
    load_pending_batches(
        warehouse, [flow for flow in FLOWS if not batch.keys().isdisjoint(flow.feeds)]
    )


def load_pending_batches(warehouse: Warehouse, flows: Iterable[Flow] = FLOWS) -> None:
    """Apply all data ingested since the last rebuild or load, so that the tables match a full rebuild.

    A flow is rebuilt from scratch if its tables were never built together or one has since been overwritten separately.
    """
    active_flows = [
        flow
        for flow in flows
        if flow is not REJECTS_FLOW or warehouse.has_stored("rejected_values")
    ]
    warehouse.raw.create({feed for flow in active_flows for feed in flow.feeds})
    run_concurrently(
        warehouse.spark,
        [partial(_load_pending_for_flow, warehouse, flow) for flow in active_flows],
    )


def resume_interrupted_load(warehouse: Warehouse) -> None:
    """Complete an interrupted load of the star schema, if there is one."""
    if (progress := read_progress(warehouse, STAR_FLOW)) and progress.goal:
        load_pending_batches(warehouse, [STAR_FLOW])


def _load_pending_for_flow(warehouse: Warehouse, flow: Flow) -> None:
    if flow is STAR_FLOW:
        warehouse.require_same_rules()
    if not read_progress(warehouse, flow):
        build_flow(warehouse, flow)
    committed_offsets, pending_offsets = read_progress(warehouse, flow)
    if committed_offsets is None:
        raise ValueError(
            "a warehouse that holds malformed loads back can only be rebuilt"
        )
    for star_schema in _get_star_schemas(warehouse) if flow is STAR_FLOW else ():
        if not star_schema.has_stored(UNRESOLVED_TABLE):
            star_schema.refresh(UNRESOLVED_TABLE)

    load_fn = {
        STAR_FLOW: _load_mart,
        EVENTS_FLOW: _load_events,
        REJECTS_FLOW: _load_rejects,
    }[flow]
    for target_offsets in (pending_offsets, get_latest_offsets(warehouse, flow.feeds)):
        if target_offsets and target_offsets != committed_offsets:
            record_progress(
                warehouse, flow, Progress(committed_offsets, target_offsets)
            )
            appended = {
                name: warehouse.table(name).appended(
                    committed_offsets[name], target_offsets[name]
                )
                for name in flow.feeds
            }
            if batch := {name: df for name, df in appended.items() if df is not None}:
                with scratch_scope(warehouse.spark):
                    load_fn(
                        warehouse,
                        batch,
                        "load-" + "-".join(map(str, target_offsets.values())),
                    )
            committed_offsets = target_offsets
            record_progress(warehouse, flow, Progress(committed_offsets))


def upsert_accounts(
    warehouse: Warehouse, raw_accounts: DataFrame, batch_id: str | None = None
) -> None:
    """Upsert account records into ``stg_accounts`` only. An existing row is replaced in full, and only by a later load."""
    with scratch_scope(warehouse.spark):
        upsert(
            warehouse.table("stg_accounts"),
            stage_accounts(raw_accounts),
            ["_ingested_at"],
            batch_id,
        )


def merge_customers(
    warehouse: Warehouse, raw_customers: DataFrame, batch_id: str
) -> None:
    """Append customer records to the raw layer and apply them to ``dim_customer`` only, via :func:`revise_customers`."""
    warehouse.raw.append(CUSTOMERS, raw_customers, batch_id)
    revise_customers(warehouse, raw_customers, batch_id)


def revise_customers(warehouse: Warehouse, named: DataFrame, batch_id: str) -> None:
    """Recompute the SCD Type 2 versions of the customers whose ``id`` is in ``named``, leaving others unchanged.

    A late-arriving record can turn what was a no-op record into a change, so history cannot be repaired from the
    dimension alone. It is recomputed from these customers' full raw change log.
    """
    dimension = warehouse.table("dim_customer")
    if dimension.has_batch(batch_id):
        return
    with scratch_scope(warehouse.spark):
        change_log = matching(warehouse["raw_customers"], named, ["id"])
        versions = warehouse.using(raw_customers=change_log).derive("dim_customer")
        named = named.select(col("id").alias("customer_id"))
        revise(
            dimension,
            matching(read_or_empty(dimension, versions), named, ["customer_id"]),
            versions,
            batch_id,
        )


def _get_star_schemas(warehouse: Warehouse) -> list[Warehouse]:
    lossless = warehouse.lossless()
    return [warehouse, lossless] if lossless.has_stored(FACT_TABLE) else [warehouse]


def _load_mart(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    """Load each star schema, then the balances. The schemas share staging tables, so the batch is staged only once."""
    for star_schema in _get_star_schemas(warehouse):
        _load_star_schema(star_schema, batch, batch_id)
    update_balances(warehouse, batch, batch_id)


def _load_star_schema(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    """Update staging and dimensions, then the new and affected facts. Feeds that are not in the batch are skipped."""
    tasks = []
    if "raw_customers" in batch:
        tasks.append(
            partial(
                _restage, warehouse, "stg_customers", "raw_customers", batch, batch_id
            )
        )
        tasks.append(
            partial(revise_customers, warehouse, batch["raw_customers"], batch_id)
        )
    if "raw_accounts" in batch:
        tasks.append(partial(_update_accounts, warehouse, batch, batch_id))
    if "raw_fx_rates" in batch:
        tasks.append(
            partial(_append_staged, warehouse, "stg_currency_rates", batch, batch_id)
        )
    if "raw_transactions" in batch or "raw_mcc_codes" in batch:
        tasks.append(partial(_update_types_and_merchants, warehouse, batch, batch_id))
    run_concurrently(warehouse.spark, tasks)
    update_facts(warehouse, batch_id, batch.get("raw_accounts"))


def _append_staged(
    warehouse: Warehouse, name: str, batch: Batch, batch_id: str
) -> DataFrame:
    warehouse.table(name).append(warehouse.using(**batch).derive(name), batch_id)
    return warehouse.table(name).written_by(batch_id)


def _restage(
    warehouse: Warehouse, name: str, feed: str, batch: Batch, batch_id: str
) -> None:
    """Recompute the staged rows for the IDs in a batch of change records.

    Records with the same ingestion time are ranked by their raw values and may span batches, so ties are resolved
    against the raw change log. The log is read only from the batch's earliest ingestion time onward.
    """
    (min_ingested_micros,) = (
        batch[feed].select(unix_micros(F.min("_ingested_at"))).first()
    )
    recent_records = warehouse[feed].where(
        col("_ingested_at") >= timestamp_micros(lit(min_ingested_micros))
    )
    latest_records = warehouse.using(
        **{feed: matching(recent_records, batch[feed], ["id"])}
    ).derive(name)
    put_changed(warehouse.table(name), latest_records, batch_id)


def _update_accounts(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    _restage(warehouse, "stg_accounts", "raw_accounts", batch, batch_id)
    batch_view = warehouse.using(
        stg_accounts=warehouse.table("stg_accounts").written_by(batch_id)
    )
    put_changed(
        warehouse.table("dim_account"), batch_view.derive("dim_account"), batch_id
    )


def _update_types_and_merchants(
    warehouse: Warehouse, batch: Batch, batch_id: str
) -> None:
    """Stage the batch's transactions and MCC codes, add new types and merchants, and recategorize existing merchants."""

    def stage_feed(name: str, feed: str) -> DataFrame:
        return (
            _append_staged(warehouse, name, batch, batch_id)
            if feed in batch
            else warehouse[name].limit(0)
        )

    sources = {
        "stg_transactions": "raw_transactions",
        "stg_mcc_directory": "raw_mcc_codes",
    }
    transactions, mcc_codes = run_concurrently(
        warehouse.spark, [partial(stage_feed, *pair) for pair in sources.items()]
    )
    batch_view = warehouse.using(stg_transactions=transactions)
    affected_merchants = matching(warehouse["dim_merchant"], mcc_codes, ["mcc"])
    recategorized = with_category(
        affected_merchants.drop("category"),
        batch_view["mcc_categories"],
        batch_view.rules,
    )
    merchants = batch_view.derive("dim_merchant").unionByName(recategorized).distinct()
    updates = [
        partial(
            put_changed,
            batch_view.table("dim_transaction_type"),
            batch_view.derive("dim_transaction_type"),
            batch_id,
        ),
        partial(put_changed, batch_view.table("dim_merchant"), merchants, batch_id),
    ]
    run_concurrently(warehouse.spark, updates)


def _load_events(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    parsed = events.parse_messages(batch["raw_app_events"])
    staging_table, unique_table, unidentified_table = map(
        warehouse.table, EVENTS_FLOW.tables
    )
    if unique_table.exists() or unidentified_table.exists():
        parsed = materialize(parsed)
    writes = [
        partial(staging_table.append, parsed.select(events.EVENT_COLUMNS), batch_id)
    ]
    if unique_table.exists():
        deduplicated = events.deduplicate_events(parsed)
        writes.append(
            partial(
                upsert,
                unique_table,
                deduplicated,
                events.DELIVERY_ORDER_COLUMNS,
                batch_id,
                least_wins=True,
            )
        )
    if unidentified_table.exists():
        writes.append(
            partial(
                unidentified_table.append,
                events.filter_unidentified_messages(parsed),
                batch_id,
            )
        )
    run_concurrently(warehouse.spark, writes)


def _load_rejects(warehouse: Warehouse, batch: Batch, batch_id: str) -> None:
    warehouse.table("rejected_values").append(find_rejects(batch), batch_id)
