"""Erase customer PII (names, phone numbers, account numbers and app messages) while preserving financial data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    sha2,
    split,
    substring_index,
    when,
)

from ledgermart.functions.money import MONEY_TYPE
from ledgermart.operators.matching import (
    filter_not_null,
    lookup_join,
    matching,
    not_matching,
)
from ledgermart.plans.fact_updates import update_facts
from ledgermart.plans.incremental import load_pending_batches, revise_customers
from ledgermart.plans.progress import (
    EVENTS_FLOW,
    FLOWS,
    REJECTS_FLOW,
    Progress,
    get_latest_offsets,
    record_progress,
)
from ledgermart.plans.rebuild import refresh_mart
from ledgermart.runtime.files import Folder
from ledgermart.runtime.scratch import materialize, scratch_scope
from ledgermart.session import run_concurrently
from ledgermart.sources.schemas import APP_EVENTS
from ledgermart.sources.tables import StoredTable
from ledgermart.staging.events import parse_messages
from ledgermart.streaming import counts, logins, staging, transfers
from ledgermart.warehouse import CORE_TABLES, Warehouse

_CUSTOMER_PII_COLUMNS = ("first_name", "last_name", "phone_number")
_PII_COLUMNS = (*_CUSTOMER_PII_COLUMNS, "account_number", "event_payload", "ip_address")
_RESTAGED_TABLES = (
    "stg_customers",
    "stg_accounts",
    *EVENTS_FLOW.tables,
    *REJECTS_FLOW.tables,
)


def erase_customers(
    warehouse: Warehouse, customer_ids: DataFrame | Iterable[str] | str
) -> list[str]:
    """Erase PII from all stored tables for the given IDs or single-column DataFrame. Source exports are never modified.

    PII columns are set to null in the raw logs. The customers' messages are deleted, as are anonymous messages that
    contain their ID in quotes. Staging and mart then match a full rebuild, so customer versions that differed only by
    name are merged and the facts are updated accordingly. The operation is idempotent and can be retried if interrupted.

    Obsolete files still contain the old values. Those written by this run are deleted. The library never deletes files
    from earlier runs, so their folders are returned, and the erasure is complete only once the caller has removed them.
    """
    spark = warehouse.spark
    if not isinstance(customer_ids, DataFrame):
        id_list = (
            [customer_ids] if isinstance(customer_ids, str) else list(customer_ids)
        )
        customer_ids = spark.createDataFrame(
            [(customer_id,) for customer_id in id_list], "customer_id string"
        )
    with scratch_scope(spark):
        ids = materialize(customer_ids.toDF("customer_id").dropna().distinct())
        load_pending_batches(warehouse)
        other_messages, anonymous_messages = _split_retained_messages(
            warehouse["raw_app_events"], ids
        )
        rewritten_tables = _erase_from_streaming_tables(warehouse, ids)
        rewritten_tables += _erase_from_raw_tables(
            warehouse, ids, other_messages.union(anonymous_messages)
        )
        rewritten_tables += _propagate_erasure(warehouse, ids, anonymous_messages)

    remaining_folders = []
    for table in rewritten_tables:
        folder = Folder(spark, table.path)
        remaining_folders += [
            f"{table.location}/{name}"
            for name in table.obsolete_folders()
            if not folder.remove_if_own(name)
        ]
    return remaining_folders


def _nullify_columns(
    rows: DataFrame, ids: DataFrame, owner: str, columns: Iterable[str]
) -> DataFrame:
    flagged = lookup_join(
        rows,
        ids.select(col("customer_id").alias(owner), lit(True).alias("_erased")),
        [owner],
    )
    for name in columns:
        root_column, _, field = name.partition(".")
        masked_value = when(col("_erased").isNull(), col(name))
        flagged = flagged.withColumn(
            root_column,
            col(root_column).withField(field, masked_value) if field else masked_value,
        )
    return flagged.drop("_erased")


def _drop_customer_messages(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return DataFrame.union(*_split_retained_messages(rows, ids))


def _split_retained_messages(
    rows: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return other customers' messages, and the anonymous messages that do not contain any of ``ids`` in quotes.

    Payloads are split on double quotes so that quoted IDs can be found with an equi-join on the resulting tokens.
    """
    parsed = materialize(parse_messages(rows).select(*rows.columns, "customer_id"))
    without_customer_id = parsed.where(col("customer_id").isNull())
    payload = col("event_payload")
    token = explode(array_distinct(split(payload, '"')))
    payload_tokens = (
        without_customer_id.select(payload).distinct().withColumn("stretch", token)
    )
    id_tokens = ids.withColumn("stretch", substring_index("customer_id", '"', 1))
    candidates = payload_tokens.select(
        sha2(payload, 256).alias("digest"), "stretch"
    ).join(id_tokens, "stretch")
    contains_id = payload.contains(concat(lit('"'), "mentioned", lit('"')))
    candidates = candidates.select("digest", col("customer_id").alias("mentioned"))
    anonymous_messages = lookup_join(
        without_customer_id.withColumn("digest", sha2(payload, 256)),
        candidates,
        ["digest"],
        "left_anti",
        contains_id,
    )
    other_messages = not_matching(
        filter_not_null(parsed, "customer_id"), ids, ["customer_id"], unique=True
    )
    return other_messages.select(rows.columns), anonymous_messages.select(rows.columns)


def _erase_from_streaming_tables(
    warehouse: Warehouse, ids: DataFrame
) -> list[StoredTable]:
    """Erase PII from the streaming tables. Must run while the raw messages can still link events to customers."""
    customer_events = matching(
        warehouse["stg_app_events"], ids, ["customer_id"], unique=True
    )
    pii_columns = [
        *_CUSTOMER_PII_COLUMNS,
        *(f"as_landed.{name}" for name in _CUSTOMER_PII_COLUMNS),
    ]
    drop_customers = partial(not_matching, other=ids, keys=["customer_id"])
    drop_events = partial(not_matching, other=customer_events, keys=["event_id"])
    return _rewrite_tables(
        warehouse,
        {
            staging.customer_states_table(warehouse): partial(
                _nullify_columns, ids=ids, owner="customer_id", columns=pii_columns
            ),
            logins.failed_logins_table(warehouse): drop_customers,
            logins.failure_bursts_table(warehouse): drop_customers,
            logins.login_alerts_table(warehouse): drop_customers,
            transfers.transfer_claims_table(warehouse): drop_events,
            transfers.transfer_confirmations(warehouse): drop_events,
        },
    )


def _erase_from_raw_tables(
    warehouse: Warehouse, ids: DataFrame, retained_messages: DataFrame
) -> list[StoredTable]:
    """Erase PII from the raw tables and all quarantine tables of raw rows, leaving only ``retained_messages``."""
    transforms_by_feed = {
        "raw_customers": partial(
            _nullify_columns, ids=ids, owner="id", columns=_CUSTOMER_PII_COLUMNS
        ),
        "raw_accounts": partial(
            _nullify_columns, ids=ids, owner="customer_id", columns=["account_number"]
        ),
        "raw_app_events": partial(_drop_customer_messages, ids=ids),
    }
    quarantine_tables = warehouse.raw.quarantine(
        APP_EVENTS
    ), counts.mistimed_messages_table(warehouse)
    transforms_by_table = dict.fromkeys(
        quarantine_tables, transforms_by_feed["raw_app_events"]
    )
    for name, transform in transforms_by_feed.items():
        routed_tables = (warehouse.store(layer, name) for layer in ("accepted", "held"))
        raw_tables = [] if name == "raw_app_events" else [warehouse.table(name)]
        transforms_by_table |= dict.fromkeys([*raw_tables, *routed_tables], transform)
    transforms_by_table[warehouse.table("raw_app_events")] = lambda _: retained_messages
    return _rewrite_tables(warehouse, transforms_by_table)


def _rewrite_tables(
    warehouse: Warehouse,
    transforms: dict[StoredTable, Callable[[DataFrame], DataFrame]],
) -> list[StoredTable]:
    def rewrite(table: StoredTable) -> StoredTable:
        table.replace(transforms[table](table.read()))
        return table

    return run_concurrently(
        warehouse.spark,
        [partial(rewrite, table) for table in transforms if table.exists()],
    )


def _propagate_erasure(
    warehouse: Warehouse, ids: DataFrame, anonymous_messages: DataFrame
) -> list[StoredTable]:
    """Restage the three erased feeds and update the customers' versions and facts. Transactions are not restaged.

    Other customers' staged events are unchanged, so only the retained ``anonymous_messages`` are parsed again.
    """
    batch_id = f"erasure-{uuid4().hex}"
    tables_to_restage = list(filter(warehouse.has_stored, _RESTAGED_TABLES))

    def update_star_schema() -> None:
        revise_customers(warehouse, ids.toDF("id"), batch_id)
        update_facts(warehouse, batch_id)
        warehouse.table("dim_customer").compact()

    def restage(name: str) -> None:
        if name == "stg_app_events":
            other_events = not_matching(
                filter_not_null(warehouse[name], "customer_id"),
                ids,
                ["customer_id"],
                unique=True,
            )
            warehouse.table(name).replace(
                other_events.unionByName(
                    warehouse.using(raw_app_events=anonymous_messages).derive(name)
                )
            )
        else:
            warehouse.refresh(name)

    run_concurrently(
        warehouse.spark,
        [update_star_schema, *(partial(restage, name) for name in tables_to_restage)],
    )
    rewritten_tables = list(map(warehouse.table, [*tables_to_restage, "dim_customer"]))
    if (lossless := warehouse.lossless()).has_stored("dim_customer"):
        refresh_mart(lossless)
        rewritten_tables.append(lossless.table("dim_customer"))
    for flow in FLOWS:
        record_progress(
            warehouse, flow, Progress(get_latest_offsets(warehouse, flow.feeds))
        )
    return rewritten_tables


def profile_personal_data(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the row count, non-null PII count and total amount of each raw, staging and mart table."""

    def profile_table(name: str) -> DataFrame:
        df = warehouse.table(name).read()
        pii_count = sum(
            map(count, set(_PII_COLUMNS) & set(df.columns)), lit(0).cast("long")
        )
        amount_sums = [
            F.sum(column)
            for column in ("amount", "transaction_amount_uah")
            if column in df.columns
        ]
        return df.agg(
            lit(name),
            count("*"),
            pii_count,
            *(amount_sums or [lit(None).cast(MONEY_TYPE)]),
        )

    return materialize(
        reduce(DataFrame.union, map(profile_table, CORE_TABLES)).toDF(
            "table_name", "rows", "personal", "total"
        )
    )


def erasure_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join the before and after profiles to show that PII was removed and monetary totals are unchanged."""
    profiles = {"before": before, "after": after}
    columns = (
        df[name].alias(f"{name}_{suffix}")
        for name in before.columns[1:]
        for suffix, df in profiles.items()
    )
    return before.join(after, "table_name").select("table_name", *columns)
