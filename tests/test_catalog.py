"""Tests that published SQL views stay in sync with their underlying tables."""

from __future__ import annotations

from ledgermart.plans.catalog import profile_columns, publish_views
from ledgermart.plans.incremental import load_batch
from ledgermart.plans.inventory import count_rows_by_day
from ledgermart.sources.schemas import FEEDS
from ledgermart.warehouse import CORE_TABLES, UNRESOLVED_TABLE, Warehouse, layer_of
from tests.support import parse_timestamp, count_rows, make_raw_event, write_raw_tables


def test_views_published_before_first_build_reflect_later_loads(spark, tmp_path):
    def load_tables(batch_id, **tables):
        source_warehouse = Warehouse(
            spark, write_raw_tables(tmp_path / batch_id, **tables)
        )
        load_batch(
            Warehouse(spark, warehouse_dir),
            {feed: source_warehouse[feed] for feed in FEEDS},
            batch_id,
        )

    def make_transaction(transaction_id, account_id, timestamp):
        return {
            "transaction_id": transaction_id,
            "account_id": account_id,
            "amount": 3,
            "currency": "UAH",
            "transaction_date": timestamp,
        }

    warehouse_dir = f"{tmp_path}/the bank's"
    event_time = "2024-01-02 00:00:00"
    assert publish_views(Warehouse(spark, warehouse_dir), "named_") == []
    load_tables(
        "first",
        raw_customers=[{"id": "c1", "first_name": ""}, {"id": "c2"}, {"id": "c2"}],
        raw_accounts=[
            {"id": "a", "customer_id": "c1"},
            {"id": "b", "customer_id": "c1"},
        ],
        raw_transactions=[
            make_transaction("moves", "a", event_time),
            make_transaction("goes", "b", event_time),
            make_transaction("untimed", "b", None),
        ],
        raw_app_events=[
            make_raw_event("e", "user_login", event_time),
            {"event_payload": "{}"},
        ],
    )
    new_owners = {"a": "c2", "b": "nobody"}
    updated_at = parse_timestamp("2024-02-01")
    load_tables(
        "second",
        raw_accounts=[
            {"id": a, "customer_id": c, "_ingested_at": updated_at}
            for a, c in new_owners.items()
        ],
    )

    warehouse = Warehouse(spark, warehouse_dir)
    for name in (*CORE_TABLES, UNRESOLVED_TABLE):
        assert count_rows(spark.table(f"named_{layer_of(name)}.{name}")) == count_rows(
            warehouse.table(name).read()
        ), name
    facts_df = spark.sql(
        "SELECT transaction_id, customer_id FROM named_mart.fact_transactions"
    )
    assert count_rows(facts_df) == {("moves", "c2"): 1}

    profile = {row[:3]: row[3:] for row in count_rows(profile_columns(spark, "named_"))}
    assert profile["raw", "raw_customers", "id"] == (3, 0, 2)
    assert profile["raw", "raw_customers", "first_name"] == (3, 2, 1)
    assert profile["staging", "stg_app_events", "details_payload"] == (2, 1, None)
    assert profile["mart", "dim_merchant", "category"] == (0, 0, 0)

    daily_stats = {row[:2]: row[2:] for row in count_rows(count_rows_by_day(warehouse))}
    assert daily_stats["fact_transactions", parse_timestamp(event_time).date()] == (
        1,
        3,
        1,
    )
    assert (
        daily_stats["stg_accounts", parse_timestamp("2024-02-01").date()]
        == daily_stats["dim_account", None]
        == (2, None, None)
    )
