"""Tests for the shuffle, parsing and write costs of jobs on large tables, and for the amount of data per task."""

from __future__ import annotations

import re
from datetime import date

import pytest

from ledgermart.mart.balances import compute_daily_balances
from ledgermart.operators.matching import lookup_join
from ledgermart.plans import catalog, erasure
from ledgermart.plans.incremental import load_pending_batches
from ledgermart.session import configure
from ledgermart.sources.tables import StoredTable
from ledgermart.staging import events
from ledgermart.streaming.facts import _deduplicate_new_transactions
from ledgermart.warehouse import CORE_TABLES, Warehouse
from tests.support import (
    parse_timestamp,
    count_rows,
    make_raw_event,
    get_physical_plan,
    settings,
    write_raw_tables,
)


def get_exchange_plans(df):
    """Return the physical plan subtree of each shuffle or broadcast exchange as a string."""
    exchange_plans = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().endswith("Exchange"):
            exchange_plans.append(node.toString())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return exchange_plans


def test_exploded_balance_dates_are_not_broadcast_or_shuffled(spark, tmp_path):
    accounts = [
        {
            "id": "a",
            "currency": "UAH",
            "balance": "10",
            "_ingested_at": parse_timestamp("2024-01-30 12:00"),
        }
    ]
    timestamps = ["2024-01-30 12:00:00", "2024-01-31 00:00:00", "2024-02-02 23:59:59"]
    base_transaction = {"account_id": "a", "currency": "UAH", "amount": 1}
    transactions = [
        {**base_transaction, "transaction_id": timestamp, "transaction_date": timestamp}
        for timestamp in timestamps
    ]
    warehouse = Warehouse(
        spark,
        write_raw_tables(
            tmp_path, raw_accounts=accounts, raw_transactions=transactions
        ),
    )
    balances_df = compute_daily_balances(warehouse, date(2024, 1, 1), date(2024, 2, 3))
    assert not [
        plan
        for plan in get_exchange_plans(balances_df)
        if re.search(r"explode\(sequence\((greatest\()?balance_", plan)
    ]
    expected = {(30, 10): 1, (31, 11): 1, (1, 11): 1, (2, 12): 1, (3, 12): 1}
    assert (
        count_rows(balances_df.selectExpr("day(balance_date)", "closing_balance"))
        == expected
    )


def count_ledger_shuffles(df):
    return sum(
        plan.startswith("Exchange") and "transaction_id#" in plan
        for plan in get_exchange_plans(df)
    )


def build_bank_with_versions(spark, raw_dir, num_versions):
    """Build a warehouse with one account whose owner changes from c1 to c2 on January 3.

    Both customers get a new name on each of the first ``num_versions`` days of the month.
    """
    timestamps = {day: parse_timestamp(f"2024-01-{day:02d}") for day in range(1, 31)}
    customers = [
        {"id": customer_id, "first_name": f"n{day}", "_ingested_at": timestamps[day]}
        for customer_id in ("c1", "c2")
        for day in range(1, num_versions + 1)
    ]
    accounts = [
        {"id": "a", "customer_id": customer_id, "_ingested_at": timestamps[day]}
        for customer_id, day in (("c1", 2), ("c2", 3))
    ]
    transactions = [
        {
            "transaction_id": f"t{day}",
            "account_id": "a",
            "transaction_date": str(timestamps[day]),
        }
        for day in (1, 3, 4)
    ]
    return Warehouse(
        spark,
        write_raw_tables(
            raw_dir,
            raw_customers=customers,
            raw_accounts=accounts,
            raw_transactions=transactions,
        ),
    )


@pytest.mark.parametrize(("versions", "shuffles"), [(4, 1), (30, 2)])
def test_facts_shuffle_transactions_once_unless_customers_have_many_versions(
    spark, tmp_path, versions, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = build_bank_with_versions(spark, tmp_path, versions)[
            "fact_transactions"
        ]
        assert count_ledger_shuffles(facts_df) == shuffles
    actual = count_rows(
        facts_df.selectExpr("transaction_id", "customer_id", "day(customer_valid_from)")
    )
    assert actual == {("t1", "c2", 1): 1, ("t3", "c2", 3): 1, ("t4", "c2", 4): 1}


@pytest.mark.parametrize(("versions", "shuffles"), [(4, 1), (30, 2)])
def test_facts_by_owner_shuffle_transactions_once_unless_customers_have_many_versions(
    spark, tmp_path, versions, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = build_bank_with_versions(spark, tmp_path, versions)[
            "facts_by_owner_at_the_time"
        ]
        assert count_ledger_shuffles(facts_df) == shuffles
    actual = count_rows(
        facts_df.selectExpr(
            "transaction_id",
            "customer_id",
            "day(customer_valid_from)",
            "current_customer_id",
        )
    )
    assert actual == {
        ("t1", "c1", 1, "c2"): 1,
        ("t3", "c2", 3, "c2"): 1,
        ("t4", "c2", 4, "c2"): 1,
    }


def test_streaming_deduplication_shuffles_only_when_duplicates_exist(
    spark, tmp_path, as_if_huge
):
    def make_warehouse(name, *rows):
        transactions = [
            {"transaction_id": transaction_id, "amount": amount}
            for transaction_id, amount in rows
        ]
        return Warehouse.for_writing(
            spark, write_raw_tables(tmp_path / name, raw_transactions=transactions)
        )

    warehouse = make_warehouse("stored", ("t2", 0), ("t2", 0))
    new_df = _deduplicate_new_transactions(
        warehouse, make_warehouse("new", ("t1", 1), ("t3", 3))["raw_transactions"]
    )
    assert not get_exchange_plans(new_df) and new_df.count() == 2
    mixed_warehouse = make_warehouse(
        "mixed", ("t1", 1), ("t2", 2), ("t3", 4), ("t3", 3), (None, 6), (None, 5)
    )
    deduplicated_df = _deduplicate_new_transactions(
        warehouse, mixed_warehouse["raw_transactions"]
    )
    assert count_rows(deduplicated_df, "transaction_id", "amount") == {
        ("t1", 1): 1,
        ("t3", 3): 1,
        (None, 5): 1,
    }


def test_column_profile_does_not_cast_numbers_or_timestamps_to_string(
    spark, monkeypatch
):
    df = spark.range(6).selectExpr(
        "id", "nullif(id % 3, 0) AS rest", "timestamp_micros(id % 2) AS time"
    )
    monkeypatch.setattr(spark, "table", lambda name: df)
    profile_df = catalog.profile_columns(spark).drop("layer", "table_name")
    assert " as string)" not in get_physical_plan(profile_df)
    assert count_rows(profile_df) == dict.fromkeys(
        [("id", 6, 0, 6), ("rest", 6, 2, 2), ("time", 6, 0, 2)], len(CORE_TABLES)
    )


def test_stored_table_is_much_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "concat('tx', 1000000000 + id) AS transaction_id"
    )
    df.write.parquet(f"{tmp_path}/plain")
    StoredTable(spark, f"{tmp_path}/stored").replace(df)
    plain_size, stored_size = (
        next((tmp_path / name).rglob("*.parquet")).stat().st_size
        for name in ("plain", "stored")
    )
    assert stored_size < 0.6 * plain_size


def test_erasure_parses_other_customers_messages_only_once(
    spark, tmp_path, monkeypatch
):
    # The two malformed messages are synthetic.
    messages = [{"event_payload": '{"c1"'}, {"event_payload": '{"c2"'}]
    messages += [
        make_raw_event(f"e{i}", "user_login", "2024-01-01 00:00:00", f"c{i}")
        for i in range(4)
    ]
    warehouse = Warehouse.for_writing(
        spark, write_raw_tables(tmp_path, raw_app_events=messages)
    )
    load_pending_batches(warehouse)
    parsed_row_counts = []
    original_flatten = events.flatten_json

    def count_and_flatten(df, *args):
        parsed_row_counts.append(df.count())
        return original_flatten(df, *args)

    monkeypatch.setattr(events, "flatten_json", count_and_flatten)
    erasure.erase_customers(warehouse, "c1")
    assert sum(parsed_row_counts) == len(messages) + 1
    assert count_rows(warehouse["stg_app_events"], "customer_id") == {
        ("c0",): 1,
        ("c2",): 1,
        ("c3",): 1,
        (None,): 1,
    }


def test_small_range_scan_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    configure(session).range(0, 1600, 1, 16).write.parquet(f"{tmp_path}/rows")
    filtered_df = session.read.parquet(f"{tmp_path}/rows").where("id < 800")
    assert len(count_rows(filtered_df.selectExpr("spark_partition_id()"))) > 1


def test_configure_preserves_user_set_max_partition_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert configure(session).conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_skew_join_splits_hot_key_well_below_task_memory_limit(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 800_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha2(string(id), 512) AS text"
    )
    lookup_df = session.range(1000).selectExpr("id AS key", "id")
    aggregated_df = lookup_join(skewed_df, lookup_df, ["key"]).selectExpr(
        "max(text)", "max(id)"
    )
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)
