"""Streaming jobs must match batch results regardless of micro-batch boundaries, input order, failures and replays."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgermart.plans.inventory import count_streamed_rows_by_day
from ledgermart.plans.rebuild import rebuild
from ledgermart.sources.schemas import FEEDS
from ledgermart.staging.events import DETAIL_FIELDS, parse_messages
from ledgermart.streaming.counts import (
    hourly_counts_table,
    mistimed_messages_table,
    start_event_counts,
)
from ledgermart.streaming.facts import start_archiving, start_fact_loading
from ledgermart.streaming.logins import login_alerts_table, start_login_alerts
from ledgermart.streaming.runner import read_feed_stream
from ledgermart.streaming.staging import (
    current_customers,
    start_customer_state,
    start_event_staging,
)
from ledgermart.streaming.transfers import (
    start_transfer_confirmation,
    transfer_confirmations,
)
from ledgermart.warehouse import UNRESOLVED_TABLE, Warehouse
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    assert_matches_full_rebuild,
    parse_timestamp,
    count_rows,
    interrupted_before_publishing,
    make_raw_event,
    write_raw_tables,
    write_raw_file,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def batch(spark, awkward_bank):
    return Warehouse(spark, awkward_bank)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that writes one file to each given feed and runs the job until all input is processed."""

    def write_and_process(start_query, file_index, **tables):
        for name, rows in tables.items():
            write_raw_file(tmp_path / name / f"{file_index}.parquet", name, rows)
        streams = (
            read_feed_stream(warehouse.spark, f"{tmp_path}/{name}", FEEDS[name])
            for name in tables
        )
        start_query(warehouse, *streams).awaitTermination()

    return write_and_process


@pytest.fixture
def stream_awkward_bank(deliver):
    """Return a function that streams the edge-case dataset in three shuffled batches.

    The second batch fails before publishing to ``failing_table`` and is then replayed.
    """

    def run_stream(start_query, *feeds, failing_table):
        tables = generate_edge_case_tables(seed=1)
        shuffled_tables = {
            name: Random(0).sample(tables[name], len(tables[name])) for name in feeds
        }
        for batch_index in range(3):
            batch_tables = {
                name: rows[batch_index::3] for name, rows in shuffled_tables.items()
            }
            if batch_index == 1:
                with interrupted_before_publishing(failing_table), pytest.raises(
                    StreamingQueryException
                ):
                    deliver(start_query, batch_index, **batch_tables)
            deliver(start_query, batch_index, **batch_tables)

    return run_stream


def test_events_are_staged_exactly_once(warehouse, batch, stream_awkward_bank):
    stream_awkward_bank(
        start_event_staging, "raw_app_events", failing_table="unique_app_events"
    )
    for name in ("raw_app_events", "stg_app_events", "unique_app_events"):
        assert count_rows(warehouse.table(name).read()) == count_rows(batch[name])
    unidentified_df = warehouse.table("unidentified_messages").read()
    assert (
        unidentified_df.count()
        == batch["stg_app_events"].where("event_id IS NULL").count()
    )


def test_customer_tie_breaking_is_consistent_across_batches(
    warehouse, batch, stream_awkward_bank
):
    stream_awkward_bank(
        start_customer_state, "raw_customers", failing_table="current_customers"
    )
    assert count_rows(current_customers(warehouse)) == count_rows(
        batch["stg_customers"]
    )


def test_every_transaction_is_loaded_as_fact_or_unresolved(
    warehouse, batch, stream_awkward_bank
):
    static_tables = ("raw_customers", "raw_accounts", "raw_fx_rates", "raw_mcc_codes")
    warehouse.raw.append_batch({name: batch[name] for name in static_tables}, "static")
    stream_awkward_bank(
        start_fact_loading, "raw_transactions", failing_table="unresolved_transactions"
    )
    for name in (
        "stg_transactions",
        "fact_transactions",
        UNRESOLVED_TABLE,
        "dim_merchant",
        "dim_transaction_type",
    ):
        assert count_rows(warehouse.table(name).read()) == count_rows(batch[name])
    output_id_counts = count_rows(
        warehouse["fact_transactions"], "transaction_id"
    ) + count_rows(warehouse[UNRESOLVED_TABLE], "transaction_id")
    assert output_id_counts == count_rows(batch["raw_transactions"], "transaction_id")


def test_streaming_into_built_warehouse_deduplicates_ids_and_survives_rebuild(
    spark, tmp_path
):
    def make_payments(*transaction_ids):
        common_fields = {
            "account_id": "a",
            "amount": 2,
            "currency": "UAH",
            "transaction_date": "2024-01-02 00:00:00",
        }
        return [
            {"transaction_id": transaction_id, **common_fields}
            for transaction_id in transaction_ids
        ]

    reference_tables = {
        "raw_customers": [{"id": "c"}],
        "raw_accounts": [{"id": "a", "customer_id": "c"}],
    }
    source_path = write_raw_tables(
        tmp_path / "exports", raw_transactions=make_payments("t1"), **reference_tables
    )
    warehouse = Warehouse(spark, source_path, f"{tmp_path}/built")
    rebuild(warehouse)
    login_event = make_raw_event("e", "user_login", "2024-01-01 00:00:00")
    feeds = {
        "raw_transactions": make_payments("t1", "t2", "t2"),
        "raw_app_events": [login_event, {"event_payload": None}],
    }
    for file_index in range(2):
        for name, rows in feeds.items():
            write_raw_file(tmp_path / name / f"{file_index}.parquet", name, rows)
        streams = (
            read_feed_stream(spark, f"{tmp_path}/{name}", FEEDS[name]) for name in feeds
        )
        start_archiving(warehouse, *streams).awaitTermination()

    assert_matches_full_rebuild(warehouse)
    rebuild(Warehouse(spark, warehouse.target))
    day = parse_timestamp("2024-01-01").date()
    assert count_rows(count_streamed_rows_by_day(warehouse)) == {
        ("transactions", day, 2, 2, 2, 4): 1,
        ("app_events", day, 4, 4, 0, 0): 1,
    }


def test_counts_on_time_messages_and_quarantines_the_rest(
    warehouse, batch, stream_awkward_bank
):
    stream_awkward_bank(
        start_event_counts, "raw_app_events", failing_table="hourly_event_counts"
    )
    events = batch["stg_app_events"].collect()
    times_by_hour_and_type = defaultdict(list)
    for event in events:
        event_time = event.event_timestamp
        if event_time and timedelta(
            minutes=-5
        ) <= event._ingested_at - event_time <= timedelta(hours=24):
            times_by_hour_and_type[
                event_time.replace(minute=0, second=0, microsecond=0), event.event_type
            ].append(event_time)
    expected = Counter(
        (*key, len(times), max(times)) for key, times in times_by_hour_and_type.items()
    )
    assert count_rows(hourly_counts_table(warehouse).read()) == expected
    assert mistimed_messages_table(warehouse).read().count() == len(events) - sum(
        map(len, times_by_hour_and_type.values())
    )


def test_transfer_events_match_transactions_in_any_arrival_order(
    warehouse, batch, stream_awkward_bank
):
    feeds = "raw_app_events", "raw_transactions"
    stream_awkward_bank(
        start_transfer_confirmation, *feeds, failing_table="transfer_confirmations"
    )
    transfer_events_df = parse_messages(batch["raw_app_events"], DETAIL_FIELDS).where(
        "event_type = 'p2p_transfer_success'"
    )
    transfers_df = transfer_events_df.selectExpr(
        "event_id", "event_timestamp", "from_account", "amount", "upper(currency)"
    ).dropna()
    transactions = (
        batch["stg_transactions"]
        .dropna(subset=["amount", "transaction_timestamp"])
        .collect()
    )
    expected = []
    for transfer in count_rows(transfers_df):
        matches = [
            (row.transaction_id, row.transaction_timestamp)
            for row in transactions
            if (row.account_id, -row.amount, row.currency_code) == transfer[2:]
            and abs(row.transaction_timestamp - transfer[1]) <= timedelta(seconds=60)
        ]
        expected += [transfer + match for match in matches or [(None, None)]]
    assert {row[-1] is None for row in expected} == {True, False}
    assert count_rows(transfer_confirmations(warehouse).read()) == Counter(expected)


def test_login_alerts_match_sessionized_failed_logins(
    warehouse, batch, stream_awkward_bank, as_if_huge
):
    stream_awkward_bank(
        start_login_alerts, "raw_app_events", failing_table="failed_login_runs"
    )
    failed_logins_df = batch["stg_app_events"].where("event_type = 'login_failed'")
    sessions = []
    for customer_id, event_time, _ in sorted(
        count_rows(
            failed_logins_df.select(
                "customer_id", "event_timestamp", "event_id"
            ).dropna()
        )
    ):
        if (
            sessions
            and sessions[-1][0] == customer_id
            and event_time - sessions[-1][2] <= timedelta(minutes=5)
        ):
            sessions[-1] = (
                customer_id,
                sessions[-1][1],
                event_time,
                sessions[-1][3] + 1,
            )
        else:
            sessions.append((customer_id, event_time, event_time, 1))
    expected_alerts = Counter(session for session in sessions if session[3] >= 5)
    assert (
        expected_alerts
        and count_rows(login_alerts_table(warehouse).read()) == expected_alerts
    )


def test_late_failed_login_merges_two_alerts(warehouse, deliver):
    def make_failed_logins(*minutes):
        return [
            make_raw_event(
                f"e{minute}", "login_failed", f"2024-01-01 10:{minute:02d}:00"
            )
            for minute in minutes
        ]

    deliver(
        start_login_alerts,
        0,
        raw_app_events=make_failed_logins(0, 1, 2, 3, 4, 14, 15, 16, 17, 18, 30),
    )
    assert login_alerts_table(warehouse).read().count() == 2
    deliver(start_login_alerts, 1, raw_app_events=make_failed_logins(9, 9, 4))
    assert count_rows(login_alerts_table(warehouse).read()) == {
        (
            "c1",
            parse_timestamp("2024-01-01 10:00"),
            parse_timestamp("2024-01-01 10:18"),
            11,
        ): 1
    }
