"""Tests for customer data erasure. All names, numbers and messages are synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgermart.plans.erasure import (
    erase_customers,
    erasure_report,
    profile_personal_data,
)
from ledgermart.plans.rebuild import rebuild
from ledgermart.sources.schemas import APP_EVENTS, CUSTOMERS
from ledgermart.staging.jobs import route_loads_by_validity
from ledgermart.streaming.runner import read_feed_stream
from ledgermart.streaming.staging import start_customer_state
from ledgermart.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    assert_matches_full_rebuild,
    parse_timestamp,
    count_rows,
    interrupted_before_publishing,
    make_raw_event,
    write_raw_tables,
    write_raw_file,
)

CUSTOMER_CDC_RECORDS = [
    {
        "id": "c1",
        "first_name": "Secret",
        "last_name": "Secret One",
        "phone_number": "555777",
    },
    {
        "id": "c1",
        "first_name": "Secret",
        "last_name": "Secret Two",
        "_ingested_at": parse_timestamp("2024-02-01"),
    },
    {"id": "c10", "first_name": "Stays"},
]
RETAINED_EVENTS = [
    make_raw_event(
        "e2",
        "p2p_transfer_received",
        "2024-03-01 00:00:00",
        customer="c10",
        fromName="c1",
    ),
    {"event_payload": '{"customerId": "c10", "cut'},
    {"event_payload": 'c1" and "c1'},
    {"event_payload": None},
]


@pytest.fixture
def warehouse(spark, tmp_path):
    events_to_erase = [
        make_raw_event(
            "e1", "user_login", "secret time", landed="2024-03-01", device="secret"
        )
    ]
    exports_dir = write_raw_tables(
        tmp_path / "exports",
        raw_customers=CUSTOMER_CDC_RECORDS,
        raw_accounts=[
            {"id": "a", "customer_id": "c1", "account_number": "secret"},
            {"id": "b", "account_number": "1"},
        ],
        raw_transactions=[
            dict(
                transaction_id="t",
                account_id="a",
                amount=5,
                currency="UAH",
                transaction_date="2024-03-01 00:00:00",
            )
        ],
        raw_app_events=[
            *events_to_erase,
            {"event_payload": '{"device": "secret", "customerId": "c1", "cut'},
            *RETAINED_EVENTS,
        ],
    )
    test_warehouse = Warehouse(spark, exports_dir, f"{tmp_path}/built")
    test_warehouse.raw.create()
    rebuild(test_warehouse)
    return test_warehouse


def find_files_with_pii(root_dir: str) -> list[Path]:
    files = Path(root_dir).rglob("*.parquet")
    contents = (
        (file, str(pq.ParquetFile(file).read().to_pylist()).lower()) for file in files
    )
    return [
        file
        for file, content in contents
        if "secret" in content or "'555777'" in content
    ]


def test_erasure_removes_pii_from_all_warehouse_files_and_preserves_amounts(
    spark, warehouse, tmp_path
):
    for name in ("unique_app_events", "unidentified_messages", "rejected_values"):
        warehouse.refresh(name)
    route_loads_by_validity(warehouse)
    warehouse.raw.quarantine(APP_EVENTS).append(warehouse["raw_app_events"])
    write_raw_file(
        tmp_path / "changes" / "1.parquet", CUSTOMERS.table, CUSTOMER_CDC_RECORDS
    )
    start_customer_state(
        warehouse, read_feed_stream(spark, f"{tmp_path}/changes", CUSTOMERS)
    ).awaitTermination()
    profile_before = profile_personal_data(warehouse)

    assert erase_customers(warehouse, ["c1", "nobody"]) == []
    assert (
        find_files_with_pii(warehouse.target) == []
        and len(find_files_with_pii(warehouse.source)) == 3
    )
    assert_matches_full_rebuild(warehouse)
    assert count_rows(warehouse["raw_app_events"], "event_payload") == {
        (row["event_payload"],): 1 for row in RETAINED_EVENTS
    }
    report = {
        row[0]: row[1:]
        for row in count_rows(
            erasure_report(profile_before, profile_personal_data(warehouse))
        )
    }
    assert report["raw_customers"] == (3, 3, 6, 1, None, None)
    assert report["stg_accounts"] == (2, 2, 2, 1, None, None)
    assert report["dim_customer"] == (3, 2, 5, 1, None, None)
    assert report["fact_transactions"] == (1, 1, 0, 0, 5, 5)


def test_retry_completes_interrupted_erasure_and_reports_stale_files_without_deleting_them(
    warehouse, monkeypatch
):
    with interrupted_before_publishing("raw/raw_accounts"), pytest.raises(
        SimulatedJobFailure
    ):
        erase_customers(warehouse, "c1")
    monkeypatch.setattr("ledgermart.runtime.files._THIS_RUN", "alaterrun")
    stale_dirs = [urlparse(uri).path for uri in erase_customers(warehouse, "c1")]
    assert_matches_full_rebuild(warehouse)
    remaining_pii_files = find_files_with_pii(warehouse.target)
    assert remaining_pii_files and all(
        any(map(file.is_relative_to, stale_dirs)) for file in remaining_pii_files
    )
