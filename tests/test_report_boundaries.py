"""Boundary tests for report time windows and thresholds, using small hand-verified synthetic datasets."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from ledgermart.network.identities import linked_customers, merchant_resolution
from ledgermart.quality.reconciliation import balance_reconciliation
from ledgermart.reports.accounts import account_running_totals
from ledgermart.reports.app_use import app_active_customers, app_sessions
from ledgermart.reports.payments import duplicate_charges, refund_matching
from ledgermart.reports.risk import new_device_transfers, spend_outliers
from tests.support import parse_timestamp, count_rows, make_raw_event, write_raw_tables

START_TIME = parse_timestamp("2024-03-01")


def format_time_after_start(**offset) -> str:
    return str(START_TIME + timedelta(**offset))


def make_transaction(
    transaction_id: str, amount: int, timestamp: str, description: str = "Pokupka: Shop"
) -> dict:
    common_fields = {"account_id": "a", "currency": "UAH", "mcc": "1234"}
    return {
        **common_fields,
        "transaction_id": transaction_id,
        "amount": amount,
        "transaction_date": timestamp,
        "description": description,
    }


@pytest.fixture
def bank(tmp_path):
    def write_dataset(*transactions, **tables):
        accounts = [{"id": "a", "customer_id": "c1"}]
        return write_raw_tables(
            tmp_path,
            **{"raw_transactions": transactions, "raw_accounts": accounts, **tables},
        )

    return write_dataset


def test_outflow_window_includes_timestamp_ties_and_expires_at_exactly_24h(spark, bank):
    source = bank(
        make_transaction("a", -1, format_time_after_start()),
        make_transaction("b", -2, format_time_after_start()),
        make_transaction("c", 10, format_time_after_start(days=1, microseconds=-1)),
        make_transaction("d", -4, format_time_after_start(days=1)),
    )
    running_totals = count_rows(
        account_running_totals(spark, source), "line_no", "running_total", "outflow_24h"
    )
    assert sorted(running_totals) == [(1, -1, 3), (2, -3, 3), (3, 7, 3), (4, 3, 4)]


def test_duplicate_window_is_measured_from_previous_charge(spark, bank):
    source = bank(
        *(
            make_transaction(
                f"t{seconds}", -5, format_time_after_start(seconds=seconds)
            )
            for seconds in (0, 10, 20, 31)
        )
    )
    duplicates_df = duplicate_charges(spark, source, within=timedelta(seconds=10))
    assert sorted(
        count_rows(duplicates_df, "previous_transaction_id", "transaction_id")
    ) == [("t0", "t10"), ("t10", "t20")]


def test_refund_matching_skips_smaller_charges_and_respects_window(spark, bank):
    source = bank(
        make_transaction(
            "large", -50, format_time_after_start(), "Oplata: SHOP #2, LVIV"
        ),
        make_transaction("small", -5, format_time_after_start(days=1)),
        make_transaction(
            "partial", 5, format_time_after_start(days=1), "Povernennya: Shop"
        ),
        make_transaction(
            "just in time", 20, format_time_after_start(days=7), "POVERNENNYA: shop"
        ),
        make_transaction(
            "too late",
            20,
            format_time_after_start(days=7, microseconds=1),
            "Povernennya: Shop",
        ),
    )
    matches_df = refund_matching(spark, source, within=timedelta(days=7)).select(
        "refund_id", "charge_id"
    )
    assert dict(matches_df.collect()) == {
        "partial": "small",
        "just in time": "large",
        "too late": None,
    }


def test_outlier_requires_min_history_and_spend_above_threshold(spark, bank):
    source = bank(
        *(
            make_transaction(f"t{n}", -spend, format_time_after_start(days=n))
            for n, spend in enumerate([1, 9, 15, 37])
        )
    )
    outliers_df = spend_outliers(spark, source, history=2, min_history=2, factor=3)
    assert count_rows(
        outliers_df, "transaction_id", "history_count", "history_mean_uah"
    ) == {("t3", 2, 12.0): 1}


def test_balance_period_excludes_start_and_includes_end(spark, bank):
    balance_snapshots = [
        {
            "id": "a",
            "currency": "uah",
            "balance": balance,
            "_ingested_at": parse_timestamp(format_time_after_start(days=day)),
        }
        for day, balance in enumerate(["100", "unknown", "90.000000001"])
    ]
    source = bank(
        make_transaction("before", -1, format_time_after_start()),
        make_transaction("within", -10, format_time_after_start(days=2)),
        raw_accounts=balance_snapshots,
    )
    (period,) = balance_reconciliation(spark, source).collect()
    assert (period.ledger_change, f"{period.difference:f}") == (-10, "0.000000001")


def test_transfer_is_attributed_to_every_new_device_except_the_first(spark, bank):
    login_minute_by_device = {"first": 0, "second": 1, "third": 6}
    logins = [
        make_raw_event(
            device, "user_login", format_time_after_start(minutes=minute), device=device
        )
        for device, minute in login_minute_by_device.items()
    ]
    transfers = (
        make_transaction(
            f"t{minute}",
            -minute,
            format_time_after_start(minutes=minute),
            "Perekaz na kartu",
        )
        for minute in (6, 7)
    )
    result_df = new_device_transfers(
        spark, bank(*transfers, raw_app_events=logins), within=timedelta(minutes=5)
    )
    assert count_rows(result_df, "device", "transfer_count", "sent_uah") == Counter(
        [("second", 1, 6), ("third", 2, 13)]
    )


def test_gap_equal_to_timeout_continues_session(spark, bank):
    clicks = [
        make_raw_event(
            f"e{seconds}", "feature_click", format_time_after_start(seconds=seconds)
        )
        for seconds in (0, 60, 60, 121)
    ]
    sessions_df = app_sessions(
        spark, bank(raw_app_events=clicks), timeout=timedelta(minutes=1)
    )
    assert sorted(count_rows(sessions_df, "session_start", "event_count")) == [
        (START_TIME, 2),
        (parse_timestamp(format_time_after_start(seconds=121)), 1),
    ]


def test_activity_windows_include_events_before_report_start(spark, bank):
    source = bank(
        raw_app_events=[make_raw_event("e", "user_login", format_time_after_start())]
    )
    activity_df = app_active_customers(
        spark, source, date(2024, 3, 28), date(2024, 3, 29)
    )
    assert sorted(count_rows(activity_df)) == [
        (date(2024, 3, 28), 0, 0, 1),
        (date(2024, 3, 29), 0, 0, 0),
    ]


def test_customer_linking_is_transitive_and_ignores_widely_shared_ips(spark, bank):
    phone_by_customer = {
        "a": "+999 000 0001",
        "b": "9990000001",
        "c": "12345",
        "d": "12345",
    }
    customers_by_ip = {"192.0.2.1": "bc", "192.0.2.99": "acd"}
    source = bank(
        raw_customers=[
            {"id": customer_id, "phone_number": phone}
            for customer_id, phone in phone_by_customer.items()
        ],
        raw_app_events=[
            make_raw_event(
                customer_id + ip_address,
                "user_login",
                format_time_after_start(),
                customer_id,
                ipAddress=ip_address,
            )
            for ip_address, customer_ids in customers_by_ip.items()
            for customer_id in customer_ids
        ],
    )
    linked_df = linked_customers(spark, source, max_holders=2)
    assert sorted(count_rows(linked_df)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
    ]


def test_merchant_resolution_matches_typo_at_any_position_given_min_name_length(
    spark, bank
):
    base_name, long_name = "abcdefghi", "klmno" * 400
    typos = [
        base_name[:i] + letter + base_name[i + skip :]
        for i in range(9)
        for letter, skip in (("ю", 0), ("ю", 1), ("", 1))
    ]
    name_pairs = [(base_name, typo) for typo in typos] + [
        (long_name, long_name[:-1] + "z"),
        ("abcdefgh", "abcdefg"),
    ]
    transactions = [
        {
            **make_transaction(f"{mcc} {name}", -1, format_time_after_start(), name),
            "mcc": str(mcc),
        }
        for mcc, pair in enumerate(name_pairs)
        for name in pair
    ]
    group_sizes = dict(
        merchant_resolution(spark, bank(*transactions))
        .select("mcc", "group_size")
        .collect()
    )
    assert [group_sizes[str(mcc)] for mcc in range(len(name_pairs))] == [2] * 28 + [1]
