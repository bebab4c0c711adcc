"""End-to-end tests on three days of synthetic data for two customers, with hand-calculated expected values."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgermart.mart.rules import LOSSLESS_RULES
from ledgermart.plans import trace
from ledgermart.plans.rebuild import denormalize_facts, mart_report, rebuild
from ledgermart.quality.reconciliation import (
    fact_fanout_audit,
    ledger_fact_reconciliation,
)
from ledgermart.warehouse import Warehouse
from tests.support import parse_timestamp, count_rows, write_raw_tables

MONDAY = parse_timestamp("2024-03-04")
TUESDAY = parse_timestamp("2024-03-05")
WEDNESDAY = parse_timestamp("2024-03-06")


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_rates_payload(usd_rate: float) -> str:
    return json.dumps([{"cc": "USD", "rate": usd_rate, "exchangedate": "04.03.2024"}])


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("small"),
        raw_customers=table(
            "id first_name phone_number status _ingested_at",
            ("mira", "Mira", "+1 000", "active", MONDAY),
            ("mira", "Mira", "+1 111", "active", TUESDAY),
            ("mira", "Mira", "+1 111", "dormant", WEDNESDAY),
            ("taras", "Taras", None, "active", MONDAY),
            ("taras", " TARAS", None, "active", TUESDAY),
        ),
        raw_accounts=table(
            "id customer_id account_type _ingested_at",
            ("m1", "taras", "classic", MONDAY),
            ("m1", "mira", "premium", TUESDAY),
            ("t1", "taras", "fop", MONDAY),
        ),
        raw_transactions=table(
            "transaction_id account_id amount currency description mcc transaction_date",
            (
                "book",
                "m1",
                Decimal("-2.5"),
                "usd",
                "Pokupka: Page One, RIVNE",
                "5942",
                "2024-03-05T01:00:00+02:00",
            ),
            (
                "atlas",
                "m1",
                Decimal(-300),
                "UAH",
                "Pokupka: Map House #2",
                "5942",
                "2024-03-06T00:00:00Z",
            ),
            (
                "unrated",
                "t1",
                Decimal(-4),
                "USD",
                "OPLATA: Cloud Nine",
                "0001",
                "2024-03-05T12:00:00Z",
            ),
            (
                "gift",
                "t1",
                Decimal(70),
                "UAH",
                "Perekaz vid Mira",
                "4829",
                "2024-03-04T09:00:00Z",
            ),
            ("early", "t1", Decimal(-5), "UAH", None, None, "2024-03-03T23:59:59Z"),
            ("stray", "gone", Decimal(-1), "UAH", None, None, "2024-03-05T10:00:00Z"),
        ),
        raw_fx_rates=table(
            "rates_payload _request_date _ingested_at",
            (make_rates_payload(41), MONDAY.date(), MONDAY),
            (make_rates_payload(40.1), MONDAY.date(), WEDNESDAY),
        ),
        raw_mcc_codes=table(
            "mcc_code category_description _ingested_at",
            ("5942", "Print", MONDAY),
            ("5942", "Books", TUESDAY),
        ),
    )


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, source, str(tmp_path_factory.mktemp("built")))
    rebuild(warehouse)
    return warehouse


def test_denormalized_facts_have_point_in_time_attributes(built):
    columns = [
        "transaction_id",
        "transaction_amount_uah",
        "first_name",
        "status",
        "merchant_name",
        "category",
    ]
    assert count_rows(denormalize_facts(built), *columns) == Counter(
        [
            ("book", Decimal("-100.25"), "Mira", "ACTIVE", "Page One", "Books"),
            ("atlas", -300, "Mira", "DORMANT", "Map House", "Books"),
            ("unrated", None, "Taras", "ACTIVE", None, None),
            ("gift", 70, "Taras", "ACTIVE", None, None),
        ]
    )


def test_fact_foreign_keys_exist_in_dimensions(built):
    assert {row[0]: tuple(row[1:]) for row in mart_report(built).collect()} == {
        "dim_datetime": (4018, 4018, 3, 0),
        "dim_customer": (4, 4, 4, 0),
        "dim_account": (2, 2, 2, 0),
        "dim_transaction_type": (4, 4, 3, 0),
        "dim_merchant": (3, 3, 3, 0),
        "fact_transactions": (4, 4, 4, 0),
    }


def test_date_dimension_has_calendar_attributes(built):
    leap_day = built["dim_datetime"].where("full_date = '2024-02-29'").first()
    assert tuple(leap_day) == (
        date(2024, 2, 29),
        2024,
        1,
        2,
        "February",
        29,
        "Thursday",
    )


def test_reconciliation_accounts_for_excluded_transactions(spark, source):
    assert count_rows(ledger_fact_reconciliation(spark, source)) == Counter(
        [
            ("loaded", "USD", 2, Decimal("-6.5")),
            ("loaded", "UAH", 2, -230),
            ("before_first_version", "UAH", 1, -5),
            ("unknown_account", "UAH", 1, -1),
        ]
    )


def test_fanout_audit_counts_joined_rows_per_transaction(spark, source):
    joined_row_counts = dict(
        fact_fanout_audit(spark, source)
        .select("transaction_id", "joined_rows")
        .collect()
    )
    assert joined_row_counts == {
        "book": 2 * 2 * 2,
        "atlas": 2 * 2,
        "unrated": 1,
        "gift": 1,
    }


def test_lossless_rules_keep_every_transaction(spark, source):
    warehouse = Warehouse(spark, source, rules=LOSSLESS_RULES)
    assert count_rows(warehouse["dim_customer"], "customer_id") == {
        ("mira",): 2,
        ("taras",): 1,
    }
    assert count_rows(
        warehouse["fact_transactions"],
        "transaction_id",
        "customer_valid_from",
        "merchant_name",
    ) == Counter(
        [
            ("book", MONDAY, "Page One"),
            ("atlas", WEDNESDAY, "Map House"),
            ("unrated", MONDAY, "Cloud Nine"),
            ("gift", MONDAY, None),
            ("early", MONDAY, None),
            ("stray", None, None),
        ]
    )


def test_traces_customer_across_layers(built):
    assert [
        row.status for row in trace.trace_raw_customer(built, "mira").collect()
    ] == ["active", "active", "dormant"]
    assert count_rows(
        trace.trace_staged_customer(built, "mira"), "status", "_ingested_at"
    ) == {("DORMANT", WEDNESDAY): 1}
    versions = [
        tuple(row)[2:] for row in trace.trace_customer_versions(built, "mira").collect()
    ]
    assert versions == [
        ("ACTIVE", MONDAY, WEDNESDAY, False),
        ("DORMANT", WEDNESDAY, None, True),
    ]


def test_traces_transaction_across_layers(built):
    assert trace.trace_raw_transaction(built, "book").first().currency == "usd"
    assert trace.trace_staged_transaction(
        built, "book"
    ).first().transaction_timestamp == parse_timestamp("2024-03-04 23:00")
    assert trace.trace_mart_transaction(built, "book").isEmpty()
    history_df = trace.trace_mart_transaction(built, "book", current_only=False)
    assert count_rows(history_df) == {
        ("book", Decimal("-2.5"), "USD", Decimal("-100.25"), "Mira", "March"): 1
    }


def test_trace_finds_raw_tables_from_separate_target_path(spark, built):
    trace_df = trace.trace_customer(spark, built.target, "mira")
    assert count_rows(trace_df, "layer") == {("raw",): 3, ("staging",): 1, ("mart",): 2}


def test_trace_does_not_require_built_warehouse(spark, source):
    layers = [
        row.layer for row in trace.trace_transaction(spark, source, "atlas").collect()
    ]
    assert layers == ["raw", "staging", "mart"]
    assert trace.trace_transaction(spark, source, "unknown").isEmpty()
    assert trace.trace_customer(spark, source, "unknown").isEmpty()
