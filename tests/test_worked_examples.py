"""Test each job on small synthetic inputs covering ties, nulls and boundaries, with hand-calculated results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from ledgermart.cli import JOBS
from tests.support import (
    parse_timestamp,
    count_rows,
    make_raw_event,
    run_ahead,
    write_raw_tables,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    options: dict = {}
    view: Callable[[DataFrame], DataFrame] = lambda df: df


def time(day: str) -> str:
    """Expand ``MM-DD`` or ``MM-DD hh:mm:ss`` into a full timestamp string in 2024."""
    return f"2024-{day}" if " " in day else f"2024-{day} 00:00:00"


def parse_day_timestamp(day: str):
    return parse_timestamp(time(day))


def make_cdc_record(record_id: str, landed: str = "01-01", **fields) -> dict:
    return {"id": record_id, "_ingested_at": parse_day_timestamp(landed), **fields}


def make_transaction(
    transaction_id: str,
    amount: int | None,
    day: str | None,
    account_id: str | None = "a1",
    shop: str = "Shop",
    **overrides,
) -> dict:
    defaults = {
        "currency": "UAH",
        "mcc": "1111",
        "description": f"Pokupka: {shop}",
        "transaction_date": day and time(day),
    }
    return {
        **defaults,
        "transaction_id": transaction_id,
        "account_id": account_id,
        "amount": amount,
        **overrides,
    }


def make_app_event(
    event_id: str, event_type: str, day: str, customer_id: str | None = "c1", **details
) -> dict:
    return make_raw_event(event_id, event_type, time(day), customer_id, **details)


def rate(
    day: str, value: object, currency: str = "USD", landed: str | None = None
) -> dict:
    payload = f'[{{"cc": "{currency}", "rate": {value}}}]'
    return {
        "rates_payload": payload,
        "_request_date": parse_day_timestamp(day).date(),
        "_ingested_at": parse_day_timestamp(landed or day),
    }


def make_bank_tables(
    *transactions: dict, **tables: list[dict]
) -> dict[str, list[dict]]:
    """Build raw tables, defaulting to customers c1 to c3, their accounts a1 to a3, and the categories Food and Fuel."""
    mcc_categories = {"1111": "Food", "2222": "Fuel"}
    defaults = {
        "customers": [make_cdc_record(f"c{number}") for number in (1, 2, 3)],
        "accounts": [
            make_cdc_record(f"a{number}", customer_id=f"c{number}")
            for number in (1, 2, 3)
        ],
        "mcc_codes": [
            {"mcc_code": code, "category_description": category}
            for code, category in mcc_categories.items()
        ],
        "transactions": list(transactions),
    }
    return {f"raw_{name}": rows for name, rows in (defaults | tables).items()}


def make_purchases_on_days(day_offsets: list[int], account_id: str) -> list[dict]:
    """Build one purchase per day offset from January 1, with amounts -1, -2, -3 and so on."""
    return [
        make_transaction(
            f"{account_id}{i}", -i, f"{JAN + timedelta(offset):%m-%d}", account_id
        )
        for i, offset in enumerate(day_offsets, 1)
    ]


EXAMPLES = {
    "app_events_unique": Example(
        make_bank_tables(
            app_events=[
                {"event_payload": f'{{"eventId": {json_value}}}'}
                for json_value in ("1.50", "1.5", '"1.5"', "[1]")
            ]
        ),
        [("1.50",), ("1.5",)],
        view=lambda df: df.select("event_id"),
    ),
    "app_event_details": Example(
        make_bank_tables(
            app_events=[
                make_app_event(
                    "typed",
                    "x",
                    "02-01",
                    success=False,
                    amount="1.25",
                    toCard=4000,
                    selectedCategories=["a", "a"],
                ),
                make_app_event("typed", "x", "02-02", success=True),
                make_app_event(
                    "mistyped",
                    "x",
                    "02-01",
                    success="true",
                    amount="1e3",
                    toCard={},
                    selectedCategories="a",
                ),
                {
                    "event_payload": '{"eventId":"exact","details":{"amount":1234567890123456.789e0,"toCard":1.50}}'
                },
                {
                    "event_payload": '{"eventId": "no object", "details": [{"amount": 1}]}'
                },
            ]
        ),
        [
            ("typed", False, Decimal("1.25"), "4000", 2),
            ("mistyped", None, None, None, None),
            ("exact", None, Decimal("1234567890123456.789"), "1.50", None),
            ("no object", None, None, None, None),
        ],
        view=lambda df: df.select(
            "event_id", "success", "amount", "to_card", "category_count"
        ),
    ),
    "staging_rejects": Example(
        make_bank_tables(
            app_events=[
                make_app_event("long", "x", "02-01", text="x" * size)
                for size in (17_000_000, 21_000_000)
            ]
        ),
        [("event_payload", 21)],
        view=lambda df: df.selectExpr("field_name", "length(raw_value) DIV 1000000"),
    ),
    "dim_account_history": Example(
        make_bank_tables(
            accounts=[
                make_cdc_record(
                    "a", "01-01", currency="usd", credit_limit="10", balance="1"
                ),
                make_cdc_record(
                    "a", "01-02", currency="USD", credit_limit="10.00", balance="2"
                ),
                make_cdc_record("a", "01-03", currency="USD"),
                make_cdc_record("a", "01-04", currency="USD", credit_limit="10"),
                make_cdc_record("a", "01-04", currency="EUR", credit_limit="99"),
            ]
        ),
        [
            (
                "a",
                None,
                None,
                "USD",
                10,
                parse_day_timestamp("01-01"),
                parse_day_timestamp("01-03"),
                False,
            ),
            (
                "a",
                None,
                None,
                "USD",
                None,
                parse_day_timestamp("01-03"),
                parse_day_timestamp("01-04"),
                False,
            ),
            ("a", None, None, "USD", 10, parse_day_timestamp("01-04"), None, True),
        ],
    ),
    "customer_field_changes": Example(
        make_bank_tables(
            customers=[
                make_cdc_record(
                    "c",
                    "01-01",
                    first_name="ada",
                    phone_number="+1 23",
                    registration_date="2023-05-06",
                ),
                make_cdc_record(
                    "c",
                    "01-02",
                    first_name=" ADA",
                    phone_number="1-23",
                    registration_date="2023-05-06",
                ),
                make_cdc_record(
                    "c",
                    "01-03",
                    first_name="Ada",
                    last_name="",
                    phone_number="124",
                    registration_date="2023-02-30",
                ),
            ]
        ),
        [
            ("c", parse_day_timestamp("01-03"), "last_name", None, ""),
            ("c", parse_day_timestamp("01-03"), "phone_number", "123", "124"),
            (
                "c",
                parse_day_timestamp("01-03"),
                "registration_date",
                "2023-05-06",
                None,
            ),
        ],
    ),
    "customer_base_by_month": Example(
        make_bank_tables(
            customers=[
                make_cdc_record("old", "01-15", status="A"),
                make_cdc_record("old", "02-29 23:59:59", status="B"),
                make_cdc_record("old", "04-01", status="C"),
                make_cdc_record("blank", "01-15"),
                make_cdc_record("new", "03-01"),
            ]
        ),
        [(FEB, False, "A", "B", 1), (FEB, False, None, None, 1)]
        + [
            (MAR, False, "B", "B", 1),
            (MAR, False, None, None, 1),
            (MAR, True, None, None, 1),
        ],
        {"first_month": FEB, "last_month": MAR},
    ),
    "daily_rates_filled": Example(
        make_bank_tables(
            fx_rates=[rate("02-01", 9), rate("02-01", 7, landed="02-05")]
            + [rate("02-02", "null"), rate("02-03", 5, "EUR")]
        ),
        [("USD", FEB + timedelta(age_days), 7, FEB, age_days) for age_days in range(3)]
        + [("EUR", date(2024, 2, 3), 5, date(2024, 2, 3), 0)],
    ),
    "fanout_overstatement": Example(
        make_bank_tables(
            make_transaction("t1", -1, "02-01", currency="USD"),
            make_transaction("t2", -5, "02-02", shop="Other"),
            make_transaction("t3", 7, "03-01", mcc="4829"),
            fx_rates=[rate("02-01", 10)] * 3,
        ),
        [(FEB, 2, 2 * 3 + 2, -15, -10 * 6 - 5 * 2), (MAR, 1, 1, 7, 7)],
    ),
    "reassigned_transactions": Example(
        make_bank_tables(
            *(
                make_transaction(day, -1, day, "a")
                for day in ("01-15", "02-01", "02-29 23:59:59", "03-01")
            ),
            accounts=[
                make_cdc_record("a", customer_id="c1"),
                make_cdc_record("a", "02-01"),
                make_cdc_record("a", "03-01", customer_id="c1"),
            ],
        ),
        [
            (day, "a", parse_day_timestamp(day), -1, "UAH", None, "c1")
            for day in ("02-01", "02-29 23:59:59")
        ],
    ),
    "customer_lineage_audit": Example(
        make_bank_tables(
            customers=[
                *[make_cdc_record("same", status="A")] * 2,
                make_cdc_record("torn", status="A"),
                make_cdc_record("torn", status="A", phone_number=""),
                make_cdc_record(
                    "torn", "01-02", status="A", registration_date="2023-01-01"
                ),
            ]
        ),
        [("same", 2, 1, 0, 1, "A", "A", True), ("torn", 3, 2, 1, 1, "A", "A", False)],
    ),
    "orphan_references": Example(
        make_bank_tables(
            make_transaction("t1", 1, None, "A1", mcc=""),
            make_transaction("t2", 1, None, None, mcc=None),
            accounts=[make_cdc_record("a1", customer_id="gone"), make_cdc_record("a2")],
            app_events=[make_app_event("e", "x", "02-01", "gone")] * 2
            + [make_app_event("f", "x", "02-01", None)],
            mcc_codes=[{"mcc_code": None}],
        ),
        [("account_customer", "gone", 1), ("transaction_account", "A1", 1)]
        + [("transaction_mcc", "", 1), ("event_customer", "gone", 2)],
    ),
    "missing_rates": Example(
        make_bank_tables(
            *(
                make_transaction(f"t{amount}", amount, "02-03", currency="usd")
                for amount in (-2, 5)
            ),
            make_transaction("quoted", 1, "02-01", currency="USD"),
            make_transaction("untimed", 1, None, currency="USD"),
            make_transaction("never quoted", None, "02-03", currency="XXX"),
            make_transaction("base", 1, "02-03"),
            fx_rates=[rate("02-01", 9), rate("02-03", "null"), rate("02-04", 9)],
        ),
        [("USD", date(2024, 2, 3), 2, 3, FEB), ("XXX", date(2024, 2, 3), 1, 0, None)],
    ),
    "ingestion_lag": Example(
        make_bank_tables(
            *(
                make_transaction(
                    str(day), 1, day, _ingested_at=parse_day_timestamp("03-01")
                )
                for day in (
                    "03-01 00:00:00.5",
                    "02-29 23:59:50",
                    "02-29 00:00:00",
                    "02-28 23:59:59",
                    None,
                )
            ),
            app_events=[{"event_payload": None}],
        ),
        [
            ("transactions", MAR, 5, 1, 1, 1, 10, 86_401, 86_401),
            ("app_events", JAN, 1, 1, 0, 0, None, None, None),
        ],
    ),
    "event_schema_drift": Example(
        make_bank_tables(
            app_events=[
                make_app_event("e", "x", "02-01", n=1, deep={"inner": 1}),
                make_app_event("e", "x", "02-03", n=2.5),
                make_app_event("f", None, "02-02", n="1", N=None),
                {"event_payload": '{"eventType": "x", "details": [1]}'},
            ]
        ),
        [
            (
                "x",
                "n",
                "number",
                2,
                parse_day_timestamp("02-01"),
                parse_day_timestamp("02-03"),
            ),
            (
                "x",
                "deep",
                "object",
                1,
                parse_day_timestamp("02-01"),
                parse_day_timestamp("02-01"),
            ),
        ]
        + [
            (
                None,
                "n",
                "string",
                1,
                parse_day_timestamp("02-02"),
                parse_day_timestamp("02-02"),
            ),
            (
                None,
                "N",
                "null",
                1,
                parse_day_timestamp("02-02"),
                parse_day_timestamp("02-02"),
            ),
        ],
    ),
    "activity_calendar": Example(
        make_bank_tables(
            make_transaction("in", 5, "02-29"),
            make_transaction("out", -2, "02-29 23:59:59"),
            make_transaction("no fact", 9, "03-01", "unknown"),
        ),
        [
            (date(2024, 2, 29), 2024, 1, 2, "February", 29, "Thursday", 2, 5, 2),
            (MAR, 2024, 1, 3, "March", 1, "Friday", 0, 0, 0),
        ],
        view=lambda df: df.where("full_date BETWEEN '2024-02-29' AND '2024-03-01'"),
    ),
    "spend_rollup": Example(
        make_bank_tables(
            make_transaction("t1", -1, "03-01"),
            make_transaction("t2", -2, "03-31", mcc="9999"),
            make_transaction("t3", -4, "04-01"),
            make_transaction("zero", 0, "05-01"),
            customers=[
                make_cdc_record("c1"),
                make_cdc_record("c1", "03-15", status="B"),
            ],
        ),
        [
            (4, 2024, 1, 3, "Food", 1, 1, 1),
            (4, 2024, 1, 3, None, 1, 1, 2),
            (4, 2024, 2, 4, "Food", 1, 1, 4),
        ]
        + [(3, 2024, 1, 3, None, 2, 1, 3), (3, 2024, 2, 4, None, 1, 1, 4)]
        + [(2, 2024, 1, None, None, 2, 1, 3), (2, 2024, 2, None, None, 1, 1, 4)]
        + [(1, 2024, None, None, None, 3, 1, 7), (0, None, None, None, None, 3, 1, 7)],
    ),
    "spend_by_status_then_and_now": Example(
        make_bank_tables(
            *(
                make_transaction(day, amount, day)
                for amount, day in (
                    (-1, "02-09 23:59:59"),
                    (-2, "02-10"),
                    (-4, "02-11"),
                )
            ),
            make_transaction("inward", 8, "02-12"),
            customers=[
                make_cdc_record("c1"),
                make_cdc_record("c1", "02-10", status="B"),
                make_cdc_record("c1", "03-01", status="C"),
            ],
        ),
        [(FEB, None, "C", None, 1, 1, 1), (FEB, "B", "C", None, 2, 1, 6)],
    ),
    "top_merchants": Example(
        make_bank_tables(
            *(
                make_transaction(f"t{i}", -2, "02-01", shop=shop)
                for i, shop in enumerate(["big", "big", "a", "Z", ", KYIV"])
            ),
            make_transaction("no category", -9, "02-01", mcc="9999"),
        ),
        [(FEB, "Food", 1, "big", 2, 4, 0.5), (FEB, "Food", 2, "Z", 1, 2, 0.25)],
        {"count": 2},
    ),
    "month_end_credit_exposure": Example(
        make_bank_tables(
            accounts=[
                make_cdc_record(
                    "at limit",
                    "01-01",
                    currency="uah",
                    credit_limit="10",
                    balance="-10",
                ),
                make_cdc_record(
                    "over",
                    "02-29 23:59:59",
                    currency="UAH",
                    credit_limit="1",
                    balance="-2",
                ),
                make_cdc_record("over", "03-01", currency="UAH", balance="7"),
                make_cdc_record("blank", "03-01"),
            ]
        ),
        [
            (FEB, None, "UAH", 2, 11, 0, 12, 1),
            (MAR, None, "UAH", 2, 10, 7, 10, 0),
            (MAR, None, None, 1, 0, 0, 0, 0),
        ],
        {"first_month": FEB, "last_month": MAR},
    ),
    "customer_overview": Example(
        make_bank_tables(
            make_transaction("fuel", -3, "02-01", mcc="2222"),
            make_transaction("food", -3, "02-02"),
            make_transaction("no category", -9, "02-03", mcc="9999"),
            make_transaction("untimed", -50, None),
            app_events=[
                make_app_event(event_id, "x", "02-01", device=event_id)
                for event_id in ("e10", "e9", "e9")
            ]
            + [make_app_event("e", "x", "03-01")],
        ),
        [("c1", None, 1, 4, parse_day_timestamp("02-03"), 15, "Food", 3, "e9")]
        + [
            (customer_id, None, 1, 0, None, 0, None, 0, None)
            for customer_id in ("c2", "c3")
        ],
    ),
    "customer_rfm": Example(
        make_bank_tables(
            make_transaction("t1", -1, "02-29 23:59:59"),
            make_transaction("t2", -1, "02-01"),
            make_transaction("t3", -2, "02-20", "a2"),
            make_transaction("t4", -9, "02-10", "a3"),
            make_transaction("too late", -9, "03-01", "a3"),
        ),
        [
            ("c1", 1, 2, 2, 4, 4, 1),
            ("c2", 10, 1, 2, 2, 1, 1),
            ("c3", 20, 1, 9, 1, 1, 4),
        ],
        {"report_date": MAR},
    ),
    "cohort_retention": Example(
        make_bank_tables(
            *(
                make_transaction(day, -1, day)
                for day in ("01-31", "02-01", "02-02", "04-01")
            ),
            make_transaction("other", -1, "04-30", "a2"),
            make_transaction("unregistered", -1, "04-30", "a3"),
            customers=[
                make_cdc_record(customer_id, registration_date="2024-02-20")
                for customer_id in ("c1", "c2")
            ]
            + [make_cdc_record("c3")],
        ),
        [(FEB, FEB, 0, 2, 1, 0.5), (FEB, date(2024, 4, 1), 2, 2, 2, 1.0)],
    ),
    "recurring_payments": Example(
        make_bank_tables(
            *make_purchases_on_days([0, 27, 60, 90, 90], "a1"),
            *make_purchases_on_days([0, 26, 60, 90, 120], "a2"),
            *make_purchases_on_days([0, 30, 60], "a3"),
        ),
        [("a1", "Shop", 5, 15, JAN, date(2024, 3, 31), 5)],
    ),
    "feature_adoption": Example(
        make_bank_tables(
            app_events=[
                *(
                    make_app_event(day, "x", day, featureName="Map")
                    for day in ("02-01", "02-02", "03-01")
                ),
                make_app_event("idle", "x", "02-01", "c2"),
                make_app_event("later", "y", "03-05", "c2", featureName="Map"),
                make_app_event("nobody", "x", "03-05", None, featureName="Map"),
            ]
        ),
        [(FEB, "Map", 2, 1, 1, 0.5), (MAR, "Map", 2, 2, 1, 1.0)],
    ),
    "onboarding_funnel": Example(
        make_bank_tables(
            *(
                make_transaction(account_id, -1, "03-02", account_id)
                for account_id in ("a1", "a2", "a3")
            ),
            customers=[
                make_cdc_record(f"c{number}", registration_date="2024-03-01")
                for number in range(1, 5)
            ],
            app_events=[
                *(
                    make_app_event(f"open {c}", "account_creation_success", "03-02", c)
                    for c in ("c1", "c2", "c3")
                ),
                make_app_event(
                    "too early", "account_creation_success", "02-29 23:59:59", "c4"
                ),
                *(
                    make_app_event(f"login {c}", "user_login", "03-02", c)
                    for c in ("c1", "c2")
                ),
                make_app_event("before opening", "user_login", "03-01", "c3"),
                make_app_event(
                    "just in time", "cashback_selection_updated", "03-30 23:59:59", "c1"
                ),
                make_app_event("too late", "cashback_selection_updated", "03-31", "c2"),
            ],
        ),
        [(MAR, 4, 3, 2, 2, 1)],
    ),
    "cashback_category_spend": Example(
        make_bank_tables(
            make_transaction("before choosing", -3, "02-01"),
            make_transaction("next month", -5, "03-01"),
            app_events=[
                make_app_event(
                    "e9",
                    "cashback_selection_updated",
                    "02-20",
                    selectedCategories=["Food", "Food", "Fuel", 7],
                ),
                make_app_event(
                    "e10",
                    "cashback_selection_updated",
                    "02-20",
                    selectedCategories=["Toys"],
                ),
                make_app_event(
                    "e11",
                    "cashback_selection_updated",
                    "03-01",
                    selectedCategories=["Food"],
                ),
                make_app_event(
                    "e12", "cashback_selection_updated", "03-02", selectedCategories=[]
                ),
            ],
        ),
        [("c1", FEB, "Food", 1, 3), ("c1", FEB, "Fuel", 0, 0)],
    ),
    "disputed_transactions": Example(
        make_bank_tables(
            make_transaction("7", -3, "02-01"),
            app_events=[
                *(
                    make_app_event(
                        f"by {c}",
                        "support_chat_initiated",
                        "02-02",
                        c,
                        transactionId="7",
                    )
                    for c in ("c1", "c2")
                ),
                make_app_event(
                    "by None",
                    "support_chat_initiated",
                    "02-02",
                    None,
                    transactionId="7",
                ),
                make_app_event(
                    "missing", "support_chat_initiated", "02-02", transactionId="07"
                ),
                make_app_event(
                    "a number", "support_chat_initiated", "02-02", transactionId=7
                ),
                make_app_event(
                    "shouted", "SUPPORT_CHAT_INITIATED", "02-02", transactionId="7"
                ),
            ],
        ),
        [
            ("by c1", -3, "own"),
            ("by c2", -3, "other_customer"),
            ("by None", -3, "unknown_customer"),
        ]
        + [("missing", None, "unknown_transaction")],
        view=lambda df: df.select("event_id", "amount_uah", "finding"),
    ),
    "transfer_edges": Example(
        make_bank_tables(
            make_transaction(
                "t1", -1, "02-01", description="Perekaz na kartu #a2, rent"
            ),
            make_transaction("t2", -2, "02-05", description="PEREKAZ NA KARTU #A2"),
            make_transaction(
                "back",
                -4,
                None,
                "a2",
                description="Perekaz na kartu #a1",
                currency="USD",
            ),
            make_transaction(
                "on", -8, "02-09", "a2", description="Perekaz na kartu #a3"
            ),
            *(
                make_transaction(
                    to_account,
                    -1,
                    "02-01",
                    description=f"Perekaz na kartu #{to_account}",
                )
                for to_account in ("a1", "a33")
            ),
            make_transaction("inward", 1, "02-01", description="Perekaz na kartu #a3"),
        ),
        [
            (
                "c1",
                "c2",
                2,
                3,
                parse_day_timestamp("02-01"),
                parse_day_timestamp("02-05"),
                True,
            ),
            ("c2", "c1", 1, 0, None, None, True),
        ]
        + [
            (
                "c2",
                "c3",
                1,
                8,
                parse_day_timestamp("02-09"),
                parse_day_timestamp("02-09"),
                False,
            )
        ],
    ),
    "facts_by_owner_at_the_time": Example(
        make_bank_tables(
            *(
                make_transaction(day, -1, day, "a")
                for day in ("01-02", "01-31 23:59:59", "02-01", "03-01")
            ),
            accounts=[
                make_cdc_record("a", day, customer_id=c)
                for day, c in (("01-10", "c1"), ("02-01", "c2"), ("03-01", None))
            ],
        ),
        [("01-02", "c1", None), ("01-31 23:59:59", "c1", None), ("02-01", "c2", None)],
        view=lambda df: df.select(
            "transaction_id", "customer_id", "current_customer_id"
        ),
    ),
    "fact_daily_balances": Example(
        make_bank_tables(
            *(
                make_transaction(day, amount, day, "a", currency="USD")
                for day, amount in (("01-20", 9), ("01-25", 1), ("02-02", 2))
            ),
            *(
                make_transaction(day, 4, day, "a", currency="USD")
                for day in ("02-04 12:00:00", "02-04 23:59:59", "02-05")
            ),
            make_transaction("other currency", 9, "02-01", "a"),
            accounts=[
                make_cdc_record("a", "01-20", currency="usd", balance="100"),
                make_cdc_record("a", "02-03", currency="usd", balance="n/a"),
                make_cdc_record("a", "02-04 12:00:00", currency="usd", balance="50"),
            ],
            fx_rates=[rate("02-02", 2), rate("02-04", 3)],
        ),
        [(1, 101, None), (2, 103, 206), (3, 103, 206), (4, 54, 162)],
        {"first_day": FEB, "last_day": date(2024, 2, 4)},
        lambda df: df.selectExpr(
            "day(balance_date)", "closing_balance", "closing_balance_uah"
        ),
    ),
    "month_close_restatement": Example(
        make_bank_tables(
            make_transaction(
                "unchanged",
                1,
                "02-01",
                "a1",
                _ingested_at=parse_day_timestamp("02-29 23:59:59"),
            ),
            make_transaction(
                "late", 2, "02-01", "a1", _ingested_at=parse_day_timestamp("03-01")
            ),
            make_transaction("revalued", 1, "02-01", "a1", currency="USD"),
            *(
                make_transaction(account_id, 4 << i, "02-01", account_id)
                for i, account_id in enumerate(["new", "lost", "sold", "never"])
            ),
            accounts=[
                make_cdc_record(account_id, customer_id="c1")
                for account_id in ("a1", "lost", "sold")
            ]
            + [
                make_cdc_record(account_id, "03-01", customer_id=c)
                for account_id, c in (("new", "c1"), ("lost", None), ("sold", "c2"))
            ],
            fx_rates=[rate("02-01", 40), rate("02-01", 41, landed="03-01")],
        ),
        [
            (FEB, "unchanged", 1, 1, 1, 0),
            (FEB, "late", 1, 0, 2, 2),
            (FEB, "revalued", 1, 40, 41, 1),
        ]
        + [
            (FEB, "resolved", 1, 0, 4, 4),
            (FEB, "removed", 1, 8, 0, -8),
            (FEB, "reassigned", 1, 16, 16, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    examples_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        example = EXAMPLES[name]
        return count_rows(
            example.view(
                JOBS[name](
                    spark,
                    write_raw_tables(examples_dir / name, **example.tables),
                    **example.options,
                )
            )
        )

    return run_ahead(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(worked, name):
    assert worked[name].result() == Counter(EXAMPLES[name].expected)
