"""Generate a small synthetic banking dataset of edge cases, including deliberately malformed values.

Values come from short lists and timestamps from a coarse grid, so ties, duplicates and boundary values are common.
The data is skewed: one customer, one account and one merchant each account for about a third of the rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import parse_timestamp, make_raw_event, write_raw_tables

CUSTOMER_IDS = ["cu1000000"] * 9 + [f"c{n}" for n in range(16)] + ["", "Ж"]
ACCOUNT_IDS = ["a0"] * 14 + [f"a{n}" for n in range(1, 28)] + [""]
NAMES = [
    "ann",
    "Ann",
    " ANN\t",
    "anna-maria",
    "\xa0іван петро ",
    "o'neil",
    "ab",
    "a",
    "",
    None,
]
STATUSES = ["ACTIVE", "active", "ACTIVE ", "UNDER_REVIEW", "CLOSED", "", None]
CURRENCIES = ["UAH"] * 10 + ["uah", "USD", "USD", "eur", "UAH ", "XTS", None]
AMOUNTS = ["-10"] * 6 + [
    "-25.5",
    "-3",
    "-0.000000001",
    "-1.000000001",
    "10",
    "25.5",
    "3",
    "0",
    None,
]
NUMERIC_STRINGS = [
    "100",
    "100.00",
    " -250.5 ",
    "+7",
    "0.0000000005",
    "-900",
    "1e3",
    "1,5",
    ".5",
    "5.",
    "",
    None,
]
MCC_CODES = ["5411"] * 5 + [
    "5812",
    "5812",
    "0742",
    "7777",
    "4829",
    "541",
    "UNKNOWN",
    "",
    None,
]
MCC_DESCRIPTIONS = ["Food", "food", 'Pets, "vets"', "Кава", "Fuel", "", None]
DESCRIPTIONS = (
    ["Pokupka: Green Grocer"] * 12
    + ["Povernennya: GREEN GROCER"] * 4
    + [
        *(
            "Pokupka: Green Grocer #4, LVIV",
            "Pokupka: Green Grocor",
            "Oplata: Gren Grocor",
            "Pokupka: Greene Grocers",
        ),
        *(
            "POKUPKA: Green Grocer",
            " Oplata: Water Works, KYIV\xa0",
            "Pokupka: Oplata: Twice",
            "Pokupka:NoSpace",
        ),
        *(
            "Pokupka: ",
            "Pokupka: , ODESA",
            "Pokupka: #12",
            "Pokupka: 12",
            "Pokupka: Two\nLines",
            "Pokupka: Кава, a\nb",
        ),
        *(
            "Povernennya: Apple.com/bill",
            "Oplata: Spotify AB",
            "x SPOTIFY AB",
            "Znyattya gotivky: ATM",
            "Perekaz vid A.",
        ),
        *(
            "P2P Popovnennya",
            "Popovnennya rahunku FOP",
            "INTEREST CHARGE",
            "interest\ncharge",
            "interestcharge",
            "",
            None,
        ),
    ]
)
EVENT_TYPES = (
    ["user_login"] * 4
    + ["login_failed", "p2p_transfer_success"] * 3
    + [
        *(
            "feature_click",
            "account_creation_success",
            "cashback_selection_updated",
            "support_chat_initiated",
        ),
        *("account_creation_success", "cashback_selection_updated", "USER_LOGIN", None),
    ]
)
DAYS = [
    parse_timestamp("2023-10-01") + timedelta(days=n)
    for n in (0, 1, 27, 60, 90, 91, 92, 120, 150, 183, 210, 274, 305, 365)
]
OFFSETS = [
    timedelta(seconds=n)
    for n in (
        0,
        0,
        0,
        1e-6,
        60,
        120,
        120.000001,
        300,
        600,
        1800,
        3600,
        3660,
        86399.999999,
    )
]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30T10:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01",
    "1970-01-01T00:00:00Z",
    None,
]


def write_edge_case_archive(output_dir: Path, seed: int) -> str:
    return write_raw_tables(output_dir, **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return choice(DAYS) + choice(OFFSETS)

    def format_timestamp(ts: datetime) -> str | None:
        variants = [
            f"{ts.isoformat()}Z",
            f" {ts} ",
            f"{(ts + timedelta(hours=2)).isoformat()}+02:00",
        ]
        return choice(INVALID_TIMESTAMPS if rng.random() < 0.04 else variants)

    def add_ingestion_lag(ts: datetime) -> datetime:
        return ts + timedelta(
            seconds=choice([0, 0.5, 30, -300, -301, 86400, 86401, 4_000_000])
        )

    def make_customer() -> dict:
        return {
            "id": choice(CUSTOMER_IDS),
            "first_name": choice(NAMES),
            "last_name": choice(["c", "bc", "c", "c"]),
            "phone_number": choice(
                [f"+999 (0) {rng.randrange(200):07d}", "12345", "none", None, None]
            ),
            "status": choice(STATUSES),
            "registration_date": choice(
                ["2023-10-01"] * 5
                + [" 2023-12-01 ", "2021-05-17", "2023-02-29", "2023", None]
            ),
            "_ingested_at": random_timestamp(),
            "_source_system": choice(["dump", "feed"]),
        }

    def make_account() -> dict:
        return {
            "id": choice(ACCOUNT_IDS),
            "customer_id": choice([*CUSTOMER_IDS, "nobody", None]),
            "account_number": choice(["007", "7", None]),
            "account_type": choice(["classic", "CLASSIC", "FOP", None]),
            "currency": choice(CURRENCIES),
            "credit_limit": choice(NUMERIC_STRINGS),
            "balance": choice(NUMERIC_STRINGS),
            "created_at": format_timestamp(random_timestamp()),
            "_ingested_at": random_timestamp(),
        }

    def make_transaction(index: int) -> dict:
        ts = random_timestamp()
        amount = choice(AMOUNTS) if rng.random() < 0.98 else "-5000"
        transfer_description = (
            f"Perekaz na kartu #{choice(ACCOUNT_IDS).upper()}{choice(['', ', thanks'])}"
        )
        return {
            "transaction_id": f"tx{1_000_000_000 - index}",
            "account_id": choice([*ACCOUNT_IDS, "closed", None]),
            "amount": amount and Decimal(amount),
            "currency": choice(CURRENCIES),
            "description": (
                transfer_description if rng.random() < 0.08 else choice(DESCRIPTIONS)
            ),
            "mcc": choice(MCC_CODES),
            "transaction_date": format_timestamp(ts),
            "_ingested_at": add_ingestion_lag(ts),
        }

    def make_event() -> dict:
        ts = random_timestamp()
        details = {
            "device": choice(
                ["phone", "Phone", "tablet", "{odd}", 7, True, {"model": "x"}, None]
            ),
            "ipAddress": choice(["", None, f"2001:db8::{rng.randrange(900)}"]),
            "featureName": choice(["pay", "scan", "", ["pay"]]),
            "fromAccount": choice(ACCOUNT_IDS),
            "amount": choice(["10", "10.00", 10, 25.5, "-3", "ten"]),
            "currency": choice(CURRENCIES),
            "success": choice([True, False, "true", 1]),
            "transactionId": choice(
                [f"tx{1_000_000_000 - rng.randrange(40)}"] * 3 + ["tx0", 5]
            ),
            "selectedCategories": choice(
                [rng.choices([*MCC_DESCRIPTIONS, 3], k=3), ["Food", "Food"], [], "Food"]
            ),
        }
        payload = {
            "eventId": choice(
                [f"e{rng.randrange(2500)}"] * 20 + [rng.randrange(5), None, {}]
            ),
            "customerId": choice([*CUSTOMER_IDS, "nobody", 12, None]),
            "eventType": choice(EVENT_TYPES),
            "timestamp": choice([format_timestamp(ts)] * 40 + [20240101, []]),
            "details": choice(
                [dict(rng.sample(sorted(details.items()), 7))] * 20 + [None, "x"]
            ),
        }
        text = json.dumps(payload, ensure_ascii=choice([True, False]))
        malformed = [
            text[:40],
            f"{text} x",
            f"[{text}]",
            json.dumps({"eventId": "bare"}),
            "7",
            "",
            None,
        ]
        return {
            "event_payload": choice(malformed) if rng.random() < 0.04 else text,
            "_ingested_at": add_ingestion_lag(ts),
        }

    def make_fx_response() -> dict:
        day = choice(DAYS)
        quotes = [
            {
                "cc": choice(["USD", "USD", "usd", "EUR", "UAH", None]),
                "rate": choice(
                    [36.5, 40.25, 0.5, "37.0000000005", "n/a", True, None, []]
                ),
                "exchangedate": choice(
                    [
                        f"{day:%d.%m.%Y}",
                        f"{day.day}.{day.month}.{day.year}",
                        "31.02.2024",
                        "",
                        5,
                    ]
                ),
            }
            for _ in range(3)
        ]
        text = choice(
            [json.dumps([*quotes, 7], indent=choice([None, 1]))] * 12
            + ["[]", "{}", "[{", "", None]
        )
        ingested_at = day + timedelta(days=choice([0, 0, 1, 100]))
        return {
            "rates_payload": text,
            "_request_date": day.date(),
            "_ingested_at": ingested_at,
        }

    def make_mcc_record() -> dict:
        known_codes = [code for code in MCC_CODES if code != "7777"]
        return {
            "mcc_code": choice(known_codes),
            "category_description": choice(MCC_DESCRIPTIONS),
            "_ingested_at": choice(DAYS),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    subscription = {
        "account_id": "a1",
        "amount": -9,
        "currency": "UAH",
        "description": "Oplata: Gym",
        "mcc": "7777",
    }
    monthly_charges = [
        {**subscription, "transaction_id": f"m{n}", "transaction_date": f"{DAYS[n]}"}
        for n in (0, 2, 3, 4, 5)
    ]
    attempt_times = (DAYS[3] + timedelta(minutes=rng.randrange(240)) for _ in range(80))
    failed_logins = [
        make_raw_event(f"f{n}", "login_failed", str(ts), CUSTOMER_IDS[0])
        for n, ts in enumerate(attempt_times)
    ]
    return {
        "raw_customers": add_duplicates([make_customer() for _ in range(220)]),
        "raw_accounts": add_duplicates([make_account() for _ in range(320)]),
        "raw_transactions": [make_transaction(index) for index in range(1500)]
        + monthly_charges,
        "raw_app_events": add_duplicates(
            [make_event() for _ in range(1200)] + failed_logins
        ),
        "raw_fx_rates": add_duplicates([make_fx_response() for _ in range(50)]),
        "raw_mcc_codes": add_duplicates([make_mcc_record() for _ in range(30)]),
    }
