"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgermart.crosscheck import build_reference_sql
from ledgermart.reports.estimates import (
    approx_category_reach,
    approx_frequent_merchants,
    approx_spend_quantiles,
)
from tests.support import run_sql, write_raw_tables

BASE_PURCHASE = {
    "currency": "UAH",
    "mcc": "1234",
    "description": "Pokupka: Shop",
    "transaction_date": "2024-01-01 00:00:00",
}


@pytest.fixture(params=["sample", "awkward"])
def source(request, sample_data, awkward_bank):
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_bank


def test_category_reach_approximates_distinct_customers_monthly_and_overall(
    spark, source
):
    customers = defaultdict(list)
    for row in run_sql(
        build_reference_sql("transactions_enriched"), source
    ).to_pylist():
        if row["customer_id"] is not None and row["transaction_timestamp"]:
            for period in (f"{row['transaction_timestamp']:%Y-%m}", "all"):
                customers[row["mcc"], period].append(row["customer_id"])
    actual = {
        (row.mcc, row.period): row
        for row in approx_category_reach(spark, source).collect()
    }
    assert actual.keys() == customers.keys()
    for key, row in actual.items():
        assert row.transaction_count == len(customers[key])
        assert row.customer_estimate == pytest.approx(
            len(set(customers[key])), rel=0.03
        )


def test_quantiles_are_within_rank_error(spark, source):
    amounts = defaultdict(list)
    for row in run_sql(build_reference_sql("purchases"), source).to_pylist():
        amounts[row["mcc"]].append(row["spend_uah"])
    actual = approx_spend_quantiles(spark, source).collect()
    assert {row.mcc for row in actual} == amounts.keys()
    for row in actual:
        values = sorted(amounts[row.mcc])
        assert (row.purchase_count, row.min_uah, row.max_uah) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in (
            (0.5, row.p50_uah),
            (0.9, row.p90_uah),
            (0.99, row.p99_uah),
        ):
            assert bisect_left(values, estimate) / len(values) <= quantile + 0.005
            assert bisect_right(values, estimate) / len(values) >= quantile - 0.005


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    amount = Decimal("123456789012.123456789")
    source = write_raw_tables(
        tmp_path,
        raw_transactions=[{**BASE_PURCHASE, "transaction_id": "t", "amount": -amount}],
    )
    assert tuple(approx_spend_quantiles(spark, source).first())[2:] == (amount,) * 5


def test_finds_frequent_merchants_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = Counter(
        {
            "Giant": 20_000,
            "Just enough": 300,
            "Too few": 239,
            **{f"Stall {n}": 1 for n in range(39_461)},
        }
    )
    names = [*counts.elements(), "", None]
    transactions = [
        {**BASE_PURCHASE, "transaction_id": str(n), "description": name}
        for n, name in enumerate(names)
    ]
    actual = approx_frequent_merchants(
        spark, write_raw_tables(tmp_path, raw_transactions=transactions)
    ).collect()
    assert {row.merchant_name for row in actual} == {"Giant", "Just enough"}
    for row in actual:
        assert (
            row.total_count == 60_000
            and abs(row.count_estimate - counts[row.merchant_name]) <= 60
        )
