"""Tests for restating converted amounts and reclassifying historical transactions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from ledgermart.mart.rules import STANDARD_RULES
from ledgermart.operators.enrichment import ClassificationRule
from ledgermart.plans.reprocessing import (
    book_initial_conversions,
    converted_amounts,
    rate_adjustments,
    rate_restatement,
    reclassify_history,
    restate_amounts,
)
from ledgermart.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    parse_timestamp,
    count_rows,
    interrupted_before_publishing,
    write_raw_tables,
)

BASE_TRANSACTION = {
    "transaction_id": "t",
    "amount": 2,
    "currency": "USD",
    "transaction_date": "2024-01-01 10:00:00",
}


def test_rate_corrections_are_recorded_exactly_once_after_job_failure(spark, tmp_path):
    def write_source_with_rates(*rates):
        responses = [
            {
                "rates_payload": f'[{{"cc": "USD", "rate": {rate}}}]',
                "_request_date": date(2024, 1, 1),
                "_ingested_at": parse_timestamp(f"2024-01-0{day}"),
            }
            for day, rate in enumerate(rates, start=1)
        ]
        return write_raw_tables(
            tmp_path / f"raw{len(rates)}",
            raw_transactions=[BASE_TRANSACTION],
            raw_fx_rates=responses,
        )

    warehouse = Warehouse(spark, write_source_with_rates(40, 41), f"{tmp_path}/books")
    book_initial_conversions(warehouse)
    with interrupted_before_publishing("converted_amounts"), pytest.raises(
        SimulatedJobFailure
    ):
        restate_amounts(warehouse)
    assert rate_restatement(spark, warehouse.source, warehouse.target).isEmpty()

    second_restatement_df = rate_restatement(
        spark, write_source_with_rates(40, 41, 38), warehouse.target
    )
    assert count_rows(second_restatement_df, "old_rate", "new_rate") == {(41, 38): 1}
    assert count_rows(rate_adjustments(warehouse).read(), "adjustment_uah") == {
        (2,): 1,
        (-6,): 1,
    }
    assert count_rows(converted_amounts(warehouse).read(), "amount_uah") == {(76,): 1}


def test_reclassify_history_applies_new_rules(spark, tmp_path):
    source = write_raw_tables(
        tmp_path,
        raw_transactions=[{**BASE_TRANSACTION, "description": "Pokupka: Taxi 7"}],
    )
    rules = replace(
        STANDARD_RULES,
        type_rules=(
            ClassificationRule("Travel", ("%taxi%",)),
            *STANDARD_RULES.type_rules,
        ),
    )
    transitions_df = reclassify_history(spark, source, new_rules=rules)
    assert count_rows(transitions_df) == {
        ("POS Purchase", "Debit", "Travel", "Debit", 1, 0): 1
    }
