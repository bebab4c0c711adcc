"""Tests that jobs return empty or zero-valued results instead of failing when the raw tables are empty."""

from __future__ import annotations

import pytest

from ledgermart.cli import JOBS
from ledgermart.crosscheck import build_reference_sql
from tests.support import assert_matches_sql

ALWAYS_NON_EMPTY_JOBS = [
    "app_active_customers",
    "mart_layer_build",
    "staging_layer_build",
]

# Jobs that compute statistics, fit a model or iterate over the data before building their result.
DATA_DEPENDENT_JOBS = [
    "approx_frequent_merchants",
    "customer_rfm",
    "customer_segments",
    "forecast_daily_volume",
    "linked_customers",
    "predict_disputes",
    "predict_inactivity",
    "predict_missing_mcc",
    "recommend_merchants",
    "refund_matching",
    "review_exposure",
    "transfer_rank",
    "unusual_customer_scores",
]


@pytest.mark.parametrize("name", ALWAYS_NON_EMPTY_JOBS)
def test_reports_show_zeros(spark, empty_bank, name):
    assert_matches_sql(
        JOBS[name](spark, empty_bank), build_reference_sql(name), empty_bank
    )


@pytest.mark.parametrize("name", DATA_DEPENDENT_JOBS)
def test_data_dependent_jobs_return_no_rows(spark, empty_bank, name):
    assert JOBS[name](spark, empty_bank).collect() == []
