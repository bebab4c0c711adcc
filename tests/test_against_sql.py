"""Tests that jobs match their reference SQL, where one exists, and that every job uses scalable query plans."""

from __future__ import annotations

import re
from concurrent.futures import Future
from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import ledgermart
from ledgermart.cli import JOBS
from ledgermart.crosscheck import build_reference_sql
from ledgermart.plans.trace import trace_customer, trace_transaction
from ledgermart.runtime.scratch import materialize
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    get_physical_plan,
    run_ahead,
    settings,
)

ALL_JOBS = {
    **JOBS,
    "trace_customer": trace_customer,
    "trace_transaction": trace_transaction,
}
JOBS_WITH_SQL = sorted(
    ALL_JOBS.keys()
    & {path.stem for path in Path(ledgermart.__file__).parent.rglob("*.sql")}
)

# Matches Cartesian and nested-loop joins, Python UDFs, and single-partition windows or sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def on_sample_bank(request, spark, sample_data) -> dict[str, Future]:
    return run_ahead(
        request,
        lambda name: materialize(ALL_JOBS[name](spark, str(sample_data / "sf0.001"))),
    )


@pytest.fixture(scope="module")
def on_awkward_bank(request, spark, awkward_bank) -> dict[str, Future]:
    """Run each job on the large-input code paths, capturing its result and the physical plan of every Parquet write."""
    captured_plans: ContextVar[list[str]] = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.get().append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(name):
        captured_plans.set([])
        return materialize(ALL_JOBS[name](spark, awkward_bank)), captured_plans.get()

    with settings(spark, LARGE_INPUT_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        return run_ahead(request, run_job)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(on_sample_bank, sample_data, name):
    assert_matches_sql(
        on_sample_bank[name].result(),
        build_reference_sql(name),
        str(sample_data / "sf0.001"),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_case_data(
    on_awkward_bank, awkward_bank, name
):
    result_df, _ = on_awkward_bank[name].result()
    assert_matches_sql(result_df, build_reference_sql(name), awkward_bank)


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_job_plans_avoid_unscalable_operators(on_awkward_bank, name):
    result_df, plans = on_awkward_bank[name].result()
    assert not result_df.isEmpty()
    assert not [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)]
