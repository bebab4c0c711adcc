"""Tests for full rebuilds: failure recovery, determinism and validation."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermart.mart.jobs import fact_transactions_lossless
from ledgermart.mart.rules import LOSSLESS_RULES
from ledgermart.plans.rebuild import OnMalformed, mart_report, rebuild, refresh_mart
from ledgermart.plans.trace import trace_transaction
from ledgermart.sources.schemas import SchemaMismatchError
from ledgermart.staging.rejects import REJECT_CHECKS, MalformedValueError, find_rejects
from ledgermart.warehouse import (
    DIMENSION_TABLES,
    FACT_TABLE,
    STAGING_TABLES,
    DuplicateKeyError,
    RulesMismatchError,
    Warehouse,
)
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    SimulatedJobFailure,
    assert_matches_full_rebuild,
    count_rows,
    interrupted_before_publishing,
    write_raw_tables,
)

TABLES = [*STAGING_TABLES, *DIMENSION_TABLES, "fact_transactions"]


def snapshot_tables(warehouse):
    return {name: count_rows(warehouse.table(name).read()) for name in TABLES}


def get_last_write_numbers(warehouse, table_names):
    return {name: warehouse.table(name).last_write().number for name in table_names}


def test_resumed_rebuild_matches_rebuild_from_reordered_input(
    spark, awkward_bank, tmp_path
):
    raw_files = {path: path.read_bytes() for path in Path(awkward_bank).iterdir()}
    warehouse = Warehouse(spark, awkward_bank, f"{tmp_path}/built")
    with interrupted_before_publishing("dim_merchant"), pytest.raises(
        SimulatedJobFailure
    ):
        rebuild(warehouse)
    assert not warehouse.has_stored("dim_merchant") and not warehouse.has_stored(
        "fact_transactions"
    )
    staging_write_numbers = get_last_write_numbers(warehouse, STAGING_TABLES)
    rebuild(warehouse)
    assert get_last_write_numbers(warehouse, STAGING_TABLES) == staging_write_numbers
    resumed_snapshot = snapshot_tables(warehouse)
    resumed_write_numbers = get_last_write_numbers(warehouse, TABLES)

    reordered_tables = {
        name: Random(0).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    rebuild(
        Warehouse(
            spark,
            write_raw_tables(tmp_path / "shuffled", **reordered_tables),
            warehouse.target,
        )
    )
    assert all(
        write_number > resumed_write_numbers[name]
        for name, write_number in get_last_write_numbers(warehouse, TABLES).items()
    )
    assert snapshot_tables(warehouse) == resumed_snapshot
    assert {
        path: path.read_bytes() for path in Path(awkward_bank).iterdir()
    } == raw_files


def make_small_bank(*customer_ids):
    """Build raw tables with one account and one purchase per customer, using a prefix only the lossless rules match."""
    return {
        "raw_customers": [{"id": customer_id} for customer_id in customer_ids],
        "raw_accounts": [
            {"id": customer_id, "customer_id": customer_id}
            for customer_id in customer_ids
        ],
        "raw_transactions": [
            {
                "transaction_id": customer_id,
                "account_id": customer_id,
                "description": "POKUPKA: Kiosk",
                "mcc": "1234",
            }
            | {"transaction_date": f"2024-0{month}-09 10:00:00"}
            for month, customer_id in enumerate(customer_ids, start=2)
        ],
    }


@pytest.mark.parametrize("arrival", ["landed", "exported"])
def test_restarted_rebuild_includes_newly_arrived_rows(spark, tmp_path, arrival):
    warehouse = Warehouse(
        spark, write_raw_tables(tmp_path / "bank", **make_small_bank("ada"))
    )
    rebuild(warehouse, staging_only=True)
    if arrival == "landed":
        batch_warehouse = Warehouse(
            spark, write_raw_tables(tmp_path / "later", **make_small_bank("bo"))
        )
        warehouse.raw.append_batch(
            {name: batch_warehouse[name] for name in make_small_bank()}, "later"
        )
    else:
        write_raw_tables(tmp_path / "bank", **make_small_bank("ada", "bo"))
    rebuild(warehouse)
    assert_matches_full_rebuild(warehouse)
    assert warehouse[FACT_TABLE].count() == warehouse["stg_customers"].count() == 2


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark,
        write_raw_tables(
            tmp_path_factory.mktemp("built"), **make_small_bank("ada", "bo")
        ),
    )
    rebuild(warehouse)
    return warehouse


def test_lossless_and_standard_marts_coexist_without_dangling_keys(spark, built):
    standard_facts = count_rows(built[FACT_TABLE])
    assert count_rows(
        fact_transactions_lossless(spark, built.source, built.target), "merchant_name"
    ) == {("Kiosk",): 2}
    assert count_rows(built[FACT_TABLE]) == standard_facts
    for warehouse in (built, built.lossless()):
        assert count_rows(mart_report(warehouse), "dangling_facts") == {(0,): 6}
    with pytest.raises(RulesMismatchError):
        Warehouse(spark, built.target, rules=LOSSLESS_RULES).refresh(FACT_TABLE)


def test_trace_reads_only_transaction_month_partition(spark, built):
    trace_df = trace_transaction(spark, built.target, "bo")
    assert count_rows(trace_df, "layer") == {("raw",): 1, ("staging",): 1, ("mart",): 1}
    assert {
        Path(file).parent.name[-10:]
        for file in trace_df.inputFiles()
        if "month=" in file
    } == {"2024-03-01"}


def test_raw_schema_mismatch_fails_rebuild_before_any_write(spark, tmp_path):
    source = write_raw_tables(tmp_path / "raw")
    pq.write_table(pa.table({"mcc_code": [742]}), f"{source}/raw_mcc_codes.parquet")
    with pytest.raises(SchemaMismatchError, match="raw_mcc_codes"):
        rebuild(Warehouse(spark, source, f"{tmp_path}/built"))
    assert not (tmp_path / "built").exists()


def test_table_with_duplicate_keys_is_not_published(spark, awkward_bank, tmp_path):
    warehouse = Warehouse(spark, awkward_bank, str(tmp_path))
    accounts_df = warehouse["stg_accounts"]
    with pytest.raises(DuplicateKeyError, match="dim_account"):
        refresh_mart(warehouse.using(stg_accounts=accounts_df.union(accounts_df)))
    assert not warehouse.has_stored("dim_account")


def test_fail_policy_aborts_rebuild_on_malformed_value(spark, tmp_path):
    source = write_raw_tables(
        tmp_path / "raw", raw_accounts=[{"id": "a7", "balance": "1,5"}]
    )
    with pytest.raises(MalformedValueError, match="raw_accounts.balance .* a7"):
        rebuild(
            Warehouse(spark, source, f"{tmp_path}/built"), on_malformed=OnMalformed.FAIL
        )
    assert not (tmp_path / "built").exists()


def test_hold_policy_quarantines_loads_with_malformed_values(
    spark, awkward_bank, tmp_path
):
    warehouse = Warehouse(spark, awkward_bank, str(tmp_path))
    rebuild(warehouse, staging_only=True, on_malformed=OnMalformed.HOLD)
    accepted_dfs, quarantined_dfs = (
        {name: warehouse.store(layer, name).read() for name in REJECT_CHECKS}
        for layer in ("accepted", "held")
    )
    for name in REJECT_CHECKS:
        assert count_rows(accepted_dfs[name]) + count_rows(
            quarantined_dfs[name]
        ) == count_rows(warehouse[name])
    assert find_rejects(accepted_dfs).isEmpty()
    assert (
        0
        < warehouse["stg_transactions"].count()
        == accepted_dfs["raw_transactions"].count()
    )
