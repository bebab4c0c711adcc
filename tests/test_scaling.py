"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermart.mart.jobs import classify_transactions
from ledgermart.operators.matching import lookup_join
from ledgermart.operators.ranking import latest_per_key
from ledgermart.plans.trace import trace_staged_customer, trace_staged_transaction
from ledgermart.runtime.sizes import SMALL_INPUT_BYTES_CONF
from ledgermart.warehouse import Warehouse
from tests.support import get_physical_plan, settings


@pytest.fixture
def warehouse(spark, awkward_bank):
    return Warehouse(spark, awkward_bank)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_uses_skew_join_when_lookup_is_already_partitioned_by_key(
    spark, as_if_huge, how
):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = latest_per_key(
        spark.range(300_000).selectExpr("id AS key", "-id AS value"), ["key"], ["value"]
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, scaled_down_conf):
        sums_df = (
            lookup_join(skewed_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.sum(col("id") + col("value")).alias("sum"))
        )
        max_sum_df = sums_df.agg(F.max("sum"))
        max_sum_df.collect()
    assert "skew=true" in get_physical_plan(max_sum_df)


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("100", "SortMergeJoin")]
)
def test_rates_are_broadcast_only_below_size_threshold(
    spark, warehouse, as_if_huge, limit, join
):
    with settings(spark, {SMALL_INPUT_BYTES_CONF: limit}):
        assert join in get_physical_plan(warehouse["described_transactions"])


@pytest.mark.parametrize("name", ["stg_customers", "stg_accounts", "unique_app_events"])
def test_map_side_deduplication_precedes_single_shuffle(warehouse, name):
    plan = get_physical_plan(warehouse[name])
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["stg_transactions", "stg_app_events", "stg_currency_rates", "stg_mcc_directory"],
)
def test_row_level_staging_does_not_shuffle(warehouse, name):
    assert "Exchange" not in get_physical_plan(warehouse[name])


def test_filters_do_not_reparse_json_payload(warehouse):
    logins_df = warehouse["customer_events"].where(
        "event_type = 'user_login' AND device IS NOT NULL"
    )
    assert get_physical_plan(logins_df).count("parseJson") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, warehouse):
    classified_df = classify_transactions(spark, warehouse.source)
    assert "struct<transaction_id:string,description:string>" in get_physical_plan(
        classified_df
    )
    assert "EqualTo(transaction_id,t)" in get_physical_plan(
        trace_staged_transaction(warehouse, "t")
    )
    assert "EqualTo(id,c)" in get_physical_plan(trace_staged_customer(warehouse, "c"))


def test_month_filter_prunes_fact_table_partitions(spark, awkward_bank):
    facts_df = Warehouse.for_writing(spark, awkward_bank).refresh("fact_transactions")
    january_df = facts_df.where("transaction_month = '2024-01-01'")
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-01-01", get_physical_plan(january_df)
    )
