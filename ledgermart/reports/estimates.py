"""Approximate reports based on sketches: fixed-size summaries that are built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgermart.mart.ledger import filter_named_merchants, with_merchant, with_owner
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_uah": 0.5, "p90_uah": 0.9, "p99_uah": 0.99}
# This many counters keep the count error below 0.03% of the total row count.
_MERCHANT_COUNTERS = 10_000
_SKETCH_MERGE_GROUPS = 256


def approx_category_reach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers per merchant category code, by month and overall (period ``all``).

    One HyperLogLog sketch is stored per code and month. The overall estimates are computed by merging them.
    """
    warehouse = Warehouse.for_writing(spark, source, target)
    transactions = with_owner(
        warehouse["stg_transactions"], warehouse["stg_accounts"], "inner"
    )
    # Hash the IDs first: sketches ignore empty strings, which are valid IDs here.
    monthly = transactions.groupBy(
        "mcc", date_format("transaction_timestamp", "yyyy-MM").alias("period")
    ).agg(
        count("*").alias("transaction_count"),
        hll_sketch_agg(xxhash64("customer_id"), _HLL_REGISTER_BITS).alias("customers"),
    )
    table = warehouse.store("mart", "category_reach_sketches")
    table.replace(filter_not_null(monthly, "period"))

    sketches = table.read()
    overall = sketches.groupBy("mcc", lit("all").alias("period")).agg(
        F.sum("transaction_count").alias("transaction_count"),
        hll_union_agg("customers").alias("customers"),
    )
    estimate = hll_sketch_estimate("customers").alias("customer_estimate")
    return sketches.unionByName(overall).select(
        "mcc", "period", "transaction_count", estimate
    )


def approx_spend_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per merchant category code.

    The sketch uses doubles, which can lose precision, so a second pass recovers the exact amount for each estimate.
    """
    spend = col("spend_uah")
    spend_double = spend.cast("double")
    purchases = materialize(
        Warehouse(spark, source)["purchases"].select(
            "mcc", spend, spend_double.alias("rounded")
        )
    )
    percentiles = percentile_approx(
        "rounded", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = materialize(
        purchases.groupBy("mcc").agg(percentiles.alias("estimates"))
    )
    quantile_cols = (
        F.max(when(col("rounded") == col("estimates")[i], spend)).alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return (
        lookup_join(purchases, broadcast_if_small(estimates), ["mcc"])
        .groupBy("mcc")
        .agg(
            count("*").alias("purchase_count"),
            F.min(spend).alias("min_uah"),
            *quantile_cols,
            F.max(spend).alias("max_uah"),
        )
    )


def approx_frequent_merchants(
    spark: SparkSession, source: str, min_share: float = 0.0045
) -> DataFrame:
    """Return merchants whose estimated count is at least ``min_share`` of all transactions at named merchants.

    Each task builds one frequent-items sketch, so the long tail of names is never shuffled. The sketches are merged in
    two stages, so no single task has to read them all.
    """
    transactions = filter_named_merchants(
        with_merchant(Warehouse(spark, source)["stg_transactions"])
    )
    num_counters = lit(_MERCHANT_COUNTERS)
    partial_sketches = (
        transactions.withColumn(
            "merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS
        )
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("merchant_name"), num_counters
            ).alias("sketch"),
            count("*").alias("total_count"),
        )
    )
    # Spark fails when merging zero sketches. Grouping by a constant means an empty task has no group to merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total_count").alias("total_count"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), num_counters)
    estimates = merged.select(
        inline(top_k).alias("merchant_name", "count_estimate"), "total_count"
    )
    return estimates.where(col("count_estimate") >= min_share * col("total_count"))
