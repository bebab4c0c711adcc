"""Per-customer merchant recommendations for cashback offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from ledgermart.mart.ledger import filter_named_merchants, with_owner
from ledgermart.models.learning import (
    CUTOFF_DATE,
    collect_count_map,
    to_proportion_vector,
    assign_clusters,
)
from ledgermart.operators.matching import lookup_join
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.warehouse import Warehouse

_NUM_CLUSTERS = 8
# MCCs are feature-hashed into this many dimensions, which bounds the profile size regardless of MCC cardinality.
_PROFILE_DIMENSIONS = 256
# Prior weight, in visits, for smoothing a cluster's MCC preference towards that of all customers.
_PRIOR_VISITS = 50


def recommend_merchants(
    spark: SparkSession,
    source: str,
    cut_off: date = CUTOFF_DATE,
    count: int = 5,
    min_purchases: int = 5,
) -> DataFrame:
    """Recommend the top ``count`` merchants not visited before ``cut_off`` to customers who meet ``min_purchases``.

    Customers are clustered by the MCCs of the merchants they visit. Within each cluster, all merchants are ranked by
    customer count times the cluster's lift for their MCC, and each customer gets the highest-ranked unvisited ones.
    """
    warehouse = Warehouse(spark, source)
    purchases = filter_named_merchants(
        warehouse["purchases"].where(col("transaction_date") < cut_off)
    )
    customer_purchases = with_owner(purchases, warehouse["stg_accounts"], "inner")
    visits, metrics = materialize_with_metrics(
        customer_purchases.groupBy("customer_id", "merchant_name").agg(
            F.count("*").alias("purchases"), F.max("mcc").alias("mcc")
        )
    )
    visits = materialize(
        lookup_join(
            visits.drop("purchases"),
            _cluster_customers(visits),
            ["customer_id"],
            "inner",
        )
    )
    rankings = materialize(_rank_merchants_by_cluster(visits, max(metrics["rows"], 1)))
    return recommend_unvisited_merchants(
        visits.where(col("purchases") >= min_purchases), rankings, count
    )


def _cluster_customers(visits: DataFrame) -> DataFrame:
    hash_bucket = pmod(F.hash("mcc"), lit(_PROFILE_DIMENSIONS)).alias("slot")
    profiles = (
        visits.groupBy("customer_id", hash_bucket)
        .agg(F.count("*").alias("merchants"), F.sum("purchases").alias("purchases"))
        .groupBy("customer_id")
        .agg(
            collect_count_map("slot", "merchants").alias("profile"),
            F.sum("merchants").alias("merchants"),
            F.sum("purchases").alias("purchases"),
        )
        .withColumn(
            "profile",
            to_proportion_vector(
                "profile", "merchants", sequence(lit(0), lit(_PROFILE_DIMENSIONS - 1))
            ),
        )
        # The square root transform stops a few very common MCCs from dominating the clustering.
        .withColumn("profile", transform("profile", lambda share: sqrt(share)))
    )
    return assign_clusters(
        profiles, "customer_id", "profile", _NUM_CLUSTERS, "group"
    ).drop("profile", "merchants")


def _rank_merchants_by_cluster(visits: DataFrame, total_visits: int) -> DataFrame:
    """Return every merchant's 1-based ``position`` in each cluster's ranking."""
    merchant_mcc_counts = visits.groupBy("merchant_name", "mcc").count()
    merchants = merchant_mcc_counts.groupBy("merchant_name").agg(
        F.sum("count").alias("customers"),
        max_by("mcc", struct("count", "mcc")).alias("mcc"),
    )
    preferences = materialize(
        visits.groupBy("group", "mcc").agg(F.count("*").alias("visits"))
    )
    mcc_shares = preferences.groupBy("mcc").agg(
        (F.sum("visits") / total_visits).alias("usual_share")
    )
    cluster_totals = preferences.groupBy("group").agg(
        F.sum("visits").alias("group_visits")
    )

    candidates = lookup_join(merchants, mcc_shares, ["mcc"]).withColumn(
        "group", explode(lit(list(range(_NUM_CLUSTERS))))
    )
    candidates = lookup_join(
        lookup_join(candidates, cluster_totals, ["group"], "inner"),
        preferences,
        ["group", "mcc"],
    )
    overall_share = col("usual_share")
    cluster_share = (zeroifnull("visits") + _PRIOR_VISITS * overall_share) / (
        col("group_visits") + _PRIOR_VISITS
    )
    score = col("customers") * cluster_share / overall_share
    scored = materialize(
        candidates.select("group", "merchant_name", (-score).alias("order"))
    )
    return (
        Timeline.of(scored, ["group"], ["order", "merchant_name"])
        .with_position("position")
        .rows.drop("order")
    )


def recommend_unvisited_merchants(
    visits: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` merchants from their cluster's ranking, excluding those in their ``visits``.

    The n-th unvisited position is n plus the number of visited positions preceded by fewer than n unvisited ones. The
    cost therefore scales with the number of visits, and no cross join of customers and merchants is needed.
    """
    visited = lookup_join(visits, rankings, ["group", "merchant_name"], "inner").select(
        "customer_id", "group", "position"
    )
    numbered = (
        Timeline.of(visited, ["customer_id"], ["position"], key_source=visits)
        .with_position("nth_used")
        .rows
    )
    unvisited_before = col("position") - col("nth_used")
    rank_positions = (
        struct(
            lit(rank).alias("rank"),
            (rank + count_if(unvisited_before < rank)).alias("position"),
        )
        for rank in range(1, count + 1)
    )
    top_positions = (
        numbered.groupBy("customer_id", "group")
        .agg(array(*rank_positions).alias("picks"))
        .select("*", inline("picks"))
    )
    return lookup_join(top_positions, rankings, ["group", "position"], "inner").select(
        "customer_id", "rank", "merchant_name"
    )
