"""Customer segmentation by purchase category."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, sqrt, zip_with

from ledgermart.mart.ledger import with_category
from ledgermart.models.learning import (
    MAX_ITERATIONS,
    collect_count_map,
    to_proportion_vector,
    assign_clusters,
)
from ledgermart.operators.matching import filter_not_null
from ledgermart.warehouse import Warehouse


def customer_segments(
    spark: SparkSession,
    source: str,
    segments: int = 6,
    min_purchases: int = 10,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster customers by their share of purchases per category; ``distance`` is measured to the segment centroid."""
    warehouse = Warehouse(spark, source)
    mcc_categories = filter_not_null(warehouse["mcc_categories"], "category")
    # The feature dimensions. Safe to collect: there is at most one category per four-digit MCC.
    categories = lit(
        sorted(
            name for (name,) in mcc_categories.select("category").distinct().collect()
        )
    )
    purchases = filter_not_null(
        with_category(warehouse["customer_purchases"], mcc_categories), "category"
    )
    profiles = (
        purchases.groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("purchase_count"),
            collect_count_map("category", "count").alias("profile"),
        )
        .where(col("purchase_count") >= min_purchases)
        .withColumn(
            "profile",
            to_proportion_vector(
                "profile", "purchase_count", categories.cast("array<string>")
            ),
        )
    )
    clustered = assign_clusters(
        profiles, "customer_id", "profile", segments, "segment", max_iterations
    )

    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per segment.
    joined = clustered.join(broadcast(centroids), "segment")
    return joined.select(
        "customer_id", "purchase_count", "segment", distance.alias("distance")
    )
