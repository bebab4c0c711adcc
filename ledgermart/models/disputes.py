"""Dispute risk scoring for purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, log1p, try_divide, zeroifnull

from ledgermart.functions.dates import is_night, day_start
from ledgermart.models.learning import (
    CUTOFF_DATE,
    MAX_ITERATIONS,
    fit_logistic_regression,
)
from ledgermart.operators.matching import lookup_join
from ledgermart.reports.risk import get_dispute_chats
from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.warehouse import Warehouse

# Prior weight, in disputes, for smoothing each MCC's dispute rate towards the overall rate.
_PRIOR_DISPUTES = 2


def predict_disputes(
    spark: SparkSession,
    source: str,
    cut_off: date = CUTOFF_DATE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score each purchase from ``cut_off`` on using its amount, currency, time of day and its MCC's dispute history.

    Training uses only purchases made and chats ingested before the cutoff. The ``disputed`` output uses all chats.
    """
    warehouse = Warehouse(spark, source)
    chats = get_dispute_chats(warehouse["unique_app_events"]).groupBy("transaction_id")
    disputes = materialize(chats.agg(F.min("_ingested_at").alias("disputed_at")))
    base_features = {
        "size": F.round(log1p(col("spend_uah").cast("double")), 1),
        "is_foreign": col("currency_code") != warehouse.rules.base_currency,
        "is_night": is_night("transaction_timestamp"),
    }
    purchases = materialize(
        lookup_join(
            warehouse["purchases"].withColumns(base_features),
            disputes,
            ["transaction_id"],
        ).select(
            "transaction_id",
            "mcc",
            *base_features,
            "disputed_at",
            (col("transaction_date") < cut_off).alias("is_past"),
        )
    )

    # Aggregate purchases with identical features into weighted examples, so training cost does not grow with the ledger.
    label = coalesce(col("disputed_at") < day_start(cut_off), lit(False)).alias(
        "disputed"
    )
    total_count = F.sum("count")
    disputed_count = F.sum(col("count") * col("disputed").cast("int"))
    train_df, metrics = materialize_with_metrics(
        purchases.where("is_past").groupBy("mcc", *base_features, label).count(),
        rate=zeroifnull(try_divide(disputed_count, total_count)),
    )
    relative_risk = (disputed_count + _PRIOR_DISPUTES) / (
        total_count * metrics["rate"] + _PRIOR_DISPUTES
    )
    mcc_risk = broadcast_if_small(
        train_df.groupBy("mcc").agg(log(relative_risk).alias("code_risk"))
    )

    features = [*map(col, base_features), zeroifnull("code_risk")]
    score = fit_logistic_regression(
        lookup_join(train_df, mcc_risk, ["mcc"]),
        features,
        "disputed",
        "count",
        max_iterations,
    )
    return lookup_join(purchases.where(~col("is_past")), mcc_risk, ["mcc"]).select(
        "transaction_id",
        col("disputed_at").isNotNull().alias("disputed"),
        score.alias("score"),
    )
