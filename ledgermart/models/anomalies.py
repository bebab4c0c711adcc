"""Anomaly detection on customer behaviour."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    log1p,
    lower,
    sqrt,
    struct,
    zeroifnull,
)

from ledgermart.functions.dates import is_night
from ledgermart.mart.ledger import with_owner
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize
from ledgermart.warehouse import Warehouse

# Added to the diagonal of the correlation matrix so that near-collinear features do not amplify noise.
_RIDGE_PENALTY = 0.05
_ID_COLUMNS = ["customer_id", "status"]


def unusual_customer_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers by descending anomaly score for manual review, and report each one's most extreme feature.

    The score is the Mahalanobis distance of a customer's features from the mean. It is high for an extreme value,
    and also for a rare combination of typical values, such as many devices with few logins.
    """
    features = materialize(_build_customer_features(Warehouse(spark, source)))
    scored = with_mahalanobis_distance(
        features, [name for name in features.columns if name not in _ID_COLUMNS]
    )
    review_queue = scored.select(
        *_ID_COLUMNS,
        "score",
        "main_reason",
        "reason_z_score",
        (-col("score")).alias("order"),
    )
    review_queue = materialize(review_queue.withColumn("queue", lit(0)))
    ranked = Timeline.of(
        review_queue, ["queue"], ["order", "customer_id"]
    ).with_position("rank")
    return ranked.rows.select(
        "rank", *_ID_COLUMNS, "score", "main_reason", "reason_z_score"
    )


def with_mahalanobis_distance(rows: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Add the Mahalanobis ``score`` over ``feature_cols``, plus the name and z-score of the most extreme feature."""
    pairs = list(combinations_with_replacement(range(len(feature_cols)), 2))
    moments = rows.select(
        array(*(zeroifnull(avg(name)) for name in feature_cols)),
        array(
            *(zeroifnull(covar_pop(feature_cols[i], feature_cols[j])) for i, j in pairs)
        ),
    ).first()
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    for (i, j), value in zip(pairs, moments[1]):
        covariance[i, j] = covariance[j, i] = value
    stddevs = np.sqrt(np.diag(covariance))
    stddevs[stddevs < 1e-12] = 1
    correlation = covariance / np.outer(stddevs, stddevs) + _RIDGE_PENALTY * np.eye(
        len(feature_cols)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(correlation))

    z_scores = {
        f"_z_{name}": (col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_cols, moments[0], stddevs.tolist())
    }
    z_cols = [col(name) for name in z_scores]
    whitened = (
        sum(coef * z for coef, z in zip(row[: i + 1], z_cols))
        for i, row in enumerate(whitening.tolist())
    )
    reasons = (
        struct(F.abs(z).alias("size"), lit(name).alias("name"), z.alias("z"))
        for name, z in zip(feature_cols, z_cols)
    )
    top_reason = array_max(array(*reasons))
    return rows.withColumns(z_scores).select(
        *rows.columns,
        F.round(sqrt(sum(component**2 for component in whitened)), 6).alias("score"),
        top_reason["name"].alias("main_reason"),
        F.round(top_reason["z"], 6).alias("reason_z_score"),
    )


def _build_customer_features(warehouse: Warehouse) -> DataFrame:
    """Build one feature row per customer. Counts and amounts are log-scaled, and missing activity is zero-filled."""
    amount = col("amount_uah").cast("double")
    transaction_type = col("transaction_type")

    def smoothed_share(condition: Column) -> Column:
        # Shrink towards zero so that customers with few transactions do not get extreme shares.
        return count_if(condition) / (count("*") + 10)

    def log_event_count(event_type: str) -> Column:
        return log1p(count_if(lower("event_type") == event_type))

    transactions = with_owner(
        warehouse["described_transactions"], warehouse["stg_accounts"], "inner"
    )
    transaction_features = transactions.groupBy("customer_id").agg(
        log1p(count("*")).alias("transactions"),
        log1p(F.sum(greatest(amount, lit(0)))).alias("money_in"),
        log1p(F.sum(greatest(-amount, lit(0)))).alias("money_out"),
        log1p(F.max(F.abs(amount))).alias("largest_amount"),
        smoothed_share(col("currency_code") != warehouse.rules.base_currency).alias(
            "foreign_share"
        ),
        smoothed_share(is_night("transaction_timestamp")).alias("night_share"),
        smoothed_share(transaction_type == "ATM Withdrawal").alias("cash_share"),
        smoothed_share(transaction_type == "P2P Transfer").alias("transfer_share"),
    )
    events_by_customer = warehouse["unique_app_events"].groupBy("customer_id")
    app_features = events_by_customer.agg(
        log_event_count("user_login").alias("logins"),
        log_event_count("login_failed").alias("failed_logins"),
        log_event_count("password_change_attempt").alias("password_changes"),
        log1p(count_distinct("device")).alias("devices"),
    )
    customers = warehouse["stg_customers"].select(_ID_COLUMNS)
    return (
        customers.join(transaction_features, "customer_id", "left")
        .join(app_features, "customer_id", "left")
        .fillna(0.0)
    )
