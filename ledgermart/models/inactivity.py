"""Customer inactivity (churn) prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    transform,
    when,
)

from ledgermart.models.learning import (
    CUTOFF_DATE,
    MAX_ITERATIONS,
    fit_logistic_regression,
)
from ledgermart.runtime.scratch import materialize
from ledgermart.warehouse import Warehouse

_SNAPSHOT_INTERVAL_DAYS = 30
# Lookback periods for counting purchase days, as fractions of the window.
_LOOKBACK_FRACTIONS = (1 / 6, 1 / 3, 2 / 3, 1)


def predict_inactivity(
    spark: SparkSession,
    source: str,
    cut_off: date = CUTOFF_DATE,
    window_days: int = 60,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability that a customer who purchased in the window before ``cut_off`` is inactive in the next.

    ``went_inactive`` is the observed label. The model trains on earlier snapshots, taken every 30 days across the
    full history, whose labels were all known by the cutoff.
    """
    daily_purchases = (
        Warehouse(spark, source)["customer_purchases"]
        .groupBy("customer_id", "transaction_date")
        .count()
    )
    # Age 1 is the day before the snapshot; ages of 0 and below fall in its label window.
    days_back = datediff(lit(cut_off), "transaction_date")
    age = days_back - col("shift")
    # Assign each day to the cutoff snapshot and to the few training snapshots within one window of that day.
    min_index, max_index = (
        floor(days / _SNAPSHOT_INTERVAL_DAYS)
        for days in (days_back - 2 * window_days, days_back)
    )
    snapshot_indices = F.filter(
        sequence(min_index, max_index), lambda index: index >= 0
    )
    offsets = array_prepend(
        transform(
            snapshot_indices,
            lambda index: window_days + index * _SNAPSHOT_INTERVAL_DAYS,
        ),
        0,
    )
    windowed = daily_purchases.withColumn("shift", explode(offsets)).where(
        age.between(1 - window_days, window_days)
    )
    lookbacks = {
        f"buying_days_{i}": fraction * window_days
        for i, fraction in enumerate(_LOOKBACK_FRACTIONS)
    }
    snapshots = materialize(
        windowed.groupBy("customer_id", "shift")
        .agg(
            (F.min(age) > 0).alias("went_inactive"),
            F.min(when(age > 0, age)).alias("days_since_last"),
            F.sum(when(age > 0, col("count"))).alias("purchases"),
            *(
                count_if(age.between(1, days)).alias(name)
                for name, days in lookbacks.items()
            ),
        )
        .where(col("purchases") > 0)
    )
    features = [
        col("days_since_last"),
        *map(log1p, ["days_since_last", "purchases", *lookbacks]),
    ]
    score = fit_logistic_regression(
        snapshots.where(col("shift") > 0),
        features,
        "went_inactive",
        None,
        max_iterations,
    )
    return snapshots.where(col("shift") == 0).select(
        "customer_id", "went_inactive", score.alias("score")
    )
