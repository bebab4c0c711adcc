"""Transaction volume forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    get,
    lit,
    sequence,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from ledgermart.reports.period import PERIOD_START
from ledgermart.runtime.scratch import materialize_with_metrics
from ledgermart.warehouse import Warehouse

_HALF_LIFE_DAYS = 56
# Prior weight, in transactions, for smoothing each MCC's weekly seasonality towards the overall seasonality.
_PRIOR_TRANSACTIONS = 500
_WEEKDAYS = range(7)


def forecast_daily_volume(
    spark: SparkSession,
    source: str,
    history_start: date = PERIOD_START,
    history_end: date = date(2024, 9, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily transaction counts per MCC over the horizon and return them alongside the actual counts.

    The forecast is the MCC's level (an exponentially weighted mean of its history) times its weekday factor.
    Both reduce to sums, so all MCCs are fitted in one aggregation and days without transactions need no gap filling.
    """
    history = [
        history_end - timedelta(days=age)
        for age in range((history_end - history_start).days + 1)
    ]
    if len(history) < len(_WEEKDAYS):
        raise ValueError("the history must cover at least a week")
    day, count = col("day"), col("count")
    in_history = day.between(history_start, history_end)
    weekday_counts = array(
        *(
            F.sum(when(in_history & (weekday(day) == i), count).otherwise(0))
            for i in _WEEKDAYS
        )
    )
    transactions = Warehouse(spark, source)["stg_transactions"]
    daily_counts, metrics = materialize_with_metrics(
        transactions.groupBy(
            "mcc", to_date("transaction_timestamp").alias("day")
        ).count(),
        **{str(i): zeroifnull(weekday_counts[i]) for i in _WEEKDAYS},
    )

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weighted_sum = F.sum(count * F.pow(lit(decay), datediff(lit(history_end), day)))
    level = weighted_sum / sum(decay**age for age in range(len(history)))
    fitted = (
        daily_counts.where(in_history)
        .groupBy("mcc")
        .agg(level.alias("level"), weekday_counts.alias("per_weekday"))
    )
    factors = _compute_weekday_factors(
        col("per_weekday"), [metrics[str(i)] for i in _WEEKDAYS], history
    )

    horizon = sequence(
        lit(history_end + timedelta(days=1)),
        lit(history_end + timedelta(days=horizon_days)),
    )
    forecast_days = fitted.withColumn("factors", factors).withColumn(
        "day", explode(horizon)
    )
    return forecast_days.join(daily_counts, ["mcc", "day"], "left").select(
        "mcc",
        day.alias("forecast_date"),
        zeroifnull(count).alias("actual"),
        (col("level") * get("factors", weekday(day))).alias("forecast"),
    )


def _compute_weekday_factors(
    mcc_counts: Column, overall_counts: list[int], history: list[date]
) -> Column:
    """Divide each weekday's smoothed share of an MCC's transactions by its share of history days, Monday first."""
    mcc_total = sum(mcc_counts[i] for i in _WEEKDAYS)
    overall_total = max(sum(overall_counts), 1)
    factors = []
    for i in _WEEKDAYS:
        share = (
            mcc_counts[i] + _PRIOR_TRANSACTIONS * overall_counts[i] / overall_total
        ) / (mcc_total + _PRIOR_TRANSACTIONS)
        factors.append(
            share * len(history) / sum(day.weekday() == i for day in history)
        )
    return array(*factors)
