"""Imputation of missing merchant category codes (MCCs)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from ledgermart.functions.dates import day_start
from ledgermart.functions.text import letters_only
from ledgermart.mart.ledger import with_shop
from ledgermart.models.learning import CUTOFF_DATE
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.runtime.scratch import materialize
from ledgermart.staging.transforms import UNKNOWN_MCC
from ledgermart.warehouse import Warehouse


def predict_missing_mcc(
    spark: SparkSession, source: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the MCC of transactions without a valid one (role ``fill``) and of labelled ones from ``cut_off`` on.

    The latter (role ``test``) form the holdout set. The model trains on labelled transactions before the cutoff. A
    known shop gets its most frequent MCC, an unseen shop gets the MCC of its most predictive token, and the rest fall
    back to the most frequent MCC overall.
    """
    transaction_ts = col("transaction_timestamp")
    role = col("role")
    role_expr = when(~col("mcc").rlike(r"\A\d{4}\z"), "fill").when(
        transaction_ts < day_start(cut_off), "train"
    )
    transactions = materialize(
        with_shop(Warehouse(spark, source)["stg_transactions"]).select(
            "transaction_id",
            role_expr.when(transaction_ts.isNotNull(), "test").alias("role"),
            "mcc",
            coalesce("shop", lit("")).alias("shop"),
        )
    )
    shop_counts = materialize(
        transactions.groupBy(
            "shop", when(role == "train", col("mcc")).alias("code")
        ).count()
    )
    mcc_counts = (
        filter_not_null(shop_counts, "code")
        .groupBy("code")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent_mcc = mcc_counts.select(
        max_by("code", struct("count", "code"))
    ).scalar()

    predictions = lookup_join(
        transactions.where(role != "train"), _predict_codes(shop_counts), ["shop"]
    )
    predicted_mcc = coalesce("code", most_frequent_mcc, lit(UNKNOWN_MCC))
    return predictions.select(
        "transaction_id", role, "mcc", predicted_mcc.alias("predicted_mcc")
    )


def _predict_codes(shop_counts: DataFrame) -> DataFrame:
    """Predict ``code`` for each shop that shares a token (its full name or a single word) with a labelled shop."""
    words = array_distinct(regexp_extract_all("shop", lit(r"\p{L}+"), 0))
    exploded = shop_counts.select(
        "*",
        posexplode(array_prepend(words, letters_only(col("shop")))).alias(
            "place", "text"
        ),
    )
    tokens = exploded.withColumn("is_whole_name", col("place") == 0)
    token_keys = ["is_whole_name", "text"]

    votes = (
        filter_not_null(tokens, "code")
        .groupBy(*token_keys, "code")
        .agg(F.sum("count").alias("votes"))
    )
    token_predictions = votes.groupBy(token_keys).agg(
        max_by("code", struct("votes", "code")).alias("code"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )
    candidates = lookup_join(
        tokens.drop("code"), token_predictions, token_keys, "inner"
    )
    return candidates.groupBy("shop").agg(
        max_by("code", struct("is_whole_name", "confidence", "code")).alias("code")
    )
