"""Tests for model quality on held-out data and for the absence of data leakage."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgermart.crosscheck import build_reference_sql
from ledgermart.models.anomalies import (
    unusual_customer_scores,
    with_mahalanobis_distance,
)
from ledgermart.models.codes import predict_missing_mcc
from ledgermart.models.disputes import predict_disputes
from ledgermart.models.forecast import forecast_daily_volume
from ledgermart.models.inactivity import predict_inactivity
from ledgermart.models.learning import (
    CUTOFF_DATE,
    ConvergenceWarning,
    fit_logistic_regression,
    assign_clusters,
)
from ledgermart.models.segments import customer_segments
from ledgermart.models.suggestions import (
    recommend_unvisited_merchants,
    recommend_merchants,
)
from ledgermart.sources.schemas import FEEDS
from tests.support import count_rows, make_raw_event, run_sql, write_raw_tables


@pytest.fixture(scope="module")
def source(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def purchases(source):
    return run_sql(build_reference_sql("purchases"), source).to_pandas()


@pytest.fixture
def altered(source, tmp_path):
    """Return a factory that copies the sample dataset, applying the given transform to each named table."""

    def write_dataset(**transforms):
        tables = {
            name: pq.read_table(f"{source}/{name}.parquet").to_pylist()
            for name in FEEDS
        }
        return write_raw_tables(
            tmp_path,
            **{
                **tables,
                **{
                    name: transform(tables[name])
                    for name, transform in transforms.items()
                },
            },
        )

    return write_dataset


def get_transaction_ids_since(source, start_date):
    transactions = run_sql(
        f"SELECT * FROM ({build_reference_sql('stg_transactions')}) WHERE transaction_timestamp >= '{start_date}'",
        source,
    )
    return set(transactions["transaction_id"].to_pylist())


def make_exclusion_filter(ids):
    return lambda rows: [row for row in rows if row["transaction_id"] not in ids]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_mcc_prediction_is_accurate_without_label_leakage(spark, source, altered):
    predictions_df = predict_missing_mcc(spark, source)
    test_set = predictions_df.where("role = 'test'").toPandas()
    assert (test_set.mcc == test_set.predicted_mcc).mean() > 0.95
    assert predictions_df.where(
        "NOT coalesce(predicted_mcc, '') RLIKE '^[0-9]{4}$'"
    ).isEmpty()

    test_ids = set(test_set.transaction_id)
    relabeled_source = altered(
        raw_transactions=lambda rows: [
            {**row, "mcc": "0000"} if row["transaction_id"] in test_ids else row
            for row in rows
        ]
    )
    columns = ["transaction_id", "predicted_mcc"]
    assert count_rows(
        predict_missing_mcc(spark, relabeled_source), *columns
    ) == count_rows(predictions_df, *columns)


def test_segments_are_compact_and_report_distance_to_centroid(spark, source, purchases):
    counts = pd.crosstab(purchases.customer_id, purchases.category)
    counts = counts[counts.sum(axis=1) >= 10]
    segments = (
        customer_segments(spark, source)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert segments.purchase_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments.segment) == set(range(6))

    profiles = counts.div(counts.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None]
        - profiles.groupby(segments.segment).mean().to_numpy(),
        axis=2,
    )
    assert segments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(segments)), segments.segment]
    )
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (segments.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, kinds):
    df = spark.range(5).selectExpr("id", f"array(double(id % {kinds}), 1d) AS profile")
    clustered_df = assign_clusters(df, "id", "profile", 6, "cluster")
    assert (
        len(count_rows(clustered_df, "cluster"))
        == clustered_df.select("profile", "cluster").distinct().count()
        == kinds
    )


def test_inactivity_prediction_uses_only_data_before_cutoff(spark, source, altered):
    predictions = predict_inactivity(spark, source).toPandas().set_index("customer_id")
    assert (
        predictions.score.between(0, 1).all()
        and compute_roc_auc(predictions.went_inactive, predictions.score) >= 0.7
    )
    pre_cutoff_predictions = predict_inactivity(
        spark,
        altered(
            raw_transactions=make_exclusion_filter(
                get_transaction_ids_since(source, CUTOFF_DATE)
            )
        ),
    ).toPandas()
    assert pre_cutoff_predictions.went_inactive.all()
    assert dict(
        zip(pre_cutoff_predictions.customer_id, pre_cutoff_predictions.score)
    ) == pytest.approx(predictions.score.to_dict())


def test_inactivity_model_trains_on_full_purchase_history(spark, tmp_path):
    def predict_score(*days_before_cutoff):
        common_fields = {
            "account_id": "a",
            "amount": -1,
            "currency": "UAH",
            "description": "Pokupka: Shop",
        }
        timestamps = (
            f"{CUTOFF_DATE - timedelta(days)} 12:00:00" for days in days_before_cutoff
        )
        transactions = [
            {
                "transaction_id": timestamp,
                "transaction_date": timestamp,
                **common_fields,
            }
            for timestamp in timestamps
        ]
        accounts = [{"id": "a", "customer_id": "c"}]
        source = write_raw_tables(
            tmp_path / str(len(transactions)),
            raw_transactions=transactions,
            raw_accounts=accounts,
        )
        return predict_inactivity(spark, source).first().score

    # A single purchase from years ago appears in two training snapshots, both labeled inactive.
    assert (predict_score(1), predict_score(1, 2000)) == pytest.approx((1 / 2, 3 / 4))


def test_fit_warns_when_max_iterations_is_reached(spark):
    df = spark.range(200).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS profile", "sin(id) > cos(id) AS label"
    )
    with pytest.warns(ConvergenceWarning, match="k-means"):
        assign_clusters(df, "id", "profile", 5, "cluster", max_iterations=1)
    with pytest.warns(ConvergenceWarning, match="regression"):
        fit_logistic_regression(df, [col("profile")[0]], "label", max_iterations=1)


def test_dispute_prediction_uses_only_chats_before_cutoff(
    spark, source, altered, purchases
):
    predictions = predict_disputes(spark, source).toPandas().set_index("transaction_id")
    disputed_ids = set(
        run_sql(build_reference_sql("disputed_transactions"), source)[
            "transaction_id"
        ].to_pylist()
    )
    scored_ids = purchases[purchases.day >= CUTOFF_DATE].transaction_id
    assert predictions.disputed.to_dict() == {
        transaction_id: transaction_id in disputed_ids for transaction_id in scored_ids
    }
    assert (
        predictions.score.between(0, 1).all()
        and compute_roc_auc(predictions.disputed, predictions.score) >= 0.65
    )

    cutoff_time = datetime.combine(CUTOFF_DATE, datetime.min.time(), UTC)
    pre_cutoff_source = altered(
        raw_app_events=lambda rows: [
            row for row in rows if row["_ingested_at"] < cutoff_time
        ]
    )
    pre_cutoff_df = predict_disputes(spark, pre_cutoff_source)
    assert dict(
        pre_cutoff_df.select("transaction_id", "score").collect()
    ) == pytest.approx(predictions.score.to_dict())


def test_forecast_beats_seasonal_naive_baseline(spark, source, altered):
    train_end_date = date(2024, 9, 1)
    transactions = run_sql(build_reference_sql("stg_transactions"), source).to_pandas()
    daily_counts = (
        transactions.groupby(["mcc", transactions.transaction_timestamp.dt.date])
        .size()
        .to_dict()
    )
    forecasts = forecast_daily_volume(spark, source).collect()
    assert all(
        row.actual == daily_counts.get(row[:2], 0) and row.forecast >= 0
        for row in forecasts
    )

    def predict_seasonal_naive(row):
        return daily_counts.get(
            (
                row.mcc,
                train_end_date
                - timedelta(days=(train_end_date - row.forecast_date).days % 7),
            ),
            0,
        )

    total_abs_error = sum(abs(row.actual - row.forecast) for row in forecasts)
    assert total_abs_error <= 0.9 * sum(
        abs(row.actual - predict_seasonal_naive(row)) for row in forecasts
    )
    pre_cutoff_forecasts = forecast_daily_volume(
        spark,
        altered(
            raw_transactions=make_exclusion_filter(
                get_transaction_ids_since(source, "2024-09-02")
            )
        ),
    ).collect()
    assert {row[:2]: row.forecast for row in pre_cutoff_forecasts} == pytest.approx(
        {row[:2]: row.forecast for row in forecasts}
    )


def test_recommendations_beat_popularity_baseline(spark, source, altered, purchases):
    valid_purchases = purchases[
        purchases.customer_id.notna() & (purchases.merchant_name.fillna("") != "")
    ]
    train_set = valid_purchases[valid_purchases.day < CUTOFF_DATE]
    test_set = valid_purchases[valid_purchases.day >= CUTOFF_DATE]
    visited_by_customer = train_set.groupby("customer_id").merchant_name.agg(set)[
        train_set.groupby("customer_id").size() >= 5
    ]
    popular_merchants = (
        train_set.groupby("merchant_name")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (customer_id, merchant)
        for customer_id, visited in visited_by_customer.items()
        for merchant in [
            merchant for merchant in popular_merchants if merchant not in visited
        ][:5]
    }

    recommendations_df = recommend_merchants(spark, source)
    recommended_pairs = set(
        count_rows(recommendations_df, "customer_id", "merchant_name")
    )
    assert count_rows(recommendations_df, "customer_id", "rank") == {
        (customer_id, rank): 1
        for customer_id in visited_by_customer.index
        for rank in range(1, 6)
    }
    assert len(recommended_pairs) == 5 * len(visited_by_customer) and not any(
        merchant in visited_by_customer[customer_id]
        for customer_id, merchant in recommended_pairs
    )
    purchased_pairs = set(zip(test_set.customer_id, test_set.merchant_name))
    assert len(recommended_pairs & purchased_pairs) > len(
        baseline_pairs & purchased_pairs
    )
    assert count_rows(
        recommend_merchants(
            spark,
            altered(
                raw_transactions=make_exclusion_filter(
                    get_transaction_ids_since(source, CUTOFF_DATE)
                )
            ),
        )
    ) == count_rows(recommendations_df)


def test_recommendations_skip_visited_merchants_and_stop_when_ranking_is_exhausted(
    spark, either_size
):
    ranking_rows = [
        (0, merchant, position) for position, merchant in enumerate("abcdef", start=1)
    ]
    rankings_df = spark.createDataFrame(
        ranking_rows, ["group", "merchant_name", "position"]
    )
    visited_by_customer = {"some": "abd", "most": "abcef", "all": "abcdef"}
    visits = [
        (customer_id, 0, merchant)
        for customer_id, merchants in visited_by_customer.items()
        for merchant in merchants
    ]
    recommendations_df = recommend_unvisited_merchants(
        spark.createDataFrame(visits, ["customer_id", "group", "merchant_name"]),
        rankings_df,
        count=2,
    )
    assert sorted(count_rows(recommendations_df)) == [
        ("most", 1, "d"),
        ("some", 1, "c"),
        ("some", 2, "e"),
    ]


def test_account_takeover_gets_highest_anomaly_score(spark, altered):
    # Simulate an account takeover: many failed logins from many devices, then large transfers at night.
    logins = [
        make_raw_event(
            f"x{n}", "login_failed", "2024-05-01 02:00:00", "victim", device=f"d{n}"
        )
        for n in range(60)
    ]
    base_transfer = {
        "account_id": "v",
        "amount": -90_000,
        "currency": "UAH",
        "description": "Perekaz na kartu",
    }
    transfers = [
        {
            **base_transfer,
            "transaction_id": f"x{n}",
            "transaction_date": "2024-05-01 02:10:00",
        }
        for n in range(30)
    ]
    takeover_source = altered(
        raw_customers=lambda rows: [*rows, {"id": "victim"}],
        raw_accounts=lambda rows: [*rows, {"id": "v", "customer_id": "victim"}],
        raw_transactions=lambda rows: rows + transfers,
        raw_app_events=lambda rows: rows + logins,
    )
    ranking = (
        unusual_customer_scores(spark, takeover_source).toPandas().sort_values("rank")
    )
    assert ranking.customer_id.iloc[0] == "victim" and ranking.customer_id.is_unique
    assert (
        list(ranking["rank"]) == list(range(1, len(ranking) + 1))
        and ranking.score.is_monotonic_decreasing
    )


def test_mahalanobis_distance_detects_multivariate_outlier(spark):
    df = spark.createDataFrame(
        [(n, n, 1) for n in range(100)] + [(25, 75, 1)], "a int, b int, constant int"
    )
    top_outlier = (
        with_mahalanobis_distance(df, df.columns)
        .orderBy("score", ascending=False)
        .first()
    )
    assert (top_outlier.a, top_outlier.b) == (25, 75)
