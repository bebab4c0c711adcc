"""Tests for data mixture raking (iterative proportional fitting) and sampling."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgermart.llm.jobs import build_balanced_mixture, training_mix
from ledgermart.llm.mixing import is_sampled, fit_mixture, tempered_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import count_rows

TARGET_PROPORTIONS = {
    "source": {"big": 0.4, "mid": 0.35, None: 0.25},
    "lang": {"en": 1, "de": 1},
    "topic": {"0": 1, "1": 1, "2": 2},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with skewed source sizes and a language that is correlated with the source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'big' WHEN id % 10 < 9 THEN 'mid' WHEN id % 20 = 9 THEN 'tiny' END AS source",
        "IF(id % 7 < IF(id % 10 < 7, 6, 2), 'en', 'de') AS lang",
        "id % 3 AS topic",
        "50 + id % 101 AS n_tokens",
    )


def compute_weighted_shares(df, column, weight):
    totals = dict(
        df.groupBy(col(column).cast("string"))
        .agg(F.sum(weight * col("n_tokens")))
        .collect()
    )
    return {
        value: tokens / sum(totals.values())
        for value, tokens in totals.items()
        if value and value in TARGET_PROPORTIONS[column]
    }


def test_marginals_match_targets_in_expectation_and_in_sample(docs):
    mixture = fit_mixture(docs, TARGET_PROPORTIONS, keep_share=0.3)
    assert mixture.tokens == pytest.approx(
        0.3 * docs.agg(F.sum("n_tokens")).first()[0], rel=1e-5
    )
    for column, weights in TARGET_PROPORTIONS.items():
        expected = {
            value: weight / sum(weights.values())
            for value, weight in weights.items()
            if value
        }
        assert compute_weighted_shares(
            mixture.with_probability(docs), column, col("probability")
        ) == pytest.approx(expected, abs=1e-5)
        assert compute_weighted_shares(
            mixture.sample(docs), column, lit(1)
        ) == pytest.approx(expected, abs=0.015)


def test_sampling_rates_are_products_of_per_column_factors(docs):
    rates_df = fit_mixture(docs, TARGET_PROPORTIONS, 0.05).with_probability(
        docs.where("topic = 0")
    )
    rates_df = rates_df.select("source", "lang", "probability")
    rates = {
        (source, lang): rate for source, lang, rate in rates_df.distinct().collect()
    }
    assert math.isclose(
        rates["big", "en"] / rates["big", "de"], rates["mid", "en"] / rates["mid", "de"]
    )
    assert rates["tiny", "en"] == rates[None, "en"]


def test_underrepresented_value_reduces_sample_size_to_preserve_proportions(docs):
    mixture = fit_mixture(
        docs, {"source": {"big": 1, "mid": 1, "absent": 5}}, keep_share=1
    )
    rates = dict(
        mixture.with_probability(docs)
        .select("source", "probability")
        .distinct()
        .collect()
    )
    assert rates == pytest.approx(
        {"big": 2 / 7, "mid": 1, "tiny": 0, None: 0}, abs=1e-3
    )


def test_warns_on_infeasible_targets(spark):
    docs_df = spark.createDataFrame(
        [("a", "x", 5), ("b", "y", 5)], "source string, lang string, n_tokens long"
    )
    with pytest.warns(UserWarning, match="cannot all be met"):
        mixture = fit_mixture(
            docs_df, {"source": {"a": 1, "b": 1}, "lang": {"x": 3, "y": 1}}, 0.5
        )
    assert mixture.largest_gap == pytest.approx(0.25)


def test_sample_depends_only_on_ids_and_seed(docs):
    in_sample = is_sampled(lit(0.5))
    assert count_rows(docs.where(in_sample), "doc_id") == count_rows(
        docs.repartition(7).where(in_sample), "doc_id"
    )
    assert docs.where(
        in_sample & is_sampled(lit(0.5), seed=1)
    ).count() == pytest.approx(10_000, rel=0.05)


def test_tempered_weights_flatten_distribution_and_cap_boost(spark):
    rows = [("a", 64), ("b", 16), ("c", 16), (None, 4), ("d", None)]
    docs_df = spark.createDataFrame(rows, "source string, n_tokens long")
    uncapped = dict(tempered_weights(docs_df, "source", 0.5, most_boost=10).collect())
    assert uncapped == pytest.approx(
        {"a": 8 / 18, "b": 4 / 18, "c": 4 / 18, None: 2 / 18}
    )
    capped = dict(tempered_weights(docs_df, "source", 0.5).collect())
    assert capped == pytest.approx({"a": 0.47, "b": 0.235, "c": 0.235, None: 0.06})


def test_fits_per_source_rates_at_high_cardinality(spark):
    docs_df = spark.range(40_400).selectExpr(
        "id AS source", "IF(id < 400, 1000000, 10000) AS n_tokens"
    )
    mixture = fit_mixture(
        docs_df, {"source": tempered_weights(docs_df, "source", 0.7)}, keep_share=0.6
    )
    rates_df = mixture.with_probability(docs_df).select(
        "n_tokens", F.round("probability", 6).alias("rate")
    )
    assert count_rows(rates_df, "n_tokens", "rate") == {
        (1_000_000, 0.3): 400,
        (10_000, 0.9): 40_000,
    }


def test_raking_scales_to_over_a_million_cells(spark):
    docs_df = spark.range(1001**2).selectExpr(
        "id % 1001 AS source", "id DIV 1001 AS lang", "1 AS n_tokens"
    )
    weights = {str(i): 1 + i % 2 for i in range(1001)}
    rates_df = fit_mixture(
        docs_df, {"source": weights, "lang": weights}, keep_share=0.1
    ).with_probability(docs_df)
    expected = expr("(1 + source % 2) * (1 + lang % 2)") * 0.1 * (1001 / 1501) ** 2
    assert rates_df.agg(F.max(F.abs(col("probability") - expected))).first()[0] < 1e-9


def test_distributed_raking_matches_in_memory_raking(docs):
    distributed, in_memory = (
        fit_mixture(
            docs, TARGET_PROPORTIONS, 0.2, tolerance=1e-3, cells_in_memory=max_cells
        )
        for max_cells in (0, 100)
    )
    assert (distributed.tokens, distributed.largest_gap) == pytest.approx(
        (in_memory.tokens, in_memory.largest_gap)
    )
    rates_df = in_memory.with_probability(
        distributed.with_probability(docs, "one"), "other"
    )
    assert rates_df.where("abs(one - other) < 1e-9").count() == 40_000


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, [None], []])
def test_edge_case_documents_get_valid_probabilities(spark, texts):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts).withColumn("lang", lit(None).cast("string"))
    )
    labels_df, mixture = build_balanced_mixture(docs_df)
    assert mixture.with_probability(labels_df).where(
        col("probability").between(0, 1)
    ).count() == len(texts)


def test_training_mix_job_downsamples_dominant_language(spark, corpus):
    mix_df = training_mix(spark, corpus)
    before, after = (
        compute_weighted_shares(mix_df, "lang", weight)["en"]
        for weight in (lit(1), col("probability"))
    )
    assert (
        mix_df.count() == 1000
        and after < before - 0.05
        and 400 < mix_df.where("selected").count() < 750
    )
