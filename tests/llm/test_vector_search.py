"""Tests for top-k vector search, checked against a brute-force implementation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm.jobs import nearest_embeddings
from ledgermart.llm.vector_search import (
    VerticalBlock,
    prune_and_score_pairs,
    top_k_inner_product,
)
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import count_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    neighbors = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, candidate)), id_)
            for id_, candidate in candidates
            if id_ != query_id
        ]
        neighbors.update(
            (query_id, rank, id_, -negated_score)
            for rank, (negated_score, id_) in enumerate(sorted(scored)[:k], 1)
        )
    return neighbors


@pytest.mark.parametrize("block_components", [1 << 21, 700])
def test_handles_ties_duplicates_and_ragged_vectors_across_block_sizes(
    spark, block_components
):
    rng = random.Random(1)
    rows = [
        (i - 50, [rng.randint(-3, 3) for _ in range(rng.choice([0, 5, 19, 19, 19]))])
        for i in range(200)
    ]
    rows += [(1000 + i, [2] * 19) for i in range(100)]
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    neighbors_df = top_k_inner_product(
        vectors_df.where("vec_id % 4 = 0"),
        vectors_df,
        7,
        block_components=block_components,
    )
    assert count_rows(neighbors_df) == brute_force_top_k(
        [row for row in rows if row[0] % 4 == 0], rows, 7
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [-(2**31), 5])]
    vectors_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    assert count_rows(
        top_k_inner_product(vectors_df, vectors_df, 2)
    ) == brute_force_top_k(rows, rows, 2)


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 0.5]), (2, [0.25, 2.0])]
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [float("nan"), 1.0]),
        (6, [float("-inf"), 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + valid_rows + invalid_rows,
            "vec_id long, embedding array<float>",
        )
    )
    assert count_rows(
        top_k_inner_product(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], EMBEDDING_SCHEMA)
    assert top_k_inner_product(vectors_df.limit(0), vectors_df, 3).count() == 0
    assert top_k_inner_product(vectors_df, vectors_df.limit(0), 3).count() == 0


def test_prunes_exactly_the_pairs_below_threshold():
    vectors = np.random.default_rng(0).integers(-9, 10, (500, 64))
    block = VerticalBlock.of(
        pa.table({"id": range(500), "vector": vectors.tolist(), "digest": [0] * 500}),
        64,
    )
    expected_scores = vectors[:20] @ vectors.T
    thresholds = np.sort(expected_scores, axis=1)[:, -5]
    query_indices, candidate_indices, actual_scores = prune_and_score_pairs(
        block[:20], block, thresholds.astype(float)
    )
    assert list(zip(query_indices, candidate_indices)) == list(
        zip(*np.nonzero(expected_scores >= thresholds[:, None]))
    )
    assert (actual_scores == expected_scores[query_indices, candidate_indices]).all()


def test_job_matches_reference_sql(spark, corpus):
    assert count_rows(nearest_embeddings(spark, corpus)) == run_reference_sql(
        "nearest_embeddings", corpus
    )
