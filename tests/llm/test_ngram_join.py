"""Tests for the Jaccard similarity join, validated against a brute-force implementation."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm.jobs import near_copy_groups
from ledgermart.llm.ngram_join import drop_near_duplicates, cluster_by_jaccard
from ledgermart.llm.prefix_tree import find_similar_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import count_rows


def brute_force_similarity_join(texts, ngram_size, threshold):
    ngram_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        ngram_sets.append(
            {
                tuple(words[i : i + ngram_size])
                for i in range(max(len(words) - ngram_size + 1, bool(words)))
            }
        )
    components, degrees = list(range(len(ngram_sets))), Counter()
    for left, right in combinations(range(len(ngram_sets)), 2):
        if ngram_sets[left] and len(
            ngram_sets[left] & ngram_sets[right]
        ) >= threshold * len(ngram_sets[left] | ngram_sets[right]):
            degrees.update([left, right])
            low, high = sorted([components[left], components[right]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(ngrams), components[doc_id], degrees[doc_id])
        for doc_id, ngrams in enumerate(ngram_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates around the threshold, an edit chain, overlapping texts, exact duplicates and edge cases."""
    near_duplicates = [
        replace_random_words(generate_text(0, 100), seed, seed % 4)
        for seed in range(150)
    ]
    edit_chain = [generate_text(1, 150)]
    for seed in range(20):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    overlapping = [
        f"{generate_text(2, 80)} {generate_text(100 + seed, 3 + seed)}"
        for seed in range(30)
    ]
    short_texts = [
        "One two",
        "one  TWO",
        "two one",
        "É",
        "é",
        "a b c d e f",
        "a b c d e f a b c d e f",
    ]
    all_texts = (
        near_duplicates
        + edit_chain
        + overlapping
        + short_texts
        + EDGE_CASE_TEXTS * 2
        + [generate_text(seed, 40) for seed in range(3, 30)]
    )
    random.Random(0).shuffle(all_texts)
    return all_texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=2, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(2, 3), Fraction(9, 10), Fraction(1)]),
    st.frozensets(st.integers(0, 12)),
    st.integers(1, 12),
)
def test_prefix_tree_finds_pairs_whose_first_shared_element_is_a_prefix_key(
    sets, threshold, prefix_keys, num_indexed
):
    num_indexed = min(num_indexed, len(sets))
    arrays = [
        np.array(sorted(elements), np.uint64) for elements in (*sets, prefix_keys)
    ]
    matches = find_similar_sets(arrays[:-1], num_indexed, threshold, arrays[-1])
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if num_indexed == len(sets) or a < num_indexed <= b
    ]
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    expected = [
        (a, b) for a, b in similar_pairs if min(sets[a] & sets[b]) in prefix_keys
    ]
    assert (
        sorted((min(a, b), max(a, b)) for a, neighbors in matches for b in neighbors)
        == expected
    )


@pytest.mark.parametrize("block_ngrams", [1_000_000, 1500])
def test_components_and_link_counts_match_brute_force_for_any_block_size(
    spark, texts, block_ngrams
):
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts), 3, 0.9, block_ngrams=block_ngrams
    )
    assert sorted(count_rows(clusters_df).elements()) == brute_force_similarity_join(
        texts, 3, Fraction(9, 10)
    )


def test_skipping_connected_documents_preserves_components(spark, texts, as_if_huge):
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, texts), 5, 0.8, count_links=False, block_ngrams=1500
    )
    assert sorted(count_rows(clusters_df).elements()) == [
        row[:3] for row in brute_force_similarity_join(texts, 5, Fraction(4, 5))
    ]


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    docs_df = make_documents_df(
        spark,
        [
            replace_random_words(text, 1, 1),
            text,
            text.upper(),
            generate_text(1, 200),
            None,
            None,
        ],
    )
    docs_df = docs_df.union(docs_df.where("doc_id IN (0, 1)"))
    docs_df = with_conflicting_columns(
        docs_df.union(spark.createDataFrame([(None, text, None, None)], docs_df.schema))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id") == {
        (0,): 1,
        (3,): 1,
        (4,): 1,
        (5,): 1,
        (None,): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []


def test_near_copy_groups_job_matches_reference_sql(spark, corpus):
    assert count_rows(near_copy_groups(spark, corpus)) == run_reference_sql(
        "near_copy_groups", corpus
    )
