"""Compare graph operators with small in-memory reference results."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from ledgermart.operators.graphs import (
    connected_components,
    build_shared_key_edges,
    find_nearest_sources,
    page_rank,
)
from tests.support import count_rows


def test_shared_key_edges_link_each_node_to_group_minimum(spark):
    node_keys = [(n, "popular") for n in range(5)] + [
        (7, "pair"),
        (8, "pair"),
        (9, "own"),
    ]
    df = spark.createDataFrame(node_keys, "node int, key string")
    assert count_rows(build_shared_key_edges(df, "node", ["key"])) == Counter(
        [(1, 0), (2, 0), (3, 0), (4, 0), (8, 7)]
    )
    assert count_rows(
        build_shared_key_edges(df, "node", ["key"], max_holders=4)
    ) == Counter([(8, 7)])


def test_connected_components_on_long_chain_hub_and_cycle(spark):
    chain = Random(0).sample(range(200), 200)
    hub_edges = [(999, leaf) for leaf in range(500, 600)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (301, 302),
        (302, 300),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        301: 300,
        302: 300,
    }
    assert count_rows(actual_df) == Counter(expected.items())


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    chain_edges = [(n, n + 1) for n in range(10, 30)]
    edges = [(2, 10), (1, 10), (0, 5), (5, 10), (30, 10), (99, 1), *chain_edges]
    edges_df = spark.createDataFrame(edges, "source int, target int")
    actual_df = find_nearest_sources(
        edges_df, spark.createDataFrame([(0,), (1,), (2,), (7,)], "node int")
    )
    expected = [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (7, 0, 7),
        (5, 1, 0),
        *((n, n - 9, 1) for n in range(10, 31)),
    ]
    assert count_rows(actual_df) == Counter(expected)


def test_page_rank_with_split_hub_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr("ledgermart.operators.graphs._EDGES_PER_PART", 3)
    edges = [(0, n, n) for n in range(1, 12)] + [
        (1, 0, 2),
        (1, 2, 1),
        (2, 0, 5),
        (12, 1, 1),
    ]
    nodes, out_weights = range(13), Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / 13)
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes if not out_weights[node]) / 13
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 13 + 0.85 * contributions[node] for node in nodes}

    actual = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int"), iterations=4
    ).collect()
    assert {row.node: row.score for row in actual} == pytest.approx(scores, rel=1e-12)
    assert [(row.in_degree, row.out_degree) for row in actual if row.node == 0] == [
        (2, 11)
    ]
