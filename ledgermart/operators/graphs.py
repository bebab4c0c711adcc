"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is checkpointed to scratch storage, so query plans do not grow and a lost executor costs at most one
iteration. Neighbours are aggregated rather than collected into arrays, so high-degree nodes are safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from ledgermart.runtime.sizes import choose_num_partitions, without_tiny_tasks

_LEVELS_BETWEEN_MERGES = 16
_EDGES_PER_PART = 100_000


def build_shared_key_edges(
    node_keys_df: DataFrame,
    node_col: str,
    keys: Sequence[str],
    max_holders: int | None = None,
) -> DataFrame:
    """Build edges (``source``, ``target``) connecting nodes that share a key, given distinct node and key rows.

    Each node is linked to the key's minimum node, which takes one edge per node instead of one per pair.
    Keys shared by more than ``max_holders`` nodes produce no edges.
    """
    holder_count = col("holders")
    shared_keys_df = node_keys_df.groupBy(*keys).agg(
        F.min(node_col).alias("target"), count("*").alias("holders")
    )
    shared_keys_df = shared_keys_df.where(
        holder_count > 1
        if max_holders is None
        else holder_count.between(2, max_holders)
    )
    edges = lookup_join(
        node_keys_df, shared_keys_df, keys, "inner", col(node_col) != col("target")
    )
    return edges.select(col(node_col).alias("source"), "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the minimum node of its ``component``, omitting that node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a single star. Even a long chain converges in about log n iterations.
    """
    node, parent = col("node"), col("parent")
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    links = links.where(node != parent).distinct()
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while True:
        with checkpointer.next_pass():
            links, link_metrics = materialize_with_metrics(links)
            endpoints = links.select(node, parent).union(
                links.select(parent, lit(None))
            )
            node_stats = endpoints.groupBy(node).agg(
                F.min(parent).alias("least"), count("*").alias("degree")
            )
            min_neighbours, convergence_metrics = materialize_with_metrics(
                without_tiny_tasks(
                    filter_not_null(node_stats, "least"), link_metrics["rows"]
                ),
                unsettled=count_if(col("degree") > 1),
            )
        if not convergence_metrics["unsettled"]:
            return links.withColumnRenamed("parent", "component")
        links = without_tiny_tasks(
            _small_star(_large_star(links, min_neighbours)), link_metrics["rows"]
        )


def _large_star(links: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum neighbour, if the neighbour is smaller."""
    joined_df = lookup_join(
        links, min_neighbours.select(col("node").alias("parent"), "least"), ["parent"]
    )
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    joined_df = lookup_join(
        links,
        links.groupBy("node").agg(F.min("parent").alias("least")),
        ["node"],
        "inner",
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its distance in ``hops`` and its nearest ``origin``.

    Runs a multi-source breadth-first search, expanding only the current frontier in each iteration. Ties go to the
    smallest origin.
    """
    initial_frontier = sources.select(
        "node", lit(0).alias("hops"), col("node").alias("origin")
    )
    frontier, metrics = materialize_with_metrics(initial_frontier)
    edges = materialize(edges.select(col("source").alias("node"), "target"))
    levels = [frontier]
    while metrics["rows"]:
        if len(levels) > _LEVELS_BETWEEN_MERGES:
            levels = [materialize(reduce(DataFrame.union, levels))]
        edges_by_target = edges.join(frontier, "node").groupBy(
            col("target").alias("node")
        )
        neighbours = edges_by_target.agg(
            (F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin")
        )
        frontier, metrics = materialize_with_metrics(
            neighbours.join(reduce(DataFrame.union, levels), "node", "left_anti")
        )
        levels.append(frontier)
    return reduce(DataFrame.union, levels)


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over distinct ``edges`` (``source``, ``target``, ``weight``) from uniform scores.

    Returns each ``node`` with its ``score``, ``in_degree`` and ``out_degree``. A dangling node (one with no outgoing
    edges) distributes its score across all nodes. Scores sum to 1, so the dangling and teleport mass together equal
    whatever was not propagated along edges: a single metric per iteration, collected while the iteration is written.
    """
    edges, edge_metrics = materialize_with_metrics(
        edges.select("source", "target", "weight")
    )
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(None))
    )
    nodes, node_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            count_if(col("weight").isNull()).alias("in_degree"),
            count("weight").alias("out_degree"),
            F.sum("weight").alias("out_weight"),
        )
    )
    node_count = max(node_metrics["rows"], 1)
    # Partition and persist the edges once so that each iteration shuffles only the scores.
    num_partitions = choose_num_partitions(edges, edge_metrics["rows"], _EDGES_PER_PART)
    normalized_edges = (
        _normalize_edge_weights(edges, nodes)
        .repartition(num_partitions, "node", "part")
        .sortWithinPartitions("node", "part")
    )
    normalized_edges.persist()
    try:
        inflows, score = normalized_edges.select("node", "parts").limit(0), lit(
            1 / node_count
        )
        checkpointer = IterationCheckpointer(edges.sparkSession)
        for _ in range(iterations):
            salted_inflows = inflows.withColumn(
                "part", explode(sequence(lit(0), col("parts") - 1))
            ).drop("parts")
            contributions = normalized_edges.join(
                salted_inflows, ["node", "part"], "left"
            ).groupBy(col("target").alias("node"), "parts")
            with checkpointer.next_pass():
                inflows, inflow_metrics = materialize_with_metrics(
                    contributions.agg(
                        (damping * F.sum(score * col("share"))).alias("inflow")
                    ),
                    passed_on=F.sum("inflow"),
                )
            score = (
                zeroifnull("inflow")
                + (1 - (inflow_metrics["passed_on"] or 0)) / node_count
            )
    finally:
        normalized_edges.unpersist()
    return nodes.join(inflows, "node", "left").select(
        "node", score.alias("score"), "in_degree", "out_degree"
    )


def _normalize_edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its ``share`` of the source ``node``'s outgoing weight and its salt, ``part``.

    A high-degree node's edges are salted into several buckets, and its score is replicated to each. ``parts`` is the
    number of salt buckets of the target node.
    """
    num_salts = (floor(col("out_degree") / _EDGES_PER_PART) + 1).alias("parts")
    out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
    share = col("weight") / col("out_weight")
    salt = pmod(xxhash64("target"), num_salts)
    normalized_edges = out_edges.select(
        "node", salt.alias("part"), "target", share.alias("share")
    )
    return materialize(
        normalized_edges.join(
            nodes.select(col("node").alias("target"), num_salts), "target"
        )
    )
