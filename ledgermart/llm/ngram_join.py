"""Exact Jaccard similarity self-join on word n-grams, and clustering of the matching documents.

1. Convert each text to an n-gram set sorted in a global order (:mod:`ngram_order`), and deduplicate identical sets.
2. Apply a prefix filter. Similar sets have several prefix n-grams in common, so a set whose prefix shares too few with
   other sets is pruned. This eliminates most sets.
3. Bucket the remaining sets by *opener*, an n-gram that could be the first one a similar pair has in common. Each
   opener maps to a bucket, or *cell*, keyed by the minimum id of the documents with that opener. Near duplicates
   therefore land in only a few cells, however many openers they share.
4. Split each cell into blocks of bounded size and join each pair of blocks, or *tile*, with :mod:`prefix_tree`. A pair
   of documents is counted only in the cell of its opener. Tasks return a spanning forest and link counts, never the
   pairs themselves.
5. Merge the forests into connected components.

N-grams are compared by hashes of at least 55 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.ngram_order import NgramOrder
from ledgermart.llm.prefix_tree import prefix_length, find_similar_sets
from ledgermart.llm.workers import map_rows, prepare_workers
from ledgermart.operators.graphs import connected_components
from ledgermart.operators.matching import filter_not_null, lookup_join
from ledgermart.operators.ranking import first_per_key
from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.runtime.sizes import (
    broadcast_if_small,
    get_shuffle_partitions,
    without_tiny_tasks,
)

# Block size is the average number of sets per task, clamped to this range, so large cells spread across the cluster.
_FEWEST_SETS_PER_BLOCK = 128
_MOST_SETS_PER_BLOCK = 1000
# Extend the prefix by one n-gram per this many in the set. Each extension raises the required prefix overlap by one.
_NGRAMS_PER_EXTRA_MATCH = 40
# Up to this many blocks, joining all block pairs costs no more than first working out which pairs can be skipped.
_MAX_SMALL_CELL_BLOCKS = 4
_TILE_KEY = ["cell", "low", "high"]

_CompactFn = Callable[[DataFrame], DataFrame]


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ngrams: int = 1_000_000,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``n_links``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Each text becomes the set of its distinct
    n-grams of ``width`` words; a shorter text becomes a single n-gram. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. A task holds two blocks of about ``block_ngrams`` n-grams each.

    Counting links compares every pair in a cluster of near duplicates, distributed across tasks. If ``count_links`` is
    false, ``n_links`` is omitted and documents already known to be connected are not compared, so the cost of a very
    large cluster is linear.

    Rows with a null id or no words have no links. Repeated rows count as exact duplicates, and rows that share an id
    belong to the same component. Other columns are ignored, and empty input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    spark = prepare_workers(docs.sparkSession)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(id_column).cast("long"), text_or_empty(text_column).cast("binary")
    ).toDF("id", "text")
    order = spark.sparkContext.broadcast(NgramOrder.learn(texts.select("text"), width))
    summaries, summary_metrics = materialize_with_metrics(
        _summarize_sets(texts, order, min_similarity)
    )
    compact = partial(without_tiny_tasks, row_count=summary_metrics["rows"])

    linkable = filter_not_null(summaries, "fingerprint")
    by_fingerprint = linkable.groupBy("fingerprint", "needed", "last_opener")
    distinct_sets = materialize(
        compact(by_fingerprint.agg(F.min("id").alias("id"), count("*").alias("copies")))
    )
    members, member_metrics = materialize_with_metrics(
        compact(_assign_cells(linkable, distinct_sets))
    )
    candidates = distinct_sets.join(members.select("id").distinct(), "id").select(
        "id", "copies"
    )
    sets = materialize(
        _compute_ngram_sets(texts, materialize(compact(candidates)), order)
    )

    members = _with_block_load(
        members, member_metrics["rows"], sets, block_ngrams
    ).withColumn("settled", lit(False))
    prelinked, members = (
        (None, members)
        if count_links
        else _prelink_skewed_cells(members, sets, min_similarity, compact)
    )
    forests = materialize(
        _join_tiles(_assign_tiles(members, compact), sets, min_similarity)
    )
    edges = forests.select(col("id").alias("source"), col("root").alias("target"))
    components = connected_components(
        edges if prelinked is None else edges.union(prelinked)
    ).withColumnRenamed("node", "id")

    link_counts = forests.groupBy("id").agg(F.sum("links").alias("links"))
    distinct_sets = (
        distinct_sets.join(components, "id", "left")
        .join(link_counts, "id", "left")
        .withColumnRenamed("id", "first_copy")
    )
    return lookup_join(
        summaries.select("id", "size", "fingerprint"), distinct_sets, ["fingerprint"]
    ).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component", "first_copy", "id").alias("component_id"),
        *(
            [(zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links")]
            if count_links
            else []
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`cluster_by_jaccard` component, preserving all columns.

    Rows with no words or a null id are kept. If several rows share a retained id, only the one whose text sorts first
    is kept.
    """
    clusters = cluster_by_jaccard(
        docs, width, threshold, False, id_column, text_column
    ).toDF("id", "size", "component")
    per_id = (
        filter_not_null(clusters, "id")
        .groupBy("id")
        .agg(count("*").alias("rows"), F.min("component").alias("component"))
    )
    is_canonical = col("id") == col("component")
    duplicate_ids, metrics = materialize_with_metrics(
        per_id.where(~is_canonical | (col("rows") > 1)), repeated=count_if(is_canonical)
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs[id_column] == ids["id"], how)

    unique_docs = filter_docs_by_id(duplicate_ids, "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    repeated_by_id = filter_docs_by_id(
        duplicate_ids.where(is_canonical), "left_semi"
    ).groupBy(col(id_column).alias("id"))
    return unique_docs.union(
        repeated_by_id.agg(
            min_by(struct("*"), text_or_empty(text_column)).alias("row")
        ).select("row.*")
    )


def _summarize_sets(
    texts: DataFrame, order: Broadcast[NgramOrder], threshold: Fraction
) -> DataFrame:
    """Compute the ``size``, ``fingerprint`` and ``prefix`` of each n-gram set. Identical sets share a fingerprint.

    The prefix has at least ``needed`` n-grams in common with the prefix of any similar set, and the first of them is
    no greater than ``last_opener``.
    """

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id_, text in rows:
            ngrams = order.value.ordered_set(text).view(np.int64)
            size = len(ngrams)
            opener_count = prefix_length(len(ngrams), threshold)
            if not size or id_ is None:
                yield id_, size, None, None, None, None
                continue
            prefix = ngrams[: opener_count + size // _NGRAMS_PER_EXTRA_MATCH].copy()
            min_overlap = 1 + size * threshold.numerator // (
                threshold.denominator * _NGRAMS_PER_EXTRA_MATCH
            )
            yield id_, size, xxh3_128_digest(ngrams), prefix, min_overlap, ngrams[
                opener_count - 1
            ]

    schema = "id long, size long, fingerprint binary, prefix array<long>, needed long, last_opener long"
    return map_rows(texts, summarize_partition, schema)


def _assign_cells(summaries: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return one row per ``cell`` and distinct set ``id``, with the ``openers`` that map the set to that cell."""
    postings = first_per_key(summaries, ["fingerprint"], ["id"]).select(
        "id", explode("prefix").alias("ngram")
    )
    shared_ngrams = postings.groupBy("ngram").count().where(col("count") > 1)
    matches = (
        lookup_join(postings, shared_ngrams, ["ngram"], "inner")
        .groupBy("id")
        .agg(collect_list("ngram").alias("shared"))
    )
    candidates = matches.join(distinct_sets, "id").where(
        F.size("shared") >= col("needed")
    )
    openers = F.filter("shared", lambda ngram: ngram <= col("last_opener"))
    opener_postings = materialize(
        candidates.select("id", explode(openers).alias("opener"))
    )
    cells = opener_postings.groupBy("opener").agg(
        F.min("id").alias("cell"), count("*").alias("holders")
    )
    assignments = lookup_join(
        opener_postings, cells.where(col("holders") > 1), ["opener"], "inner"
    )
    return assignments.groupBy("cell", "id").agg(
        collect_list("opener").alias("openers")
    )


def _compute_ngram_sets(
    texts: DataFrame, candidates: DataFrame, order: Broadcast[NgramOrder]
) -> DataFrame:
    """Recompute the full n-gram sets of the few ``candidates``, which is cheaper than storing every document's set."""

    def compute_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id_, text, copy_count in rows:
            ngrams = order.value.ordered_set(text)
            yield id_, copy_count, len(ngrams), ngrams.tobytes()

    candidate_texts = texts.join(broadcast_if_small(candidates), "id")
    return map_rows(
        candidate_texts,
        compute_partition,
        "id long, copies long, size long, ngrams binary",
    )


def _with_block_load(
    members: DataFrame, member_count: int, sets: DataFrame, block_ngrams: int
) -> DataFrame:
    """Add a ``load`` column with the fraction of a block's capacity that each member uses."""
    sets_per_block = min(
        max(member_count / get_shuffle_partitions(sets), _FEWEST_SETS_PER_BLOCK),
        _MOST_SETS_PER_BLOCK,
    )
    load = greatest(col("size") / block_ngrams, lit(1 / sets_per_block))
    return members.join(sets.select("id", least(load, lit(1)).alias("load")), "id")


def _hash_to_block(num_blocks: Column, seed: Column | int = 0) -> Column:
    return pmod(xxhash64("id", lit(seed)), num_blocks)


def _prelink_skewed_cells(
    members: DataFrame, sets: DataFrame, threshold: Fraction, compact: _CompactFn
) -> tuple[DataFrame | None, DataFrame]:
    """Find links in skewed cells in linear time, and mark each cell's largest component as ``settled``.

    Each skewed cell is hash-partitioned into blocks twice, with different seeds, and every block is self-joined. The
    two partitionings overlap, which is enough to connect a dense cluster. Returns the links found (``None`` if no cell
    is skewed) and the marked members.
    """
    block_counts = members.groupBy("cell").agg(ceil(F.sum("load")).alias("blocks"))
    skewed_cells, metrics = materialize_with_metrics(
        block_counts.where(col("blocks") > _MAX_SMALL_CELL_BLOCKS)
    )
    if not metrics["rows"]:
        return None, members
    skewed_members = members.join(broadcast_if_small(skewed_cells), "cell")
    block = _hash_to_block(col("blocks"), col("deal")) * 2 + col("deal")
    replicated = skewed_members.withColumn("deal", explode(lit([0, 1])))
    tile_members = replicated.withColumns(
        dict.fromkeys(["block", "low", "high"], block)
    )
    components = connected_components(
        _join_tiles(tile_members, sets, threshold).toDF("source", "target", "links")
    )

    labelled = members.join(components.withColumnRenamed("node", "id"), "id", "left")
    component_sizes = (
        filter_not_null(labelled, "component").groupBy("cell", "component").count()
    )
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    is_settled = coalesce(col("component") == col("largest"), lit(False))
    marked_members = lookup_join(labelled, largest_components, ["cell"]).withColumn(
        "settled", is_settled
    )
    return components, materialize(compact(marked_members.select(members.columns)))


def _assign_tiles(members: DataFrame, compact: _CompactFn) -> DataFrame:
    """Hash each cell into blocks and replicate members to their block's tiles, skipping pairs of settled blocks."""
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    all_blocks = col("all_blocks")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)))

    # Floating-point sums can differ across task retries, so materialize the counts before anything depends on them.
    block_counts = members.groupBy("cell").agg(
        count_blocks(~is_settled).alias("open_blocks"),
        (count_blocks(~is_settled) + count_blocks(is_settled)).alias("all_blocks"),
    )
    block_counts = broadcast_if_small(
        materialize(compact(block_counts.where(open_blocks > 0)))
    )
    block = when(
        is_settled, open_blocks + _hash_to_block(all_blocks - open_blocks)
    ).otherwise(_hash_to_block(open_blocks))
    partner_blocks = sequence(
        lit(0), when(is_settled, open_blocks).otherwise(all_blocks) - 1
    )
    replicated = (
        members.join(block_counts, "cell")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    return replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )


def _join_tiles(
    tile_members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each tile, returning every linked ``id`` with its spanning tree ``root`` and ``links`` count in the tile."""

    def join_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0, 1, 2)):
            deduplicated = {(id_, ngrams): rest for _, _, _, id_, ngrams, *rest in tile}
            yield from _join_tile(
                [(*key, *rest) for key, rest in deduplicated.items()], threshold
            )

    is_stored = col("block") == col("low")
    is_probe = col("block") == col("high")
    # Assign the tiles of a cell to consecutive partitions.
    num_partitions = get_shuffle_partitions(sets)
    tile_index = floor(col("high") * (col("high") + 1) / 2) + col("low")
    partition_id = pmod(F.hash("cell") + tile_index, lit(num_partitions)).cast("int")
    tiles = (
        tile_members.join(sets, "id")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )
    rows = tiles.select(
        *_TILE_KEY, "id", "ngrams", "copies", "openers", is_stored, is_probe
    )
    return map_rows(rows, join_partition, "id long, root long, links long")


def _join_tile(
    members: list[tuple], threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    ids, packed_sets, copy_counts, openers, is_stored, is_probe = zip(*members)
    if not any(is_probe):
        return
    ids = np.array(ids)
    copy_counts = np.array(copy_counts)
    sets = [np.frombuffer(ngrams, np.uint64) for ngrams in packed_sets]
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for index, matches in find_similar_sets(
        sets, sum(is_stored), threshold, np.concatenate(openers).astype(np.uint64)
    ):
        link_counts[index] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[index]
        if (roots[matches] != roots[index]).any():
            roots_to_merge = np.append(roots[matches], roots[index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = link_counts > 0
    yield from zip(
        ids[is_linked].tolist(),
        roots[is_linked].tolist(),
        link_counts[is_linked].tolist(),
    )
