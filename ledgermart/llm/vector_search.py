"""Exact top-k inner product search using columnar branch-and-bound.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a cell) is searched independently.
Within a cell, candidates are stored as one array per dimension. Scores are accumulated a few dimensions at a time, and
a candidate is pruned once its partial score plus an upper bound on the remaining dimensions cannot beat the query's
k-th best score (de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgermart.llm.workers import prepare_workers
from ledgermart.operators.ranking import top_n_per_key
from ledgermart.runtime.sizes import get_shuffle_partitions

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 128
_MAX_STRIPE_WIDTH = 4096
# Below this fraction of unpruned pairs, gathering them is cheaper than multiplying whole stripes.
_COMPACTION_THRESHOLD = 0.04
# Fraction of the full norm added to each suffix norm, so that rounding error never prunes a true result.
_ROUNDING_MARGIN = 1e-6
_MAX_EXACT_DOUBLE_INT = 2.0**53
_INT64_INFO = np.iinfo(np.int64)


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, one-based ``rank``, ``candidate_id`` and ``score``.

    Ties are broken by the smaller id. Integer vectors produce exact long scores that saturate on overflow; other
    vectors produce doubles. With ``exclude_self``, a query never matches the candidate with the same id. Each task
    holds two blocks of about ``block_components`` values each, regardless of input size.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping a deterministically chosen vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = prepare_workers(candidates.sparkSession)
    input_dfs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column, element_type)
        for df in input_dfs
    )
    vectors_df = queries.withColumn("is_query", lit(True)).union(
        candidates.withColumn("is_query", lit(False))
    )
    query_count, row_count, dimensions = vectors_df.agg(
        count_if("is_query"), count("*"), F.max(size("vector"))
    ).first()

    rows_per_block = max(block_components // max(dimensions or 1, 1), 1)
    candidate_blocks = max(ceil((row_count - query_count) / rows_per_block), 1)
    blocks_for_parallelism = min(
        spark.sparkContext.defaultParallelism // candidate_blocks,
        query_count // _QUERY_BATCH_SIZE,
    )
    query_blocks = max(ceil(query_count / rows_per_block), blocks_for_parallelism, 1)
    num_tasks = min(query_blocks * candidate_blocks, get_shuffle_partitions(vectors_df))
    cells_df = vectors_df.withColumn(
        "cell", explode(_assign_cells(query_blocks, candidate_blocks))
    )
    cells_df = cells_df.withColumn(
        "task", (col("cell") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, exclude_self)

    matches_df = cells_df.groupBy("task", "cell").applyInArrow(
        search, f"query_id long, candidate_id long, score {element_type}"
    )
    top_k_df = top_n_per_key(
        matches_df, ["query_id"], [desc("score"), "candidate_id"], k
    )
    return top_k_df.select("query_id", "rank", "candidate_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vector = col(vector_column).cast(f"array<{element_type}>")
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_df = df.where(col(id_column).isNotNull() & is_finite)
    return valid_df.select(col(id_column).cast("long"), vector, xxhash64(vector)).toDF(
        "id", "vector", "digest"
    )


def _assign_cells(query_blocks: int, candidate_blocks: int) -> Column:
    """Return the cells (block pairs) a row belongs to. Blocks are hashed by id, so duplicate vectors cause no skew."""

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id"), lit(num_blocks))

    def all_blocks(num_blocks: int) -> Column:
        return sequence(lit(0).cast("long"), lit(num_blocks - 1))

    query_cells = transform(
        all_blocks(candidate_blocks),
        lambda block: hash_to_block(query_blocks) * candidate_blocks + block,
    )
    candidate_cells = transform(
        all_blocks(query_blocks),
        lambda block: block * candidate_blocks + hash_to_block(candidate_blocks),
    )
    return when(col("is_query"), query_cells).otherwise(candidate_cells)


@dataclass(frozen=True)
class VerticalBlock:
    """Vectors sorted by ascending id and stored in a columnar layout, by dimension.

    ``values[b, d, i]`` is dimension ``d`` of dimension block ``b`` of vector ``i``, and ``mass[b, i]`` is an upper
    bound on the L2 norm of that vector from block ``b`` onwards.
    """

    ids: np.ndarray
    values: np.ndarray
    mass: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> VerticalBlock:
        """Build a block from ``id``, ``vector`` and ``digest`` columns, keeping the row with the lowest digest per id."""
        table = table.sort_by([("id", "ascending"), ("digest", "ascending")])
        ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
        vectors = table["vector"].take(first_indices).combine_chunks()
        components = vectors.flatten().to_numpy()
        width = max(ceil(dimensions / _DIMENSION_BLOCKS), 1)
        padded = np.zeros((len(ids), _DIMENSION_BLOCKS * width), components.dtype)
        padded[
            np.arange(padded.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = components
        values = np.ascontiguousarray(padded.T).reshape(
            _DIMENSION_BLOCKS, width, len(ids)
        )
        suffix_norms = np.zeros((_DIMENSION_BLOCKS + 1, len(ids)))
        suffix_norms[:-1] = np.sqrt(
            np.square(values, dtype=float).sum(axis=1)[::-1].cumsum(axis=0)[::-1]
        )
        return cls(ids, values, suffix_norms + _ROUNDING_MARGIN * suffix_norms[0])

    def __getitem__(self, span: slice) -> VerticalBlock:
        return VerticalBlock(
            self.ids[span], self.values[:, :, span], self.mass[:, span]
        )


def _search_cell(cell: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    dimensions = pc.max(pc.list_value_length(cell["vector"])).as_py()
    queries = VerticalBlock.of(cell.filter(cell["is_query"]), dimensions)
    candidates = VerticalBlock.of(cell.filter(pc.invert(cell["is_query"])), dimensions)
    batch_starts = range(0, max(len(queries.ids), 1), _QUERY_BATCH_SIZE)
    return pa.concat_tables(
        _find_top_k(queries[i : i + _QUERY_BATCH_SIZE], candidates, k, exclude_self)
        for i in batch_starts
    )


def _iter_stripes(
    candidates: VerticalBlock, initial_width: int
) -> Iterator[VerticalBlock]:
    """Yield candidate stripes of increasing width, so that queries have a pruning threshold before the wide ones."""
    start, width = 0, initial_width
    while start < len(candidates.ids):
        yield candidates[start : start + width]
        start = start + width
        width = min(2 * width, _MAX_STRIPE_WIDTH)


def _find_top_k(
    queries: VerticalBlock, candidates: VerticalBlock, k: int, exclude_self: bool
) -> pa.Table:
    dtype = candidates.values.dtype
    query_indices = np.empty(0, np.int64)
    candidate_ids = np.empty(0, np.int64)
    scores = np.empty(0, dtype)
    has_k = np.zeros(len(queries.ids), bool)
    kth_scores = np.zeros(len(queries.ids), dtype)
    for stripe in _iter_stripes(candidates, 2 * k):
        rows, columns, new_scores = prune_and_score_pairs(
            queries, stripe, np.where(has_k, kth_scores, -np.inf)
        )
        # Ids increase across stripes and ties go to the smaller id, so a later candidate must score strictly higher.
        is_better = ~has_k[rows] | (new_scores > kth_scores[rows])
        if exclude_self:
            is_better &= queries.ids[rows] != stripe.ids[columns]
        query_indices = np.concatenate([query_indices, rows[is_better]])
        candidate_ids = np.concatenate([candidate_ids, stripe.ids[columns[is_better]]])
        scores = np.concatenate([scores, new_scores[is_better]])
        order = np.lexsort((candidate_ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth = order[ranks == k - 1]
        top_k = order[ranks < k]
        has_k[query_indices[kth]], kth_scores[query_indices[kth]] = True, scores[kth]
        query_indices = query_indices[top_k]
        candidate_ids = candidate_ids[top_k]
        scores = scores[top_k]
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "candidate_id": candidate_ids,
            "score": scores,
        }
    )


def prune_and_score_pairs(
    queries: VerticalBlock, stripe: VerticalBlock, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune pairs whose upper bound is below their query's threshold, and return the indices and scores of the rest."""
    partial_scores = np.zeros((len(queries.ids), len(stripe.ids)))
    for blocks_done in range(1, _DIMENSION_BLOCKS + 1):
        partial_scores += queries.values[blocks_done - 1].T.astype(
            float
        ) @ stripe.values[blocks_done - 1].astype(float)
        active = (
            partial_scores
            + np.outer(queries.mass[blocks_done], stripe.mass[blocks_done])
            >= thresholds[:, None]
        )
        if np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size:
            break

    rows, columns = np.nonzero(active)
    scores = partial_scores[rows, columns]
    for block in range(blocks_done, _DIMENSION_BLOCKS):
        scores += np.multiply(
            queries.values[block][:, rows],
            stripe.values[block][:, columns],
            dtype=float,
        ).sum(axis=0)
        active = (
            scores + queries.mass[block + 1, rows] * stripe.mass[block + 1, columns]
            >= thresholds[rows]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    if stripe.values.dtype.kind == "f":
        return rows, columns, scores

    maybe_inexact = (
        queries.mass[0, rows] * stripe.mass[0, columns] >= _MAX_EXACT_DOUBLE_INT
    )
    scores = np.where(maybe_inexact, 0, scores).astype(np.int64)
    for pair in np.flatnonzero(maybe_inexact):
        exact_score = (
            queries.values[:, :, rows[pair]].astype(object)
            * stripe.values[:, :, columns[pair]]
        ).sum()
        scores[pair] = min(max(exact_score, -_INT64_INFO.max), _INT64_INFO.max)
    return rows, columns, scores
