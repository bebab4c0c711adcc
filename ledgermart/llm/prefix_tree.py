"""Jaccard similarity join of two blocks of sorted sets within a single task.

One block is stored in a compressed prefix tree, and the sets of the other block probe it in batches. The overlap with
the current path is computed once per node and reused for all sets stored below it. A subtree is pruned for a probe as
soon as that overlap, plus the shorter of the two remaining suffixes, cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_MAX_PROBE_BITS = 1 << 28


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the length of the prefix that must contain the first element a set shares with any similar set."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


class _EncodedSet(NamedTuple):
    """A set's input index, original size, and the elements it shares with other sets as order-preserving codes."""

    index: int
    size: int
    shared: np.ndarray


@dataclass
class _Node:
    """A prefix tree node with its incoming ``edge`` and pruning bounds for its subtree. Only leaves store a set."""

    edge: np.ndarray
    last_element: int
    longest_rest: int
    smallest_size: int
    largest_index: int
    stored: _EncodedSet | None
    children: list[_Node] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    stored_count: int,
    threshold: Fraction,
    openers: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexes into ``sets``, each with the indexes of similar sets. Every pair is reported once.

    The first ``stored_count`` sets are joined with the remaining sets, or self-joined if none remain. A pair is
    reported only if its first common element is in ``openers``, so overlapping blocks can split the work.
    """
    vocabulary, counts = np.unique(np.concatenate(sets), return_counts=True)
    vocabulary = vocabulary[counts > 1]
    if not len(vocabulary):
        return
    encoded_sets = (
        _EncodedSet(index, len(elements), _numbers(elements, vocabulary))
        for index, elements in enumerate(sets)
    )
    candidates = [
        s
        for s in encoded_sets
        if len(s.shared) * threshold.denominator >= s.size * threshold.numerator
    ]
    is_self_join = stored_count == len(sets)
    stored_sets = [s for s in candidates if s.index < stored_count]
    probe_sets = stored_sets if is_self_join else candidates[len(stored_sets) :]
    if not stored_sets:
        return

    tree = _build_tree(stored_sets)
    batch_size = max(_MAX_PROBE_BITS // len(vocabulary), 1)
    is_opener = np.zeros(len(vocabulary), bool)
    is_opener[_numbers(openers, vocabulary)] = True
    for start in range(0, len(probe_sets), batch_size):
        probes = _ProbeMatrix(probe_sets[start : start + batch_size], len(vocabulary))
        for stored, matches in _search_tree(tree, probes, threshold, is_self_join):
            matches = matches[
                is_opener[
                    probes.first_common(
                        matches, stored.shared[: prefix_length(stored.size, threshold)]
                    )
                ]
            ]
            if len(matches):
                yield stored.index, probes.indexes[matches]


def _numbers(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Encode ``values`` as positions in the sorted ``vocabulary``, dropping values that are not in it."""
    positions = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
    return positions[vocabulary[positions] == values]


def _build_tree(sets: list[_EncodedSet]) -> _Node:
    """Build a compressed prefix tree and return its root.

    In lexicographic order, each subtree covers a contiguous range of sets. The range is split where adjacent sets have
    the shortest longest common prefix (LCP).
    """
    sets = sorted(sets, key=lambda s: s.shared.astype(">u4").tobytes())
    lcp_lengths = np.array(
        [
            _common_prefix_length(left.shared, right.shared)
            for left, right in pairwise(sets)
        ],
        np.int64,
    )
    lengths, sizes, indexes = np.array(
        [(len(s.shared), s.size, s.index) for s in sets]
    ).T
    roots: list[_Node] = []
    stack = [(roots, 0, len(sets), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        first, is_leaf = sets[low], high - low == 1
        end = len(first.shared) if is_leaf else lcp_lengths[low : high - 1].min()
        node = _Node(
            edge=first.shared[start:end],
            last_element=first.shared[end - 1] if end else -1,
            longest_rest=lengths[low:high].max() - end,
            smallest_size=sizes[low:high].min(),
            largest_index=indexes[low:high].max(),
            stored=first if is_leaf else None,
        )
        siblings.append(node)
        if not is_leaf:
            split_points = low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == end)
            stack += [
                (node.children, *span, end)
                for span in pairwise([low, *split_points, high])
            ]
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return mismatches.argmax() if mismatches.any() else len(mismatches)


class _ProbeMatrix:
    """Probe sets stored as a bit matrix, so an edge's overlap with all of them is one vectorized operation."""

    def __init__(self, sets: list[_EncodedSet], element_count: int) -> None:
        lengths = [len(s.shared) for s in sets]
        self.indexes, self.sizes = np.array([(s.index, s.size) for s in sets]).T
        self._ends = np.cumsum(lengths)
        self._stride = element_count + -element_count % 64
        self._members = np.repeat(np.arange(len(sets)) * self._stride, lengths)
        self._members += np.concatenate([s.shared for s in sets])
        self._bits = np.zeros((len(sets), self._stride // 64), np.uint64)
        word_indexes, masks = _to_sparse_bitset(self._members)
        self._bits.ravel()[word_indexes] = masks

    def overlaps(self, probes: np.ndarray, elements: np.ndarray) -> np.ndarray:
        word_indexes, masks = _to_sparse_bitset(elements)
        return np.bitwise_count(self._bits[probes[:, None], word_indexes] & masks).sum(
            axis=1, dtype=np.int64
        )

    def count_after(self, probes: np.ndarray, element: int) -> np.ndarray:
        return self._ends[probes] - np.searchsorted(
            self._members, probes * self._stride + element, side="right"
        )

    def first_common(self, probes: np.ndarray, elements: np.ndarray) -> np.ndarray:
        word_indexes, masks = _to_sparse_bitset(elements)
        intersection = self._bits[probes[:, None], word_indexes] & masks
        first_nonzero = (intersection != 0).argmax(axis=1)
        word = intersection[np.arange(len(probes)), first_nonzero]
        return word_indexes[first_nonzero] * 64 + np.bitwise_count(~word & (word - 1))


def _to_sparse_bitset(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted integers to a sparse bitset: the indexes of the nonzero 64-bit words, and a bit mask for each."""
    word_indexes = elements >> 6
    starts = np.flatnonzero(
        np.concatenate([[True], word_indexes[1:] != word_indexes[:-1]])
    )
    return word_indexes[starts], np.bitwise_or.reduceat(
        np.uint64(1) << (elements & 63).astype(np.uint64), starts
    )


def _search_tree(
    tree: _Node, probes: _ProbeMatrix, threshold: Fraction, is_self_join: bool
) -> Iterator[tuple[_EncodedSet, np.ndarray]]:
    """Yield each stored set with its matching probes. A leaf has no remaining suffix, so the bound there is exact."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    stack = [
        (tree, np.arange(len(probes.sizes)), np.zeros(len(probes.sizes), np.int64))
    ]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.edge):
            overlap = overlap + probes.overlaps(active, node.edge)
        max_suffix_overlap = node.longest_rest and np.minimum(
            probes.count_after(active, node.last_element), node.longest_rest
        )
        is_candidate = (overlap + max_suffix_overlap) * denominator >= (
            probes.sizes[active] + node.smallest_size
        ) * numerator
        if is_self_join:
            is_candidate &= probes.indexes[active] < node.largest_index
        if not is_candidate.any():
            continue
        active, overlap = active[is_candidate], overlap[is_candidate]
        if node.stored:
            yield node.stored, active
        stack += [(child, active, overlap) for child in node.children]
