"""A minimal acyclic finite-state transducer from words to token ids, stored as flat arrays for memory mapping.

Outputs are pushed towards the start state: each id is emitted on the earliest arc where all words sharing that prefix
agree on it. Common suffixes then have equivalent states, which are stored once (Mihov and Maurel, "Direct Construction
of Minimal Acyclic Subsequential Transducers", 2001).

The file is a sequence of little-endian uint32 values: the arc count and the start state; the arc keys (state * 256 +
byte, ascending); the arc targets; the offsets of each arc's output; and the outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Appended to every word so that no word is a prefix of another. This byte never occurs in valid UTF-8.
_WORD_TERMINATOR = b"\xff"
_UINT32_DTYPE = np.dtype("<u4")


@dataclass(slots=True)
class _Arc:
    byte: int
    output: tuple[int, ...] = ()
    target: int = 0


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into the contents of a lexicon file."""
    states: dict[tuple, int] = {(): 0}
    path: list[list[_Arc]] = [[]]

    def freeze_last_state() -> int:
        """Pop and deduplicate the last state. Words are sorted, so a state off the current path gains no more arcs."""
        return states.setdefault(
            tuple((arc.byte, arc.target, arc.output) for arc in path.pop()), len(states)
        )

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = freeze_last_state()
            path[-1][-1].target = state

    previous_word = b""
    for word, output in sorted(
        (word + _WORD_TERMINATOR, tuple(ids)) for word, ids in entries.items()
    ):
        prefix_len = len(commonprefix([previous_word, word]))
        freeze_suffix(prefix_len)
        for depth in range(prefix_len):
            output = _push_output_suffix(path[depth][-1], path[depth + 1], output)
        for byte in word[prefix_len:]:
            path[-1].append(_Arc(byte))
            path.append([])
        path[prefix_len][-1].output, previous_word = output, word
    freeze_suffix(0)
    start_state = freeze_last_state()

    arcs = [
        (state * 256 + byte, target, output)
        for state_arcs, state in states.items()
        for byte, target, output in state_arcs
    ]
    keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
    offsets = accumulate(map(len, outputs), initial=0)
    return np.fromiter(
        chain([len(arcs), start_state], keys, targets, offsets, *outputs), _UINT32_DTYPE
    ).tobytes()


def _push_output_suffix(
    arc: _Arc, next_arcs: list[_Arc], output: tuple[int, ...]
) -> tuple[int, ...]:
    """Trim the arc's output to its common prefix with ``output`` and push the trimmed suffix onto ``next_arcs``.

    Returns the part of ``output`` that has yet to be emitted.
    """
    if output[: len(arc.output)] != arc.output:
        prefix_len = len(commonprefix([arc.output, output]))
        for next_arc in next_arcs:
            next_arc.output = arc.output[prefix_len:] + next_arc.output
        arc.output = arc.output[:prefix_len]
    return output[len(arc.output) :]


class Lexicon:
    """A compiled lexicon, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, _UINT32_DTYPE, mode="r"))
        self.arc_count, self._start = map(int, data[:2])
        section_offsets = np.cumsum(
            [self.arc_count, self.arc_count, self.arc_count + 1]
        )
        self._keys, self._targets, offsets, ids = np.split(data[2:], section_offsets)
        self._outputs = pa.ListArray.from_arrays(
            offsets.view(np.int32), ids.view(np.int32)
        )

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if it is not found. Vectorized across words, one byte per step."""
        separator = pa.scalar(b"", words.type)
        terminator = pa.scalar(_WORD_TERMINATOR, words.type)
        terminated_words = pc.binary_join_element_wise(
            words, terminator, separator
        ).cast(pa.large_binary())
        offsets = np.frombuffer(terminated_words.buffers()[1], np.int64)[
            : len(words) + 1
        ]
        data = np.frombuffer(terminated_words.buffers()[2], np.uint8)[: offsets[-1]]
        arc_at_position = np.zeros(len(data), np.int32)
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.arc_count else 0)
        positions = offsets[active]
        states = np.full(len(active), self._start, _UINT32_DTYPE)
        while len(active):
            search_keys = states * 256 + data[positions]
            arcs = np.minimum(
                np.searchsorted(self._keys, search_keys), self.arc_count - 1
            )
            arc_at_position[positions] = arcs
            has_arc = self._keys[arcs] == search_keys
            is_last_byte = positions + 1 == offsets[active + 1]
            accepted[active[has_arc & is_last_byte]] = True
            still_active = has_arc & ~is_last_byte
            active = active[still_active]
            positions = positions[still_active] + 1
            states = self._targets[arcs[still_active]]

        lengths = np.diff(offsets)
        emitted = self._outputs.take(arc_at_position[np.repeat(accepted, lengths)])
        output_offsets = emitted.offsets.take(
            np.concatenate([[0], np.cumsum(lengths * accepted)])
        )
        return pa.ListArray.from_arrays(
            output_offsets, emitted.values, mask=pa.array(~accepted)
        )
