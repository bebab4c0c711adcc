"""Split conversations into training windows that fit a token budget.

Window boundaries are chosen from prefix sums of the token counts and always fall between turns. Each window after the
first repeats the system turn and recent history as context. Assistant text counts towards the loss only in the window
where it first appears, so each response is trained on exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, struct, when

from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.library_encoder import LibraryEncoder, load_encoder
from ledgermart.llm.vocabulary import read_tokenizer_definition
from ledgermart.llm.workers import batch_rows, map_rows, prepare_workers
from ledgermart.operators.matching import join_null_safe
from ledgermart.operators.timeline import Timeline
from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.runtime.sizes import broadcast_if_small, get_shuffle_partitions

SYSTEM, TARGET = "system", "assistant"

_WINDOW_PREFIX = "<s>\n"
# Start and end markers for each role. Other roles use the generic form: [ROLE] tool [TEXT] ... [/ROLE].
_ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TARGET: ("[RESP]", "</s>"),
}
CONTROL_STRINGS = (
    "<s>",
    *sum(_ROLE_MARKERS.values(), ()),
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
    "<|endoftext|>",
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPE_PATTERN = re.compile(rf"\\|{_CONTROL_PATTERN}")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    rf"(?:\[ROLE\] (.*?) \[TEXT\]|(\[\w+\])) (.*?) (?:{_CONTROL_PATTERN})\n", re.DOTALL
)
_ROLE_BY_START_MARKER = {markers[0]: role for role, markers in _ROLE_MARKERS.items()}
_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "role"]
_DIGEST_SCHEMA = "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long,n_windows:long>"


def escape(text: str) -> str:
    """Double each backslash and insert one into each control string, so that text cannot be parsed as a marker."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn in a formatted window."""
    turns = _TURN_PATTERN.findall(text, len(_WINDOW_PREFIX))
    return [
        (_ROLE_BY_START_MARKER[marker] if marker else unescape(role), unescape(body))
        for role, marker, body in turns
    ]


def _render_turn(role: str, text: str) -> tuple[str, str, str]:
    start_marker, end_marker = _ROLE_MARKERS.get(role) or (
        f"[ROLE] {escape(role)} [TEXT]",
        "[/ROLE]",
    )
    return f"{start_marker} ", escape(text), f" {end_marker}\n"


@dataclass(frozen=True)
class Budget:
    """Limits on the ``tokens`` in a window, and on the turns and tokens of history it may repeat.

    A window also ends every ``segment_turns`` turns, so that very long conversations can be packed in parallel.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256


class _Turn(NamedTuple):
    role: str
    parts: tuple[str, str, str]
    tokens: int
    is_new: bool


def build_chat_windows(
    turns_df: DataFrame, limits: Budget = Budget(), tokenizer_path: str | None = None
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows, ordered by ``segment`` and ``window``.

    Each window has ``text``, ``n_tokens``, the number of leading ``repeated_turns``, and ``loss_spans``: the zero-based
    ``start`` and ``end`` character offsets of each new assistant response. The system turn is the conversation's first
    turn, if it has that role. Turns are never truncated, so one that does not fit alongside the system turn gets a
    window flagged ``over_budget``. ``n_windows`` is the conversation's window count; it is null for conversations longer
    than one segment, since no single task sees all their windows.

    Null text and roles are treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    prepare_workers(turns_df.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)
    turns_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )

    def pack_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = load_encoder(definition)
        prefix_tokens = len(encode(pa.array([_WINDOW_PREFIX]))[0])
        for (*key, is_long), group in groupby(
            _tokenize_turns(rows, encode), itemgetter(0)
        ):
            windows = _split_into_windows(
                map(itemgetter(1), group), limits, prefix_tokens
            )
            n_windows = None
            if not is_long:
                windows = list(windows)
                n_windows = len(windows)
            for index, (context, new_turns) in enumerate(windows):
                n_tokens = prefix_tokens + sum(
                    turn.tokens for turn in (*context, *new_turns)
                )
                yield *key, index, n_windows, *_format_window(
                    context, new_turns
                ), n_tokens, len(context), n_tokens > limits.tokens

    partitioned_df = _assign_segments(turns_df, limits).repartition(
        get_shuffle_partitions(turns_df), "conv_id", "segment"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "segment", *_TURN_ORDER_COLUMNS, "text"
    )
    schema = (
        f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, segment long, window long, n_windows long, "
        "text string, loss_spans array<struct<start:long,end:long>>, n_tokens long, repeated_turns int, "
        "over_budget boolean"
    )
    return map_rows(
        sorted_df.select("conv_id", "segment", "is_long", "role", "text", "is_new"),
        pack_windows,
        schema,
    )


def _assign_segments(turns_df: DataFrame, limits: Budget) -> DataFrame:
    """Assign each turn a ``segment`` and replicate it to any later segments that may need it as context.

    Replicas have ``is_new`` set to false. ``is_long`` flags conversations with more turns than fit in one segment.
    """
    lengths_df = turns_df.groupBy("conv_id").agg(F.count("*").alias("length"))
    long_convs_df, metrics = materialize_with_metrics(
        lengths_df.where(col("length") > limits.segment_turns)
    )
    if not metrics["rows"]:
        return turns_df.withColumns(
            {"segment": lit(0), "is_long": lit(False), "is_new": lit(True)}
        )

    positions_df = join_null_safe(
        turns_df.drop("text"), broadcast_if_small(long_convs_df), ["conv_id"]
    ).distinct()
    positions_df = (
        Timeline.of(positions_df, ["conv_id"], _TURN_ORDER_COLUMNS)
        .with_position("position")
        .rows
    )
    position = col("position") - 1
    is_system = (position == 0) & (col("role") == SYSTEM)
    needed_until = when(is_system, col("length")).otherwise(
        position + limits.history_turns
    )
    first_segment, last_segment = (
        floor(value / limits.segment_turns) for value in (position, needed_until)
    )
    ranges_df = materialize(
        positions_df.select(
            "conv_id",
            *_TURN_ORDER_COLUMNS,
            first_segment.alias("own"),
            last_segment.alias("last"),
        )
    )
    segmented_df = join_null_safe(
        turns_df,
        broadcast_if_small(ranges_df),
        ["conv_id", *_TURN_ORDER_COLUMNS],
        "left",
    )
    segmented_df = segmented_df.withColumn("is_long", col("own").isNotNull()).fillna(
        0, ["own", "last"]
    )
    segmented_df = segmented_df.withColumn("segment", explode(sequence("own", "last")))
    return segmented_df.withColumn("is_new", col("segment") == col("own")).drop(
        "own", "last"
    )


def _tokenize_turns(
    rows: Iterator[tuple], encode: LibraryEncoder
) -> Iterator[tuple[tuple, _Turn]]:
    """Render each turn and count its tokens. Turns end with a newline, so their counts are additive within a window."""
    for batch in batch_rows(rows):
        rendered = [_render_turn(role, text) for *_, role, text, _ in batch]
        token_counts = (
            encode(pa.array(map("".join, rendered))).value_lengths().to_pylist()
        )
        for (*key, role, _, is_new), parts, n_tokens in zip(
            batch, rendered, token_counts
        ):
            yield key, _Turn(role, parts, n_tokens, is_new)


def _split_into_windows(
    turns: Iterable[_Turn], limits: Budget, prefix_tokens: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and new turns of each window in a segment."""
    system_turns, history = [], deque(maxlen=limits.history_turns)
    context, new_turns, running_total, window_end = [], [], 0, 0
    for position, turn in enumerate(turns):
        if turn.is_new:
            if (
                new_turns
                and new_turns != system_turns
                and running_total + turn.tokens > window_end
            ):
                yield context, new_turns
                new_turns = []
            if not new_turns:
                available_tokens = (
                    limits.tokens - prefix_tokens - sum(t.tokens for t in system_turns)
                )
                context = system_turns + _truncate_history(
                    history, min(limits.history_tokens, available_tokens - turn.tokens)
                )
                window_end = (
                    running_total
                    + limits.tokens
                    - prefix_tokens
                    - sum(t.tokens for t in context)
                )
            new_turns.append(turn)
            running_total += turn.tokens
        if position == 0 and turn.role == SYSTEM:
            system_turns = [turn]
        else:
            history.append(turn)
    if new_turns:
        yield context, new_turns


def _truncate_history(history: Sequence[_Turn], max_tokens: int) -> list[_Turn]:
    """Return the most recent turns that fit within ``max_tokens``."""
    count = sum(
        total <= max_tokens
        for total in accumulate(turn.tokens for turn in reversed(history))
    )
    return list(history)[len(history) - count :]


def _format_window(
    context: list[_Turn], new_turns: list[_Turn]
) -> tuple[str, list[tuple[int, int]]]:
    parts = [
        _WINDOW_PREFIX,
        *(part for turn in (*context, *new_turns) for part in turn.parts),
    ]
    end_offsets = list(accumulate(map(len, parts)))
    target_indices = (
        i for i, turn in enumerate(new_turns, len(context)) if turn.role == TARGET
    )
    return "".join(parts), [
        (end_offsets[3 * i + 1], end_offsets[3 * i + 2]) for i in target_indices
    ]


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows and compute digests to compare against the source.

    Returns ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline), ``loss_chars`` and
    ``loss_sha256`` (over the unescaped text in the loss spans), ``formatted_chars`` and ``n_windows``.

    Windows may be in any order. A conversation whose windows are contiguous and ordered within one partition is hashed
    map-side, so only the remaining conversations have their windows shuffled. Hashing is sequential, so each of those
    streams through a single task, which holds one window in memory at a time.
    """

    def digest_map_side(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, n_windows), group in groupby(rows, itemgetter(0, 1)):
            windows = map(itemgetter(2), group)
            if n_windows is not None:
                windows = list(windows)
                if [window["window"] for window in windows] == list(range(n_windows)):
                    yield conv_id, None, _compute_digest(windows)
                    continue
            yield from ((conv_id, window, None) for window in windows)

    def digest_reduce_side(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), group in groupby(rows, itemgetter(0, 2)):
            yield conv_id, digest or _compute_digest(map(itemgetter(1), group))

    window_struct = struct("segment", "window", "text", "loss_spans", "repeated_turns")
    input_df = windows_df.select("conv_id", "n_windows", window_struct.alias("held"))
    id_type, window_type = (
        input_df.schema[name].dataType.simpleString() for name in ("conv_id", "held")
    )
    combined_df = map_rows(
        input_df,
        digest_map_side,
        f"conv_id {id_type}, held {window_type}, digest {_DIGEST_SCHEMA}",
    )
    sorted_df = combined_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "held.segment", "held.window"
    )
    return map_rows(
        sorted_df, digest_reduce_side, f"conv_id {id_type}, digest {_DIGEST_SCHEMA}"
    ).select("conv_id", "digest.*")


def _compute_digest(windows: Iterable[dict]) -> dict:
    """Compute the ``_DIGEST_SCHEMA`` fields from all of a conversation's windows, which must be in order."""
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    counts = Counter()
    for window in windows:
        text = window["text"]
        turns = parse_window(text)[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in window["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{body}\n" for role, body in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        counts.update(
            {
                "n_turns": len(turns),
                "loss_chars": len(loss_text),
                "formatted_chars": len(text),
                "n_windows": 1,
            }
        )
    return {
        **counts,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
