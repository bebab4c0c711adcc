"""Split large CSV files at record boundaries so that they can be parsed in parallel.

Spark reads a text file in blocks of whole lines, but a block may start inside a multiline field.
The parser state at the start of a block is derived from a small summary of each preceding block.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from ledgermart.runtime.scratch import (
    SCRATCH_PARQUET_OPTIONS,
    materialize,
    new_scratch_path,
    scratch_scope,
)

_BETWEEN_RECORDS, _IN_QUOTED, _IN_UNQUOTED = range(3)
# For each state a line can start in, a prefix that puts the parser in that state from the start of a record.
_STATE_PREFIXES = {_BETWEEN_RECORDS: "", _IN_QUOTED: '"', _IN_UNQUOTED: "x"}
_BLOCK_RESULT_SCHEMA = "struct<state: int, cut_after: long, row: long>"


def split_csv_at_record_boundaries(
    lines_df: DataFrame, header: str, delimiter: str, line_end: str
) -> str:
    """Write the output of ``read_lines`` as CSV chunks of about one block each and return their scratch directory.

    Each chunk starts with a header and contains complete records from a single file, unmodified and in order.
    """
    spark = lines_df.sparkSession
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        # Materialize because block boundaries depend on the available cores and could differ on a second scan.
        indexed_df = lines_df.select("file", "position.*", "line").toDF(
            "file", "block", "row", "line"
        )
        indexed_df = materialize(indexed_df, **SCRATCH_PARQUET_OPTIONS)
        # Safe to collect: one small row per block.
        split_points, num_chunks = _find_split_points(
            _summarize_blocks(indexed_df, delimiter, line_end).collect()
        )
        blocks_df = spark.createDataFrame(
            split_points, "file string, block long, piece int, cut_after long"
        )
        chunk_id = when(col("row") > col("cut_after"), col("piece") + 1).otherwise(
            col("piece")
        )
        body_df = indexed_df.join(broadcast(blocks_df), ["file", "block"]).select(
            chunk_id.alias("piece"), "block", "row", "line"
        )
        splits_df = blocks_df.where((col("block") > 0) & col("cut_after").isNotNull())
        headers_df = splits_df.select(
            col("piece") + 1,
            lit(-1),
            lit(-1),
            lit(header + line_end.removesuffix("\n")),
        )
        sorted_df = (
            body_df.union(headers_df)
            .repartitionById(num_chunks, "piece")
            .sortWithinPartitions("block", "row")
        )
        sorted_df.select("line").write.option("maxRecordsPerFile", 0).text(
            output_path, compression="snappy", lineSep="\n"
        )
    return output_path


def _parser_state_after(line: Column, delimiter: str, line_end: str) -> Column:
    """Return the parser state after a record's first line. Only a leading quote opens a quoted field."""
    quoted_text = '(?:[^"]++|"")*+'
    separator = re.escape(delimiter)
    leading_fields = rf'\A(?:(?:"{quoted_text}"|(?!"))[^{separator}]*+{separator})*+'
    state = when(line.rlike(rf'{leading_fields}"{quoted_text}\z'), _IN_QUOTED)
    if line_end == "\r\n":
        # With CRLF line endings, a bare LF does not terminate an unquoted field either.
        state = state.when(
            ~line.endswith("\r") & line.rlike(f'{leading_fields}[^"]'), _IN_UNQUOTED
        )
    return state.otherwise(_BETWEEN_RECORDS)


def _summarize_blocks(lines_df: DataFrame, delimiter: str, line_end: str) -> DataFrame:
    """For each block and possible start state, compute the end ``state`` and a row after which it can be split."""
    states = (
        _parser_state_after(concat(lit(prefix), "line"), delimiter, line_end)
        for prefix in _STATE_PREFIXES.values()
    )
    step = struct("row", "leads_to")
    transitions = col("leads_to")
    ends_record = transitions == lit([_BETWEEN_RECORDS] * len(_STATE_PREFIXES))
    is_plain = transitions == lit([_BETWEEN_RECORDS, _IN_QUOTED, _BETWEEN_RECORDS])
    # Most lines end a record either unconditionally or unless inside quotes. Only the first and last of those are needed.
    boundary_steps = [
        agg_fn(expr)
        for agg_fn in (F.min, F.max)
        for expr in (step, when(ends_record, step))
    ]
    steps = concat(
        collect_list(when(~ends_record & ~is_plain, step)),
        array_compact(array(*boundary_steps)),
    )
    blocks_df = (
        lines_df.withColumn("leads_to", array(*states))
        .groupBy("file", "block")
        .agg(steps.alias("steps"))
    )

    def apply_transition(acc: Column, line: Column) -> Column:
        ended_on_skipped_line = (acc.state == _IN_UNQUOTED) & (line.row > acc.row + 1)
        previous_state = when(ended_on_skipped_line, _BETWEEN_RECORDS).otherwise(
            acc.state
        )
        state = when(line.row == acc.row, previous_state).otherwise(
            line.leads_to[previous_state]
        )
        split_after = coalesce(acc.cut_after, when(state == _BETWEEN_RECORDS, line.row))
        return struct(state, split_after, line.row).cast(_BLOCK_RESULT_SCHEMA)

    def run_state_machine(state: int) -> Column:
        initial = struct(
            lit(state), lit(-1 if state == _BETWEEN_RECORDS else None), lit(None)
        ).cast(_BLOCK_RESULT_SCHEMA)
        return aggregate(sort_array("steps"), initial, apply_transition)

    return blocks_df.select(
        "file", "block", array(*map(run_state_machine, _STATE_PREFIXES))
    )


def _find_split_points(
    summaries: list[Row],
) -> tuple[list[tuple[str, int, int, int | None]], int]:
    """Return ``(file, block, chunk before the split, row to split after or None)`` per block, and the chunk count."""
    split_points = []
    num_chunks = 0
    state = _BETWEEN_RECORDS
    for file, block, results_by_state in sorted(summaries):
        state, split_after, _ = results_by_state[state if block else _BETWEEN_RECORDS]
        split_points.append((file, block, num_chunks - 1, split_after))
        num_chunks += split_after is not None
    return split_points, num_chunks
