"""Size-based broadcast and partitioning heuristics. None of them triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_INPUT_BYTES_CONF = "spark.ledgermart.smallInputBytes"

_DEFAULT_SMALL_INPUT_BYTES = 8 << 20
_MIN_ITERATION_TASKS = 4


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's leaf relations. A source of unknown size counts as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's sources are small in total. Otherwise Spark chooses the join strategy."""
    threshold = int(
        table.sparkSession.conf.get(
            SMALL_INPUT_BYTES_CONF, str(_DEFAULT_SMALL_INPUT_BYTES)
        )
    )
    return (
        table.hint("broadcast") if estimate_source_bytes(table) < threshold else table
    )


def would_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(rows: DataFrame, row_count: int, rows_per_task: int) -> int:
    """Choose a partition count for iterative processing, where the overhead of tiny tasks would add up."""
    return min(
        max(row_count // rows_per_task, _MIN_ITERATION_TASKS),
        get_shuffle_partitions(rows),
    )


def without_tiny_tasks(
    rows: DataFrame, row_count: int, rows_per_task: int = 20_000
) -> DataFrame:
    """Coalesce the shuffle partitions of about ``row_count`` narrow rows if they would produce small files."""
    num_partitions = choose_num_partitions(rows, row_count, rows_per_task)
    return (
        rows.coalesce(num_partitions)
        if num_partitions < get_shuffle_partitions(rows)
        else rows
    )
