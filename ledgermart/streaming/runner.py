"""Read feeds as streams and apply each micro-batch to stored tables exactly once.

None of the jobs uses a watermark, because feeds arrive up to ten weeks late and late records must not be dropped.
State is therefore kept in stored tables, which can grow without bound, rather than in the streaming state store.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermart.runtime.files import Folder
from ledgermart.runtime.scratch import (
    SCRATCH_PARQUET_OPTIONS,
    materialize,
    scratch_scope,
)
from ledgermart.session import configure
from ledgermart.sources.schemas import Feed
from ledgermart.warehouse import Warehouse


def read_feed_stream(
    spark: SparkSession, path: str, feed: Feed, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Return a streaming DataFrame of the raw rows in the Parquet files arriving under ``path``."""
    return (
        configure(spark)
        .readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` per micro-batch and checkpoints under ``name``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes all
    available data and stops. A micro-batch replayed after a failure gets the same ``batch_id``, which stored tables
    use to make writes idempotent.
    """
    spark = warehouse.spark
    checkpoint_path = f"{warehouse.target}/_progress/{name}"

    def on_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch IDs restart if the checkpoint is lost, so the batch ID also includes the query ID.
        query_id = json.loads(Folder(spark, checkpoint_path).read_text("metadata"))[
            "id"
        ]
        with scratch_scope(spark):
            # Materialize the batch so it can be reread and Spark has size statistics for choosing join strategies.
            process_batch(
                materialize(batch_df, into=spark, **SCRATCH_PARQUET_OPTIONS),
                f"{query_id}-{epoch_id}",
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(on_batch)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
