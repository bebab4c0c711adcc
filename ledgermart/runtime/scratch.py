"""Materialization of intermediate results to shared storage, so they survive executor loss.

A materialized table also has an accurate size on disk, which Spark uses to decide whether to broadcast it in a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgermart.runtime.files import Folder, TemporaryFolder

# Writer options for full feeds and tables: compact on disk, with row groups small enough to split a file across tasks.
SCRATCH_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        _create_folder(spark, Path(tempfile.gettempdir()).as_uri()).path
    )
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return Folder(spark, f"{root}/ledgermart-{uuid4().hex}").create_temporary()


_get_session_folder = cache(_create_folder)


def new_application_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up on application exit."""
    return f"{_get_session_folder(spark, get_scratch_root(spark)).path}/{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up with the enclosing scope, if any, or on application exit."""
    return (
        f"{_current_scope.get()}/{uuid4().hex}"
        if _current_scope.get()
        else new_application_path(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results written inside the block on exit, so they do not accumulate in long-running jobs."""
    folder = _create_folder(spark, get_scratch_root(spark))
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, into: SparkSession | None = None, **writer_options: str
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, in the ``into`` session if one is given."""
    spark = into or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**writer_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect the row count (as ``rows``) and ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(rows.observe(observation, count("*").alias("rows"), *metric_cols)),
        observation.get,
    )


class IterationCheckpointer:
    """Manages scratch space for a loop in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._previous: TemporaryFolder | None = None

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Open a scratch scope for one iteration. On successful exit, delete the previous iteration's results."""
        folder = Folder(self._spark, new_scratch_path(self._spark)).create_temporary()
        token = _current_scope.set(folder.path)
        try:
            yield
        finally:
            _current_scope.reset(token)
        if self._previous:
            self._previous.remove()
        self._previous = folder
