"""Utilities for running the corpus operators' Python code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgermart
from ledgermart.runtime.files import Folder
from ledgermart.runtime.scratch import new_application_path
from ledgermart.session import configure

# Size limit for a batch exchanged between Spark and a Python worker. A single oversized row can exceed it.
BATCH_BYTES = 4 << 20

_BYTES_PER_VALUE = 16


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Make the library importable on all current and future executors, and limit the Arrow batch size."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    _ship_library(spark.sparkContext)
    return spark


@cache
def _ship_library(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_root = Path(ledgermart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for path in package_root.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_root.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, new_application_path(spark))
    zip_name = f"ledgermart-{Path(folder.location).name}.zip"
    folder.publish_bytes(zip_name, buffer.getvalue())
    context.addPyFile(f"{folder.location}/{zip_name}")


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using size-limited Arrow batches for input and output."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batch_rows(func(input_rows)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _release_freed_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain the peak allocation of earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches of approximately ``BATCH_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(_estimate_size, row))
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _estimate_size(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return _BYTES_PER_VALUE + len(value)
    if isinstance(value, dict):
        return sum(map(_estimate_size, value.values()))
    if isinstance(value, tuple) or (
        isinstance(value, list) and value and isinstance(value[0], (str, bytes, tuple))
    ):
        return sum(map(_estimate_size, value))
    return _BYTES_PER_VALUE * (1 + len(value) if hasattr(value, "__len__") else 1)
