"""Spark session configuration for the warehouse, and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Use UTC for day and month boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Otherwise adding two decimal(38,9) values loses the ninth decimal place.
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    # An object with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Spark sizes tasks by compressed bytes, and a ledger row is about ten times as large in memory.
DEFAULT_SETTINGS = {
    # A batch occupies a small range of a table, so larger splits would limit its scan to one or two cores.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Limit how much one task sorts for a join or write, even when the ledger is skewed toward one account.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default encoding, this one has statistics that let scans skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for each expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One incremental batch generates more classes than the default codegen cache can keep for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus defaults for any unset keys. Every job calls this on its session."""
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session configured for the warehouse. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgermart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so small jobs can use the cores a large one leaves idle.

    Waits for all jobs to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
