"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermart.operators.slices import MIN_SLICE_ROWS_CONF
from ledgermart.runtime.sizes import SMALL_INPUT_BYTES_CONF
from ledgermart.session import run_concurrently
from ledgermart.sources.schemas import FEEDS
from ledgermart.sources.tables import StoredTable
from ledgermart.warehouse import TABLE_DEFINITIONS, Warehouse

LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES_CONF: "0",
    MIN_SLICE_ROWS_CONF: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def interrupted_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a killed job by failing writes to a table after the data files are written but before the commit."""
    original_publish = StoredTable._publish

    def publish_or_fail(table: StoredTable, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedJobFailure(table_name)
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_publish", publish_or_fail)
        yield


def run_ahead(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job(name)`` concurrently for the selected tests of a fixture, since one small job leaves most cores idle."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in sorted({test.callspec.params["name"] for test in tests})
        }


def write_raw_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write raw table rows to a Parquet file. Omitted columns are null, except for audit columns, which have defaults."""
    rows_with_audit_columns = [
        {"_ingested_at": parse_timestamp("2024-01-01"), "_source_system": "test", **row}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows_with_audit_columns, to_arrow_schema(FEEDS[table].schema)
        ),
        path,
    )


def write_raw_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all six raw tables and return their directory. Tables that are not provided are written empty."""
    for name in FEEDS:
        write_raw_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_raw_event(
    event_id: str,
    kind: str,
    event_time: str,
    customer: str = "c1",
    landed: str | None = None,
    **details,
) -> dict:
    payload = {
        "eventId": event_id,
        "customerId": customer,
        "eventType": kind,
        "timestamp": event_time,
        "details": details,
    }
    return {
        "event_payload": json.dumps(payload),
        "_ingested_at": parse_timestamp(landed or event_time),
    }


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_full_rebuild(
    warehouse: Warehouse, table_names: Iterable[str] = TABLE_DEFINITIONS
) -> None:
    """Assert that the given tables match a full rebuild from the raw layer, skipping any that are not stored."""
    rebuilt_warehouse = Warehouse.for_writing(
        warehouse.spark, warehouse.raw.location, rules=warehouse.rules
    )

    def assert_table_matches(name: str) -> None:
        assert count_rows(warehouse.table(name).read()) == count_rows(
            rebuilt_warehouse[name]
        ), name

    run_concurrently(
        warehouse.spark,
        [
            partial(assert_table_matches, name)
            for name in table_names
            if warehouse.has_stored(name)
        ],
    )


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in FEEDS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``df`` matches the query result, ignoring surrogate keys and rounding doubles to ten significant digits."""
    expected = run_sql(sql, source_dir)
    actual = df.toArrow()
    compared_columns = [
        name
        for name, dtype in df.dtypes
        if not (name.endswith("_key") and dtype == "bigint")
    ]
    assert compared_columns == expected.column_names

    def count_normalized_rows(table: pa.Table) -> Counter:
        values = (row.values() for row in table.select(compared_columns).to_pylist())
        return Counter(
            tuple(
                f"{value:.10g}" if isinstance(value, float) else value for value in row
            )
            for row in values
        )

    assert count_normalized_rows(actual) == count_normalized_rows(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
