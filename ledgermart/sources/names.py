"""SQL names such as ``mart.fact_transactions`` that follow their stored tables from write to write."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from zlib import crc32

from pyspark.sql import SparkSession

from ledgermart.runtime.journal import Journal
from ledgermart.sources.parts import CHANGE, WRITE, Part, Reading
from ledgermart.sources.tables import StoredTable

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_layer_table(
    spark: SparkSession,
    root: str,
    layer: str,
    name: str,
    keys: Sequence[str] = (),
    by_month: str | None = None,
) -> StoredTable:
    """Return the table ``<layer>/<name>`` under ``root``. If catalog sync is enabled, each write refreshes its view."""
    return StoredTable(
        spark,
        f"{root}/{layer}/{name}",
        keys,
        by_month,
        partial(_sync_catalog_view, root, layer, name),
    )


def enable_catalog_sync(spark: SparkSession, root: str, prefix: str) -> None:
    """Persist the schema prefix in the warehouse directory, so every writer keeps the catalog views up to date."""
    Journal(spark, f"{root}/_sql_prefix").update(prefix)


def _sync_catalog_view(root: str, layer: str, name: str, table: StoredTable) -> None:
    prefix = Journal(table.spark, f"{root}/_sql_prefix").latest()
    if prefix is not None:
        define_view(table, prefix + layer, name)


def define_view(table: StoredTable, schema: str, name: str) -> None:
    """Register the table's directories as partitions of an external table, and define a view of the current rows."""
    spark = table.spark
    last_write = table.last_write()
    month_cols = [table.month_column] if table.by_month else []
    external_table = f"`{schema}`.`{name}_files_{crc32(table.location.encode()):08x}`"
    column_types = {
        field.name: field.dataType.simpleString() for field in last_write.schema
    }
    partition_cols = {
        WRITE: "string",
        CHANGE: "string",
        **dict.fromkeys(month_cols, "date"),
    }
    columns_ddl = ", ".join(
        f"`{column}` {data_type}"
        for column, data_type in (column_types | partition_cols).items()
    )
    location = table.location.replace("\\", "\\\\").replace("'", "\\'")

    def build_partition_spec(part: Part) -> list[tuple[str, str]]:
        return [
            (column, "null" if value == _HIVE_DEFAULT_PARTITION else f"'{value}'")
            for column, value in zip(partition_cols, part.values)
        ]

    def build_subquery(parts: list[Part]) -> str:
        partition_paths = "', '".join(
            "/".join(value for value in part.values if value != _HIVE_DEFAULT_PARTITION)
            for part in parts
        )
        return f"(SELECT * FROM {external_table} WHERE concat_ws('/', {', '.join(partition_cols)}) IN ('{partition_paths}'))"

    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{location}'"
    )
    if last_write.parts:
        partition_clauses = (
            f"PARTITION ({', '.join(map('='.join, build_partition_spec(part)))})"
            for part in last_write.parts
        )
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )

    read_plan = Reading.of(last_write.parts, last_write.parts)
    select_list = ", ".join(f"`{column}`" for column in column_types)
    query = f"SELECT {select_list} FROM {build_subquery(read_plan.plain)}"
    if read_plan.overridden:
        join_condition = " AND ".join(
            f"earlier.`{key}` <=> later.`{key}`" for key in [*table.keys, *month_cols]
        )
        query += (
            f" UNION ALL SELECT {select_list} FROM {build_subquery(read_plan.overridden)} earlier"
            f" LEFT ANTI JOIN {build_subquery(read_plan.overrides)} later ON {join_condition} AND earlier.{WRITE} < later.{WRITE}"
        )
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {query}")
