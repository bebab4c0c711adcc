"""Making the stored layers available to SQL users under names such as ``mart.fact_transactions``."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, left, lit, split, stack, when

from ledgermart.mart.facts import FACT_PARTITION_COLUMN
from ledgermart.sources.names import define_view, enable_catalog_sync
from ledgermart.sources.schemas import FEEDS
from ledgermart.warehouse import CORE_TABLES, TABLE_DEFINITIONS, Warehouse, layer_of

# Equivalent JSON values can be serialized differently, so a distinct count would be misleading.
_PROFILE_EXCLUDED_COLUMN = "details_payload"


def publish_views(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Create a catalog schema per layer and a view per stored table, and return the view names.

    This only needs to run once. Afterwards, every write to the warehouse by a job that shares the catalog creates or
    updates the table's view. ``prefix`` is prepended to each schema name so that warehouses can share a catalog.
    """
    for layer in sorted(set(map(layer_of, CORE_TABLES))):
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer}`")
    for root in {warehouse.raw.location, warehouse.target}:
        enable_catalog_sync(warehouse.spark, root, prefix)
    stored_tables = list(filter(warehouse.has_stored, [*FEEDS, *TABLE_DEFINITIONS]))
    for name in stored_tables:
        define_view(warehouse.table(name), prefix + layer_of(name), name)
    return [f"{prefix}{layer_of(name)}.{name}" for name in stored_tables]


def profile_columns(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the row, null and distinct counts for each column of the published core tables.

    Values are partially aggregated before the shuffle. They keep their native types, since casting every number and
    timestamp to a string would cost more than counting it.
    """
    unpivoted_by_type = defaultdict(list)
    column_labels = []
    for name in CORE_TABLES:
        df = spark.table(f"`{prefix}{layer_of(name)}`.{name}").drop(
            FACT_PARTITION_COLUMN
        )
        stack_args_by_type = defaultdict(list)
        for column, dtype in df.dtypes:
            value = (
                left(column, lit(0))
                if column == _PROFILE_EXCLUDED_COLUMN
                else col(column)
            )
            stack_args_by_type[dtype] += [lit(len(column_labels)), value]
            column_labels.append(f"{layer_of(name)} {name} {column}")
        for dtype, stack_args in stack_args_by_type.items():
            unpivoted_by_type[dtype].append(
                df.select(
                    stack(lit(len(stack_args) // 2), *stack_args).alias("at", "value")
                )
            )

    def count_values(same_type_dfs: list[DataFrame]) -> DataFrame:
        value_counts_df = (
            reduce(DataFrame.union, same_type_dfs).groupBy("at", "value").count()
        )
        return value_counts_df.select(
            "at", col("value").isNull().alias("is_null"), "count"
        )

    # Add a zero count for every column so that the columns of empty tables also appear in the output.
    zero_counts_df = spark.range(len(column_labels), numPartitions=1).select(
        col("id").cast("int"), lit(True), lit(0)
    )
    counts_df = (
        reduce(
            DataFrame.union,
            [*map(count_values, unpivoted_by_type.values()), zero_counts_df],
        )
        .groupBy("at")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_null"), col("count"))).alias("null_count"),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )
    label_parts = split(get(split(lit(",".join(column_labels)), ","), "at"), " ")
    return counts_df.select(
        *(
            label_parts[i].alias(name)
            for i, name in enumerate(["layer", "table_name", "column_name"])
        ),
        "row_count",
        "null_count",
        when(label_parts[2] != _PROFILE_EXCLUDED_COLUMN, col("distinct_count")).alias(
            "distinct_count"
        ),
    )
