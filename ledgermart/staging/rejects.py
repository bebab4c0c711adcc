"""Detect raw values that staging cannot parse. Null, missing and nested values are not rejects; empty strings are."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from ledgermart.functions.parsing import (
    parse_date,
    parse_dotted_date,
    parse_number,
    parse_time,
)
from ledgermart.functions.variants import json_text, json_type
from ledgermart.operators.payloads import explode_json_array, flatten_json


class MalformedValueError(ValueError):
    """Raised when a raw value cannot be parsed as its target type."""


def _unparseable_value(column_name: str, parse: Callable[[Column], Column]) -> Column:
    return when(parse(col(column_name)).isNull(), col(column_name))


def _invalid_json_payload(payload_column: str) -> Column:
    return when(~col("is_json"), col(payload_column))


def _unpivot_rejects(
    df: DataFrame, id_column: str, **invalid_values: Column
) -> DataFrame:
    """Return one row per non-null value in ``invalid_values``, using its keyword as the field name."""
    fields = (
        struct(lit(name).alias("field_name"), value.alias("raw_value"))
        for name, value in invalid_values.items()
    )
    unpivoted_df = df.select(
        col(id_column).cast("string").alias("record_id"),
        inline(array(*fields)),
        "_ingested_at",
    )
    return unpivoted_df.where(col("raw_value").isNotNull())


def _find_customer_rejects(raw: DataFrame) -> DataFrame:
    return _unpivot_rejects(
        raw, "id", registration_date=_unparseable_value("registration_date", parse_date)
    )


def _find_account_rejects(raw: DataFrame) -> DataFrame:
    return _unpivot_rejects(
        raw,
        "id",
        credit_limit=_unparseable_value("credit_limit", parse_number),
        balance=_unparseable_value("balance", parse_number),
        created_at=_unparseable_value("created_at", parse_time),
    )


def _find_transaction_rejects(raw: DataFrame) -> DataFrame:
    return _unpivot_rejects(
        raw,
        "transaction_id",
        transaction_date=_unparseable_value("transaction_date", parse_time),
    )


def _find_event_rejects(raw: DataFrame) -> DataFrame:
    fields = {
        "event_id": ("$.eventId", json_text),
        "timestamp": ("$.timestamp", json_text),
    }
    return _unpivot_rejects(
        flatten_json(raw, "event_payload", fields, is_valid="is_json"),
        "event_id",
        event_payload=_invalid_json_payload("event_payload"),
        timestamp=_unparseable_value("timestamp", parse_time),
    )


def _find_rate_rejects(raw: DataFrame) -> DataFrame:
    responses_df = flatten_json(raw, "rates_payload", {}, is_valid="is_json")
    fields = {
        "rate": ("$.rate", json_text),
        "kind": ("$.rate", json_type),
        "day": ("$.exchangedate", json_text),
    }
    quote_rejects_df = _unpivot_rejects(
        explode_json_array(raw, "rates_payload", fields),
        "_request_date",
        rate=when(col("kind") != "number", _unparseable_value("rate", parse_number)),
        exchangedate=_unparseable_value("day", parse_dotted_date),
    )
    return _unpivot_rejects(
        responses_df,
        "_request_date",
        rates_payload=_invalid_json_payload("rates_payload"),
    ).union(quote_rejects_df)


REJECT_CHECKS = {
    "raw_customers": _find_customer_rejects,
    "raw_accounts": _find_account_rejects,
    "raw_transactions": _find_transaction_rejects,
    "raw_app_events": _find_event_rejects,
    "raw_fx_rates": _find_rate_rejects,
}


def find_rejects(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per malformed value in the given raw tables, with its record ID and ingestion time."""
    reject_dfs = (
        REJECT_CHECKS[name](df).select(
            lit(name).alias("table_name"),
            "field_name",
            "record_id",
            "raw_value",
            "_ingested_at",
        )
        for name, df in raw_tables.items()
    )
    return reduce(DataFrame.union, reject_dfs)


def require_well_formed(raw_tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`MalformedValueError` with one example if the raw tables contain any rejects."""
    reject = find_rejects(raw_tables).first()
    if reject:
        raise MalformedValueError(
            f"{reject.table_name}.{reject.field_name} is malformed in record {reject.record_id}"
        )


def validate_loads(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and reject counts per table and load date. A load is accepted only if it has no rejects."""
    load_date = to_date("_ingested_at").alias("load_date")
    count_dfs = [
        find_rejects(raw_tables)
        .groupBy("table_name", load_date)
        .agg(count("*").alias("rejected_values"))
    ]
    for name, df in raw_tables.items():
        count_dfs.append(
            df.groupBy(lit(name).alias("table_name"), load_date).agg(
                count("*").alias("row_count")
            )
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    summary_df = combined_df.groupBy("table_name", "load_date").agg(
        F.sum("row_count").alias("row_count"),
        zeroifnull(F.sum("rejected_values")).alias("rejected_values"),
    )
    return summary_df.withColumn("accepted", col("rejected_values") == 0)
