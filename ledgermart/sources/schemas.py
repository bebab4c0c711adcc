"""Definitions of the six source feeds and their raw table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Every raw table ends with the ingestion timestamp and source system columns.
_AUDIT_SCHEMA = StructType(
    [
        StructField("_ingested_at", TimestampType()),
        StructField("_source_system", StringType()),
    ]
)
AUDIT_COLUMNS = _AUDIT_SCHEMA.names


class SchemaMismatchError(ValueError):
    """Raised when data does not match its table's declared columns and types."""


@dataclass(frozen=True)
class Feed:
    """A source feed: its raw table name, source system and input schema."""

    table: str
    source_system: str
    delivered: StructType
    # Name of the JSON column, for feeds that deliver payloads rather than structured records.
    payload: str | None = None

    @property
    def schema(self) -> StructType:
        """The raw table schema: the source columns followed by the audit columns."""
        return StructType([*self.delivered, *_AUDIT_SCHEMA])


def _build_schema(*columns: str, **type_overrides: DataType) -> StructType:
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in columns]
    )


# Columns default to strings so that the raw layer preserves values exactly as they were sent.
CUSTOMERS = Feed(
    "raw_customers",
    "CoreBankingDB",
    _build_schema(
        "id", "first_name", "last_name", "phone_number", "status", "registration_date"
    ),
)
ACCOUNTS = Feed(
    "raw_accounts",
    "CoreBankingDB",
    _build_schema(
        "id",
        "customer_id",
        "account_number",
        "account_type",
        "currency",
        "credit_limit",
        "balance",
        "created_at",
    ),
)
TRANSACTIONS = Feed(
    "raw_transactions",
    "CoreBankingDB",
    _build_schema(
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "description",
        "mcc",
        "transaction_date",
        amount=DecimalType(38, 9),
    ),
)
APP_EVENTS = Feed(
    "raw_app_events",
    "MobileAppStream",
    _build_schema("event_payload"),
    payload="event_payload",
)
FX_RATES = Feed(
    "raw_fx_rates",
    "NBU_API",
    _build_schema("rates_payload", "_request_date", _request_date=DateType()),
    payload="rates_payload",
)
MCC_CODES = Feed(
    "raw_mcc_codes", "StaticMCCFile", _build_schema("mcc_code", "category_description")
)

FEEDS = {
    feed.table: feed
    for feed in (CUSTOMERS, ACCOUNTS, TRANSACTIONS, APP_EVENTS, FX_RATES, MCC_CODES)
}


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise :class:`SchemaMismatchError` if column names or types differ. Column order and nullability are ignored."""
    actual_cols, expected_cols = (
        sorted(field.simpleString() for field in schema)
        for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        missing = sorted(set(expected_cols) - set(actual_cols))
        unexpected = sorted(set(actual_cols) - set(expected_cols))
        raise SchemaMismatchError(
            f"rows do not fit {table_name}: missing {missing}, unexpected {unexpected}"
        )
