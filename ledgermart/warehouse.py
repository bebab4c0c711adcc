"""Catalog of warehouse tables: how each is derived and where it is stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from copy import copy
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermart.mart import dimensions, facts, ledger
from ledgermart.mart.rules import LOSSLESS_RULES, STANDARD_RULES, BusinessRules
from ledgermart.operators.columns import filter_on_computed_column
from ledgermart.operators.matching import filter_not_null
from ledgermart.runtime.files import Folder
from ledgermart.runtime.journal import Journal
from ledgermart.runtime.scratch import materialize, new_scratch_path
from ledgermart.session import configure, run_concurrently
from ledgermart.sources.names import get_layer_table
from ledgermart.sources.raw import RawLayer
from ledgermart.sources.schemas import FEEDS
from ledgermart.sources.tables import StoredTable
from ledgermart.staging import events, rejects, transforms

# Raw source tables of the star schema.
MART_FEEDS = (
    "raw_customers",
    "raw_accounts",
    "raw_transactions",
    "raw_fx_rates",
    "raw_mcc_codes",
)

# Every staged transaction is in exactly one of FACT_TABLE and UNRESOLVED_TABLE.
FACT_TABLE = "fact_transactions"
UNRESOLVED_TABLE = "unresolved_transactions"
FACTS_BY_OWNER_TABLE = "facts_by_owner_at_the_time"


class DuplicateKeyError(ValueError):
    """Raised when a table violates its unique key."""


class RulesMismatchError(ValueError):
    """Raised before writing a mart table under different business rules than the stored mart, as keys would not match."""


class TableDefinition(NamedTuple):
    """Defines how a table is derived from other tables. A definition without a ``layer`` is a view and is never stored.

    Merges match rows on the natural key in ``identity``, never on ``key``, which may be a hash.
    """

    derive: Callable[[Warehouse], DataFrame]
    layer: str | None = None
    identity: Sequence[str] = ()
    key: str | None = None
    by_month: str | None = None


STAGING_TABLES = {
    "stg_customers": TableDefinition(
        lambda w: transforms.stage_customers(w["raw_customers"]),
        "staging",
        ["customer_id"],
    ),
    "stg_accounts": TableDefinition(
        lambda w: transforms.stage_accounts(w["raw_accounts"]),
        "staging",
        ["account_id"],
    ),
    "stg_transactions": TableDefinition(
        lambda w: transforms.stage_transactions(w["raw_transactions"]),
        "staging",
        ["transaction_id"],
        by_month="transaction_timestamp",
    ),
    "stg_currency_rates": TableDefinition(
        lambda w: transforms.stage_currency_rates(w["raw_fx_rates"]), "staging"
    ),
    "stg_app_events": TableDefinition(
        lambda w: events.stage_app_events(w["raw_app_events"]), "staging"
    ),
    "stg_mcc_directory": TableDefinition(
        lambda w: transforms.stage_mcc_directory(w["raw_mcc_codes"]), "staging"
    ),
}

DIMENSION_TABLES = {
    "dim_datetime": TableDefinition(
        lambda w: dimensions.build_calendar_dimension(w.spark, w.rules),
        "mart",
        key="full_date",
    ),
    "dim_customer": TableDefinition(
        lambda w: dimensions.build_customer_dimension(w["raw_customers"], w.rules),
        "mart",
        ["customer_id", "valid_from"],
        "customer_key",
    ),
    "dim_account": TableDefinition(
        lambda w: dimensions.build_account_dimension(w["stg_accounts"]),
        "mart",
        ["account_id"],
        "account_key",
    ),
    "dim_transaction_type": TableDefinition(
        lambda w: dimensions.build_transaction_type_dimension(
            w["stg_transactions"], w.rules
        ),
        "mart",
        dimensions.TYPE_NATURAL_KEY,
        "transaction_type_key",
    ),
    "dim_merchant": TableDefinition(
        lambda w: dimensions.build_merchant_dimension(
            w["stg_transactions"], w["mcc_categories"], w.rules
        ),
        "mart",
        dimensions.MERCHANT_NATURAL_KEY,
        "merchant_key",
    ),
}

# The raw, staging and mart tables in every built warehouse. Other tables are stored on request or on first use.
CORE_TABLES = (*FEEDS, *STAGING_TABLES, *DIMENSION_TABLES, FACT_TABLE)

_VIEWS = {
    "parsed_messages": TableDefinition(
        lambda w: events.parse_messages(w["raw_app_events"])
    ),
    "daily_rates": TableDefinition(
        lambda w: ledger.get_daily_rates(w["stg_currency_rates"])
    ),
    "mcc_categories": TableDefinition(
        lambda w: ledger.get_latest_mcc_categories(w["stg_mcc_directory"])
    ),
    "described_transactions": TableDefinition(
        lambda w: ledger.with_derived_columns(
            w["stg_transactions"], w["daily_rates"], w.rules
        )
    ),
    "enriched_transactions": TableDefinition(
        lambda w: facts.enrich_transactions(
            w["described_transactions"],
            w["stg_accounts"],
            w.settled("dim_customer"),
            w["mcc_categories"],
            w.rules,
        )
    ),
    "purchases": TableDefinition(
        lambda w: filter_on_computed_column(w["described_transactions"], "spend_uah")
    ),
    "customer_purchases": TableDefinition(
        lambda w: ledger.with_owner(w["purchases"], w["stg_accounts"], "inner")
    ),
    "customer_events": TableDefinition(
        lambda w: filter_not_null(
            w["unique_app_events"], "customer_id", "event_timestamp"
        )
    ),
}

TABLE_DEFINITIONS = {
    **STAGING_TABLES,
    "unique_app_events": TableDefinition(
        lambda w: events.deduplicate_events(w["parsed_messages"]),
        "staging",
        ["event_id"],
        by_month="_ingested_at",
    ),
    "unidentified_messages": TableDefinition(
        lambda w: events.filter_unidentified_messages(w["parsed_messages"]),
        "quarantine",
    ),
    "rejected_values": TableDefinition(
        lambda w: rejects.find_rejects(
            {name: w[name] for name in rejects.REJECT_CHECKS}
        ),
        "quarantine",
    ),
    **DIMENSION_TABLES,
    FACT_TABLE: TableDefinition(
        lambda w: facts.build_transaction_facts(
            w["described_transactions"],
            w["dim_account"],
            w.settled("dim_customer"),
            w.rules,
        ),
        "mart",
        ["transaction_id"],
        "transaction_key",
        facts.FACT_PARTITION_COLUMN,
    ),
    FACTS_BY_OWNER_TABLE: TableDefinition(
        lambda w: facts.build_facts_by_historical_owner(
            w["described_transactions"],
            w["raw_accounts"],
            w["dim_account"],
            w.settled("dim_customer"),
            w.rules,
        ),
        "mart",
        ["transaction_id"],
        "transaction_key",
        facts.FACT_PARTITION_COLUMN,
    ),
    UNRESOLVED_TABLE: TableDefinition(
        lambda w: facts.find_excluded_transactions(
            w["stg_transactions"], w["dim_account"], w["dim_customer"], w.rules
        ),
        "quarantine",
        ["transaction_id"],
        by_month="transaction_timestamp",
    ),
    **_VIEWS,
}


def layer_of(name: str) -> str | None:
    """Return the storage layer of a raw or derived table, or None for a view."""
    return "raw" if name in FEEDS else TABLE_DEFINITIONS[name].layer


class Warehouse:
    """Provides access to the raw tables in ``source`` and all tables derived from them.

    ``warehouse[name]`` reads a table if it has been stored under ``target``, which defaults to ``source``, and
    otherwise derives it. The same report can therefore run on a built warehouse or directly on a raw archive. New rows
    are ingested into the source's raw layer if it has one, and otherwise into the target's.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        rules: BusinessRules = STANDARD_RULES,
    ) -> None:
        self.spark = configure(spark)
        self.source = Journal(spark, f"{source}/_built_from").latest() or source
        self.target = self._staging_folder = target or source
        self.rules = rules
        paths_with_raw_layer = (
            path for path in (source, self.source) if Folder(spark, path).holds("raw")
        )
        self.raw = RawLayer(spark, next(paths_with_raw_layer, self.target), self.source)
        self._substitutes: dict[str, DataFrame] = {}

    @classmethod
    def for_writing(
        cls,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        rules: BusinessRules = STANDARD_RULES,
    ) -> Warehouse:
        """Create a warehouse that stores tables under ``target``, or in a scratch directory if none is given."""
        return cls(spark, source, target or new_scratch_path(spark), rules)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._substitutes:
            return self._substitutes[name]
        if name in FEEDS:
            return self.raw.read(FEEDS[name])
        return self.table(name).read() if self.has_stored(name) else self.derive(name)

    def derive(self, name: str) -> DataFrame:
        """Compute a table from its upstream tables, whether or not it has been stored."""
        return TABLE_DEFINITIONS[name].derive(self)

    def settled(self, name: str) -> DataFrame:
        """Return a derived table for cheap reuse, materializing it to scratch space unless it is stored or overridden."""
        return (
            self[name]
            if name in self._substitutes or self.has_stored(name)
            else materialize(self.derive(name))
        )

    def using(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with some tables overridden, such as one batch in place of the full ledger."""
        clone = copy(self)
        clone._substitutes = {**self._substitutes, **overrides}
        return clone

    def lossless(self) -> Warehouse:
        """Return a warehouse for a second star schema under the lossless rules.

        It shares the raw and staging layers but has its own dimensions.
        """
        clone = copy(self)
        clone.target, clone.rules = f"{self.target}/lossless", LOSSLESS_RULES
        return clone

    def store(
        self,
        layer: str,
        name: str,
        keys: Sequence[str] = (),
        by_month: str | None = None,
    ) -> StoredTable:
        """Return a handle to a job-specific table in ``layer``. A layer is created with its first table."""
        base_path = self._staging_folder if layer == "staging" else self.target
        return get_layer_table(self.spark, base_path, layer, name, keys, by_month)

    def table(self, name: str) -> StoredTable:
        """Return the storage handle for a raw or derived table."""
        if name in FEEDS:
            return self.raw.table(FEEDS[name])
        definition = TABLE_DEFINITIONS[name]
        if definition.layer is None:
            raise ValueError(f"{name} is a view and cannot be stored")
        return self.store(
            definition.layer, name, definition.identity, definition.by_month
        )

    def has_stored(self, name: str) -> bool:
        """Return whether a raw or derived table has been stored."""
        return layer_of(name) is not None and self.table(name).exists()

    def record_origin(self) -> None:
        """Record in the target the source and business rules used to build its tables from now on."""
        Journal(self.spark, f"{self.target}/_rules").update(repr(self.rules))
        if self.source != self.target:
            Journal(self.spark, f"{self.target}/_built_from").update(
                Folder(self.spark, self.source).location
            )

    def require_same_rules(self) -> None:
        """Raise :class:`RulesMismatchError` if the stored mart uses different rules. Changing them requires a rebuild."""
        rules_journal = Journal(self.spark, f"{self.target}/_rules")
        if rules_journal.latest() not in (None, repr(self.rules)):
            raise RulesMismatchError(
                f"the mart in {self.target} was built under other rules; rebuild it to change them"
            )
        rules_journal.update(repr(self.rules))

    def refresh(
        self, name: str, batch_id: str | None = None, verify_key: bool = False
    ) -> DataFrame:
        """Recompute, overwrite and return a stored table. The write is skipped if ``batch_id`` is already committed.

        With ``verify_key``, a duplicate key raises :class:`DuplicateKeyError` and leaves the existing data unchanged.
        """
        table = self.table(name)
        if layer_of(name) == "mart":
            self.require_same_rules()
        if not table.has_batch(batch_id):
            key_check = (
                partial(_require_unique_key, name, TABLE_DEFINITIONS[name].key)
                if verify_key
                else None
            )
            table.replace(self.derive(name), batch_id, key_check)
        return table.read()

    def check_raw_schemas(self, table_names: Iterable[str] = FEEDS) -> None:
        """Raise an error if any raw table is missing or does not match its declared schema."""
        run_concurrently(
            self.spark, [partial(self.raw.check, FEEDS[name]) for name in table_names]
        )


def _require_unique_key(name: str, key: str, rows: DataFrame) -> None:
    duplicate = rows.groupBy(key).count().where(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(f"{name} repeats a key: {duplicate.asDict()}")
