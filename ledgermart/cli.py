"""The command line: ``python -m ledgermart --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgermart.mart import balances, history, snapshots
from ledgermart.mart import jobs as mart_jobs
from ledgermart.mart.rules import LOSSLESS_RULES, STANDARD_RULES
from ledgermart.models import (
    anomalies,
    codes,
    disputes,
    forecast,
    inactivity,
    segments,
    suggestions,
)
from ledgermart.network import identities, transfers
from ledgermart.plans import (
    catalog,
    erasure,
    incremental,
    inventory,
    rebuild,
    reprocessing,
    trace,
)
from ledgermart.quality import feeds, gaps, reconciliation
from ledgermart.reports import (
    accounts,
    app_use,
    customers,
    estimates,
    payments,
    risk,
    spending,
)
from ledgermart.session import start_session
from ledgermart.sources import intake, landing
from ledgermart.sources.schemas import APP_EVENTS, CUSTOMERS, TRANSACTIONS
from ledgermart.staging import jobs as staging_jobs
from ledgermart.streaming.counts import start_event_counts
from ledgermart.streaming.facts import start_archiving, start_fact_loading
from ledgermart.streaming.logins import start_login_alerts
from ledgermart.streaming.runner import read_feed_stream
from ledgermart.streaming.staging import start_customer_state, start_event_staging
from ledgermart.streaming.transfers import start_transfer_confirmation
from ledgermart.warehouse import Warehouse

_JOB_MODULES = [
    *(staging_jobs, mart_jobs, history, balances, snapshots, rebuild, reprocessing),
    *(feeds, gaps, reconciliation),
    *(accounts, app_use, customers, estimates, payments, risk, spending),
    *(identities, transfers),
    *(anomalies, codes, disputes, forecast, inactivity, segments, suggestions),
]

# Every function of those modules whose parameters begin with ``spark, source``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

_RAW_LOADERS = {
    "customers": landing.land_customer_dump,
    "accounts": landing.land_account_changes,
    "transactions": landing.land_ledger_dump,
    "app-events": landing.land_app_messages,
    "rates": landing.land_rate_responses,
    "mcc-codes": landing.land_mcc_file,
}

# Each streaming job with the feeds it reads, in the order in which their folders are given.
_STREAMING_JOBS = {
    "app-events": (start_event_staging, [APP_EVENTS]),
    "event-counts": (start_event_counts, [APP_EVENTS]),
    "login-alerts": (start_login_alerts, [APP_EVENTS]),
    "customers": (start_customer_state, [CUSTOMERS]),
    "facts": (start_fact_loading, [TRANSACTIONS]),
    "archive": (start_archiving, [TRANSACTIONS, APP_EVENTS]),
    "transfers": (start_transfer_confirmation, [APP_EVENTS, TRANSACTIONS]),
}

_TRACE_FUNCTIONS = {
    "customer": trace.trace_customer,
    "transaction": trace.trace_transaction,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    options.command(start_session(), options)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land one delivery of files in the raw layer."""
    layer = Warehouse(spark, options.warehouse).raw
    layer.create()
    _RAW_LOADERS[options.feed](
        layer, landing.Delivery(options.path, options.batch_id, options.loaded_at)
    )


def _intake(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the sound ledger dumps in an inbox, set the faulty ones aside, and show the register."""
    layer = Warehouse(spark, options.warehouse).raw
    intake.process_inbox(layer, options.inbox)
    intake.intake_report(layer, options.inbox).orderBy(
        desc("delivery_month"), "attempt"
    ).show(options.rows)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild staging and mart from the raw tables, or resume a rebuild that was stopped."""
    rebuild.rebuild(
        _create_warehouse(spark, options),
        options.run_id,
        on_malformed=options.on_malformed,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply all that has landed since the last rebuild or load to staging and mart, without rebuilding them."""
    incremental.load_pending_batches(_create_warehouse(spark, options))


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how many rows each stored table holds of the latest days."""
    inventory.count_rows_by_day(_create_warehouse(spark, options)).orderBy(
        desc("day"), "table_name"
    ).show(options.rows)


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase customers' personal data from every table, and list the superseded folders that must still be removed."""
    warehouse = _create_warehouse(spark, options)
    incremental.load_pending_batches(warehouse)
    before = erasure.profile_personal_data(warehouse)
    superseded = erasure.erase_customers(warehouse, options.customer_ids)
    erasure.erasure_report(before, erasure.profile_personal_data(warehouse)).show(
        truncate=False
    )
    if superseded:
        print(
            "The erasure is complete only once these superseded folders are removed:",
            *superseded,
            sep="\n",
        )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in one folder per feed."""
    start, wanted = _STREAMING_JOBS[options.job]
    streams = [
        read_feed_stream(spark, folder, feed)
        for folder, feed in zip(options.folders, wanted, strict=True)
    ]
    start(
        _create_warehouse(spark, options), *streams, interval=options.interval
    ).awaitTermination()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Expose the stored tables in the catalog, for SQL. Their names follow every later write."""
    print(
        *catalog.publish_views(_create_warehouse(spark, options), options.prefix),
        sep="\n",
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one report, audit, model or table build."""
    job = JOBS[options.job]
    stores_tables = "target" in inspect.signature(job).parameters
    result = job(
        spark,
        options.warehouse,
        **({"target": options.target} if stores_tables else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _trace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one customer or transaction in every layer."""
    _TRACE_FUNCTIONS[options.kind](spark, options.warehouse, options.id).show(
        options.rows, truncate=False
    )


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        options.target,
        LOSSLESS_RULES if options.lossless else STANDARD_RULES,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermart", description="A retail-banking data warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., None], builds: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        added.add_argument(
            "warehouse",
            help="the folder of a warehouse, or of raw tables exported as <table>.parquet",
        )
        if builds:
            added.add_argument(
                "--target",
                help="where staging and mart are kept, if not in the same folder",
            )
            added.add_argument(
                "--lossless",
                action="store_true",
                help="keep every transaction as a fact",
            )
        return added

    command = add(_land)
    command.add_argument("feed", choices=_RAW_LOADERS)
    command.add_argument("path", help="the delivered file or folder")
    command.add_argument("batch_id", help="a delivery lands only once under its id")
    command.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="with a zone",
    )

    command = add(_rebuild, builds=True)
    command.add_argument(
        "--on-malformed",
        type=rebuild.OnMalformed,
        choices=list(rebuild.OnMalformed),
        default=rebuild.OnMalformed.NULL,
        help="stage a malformed value as null, hold back its daily load, or fail",
    )
    command.add_argument("--run-id", help="a new id starts afresh instead of resuming")

    command = add(_intake)
    command.add_argument(
        "inbox",
        help="has a folder per month, named ...YYYY-MM, with a file or folder per attempt",
    )
    command.add_argument("--rows", type=int, default=100, help="how many rows to show")

    add(_load, builds=True)
    add(_status, builds=True).add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    add(_erase, builds=True).add_argument("customer_ids", nargs="+")

    command = add(_stream, builds=True)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument("folders", nargs="+")
    command.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once the folders are drained",
    )

    add(_publish, builds=True).add_argument(
        "--prefix", default="", help="put before the name of each schema"
    )

    command = add(_run)
    command.add_argument(
        "job", choices=JOBS, metavar="JOB", help=f"one of: {', '.join(JOBS)}"
    )
    command.add_argument(
        "--target",
        help="where a job keeps the tables it builds; by default they are not kept",
    )
    command.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; by default its top is shown",
    )

    command = add(_trace)
    command.add_argument("kind", choices=_TRACE_FUNCTIONS)
    command.add_argument("id")
    command.add_argument("--rows", type=int, default=100, help="how many rows to show")
    return parser
