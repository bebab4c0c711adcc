"""Incremental loads must match a full rebuild regardless of batch order, replays and failures."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgermart.mart.balances import (
    compute_daily_balances,
    fact_daily_balances,
    get_balances_table,
)
from ledgermart.mart.jobs import fact_transactions_lossless
from ledgermart.mart.rules import LOSSLESS_RULES, STANDARD_RULES
from ledgermart.network.transfers import review_exposure
from ledgermart.plans.incremental import (
    load_pending_batches,
    load_batch,
    merge_customers,
    upsert_accounts,
)
from ledgermart.plans.rebuild import rebuild
from ledgermart.sources.raw import split_into_quarterly_batches
from ledgermart.sources.schemas import FEEDS
from ledgermart.warehouse import (
    FACT_TABLE,
    FACTS_BY_OWNER_TABLE,
    UNRESOLVED_TABLE,
    RulesMismatchError,
    Warehouse,
)
from tests.support import (
    SimulatedJobFailure,
    assert_matches_full_rebuild,
    parse_timestamp,
    count_rows,
    interrupted_before_publishing,
    make_raw_event,
    write_raw_tables,
)


@pytest.fixture
def batch_of(spark, tmp_path_factory):
    def make_batch(**tables):
        archive = Warehouse(
            spark, write_raw_tables(tmp_path_factory.mktemp("batch"), **tables)
        )
        return {name: archive[name] for name in tables}

    return make_batch


def make_transaction(
    transaction_id, timestamp, currency="UAH", account_id="a", **extra_fields
):
    return dict(
        transaction_id=transaction_id,
        account_id=account_id,
        amount=-1,
        currency=currency,
        transaction_date=timestamp,
        **extra_fields,
    )


def make_raw_exchange_rate(rate, request_date, ingested_at):
    return {
        "rates_payload": f'[{{"cc": "USD", "rate": {rate}}}]',
        "_request_date": request_date,
        "_ingested_at": ingested_at,
    }


def get_out_of_order_batches(warehouse):
    batches = split_into_quarterly_batches({name: warehouse[name] for name in FEEDS})
    batches_with_ids = [
        (quarter.isoformat(), batch) for quarter, batch in batches.items()
    ]
    return batches_with_ids[2::2] + batches_with_ids[1::2][::-1] + batches_with_ids[:1]


def test_account_upserts_match_full_staging_build(spark, awkward_bank, tmp_path):
    warehouse = Warehouse(spark, awkward_bank, str(tmp_path))
    for _, batch in (
        get_out_of_order_batches(warehouse) + get_out_of_order_batches(warehouse)[:1]
    ):
        upsert_accounts(warehouse, batch["raw_accounts"])
    assert count_rows(warehouse["stg_accounts"]) == count_rows(
        warehouse.derive("stg_accounts")
    )


def test_late_snapshot_splits_shifts_and_removes_scd2_versions(spark, tmp_path):
    def make_snapshots(dir_name, *rows):
        records = [
            {
                "id": customer_id,
                "status": status,
                "_ingested_at": parse_timestamp(f"2024-01-0{day}"),
            }
            for customer_id, day, status in rows
        ]
        return Warehouse(
            spark, write_raw_tables(tmp_path / dir_name, raw_customers=records)
        )["raw_customers"]

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    initial_df = make_snapshots(
        "first",
        ("split", 1, "A"),
        ("split", 5, "A"),
        ("moved", 1, "A"),
        ("moved", 5, "B"),
        ("other", 1, "A"),
    )
    merge_customers(warehouse, initial_df, "first")
    late_df = make_snapshots("late", ("split", 3, "B"), ("moved", 3, "B"))
    merge_customers(warehouse, late_df, "late")
    merge_customers(warehouse, late_df, "late-under-another-id")

    versions_df = warehouse["dim_customer"].selectExpr(
        "customer_id", "status", "day(valid_from)", "day(valid_to)"
    )
    assert sorted(
        map(tuple, versions_df.collect()), key=lambda row: (row[0], row[2])
    ) == [
        ("moved", "A", 1, 3),
        ("moved", "B", 3, None),
        ("other", "A", 1, None),
        ("split", "A", 1, 3),
        ("split", "B", 3, 5),
        ("split", "A", 5, None),
    ]
    dimension = warehouse.table("dim_customer")
    assert ("other",) not in count_rows(dimension.written_by("late"), "customer_id")
    assert dimension.written_by("late-under-another-id").isEmpty()


def test_merge_preserves_versions_on_surrogate_key_collision(
    spark, tmp_path, batch_of, monkeypatch
):
    monkeypatch.setattr(
        "ledgermart.operators.columns.hash_key", lambda *parts: lit(7).cast("long")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for customer_id in ("ada", "bo"):
        merge_customers(
            warehouse,
            batch_of(raw_customers=[{"id": customer_id}])["raw_customers"],
            customer_id,
        )
    assert count_rows(warehouse["dim_customer"], "customer_key", "customer_id") == {
        (7, "ada"): 1,
        (7, "bo"): 1,
    }


def test_all_tables_match_rebuild_after_failed_and_replayed_batches(
    spark, awkward_bank, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    archive = Warehouse(spark, awkward_bank)
    warehouse.raw.create()
    for name in ("unique_app_events", "rejected_values"):
        warehouse.refresh(name)
    failure_points = iter(
        ["dim_merchant", "dim_account", "fact_transactions", "unresolved_transactions"]
    )
    for batch_id, batch in get_out_of_order_batches(archive):
        if failure_point := next(failure_points, None):
            with interrupted_before_publishing(failure_point), pytest.raises(
                SimulatedJobFailure
            ):
                load_batch(warehouse, batch, batch_id)
        for _ in range(2):
            load_batch(warehouse, batch, batch_id)
        assert_matches_full_rebuild(warehouse, [FACT_TABLE])
    assert_matches_full_rebuild(warehouse)
    assert all(
        count_rows(warehouse[name]) == count_rows(archive[name]) for name in FEEDS
    )


def test_tables_materialized_on_demand_are_updated_by_loads_and_rebuilds(
    spark, awkward_bank, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    period = (date(2023, 11, 15), date(2024, 8, 15))
    first_batch, *middle_batches, last_batch = get_out_of_order_batches(
        Warehouse(spark, awkward_bank)
    )
    load_batch(warehouse, first_batch[1], first_batch[0])
    warehouse.refresh(FACTS_BY_OWNER_TABLE)
    fact_transactions_lossless(spark, warehouse.target, warehouse.target)
    fact_daily_balances(spark, warehouse.target, warehouse.target, *period)

    def assert_up_to_date():
        assert_matches_full_rebuild(warehouse, [FACT_TABLE, FACTS_BY_OWNER_TABLE])
        assert_matches_full_rebuild(
            warehouse.lossless(),
            [FACT_TABLE, "dim_customer", "dim_account", "dim_merchant"],
        )
        expected = count_rows(
            compute_daily_balances(
                Warehouse.for_writing(spark, warehouse.raw.location), *period
            )
        )
        assert expected and count_rows(get_balances_table(warehouse).read()) == expected

    with interrupted_before_publishing(FACTS_BY_OWNER_TABLE), pytest.raises(
        SimulatedJobFailure
    ):
        load_batch(warehouse, middle_batches[0][1], middle_batches[0][0])
    for batch_id, batch in middle_batches:
        load_batch(warehouse, batch, batch_id)
    assert_up_to_date()
    warehouse.raw.append_batch(last_batch[1], last_batch[0])
    rebuild(warehouse)
    assert_up_to_date()


def test_late_arriving_past_owner_rewrites_only_that_owners_facts(
    spark, tmp_path, batch_of
):
    def make_snapshot(customer_id, ingested_at):
        return {
            "id": "a",
            "customer_id": customer_id,
            "_ingested_at": parse_timestamp(ingested_at),
        }

    warehouse = Warehouse(spark, str(tmp_path))
    transactions = [
        make_transaction(f"t{month}", f"2024-0{month}-15 12:00:00")
        for month in (1, 2, 3)
    ]
    snapshots = [make_snapshot("ada", "2024-01-01"), make_snapshot("ada", "2024-03-01")]
    load_batch(
        warehouse,
        batch_of(
            raw_customers=[{"id": "ada"}],
            raw_accounts=snapshots,
            raw_transactions=transactions,
        ),
        "a",
    )
    warehouse.refresh(FACTS_BY_OWNER_TABLE)
    unchanged = {("t1", "ada"): 1, ("t3", "ada"): 1}

    load_batch(
        warehouse,
        batch_of(raw_accounts=[make_snapshot("bo", "2024-02-01")]),
        "unknown-owner",
    )
    assert (
        count_rows(warehouse[FACTS_BY_OWNER_TABLE], "transaction_id", "customer_id")
        == unchanged
    )
    load_batch(warehouse, batch_of(raw_customers=[{"id": "bo"}]), "known-owner")
    assert count_rows(
        warehouse[FACTS_BY_OWNER_TABLE], "transaction_id", "customer_id"
    ) == {**unchanged, ("t2", "bo"): 1}
    assert {
        partition.month
        for partition in warehouse.table(FACTS_BY_OWNER_TABLE).last_write().own
    } == {date(2024, 2, 1)}


def test_late_transaction_updates_balances_only_until_next_snapshot(
    spark, tmp_path, batch_of
):
    warehouse = Warehouse(spark, str(tmp_path))
    snapshots = [
        {
            "id": "a",
            "currency": "USD",
            "balance": "10",
            "_ingested_at": parse_timestamp(f"2024-01-0{day}"),
        }
        for day in (1, 5)
    ]
    rates = [
        make_raw_exchange_rate(40, date(2024, 1, day), parse_timestamp("2024-01-06"))
        for day in (1, 6)
    ]
    load_batch(warehouse, batch_of(raw_accounts=snapshots, raw_fx_rates=rates), "first")
    fact_daily_balances(
        spark, warehouse.target, warehouse.target, date(2024, 1, 1), date(2024, 1, 6)
    )

    def load_and_get_updated_balances(batch_id, **tables):
        load_batch(warehouse, batch_of(**tables), batch_id)
        table = get_balances_table(warehouse)
        written_df = table.written_by(table.last_write().batch_id)
        return dict(
            written_df.select(F.day("balance_date"), "closing_balance_uah").collect()
        )

    assert load_and_get_updated_balances(
        "late", raw_transactions=[make_transaction("t", "2024-01-03 12:00:00", "USD")]
    ) == {3: 360, 4: 360}
    assert load_and_get_updated_balances(
        "quoted",
        raw_fx_rates=[
            make_raw_exchange_rate(50, date(2024, 1, 4), parse_timestamp("2024-02-01"))
        ],
    ) == {4: 450, 5: 500}


def test_load_after_rebuild_from_exports_updates_staging_and_reports(
    spark, tmp_path, batch_of
):
    transfer = make_transaction(
        "t", "2024-01-02 00:00:00", description="Perekaz na kartu #b"
    )
    exports_path = write_raw_tables(
        tmp_path / "exports",
        raw_customers=[
            {"id": "c1", "status": "ACTIVE"},
            {"id": "c2", "status": "ACTIVE"},
        ],
        raw_accounts=[
            {"id": "a", "customer_id": "c1"},
            {"id": "b", "customer_id": "c2"},
        ],
        raw_transactions=[transfer],
        raw_app_events=[make_raw_event("e", "user_login", "2024-01-02 00:00:00")],
    )
    warehouse = Warehouse(spark, exports_path, f"{tmp_path}/built")
    ingested_at = parse_timestamp("2024-01-03")
    rebuild(warehouse)
    # Both batches share an ingestion time, so the first wins the tie-break on values. Each also repeats the app event.
    for batch_id, status in (("first", "UNDER_REVIEW"), ("second", "DORMANT")):
        snapshots = [{"id": "c1", "status": status, "_ingested_at": ingested_at}]
        batch = batch_of(
            raw_customers=snapshots,
            raw_app_events=[make_raw_event("e", "user_login", "2024-01-02 00:00:00")],
        )
        load_batch(warehouse, batch, batch_id)
    assert_matches_full_rebuild(warehouse)
    assert warehouse["stg_app_events"].count() == 3
    assert ("c2",) in count_rows(
        review_exposure(spark, warehouse.target), "customer_id"
    )
    with pytest.raises(RulesMismatchError):
        load_pending_batches(Warehouse(spark, warehouse.target, rules=LOSSLESS_RULES))


def test_rate_correction_reads_and_rewrites_only_affected_month_partition(
    spark, tmp_path, batch_of, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    days = [date(2024, month, 5) for month in (2, 3, 4)]
    first_batch = batch_of(
        raw_customers=[{"id": "c"}],
        raw_accounts=[{"id": "a", "customer_id": "c"}],
        raw_fx_rates=[
            make_raw_exchange_rate(40, day, parse_timestamp("2024-05-01"))
            for day in days
        ],
        raw_transactions=[
            make_transaction(f"t{day.month}", f"{day} 12:00:00", "USD") for day in days
        ],
    )
    load_batch(warehouse, first_batch, "first")

    read_parquet = DataFrameReader.parquet
    scanned_paths = []
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *paths: scanned_paths.extend(paths)
            or read_parquet(reader, *paths),
        )
        load_batch(
            warehouse,
            batch_of(
                raw_fx_rates=[
                    make_raw_exchange_rate(41, days[1], parse_timestamp("2024-06-01"))
                ]
            ),
            "correction",
        )
    assert {path[-10:] for path in scanned_paths if "month=" in path} == {"2024-03-01"}
    assert {
        partition.month for partition in warehouse.table(FACT_TABLE).last_write().own
    } == {date(2024, 3, 1)}
    amounts_uah = dict(
        warehouse[FACT_TABLE]
        .select("transaction_id", "transaction_amount_uah")
        .collect()
    )
    assert amounts_uah == {"t2": -40, "t3": -41, "t4": -40}


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, LOSSLESS_RULES], ids=["standard", "lossless"]
)
def test_only_affected_facts_are_rewritten(spark, tmp_path, batch_of, rules):
    def load(batch_id, **tables):
        load_batch(warehouse, batch_of(**tables), batch_id)

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", rules=rules)
    initial_ts = parse_timestamp("2024-02-01")
    later_ts = parse_timestamp("2024-05-01")
    transactions = [
        ("settled", "a", "UAH"),
        ("restated", "a", "USD"),
        ("waiting", "late", "UAH"),
    ]
    load(
        "first",
        raw_customers=[{"id": "c", "status": "A"}],
        raw_accounts=[{"id": "a", "customer_id": "c", "account_type": "classic"}],
        raw_fx_rates=[make_raw_exchange_rate(40, initial_ts.date(), initial_ts)],
        raw_transactions=[
            {
                "transaction_id": transaction_id,
                "account_id": account_id,
                "amount": 1,
                "currency": currency,
                "transaction_date": str(initial_ts),
            }
            for transaction_id, account_id, currency in transactions
        ],
    )
    load(
        "second",
        raw_customers=[{"id": "c", "status": "B", "_ingested_at": later_ts}],
        raw_accounts=[
            {
                "id": account_id,
                "customer_id": "c",
                "account_type": "premium",
                "_ingested_at": later_ts,
            }
            for account_id in ("a", "late")
        ],
        raw_fx_rates=[make_raw_exchange_rate(39, initial_ts.date(), later_ts)],
    )
    fact_table = warehouse.table(FACT_TABLE)
    rewritten_df = fact_table.written_by(fact_table.last_write().batch_id)
    assert count_rows(rewritten_df, "transaction_id", "transaction_amount_uah") == {
        ("restated", 39): 1,
        ("waiting", 1): 1,
    }
    assert warehouse.table(UNRESOLVED_TABLE).read().isEmpty()
