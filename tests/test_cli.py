"""End-to-end CLI test covering the first two days of a synthetic bank's data."""

from __future__ import annotations

import pytest

from ledgermart.cli import main
from ledgermart.sources.schemas import CUSTOMERS, TRANSACTIONS
from tests.support import count_rows, make_raw_event, write_raw_file


@pytest.fixture
def run(spark, tmp_path):
    return lambda command, *args: main([command, f"{tmp_path}/bank", *map(str, args)])


def test_land_rebuild_load_stream_publish_and_report(spark, tmp_path, run, capsys):
    def land_batch(feed, batch_id, content):
        path = tmp_path / f"{feed}-{batch_id}"
        path.write_text(content)
        run("land", feed, path, batch_id, "--loaded-at", f"{batch_id}T00:00:00Z")

    def read_published_facts():
        from_clause = (
            "cli_mart.fact_transactions JOIN cli_mart.dim_customer USING (customer_key)"
        )
        return count_rows(
            spark.sql(
                f"SELECT transaction_id, transaction_amount_uah, first_name FROM {from_clause}"
            )
        )

    customers_header, transactions_header = (
        ",".join(feed.delivered.names) for feed in (CUSTOMERS, TRANSACTIONS)
    )
    land_batch("customers", "2024-01-31", f"{customers_header}\nc,ada,,,active,\n")
    land_batch("accounts", "2024-01-31", '{"id": "a", "customer_id": "c"}')
    land_batch(
        "transactions",
        "2024-01-31",
        f"{transactions_header}\nt1,a,-5,UAH,Pokupka: Kiosk,1234,2024-01-31 09:00:00\n",
    )
    run("rebuild")
    run("load")
    run("publish", "--prefix", "cli_")

    land_batch(
        "transactions",
        "2024-02-01",
        f"{transactions_header}\nt2,a,-2,USD,Pokupka: Kiosk,1234,2024-02-01 09:00:00\n",
    )
    land_batch("rates", "2024-02-01", '[{"cc": "USD", "rate": 40}]')
    assert read_published_facts() == {("t1", -5, "Ada"): 1}
    run("load")
    login_event = make_raw_event("e", "user_login", "2024-02-01 09:00:00")
    write_raw_file(tmp_path / "inbox" / "1.parquet", "raw_app_events", [login_event])
    run("stream", "app-events", tmp_path / "inbox")
    assert read_published_facts() == {("t1", -5, "Ada"): 1, ("t2", -80, "Ada"): 1}
    assert (
        spark.table("cli_raw.raw_transactions").count()
        == spark.table("cli_staging.stg_transactions").count()
        == 2
    )
    assert spark.table("cli_staging.unique_app_events").count() == 1

    run("run", "daily_operations", "--output", tmp_path / "report")
    assert count_rows(spark.read.parquet(f"{tmp_path}/report"), "outflow_uah") == {
        (5,): 1,
        (80,): 1,
    }
    run("trace", "transaction", "t2")
    assert "February" in capsys.readouterr().out
    run("status")
    assert "fact_transactions|2024-02-01" in capsys.readouterr().out
    run("erase", "c")
    assert read_published_facts() == {("t1", -5, None): 1, ("t2", -80, None): 1}
