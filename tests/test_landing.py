"""Landing preserves source values and is atomic and idempotent per delivery. All records are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgermart.sources import intake, landing
from ledgermart.sources.raw import (
    RawLayer,
    split_into_quarterly_batches,
    add_audit_columns,
)
from ledgermart.sources.readers import MalformedDeliveryError, parse_kafka_records
from ledgermart.sources.schemas import (
    ACCOUNTS,
    APP_EVENTS,
    CUSTOMERS,
    FEEDS,
    FX_RATES,
    MCC_CODES,
    TRANSACTIONS,
)
from ledgermart.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    parse_timestamp,
    count_rows,
    interrupted_before_publishing,
)

READ_ERRORS = (PySparkException, Py4JJavaError)
LEDGER_HEADER = ",".join(TRANSACTIONS.delivered.names)


@pytest.fixture
def layer(spark, tmp_path):
    return RawLayer(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(files: dict[str, str]) -> landing.Delivery:
        for name, text in files.items():
            path = tmp_path / "delivery" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return landing.Delivery(
            f"{tmp_path}/delivery", "one", datetime(2024, 4, 1, tzinfo=UTC)
        )

    return write_delivery


def test_customer_dump_landing_adds_audit_columns_and_is_idempotent(layer, deliver):
    header = ",".join(CUSTOMERS.delivered.names)
    delivery = deliver({"dump.csv": f'{header}\n#1, іван\t,"",+007,,2024-02-30\n'})
    for _ in range(2):
        landing.land_customer_dump(layer, delivery)
    expected = (
        "#1",
        " іван\t",
        "",
        "+007",
        None,
        "2024-02-30",
        parse_timestamp("2024-04-01"),
        "CoreBankingDB",
    )
    assert count_rows(layer.table(CUSTOMERS).read()) == {expected: 1}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_descriptions_and_amounts(layer, deliver, line_end):
    descriptions = [
        'a,"b"',
        '"',
        '""',
        "back\\",
        "\\N",
        "null",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        "\0",
    ]
    descriptions.append("é" * 99_000)
    escaped = (text.replace('"', '""') for text in descriptions)
    lines = [
        f't,a,-12345678901234567890.000000001,UAH,"{text}",0042,soon'
        for text in escaped
    ]
    landing.land_ledger_dump(
        layer, deliver({"dump.csv": line_end.join([LEDGER_HEADER, *lines])})
    )
    amount = Decimal("-12345678901234567890.000000001")
    actual = count_rows(
        layer.table(TRANSACTIONS).read(),
        "description",
        "amount",
        "mcc",
        "transaction_date",
    )
    assert actual == Counter((text, amount, "0042", "soon") for text in descriptions)


def test_detects_line_endings_per_file(layer, deliver):
    header = "mcc_code,category_description"
    files = {
        "a [1].csv": f'{header}\r\n1,\r\n2,""\r\n3,"x\r"\r\n',
        "b.csv": f"\ufeff{header}\n4,y\n",
    }
    landing.land_mcc_file(layer, deliver(files))
    actual = count_rows(layer.table(MCC_CODES).read(), *MCC_CODES.delivered.names)
    assert actual == Counter([("1", None), ("2", ""), ("3", "x\r"), ("4", "y")])


BAD_RECORDS = {
    "t,a,ten,UAH,x,1,d": "amount",
    't,a,"1,5",UAH,x,1,d': "amount",
    "t,a,1e3,UAH,x,1,d": "amount",
    "t,a,0.1234567891,UAH,x,1,d": "amount",
    f"t,a,{'9' * 30},UAH,x,1,d": "amount",
    "t,a,1": "record",
    "t,a,1,UAH,x,1,d,extra": "record",
    't,a,1,UAH,"x"y",1,d': "record",
    't,a,1,UAH,"x"y"z",1,d': "record",
    't,a,1,UAH,x,1,"d\nu,a,2,UAH,x,1,d\nv,a,3,UAH,x,1,d': "record",
}


@pytest.mark.parametrize("bad_line", BAD_RECORDS)
def test_rejects_entire_ledger_dump_with_one_malformed_record(layer, deliver, bad_line):
    delivery = deliver(
        {
            "a.csv": f"{LEDGER_HEADER}\nt,a,1,UAH,x,1,d\n",
            "b.csv": f"{LEDGER_HEADER}\n{bad_line}\n",
        }
    )
    with pytest.raises(MalformedDeliveryError) as exc_info:
        landing.land_ledger_dump(layer, delivery)
    assert exc_info.value.fault == BAD_RECORDS[bad_line]
    assert layer.table(TRANSACTIONS).read().isEmpty()


def test_inbox_is_processed_exactly_once_after_failure(layer, deliver):
    valid_csv = f'{LEDGER_HEADER}\r\nt1,a,1.5,UAH,"é\r\n",1,d\r\nt2,a,,UAH,,1,d\r\n'
    files = {
        "2024-02/a.csv": valid_csv.replace("1.5", "1e3"),
        "2024-02/b/dump.csv": valid_csv,
        "2024-03/a.csv": "id\n1\n",
    }
    inbox = deliver({**files, "2024-03/_still uploading": ""}).path
    with interrupted_before_publishing("refused_deliveries"), pytest.raises(
        SimulatedJobFailure
    ):
        intake.process_inbox(layer, inbox)
    for _ in range(2):
        intake.process_inbox(layer, inbox)
    assert sorted(count_rows(intake.intake_report(layer, inbox)).elements()) == [
        (date(2024, 2, 1), 1, "amount", 0, 0, 0),
        (date(2024, 2, 1), 2, None, 2, Decimal("1.5"), 3),
        (date(2024, 3, 1), 1, "header", 0, 0, 0),
    ]
    assert layer.table(TRANSACTIONS).read().count() == 2
    rejected_rows = (
        intake.refused_deliveries(layer)
        .read()
        .where("file LIKE '%2024-02/a.csv'")
        .orderBy("position")
        .collect()
    )
    assert "".join(f"{row.line}\n" for row in rejected_rows) == files["2024-02/a.csv"]


def test_file_with_wrong_header_is_rejected_and_can_be_resent(layer, deliver):
    with pytest.raises(MalformedDeliveryError, match="does not begin with"):
        landing.land_mcc_file(
            layer, deliver({"codes.csv": "category_description,mcc_code\nVets,0742\n"})
        )
    landing.land_mcc_file(
        layer,
        deliver({"codes.csv": 'mcc_code,category_description\n0742,"Pets, vets"\n,\n'}),
    )
    actual = count_rows(layer.table(MCC_CODES).read(), *MCC_CODES.delivered.names)
    assert actual == Counter([("0742", "Pets, vets"), (None, None)])


def test_account_fields_are_read_by_name_as_strings(layer, deliver):
    landing.land_account_changes(
        layer,
        deliver({"feed.json": '{"balance": 1.50, "id": "007", "currency": ""}\n\n'}),
    )
    actual = count_rows(
        layer.table(ACCOUNTS).read(), "id", "balance", "currency", "created_at"
    )
    assert actual == {("007", "1.50", "", None): 1}


@pytest.mark.parametrize(
    "bad_line", ['{"id": "a"', '{"id": "a"}{"id": "b"}', '[{"id": "a"}]']
)
def test_rejects_account_changes_with_malformed_line(layer, deliver, bad_line):
    with pytest.raises(MalformedDeliveryError):
        landing.land_account_changes(
            layer, deliver({"feed.json": f'{{"id": "fine"}}\n{bad_line}\n'})
        )
    assert layer.table(ACCOUNTS).read().isEmpty()


def test_messages_land_exactly_once_after_failure_between_raw_and_quarantine_writes(
    layer, deliver
):
    delivery = deliver(
        {"messages.txt": '{"a":  1.50}\n"ping"\n{"cut\n\n{} {}\n"ping"\n'}
    )
    layer.create()
    with interrupted_before_publishing("quarantine/raw_app_events"), pytest.raises(
        SimulatedJobFailure
    ):
        landing.land_app_messages(layer, delivery)
    landing.land_app_messages(layer, delivery)
    assert count_rows(layer.table(APP_EVENTS).read(), "event_payload") == {
        ('{"a":  1.50}',): 1,
        ('"ping"',): 2,
    }
    assert count_rows(layer.quarantine(APP_EVENTS).read(), "event_payload") == Counter(
        [('{"cut',), ("",), ("{} {}",)]
    )


def test_parsed_kafka_records_match_raw_table_schema(spark, layer):
    schema = "key binary, value binary, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, '"так"'.encode(), 7, parse_timestamp("2024-01-02"))], schema
    )
    layer.append(APP_EVENTS, parse_kafka_records(kafka_df), "offsets-0-7")
    assert count_rows(layer.table(APP_EVENTS).read()) == {
        ('"так"', parse_timestamp("2024-01-02"), "MobileAppStream"): 1
    }


def test_rate_responses_land_verbatim_with_request_date_from_path(layer, deliver):
    valid_payload = '[\r\n {"txt": "Євро"}\n]\n'
    landing.land_rate_responses(
        layer,
        deliver(
            {"2024-01-02/first.json": valid_payload, "1999-01-01/2024-01-03.json": "[{"}
        ),
    )
    columns = FX_RATES.delivered.names
    assert count_rows(layer.table(FX_RATES).read(), *columns) == {
        (valid_payload, date(2024, 1, 2)): 1
    }
    assert count_rows(layer.quarantine(FX_RATES).read(), *columns) == {
        ("[{", date(2024, 1, 3)): 1
    }


def test_rejects_rate_response_without_request_date(layer, deliver):
    with pytest.raises(READ_ERRORS, match="no request date"):
        landing.land_rate_responses(layer, deliver({"2024-13-45.json": "[]"}))


def test_ingestion_time_must_be_timezone_aware(spark):
    with pytest.raises(ValueError, match="time zone"):
        add_audit_columns(spark.range(1), "test", parse_timestamp("2024-01-01"))


def test_archive_copy_matches_source_after_failure_and_retry(
    spark, layer, awkward_bank
):
    archive = Warehouse(spark, awkward_bank)
    batches = split_into_quarterly_batches({name: archive[name] for name in FEEDS})

    def append_batches():
        for quarter, batch in batches.items():
            layer.append_batch(batch, quarter.isoformat())

    layer.create()
    with interrupted_before_publishing("raw_accounts"), pytest.raises(
        SimulatedJobFailure
    ):
        append_batches()
    append_batches()
    for name, feed in FEEDS.items():
        assert count_rows(layer.table(feed).read()) == count_rows(archive[name])
    assert sum(row.row_count for row in layer.inventory().collect()) == sum(
        archive[name].count() for name in FEEDS
    )
