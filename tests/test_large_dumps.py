"""A large single-file dump is parsed in parallel without changing the result. All records are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermart.sources import intake
from ledgermart.sources.raw import RawLayer
from ledgermart.sources.readers import read_delimited
from ledgermart.sources.schemas import MCC_CODES, TRANSACTIONS
from tests.support import count_rows, settings


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        yield


def quote_csv_field(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def get_max_partition_rows(df):
    return max(count_rows(df.select(spark_partition_id())).values())


@pytest.mark.parametrize(
    ("line_end", "delimiter"), [("\n", ","), ("\r\n", ","), ("\r\n", "|"), ("\n", "\t")]
)
def test_large_file_is_split_across_partitions_and_preserves_values(
    spark, tmp_path, line_end, delimiter
):
    texts = [
        None,
        "",
        '"',
        "a\nb",
        "a\r\n\r\nb",
        "a\rb",
        "\n",
        f'"\n1{delimiter}"x"\n',
        "back\\",
        " é ",
    ]
    records = [(str(i // 20), texts[i % len(texts)]) for i in range(600)] + [
        ("last", "x")
    ]
    lines = [
        delimiter.join(MCC_CODES.delivered.names),
        *(code + delimiter + quote_csv_field(text) for code, text in records),
    ]
    (tmp_path / "codes [1].csv").write_bytes(line_end.join(lines).encode())
    df = read_delimited(spark, str(tmp_path), MCC_CODES.delivered, delimiter)
    assert count_rows(df) == Counter(records)
    assert get_max_partition_rows(df) < 100


def test_split_boundaries_handle_long_fields_and_quotes_in_unquoted_fields(
    spark, tmp_path
):
    header = ",".join(MCC_CODES.delivered.names)
    long_text = "looks,like a record\n" * 100
    lines = [
        header,
        '1,5" nails',
        f"2,{quote_csv_field(long_text)}",
        *["3,plain"] * 400,
        '4,6" nails',
    ]
    (tmp_path / "a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "small.csv").write_bytes(f"{header}\n5,small\n".encode())
    df = read_delimited(spark, str(tmp_path), MCC_CODES.delivered)
    large_file_counts = {
        ("1", '5" nails'): 2,
        ("2", long_text): 2,
        ("3", "plain"): 800,
        ("4", '6" nails'): 2,
    }
    assert count_rows(df) == {**large_file_counts, ("5", "small"): 1}
    assert get_max_partition_rows(df) < 100


def test_crlf_file_is_not_split_at_bare_line_feed(spark, tmp_path):
    records = [
        (str(i), ["one\ntwo\nthree", "plain", 'a\n"b'][i % 3]) for i in range(600)
    ]
    lines = map(",".join, [MCC_CODES.delivered.names, *records])
    (tmp_path / "codes.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    df = read_delimited(spark, str(tmp_path), MCC_CODES.delivered)
    assert count_rows(df) == Counter(records)
    assert get_max_partition_rows(df) < 100


def test_large_file_is_landed_or_rejected_atomically(spark, tmp_path):
    expected_faults = {
        "t,a,1e3,UAH,x,1,d": "amount",
        "t,a,1": "record",
        't,a,1,UAH,"x"y"z",1,d': "record",
        "t,a,1,,,,": None,
    }
    valid_lines = ['t,a,2,UAH,"a\r\nb",1,d'] * 100
    month_dir = tmp_path / "inbox" / "2024-02"
    month_dir.mkdir(parents=True)
    for i, middle_line in enumerate(expected_faults):
        lines = [
            ",".join(TRANSACTIONS.delivered.names),
            *valid_lines,
            middle_line,
            *valid_lines,
            "",
        ]
        (month_dir / f"{i}.csv").write_bytes("\r\n".join(lines).encode())
    layer = RawLayer(spark, str(tmp_path / "layer"))
    intake.process_inbox(layer, str(month_dir.parent))
    assert count_rows(intake.intake_report(layer, str(month_dir.parent))) == Counter(
        (date(2024, 2, 1), attempt, fault, *((0, 0, 0) if fault else (201, 401, 800)))
        for attempt, fault in enumerate(expected_faults.values(), 1)
    )
