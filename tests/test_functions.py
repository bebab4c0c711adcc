"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from ledgermart.functions import variants
from ledgermart.functions.dates import floor_div
from ledgermart.functions.keys import hash_key, serial_key
from ledgermart.functions.money import MONEY_TYPE, abs_amount, multiply, negate
from ledgermart.functions.parsing import (
    parse_date,
    parse_dotted_date,
    parse_number,
    parse_time,
)
from ledgermart.functions.text import digits_only, letters_only, proper_name, strip
from ledgermart.operators.payloads import flatten_json
from tests.support import parse_timestamp

TEXT_CASES = {
    strip: {"\t a b\xa0\n": "a b", "\u3000\u2003": "", "\u200bx": "\u200bx"},
    proper_name: {
        " jean-luc  O'NEIL\t": "Jean-Luc  O'neil",
        "\xa0марія-ҐАННА": "Марія-Ґанна",
        "a\tb": "A\tb",
        "-x- y": "-X- Y",
        "": "",
    },
    digits_only: {"+9 (99) 01-٣": "99901", "none": ""},
    letters_only: {"Кава #7 & tea": "Каваtea"},
    parse_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024",
                "2024-1-2",
                "2024-01-02T",
                "2024-01-02\n",
                "0000-01-01",
                "",
            ]
        ),
    },
    parse_dotted_date: {
        "3.1.2024": date(2024, 1, 3),
        " 03.11.2024 ": date(2024, 11, 3),
        **dict.fromkeys(["31.02.2024", "3.1.24", "2024-01-03", ""]),
    },
    parse_time: {
        "2024-03-01T01:00:00+02:00": parse_timestamp("2024-02-29 23:00"),
        " 2024-03-01T01:00:00.000001Z ": parse_timestamp("2024-03-01 01:00:00.000001"),
        "2024-03-01 01:00:00.5": parse_timestamp("2024-03-01 01:00:00.500"),
        "2024-03-01 01:00:00-05:30": parse_timestamp("2024-03-01 06:30"),
        **dict.fromkeys(
            [
                "2024-03-01T24:00:00Z",
                "2024-03-01T23:59:60Z",
                "2024-03-01T01:00:00.1234567Z",
            ]
        ),
        **dict.fromkeys(
            ["2024-03-01", "2024-03-01T01:00Z", "2024-03-01T01:00:00 UTC", "now", ""]
        ),
    },
    parse_number: {
        " +007.50 ": Decimal("7.5"),
        "-0.0000000005": Decimal("-0.000000001"),
        "0.00000000049999999999999999999999999999999999": Decimal(0),
        "9" * 29: Decimal("9" * 29),
        **dict.fromkeys(["9" * 30, "1e3", "1,5", ".5", "5.", "\t5", "NaN", ""]),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    expected = {**TEXT_CASES[function], None: None}
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", function(col("text"))).collect()) == expected


def test_multiply_is_exact_across_decimal_range(spark):
    pairs = [
        ("1.000000001", "3"),
        ("0.000000001", "0.5"),
        ("-0.000000001", "0.5"),
        ("-0.000000001", "0.499999999"),
        ("-1234567890123456789012345.123456789", "41.000000005"),
    ]
    context = Context(prec=80, rounding=ROUND_HALF_UP)
    factors = [(Decimal(amount), Decimal(rate)) for amount, rate in pairs]
    expected = [
        context.quantize(context.multiply(*pair), Decimal("1e-9")) for pair in factors
    ]
    null_result_cases = [(Decimal("1e28"), Decimal(10)), (Decimal(1), None)]
    df = spark.createDataFrame(
        factors + null_result_cases, f"amount {MONEY_TYPE}, rate {MONEY_TYPE}"
    )
    assert [row[0] for row in df.select(multiply(df.amount, df.rate)).collect()] == [
        *expected,
        None,
        None,
    ]


def test_negate_abs_and_addition_preserve_precision(spark):
    text = "12345678901234567890123456789.123456789"
    value = lit(text).cast(MONEY_TYPE)
    row = (
        spark.range(1)
        .select(negate(value), abs_amount(negate(value)), value + value - value)
        .first()
    )
    assert tuple(row) == (Decimal(f"-{text}"), Decimal(text), Decimal(text))


def test_floor_div_rounds_down_without_precision_loss(spark):
    numbers = [-7, -1, 0, 6, 2**62 + 1]
    df = spark.createDataFrame([(number,) for number in numbers], "number long")
    assert dict(df.select("number", floor_div(df.number, 3)).collect()) == {
        n: n // 3 for n in numbers
    }


def test_hash_keys_do_not_collide_on_similar_inputs(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(count_distinct(hash_key(df.a, df.b))).first()[0] == len(pairs)


def test_serial_keys_are_unique_and_preserve_suffix_xor_within_series(spark):
    ids = [
        "tx0001",
        "tx0002",
        "tx9999",
        "tx1",
        "tx01",
        "t1x",
        "tx",
        "",
        "1",
        "ac0001",
        "9" * 40,
        "9" * 41,
        "tx1\n",
    ]
    df = spark.createDataFrame([(value,) for value in ids], "id string")
    keys = dict(df.select("id", serial_key(df.id)).collect())
    assert len(set(keys.values()) - {None}) == len(ids)
    assert keys["tx0002"] ^ keys["tx9999"] == 2 ^ 9999


def test_json_readers_respect_types(spark):
    reader_names = [
        "json_type",
        "json_text",
        "json_string",
        "json_number",
        "json_boolean",
        "json_length",
        "json_source",
    ]
    expected = {
        '"{x}"': ("string", "{x}", "{x}", None, None, None, '"{x}"'),
        '"true"': ("string", "true", "true", None, None, None, '"true"'),
        '" 1.5"': ("string", " 1.5", " 1.5", Decimal("1.5"), None, None, '" 1.5"'),
        '"1e3"': ("string", "1e3", "1e3", None, None, None, '"1e3"'),
        "12": ("number", "12", None, Decimal(12), None, None, "12"),
        "true": ("boolean", "true", None, None, True, None, "true"),
        "null": ("null", None, None, None, None, None, "null"),
        '[1, "a"]': ("array", None, None, None, None, 2, '[1,"a"]'),
        '{"b": 1}': ("object", None, None, None, None, None, '{"b":1}'),
    }
    df = spark.createDataFrame(
        [(value, f'{{"a": {value}}}') for value in expected],
        "value string, payload string",
    )
    flattened_df = flatten_json(
        df, "payload", {name: ("$.a", getattr(variants, name)) for name in reader_names}
    )
    assert {
        row.value: tuple(row[name] for name in reader_names)
        for row in flattened_df.collect()
    } == expected


def test_json_numbers_preserve_decimal_precision(spark):
    expected = {
        "123456789012345678.1234567895": Decimal("123456789012345678.123456790"),
        "2.5e-3": Decimal("0.0025"),
    }
    df = spark.createDataFrame([(text,) for text in expected], "payload string")
    assert (
        dict(
            flatten_json(
                df, "payload", {"number": ("$", variants.json_number)}
            ).collect()
        )
        == expected
    )


def test_json_numbers_are_read_exactly_as_written(spark):
    expected = {
        "1.50": Decimal("1.5"),
        "10.0": Decimal(10),
        "-0": Decimal(0),
        "1e3": Decimal(1000),
        "1234567890" * 4: None,
        "12345678901234567.891e0": Decimal("12345678901234567.891"),
        "1234567890.123456789E+0": Decimal("1234567890.123456789"),
        "1e400": None,
        "1e-999999999": Decimal(0),
    }
    payloads = [
        (f'{{"k\\"1": "2\\\\", "a": {{"n": {number}}}}}',) for number in expected
    ]
    readers = {
        "text": variants.json_text,
        "number": variants.json_number,
        "kind": variants.json_type,
    }
    fields = {name: ("$.a.n", reader) for name, reader in readers.items()} | {
        "whole": ("$.a", variants.json_source)
    }
    flattened_df = flatten_json(
        spark.createDataFrame(payloads, "payload string"), "payload", fields
    ).drop("payload")
    expected_rows = {
        (text, value, "number", f'{{"n":{text}}}') for text, value in expected.items()
    }
    assert set(map(tuple, flattened_df.collect())) == expected_rows
