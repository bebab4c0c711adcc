"""Tests for row-level transformations and key-based ranking and join operators."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import upper

from ledgermart.functions.money import MONEY_TYPE
from ledgermart.functions.variants import json_text
from ledgermart.mart.ledger import with_classification
from ledgermart.mart.rules import STANDARD_RULES
from ledgermart.operators.columns import standardize, with_surrogate_key
from ledgermart.operators.enrichment import convert_currency, extract_merchant
from ledgermart.operators.matching import lookup_join, matching, not_matching
from ledgermart.operators.payloads import explode_json_array, flatten_json
from ledgermart.operators.ranking import latest_per_key, top_n_per_key
from ledgermart.operators.tracing import trace_record
from tests.support import count_rows


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "description string")


def test_latest_per_key_keeps_entire_row_and_breaks_ties_on_later_columns(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 1, "x"),
        ("b", 1, "y"),
        ("b", 1, None),
        (None, 1, "z"),
    ]
    log_df = spark.createDataFrame(rows, "key string, time int, value string")
    assert count_rows(latest_per_key(log_df, ["key"], ["time", "value"])) == Counter(
        [rows[1], rows[3], rows[5]]
    )
    top_two_df = top_n_per_key(log_df.where("key = 'b'"), ["key"], ["value"], 2)
    assert count_rows(top_two_df, "rank", "value") == Counter([(1, None), (2, "x")])


def test_null_keys_match_in_set_operations_but_not_in_lookups(spark):
    df = spark.createDataFrame([("",), (None,), ("b",)], "key string")
    lookup_df = spark.createDataFrame([("", 1), (None, 2)], "key string, value int")
    assert count_rows(lookup_join(df, lookup_df, ["key"])) == Counter(
        [("", 1), (None, None), ("b", None)]
    )
    assert count_rows(matching(df, lookup_df, ["key"])) == Counter([("",), (None,)])
    assert count_rows(not_matching(df, lookup_df, ["key"])) == Counter([("b",)])


def test_standardize_renames_cleans_and_drops_columns(spark):
    df = spark.createDataFrame(
        [("x", "uah", 1, 2)], "id string, currency string, kept int, dropped int"
    )
    cleaned_df = standardize(
        df, {"key": "id", "currency": ("currency", upper)}, keep=["kept"]
    )
    assert cleaned_df.first().asDict() == {"key": "x", "currency": "UAH", "kept": 1}


def test_surrogate_keys_depend_only_on_key_columns(spark):
    small_df, large_df = (
        with_surrogate_key(spark.range(0, num_rows, 1, num_partitions), "key", ["id"])
        for num_rows, num_partitions in ((5, 1), (50, 4))
    )
    assert count_rows(small_df) <= count_rows(large_df)


def test_classification_uses_first_matching_rule(spark):
    expected = {
        "POKUPKA:x": ("POS Purchase", "Debit"),
        "Oplata: Spotify AB": ("Bill Payment", "Debit"),
        "Povernennya: APPLE.COM/BILL": ("Online Subscription", "Credit"),
        "Povernennya: Shop": ("Refund", "Credit"),
        "Znyattya gotivky: corner": ("ATM Withdrawal", "Debit"),
        "Perekaz na kartu #a1": ("P2P Transfer", "Credit"),
        "Popovnennya rahunku FOP 7": ("Business Account Funding", "Credit"),
        "interest\ncharge": ("System Charge", "Debit"),
        "interestcharge": ("Other", "Debit"),
        "fee for perekaz": ("Other", "Credit"),
        None: ("Other", "Debit"),
    }
    assert {
        row[0]: tuple(row[1:])
        for row in with_classification(texts(spark, expected)).collect()
    } == expected


def test_extracts_merchant_name_from_description(spark):
    expected = {
        "Pokupka: Shop #4, LVIV": "Shop",
        "Oplata:  Кава\xa0, KYIV #1": "Кава",
        "Pokupka: Oplata: Twice": "Oplata: Twice",
        "Pokupka:Shop": "Pokupka:Shop",
        "Pokupka: #12": "#12",
        "Pokupka: , LVIV": "",
        "Pokupka: Shop, two\nlines": "Shop",
        "Pokupka: two\nlines": None,
        "POKUPKA: Shop": None,
        None: None,
    }
    df = texts(spark, expected)
    prefixes = STANDARD_RULES.merchant_prefixes
    assert dict(extract_merchant(df, "description", prefixes).collect()) == expected
    case_insensitive_df = extract_merchant(
        df, "description", prefixes, ignore_case=True
    )
    assert dict(case_insensitive_df.collect()) == {**expected, "POKUPKA: Shop": "Shop"}


def test_currency_conversion_uses_only_same_day_rate(spark):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    two = Decimal(2)
    schema_template = f"currency string, day date, {{}} {MONEY_TYPE}"
    payments = [
        ("USD", monday, two),
        ("USD", tuesday, two),
        ("UAH", None, two),
        (None, monday, two),
    ]
    rates_df = spark.createDataFrame(
        [("USD", monday, Decimal("36.5")), (None, monday, two)],
        schema_template.format("rate"),
    )
    payments_df = spark.createDataFrame(payments, schema_template.format("amount"))
    converted_df = convert_currency(
        payments_df, rates_df, "amount", "currency", "day", "rate", "worth", "UAH"
    )
    assert count_rows(converted_df, "rate", "worth") == Counter(
        {(Decimal("36.5"), 73): 1, (1, 2): 1, (None, None): 2}
    )


def test_json_validation_requires_single_well_formed_value(spark):
    valid_payloads = [
        "{}",
        " [1] ",
        "null",
        '"text"',
        "7",
        '{"a": 1, "a": 2}',
        '{\n"a": 1\n}',
    ]
    # Synthetic payloads that a lenient parser would partially accept.
    invalid_payloads = [
        "",
        " ",
        '{"a": 1} x',
        "{}{}",
        "1, 2",
        "1]",
        "[1",
        "{'a': 1}",
        "NaN",
        "[1,]",
        "01",
        None,
    ]
    invalid_payloads += ["{1: 2}", "{12 : 3}", "1.", "-", "+1", "1e", ".5", "[1 2]"]
    validated_df = flatten_json(
        texts(spark, valid_payloads + invalid_payloads),
        "description",
        {},
        is_valid="valid",
    )
    assert dict(validated_df.collect()) == {
        **dict.fromkeys(valid_payloads, True),
        **dict.fromkeys(invalid_payloads, False),
    }


def test_explode_json_array_emits_one_row_per_element_and_skips_non_arrays(spark):
    df = texts(
        spark,
        ['[{"a": "x"}, {"A": "y"}, 7, null]', "[]", '{"a": "x"}', '"[1]"', "[{", None],
    )
    assert count_rows(
        explode_json_array(df, "description", {"a": ("$.a", json_text)}), "a"
    ) == {("x",): 1, (None,): 3}


def test_trace_record_filters_by_key_and_sorts(spark):
    log_df = spark.createDataFrame(
        [("a", 2), ("b", 0), ("a", 1)], "key string, time int"
    )
    assert [
        row.time
        for row in trace_record(log_df, "key", "a", ["time"], ["time"]).collect()
    ] == [1, 2]
