"""Enrich ledger rows with a classification, a merchant name and the amount in the base currency."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, substr, substring, when

from ledgermart.functions.money import MONEY_TYPE, multiply
from ledgermart.functions.text import substring_before, strip, strip_prefix
from ledgermart.operators.matching import lookup_join
from ledgermart.runtime.sizes import broadcast_if_small

# Delimiters that end the merchant name in a description: a comma before a city, or " #" before a branch number.
MERCHANT_NAME_TERMINATORS = (",", " #")


class ClassificationRule(NamedTuple):
    """Assigns ``label`` to text that matches any of the lowercase SQL ``LIKE`` patterns."""

    label: str
    patterns: tuple[str, ...]


def classify(
    df: DataFrame,
    text_col: str,
    rules: Sequence[ClassificationRule],
    default: str,
    output: str,
) -> DataFrame:
    """Label each row using the first rule that matches its text, ignoring case. Null text gets the default."""
    lowered = col("_lowered")
    label = when(lowered.isNull(), default)
    for rule in rules:
        label = label.when(
            _any_of([lowered.like(pattern) for pattern in rule.patterns]), rule.label
        )
    return (
        df.withColumn("_lowered", lower(text_col))
        .withColumn(output, label.otherwise(default))
        .drop("_lowered")
    )


def extract_merchant(
    df: DataFrame,
    text_col: str,
    prefixes: Sequence[str],
    output: str = "merchant_name",
    ignore_case: bool = False,
) -> DataFrame:
    """Extract the merchant name by stripping any matching prefix and any trailing city or branch number.

    The name is null if it contains a newline. It is also null if one of ``prefixes`` matches only case-insensitively,
    unless ``ignore_case`` is set.
    """
    original = col(text_col)
    lowered_start = lower(substring(original, 1, max(map(len, prefixes), default=0)))
    remainder = strip_prefix(original, *prefixes)
    for prefix in prefixes:
        case_mismatch = lowered_start.startswith(prefix.lower()) & ~original.startswith(
            prefix
        )
        remainder = when(
            case_mismatch,
            substr(original, lit(len(prefix) + 1)) if ignore_case else None,
        ).otherwise(remainder)
    name = col(output)
    extracted_df = df.withColumn(
        output, substring_before(remainder, *MERCHANT_NAME_TERMINATORS)
    )
    return extracted_df.withColumn(output, when(~name.contains("\n"), strip(name)))


def convert_currency(
    df: DataFrame,
    rates_df: DataFrame,
    amount: str,
    currency: str,
    day: str,
    rate: str,
    output: str,
    base: str,
) -> DataFrame:
    """Add the daily exchange ``rate`` and the base-currency amount as ``output``, exact to nine decimal places.

    ``rates_df`` has the columns ``currency``, ``day`` and ``rate``, with one row per currency and day. The base
    currency's rate is always 1. Missing rates are not filled from other days, so both columns are null in that case.
    """
    is_base_currency = col(currency) == base
    return lookup_join(
        df, broadcast_if_small(rates_df.select(currency, day, rate)), [currency, day]
    ).withColumns(
        {
            rate: when(is_base_currency, lit(1).cast(MONEY_TYPE)).otherwise(col(rate)),
            output: when(is_base_currency, col(amount)).otherwise(
                multiply(col(amount), col(rate))
            ),
        }
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
