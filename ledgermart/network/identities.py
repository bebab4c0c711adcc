"""Entity resolution for customers who share contact details and for variants of a merchant name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    left,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    right,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from ledgermart.functions.text import digits_only, letters_only, strip_prefix
from ledgermart.mart.ledger import filter_named_merchants, with_merchant
from ledgermart.mart.rules import REFUND_PREFIX
from ledgermart.operators.graphs import connected_components, build_shared_key_edges
from ledgermart.operators.matching import lookup_join, matching
from ledgermart.runtime.scratch import materialize
from ledgermart.warehouse import Warehouse

_MIN_PHONE_DIGITS = 10
# Shorter names produce too many false positives at edit distance 1.
_MIN_FUZZY_MATCH_LENGTH = 8


def linked_customers(
    spark: SparkSession, source: str, max_holders: int = 20
) -> DataFrame:
    """Group customers who are linked, directly or transitively, by a shared phone number or login IP address.

    Identifiers shared by more than ``max_holders`` customers are ignored as placeholders or public gateways.
    """
    warehouse = Warehouse(spark, source)
    changelog = warehouse["raw_customers"].withColumnRenamed("id", "customer_id")
    customers = changelog.select("customer_id").distinct()
    phones = changelog.select(
        "customer_id",
        lit("phone").alias("kind"),
        digits_only(col("phone_number")).alias("value"),
    )
    logins = warehouse["unique_app_events"].where(
        (col("event_type") == "user_login") & (col("ip_address") != "")
    )
    matched_logins = matching(logins, customers, ["customer_id"], unique=True)
    ip_addresses = matched_logins.select("customer_id", lit("address"), "ip_address")
    identifiers = materialize(
        phones.where(length("value") >= _MIN_PHONE_DIGITS)
        .union(ip_addresses)
        .distinct()
    )

    edges = build_shared_key_edges(
        identifiers, "customer_id", ["kind", "value"], max_holders
    )
    grouped = _with_component_id(customers, col("customer_id"), edges)
    return lookup_join(
        grouped,
        grouped.groupBy("group_id").agg(count("*").alias("group_size")),
        ["group_id"],
    )


def merchant_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Map each merchant name to the most frequent spelling among the names it transitively matches within its MCC.

    Names are normalized to lowercase letters with any refund prefix removed. They match if the normalized names are
    equal or, when long enough for fuzzy matching, at edit distance 1.
    """
    transactions = filter_named_merchants(
        with_merchant(Warehouse(spark, source)["stg_transactions"])
    )
    normalized = col("form")
    name = col("merchant_name")
    names = materialize(
        transactions.groupBy("mcc", name)
        .agg(count("*").alias("transaction_count"))
        .withColumn("form", letters_only(strip_prefix(lower(name), REFUND_PREFIX)))
        # Names without letters must not match each other, so each gets its own node.
        .withColumn(
            "form_id",
            _hash_parts(
                col("mcc"), normalized, when(normalized == "", name).otherwise("")
            ),
        )
    )
    normalized_names = (
        names.where(length(normalized) >= _MIN_FUZZY_MATCH_LENGTH)
        .select("form_id", "mcc", normalized)
        .distinct()
    )
    edges = build_shared_key_edges(
        materialize(
            _generate_wildcard_patterns(
                _filter_fuzzy_match_candidates(normalized_names)
            )
        ),
        "form_id",
        ["pattern"],
    )

    grouped = _with_component_id(names, col("form_id"), edges)
    groups = grouped.groupBy("group_id").agg(
        min_by(name, struct(-col("transaction_count"), name)).alias("canonical_name"),
        count("*").alias("group_size"),
    )
    resolved = lookup_join(grouped, groups, ["group_id"])
    return resolved.select(
        "mcc", name, "transaction_count", "canonical_name", "group_size"
    )


def _filter_fuzzy_match_candidates(normalized_names: DataFrame) -> DataFrame:
    """Keep names that may have a fuzzy match, using each half of the name as a blocking key.

    A single edit leaves either the first or the second half intact. Halves are sized by the shorter name of a pair,
    whose length is either this name's length or one less.
    """
    normalized = col("form")
    blocking_keys = [
        xxhash64(
            "mcc",
            shorter_length,
            lit(side),
            substring_fn(normalized, floor(shorter_length / 2).cast("int")),
        )
        for shorter_length in (length(normalized), length(normalized) - 1)
        for side, substring_fn in enumerate((left, right))
    ]
    keyed_names = normalized_names.withColumn("half", explode(array(*blocking_keys)))
    shared_keys = keyed_names.groupBy("half").count().where(col("count") > 1)
    return (
        matching(keyed_names, shared_keys, ["half"], unique=True)
        .drop("half")
        .distinct()
    )


def _generate_wildcard_patterns(normalized_names: DataFrame) -> DataFrame:
    """Generate a pattern for every single-wildcard substitution and insertion in each normalized name.

    Two names share a pattern if and only if they differ by one substitution, insertion or deletion, which avoids
    pairwise comparison. Patterns are hashed so that the output size is linear in the length of a name.
    """
    normalized = col("form")
    prefix_length = col("kept")
    skip_length = col("skipped")
    positions = normalized_names.withColumn(
        "kept", explode(sequence(lit(0), length(normalized)))
    )
    edits = positions.withColumn("skipped", explode(lit([0, 1]))).where(
        prefix_length + skip_length <= length(normalized)
    )
    pattern = concat(
        left(normalized, prefix_length),
        lit("*"),
        substr(normalized, prefix_length + skip_length + 1),
    )
    return edits.select("form_id", _hash_parts(col("mcc"), pattern).alias("pattern"))


def _hash_parts(*parts: Column) -> Column:
    """Hash string columns into a fixed-size digest that is wide enough for collisions to be negligible."""
    return unhex(sha2(concat_ws(":", *map(octet_length, parts), *parts), 224))


def _with_component_id(rows: DataFrame, node: Column, edges: DataFrame) -> DataFrame:
    """Add ``group_id``: the smallest node ID in the row's connected component, or its own node ID if it has no edges."""
    joined = lookup_join(
        rows.withColumn("node", node), connected_components(edges), ["node"]
    )
    return joined.select(*rows.columns, coalesce("component", "node").alias("group_id"))
