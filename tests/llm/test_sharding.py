"""Tests for sharding documents with a histogram sort."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from ledgermart.llm.jobs import read_table, shard_plan
from ledgermart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import count_rows, get_physical_plan


def get_validated_shard_sizes(rows) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark, shards):
    docs_df = make_documents_df(
        spark, [generate_text(i if i % 3 else 0, 5 + i % 3 * 7) for i in range(6000)]
    )
    rows = assign_shards(docs_df, shards).collect()
    sizes = get_validated_shard_sizes(rows)
    mean_size = sum(sizes.values()) / shards
    assert sorted(sizes) == list(range(shards)) and len(rows) == 6000
    assert all(
        abs(size - mean_size) <= 0.01 * mean_size + max(row["size"] for row in rows)
        for size in sizes.values()
    )


def test_job_colocates_small_duplicate_groups(spark, corpus):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in read_table(spark, corpus, "documents").collect()
    }
    rows = shard_plan(spark, corpus).collect()
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    groups = defaultdict(list)
    mean_size = sum(get_validated_shard_sizes(rows).values()) / 24
    for row in rows:
        groups[texts[row.doc_id]].append(row)
    small_groups = [
        group
        for group in groups.values()
        if len(group) > 1 and sum(row["size"] for row in group) < 0.05 * mean_size
    ]
    assert small_groups and all(
        len({row.shard for row in group}) == 1 for group in small_groups
    )


def test_shuffles_once_without_python_udfs_and_is_independent_of_input_partitioning(
    spark,
):
    docs_df = make_documents_df(spark, [generate_text(i, 9) for i in range(300)])
    sharded_df = assign_shards(docs_df, 4)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert count_rows(sharded_df) == count_rows(
        assign_shards(docs_df.repartition(7), 4)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df).union(docs_df.selectExpr("null", "text", "null", "null"))
    )
    sharded_df = assign_shards(docs_df, 5)
    get_validated_shard_sizes(sharded_df.collect())
    assert count_rows(sharded_df.drop("size", "shard", "slot")) == count_rows(
        docs_df.drop("size")
    )
    assert {row["size"] for row in sharded_df.where("text IS NULL").collect()} == {8}
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert count_rows(stored_df, "shard", "slot", "text") == count_rows(
        sharded_df, "shard", "slot", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []
