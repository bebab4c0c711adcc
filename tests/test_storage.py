"""Tests for stored tables, upserts and scratch storage."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgermart.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from ledgermart.session import run_concurrently
from ledgermart.sources.schemas import SchemaMismatchError
from ledgermart.sources.tables import StoredTable
from ledgermart.sources.upserts import append_unseen, put_changed, revise, upsert
from tests.support import (
    SimulatedJobFailure,
    count_rows,
    interrupted_before_publishing,
    get_physical_plan,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/a layer/things", ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key string, value int")


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in ("first", "second", "first"):
        table.append(rows(("a", 1)), batch_id)
    assert count_rows(table.read()) == {("a", 1): 2}
    assert (
        count_rows(table.before("second"))
        == count_rows(table.written_by("second"))
        == {("a", 1): 1}
    )


def test_interrupted_write_is_not_visible_and_can_be_retried(table, rows):
    table.replace(rows(("a", 1)))
    with interrupted_before_publishing("things"), pytest.raises(SimulatedJobFailure):
        table.append(rows(("b", 2)), "next")
    assert count_rows(table.read()) == {("a", 1): 1} and not table.has_batch("next")
    table.append(rows(("b", 2)), "next")
    assert count_rows(table.read()) == Counter([("a", 1), ("b", 2)])
    assert [name[:17] for name in table.obsolete_folders()] == ["_write=0000000002"]


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    assert (count_rows(snapshot_df), count_rows(table.read())) == (
        {("a", 1): 1},
        {("b", 2): 1},
    )


def test_append_matches_columns_by_name_and_enforces_schema(table, rows):
    table.create(rows().schema)
    assert table.read().isEmpty()
    table.append(rows(("a", 1)).select("value", "key"))
    for mismatched_df in (
        rows().drop("value"),
        rows().selectExpr("key", "string(value) AS value"),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)
    assert count_rows(table.read()) == {("a", 1): 1}


def test_create_truncates_existing_table_only_with_replace(table, rows):
    table.append(rows(("a", 1)))
    table.create(rows().schema)
    assert table.read().count() == 1
    table.create(rows().schema, replace=True)
    assert table.read().isEmpty()


def test_rejects_path_traversal_in_batch_id(table, rows):
    with pytest.raises(ValueError, match="batch id"):
        table.append(rows(), "../elsewhere")


@pytest.fixture
def monthly(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/monthly", ["key"], by_month="day")
    days_df = spark.range(0, 400, 1, 20).selectExpr(
        "id AS key", "IF(id > 0, make_date(2024, id % 4 + 1, 9), NULL) AS day"
    )
    table.replace(days_df.selectExpr("*", "0 AS value"))
    return table


def test_files_per_partition_depend_on_data_not_task_count(monthly):
    assert len(monthly.read().inputFiles()) == len(monthly.months()) == 5


def test_merge_affects_only_partitions_of_merged_rows(spark, monthly):
    march = date(2024, 3, 1)
    original_parts = set(monthly.last_write().parts)
    monthly.merge(
        spark.createDataFrame(
            [(2, date(2024, 3, 9), 7), (0, None, 7)], monthly.read().schema
        )
    )
    assert "Join" not in get_physical_plan(
        monthly.read(monthly.months() - {march, None})
    )
    for _ in range(2):
        assert count_rows(monthly.read(), "value") == {(0,): 398, (7,): 2}
        monthly.compact()
    assert {
        part.month for part in set(monthly.last_write().parts) ^ original_parts
    } == {march, None}
    assert "Join" not in get_physical_plan(monthly.read())


def test_upsert_can_move_row_to_another_partition(spark, monthly):
    upsert(
        monthly,
        spark.createDataFrame([(2, date(2023, 1, 1), 1)], monthly.read().schema),
        ["value"],
    )
    assert count_rows(monthly.read().where("key = 2")) == {(2, date(2023, 1, 1), 1): 1}


def test_updates_write_only_changed_rows(table, rows):
    upsert(table, rows(("a", 5), ("b", 5), ("c", 5)), ["value"])
    upsert(table, rows(("a", 4), ("b", 5), ("c", 6), ("d", 1)), ["value"], "ranked")
    assert count_rows(table.written_by("ranked")) == Counter([("c", 6), ("d", 1)])
    put_changed(table, rows(("a", 5), ("b", None)), "put")
    assert count_rows(table.written_by("put")) == Counter([("b", None)])
    revise(table, rows(("b", None), ("c", 6)), rows(("b", None), ("e", 1)), "revised")
    assert count_rows(table.written_by("revised")) == Counter([("c", 6), ("e", 1)])
    assert count_rows(table.read()) == Counter(
        [("a", 5), ("b", None), ("d", 1), ("e", 1)]
    )


def test_append_unseen_returns_same_rows_on_replay(table, rows):
    append_unseen(table, rows(("a", 1)), "first")
    for _ in range(2):
        assert count_rows(
            append_unseen(table, rows(("a", 1), ("a", None), ("a", None)), "second")
        ) == {("a", None): 1}


def test_scratch_uses_shared_root_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: get_first_input_file(materialize(spark.range(3)))]
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(get_scratch_root(spark)).path)


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer(spark)
    files = []
    for _ in range(3):
        with checkpointer.next_pass():
            files.append(
                Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
            )
    assert [file.exists() for file in files] == [False, False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
