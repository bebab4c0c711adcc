"""Tests for the corpus operator CLI. All texts are synthetic."""

from __future__ import annotations

from ledgermart.llm.__main__ import main
from ledgermart.llm.token_files import read_token_files
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import count_rows


def test_pipeline_from_documents_to_token_files(spark, tmp_path, tokenizer):
    rows = [
        (doc_id, generate_text(doc_id, 60), "xx", "web" if doc_id < 30 else "spam")
        for doc_id in range(40)
    ]
    rows += [(40, rows[0][1], "xx", "web"), (41, "too short", "xx", "web")]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        path := f"{tmp_path}/documents"
    )
    steps = (
        "filter",
        "deduplicate",
        "mix --weight source web 1 --tokens-column doc_id",
        "shard --shards 3",
        "encode",
    )
    for command, *options in map(str.split, [*steps, "pack --end-id 0"]):
        main([command, path, path := f"{tmp_path}/{command}", *options])

    expected = {doc_id: tokenizer.encode(text).ids for doc_id, text, _, _ in rows[:30]}
    encoded = spark.read.parquet(f"{tmp_path}/encode").collect()
    assert {row.doc_id: row.ids for row in encoded} == expected and {
        row.shard for row in encoded
    } == {0, 1, 2}
    expected_lengths = {(doc_id, len(ids) + 1): 1 for doc_id, ids in expected.items()}
    assert (
        count_rows(read_token_files(spark, path), "doc_id", "n_tokens")
        == expected_lengths
    )


def test_extract_licenses_chat_and_search_commands(spark, tmp_path):
    def run_command(command, rows, schema, *options):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{command}/in")
        main(
            [command, f"{tmp_path}/{command}/in", f"{tmp_path}/{command}/out", *options]
        )
        return spark.read.parquet(f"{tmp_path}/{command}/out")

    pages_df = run_command(
        "extract",
        [(1, "a.example", "<nav>Home</nav><p>News")],
        "page_id long, url string, html string",
    )
    assert pages_df.first().text == "News"
    files_df = run_command(
        "licenses",
        [(1, "a/b.c", "// SPDX-License-Identifier: MIT")],
        "doc_id long, path string, text string",
    )
    assert files_df.first().license == "MIT"
    windows_df = run_command(
        "chat",
        [(1, 0, "user", "Hello")],
        "conv_id long, turn long, role string, text string",
    )
    assert windows_df.first().text == "<s>\n[INST] Hello [/INST]\n"
    options = "--queries", f"{tmp_path}/search/in", "-k", "1", "--exclude-self"
    neighbors_df = run_command(
        "search",
        [(1, [1, 0]), (2, [2, 1]), (3, [0, 3])],
        "vec_id long, embedding array<int>",
        *options,
    )
    assert count_rows(neighbors_df, "query_id", "candidate_id", "score") == {
        (1, 2, 2): 1,
        (2, 3, 3): 1,
        (3, 2, 3): 1,
    }
