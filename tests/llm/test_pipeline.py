"""Tests for the corpus pipeline stages, from documents to token IDs."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ledgermart.runtime.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    clean_texts = {i: generate_text(i, 150) for i in range(300)}
    rows = [
        (i, text, "xx", "big" if i % 4 else None) for i, text in clean_texts.items()
    ]
    duplicate_rows = [
        (1000 + i, replace_random_words(clean_texts[i], i, i % 2), "xx", "big")
        for i in range(20)
    ] + rows[:3]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (2000 + i, text, None, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, clean_texts[0].replace(" ", " ### ")]
        )
    ]
    docs_df, ids_by_stage = (
        with_conflicting_columns(
            spark.createDataFrame(
                rows + duplicate_rows + low_quality_rows, DOCUMENT_SCHEMA
            )
        ),
        [],
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))

    assert ids_by_stage[0] == sorted(row[0] for row in rows + duplicate_rows)
    assert ids_by_stage[1] == list(clean_texts)
    assert (
        set(ids_by_stage[2]) < set(clean_texts)
        and sum(doc_id % 4 == 0 for doc_id in ids_by_stage[2])
        > 0.26 * len(ids_by_stage[2])
        > 35
    )
    assert ids_by_stage[3] == ids_by_stage[2]
    assert all(
        row.round_trip and row.ids == tokenizer.encode(clean_texts[row.doc_id]).ids
        for row in docs_df.collect()
    )


@pytest.mark.parametrize("count", [0, 30])
def test_run_reads_documents_from_directory(spark, tmp_path, count):
    make_documents_df(
        spark, [generate_text(i, 40) for i in range(count)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
    assert count / 4 <= encoded_df.count() <= count
