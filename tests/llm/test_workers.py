"""Tests for batching rows between Spark and its Python workers."""

from __future__ import annotations

import pytest

from ledgermart.llm.workers import BATCH_BYTES, batch_rows

HALF_BATCH_TEXT = "x" * (BATCH_BYTES // 2)


@pytest.mark.parametrize(
    "value",
    [
        HALF_BATCH_TEXT,
        [HALF_BATCH_TEXT],
        [(0, HALF_BATCH_TEXT)],
        {"text": HALF_BATCH_TEXT},
    ],
    ids=["text", "list", "pairs", "struct"],
)
def test_text_counts_towards_batch_size_regardless_of_nesting(value):
    assert [len(batch) for batch in batch_rows([(value,)] * 5)] == [2, 2, 1]
