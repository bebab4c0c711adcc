"""Tests for document quality rules. The low-quality samples are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from ledgermart.llm.jobs import document_quality, read_table
from ledgermart.llm.quality import (
    QualityRules,
    drop_low_quality,
    jensen_shannon_distance,
    quality_report,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import count_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_counts_match_hand_computed_values(spark):
    filler = " ".join(f"w{i}" for i in range(40))
    texts = [
        None,
        "é#\xa0x |\n \n \né#\xa0x |\né#\xa0x | ",
        "a a a a a a",
        f"a b c d e {filler} a b c d e",
        f"a b c d e {filler[3:]} a b c d e",
        "a b c d e A b c d e",
    ]
    assert sorted(
        count_rows(quality_report(make_documents_df(spark, texts)), *BASE_COLUMNS)
    ) == [
        (0, 0, 0, 0, 0, 0, True),
        (1, 6, 15, 6, 1, 0, True),
        (2, 6, 6, 0, 0, 6, True),
        (3, 50, 120, 0, 0, 10, False),
        (4, 49, 118, 0, 0, 10, True),
        (5, 10, 10, 0, 0, 0, False),
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [1, 0, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rejects_low_quality_and_keeps_prose_despite_many_duplicates(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(seed, 12 + 7 * seed) for seed in range(60)]
    keywords = " ".join(
        word for word in generate_text(99, 600).split() if len(word) > 5
    )
    expected_reason_by_text = {
        " ".join(
            f"{word}$$$" for word in generate_text(97, 200).split()
        ): "unusual_characters",
        generate_text(98, 200).upper(): "unusual_characters",
        " ".join(str(rng.randrange(10**6)) for _ in range(200)): "unusual_characters",
        keywords: "unusual_words",
        "buy it now or never " * 20: "repetitive",
        "Too short.": "too_short",
    }
    near_duplicates = [
        replace_random_words(keywords, seed, seed % 2) for seed in range(200)
    ]
    reasons = dict(
        quality_report(
            make_documents_df(
                spark, [*clean_texts, *expected_reason_by_text, *near_duplicates]
            )
        )
        .select("doc_id", "reason")
        .collect()
    )
    assert [reasons[doc_id] for doc_id in range(66)] == [None] * 60 + list(
        expected_reason_by_text.values()
    )


def test_keeps_prose_with_wrong_missing_or_rare_language_labels(spark):
    def replace_vowels(text, replacements):
        return text.translate(str.maketrans("aeiou", replacements))

    rows = [(i, generate_text(i, 200), "xx", None) for i in range(40)]
    rows += [
        (i, replace_vowels(generate_text(i, 200), "αεηου"), "yy", None)
        for i in range(40, 80)
    ]
    rows += [
        (80, generate_text(80, 200), "yy", None),
        (81, generate_text(81, 200), None, None),
    ]
    rows += [(82, replace_vowels(generate_text(82, 200), "яэиюы"), "zz", None)]
    report_df = quality_report(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert count_rows(report_df, "kept") == {(True,): 83}
    assert count_rows(report_df.where("word_distance IS NULL"), "doc_id") == {
        (81,): 1,
        (82,): 1,
    }


def test_smallest_of_many_languages_has_own_reference_distribution(spark):
    keywords = " ".join(
        word for word in generate_text(99, 600).split() if len(word) > 5
    )
    rows = [(i, generate_text(i, 100), "xx", None) for i in range(30)]
    rows += [
        (30, generate_text(30, 100), "l100", None),
        (31, keywords, "xx", None),
        (32, "?! " * 60, "xx", None),
    ]
    rows += [
        (i, "".join(f"w{i}x{n} " for n in range(32)) * 125, f"l{i}", None)
        for i in range(100, 400)
    ]
    rows += [(400, None, None, None)] * 2
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    report_df = quality_report(docs_df)
    reasons = dict(
        report_df.where("word_distance IS NOT NULL")
        .select("doc_id", "reason")
        .collect()
    )
    assert reasons == dict.fromkeys(range(31)) | {31: "unusual_words"}
    assert count_rows(
        quality_report(docs_df, QualityRules(languages_per_pass=120))
    ) == count_rows(report_df)


def test_filter_preserves_columns_and_evaluates_rows_independently(spark):
    valid_docs = [(100, generate_text(1, 50), None, None)] * 2 + [
        (None, generate_text(2, 50), "xx", None),
        (0, generate_text(3, 50), "xx", None),
    ]
    valid_docs = spark.createDataFrame(valid_docs, DOCUMENT_SCHEMA)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS).union(valid_docs)
    )
    assert count_rows(drop_low_quality(docs_df)) == count_rows(
        with_conflicting_columns(valid_docs)
    )
    assert drop_low_quality(docs_df.limit(0)).collect() == []


def test_job_matches_reference_sql_and_sample_labels(spark, corpus):
    report_df = document_quality(spark, corpus)
    assert count_rows(report_df, *BASE_COLUMNS) == run_reference_sql(
        "base_quality_counts", corpus
    )
    labelled_df = report_df.where("NOT base_failed").join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(labelled_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
