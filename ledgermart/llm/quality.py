"""Document quality filters based on simple counts and on distance from a per-language reference distribution.

Each document is profiled with two histograms: its character classes and its use of the language's most common words.
Each is compared with the language's reference by Jensen-Shannon distance. References are estimated from the whole
corpus, using one document per near-duplicate cluster, so that neither junk nor heavily duplicated text skews them.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    grouping,
    inline,
    lit,
    log2,
    median,
    monotonically_increasing_id,
    pmod,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermart.llm.columns import collection_literal, text_or_empty
from ledgermart.llm.shingles import hash_windows, hash_words
from ledgermart.llm.workers import map_rows
from ledgermart.operators.matching import lookup_join
from ledgermart.operators.ranking import first_per_key, top_n_per_key
from ledgermart.runtime.scratch import materialize, materialize_with_metrics
from ledgermart.runtime.sizes import broadcast_if_small

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "unprintable",
)

_SYMBOL_CHARS = "#*$%&|<>"
_WHITE_SPACE = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
_REPEAT_WINDOW = 5
_FLUSH_THRESHOLD_BYTES = 32 << 20
# Shares are quantized to this scale before aggregation, so sums are exact and medians need little memory.
_SHARE_SCALE = 10_000
_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LANGUAGE_MATCH_COLUMNS = ("language", "fit", "word_shares")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`quality_report`. Distances use base-2 logarithms and range from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.13
    max_word_distance: float = 0.31
    # Number of outlier words, such as phone numbers or keys, that the character distance check tolerates.
    stray_words: int = 2
    # Distance checks are skipped for shorter texts, where they are unreliable.
    min_characters_judged: int = 100
    min_words_judged: int = 50
    # Minimum number of distinct documents needed to build a reference distribution.
    min_reference_documents: int = 20
    common_words: int = 32
    # Approximate number of vocabularies held in memory at once. More languages need extra passes, with the same result.
    languages_per_pass: int = 4096


def quality_report(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's id, base counts, ``base_failed``, ``kept``, both distances and rejection ``reason``.

    Words are split on ASCII whitespace. The base counts are ``n_words``, ``word_chars``, ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a
    repeated 5-gram). A document fails the base rules if it has too few words or too many repeated words. Otherwise it
    is kept unless a distance exceeds its threshold by more than the sampling noise expected for its length.

    Null text has no words, and a null language is treated as its own language. A text that contains more of another
    language's common words is evaluated as that language. Every language with enough documents gets its own reference,
    regardless of the number of languages. The rest fall back to the corpus-wide character distribution. A distance with
    no reference is null and never rejects a row. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    return _evaluate_quality(docs, rules, id_column, text_column, language_column).drop(
        "row_key"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return rows that pass :func:`quality_report`, with all columns. Rows sharing an id are evaluated separately."""
    report_df = _evaluate_quality(docs, rules, id_column, text_column, language_column)
    rejected_df = materialize(
        report_df.where(~col("kept"))
        .select(id_column, "row_key")
        .distinct()
        .toDF("id", "row_key")
    )
    join_condition = docs[id_column].eqNullSafe(rejected_df["id"])
    join_condition &= (
        _row_key(docs[text_column], docs[language_column]) == rejected_df["row_key"]
    )
    return docs.join(broadcast_if_small(rejected_df), join_condition, "left_anti")


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(shares, reference, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)) / 2)


def _row_key(text: Column, language: Column) -> Column:
    return xxhash64(text_or_empty(text), language.cast("string"))


def _evaluate_quality(
    docs: DataFrame,
    rules: QualityRules,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    text = docs[text_column]
    language = docs[language_column]
    df = docs.select(
        docs[id_column],
        _row_key(text, language),
        language.cast("string"),
        text_or_empty(text),
    )
    df = df.toDF("id", "row_key", "label", "text")
    n_words = col("n_words")
    n_characters = col("n_characters")
    too_short = n_words < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles_df = materialize(
        _build_profiles(df, rules).withColumn("base_failed", too_short | repetitive)
    )

    character_distance = jensen_shannon_distance(
        col("character_shares"), col("usual_characters")
    )
    word_distance = jensen_shannon_distance(col("word_shares"), col("usual_words"))
    distances_df = _with_reference_distributions(profiles_df, rules).withColumns(
        {
            "character_distance": when(
                n_characters >= rules.min_characters_judged,
                F.round(character_distance, 6),
            ),
            "word_distance": when(
                n_words >= rules.min_words_judged, F.round(word_distance, 6)
            ),
        }
    )
    # Characters within a word are not independent, so the word count is the sample size for both histograms.
    character_threshold = _adjust_threshold(
        rules.max_character_distance, len(CHARACTER_CLASSES), n_words, rules.stray_words
    )
    word_threshold = _adjust_threshold(
        rules.max_word_distance, rules.common_words + 1, n_words
    )
    reason = when(too_short, "too_short").when(repetitive, "repetitive")
    reason = reason.when(
        col("character_distance") > character_threshold, "unusual_characters"
    )
    reason = reason.when(col("word_distance") > word_threshold, "unusual_words")
    return distances_df.withColumn("reason", reason).select(
        col("id").alias(id_column),
        *_BASE_COUNT_COLUMNS,
        "base_failed",
        col("reason").isNull().alias("kept"),
        "character_distance",
        "word_distance",
        "reason",
        "row_key",
    )


def _adjust_threshold(
    threshold: float, num_bins: int, sample_size: Column, allowed_outliers: int = 0
) -> Column:
    """Raise a distance threshold by the divergence expected from sampling noise and from the allowed outliers."""
    return sqrt(
        threshold**2
        + ((num_bins - 1) / (8 * log(2)) + allowed_outliers)
        / greatest(sample_size, lit(1))
    )


def _split_normalized_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(None, _PUNCTUATION).split()


def _find_common_words(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each ``label`` with a ``language`` id, its most frequent ``words`` and their exact total ``uses``."""

    def count_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        counters, buffered_size = defaultdict(Counter), 0
        for label, text in rows:
            counters[label].update(_split_normalized_words(text))
            buffered_size += len(text)
            if buffered_size > _FLUSH_THRESHOLD_BYTES:
                yield from _flatten_counters(counters)
                counters, buffered_size = defaultdict(Counter), 0
        yield from _flatten_counters(counters)

    partial_counts_df = map_rows(
        texts_df, count_words, "label string, words array<binary>, uses array<long>"
    )
    counts_df = partial_counts_df.select(
        "label", inline(arrays_zip("words", "uses")).alias("word", "uses")
    )
    counts_df = counts_df.groupBy("label", "word").agg(F.sum("uses").alias("uses"))
    top_words = top_n_per_key(
        counts_df, ["label"], [desc("uses"), "word"], rules.common_words
    ).groupBy("label")
    languages_df = top_words.agg(
        sort_array(collect_list("word")).alias("words"), F.sum("uses").alias("uses")
    )
    return languages_df.withColumn("language", monotonically_increasing_id())


def _flatten_counters(
    counters: Mapping[str | None, Counter], words_per_row: int = 10_000
) -> Iterator[tuple]:
    for label, counter in counters.items():
        words = list(counter)
        counts = list(counter.values())
        for start in range(0, len(words), words_per_row):
            yield label, words[start : start + words_per_row], counts[
                start : start + words_per_row
            ]


def _build_profiles(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each text's counts, histograms, ``language`` id and ``family``, a MinHash near-duplicates usually share."""
    vocabularies_df, metrics = materialize_with_metrics(
        _find_common_words(df.select("label", "text"), rules)
    )
    num_passes = max(ceil(metrics["rows"] / rules.languages_per_pass), 1)
    largest_first = [desc("uses"), "label"]

    def run_pass(pass_index: int) -> DataFrame:
        batch_df = vocabularies_df.where(
            pmod(xxhash64("label"), lit(num_passes)) == pass_index
        )
        return _profile_by_best_language(
            df, batch_df.orderBy(*largest_first).collect(), rules.common_words
        )

    if num_passes == 1:
        return run_pass(0)
    pass_dfs = [materialize(run_pass(pass_index)) for pass_index in range(num_passes)]
    matches_df = reduce(DataFrame.union, pass_dfs).select(
        "row_key", *_LANGUAGE_MATCH_COLUMNS
    )
    matches_df = lookup_join(
        matches_df, broadcast_if_small(vocabularies_df.drop("words")), ["language"]
    )
    best_df = first_per_key(matches_df, ["row_key"], [desc("fit"), *largest_first])
    return lookup_join(
        pass_dfs[0].drop(*_LANGUAGE_MATCH_COLUMNS),
        best_df.select("row_key", *_LANGUAGE_MATCH_COLUMNS),
        ["row_key"],
    )


def _profile_by_best_language(
    df: DataFrame, vocabularies: Sequence[Row], common_words: int
) -> DataFrame:
    """Profile each text against the language in ``vocabularies`` with the highest ``fit``."""

    def profile_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        histogram = _WordHistogram(vocabularies, common_words)
        for id_, row_key, label, text in rows:
            yield id_, row_key, *_compute_base_counts(text), len(
                text
            ), _compute_character_shares(text), *histogram(text, label)

    schema = (
        f"id {df.schema['id'].dataType.simpleString()}, row_key long, {' long, '.join(_BASE_COUNT_COLUMNS)} long, "
        "family long, n_characters long, character_shares array<double>, "
        "language long, fit long, word_shares array<double>"
    )
    return map_rows(df, profile_rows, schema)


def _compute_base_counts(text: str) -> tuple[int, int, int, int, int, int | None]:
    """Return the values for ``_BASE_COUNT_COLUMNS``, followed by the minimum shingle hash."""
    content = text.encode()
    words = content.split()
    word_chars = len(text) - len(content) + len(content.translate(None, _WHITE_SPACE))
    n_symbols = len(content) - len(content.translate(None, _SYMBOL_CHARS.encode()))
    lines = [line for line in content.split(b"\n") if line.strip()]
    hashes = hash_windows(hash_words(words), _REPEAT_WINDOW).view(np.int64)
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    n_repeat_words = (
        np.count_nonzero(
            np.convolve(np.isin(hashes, duplicates), np.ones(_REPEAT_WINDOW))
        )
        if len(duplicates)
        else 0
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        sorted_hashes[0] if len(hashes) else None,
    )


@cache
def _build_character_class_table() -> np.ndarray:
    """Map every code point to its index in ``CHARACTER_CLASSES``. Caseless letters count as lowercase."""
    class_by_category = dict(
        L="letter",
        M="letter",
        N="digit",
        Z="space",
        P="punctuation",
        S="symbol",
        C="unprintable",
    )

    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            "capital" if category == "Lu" else class_by_category[category[0]]
        )

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for name, characters in {
        "space": string.whitespace,
        "symbol": _SYMBOL_CHARS,
        "unprintable": "\ufffd",
    }.items():
        table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return table


def _compute_character_shares(text: str) -> np.ndarray:
    classes = _build_character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    return np.bincount(classes, minlength=len(CHARACTER_CLASSES)) / max(len(text), 1)


class _WordHistogram:
    """Callable that returns a text's best-matching language id, its fit score and its word histogram.

    The histogram holds the share of each of that language's common words, plus one bin for all other words. The fit
    scores two points per common word occurrence and one for matching the text's label, so the label only breaks ties.
    """

    def __init__(self, vocabularies: Sequence[Row], common_words: int) -> None:
        self._languages = [vocabulary.language for vocabulary in vocabularies]
        self._places = {
            vocabulary.label: index for index, vocabulary in enumerate(vocabularies)
        }
        word_lists = [list(map(bytes, vocabulary.words)) for vocabulary in vocabularies]
        self._numbers = {
            word: word_id for word_id, word in enumerate(set().union(*word_lists), 1)
        }
        self._members = np.zeros((len(vocabularies), common_words), np.int64)
        for row, words in zip(self._members, word_lists):
            row[: len(words)] = [self._numbers[word] for word in words]

    def __call__(
        self, text: str, label: str | None
    ) -> tuple[int | None, int, np.ndarray | None]:
        words = _split_normalized_words(text)
        label_index = self._places.get(label)
        if not words or not self._languages:
            return (
                (None, 0, None)
                if label_index is None
                else (self._languages[label_index], 1, None)
            )
        word_ids = np.fromiter(filter(None, map(self._numbers.get, words)), np.int64)
        counts = np.bincount(word_ids, minlength=len(self._numbers) + 1)[self._members]
        coverage = counts.sum(axis=1)
        fit_scores = 2 * coverage
        if label_index is not None:
            fit_scores[label_index] += 1
        best = fit_scores.argmax()
        return (
            self._languages[best],
            int(fit_scores[best]),
            np.append(counts[best], len(words) - coverage[best]) / len(words),
        )


def _with_reference_distributions(
    profiles_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add each language's median character shares (``usual_characters``) and mean word shares (``usual_words``)."""

    def aggregate_bins(agg_func, column: str, num_bins: int) -> Column:
        return array(
            *(agg_func(F.round(col(column)[i] * _SHARE_SCALE)) for i in range(num_bins))
        ).alias(column)

    def normalize(column: str) -> Column:
        total = aggregate(column, lit(0.0), lambda acc, x: acc + x)
        return when(total > 0, transform(column, lambda x: x / total))

    eligible_df = profiles_df.where(
        ~col("base_failed") & (col("n_characters") >= rules.min_characters_judged)
    )
    deduplicated_df = first_per_key(eligible_df, ["family"], ["row_key"])
    stats_df = deduplicated_df.rollup("language").agg(
        grouping("language").alias("is_pooled"),
        count("*").alias("voters"),
        aggregate_bins(median, "character_shares", len(CHARACTER_CLASSES)),
        aggregate_bins(F.sum, "word_shares", rules.common_words + 1),
    )
    reference_columns = normalize("character_shares").alias(
        "usual_characters"
    ), normalize("word_shares").alias("usual_words")
    stats_df = stats_df.where(col("voters") >= rules.min_reference_documents)
    references_df = materialize(
        stats_df.select("language", "is_pooled", *reference_columns)
    )
    pooled_row = references_df.where(col("is_pooled") == 1).first()
    corpus_reference = (
        collection_literal(pooled_row.usual_characters, "array<double>")
        if pooled_row
        else lit(None)
    )
    joined_df = lookup_join(
        profiles_df, broadcast_if_small(references_df.drop("is_pooled")), ["language"]
    )
    return joined_df.withColumn(
        "usual_characters", coalesce("usual_characters", corpus_reference)
    )
