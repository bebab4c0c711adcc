"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as a join on terms. Inheritance
is resolved by joining each directory's ancestors to the directories that contain a license file. Only built-in Spark
functions are used, and notices and directories are deduplicated so that each is processed once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, groupby
from math import hypot

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from ledgermart.llm.columns import collection_literal, text_or_empty
from ledgermart.llm.license_templates import COMMON_TEMPLATES, Template
from ledgermart.operators.matching import lookup_join
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small
from ledgermart.session import configure

UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w.-]*?)?(\.(txt|md|rst|lesser|lib))?$"
)
_SOURCE_FILE_PATTERN = r"(?i)\.(?!(txt|md|rst|lesser|lib)$)[a-z]+$"
# Keywords that mark a text as license-related, regardless of which terms it shares with a template.
_NOTICE_KEYWORD_PATTERN = r"licen[sc]|copyright|rights reserved|public domain|creative commons|cc[ -]by|cc0|hereby granted|redistribut"
# Broader keyword set that also separates the remaining lines of a license header from surrounding code or prose.
_HEADER_KEYWORD_PATTERN = rf"{_NOTICE_KEYWORD_PATTERN}|software|version|permi[st]|condition|disclaim|distribut|endorse|copies|warrant|terms"
# In a license file, a horizontal rule or copyright line may start the license of a bundled work.
_SECTION_START_PATTERN = (
    r"(?m)^[ \t]*+(?:[-=*_]{4,}+\s|(?=Copyright (?:\([cC]\)|©|\d)))"
)
# Minimum distinctive words to identify a long template, and minimum total words to accept a one-word license name.
_ENOUGH_OWN_WORDS, _ENOUGH_WORDS = 4, 3
# These appear in nearly every line of English, so the prefilter avoids them when other terms are sufficient.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it not of on or that the this to was with".split()
)
_SIMILARITY_DECIMALS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_similarity: float = 0.5,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each file's ID, ``path``, ``license``, ``similarity``, ``origin``, ``license_path`` and ``others``.

    ``origin`` is ``notice`` for a header or line anywhere in the file's own text, ``license_file`` for a file named
    like LICENSE or COPYING, ``inherited`` when the license comes from the nearest such file in the same or an ancestor
    directory, and ``none`` otherwise. ``license_path`` is the file the license came from. Paths are slash-separated and
    should start with the project name. A license file that matches no template gets ``NOASSERTION`` and still overrides
    those in ancestor directories. The match with the highest similarity is chosen, with ties broken by license name.

    Every line and sentence that could reach ``min_similarity`` is scored. To avoid false positives such as
    ``version: 3`` and ``import zlib``, a passage without licensing keywords must contain the template's distinctive
    words (those that most licenses do not use): all of them for a license name, or four for a longer template. Outside
    license files, the passage must also share a bigram with the template, and a one-word name needs two additional
    matching words. These requirements are relaxed for templates too short to meet them.

    License files often append the licenses of bundled works, so they are split into sections. The first matching
    section determines the license, and ``others`` lists any additional licenses stated or mentioned in later sections.

    Null text is treated as having no notice, and files with a null path inherit no license. Duplicate rows are
    preserved, other columns are ignored, and empty input produces an empty result.
    """
    spark = configure(files.sparkSession)
    index = _build_template_index(spark, templates)
    prefilter = _build_prefilter_pattern(index, min_similarity)
    files = materialize(
        _with_passages(files, prefilter, id_column, path_column, text_column)
    )
    sections = files.select(
        "file_key",
        "is_license_file",
        posexplode("passages").alias("section", "passages"),
    )
    passages = sections.withColumn("passage", explode("passages")).withColumn(
        "passage_key", _key("passage")
    )
    distinct_passages = passages.select(
        "passage_key", "is_license_file", "passage"
    ).distinct()
    matches = _match_templates(distinct_passages, index, min_similarity)
    passage_keys = passages.select("file_key", "section", "passage_key")
    detected = broadcast_if_small(
        materialize(
            _resolve_file_licenses(
                lookup_join(passage_keys, matches, ["passage_key"], "inner")
            )
        )
    )

    empty_array = collection_literal([], "array<string>")
    unknown_match = _sortable_match(
        lit(True), lit(0.0), lit(UNKNOWN_LICENSE)
    ).withField("others", empty_array)
    scanned = lookup_join(files.drop("passages"), detected, ["file_key"])
    scanned = scanned.withColumn(
        "own", coalesce("own", when(col("is_license_file"), unknown_match))
    )
    inherited = broadcast_if_small(
        materialize(
            _resolve_inherited_licenses(files, scanned.where("is_license_file"))
        )
    )

    # A fallback match in a header ("All rights reserved") does not override the project's license file.
    use_own_match = (
        col("is_license_file")
        | ~col("own.fallback")
        | (col("own").isNotNull() & col("above").isNull())
    )
    match = when(use_own_match, col("own")).otherwise(col("above.own"))
    origin = when(col("is_license_file"), "license_file").when(use_own_match, "notice")
    return lookup_join(scanned, inherited, ["directory"]).select(
        col("id").alias(id_column),
        "path",
        match["license"].alias("license"),
        F.abs(match["dissimilarity"]).alias("similarity"),
        origin.when(col("above").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        when(use_own_match, col("path"))
        .otherwise(col("above.path"))
        .alias("license_path"),
        coalesce(match["others"], empty_array).alias("others"),
    )


def _with_passages(
    files: DataFrame, prefilter: str, id_column: str, path_column: str, text_column: str
) -> DataFrame:
    """Add each file's candidate ``passages`` per section, and a ``file_key`` shared by files with the same passages."""
    path, text = col("path"), col("text")
    files = files.select(
        id_column, col(path_column).cast("string"), text_or_empty(text_column)
    )
    normalized_path = regexp_replace(concat(lit("/"), path), r"/(\.?/)+", "/")
    files = files.toDF("id", "path", "text").withColumns(
        {
            "is_license_file": coalesce(
                path.rlike(_LICENSE_FILE_PATTERN) & ~path.rlike(_SOURCE_FILE_PATTERN),
                lit(False),
            ),
            "directory": regexp_replace(normalized_path, "/[^/]*$", ""),
        }
    )
    sections = when(
        col("is_license_file"), split(text, _SECTION_START_PATTERN)
    ).otherwise(array(text))
    candidate_lines = transform(
        sections, lambda section: _extract_candidate_lines(section, prefilter)
    )
    passages = zip_with(
        sections,
        candidate_lines,
        lambda section, lines: _extract_passages(section, lines, prefilter),
    )
    return (
        files.withColumn("passages", passages)
        .drop("text")
        .withColumn("file_key", _key("passages"))
    )


def _key(column: str) -> Column:
    return sha1(to_json(struct("is_license_file", column)))


def _is_candidate(
    text: Column, prefilter: str, keyword_pattern: str = _NOTICE_KEYWORD_PATTERN
) -> Column:
    return (
        col("is_license_file")
        | _normalize_text(text).rlike(prefilter)
        | lower(text).rlike(keyword_pattern)
    )


def _extract_candidate_lines(text: Column, prefilter: str) -> Column:
    """Return the lines with a prefilter term or header keyword. Most texts are not candidates and are never split."""
    lines = F.filter(
        split(text, r"[\r\n]+"),
        lambda line: _is_candidate(line, prefilter, _HEADER_KEYWORD_PATTERN),
    )
    return when(_is_candidate(text, prefilter), lines).otherwise(array())


def _extract_passages(text: Column, lines: Column, prefilter: str) -> Column:
    """Return the passages that may state a license.

    Candidates are the concatenated lines, each line and each sentence. For license files, they also include each
    paragraph and the full text.
    """
    header_lines = F.filter(
        lines, lambda line: lower(line).rlike(_HEADER_KEYWORD_PATTERN)
    )
    sentences = flatten(
        transform(lines, lambda line: split(line, r"(?<=[.!?])\s+(?=\p{Lu})"))
    )
    text_blocks = when(
        col("is_license_file"), array_append(split(text, r"\n\s*\n"), text)
    ).otherwise(array())
    candidates = concat(
        array(array_join(header_lines, " "), array_join(lines, " ")),
        lines,
        sentences,
        text_blocks,
    )
    return F.filter(
        array_distinct(candidates), lambda passage: _is_candidate(passage, prefilter)
    )


def _build_prefilter_pattern(index: DataFrame, min_similarity: float) -> str:
    """Build a regex that accepts every passage that could match a template.

    It covers passages outside license files that have no licensing keywords. All others bypass the prefilter.
    """
    template_weights = defaultdict(dict)
    for posting in index.select("term", inline("postings")).collect():
        template_weights[posting.template][posting.term] = posting.share
    return _build_trie_pattern(
        {
            term
            for weights in template_weights.values()
            for term in _select_prefilter_terms(weights, min_similarity)
        }
    )


def _select_prefilter_terms(
    weights: Mapping[str, float], min_similarity: float
) -> list[str]:
    """Select terms from one template such that any matching passage subject to the prefilter contains at least one.

    Cosine similarity is bounded by the L2 norm of the template's unit vector restricted to the shared terms. The most
    common, lowest-weight terms can therefore be pruned while their norm stays below ``min_similarity``. A matching
    passage must also share a bigram (see :func:`_has_license_evidence`), so the bigrams are used instead when they are
    rarer in prose.
    """
    terms = sorted(
        weights,
        key=lambda term: (
            weights[term] * _estimate_rarity(term)[0] ** 2,
            len(term),
            term,
        ),
    )
    prefix_norms = accumulate(map(weights.get, terms), hypot)
    key_terms = [
        term
        for term, norm in zip(terms, prefix_norms)
        if norm >= min_similarity - 10.0**-_SIMILARITY_DECIMALS
    ]
    bigrams = [term for term in terms if " " in term]
    if not key_terms or len(terms) - len(bigrams) == 1:
        return key_terms
    return max(
        key_terms,
        bigrams,
        key=lambda candidates: min(map(_estimate_rarity, candidates)),
    )


def _estimate_rarity(term: str) -> tuple[int, int]:
    """Estimate how rare a term is in prose, as (length of its longest non-stop word, total length)."""
    return max(
        (len(word) for word in term.split(" ") if word not in _STOP_WORDS), default=0
    ), len(term)


def _build_trie_pattern(terms: set[str]) -> str:
    """Build a regex that finds any of the terms in normalized text. Its trie structure keeps extra terms cheap."""

    def build_subpattern(suffixes: Iterable[str], prev_char: str) -> str:
        alternatives = []
        for char, group in groupby(sorted(suffixes), lambda suffix: suffix[:1]):
            if char:
                char_pattern = {" ": r"[^\p{L}\d]*+", ".": r"\."}.get(char, char)
                alternatives.append(
                    char_pattern
                    + build_subpattern((suffix[1:] for suffix in group), char)
                )
            else:
                alternatives.append(r"(?!\d)" if prev_char.isdigit() else r"(?!\p{L})")
        return (
            alternatives[0]
            if len(alternatives) == 1
            else f"(?:{'|'.join(alternatives) or '(?!)'})"
        )

    required_terms = {
        term for term in terms if " " not in term or terms.isdisjoint(term.split(" "))
    }
    numeric_terms = {term for term in required_terms if term[0].isdigit()}
    return rf"(?<!\p{{L}}){build_subpattern(required_terms - numeric_terms, '')}|(?=\d){build_subpattern(numeric_terms, '')}"


def _normalize_text(text: Column | str) -> Column:
    """Lowercase the text, replace "licence" with "license", and shorten versions such as "2.0" to "2"."""
    return regexp_replace(
        replace(lower(text), lit("licence"), lit("license")), r"\.0\b(?<=\d\.0)", ""
    )


def _compute_term_frequencies(
    df: DataFrame, text_column: str, *keys: Column | str
) -> DataFrame:
    """Compute the sublinear term ``frequency`` (1 + ln(count)) of each unigram and bigram."""
    df = df.select(
        *keys,
        regexp_extract_all(
            _normalize_text(text_column), lit(r"\p{L}+|\d+(\.\d+)?"), 0
        ).alias("words"),
    )
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    terms = df.withColumn(
        "term", explode(concat("words", array_compact(bigrams)))
    ).drop("words")
    return terms.groupBy(*terms.columns).agg((1 + ln(count("*"))).alias("frequency"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build an inverted index of the templates.

    Each ``term`` has its ``idf`` across licenses and ``postings`` holding its L2-normalized weight in each template.
    """
    template_array = collection_literal(
        [t._asdict() for t in templates],
        "array<struct<license:string,text:string,fallback:boolean>>",
    )
    template_rows = (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "t"))
        .select("template", "t.*")
    )
    terms = _compute_term_frequencies(
        template_rows, "text", "template", "license", "fallback"
    )
    license_count = len({template.license for template in templates})
    idf = ln(
        (1 + license_count)
        / size(collect_set("license").over(Window.partitionBy("term")))
    )
    terms = terms.withColumn("idf", idf).withColumn(
        "weight", col("frequency") * col("idf")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    is_word = ~col("term").contains(" ")
    terms = terms.withColumns(
        {"is_word": is_word, "is_own": is_word & (col("idf") >= ln(lit(2.0)))}
    )
    word_count, distinctive_count = (
        count_if(flag).over(Window.partitionBy("template"))
        for flag in ("is_word", "is_own")
    )
    posting = struct(
        "template",
        "license",
        "fallback",
        "share",
        "is_word",
        "is_own",
        "words",
        "own_words",
    )
    normalized = terms.withColumns(
        {
            "share": col("weight") / norm,
            "words": word_count,
            "own_words": distinctive_count,
        }
    )
    return materialize(
        normalized.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))
    )


def _match_templates(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each distinct passage that has one. Out-of-vocabulary terms get an IDF of 1."""
    has_license_keyword = (
        lower("passage").rlike(_NOTICE_KEYWORD_PATTERN).alias("is_on_licensing")
    )
    terms = _compute_term_frequencies(
        passages, "passage", "passage_key", "is_license_file", has_license_keyword
    )
    terms = lookup_join(terms, broadcast_if_small(index), ["term"])
    terms = terms.withColumn("weight", col("frequency") * coalesce("idf", lit(1.0)))
    norms = terms.groupBy("passage_key").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    shared_terms = terms.select(
        "passage_key",
        "weight",
        "is_license_file",
        "is_on_licensing",
        inline("postings"),
    )
    dot_products = shared_terms.groupBy(
        "passage_key", "template", "license", "fallback"
    )
    dot_products = dot_products.agg(
        F.sum(col("weight") * col("share")).alias("product"),
        _has_license_evidence().alias("is_stated"),
    )
    similarity = F.round(col("product") / col("length"), _SIMILARITY_DECIMALS)
    candidates = (
        dot_products.where("is_stated")
        .join(norms, "passage_key")
        .where(similarity >= min_similarity)
    )
    match = _sortable_match(col("fallback"), similarity, col("license"))
    return candidates.groupBy("passage_key").agg(F.min(match).alias("match"))


def _has_license_evidence() -> Column:
    """Return an aggregate that checks whether the terms shared by a passage and a template rule out a chance match."""
    distinctive_count = count_if("is_own")
    word_count = count_if("is_word")
    has_distinctive_words = distinctive_count >= least(
        F.max("own_words"), lit(_ENOUGH_OWN_WORDS)
    )
    has_enough_words = (distinctive_count > 1) | (
        word_count >= least(F.max("words"), lit(_ENOUGH_WORDS))
    )
    is_phrase_match = ~bool_and("is_word") | (F.max("words") == 1)
    return bool_or("is_on_licensing") | (
        has_distinctive_words
        & (bool_or("is_license_file") | (has_enough_words & is_phrase_match))
    )


def _sortable_match(
    fallback: Column, similarity: Column, license_name: Column
) -> Column:
    """Build a match struct that sorts best first, so ``min`` selects the best match."""
    return struct(
        fallback.alias("fallback"),
        (-similarity).alias("dissimilarity"),
        license_name.alias("license"),
    )


def _resolve_file_licenses(matches: DataFrame) -> DataFrame:
    """Return the best match in the first matching section of each ``file_key`` as ``own``.

    Additional licenses matched by the remaining sections are listed in its ``others`` field.
    """
    sections = matches.groupBy("file_key", "section").agg(F.min("match").alias("match"))
    first_match = min_by("match", struct("match.fallback", "section"))
    stated_licenses = collect_set(when(~col("match.fallback"), col("match.license")))
    other_licenses = sort_array(
        array_except(stated_licenses, array(first_match["license"]))
    )
    return sections.groupBy("file_key").agg(
        first_match.withField("others", other_licenses).alias("own")
    )


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """For each ``directory``, return as ``above`` the best license file in it or its nearest ancestor that has one."""
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor"))
    directory_licenses = directory_licenses.agg(
        F.min(struct("own", "path")).alias("above")
    )
    depths = sequence(lit(1), size(split("directory", "/")))
    ancestors = transform(
        depths,
        lambda depth: call_function("substring_index", "directory", lit("/"), depth),
    )
    directories = (
        files.select("directory").where(col("directory").isNotNull()).distinct()
    )
    ancestor_licenses = lookup_join(
        directories.withColumn("ancestor", explode(ancestors)),
        directory_licenses,
        ["ancestor"],
        "inner",
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("above", length("ancestor")).alias("above")
    )
