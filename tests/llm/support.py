"""Synthetic text generators and helpers for comparing results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermart.crosscheck import build_reference_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_FUNCTION_WORDS = "the of and to a in is that it for on with as was by".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

# Synthetic edge cases for text splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's John's, isn't it? They'll've ''s 'S '",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext",
    "naïve Ünïcödé 日本語のテキスト 🙂🙂 \xa0x\u2003\u2003y \x1c\x85z ٣٤ ²",
    "tabs\t\tand  spaces   \n  indented\x00nul",
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with word statistics that resemble natural language."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else content_word
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns, plus one that needs quoting."""
    names = "id key _key _piece size cell rank score count rows row row_key topic ids label segment host a.b".split()
    return df.select(
        "*", *(lit("extra").alias(name) for name in names if name not in df.columns)
    )


def run_reference_sql(job_name: str, corpus_dir: str) -> Counter:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return Counter(connection.sql(build_reference_sql(job_name)).fetchall())
