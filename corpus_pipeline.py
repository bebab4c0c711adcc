"""Corpus pipeline from raw documents to token ids: quality filtering, near-deduplication, mixing and BPE encoding.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage except the last
returns a subset of its input rows and preserves all columns, including extra ones. All stages support empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ledgermart.llm.bpe import Codec
from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.jobs import build_balanced_mixture, read_table
from ledgermart.llm.mixing import token_count_and_topic
from ledgermart.llm.ngram_join import drop_near_duplicates
from ledgermart.llm.quality import drop_low_quality
from ledgermart.runtime.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (word 5-grams, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources, languages and topics. Null is treated as a separate category in each."""
    _, mixture = build_balanced_mixture(docs)
    return mixture.sample(docs, topic=token_count_and_topic("text")["topic"])


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and a ``round_trip`` check. Null text is treated as empty."""
    encoded_df = docs.select(
        "doc_id", "text", Codec.compile(docs).round_trip("text").alias("coded")
    )
    is_lossless = col("coded.decoded") == text_or_empty("text")
    return encoded_df.select(
        "doc_id",
        "coded.ids",
        size("coded.ids").alias("n_tokens"),
        is_lossless.alias("round_trip"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", sample_to_target_mix),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
