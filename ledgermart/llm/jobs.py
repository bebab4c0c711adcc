"""Jobs that run the corpus operators with production settings, given a SparkSession and a folder of Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, length, lit, sha2, transform, when

from ledgermart.llm.bpe import Codec
from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.html_text import extract_main_text
from ledgermart.llm.mixing import (
    Mixture,
    is_sampled,
    fit_mixture,
    tempered_weights,
    token_count_and_topic,
)
from ledgermart.llm.ngram_join import cluster_by_jaccard
from ledgermart.llm.quality import quality_report
from ledgermart.llm.sharding import assign_shards
from ledgermart.llm.token_files import read_token_files, write_token_files
from ledgermart.llm.vector_search import top_k_inner_product
from ledgermart.llm.workers import prepare_workers
from ledgermart.runtime.scratch import materialize, new_scratch_path
from ledgermart.session import configure, run_concurrently


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings``, ``pages`` or ``conversations``."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for each vector whose id is a multiple of ``query_stride``.

    Components are first quantized to the integers ``floor(scale * x)``, so that scores and ties are exact.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(scale * value))

    vectors_df = read_table(spark, folder, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    neighbours_df = top_k_inner_product(
        vectors_df.where(col("vec_id") % query_stride == 0), vectors_df, k
    )
    return neighbours_df.withColumnRenamed("candidate_id", "vec_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def shard_plan(spark: SparkSession, folder: str, num_shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, with a checksum for verifying each copied document.

    ``law`` names the balancing strategy. Balancing by bytes moves every boundary when a shard is added, so
    ``grown_shard`` cannot be precomputed and is always null.
    """
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(
        docs_df.withColumn("text_crc32", crc32(text_or_empty("text"))), num_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(
    spark: SparkSession, folder: str, ngram_size: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's distinct n-gram count, near-duplicate cluster and number of similarity edges."""
    return cluster_by_jaccard(
        read_table(spark, folder, "documents"), ngram_size, threshold
    )


def token_file_index(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Write the documents to token files and read back each document's offset, length and checksum.

    Without an ``output_dir``, the files are temporary and last only as long as the session.
    """
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, folder, "documents"), output_dir, eos_id, tokenizer_path
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def build_balanced_mixture(
    docs_df: DataFrame, sample_fraction: float = 0.6, exponent: float = 0.7
) -> tuple[DataFrame, Mixture]:
    """Return each document's source, language, topic and token count, and a mixture that rebalances the first three."""
    prepare_workers(docs_df.sparkSession)
    annotated_df = docs_df.select(
        "doc_id", "source", "lang", token_count_and_topic("text").alias("about")
    )
    labels_df = materialize(
        annotated_df.select("doc_id", "source", "lang", "about.topic", "about.n_tokens")
    )
    columns = ("source", "lang", "topic")
    weights = run_concurrently(
        docs_df.sparkSession,
        [partial(tempered_weights, labels_df, name, exponent) for name in columns],
    )
    return labels_df, fit_mixture(
        labels_df, dict(zip(columns, weights)), sample_fraction
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling ``probability`` in the balanced mixture and its ``selected`` flag."""
    labels_df, mixture = build_balanced_mixture(read_table(spark, folder, "documents"))
    return mixture.with_probability(labels_df).withColumn(
        "selected", is_sampled(col("probability"))
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    docs_df = read_table(spark, folder, "documents")
    round_trip_df = docs_df.select(
        "doc_id",
        Codec.compile(docs_df, tokenizer_path)
        .round_trip("text", packed=True)
        .alias("coded"),
    )
    return round_trip_df.select(
        "doc_id",
        (length("coded.ids") / 4).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality_report(read_table(spark, folder, "documents"))
