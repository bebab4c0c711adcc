"""Byte-level BPE encoding and decoding, with the corpus's frequent words precompiled into a lexicon.

A single pass counts every word in the corpus. The most frequent words are BPE-encoded once and compiled into a
transducer that the executors memory-map. Encoding looks words up in that transducer and runs BPE merges only on misses.
The lexicon affects only performance: the ids always match those of the tokenizers library without added special tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.lexicon import Lexicon, compile_lexicon
from ledgermart.llm.pretokens import (
    ID_LIST_TYPE,
    CachingEncoder,
    WordBatch,
    encode_missing,
)
from ledgermart.llm.vocabulary import (
    is_plain_byte_level,
    load_vocabulary,
    read_tokenizer_definition,
)
from ledgermart.llm.workers import map_rows, prepare_workers
from ledgermart.runtime.files import Folder
from ledgermart.runtime.scratch import new_application_path, materialize, scratch_scope


@dataclass(frozen=True)
class Codec:
    """A BPE encoder and decoder, holding the tokenizer definition and the SparkFiles name of its lexicon."""

    definition: str
    lexicon_name: str

    @classmethod
    def compile(
        cls,
        docs_df: DataFrame,
        tokenizer_path: str | None = None,
        text_column: str = "text",
        lexicon_words: int = 100_000,
        max_word_bytes: int = 32,
    ) -> Codec:
        """Build a codec from the corpus's ``lexicon_words`` most frequent words of up to ``max_word_bytes`` bytes.

        These two limits bound the data collected to the driver; all other words are encoded on the executors. Words
        that occur once or tie across the cutoff are excluded, and an empty corpus produces an empty lexicon. Raises
        ``ValueError`` if the tokenizer normalises text or uses a different pre-tokenizer.
        """
        spark = prepare_workers(docs_df.sparkSession)
        definition = read_tokenizer_definition(tokenizer_path)
        if not is_plain_byte_level(definition):
            raise ValueError(
                "only a byte-level BPE tokenizer without a normaliser or a prefix space is supported"
            )

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            special_tokens = load_vocabulary(definition).special_ids
            for batch in batches:
                words = WordBatch.of(batch.column(0), special_tokens)
                frequencies = np.bincount(words.sequence, minlength=len(words.distinct))
                word_counts = pa.record_batch(
                    {"word": words.distinct.cast(pa.binary()), "uses": frequencies}
                )
                yield word_counts.filter(
                    pc.less_equal(pc.binary_length(words.distinct), max_word_bytes)
                )

        def encode_words(rows: Iterator[tuple]) -> Iterator[tuple]:
            vocabulary = load_vocabulary(definition)
            return ((word, vocabulary.merge(word)) for (word,) in rows)

        counts_df = docs_df.select(text_or_empty(text_column)).mapInArrow(
            count_words, "word binary, uses long"
        )
        with scratch_scope(spark):
            top_words_df = _select_top_words(counts_df, lexicon_words).hint("rebalance")
            entries = (
                map_rows(top_words_df, encode_words, "word binary, ids array<int>")
                .toArrow()
                .to_pydict()
            )

        folder = Folder(spark, new_application_path(spark))
        file_name = f"{Path(folder.location).name}.lexicon"
        folder.publish_bytes(
            file_name, compile_lexicon(dict(zip(entries["word"], entries["ids"])))
        )
        spark.sparkContext.addFile(f"{folder.location}/{file_name}")
        return cls(definition, file_name)

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids, without truncation.

        Null text produces an empty array, and a special token's string is encoded as its id.
        """

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return arrow_udf(encode_texts, "array<int>")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null lists, null ids and unknown ids decode to the empty string. Invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                load_vocabulary(self.definition).decode(id_lists), pa.string()
            )

        return arrow_udf(decode_lists, "string")(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode each text in a single UDF, returning a struct of ``ids`` and ``decoded``.

        With ``packed``, the ids are returned as binary (little-endian uint32) instead of an array.
        """

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = load_vocabulary(self.definition)
            for id_lists in self._encoded(batches):
                decoded = pa.array(vocabulary.decode(id_lists), pa.string())
                if packed:
                    id_lists = pa.array(
                        [
                            ids.values.to_numpy().astype("<u4").tobytes()
                            for ids in id_lists
                        ],
                        pa.binary(),
                    )
                yield pa.StructArray.from_arrays(
                    [id_lists, decoded], ["ids", "decoded"]
                )

        schema = f"ids {'binary' if packed else 'array<int>'}, decoded string"
        return arrow_udf(encode_and_decode, schema)(text_or_empty(text))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        vocabulary = load_vocabulary(self.definition)
        lexicon = Lexicon(SparkFiles.get(self.lexicon_name))
        fallback_encoder = CachingEncoder(
            lambda words: pa.array(
                map(vocabulary.merge, words.to_pylist()), ID_LIST_TYPE
            )
        )
        for texts in batches:
            words = WordBatch.of(texts, vocabulary.special_ids)
            yield words.assemble(
                encode_missing(
                    lexicon.look_up(words.distinct), words.distinct, fallback_encoder
                )
            )


def _select_top_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, taking the cutoff from a histogram to avoid sorting them."""
    repeated_df = materialize(
        counts_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where(col("uses") > 1)
    )
    histogram = (
        repeated_df.groupBy("uses").count().orderBy(desc("uses")).limit(limit).collect()
    )
    running_totals = accumulate(num_words for _, num_words in histogram)
    min_freq = min(
        (freq for (freq, _), total in zip(histogram, running_totals) if total <= limit),
        default=None,
    )
    return repeated_df.where(col("uses") >= min_freq).select("word")
