"""Tests for pre-tokenization, BPE merges, the lexicon and token files, checked against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermart.llm.bpe import Codec
from ledgermart.llm.jobs import read_table, token_digests, token_file_index
from ledgermart.llm.lexicon import Lexicon, compile_lexicon
from ledgermart.llm.library_encoder import LibraryEncoder, load_encoder
from ledgermart.llm.pretokens import ID_LIST_TYPE, WordBatch
from ledgermart.llm.token_files import TokenPart, read_token_files, write_token_files
from ledgermart.llm.vocabulary import load_vocabulary, read_tokenizer_definition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import count_rows

TEXT_FRAGMENTS = [
    *" \n\t'stmd1.!é字\xa0\u2003\x1c\x85\u0301🙂²",
    "re",
    "ve",
    "ll",
    "  ",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_definition()


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_with_bpe_merges(definition, texts):
    vocabulary = load_vocabulary(definition)
    words = WordBatch.of(texts, vocabulary.special_ids)
    return words.assemble(
        pa.array(map(vocabulary.merge, words.distinct.to_pylist()), ID_LIST_TYPE)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=14
        ).map("".join),
        max_size=6,
    )
)
def test_both_encoders_match_library_on_arbitrary_batches(tokenizer, definition, texts):
    expected = [tokenizer.encode(text).ids for text in texts]
    batch = pa.array(["before", *texts])[1:]
    assert encode_with_bpe_merges(definition, batch).to_pylist() == expected
    assert load_encoder(definition)(batch).to_pylist() == expected


def test_pretokenization_matches_library_across_unicode_range(tokenizer, definition):
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{character}1{character}'s" for character in characters)
    assert encode_with_bpe_merges(definition, pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_library_on_arbitrary_ids(tokenizer, definition, ids):
    decoded = load_vocabulary(definition).decode(pa.array([ids, None], ID_LIST_TYPE))
    assert decoded == [tokenizer.decode(ids, skip_special_tokens=False), ""]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    st.lists(st.text("abéc")),
)
def test_lexicon_lookup_returns_exactly_the_compiled_entries(
    tmp_path_factory, entries, extra_words
):
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(
        compile_lexicon({word.encode(): ids for word, ids in entries.items()})
    )
    lookup_words = [*extra_words, *entries]
    actual = Lexicon(str(path)).look_up(
        pa.array([word.encode() for word in lookup_words], pa.large_binary())
    )
    assert actual.to_pylist() == [entries.get(word) for word in lookup_words]


def test_lexicon_stores_shared_suffixes_once(tmp_path):
    stems = [b"a", b"b", b"c", b"d"]
    suffixes = [b"ing", b"ed"]
    entries = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    (tmp_path / "words").write_bytes(compile_lexicon(entries))
    assert (
        Lexicon(str(tmp_path / "words")).arc_count
        == len(stems) + len(b"ing") + len(b"ed") + 1
    )


@pytest.mark.parametrize("lexicon_words", [0, 40])
def test_token_ids_are_independent_of_lexicon_size(spark, tokenizer, lexicon_words):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2 + [generate_text(1, 5000)])
    )
    codec = Codec.compile(docs_df, lexicon_words=lexicon_words)
    rows = (
        docs_df.select("text", codec.encode("text").alias("ids"))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert all(
        row.ids == tokenizer.encode(row.text or "").ids
        and row.decoded == (row.text or "")
        for row in rows
    )


def test_non_byte_level_tokenizer_is_rejected_by_codec_but_supported_by_library_encoder(
    spark,
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        Codec.compile(make_documents_df(spark, []), path)
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert LibraryEncoder(read_tokenizer_definition(path))(
        pa.array(["Two  Words"])
    ).to_pylist() == [expected]


def test_token_files_are_flat_ordered_and_memory_mappable(spark, tokenizer, tmp_path):
    texts = EDGE_CASE_TEXTS + [generate_text(i, 50) for i in range(40)]
    docs_df = make_documents_df(spark, texts)
    null_id_df = spark.createDataFrame([(None, "no id", None, None)], docs_df.schema)
    docs_df = docs_df.union(docs_df.where("doc_id = 49")).union(null_id_df)
    output_dir = tmp_path / "token files"
    manifest = write_token_files(
        with_conflicting_columns(docs_df).repartition(5), str(output_dir), 7, parts=4
    )
    expected = [
        tokenizer.encode(text or "").ids + [7] for text in [*texts, texts[49], "no id"]
    ]

    token_arrays = [
        np.memmap(output_dir / f"{part['name']}.tokens", "<u2", mode="r")
        for part in manifest["parts"]
    ]
    assert len(token_arrays) == 4 and np.concatenate(token_arrays).tolist() == sum(
        expected, []
    )
    assert [part["base"] for part in manifest["parts"]] == [
        sum(map(len, token_arrays[:i])) for i in range(4)
    ]
    with TokenPart(
        str(output_dir / manifest["parts"][0]["name"]), manifest["dtype"]
    ) as part:
        assert [part[i].tolist() for i in (5, 0, 3)] == [expected[i] for i in (5, 0, 3)]

    (output_dir / "part-000000-failed-attempt.tokens").write_bytes(b"left over")
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [*range(50), 49, None]
    assert [row.packed_ids for row in stored_rows] == list(map(packed, expected))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), 7)


def test_skewed_doc_id_is_spread_across_parts(spark, tmp_path):
    docs_df = spark.range(400, numPartitions=8).selectExpr(
        "7L AS doc_id", "'!' AS text"
    )
    parts = write_token_files(docs_df, str(tmp_path), 1, parts=4)["parts"]
    assert len(parts) == 4 and max(part["documents"] for part in parts) <= 150
    assert count_rows(read_token_files(spark, str(tmp_path))) == {
        (7, 2 * i, 2, packed([0, 1])): 1 for i in range(400)
    }


def test_token_ids_above_16_bits_are_stored_as_uint32(spark, tmp_path):
    assert (
        write_token_files(make_documents_df(spark, ["!"]), str(tmp_path), 70_000)[
            "dtype"
        ]
        == "<u4"
    )
    assert count_rows(read_token_files(spark, str(tmp_path))) == {
        (0, 0, 2, packed([0, 70_000])): 1
    }


def test_empty_input_writes_no_parts(spark, tmp_path):
    assert (
        write_token_files(make_documents_df(spark, []), str(tmp_path), 0)["parts"] == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_jobs_match_library_on_sample_corpus(spark, tokenizer, corpus):
    expected_index = set()
    expected_digests = set()
    offset = 0
    for doc_id, text in sorted(
        read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    ):
        ids = tokenizer.encode(text or "").ids
        expected_index.add(
            (doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 0])))
        )
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected_digests.add(
            (
                doc_id,
                len(ids),
                hashlib.sha256(packed(ids)).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
        offset += len(ids) + 1
    assert count_rows(token_file_index(spark, corpus)) == dict.fromkeys(
        expected_index, 1
    )
    assert count_rows(token_digests(spark, corpus)) == dict.fromkeys(
        expected_digests, 1
    )
