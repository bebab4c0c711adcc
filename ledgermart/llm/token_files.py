"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A folder contains ``manifest.json`` and three little-endian files per part:

- ``<part>.tokens``: the concatenated token ids of its documents, as unsigned integers of the manifest's ``dtype``;
- ``<part>.offsets``: the unsigned 64-bit token offset of each document in that file, followed by the end offset;
- ``<part>.documents``: the signed 64-bit document ids. Documents past the end of this file have a null id.

The manifest lists the parts in order, each with its ``base``: the total token count of all preceding parts. It is
written last and only references files from successful task attempts, so executor failures do not affect the result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain, zip_longest
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    inline,
    spark_partition_id,
    xxhash64,
)

from ledgermart.llm.columns import collection_literal, text_or_empty
from ledgermart.llm.library_encoder import load_encoder
from ledgermart.llm.vocabulary import read_tokenizer_definition
from ledgermart.llm.workers import map_rows, prepare_workers
from ledgermart.runtime.files import Folder
from ledgermart.runtime.sizes import get_shuffle_partitions

MANIFEST_FILE = "manifest.json"

_FILE_SUFFIXES = ("tokens", "offsets", "documents")
_OFFSET = np.dtype("<u8")
_DOCUMENT_ID = np.dtype("<i8")


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    parts: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> dict:
    """Tokenize each full text, append ``end_id``, write the tokens in document id order and return the manifest.

    Token ids are stored in 16 bits if they all fit, otherwise in 32. Up to ``parts`` parts (by default one per shuffle
    partition) are written in parallel, and their bases are prefix sums of their lengths. ``folder`` must be accessible
    to every executor through a PyArrow filesystem. Raises ``FileExistsError`` if it already contains a manifest.

    Null or empty text produces only ``end_id``. Rows with a null id sort last. Rows with null or duplicate ids are all
    written, ordered by text hash, and may span several parts. Other columns are ignored, and empty input produces no
    parts.
    """
    spark = prepare_workers(docs.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)
    target = Folder(spark, folder)
    if target.holds(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds token files")
    location = target.location
    dtype = (
        "<u2" if max(load_encoder(definition).largest_id, end_id) < 1 << 16 else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            partition_id = TaskContext.get().partitionId()
            name = f"part-{partition_id:06d}-{uuid4().hex}"
            counts = _write_part(
                chain([first_batch], batches),
                f"{location}/{name}",
                definition,
                end_id,
                dtype,
            )
            yield pa.RecordBatch.from_pylist(
                [{"number": partition_id, "name": name, **counts}]
            )

    df = docs.select(col(id_column).cast("long"), text_or_empty(text_column)).toDF(
        "id", "text"
    )
    # Identical rows are interchangeable, so the source partition id can break ties without changing the result.
    df = df.withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = asc_nulls_last("id"), "digest", "origin"
    sorted_df = df.repartitionByRange(
        parts or get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    written_parts = sorted(
        sorted_df.mapInArrow(
            write_partition, "number long, name string, documents long, tokens long"
        ).collect()
    )
    bases = accumulate((part.tokens for part in written_parts), initial=0)
    part_entries = [
        {**part.asDict(), "number": i, "base": base}
        for i, (part, base) in enumerate(zip(written_parts, bases))
    ]
    manifest = {"dtype": dtype, "end_id": end_id, "parts": part_entries}
    target.publish_text(MANIFEST_FILE, json.dumps(manifest))
    return manifest


def _write_part(
    batches: Iterator[pa.RecordBatch],
    path_prefix: str,
    definition: str,
    end_id: int,
    dtype: str,
) -> dict[str, int]:
    filesystem, path = _resolve_filesystem(path_prefix)
    filesystem.create_dir(path.rpartition("/")[0])
    encode = load_encoder(definition)
    num_documents = 0
    num_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(filesystem.open_output_stream(f"{path}.{suffix}"))
            for suffix in _FILE_SUFFIXES
        )
        offset_file.write(np.zeros(1, _OFFSET))
        for batch in batches:
            encoded = encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy().astype(dtype), lengths.cumsum(), end_id
            )
            token_file.write(token_ids)
            offset_file.write((num_tokens + (lengths + 1).cumsum()).astype(_OFFSET))
            id_file.write(batch["id"].drop_null().to_numpy().astype(_DOCUMENT_ID))
            num_documents, num_tokens = num_documents + len(batch), num_tokens + len(
                token_ids
            )
    return {"documents": num_documents, "tokens": num_tokens}


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (corpus-wide offset), ``n_tokens`` and ``packed_ids``.

    Token ids are packed as little-endian unsigned 32-bit integers, regardless of their width on disk. Each part is read
    by one task.
    """
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text(MANIFEST_FILE))
    location = source.location
    dtype = manifest["dtype"]

    def read_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
        for _, name, base in parts:
            with TokenPart(f"{location}/{name}", dtype) as part:
                for i, document_id in zip_longest(range(len(part)), part.document_ids):
                    token_ids = part[i]
                    yield document_id, base + int(part.offsets[i]), len(
                        token_ids
                    ), token_ids.astype("<u4").tobytes()

    part_entries = inline(
        collection_literal(
            manifest["parts"], "array<struct<number:int,name:string,base:long>>"
        )
    )
    parts_df = (
        spark.range(1, numPartitions=1)
        .select(part_entries)
        .repartitionById(max(len(manifest["parts"]), 1), "number")
    )
    return map_rows(
        parts_df,
        read_parts,
        "doc_id long, start long, n_tokens long, packed_ids binary",
    )


class TokenPart(ExitStack):
    """Random-access reader for one part that works without Spark: ``part[i]`` returns the i-th document's token ids.

    Files on a mounted filesystem are memory-mapped. Files in remote storage are read one window at a time.
    """

    _WINDOW_IDS = 1 << 22

    def __init__(self, path_prefix: str, dtype: str) -> None:
        super().__init__()
        filesystem, path = _resolve_filesystem(path_prefix)
        self._file, offset_file, id_file = (
            self.enter_context(filesystem.open_input_file(f"{path}.{suffix}"))
            for suffix in _FILE_SUFFIXES
        )
        self.offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET)
        self.document_ids = np.frombuffer(id_file.read_buffer(), _DOCUMENT_ID)
        self._window_start = 0
        self._window = np.empty(0, dtype)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, at: int) -> np.ndarray:
        start = int(self.offsets[:-1][at])
        end = int(self.offsets[1:][at])
        itemsize = self._window.itemsize
        if start < self._window_start or end > self._window_start + len(self._window):
            self._file.seek(start * itemsize)
            buffer = self._file.read_buffer(
                max(end - start, self._WINDOW_IDS) * itemsize
            )
            self._window_start, self._window = start, np.frombuffer(
                buffer, self._window.dtype
            )
        return self._window[start - self._window_start : end - self._window_start]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Convert a Spark path or URI to a PyArrow filesystem and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
