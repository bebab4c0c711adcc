"""Readers for source feeds. They preserve values as delivered and fail on malformed records."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from ledgermart.operators.payloads import flatten_json
from ledgermart.sources.schemas import APP_EVENTS
from ledgermart.sources.splitting import split_csv_at_record_boundaries

_LAST_DATE_IN_PATH_PATTERN = r".*(\d{4}-\d\d-\d\d)"
# Splitting a CSV file takes extra passes over it, which is not worth it for a file of only a few blocks.
_MAX_UNSPLIT_BLOCKS = 4


class MalformedDeliveryError(ValueError):
    """Raised when a delivered file does not match its feed's format.

    ``fault`` is ``header``, ``record`` or the name of the column with a malformed value.
    """

    def __init__(self, fault: str, reason: str) -> None:
        super().__init__(reason)
        self.fault = fault


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file`` and a ``position`` that orders the lines within that file."""
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select("_metadata.file_path", position, "value").toDF(
        "file", "position", "line"
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read CSV files with a header and RFC 4180 quoting. Empty fields are null, or empty strings if quoted.

    Each file's line ending (LF or CRLF) is detected from its header. Files are validated first, raising
    :class:`MalformedDeliveryError` for a wrong header, a malformed record, or a decimal that is not in plain notation
    or exceeds its column's precision or scale. Fields may contain line breaks, so Spark parses each file in one task.
    Large files are therefore first split at record boundaries into chunks, stored in the shared scratch directory.
    """
    files = _group_files_by_line_ending(spark, path, schema.names, delimiter)
    dfs = [
        _read_as_text(spark, paths, schema.names, delimiter, line_end)
        for line_end, paths in files.items()
    ]
    records_df = reduce(
        DataFrame.union,
        dfs or [_read_as_text(spark, [path], schema.names, delimiter, "\n")],
    )
    decimal_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }
    checks = {
        "record": col("_misfit"),
        **{
            name: _invalid_decimal_value(name, dtype)
            for name, dtype in decimal_types.items()
        },
    }
    try:
        # Count every column to prevent column pruning: the parser only detects a wrong field count when it reads them all.
        samples = records_df.agg(
            *map(F.min, checks.values()), *map(count, schema.names)
        ).first()
    except (PySparkException, Py4JJavaError) as error:
        if "TextParsingException" not in str(error):
            raise
        raise MalformedDeliveryError(
            "record", f"{path} has a quote in the middle of a field"
        ) from error
    for fault, sample in zip(checks, samples):
        if sample is not None:
            raise MalformedDeliveryError(
                fault, f"{path} has a malformed {fault}: {sample[:200]!r}"
            )
    return records_df.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )


def _invalid_decimal_value(col_name: str, dtype: DecimalType) -> Column:
    """Return the string if a cast would alter it, else null. Spark rounds excess decimal places and accepts exponents."""
    pattern = rf"\A *[+-]?\d{{1,{dtype.precision - dtype.scale}}}(\.(?=\d)\d{{0,{dtype.scale}}})? *\z"
    return when(~col(col_name).rlike(pattern), col(col_name))


def _group_files_by_line_ending(
    spark: SparkSession, path: str, columns: list[str], delimiter: str
) -> dict[str, list[str]]:
    """Validate each file's header and check for unclosed quotes, which would make the parser silently lose records.

    Returns the paths to parse, grouped by line ending: small files as they are, and the chunks of large files.
    """
    quotes_per_line = octet_length("line") - octet_length(replace("line", lit('"')))
    quoted_header = delimiter.join(f'"{name}"' for name in columns)
    max_header_length = len(quoted_header) + len("\ufeff\r")
    header = left(min_by("line", "position"), lit(max_header_length + 1))
    blocks_per_file = size(collect_set("position.file_block_start"))
    file_stats_df = (
        read_lines(spark, path)
        .groupBy("file")
        .agg(header, F.sum(quotes_per_line), blocks_per_file)
    )
    files = defaultdict(list)
    large_files = defaultdict(list)
    # Safe to collect: one small row per file.
    for file, first_line, quote_count, block_count in file_stats_df.collect():
        header_text = first_line.removeprefix("\ufeff").removesuffix("\r")
        if (
            "\r" in header_text
            or next(csv.reader([header_text], delimiter=delimiter), None) != columns
        ):
            raise MalformedDeliveryError(
                "header", f"{file} does not begin with the columns {', '.join(columns)}"
            )
        if quote_count % 2:
            raise MalformedDeliveryError(
                "record", f"{file} has a quote that is never closed"
            )
        line_end = "\r\n" if first_line.endswith("\r") else "\n"
        (large_files if block_count > _MAX_UNSPLIT_BLOCKS else files)[line_end].append(
            _uri_to_escaped_path(file)
        )
    for line_end, paths in large_files.items():
        files[line_end].append(
            split_csv_at_record_boundaries(
                read_lines(spark, paths), quoted_header, delimiter, line_end
            )
        )
    return files


def _uri_to_escaped_path(uri: str) -> str:
    """Convert a file URI to a path, escaping the characters that Spark readers treat as glob syntax."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def _read_as_text(
    spark: SparkSession,
    paths: list[str],
    columns: list[str],
    delimiter: str,
    line_end: str,
) -> DataFrame:
    """Read all fields as strings, capturing records with the wrong field count in the corrupt record column ``_misfit``."""
    return spark.read.schema(
        ", ".join(f"`{name}` string" for name in [*columns, "_misfit"])
    ).csv(
        paths,
        header=True,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord="_misfit",
        sep=delimiter,
        # With line ending auto-detection, the parser would normalize the line breaks inside quoted fields.
        lineSep=line_end,
        multiLine=True,
        escape='"',
        unescapedQuoteHandling="RAISE_ERROR",
        # Spark reads any field equal to nullValue as null, even if quoted, so use a value that never occurs in the data.
        nullValue=uuid4().hex,
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, matching fields by name. Missing fields are null.

    Lines are validated first because Spark's JSON reader silently drops anything after the first value on a line.
    """
    lines_df = spark.read.text(path).where(trim("value") != "")
    is_object = col("is_json") & col("value").rlike(r"^\s*\{")
    if (
        not flatten_json(lines_df, "value", {}, is_valid="is_json")
        .where(~is_object)
        .isEmpty()
    ):
        raise MalformedDeliveryError(
            "record", f"{path} has a line that is not one JSON object"
        )
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_messages(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """Read messages from text files into ``event_payload``. Multiline messages require a custom ``separator``."""
    return spark.read.text(path, lineSep=separator).select(
        col("value").alias("event_payload")
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read each whole file into ``rates_payload``, taking ``_request_date`` from the last ``YYYY-MM-DD`` in its path."""
    file_path = col("_metadata.file_path")
    request_date = regexp_extract(file_path, _LAST_DATE_IN_PATH_PATTERN, 1).try_cast(
        "date"
    )
    missing_date_error = raise_error(
        concat(lit("no request date in the path "), file_path)
    )
    df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(
        col("value").alias("rates_payload"),
        coalesce(request_date, missing_date_error).alias("_request_date"),
    )


def parse_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source (batch or streaming) into raw app events.

    The Kafka record timestamp is used as the ingestion time, so replays produce identical rows.
    """
    return kafka_df.select(
        col("value").cast("string").alias("event_payload"),
        col("timestamp").alias("_ingested_at"),
        lit(APP_EVENTS.source_system).alias("_source_system"),
    )
