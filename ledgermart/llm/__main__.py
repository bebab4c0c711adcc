"""The command line of the corpus operators: ``python -m ledgermart.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgermart.llm.bpe import Codec
from ledgermart.llm.chat import Budget, build_chat_windows
from ledgermart.llm.html_text import extract_main_text
from ledgermart.llm.licenses import scan_licenses
from ledgermart.llm.mixing import fit_mixture
from ledgermart.llm.ngram_join import drop_near_duplicates
from ledgermart.llm.quality import drop_low_quality
from ledgermart.llm.sharding import assign_shards, write_shards
from ledgermart.llm.token_files import write_token_files
from ledgermart.llm.vector_search import top_k_inner_product
from ledgermart.session import start_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Apply one operator to a Parquet table and write its result to a new folder."""
    options = _build_parser().parse_args(arguments)
    options.command(start_session().read.parquet(options.input), options)


def _extract(pages: DataFrame, options: argparse.Namespace) -> None:
    """Extract the article from each row of page_id, url and html."""
    extract_main_text(pages).write.parquet(options.output)


def _filter(docs: DataFrame, options: argparse.Namespace) -> None:
    """Keep the rows of doc_id, text and lang that pass the quality rules."""
    drop_low_quality(docs).write.parquet(options.output)


def _deduplicate(docs: DataFrame, options: argparse.Namespace) -> None:
    """Keep one row of doc_id and text from each group of near copies."""
    drop_near_duplicates(docs, options.width, options.threshold).write.parquet(
        options.output
    )


def _licenses(files: DataFrame, options: argparse.Namespace) -> None:
    """Find the licence of each row of doc_id, path and text."""
    scan_licenses(files).write.parquet(options.output)


def _mix(docs: DataFrame, options: argparse.Namespace) -> None:
    """Sample rows with a doc_id so that their tokens meet target weights in one or more columns."""
    targets: dict[str, dict[str | None, float]] = {}
    for column, value, weight in options.weight:
        targets.setdefault(column, {})[None if value == "*" else value] = float(weight)
    mixture = fit_mixture(docs, targets, options.keep_share, options.tokens_column)
    mixture.sample(docs, seed=options.seed).write.parquet(options.output)


def _chat(turns: DataFrame, options: argparse.Namespace) -> None:
    """Format rows of conv_id, turn, role and text as training windows with loss spans."""
    build_chat_windows(
        turns, Budget(tokens=options.tokens), options.tokenizer
    ).write.parquet(options.output)


def _encode(docs: DataFrame, options: argparse.Namespace) -> None:
    """Add the token ids of each row's text as the column ids."""
    docs.withColumn(
        "ids", Codec.compile(docs, options.tokenizer).encode("text")
    ).write.parquet(options.output)


def _pack(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write rows of doc_id and text as flat token files for memory mapping."""
    write_token_files(docs, options.output, options.end_id, options.tokenizer)


def _shard(docs: DataFrame, options: argparse.Namespace) -> None:
    """Deal rows of doc_id and text into shards of nearly equal bytes."""
    write_shards(assign_shards(docs, options.shards), options.output)


def _search(vectors: DataFrame, options: argparse.Namespace) -> None:
    """Find, for each query, the rows of vec_id and embedding with the highest inner product."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    top_k_inner_product(
        queries, vectors, options.k, exclude_self=options.exclude_self
    ).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermart.llm", description="Prepare text corpora for training on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[..., None], tokenizes: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        added.add_argument("input", help="a Parquet file or folder")
        added.add_argument("output", help="a new folder for the result")
        if tokenizes:
            added.add_argument(
                "--tokenizer",
                help="a tokenizer's JSON file; by default one in TOKENIZER_DIR",
            )
        return added

    for plain in (_extract, _filter, _licenses):
        add(plain)

    command = add(_deduplicate)
    command.add_argument("--width", type=int, default=5, help="the words in an n-gram")
    command.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of near copies",
    )

    command = add(_mix)
    command.add_argument(
        "--weight",
        nargs=3,
        action="append",
        required=True,
        metavar=("COLUMN", "VALUE", "WEIGHT"),
        help="may be repeated; the value * stands for all that are not named",
    )
    command.add_argument(
        "--keep-share", type=float, default=1.0, help="the most of the tokens to keep"
    )
    command.add_argument(
        "--tokens-column", default="n_tokens", help="the column with each row's length"
    )
    command.add_argument("--seed", type=int, default=0)

    add(_chat, tokenizes=True).add_argument(
        "--tokens", type=int, default=Budget.tokens, help="the most in a window"
    )
    add(_encode, tokenizes=True)
    add(_pack, tokenizes=True).add_argument(
        "--end-id", type=int, required=True, help="appended to each document"
    )
    add(_shard).add_argument("--shards", type=int, required=True)

    command = add(_search)
    command.add_argument(
        "--queries",
        required=True,
        help="a Parquet file or folder with the input's columns",
    )
    command.add_argument("-k", type=int, default=20, help="the results per query")
    command.add_argument(
        "--exclude-self",
        action="store_true",
        help="a query never finds the row of its own id",
    )
    return parser


if __name__ == "__main__":
    main()
