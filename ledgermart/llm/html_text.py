"""Extract the main text of web pages by inferring each site's template from its pages.

Each page is parsed once into a layout and its text blocks (:mod:`html_tokens`). Pages are aggregated by layout, so even
a heavily skewed site with a third of the crawl is reduced to its distinct layouts before they are grouped in one task.
The layouts are aligned into a wrapper (:mod:`wrappers`) whose slots are labelled (:mod:`article_slots`), and the labels
are joined back to select each page's article blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    get,
    inline,
    length,
    lower,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgermart.llm.article_slots import SlotStats, Layout, label_layouts
from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.html_tokens import tokenize
from ledgermart.llm.workers import map_rows
from ledgermart.llm.wrappers import Node, format_terms
from ledgermart.operators.matching import lookup_join
from ledgermart.runtime.scratch import materialize
from ledgermart.runtime.sizes import broadcast_if_small

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Each multiple of this many slots counts as an extra layout, which bounds a wrapper's size as well as its layout count.
_SLOTS_PER_LAYOUT = 500


def extract_main_text(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    layouts_per_wrapper: int = 256,
) -> DataFrame:
    """Return each page's id and URL, its article ``text``, and the length of that text as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments are removed; the
    article's heading is kept. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined in page order with a single space. If a host has more than ``layouts_per_wrapper`` layouts, they are
    hash-partitioned across several wrappers, so every page contributes to the wrapper used to extract it.

    Null, empty and boilerplate-only pages produce an empty string. Pages without a host are treated as one site.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    parsed_df = materialize(_parse_pages(pages_df, id_column, url_column, html_column))
    labels_df = materialize(
        _infer_wrappers(parsed_df, layouts_per_wrapper).select(inline("layouts"))
    )
    article_blocks = F.filter("blocks", lambda block: get("is_article", block["slot"]))
    text = array_join(article_blocks["text"], " ").alias("text")
    texts_df = lookup_join(
        parsed_df, broadcast_if_small(labels_df), ["layout_key"]
    ).select("id", "url", text)
    return texts_df.withColumn("n_chars", length("text").cast("long")).toDF(
        id_column, url_column, "text", "n_chars"
    )


def infer_site_wrappers(
    pages_df: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    layouts_per_wrapper: int = 256,
) -> DataFrame:
    """Return the templates :func:`extract_main_text` uses: each ``wrapper`` as text, its ``host`` and ``pages`` count."""
    parsed_df = materialize(
        _parse_pages(pages_df, url_column, url_column, html_column).drop(
            "id", "url", "blocks"
        )
    )
    return _infer_wrappers(parsed_df, layouts_per_wrapper).drop("layouts")


def _parse_pages(
    pages_df: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, host, html in rows:
            tokens, blocks = tokenize(html)
            blocks_by_slot = groupby(sorted(blocks, key=itemgetter(0)), itemgetter(0))
            slot_texts = (
                " ".join(text for _, text in group) for _, group in blocks_by_slot
            )
            slot_stats = [
                (len(slot_text), xxh3_64_intdigest(slot_text.encode()) >> 1)
                for slot_text in slot_texts
            ]
            layout = " ".join(tokens)
            yield page_id, url, host, xxh3_128_digest(
                f"{host} {layout}".encode()
            ), layout, slot_stats, blocks

    url = col(url_column).cast("string")
    host = regexp_extract(lower(text_or_empty(url)), _HOST_PATTERN, 1)
    input_df = pages_df.select(
        id_column, make_valid_utf8(url), host, text_or_empty(html_column)
    )
    schema = (
        f"id {input_df.schema[0].dataType.simpleString()}, url string, host string, layout_key binary, layout string, "
        "fillings array<struct<chars:long,digest:long>>, blocks array<struct<slot:int,text:string>>"
    )
    return map_rows(input_df.toDF("id", "url", "host", "html"), parse_partition, schema)


def _aggregate_layouts(parsed_df: DataFrame) -> DataFrame:
    """Aggregate by host and layout: page count (``pages``), duplicate count (``copies``) and slot stats (``fillings``)."""
    slots = parsed_df.select(
        "layout_key", posexplode("fillings").alias("slot", "filling")
    ).groupBy("layout_key", "slot")
    slots = slots.agg(
        F.sum("filling.chars").alias("chars"),
        F.min("filling.digest").alias("least"),
        F.max("filling.digest").alias("greatest"),
    )
    sorted_slot_stats = sort_array(
        collect_list(array(col("slot").cast("long"), "chars", "least", "greatest"))
    )
    duplicate_count = count("*") - count_distinct(xxhash64("fillings"))
    layouts_df = parsed_df.groupBy("layout_key", "host", "layout").agg(
        count("*").alias("pages")
    )
    layouts_df = layouts_df.join(
        parsed_df.groupBy("layout_key").agg(duplicate_count.alias("copies")),
        "layout_key",
    )
    return layouts_df.join(
        slots.groupBy("layout_key").agg(sorted_slot_stats.alias("fillings")),
        "layout_key",
    )


def _infer_wrappers(parsed_df: DataFrame, layouts_per_wrapper: int) -> DataFrame:
    def infer_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (host, _), group in groupby(rows, itemgetter(0, 1)):
            keys, layouts = [], []
            for _, _, key, tokens, page_count, duplicate_count, slot_stats in group:
                keys.append(key)
                root = Node.parse(tokens.split(" "))
                layouts.append(
                    Layout(
                        root,
                        page_count,
                        [SlotStats(*stats) for _, *stats in slot_stats],
                        duplicate_count,
                    )
                )
            wrapper, article_slots = label_layouts(layouts)
            flags = (
                [slot in slots for slot in layout.root.slots]
                for layout, slots in zip(layouts, map(set, article_slots))
            )
            yield host, sum(layout.pages for layout in layouts), format_terms(
                wrapper.body
            ), list(zip(keys, flags))

    layouts_df = materialize(_aggregate_layouts(parsed_df))
    counts_df = layouts_df.groupBy("host").agg(
        _wrapper_count(layouts_per_wrapper).alias("wrappers")
    )
    bucketed_df = lookup_join(layouts_df, counts_df, ["host"]).withColumn(
        "number", pmod(xxhash64("layout_key"), "wrappers")
    )
    sorted_df = bucketed_df.repartition("host", "number").sortWithinPartitions(
        "host", "number", "layout_key"
    )
    schema = "host string, pages long, wrapper string, layouts array<struct<layout_key:binary,is_article:array<boolean>>>"
    columns = "host", "number", "layout_key", "layout", "pages", "copies", "fillings"
    return map_rows(sorted_df.select(*columns), infer_partition, schema)


def _wrapper_count(layouts_per_wrapper: int) -> Column:
    return ceil(
        F.sum(1 + floor(size("fillings") / _SLOTS_PER_LAYOUT)) / layouts_per_wrapper
    )
