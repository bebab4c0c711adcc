"""Identify the slots of a site's inferred wrapper that contain the article text.

The wrapper shows which text belongs to the template, which elements are repeated records, and how much text each slot
contains across the site. The article is the region around the container with the most text, excluding boilerplate.
Tag and class name heuristics help when a site has too few pages to infer its template.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from ledgermart.llm.html_tokens import (
    COMMENT_KEYWORDS,
    FLOW_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
    LINK,
    name_words,
)
from ledgermart.llm.wrappers import Node, Term, alike, infer_wrapper

_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
_CONTENT_BONUS = 4
# Text is treated as fixed template text if it is identical on at least this many pages, and on at least this fraction
# of the pages that contain its region. Duplicate pages count once.
_MIN_FIXED_PAGES, _MIN_FIXED_SHARE = 3, 0.05


class SlotStats(NamedTuple):
    """Statistics for one slot across a layout's pages: total character count and minimum and maximum text hash."""

    chars: int
    least: int
    greatest: int


class Layout(NamedTuple):
    """A token stream parsed into a tree, with the number of pages that share it and per-slot statistics.

    ``copies`` is the number of those pages whose text duplicates another page.
    """

    root: Node
    pages: int
    fillings: Sequence[SlotStats]
    copies: int = 0


def label_layouts(layouts: Sequence[Layout]) -> tuple[Term, list[list[int]]]:
    """Infer a site's wrapper and return it with the article slot indices for each layout."""
    wrapper = infer_wrapper([layout.root for layout in layouts])
    page_counts: Counter[Term] = Counter()
    for layout in layouts:
        page_counts.update(
            dict.fromkeys(
                (node.term for node in layout.root.walk()), layout.pages - layout.copies
            )
        )
    region_page_counts: Counter[Term] = Counter()
    for layout in layouts:
        for text in _record_slot_stats(layout):
            region_page_counts[text.term] = max(
                region_page_counts[text.term], page_counts[_get_region(text).term]
            )
    for term, region_pages in region_page_counts.items():
        min_pages = max(_MIN_FIXED_PAGES, _MIN_FIXED_SHARE * region_pages)
        term.is_fixed = (
            len(term.texts) == 1
            and len(term.stories) > 1
            and page_counts[term] >= min_pages
        )
    return wrapper, [_find_article_slots(layout.root) for layout in layouts]


def _get_region(text: Node) -> Node:
    """Return the nearest ancestor that is not a flow element (paragraph, quote or list), defaulting to the parent.

    The root is excluded from the search because all of a site's templates share it.
    """
    return next(
        (
            node
            for node in text.parent.lineage()
            if node.parent and node.tag not in FLOW_TAGS
        ),
        text.parent,
    )


def _record_slot_stats(layout: Layout) -> Iterator[Node]:
    """Accumulate a layout's slot statistics on their terms, yielding each text node.

    The slot with the most distinct text identifies the story, so duplicate pages count as a single story.
    """

    def estimate_distinct_chars(stats: SlotStats) -> float:
        return stats.chars / (layout.pages if stats.least == stats.greatest else 1)

    candidates = [
        layout.fillings[text.slots.start]
        for text in _iter_text_nodes(layout.root, layout.root)
    ]
    story_stats = max(candidates or layout.fillings, key=estimate_distinct_chars)
    text_nodes = (node for node in layout.root.walk() if node.is_text)
    for text, stats in zip(text_nodes, layout.fillings):
        term = text.term
        term.uses, term.chars = term.uses + layout.pages, term.chars + stats.chars
        text.parent.term.chars += stats.chars
        for seen_hashes, source_stats in (
            (term.texts, stats),
            (term.stories, story_stats),
        ):
            if len(seen_hashes) < 2:
                seen_hashes |= {source_stats.least, source_stats.greatest}
        yield text


def _find_article_slots(root: Node) -> list[int]:
    scores: Counter[Node] = Counter()
    candidates = list(filter(_is_prose, _iter_text_nodes(root, root)))
    h1_containers = {
        _get_container(text) for text in candidates if text.parent.tag == "h1"
    } - {root}
    for text in candidates:
        bonus = (
            _CONTENT_BONUS
            if any(
                node in h1_containers or _has_content_name(node)
                for node in text.lineage()
            )
            else 1
        )
        scores[_get_container(text)] += bonus * text.term.chars / text.term.uses
    if not scores:
        return []
    body = max(scores, key=scores.get)
    last_body_slot = max(
        text.slots.start
        for text in _iter_text_nodes(body, root)
        if _is_prose(text) and _get_container(text) is body
    )

    parts = _find_article_parts(body, root)
    text_nodes = [
        text
        for part in parts
        for text in _iter_text_nodes(part, root)
        if not _is_in_record(text, part, body, last_body_slot)
    ]
    prose_slots = {text.slots.start for text in text_nodes if _is_prose(text)}
    first_slot = min(prose_slots)
    last_slot = max(prose_slots)
    extra_slots = {
        text.slots.start
        for text in text_nodes
        if not _is_prose(text)
        and _belongs_to_article(text, prose_slots, first_slot, last_slot)
    }
    return sorted(
        prose_slots | extra_slots | _find_headline_slots(root, first_slot, last_slot)
    )


def _iter_text_nodes(node: Node, root: Node) -> Iterator[Node]:
    """Yield the text nodes under a node, skipping boilerplate subtrees."""
    if node.is_text:
        yield node
    for child in node.children:
        if not _is_boilerplate(child, root):
            yield from _iter_text_nodes(child, root)


def _is_boilerplate(node: Node, root: Node) -> bool:
    """Return whether the tag or class names indicate boilerplate, unless the element clearly wraps the main content."""
    keywords = name_words(node.token)
    if node.tag == "main" or not (
        node.tag in BOILERPLATE_TAGS or keywords & BOILERPLATE_KEYWORDS
    ):
        return False
    subtree_tags = {descendant.tag for descendant in node.walk()}
    if "main" in subtree_tags:
        return False
    if keywords & COMMENT_KEYWORDS or node.tag in BOILERPLATE_TAGS - {"form"}:
        return True
    has_content = (
        "article" in subtree_tags
        or {"h1", "p"} <= subtree_tags
        or any(map(_has_content_name, node.walk()))
    )
    return not (
        has_content
        and ({"h1", "article"} <= subtree_tags or 2 * len(node.slots) > len(root.slots))
    )


def _has_content_name(node: Node) -> bool:
    """Return whether the tag or class names indicate main content.

    An ``article`` that starts with a linked heading other than ``h1`` is a teaser and does not qualify.
    """
    keywords = name_words(node.token)
    if node.tag == "article" and node.children[0].tag in HEADING_TAGS - {"h1"}:
        return node.children[0].children[0].token != LINK
    return node.tag in ("article", "main") or bool(
        keywords & _CONTENT_KEYWORDS and not keywords & BOILERPLATE_KEYWORDS
    )


def _is_prose(text: Node) -> bool:
    """Return whether a text node varies across pages and is not a link in an element with high link density."""
    if text.term.is_fixed:
        return False
    return text.token != LINK or 2 * text.term.chars < text.parent.term.chars


def _get_container(text: Node) -> Node:
    """Return the container a text node is scored under. A repeated element with one slot is treated as a paragraph."""
    is_paragraph = text.parent.term.group and len(text.parent.slots) == 1
    ancestor = text.parent.parent if is_paragraph else text.parent
    return next(node for node in ancestor.lineage() if node.tag not in FLOW_TAGS)


def _find_article_parts(body: Node, root: Node) -> list[Node]:
    """Return the enclosing ``article`` element, or else the body's section with its similar and flow siblings."""
    if article := next(
        (node for node in body.lineage() if node.tag == "article"), None
    ):
        return [article]
    part = next(filter(_has_content_name, body.lineage()), body)
    while part.parent and len(part.parent.children) == 1:
        part = part.parent
    if part is root:
        return [part]

    def is_article_part(node: Node) -> bool:
        is_section = alike(node, part) and (
            node.term is part.term or node.outline == part.outline or "." in node.token
        )
        return is_section or (node.tag in FLOW_TAGS and part.parent is not root)

    return [
        node
        for node in part.parent.children
        if node is part or is_article_part(node) and not _is_boilerplate(node, root)
    ]


def _is_in_record(text: Node, part: Node, body: Node, last_body_slot: int) -> bool:
    """Return whether a text node is in a repeated record after the article body, such as a reader comment."""
    for node in text.parent.lineage():
        if node is part or node.slots.start <= last_body_slot:
            return False
        is_section = alike(node, body) or node.children[0].tag in HEADING_TAGS
        if node.tag == "article" or (
            node.tag == "div"
            and node.term.group
            and len(node.slots) > 1
            and not is_section
        ):
            return True
    return False


def _belongs_to_article(
    text: Node, prose_slots: set[int], first_slot: int, last_slot: int
) -> bool:
    """Return whether to include fixed text or a link because it is a heading, table cell or paragraph within prose."""
    slot, parent = text.slots.start, text.parent
    if parent.tag in HEADING_TAGS or parent.tag == "dt":
        return slot + 1 in prose_slots
    if parent.tag in ("td", "th"):
        table = next((node for node in parent.lineage() if node.tag == "table"), parent)
        return first_slot < table.slots.start and not prose_slots.isdisjoint(
            table.slots
        )
    return (
        parent.token == "<p"
        and not text.term.is_fixed
        and first_slot < slot <= last_slot + 1
    )


def _find_headline_slots(root: Node, first_slot: int, last_slot: int) -> set[int]:
    """Return the slots of the first ``h1`` in the article, or else the nearest preceding one, even inside a header."""

    def is_headline(node: Node) -> bool:
        if (
            node.tag != "h1"
            or node.slots.start > last_slot
            or any(descendant.term.is_fixed for descendant in node.walk())
        ):
            return False
        boilerplate = [
            ancestor for ancestor in node.lineage() if _is_boilerplate(ancestor, root)
        ]
        is_header = all(
            ancestor.tag == "header" or "header" in name_words(ancestor.token)
            for ancestor in boilerplate
        )
        return not boilerplate or (
            is_header and any(map(_has_content_name, boilerplate[-1].lineage()))
        )

    headlines = [node for node in root.walk() if is_headline(node)]
    article_headlines = [
        headline for headline in headlines if headline.slots.start >= first_slot
    ]
    return (
        set((article_headlines[0] if article_headlines else headlines[-1]).slots)
        if headlines
        else set()
    )
