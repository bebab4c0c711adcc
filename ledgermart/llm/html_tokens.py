"""Tokenize a web page into a well-nested stream of layout tokens, separate from its text content.

A token opens a block element (``<div.story``), closes it (``>``), or represents a run of text (``#text``) or links
(``#link``). Inline markup is flattened into the text, and elements without text emit no tokens. The k-th text token is
the page's slot k. Consecutive paragraphs or list items with the same structure are collapsed into one, so their text
blocks share the same slots.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

TEXT, LINK, CLOSE = "#text", "#link", ">"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are part of the text flow, as opposed to containers that divide a page into regions.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
# Tags that indicate boilerplate, followed by keywords that indicate it in class names, ids and roles.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
COMMENT_KEYWORDS = frozenset(
    "comment comments commentlist discussion replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

_CONTAINER_TAGS = frozenset(
    "article center details div fieldset hgroup main section table td th tr".split()
)
_BLOCK_TAGS = FLOW_TAGS | BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("body head html tbody tfoot thead".split())
# End-tag patterns for elements whose content is never rendered as text.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE) for tag in """
        audio canvas iframe noembed noframes noscript object script style svg template textarea title video
    """.split()
}
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Elements nested deeper than this only separate text blocks, as in browsers.
_MAX_DEPTH = 120
_LINK_DENSITY_THRESHOLD = 0.7

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python's int() raises on numbers with thousands of digits, and no valid code point is that long.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
# Modifier classes ("has-sidebar", "tag-cookies") describe the page rather than the element they are set on.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
# These keywords are distinctive enough to match as substrings of longer names.
_BOILERPLATE_SUBSTRING_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ar)|cookie|footer|menu|navbar|newsletter|share(?!d|h)|sidebar"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def tokenize(html: str) -> tuple[list[str], list[tuple[int, str]]]:
    """Return a page's layout tokens and its ``(slot, text)`` blocks in document order. Accepts any string.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments and hidden elements are
    dropped, missing end tags are inferred, and unmatched end tags are ignored.
    """
    tokenizer, position = _PageTokenizer(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            tokenizer.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if closing_slash:
            tokenizer.close(tag)
        elif tag not in _HIDDEN_TAG_END_PATTERNS:
            tokenizer.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _HIDDEN_TAG_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
    tokenizer.add_text(html[position:])
    tokenizer.close_down_to(1)
    return tokenizer.tokens, tokenizer.blocks


@lru_cache(maxsize=4096)
def name_words(token: str) -> frozenset[str]:
    """Return the words in the class names, id and role of an opening token."""
    names = " ".join(
        name for name in token.split(".")[1:] if not _MODIFIER_CLASS_PATTERN.match(name)
    )
    return frozenset(
        [
            *map(str.lower, _NAME_WORD_PATTERN.findall(names)),
            *_BOILERPLATE_SUBSTRING_PATTERN.findall(names.lower()),
        ]
    )


def _parse_start_tag(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's opening token, with page-specific numbers stripped, and whether the element is hidden."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if attrs.keys() <= {"href"}:
        return f"<{tag}", False
    classes = _SERIAL_NUMBER_PATTERN.sub("", attrs.get("class", ""))
    other_names = re.sub(
        r"\d", "", " ".join(attrs.get(name, "") for name in ("id", "role", "itemprop"))
    )
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return (
        ".".join([f"<{tag}", *sorted({*classes.split(), *other_names.split()})]),
        hidden,
    )


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element, with the start indices of its tokens, slots and blocks, and of its last child's tokens."""

    tag: str
    first_token: int | None
    first_slot: int
    first_block: int
    hidden: bool
    last_child: int | None = None


class _PageTokenizer:
    def __init__(self) -> None:
        self.tokens: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self._open = [_OpenElement("", None, 0, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._slots = self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += sum(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        token, hidden = (
            _parse_start_tag(tag, attributes) if attributes else (f"<{tag}", False)
        )
        if tag in _BLOCK_TAGS:
            self._close_implied_by(tag)
            self._push(tag, token, hidden)
        elif (
            hidden
            or self._open_tags[tag]
            or (name_words(token) & BOILERPLATE_KEYWORDS and not self._open_tags["pre"])
        ):
            self._push(tag, token, hidden)
        if tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.close_down_to(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag == tag
                )
            )
        elif tag in _BLOCK_TAGS or tag == "br":
            self._pieces.append(" ")
        if tag == "a" or tag in BOILERPLATE_TAGS or tag in ("li", "td"):
            self._in_link = False

    def close_down_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self._pop()

    def _close_implied_by(self, tag: str) -> None:
        current_tag = self._open[-1].tag
        if tag not in ("button", "label", "select") and (
            current_tag == "p" or (current_tag in HEADING_TAGS and tag in FLOW_TAGS)
        ):
            self.close_down_to(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            for depth in reversed(
                range(max(len(self._open) - _MAX_DEPTH, 1), len(self._open))
            ):
                if self._open[depth].tag in boundary_tags:
                    break
                if self._open[depth].tag in tags_to_close:
                    self.close_down_to(depth)
                    break

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        parent = self._open[-1]
        if text and not parent.hidden:
            is_link_block = (
                self._link_chars
                and self._link_chars
                > _LINK_DENSITY_THRESHOLD * sum(map(str.isalnum, text))
            )
            self.tokens.append(LINK if is_link_block else TEXT)
            self.blocks.append((self._slots, text))
            self._slots, parent.last_child = self._slots + 1, None
        self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, token: str, hidden: bool) -> None:
        self._end_block()
        start = len(self.tokens) if len(self._open) <= _MAX_DEPTH else None
        self._open.append(
            _OpenElement(
                tag,
                start,
                self._slots,
                len(self.blocks),
                hidden or self._open[-1].hidden,
            )
        )
        self._open_tags[tag] += 1
        if start is not None:
            self.tokens.append(token)

    def _pop(self) -> None:
        element, tokens = self._open.pop(), self.tokens
        self._open_tags[element.tag] -= 1
        start = element.first_token
        num_slots = self._slots - element.first_slot
        parent = self._open[-1]
        if start is None:
            return
        tokens.append(CLOSE)
        # Single-cell table rows are more often used for page layout than as list items.
        is_item = element.tag in ("p", "li", "dd") or (
            element.tag == "tr" and num_slots > 1
        )
        is_repeat = (
            is_item
            and parent.last_child is not None
            and tokens[parent.last_child : start] == tokens[start:]
        )
        if num_slots and not is_repeat:
            parent.last_child = start
            return
        del tokens[start:]
        self._slots -= num_slots
        self.blocks[element.first_block :] = [
            (slot - num_slots, text)
            for slot, text in self.blocks[element.first_block :]
        ]
