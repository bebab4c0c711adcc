"""Wrapper induction: infer a site's template, as a union-free regular expression, from its pages' token streams.

The wrapper is initialised from the shortest stream and aligned with each remaining stream. A tag mismatch generalises
it to a repeating group if the page repeats the terms just matched, and otherwise to an optional part on one side.
A text mismatch indicates a data slot, while text that always matches is fixed template text
(Crescenzi, Mecca and Merialdo, "Towards Automatic Data Extraction from Large Web Sites", 2001).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from ledgermart.llm.html_tokens import CLOSE, FLOW_TAGS

# Maximum lookbehind for a repeating group and maximum lookahead for the end of an optional part. A node with no match
# within these limits is inserted as optional, so the wrapper still matches the page.
_LONGEST_GROUP, _LONGEST_SKIP = 8, 64


@dataclass(eq=False)
class Term:
    """An element or text term in a wrapper. Adjacent terms with the same ``group`` repeat as a unit.

    A text term tracks its ``uses`` and ``chars`` counts, up to two hashes of the ``texts`` it matched, and up to two
    hashes of the ``stories`` whose pages contained them. An element term counts the ``chars`` directly inside it.
    """

    token: str
    optional: bool = False
    group: object | None = None
    body: list[Term] = field(default_factory=list)
    outline: set[tuple[str, str]] = field(default_factory=set)
    uses: int = 0
    chars: int = 0
    texts: set[int] = field(default_factory=set)
    stories: set[int] = field(default_factory=set)
    is_fixed: bool = False


@dataclass(eq=False)
class Node:
    """An element or text node of a page, with the text ``slots`` it spans and the ``term`` that matched it.

    ``outline`` holds a (parent element token, text token) pair for each descendant text node.
    """

    token: str
    parent: Node | None
    slots: range
    children: list[Node] = field(default_factory=list)
    outline: set[tuple[str, str]] = field(default_factory=set)
    term: Term | None = None

    @classmethod
    def parse(cls, tokens: Iterable[str]) -> Node:
        """Parse a token stream into a tree and return a synthetic root node that represents the page."""
        node, slot = cls("<body", None, range(0)), 0
        for token in tokens:
            if token == CLOSE:
                node.slots = range(node.slots.start, slot)
                node.parent.outline |= node.outline
                node = node.parent
                continue
            child = cls(token, node, range(slot, slot + 1))
            node.children.append(child)
            if child.is_text:
                node.outline.add((node.token, token))
                slot += 1
            else:
                node = child
        node.slots = range(slot)
        return node

    @property
    def is_text(self) -> bool:
        """Whether this is a text node rather than an element."""
        return self.token[0] == "#"

    @property
    def tag(self) -> str:
        """The element's tag name, or an empty string for a text node."""
        return "" if self.is_text else self.token[1:].partition(".")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def lineage(self) -> Iterator[Node]:
        """Yield this node and its ancestors, innermost first."""
        node = self
        while node:
            yield node
            node = node.parent


def infer_wrapper(pages: Sequence[Node]) -> Term:
    """Infer a wrapper that matches all pages, setting each node's ``term`` to the term that matched it."""
    wrapper = Term("<body")
    pages = sorted(pages, key=lambda page: len(page.slots))
    for allow_collapse in (True, False):
        for page in pages:
            _align(wrapper, page, allow_collapse)
    return wrapper


def format_terms(terms: Sequence[Term]) -> str:
    """Format terms in regular expression notation, with ``#fixed`` for fixed template text."""

    def format_term(term: Term) -> str:
        tokens = (
            f"{term.token} {format_terms(term.body)} {CLOSE}"
            if term.body
            else term.token
        )
        tokens = "#fixed" if term.is_fixed else tokens
        return f"( {tokens} )?" if term.optional else tokens

    runs = (
        (group, " ".join(map(format_term, run)))
        for group, run in groupby(terms, lambda term: term.group)
    )
    return " ".join(f"( {run} )+" if group else run for group, run in runs)


def alike(one: Term | Node, other: Term | Node) -> bool:
    """Return whether two terms or nodes can be the same template part. Anonymous containers need overlapping outlines."""
    if one.token != other.token:
        return False
    is_anonymous = (
        one.token[0] == "<"
        and "." not in one.token
        and one.token[1:] not in FLOW_TAGS - {"ul", "ol"}
    )
    return not is_anonymous or not one.outline.isdisjoint(other.outline)


def _align(term: Term, node: Node, allow_collapse: bool) -> None:
    """Generalise a term in place until it matches the node."""
    node.term = term
    term.outline |= node.outline
    terms, pos, is_first = term.body, 0, not term.body
    for index, child in enumerate(node.children):
        if is_first:
            terms.append(Term(child.token))
        else:
            pos = _resolve_mismatch(
                terms,
                pos,
                node.children[index : index + _LONGEST_GROUP],
                allow_collapse,
            )
        _align(terms[pos], child, allow_collapse)
        pos += 1
    _make_optional(terms[pos:])


def _resolve_mismatch(
    terms: list[Term], pos: int, lookahead: list[Node], allow_collapse: bool
) -> int:
    """Generalise ``terms`` so the next node can follow the term before ``pos``, and return its matching term's index."""
    node = lookahead[0]
    match_pos = next(
        (
            i
            for i in range(pos, min(pos + _LONGEST_SKIP, len(terms)))
            if alike(terms[i], node)
        ),
        None,
    )
    skipped = (
        [term for term in terms[pos:match_pos] if not term.optional]
        if match_pos is not None
        else None
    )
    if skipped == []:
        return match_pos
    for start in reversed(range(max(pos - _LONGEST_GROUP, 0), pos)):
        if (
            alike(terms[start], node)
            and _is_repetition(terms[start:pos], lookahead)
            and not _in_long_group(terms, start, pos)
        ):
            return _make_repeating(terms, start, pos, allow_collapse)
    if skipped and not any(
        alike(term, later_node) for term in skipped for later_node in lookahead[1:]
    ):
        _make_optional(skipped)
        return match_pos
    is_inside_group = 0 < pos < len(terms) and terms[pos - 1].group is terms[pos].group
    terms.insert(
        pos,
        Term(
            node.token,
            optional=True,
            group=terms[pos].group if is_inside_group else None,
        ),
    )
    return pos


def _is_repetition(candidate_terms: list[Term], lookahead: list[Node]) -> bool:
    """Return whether the terms already belong to one group or are repeated by the lookahead nodes."""
    if (
        candidate_terms[0].group
        and candidate_terms[0].group is candidate_terms[-1].group
    ):
        return True
    match_count = 0
    for term in candidate_terms:
        if match_count < len(lookahead) and alike(term, lookahead[match_count]):
            match_count += 1
        elif not term.optional:
            return False
    return True


def _in_long_group(terms: list[Term], start: int, end: int) -> bool:
    """Return whether either end of the range is in a group too long to extend, which would take quadratic time."""
    probes = (start, start - _LONGEST_SKIP), (end - 1, end - 1 + _LONGEST_SKIP)
    return any(
        terms[i].group and 0 <= j < len(terms) and terms[j].group is terms[i].group
        for i, j in probes
    )


def _make_repeating(
    terms: list[Term], start: int, end: int, allow_collapse: bool
) -> int:
    """Make ``terms[start:end]`` part of a repeating group and return the new index of the term at ``start``."""
    low, high = start, end
    while low and terms[low].group and terms[low - 1].group is terms[low].group:
        low -= 1
    while (
        high < len(terms)
        and terms[high].group
        and terms[high].group is terms[high - 1].group
    ):
        high += 1
    members, group = terms[low:high], object()
    merges_groups = len({term.group for term in members}) > 1
    _make_optional(members if merges_groups else terms[low:start] + terms[end:high])
    for term in members:
        term.group = group
    # Matching literal terms just before the group are earlier repetitions, so collapse them into it.
    while (
        allow_collapse
        and low >= len(members)
        and all(map(alike, terms[low - len(members) : low], members))
    ):
        del terms[low - len(members) : low]
        low = low - len(members)
        start = start - len(members)
    return start


def _make_optional(terms: Iterable[Term]) -> None:
    for term in terms:
        term.optional = True
