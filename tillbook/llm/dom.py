"""Parses an HTML page into a tree of block elements, and aligns two such trees.

The parser accepts any text and nothing here recurses, so malformed or deeply nested markup cannot cause a failure.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "li ol p pre summary table th tr ul".split()
)
UNPAIRED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset("audio button canvas object select svg video".split())
# Open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright footer gdpr header masthead menu meta modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
# Sibling containers with the same label beyond this limit are treated as a list and share one skeleton node.
DISTINCT_SIBLINGS = 8

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_PATTERN = re.compile("[a-z]+")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+$")

# Each node is (parent index, label, ordinal among siblings with that label). Parents precede their children.
Skeleton = list[tuple[int, str, int]]


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the text blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    label: str
    parent: "Element | None"
    node: int
    first: int
    end: int = 0
    names: Sequence[str] = ()
    is_furniture: bool = False
    is_article: bool = False
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_hidden: bool


class Page:
    """A parsed page, with its block ``elements`` and text ``blocks`` in document order, and its ``skeleton``."""

    def __init__(self, markup: str):
        self.elements = [Element("body", "body", None, 0, 0)]
        self.blocks: list[Block] = []
        self._nodes = {(-1, "body", 0): 0}
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes.lower())
        self._add_text(markup[position:])
        while self._stack:
            self._pop()
        self.skeleton: Skeleton = list(self._nodes)

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            self._texts.append(_unescape(text))
            self._link_chars += len(self._texts[-1]) if self._stack[-1].in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._stack[-1].element, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in UNPAIRED_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and raw_attributes.endswith("/")
        ):
            return
        while tag in BLOCK_TAGS and self._stack[-1].element.tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self._close(self._stack[-1].element.tag)

        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        _, element, in_link, is_hidden = self._stack[-1]
        is_hidden |= (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in BLOCK_TAGS:
            element = self._add_element(tag, attributes, element)
        self._stack.append(
            _OpenTag(
                tag, element, in_link or tag == "a" and "href" in attributes, is_hidden
            )
        )
        self._open[tag] += 1

    def _add_element(
        self, tag: str, attributes: dict[str, str], parent: Element
    ) -> Element:
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        label = f"{tag}.{_NUMERIC_SUFFIX_PATTERN.sub('', names[0])}" if names else tag
        ordinal = parent.children[label] = parent.children.get(label, 0) + 1
        key = (
            parent.node,
            label,
            min(ordinal, DISTINCT_SIBLINGS if tag in CONTAINER_TAGS else 1),
        )
        element = Element(
            tag,
            label,
            parent,
            self._nodes.setdefault(key, len(self._nodes)),
            len(self.blocks),
        )
        keywords = _WORD_PATTERN.findall(" ".join(names))
        element.is_furniture = (
            tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        element.names = names
        element.is_article = tag == "article" or "articlebody" in names
        self.elements.append(element)
        return element

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, element, _, _ = self._stack[-1]
        if tag in BLOCK_TAGS or not tag:
            self._end_block()
            element.end = len(self.blocks)
        self._open[tag] -= 1
        return self._stack.pop().tag


def match_trees(tree: Skeleton, other: Skeleton) -> dict[int, int]:
    """Find a maximum node mapping that preserves labels, parents and sibling order (simple tree matching; Yang, 1991)."""
    children = _index_children(tree)
    other_children = _index_children(other)
    pairs = [(0, 0)]
    for a, b in pairs:
        pairs += [
            (x, y)
            for x in children[a]
            for y in other_children[b]
            if tree[x][1] == other[y][1]
        ]

    match_sizes, child_matches = {}, {}
    for a, b in reversed(pairs):
        prev_row = [(0, ())] * (len(other_children[b]) + 1)
        for x in children[a]:
            row = prev_row[:1]
            for j, y in enumerate(other_children[b]):
                best = row[-1] if row[-1][0] > prev_row[j + 1][0] else prev_row[j + 1]
                if (size := prev_row[j][0] + match_sizes.get((x, y), 0)) > best[0]:
                    best = (size, (*prev_row[j][1], (x, y)))
                row.append(best)
            prev_row = row
        match_sizes[a, b], child_matches[a, b] = prev_row[-1][0] + 1, prev_row[-1][1]

    matched = [(0, 0)]
    for pair in matched:
        matched += child_matches[pair]
    return dict(matched)


def _index_children(tree: Skeleton) -> dict[int, list[int]]:
    children = defaultdict(list)
    for node, (parent, _, _) in enumerate(tree):
        children[parent].append(node)
    return children


def _unescape(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are replaced first, as they are invalid and can break ``html.unescape``."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
