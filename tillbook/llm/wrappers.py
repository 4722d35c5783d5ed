"""Extract page features for per-host wrapper induction, and apply wrappers to extract main text.

A slot is a node in a layout's exemplar tree, or a path below such a node for elements that only some pages have.
A region is a container whose paragraphs are scored together.
"""

import json
from collections import Counter
from itertools import accumulate

import xxhash

from tillbook.llm.dom import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    Block,
    Element,
    Page,
    Skeleton,
    match_trees,
)

LINK_LIST_SHARE = 0.8
# Region score multiplier, applied once if it is marked up as an article and once if it contains the headline.
DECLARED_WEIGHT = 4
PROSE_LABELS = frozenset("p h1 h2 h3 h4 h5 h6".split())


class PageOutline:
    """A parsed page that records each element's region and whether it is inside boilerplate markup."""

    def __init__(self, markup: bytes):
        self.page = page = Page(markup.decode(errors="replace").removeprefix("﻿"))
        self.titled = {
            element for element in page.elements if element.tag in ("h1", "main")
        }
        for element in reversed(page.elements):
            if element in self.titled:
                self.titled.add(element.parent)

        # Treat matching sibling containers with one text block each as paragraphs.
        single_block_counts = Counter(
            _get_sibling_key(element)
            for element in page.elements
            if _is_single_block_container(element)
        )
        self.regions = {page.elements[0]: page.elements[0]}
        for element in page.elements[1:]:
            parent_region = self.regions[element.parent]
            is_paragraph = (
                _is_single_block_container(element)
                and single_block_counts[_get_sibling_key(element)] > 1
            )
            starts_region = (
                element.is_article
                or element.tag in CONTAINER_TAGS
                and not parent_region.is_article
                and not is_paragraph
            )
            self.regions[element] = element if starts_region else parent_region

        # A form, or an element with a class such as "with-sidebar", is a layout container rather than
        # boilerplate if it contains the headline and most of the other text.
        layout_containers = {
            element
            for element in self.titled
            if element and element.tag not in BOILERPLATE_TAGS - {"form"}
        }
        known_boilerplate = self._furniture(layout_containers)
        char_offsets = [
            0,
            *accumulate(
                len(block.text) * (block.element not in known_boilerplate)
                for block in page.blocks
            ),
        ]
        self.furniture = self._furniture(
            {
                element
                for element in layout_containers
                if 2 * (char_offsets[element.end] - char_offsets[element.first])
                > char_offsets[-1]
            }
        )

    def _furniture(self, layout_containers: set[Element]) -> set[Element]:
        boilerplate = set()
        for element in self.page.elements:
            if (
                element.parent in boilerplate
                or element.is_furniture
                and element not in layout_containers
            ):
                boilerplate.add(element)
        return boilerplate


def describe_page(markup: bytes) -> tuple[str, int, list[tuple]]:
    """Return a page's skeleton as JSON, a content hash for deduplication, and per-block metadata without the text."""
    outline = PageOutline(markup)
    blocks, content_hashes = [], []
    for element, text, link_chars in outline.page.blocks:
        is_boilerplate = element in outline.furniture
        region = None if is_boilerplate else outline.regions[element].node
        blocks.append((element.node, region, _hash(text), len(text), link_chars))
        content_hashes += [] if is_boilerplate else [blocks[-1][2]]
    return json.dumps(outline.page.skeleton), _hash(str(content_hashes)), blocks


def assign_slots(skeleton: Skeleton, exemplar: Skeleton) -> list[int]:
    """Return the slot ID of each node in a page's skeleton."""
    matched = match_trees(skeleton, exemplar)
    slots = []
    for node, (parent, label, ordinal) in enumerate(skeleton):
        slots.append(
            matched[node]
            if node in matched
            else _hash(f"{slots[parent]}/{label}/{ordinal}")
        )
    return slots


class Wrapper:
    """One skeleton's slots and their statistics, loaded from JSON. An empty wrapper uses only single-page heuristics."""

    def __init__(self, wrapper_json: bytes):
        fields = json.loads(wrapper_json or "{}")
        self._node_slots = fields.get("slots")
        self._slots = {slot["slot"]: slot for slot in fields.get("fillings", [])}
        self._varying, self._repeated, self._pages = (
            Counter(
                {region["slot"]: region[name] for region in fields.get("regions", [])}
            )
            for name in ("varying_chars", "repeated_chars", "n_pages")
        )

    def main_text(self, markup: bytes) -> str:
        """Extract non-template text from the headline to the end of the region with the most varying text."""
        outline = PageOutline(markup)
        blocks = outline.page.blocks
        slots = self._node_slots or assign_slots(outline.page.skeleton, [])
        body = self._body(outline, slots)
        if body is None:
            return ""
        start, end = _get_block_range(body, outline)

        # If even the body is mostly repeated text, the pages are duplicates and no template can be inferred.
        has_template = (
            self._varying[slots[body.node]] > self._repeated[slots[body.node]]
        )
        headline_index = self._headline(outline, slots, body, start, end)
        return "\n".join(
            block.text
            for index, block in enumerate(blocks[:end])
            if index == headline_index
            or index >= min(start, headline_index)
            and block.element not in outline.furniture
            and not _is_link_list(block, self._slots.get(slots[block.element.node]))
            and not (
                has_template
                and _is_template(block, self._slots.get(slots[block.element.node]))
            )
        )

    def _body(self, outline: PageOutline, slots: list[int]) -> Element | None:
        """Return the top-scoring region. Known regions are scored by their layout average, even if empty on this page."""
        region_chars = Counter()
        for element, text, link_chars in outline.page.blocks:
            if element not in outline.furniture:
                region_chars[outline.regions[element]] += len(text) - link_chars

        def score_region(region: Element) -> tuple[float, int]:
            slot = slots[region.node]
            chars = (
                self._varying[slot] / self._pages[slot]
                if self._pages[slot]
                else region_chars[region]
            )
            n_markup_hints = region.is_article + (
                region in outline.titled and region.parent is not None
            )
            return chars * DECLARED_WEIGHT**n_markup_hints, region_chars[region]

        regions = [
            region
            for region in dict.fromkeys(outline.regions.values())
            if region not in outline.furniture
        ]
        return max(
            (
                region
                for region in regions
                if region in region_chars or self._pages[slots[region.node]]
            ),
            key=score_region,
            default=None,
        )

    def _headline(
        self,
        outline: PageOutline,
        slots: list[int],
        body: Element,
        start: int,
        end: int,
    ) -> int:
        """Return the block index of the body's first ``h1``, else the last varying ``h1`` before it, else ``end``."""
        headline_index = end
        for index, (element, _, _) in enumerate(outline.page.blocks[:end]):
            if element.tag == "h1":
                slot_stats = self._slots.get(slots[element.node])
                is_varying = (
                    not slot_stats["is_constant"]
                    if slot_stats
                    else element not in outline.furniture
                )
                if index >= start and (is_varying or body.is_article):
                    return index
                headline_index = index if is_varying else headline_index
        return headline_index


def _get_block_range(body: Element, outline: PageOutline) -> tuple[int, int]:
    """Return a region's block range, extended to matching siblings if they are sections of the same article."""
    if body.is_article or not (body.names or body.tag == "section"):
        return body.first, body.end
    sections = [
        element
        for element in outline.page.elements
        if _get_sibling_key(element) == _get_sibling_key(body)
    ]
    return sections[0].first, sections[-1].end


def _get_sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, *element.names


def _is_single_block_container(element: Element) -> bool:
    return (
        element.tag in CONTAINER_TAGS
        and not element.children
        and element.end - element.first == 1
    )


def _is_link_list(block: Block, slot_stats: dict | None) -> bool:
    link_density = (
        slot_stats["link_share"] if slot_stats else block.link_chars / len(block.text)
    )
    return link_density >= LINK_LIST_SHARE and block.element.label not in PROSE_LABELS


def _is_template(block: Block, slot_stats: dict | None) -> bool:
    """Check whether the block's slot is constant, rotates through repeated texts (e.g. ads), or always includes this text."""
    if not slot_stats:
        return False
    is_rotating = (
        block.element.tag in CONTAINER_TAGS
        and slot_stats["repeated_chars"] > slot_stats["varying_chars"]
    )
    return (
        slot_stats["is_constant"]
        or is_rotating
        or _hash(block.text) in slot_stats.get("constant_texts", ())
    )


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1
