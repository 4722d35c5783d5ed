"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with its host's most common DOM tree (the exemplar) by simple tree matching.
Aligned nodes whose text repeats across pages are treated as template, and those whose text varies as
content. Pages are compared only with the exemplar and with aggregates, never pairwise, so large hosts
need no special handling. Pages that mostly differ from the exemplar are split into separate layouts,
each with its own exemplar.

Ads, rotating menus and comments also vary across pages. They are distinguished from articles by
markup hints, by link density, and by falling outside the region with the most varying text.
"""

import json

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.llm.corpus import lookup, settle
from tillbook.llm.workers import MEGABYTE, MemoCache, map_texts
from tillbook.llm.wrappers import Wrapper, describe_page, assign_slots
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.unions import union_all

# Template threshold: the fraction of a slot's text that must repeat, or of its pages that must contain the same text.
CONSTANT_SHARE = 0.9
CONSTANT_TEXT_PAGES = 3
_HOST_EXPR = r"nullif(lower(regexp_extract(url, r'^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:\s]*)', 1)), '')"
_BLOCKS_TYPE = "array<struct<node: int, region: int, text_hash: bigint, chars: bigint, link_chars: bigint>>"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row, inducing wrappers from ``pages`` if none are given.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines in page order. Markup is parsed in full regardless of length or depth.
    Null or empty markup yields empty text. A page that has no host, or is the only page on its host, is
    extracted from its markup alone. Ties between regions go to the first. Duplicate rows and rows with
    null ids are all processed, and other columns are ignored.
    """
    parsed_pages = _parse_pages(pages)
    if wrappers is None:
        shapes, wrappers = _align_and_induce_wrappers(parsed_pages)
        wrappers = settle(wrappers)
    else:
        known_exemplars = settle(
            wrappers.filter("exemplar IS NOT NULL").select(
                "host", "layout", "exemplar", "n_pages"
            )
        )
        shapes, _ = _align_shapes(parsed_pages, known_exemplars)

    # Attach only the slots of each page's own tree, so row size does not grow with the size of the host.
    shape_slots = shapes.selectExpr("shape", "layout", "explode(slots) AS slot").join(
        lookup(wrappers), ["layout", "slot"]
    )
    slot_aggs = aliased_columns(
        fillings="sort_array(collect_list(filling))",
        regions="sort_array(collect_list(region))",
    )
    wrapper = aliased_columns(wrapper="to_json(struct(slots, fillings, regions))")
    shape_wrappers = settle(
        shape_slots.groupBy("shape")
        .agg(*slot_aggs)
        .join(shapes, "shape")
        .select("shape", *wrapper)
    )
    hashed_pages = repartition_if_small(
        pages.select(
            "page_id",
            "url",
            "html",
            *aliased_columns(page_hash=f"xxhash64({_HOST_EXPR}, html)"),
        )
    )
    pages_with_shape = hashed_pages.join(
        lookup(settle(parsed_pages.select("page_hash", "shape").distinct())),
        "page_hash",
        "left",
    )
    joined = pages_with_shape.join(lookup(shape_wrappers), "shape", "left").drop(
        "page_hash", "shape"
    )
    extracted = map_texts(joined, ["html", "wrapper"], _Extractor(), "text string")
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a wrapper for each ``layout`` of a ``host`` with at least two distinct pages.

    Each layout has one row with its ``exemplar`` tree. Each ``slot`` found in at least two of its pages
    has a row with its ``filling`` or ``region`` statistics.

    All pages are used, but they are deduplicated first so that a widely copied article is not mistaken for template.
    """
    return _align_and_induce_wrappers(_parse_pages(pages))[1]


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the pages that have a host. Pages with the same host and skeleton share a ``shape``."""
    pages_with_host = repartition_if_small(
        pages.select("html", *aliased_columns(host=_HOST_EXPR)).filter(
            "host IS NOT NULL"
        )
    )
    pages_with_host = pages_with_host.select(
        "*", *aliased_columns(page_hash="xxhash64(host, html)")
    )
    parsed_pages = map_texts(
        pages_with_host,
        ["html"],
        describe_page,
        f"skeleton string, content_hash bigint, blocks {_BLOCKS_TYPE}",
    )
    return settle(
        parsed_pages.select("*", *aliased_columns(shape="xxhash64(host, skeleton)"))
    )


def _align_and_induce_wrappers(parsed_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the aligned shapes and the wrappers induced from them."""
    shapes, exemplars = _align_shapes(parsed_pages)
    distinct_pages = parsed_pages.groupBy("host", "content_hash").agg(
        *aliased_columns(page="min(struct(shape, blocks))")
    )
    slot_stats = settle(
        _compute_slot_statistics(
            distinct_pages.select("host", "page.*").join(lookup(shapes), "shape")
        )
    )

    key_cols = ("host", "layout", "slot")
    filling_expr = "struct(slot, varying_chars, repeated_chars, link_share, is_constant, constant_texts)"
    region_expr = """struct(slot, max(n_pages) AS n_pages,
        sum(varying_chars) AS varying_chars, sum(repeated_chars) AS repeated_chars)"""
    by_region = (
        slot_stats.filter("region IS NOT NULL")
        .drop("slot")
        .withColumnRenamed("region", "slot")
        .groupBy(*key_cols)
    )
    wrappers = exemplars
    for stats_df in (
        slot_stats.select(*key_cols, *aliased_columns(filling=filling_expr)),
        by_region.agg(*aliased_columns(region=region_expr)),
    ):
        wrappers = wrappers.unionByName(stats_df, allowMissingColumns=True)
    return shapes, wrappers


def _align_shapes(
    parsed_pages: DataFrame, known_exemplars: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the ``layout`` and ``slots`` of each shape, and the exemplar of each layout.

    Exemplars are selected from the shapes unless ``known_exemplars`` is given.

    Each host starts as a single layout. Shapes that differ from the exemplar are reassigned to new layouts, grouped
    by their most common slot missing from the exemplar, provided the group has enough pages to detect constant text.
    An exemplar is never reassigned, so the loop terminates.
    """
    page_counts = (
        parsed_pages.groupBy("host", "content_hash")
        .agg(*aliased_columns(shape="min(shape)"))
        .groupBy("shape")
        .count()
    )
    shapes = (
        parsed_pages.select("host", "shape", "skeleton")
        .distinct()
        .join(page_counts, "shape", "left")
    )
    shapes = settle(shapes.fillna({"count": 0}))
    pending = shapes.select("*", *aliased_columns(layout="xxhash64(host)"))
    assigned_dfs = []
    exemplar_dfs = []
    exemplar_aggs = aliased_columns(
        exemplar="max(struct(count, skeleton)).skeleton", n_pages="sum(count)"
    )
    while True:
        if known_exemplars is None:
            exemplar_dfs.append(
                settle(
                    pending.groupBy("host", "layout")
                    .agg(*exemplar_aggs)
                    .filter("n_pages > 1")
                )
            )
        with_exemplar = (
            repartition_if_small(pending)
            .drop("host")
            .join(
                lookup(
                    exemplar_dfs[-1] if known_exemplars is None else known_exemplars
                ),
                "layout",
            )
        )
        output_schema = "slots array<bigint>, lacking array<bigint>"
        aligned = settle(
            map_texts(with_exemplar, ["skeleton", "exemplar"], _align, output_schema)
        )
        reassignments = settle(_moves(aligned, known_exemplars))
        assigned_dfs.append(
            aligned.join(lookup(reassignments), "shape", "left_anti").select(
                "shape", "layout", "slots"
            )
        )
        if reassignments.isEmpty():
            return union_all(assigned_dfs), union_all(exemplar_dfs or [known_exemplars])
        pending = shapes.join(lookup(reassignments), "shape")


def _moves(aligned: DataFrame, known_exemplars: DataFrame | None) -> DataFrame:
    """Return the new ``layout`` of each ``shape`` that should be reassigned."""

    def get_layout_sizes(shapes: DataFrame) -> DataFrame:
        return (
            shapes.groupBy("layout").agg(*aliased_columns(n_pages="sum(count)"))
            if known_exemplars is None
            else known_exemplars
        )

    candidates = aligned.selectExpr(
        "shape",
        "count",
        "explode(transform(lacking, it -> xxhash64(layout, it))) AS layout",
    )
    largest_layout_agg = aliased_columns(layout="max(struct(n_pages, layout)).layout")
    selected = (
        candidates.join(get_layout_sizes(candidates), "layout")
        .groupBy("shape", "count")
        .agg(*largest_layout_agg)
    )
    return selected.join(
        get_layout_sizes(selected).filter(f"n_pages >= {CONSTANT_TEXT_PAGES}"), "layout"
    ).select("shape", "layout")


def _compute_slot_statistics(aligned: DataFrame) -> DataFrame:
    # Blocks are sorted, so flagging the first block of each slot and of each text counts a page only once.
    opens_slot_expr = "NOT block.node <=> get(blocks, i - 1).node"
    flagged_blocks_expr = f"""transform(blocks, (block, i) -> named_struct(
        'slot', slots[block.node], 'region', slots[block.region], 'text_hash', block.text_hash,
        'chars', block.chars, 'link_chars', block.link_chars, 'opens_slot', {opens_slot_expr},
        'opens_text', {opens_slot_expr} OR block.text_hash != get(blocks, i - 1).text_hash))"""
    text_aggs = aliased_columns(
        region="min(region)", chars="sum(chars)", link_chars="sum(link_chars)"
    )
    text_stats = settle(
        aligned.select(
            "host", "layout", "slots", *aliased_columns(blocks="sort_array(blocks)")
        )
        .selectExpr("host", "layout", f"inline({flagged_blocks_expr})")
        .groupBy("host", "layout", "slot", "text_hash")
        .agg(
            *text_aggs,
            *aliased_columns(
                text_pages="count_if(opens_text)", slot_pages="count_if(opens_slot)"
            ),
        )
    )
    slot_stats = settle(
        text_stats.groupBy("host", "layout", "slot")
        .agg(
            *aliased_columns(
                region="min(region)",
                n_pages="sum(slot_pages)",
                varying_chars="sum(if(text_pages = 1, chars - link_chars, 0))",
                repeated_chars="sum(if(text_pages > 1, chars - link_chars, 0))",
                link_share="sum(link_chars) / sum(chars)",
                is_constant=f"sum(if(text_pages > 1, chars, 0)) >= {CONSTANT_SHARE} * sum(chars)",
            )
        )
        .filter("n_pages > 1")
    )
    constant_texts = (
        text_stats.filter(f"text_pages >= {CONSTANT_TEXT_PAGES}")
        .join(lookup(slot_stats), ["host", "layout", "slot"])
        .filter(f"text_pages >= {CONSTANT_SHARE} * n_pages")
        .groupBy("layout", "slot")
        .agg(*aliased_columns(constant_texts="sort_array(collect_list(text_hash))"))
    )
    return slot_stats.join(constant_texts, ["layout", "slot"], "left")


def _align(skeleton: bytes, exemplar: bytes) -> tuple[list[int], list[int]]:
    """Return the skeleton's slots, plus those missing from the exemplar if at least half are missing."""
    exemplar_nodes = json.loads(exemplar)
    slots = assign_slots(json.loads(skeleton), exemplar_nodes)
    unmatched_slots = [slot for slot in slots if slot >= len(exemplar_nodes)]
    return slots, unmatched_slots if 2 * len(unmatched_slots) >= len(slots) else []


class _Extractor:
    def __init__(self):
        self._wrappers = MemoCache(Wrapper, MEGABYTE)

    def __call__(self, markup: bytes, wrapper: bytes) -> tuple[str]:
        return (self._wrappers[wrapper].main_text(markup),)
