"""Exact co-occurrence counts and frequent itemset mining. A basket is the set of product codes in one sale."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.functions.subsets import apply_mask, subset_masks
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.unions import union_all
from tillbook.storage.scratch import stage

SMALL_BASKET_SIZE = 16
SUBSETS_PER_CODE = 8


def build_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per sale, with its sorted distinct ``codes`` and latest line date as ``last_date``."""
    basket_aggs = aliased_columns(
        codes="sort_array(collect_set(codproduto))", last_date="max(data)"
    )
    return lines.groupBy("tenant", "idvenda").agg(*basket_aggs)


def count_codes(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each ``code`` per tenant, as ``n_baskets``."""
    return (
        _members(baskets)
        .groupBy("tenant", "code")
        .agg(*aliased_columns(n_baskets="count(*)"))
    )


def count_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Count (``code``, ``partner``) pairs that co-occur in at least ``min_baskets`` baskets, in both directions.

    Pair generation is quadratic in basket size, so three lossless optimisations are applied first.
    Infrequent codes are pruned. Identical baskets are deduplicated and weighted by their count. Each tenant's
    ``min_baskets - 1`` largest baskets are excluded from pair generation: any qualifying pair also occurs
    in another basket, and their contribution to its count is recovered from a bitmask per code.
    ``baskets`` is read several times, so callers should stage it first.
    """
    frequent_codes = count_codes(baskets).filter(f"n_baskets >= {min_baskets:d}")
    pruned_baskets = (
        _members(baskets.filter("array_size(codes) > 1"))
        .join(frequent_codes, ["tenant", "code"], "left_semi")
        .groupBy("tenant", "idvenda")
        .agg(*aliased_columns(codes="sort_array(collect_list(code))"))
    )
    size_rank_expr = "row_number() OVER (PARTITION BY tenant ORDER BY array_size(codes) DESC, idvenda)"
    largest_baskets = baskets.selectExpr("*", f"{size_rank_expr} AS place").filter(
        f"place < {min(min_baskets, 64):d}"
    )
    masks = (
        _members(largest_baskets)
        .groupBy("tenant", "code")
        .agg(*aliased_columns(mask="bit_or(shiftleft(1L, place))"))
    )
    pair_counts = (
        repartition_if_small(
            _count_identical_baskets(
                pruned_baskets.join(largest_baskets, ["tenant", "idvenda"], "left_anti")
            )
        )
        .selectExpr("*", "posexplode(codes) AS (index, code)")
        .selectExpr(
            "tenant", "code", "weight", "explode(slice(codes, 1, index)) AS partner"
        )
        .groupBy("tenant", "code", "partner")
        .agg(*aliased_columns(n_paired="sum(weight)"))
        .join(masks, ["tenant", "code"], "left")
        .join(
            masks.toDF("tenant", "partner", "partner_mask"),
            ["tenant", "partner"],
            "left",
        )
        .selectExpr(
            "*", "n_paired + coalesce(bit_count(mask & partner_mask), 0) AS n_baskets"
        )
        .filter(f"n_baskets >= {min_baskets:d}")
    )
    return pair_counts.selectExpr(
        "tenant",
        "stack(2, code, partner, partner, code) AS (code, partner)",
        "n_baskets",
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find all itemsets (sorted ``codes``) in at least ``min_baskets`` and a ``min_support`` fraction of a tenant's baskets.

    Each pass extends the itemsets by one code, for all tenants at once with per-tenant thresholds. A row
    represents the baskets containing a frequent ``prefix`` and keeps only the codes that can still
    extend it, so no candidate with an infrequent prefix or sibling is generated. Once few codes remain
    in every row, a final pass counts all their subsets.
    """
    numerator, denominator = min_support.as_integer_ratio()
    threshold_expr = f"greatest({min_baskets:d}, (sum(weight) * {numerator} + {denominator - 1}) div {denominator})"
    weighted_baskets = stage(_count_identical_baskets(baskets))
    thresholds = weighted_baskets.groupBy("tenant").agg(
        *aliased_columns(needed=threshold_expr)
    )
    projected_baskets = weighted_baskets.join(thresholds, "tenant").selectExpr(
        "*", "CAST(array() AS array<string>) AS prefix"
    )

    itemset_dfs = []
    while not itemset_dfs or not _should_enumerate_subsets(projected_baskets):
        itemset_dfs.append(
            stage(_filter_by_support(_members(projected_baskets), "array(code)"))
        )
        projected_baskets = stage(_extend_prefixes(projected_baskets, itemset_dfs[-1]))
    subsets = repartition_if_small(projected_baskets).selectExpr(
        "*", f"explode({subset_masks('array_size(codes)')}) AS mask"
    )
    itemset_dfs.append(
        _filter_by_support(
            subsets, f"array_compact({apply_mask('codes', 'mask', SMALL_BASKET_SIZE)})"
        )
    )
    return union_all(itemset_dfs).selectExpr(
        "tenant", "concat(prefix, extension) AS codes", "n_baskets"
    )


def _filter_by_support(candidates: DataFrame, extension_expr: str) -> DataFrame:
    groups = candidates.groupBy(
        "tenant", "needed", "prefix", *aliased_columns(extension=extension_expr)
    )
    return groups.agg(*aliased_columns(n_baskets="sum(weight)")).filter(
        "n_baskets >= needed"
    )


def _should_enumerate_subsets(projected_baskets: DataFrame) -> bool:
    """Check whether enumerating all subsets of the remaining codes is cheaper than a few more passes."""
    has_few_subsets = (
        f"sum(pow(2, array_size(codes))) <= {SUBSETS_PER_CODE} * sum(array_size(codes))"
    )
    return projected_baskets.selectExpr(
        f"count(*) = 0 OR max(array_size(codes)) <= {SMALL_BASKET_SIZE} AND {has_few_subsets}"
    ).first()[0]


def _extend_prefixes(
    projected_baskets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Extend the prefix with each frequent code, keeping the frequent codes that follow it.

    The number of frequent extensions per prefix is at most the mean basket size divided by ``min_support``.
    """
    extensions = frequent_itemsets.groupBy("tenant", "prefix").agg(
        *aliased_columns(extensions="collect_list(extension[0])")
    )
    extended_cols = aliased_columns(
        prefix="array_append(prefix, code)",
        codes="slice(kept, index + 2, array_size(kept))",
    )
    return (
        repartition_if_small(projected_baskets)
        .join(extensions, ["tenant", "prefix"])
        .selectExpr(
            "tenant",
            "needed",
            "prefix",
            "weight",
            "array_intersect(codes, extensions) AS kept",
        )
        .selectExpr("*", "posexplode(kept) AS (index, code)")
        .filter("index + 1 < array_size(kept)")
        .groupBy("tenant", "needed", *extended_cols)
        .agg(*aliased_columns(weight="sum(weight)"))
    )


def _members(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("*", "explode(codes) AS code")


def _count_identical_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("tenant", "codes").agg(*aliased_columns(weight="count(*)"))
