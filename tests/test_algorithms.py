"""Test the generic operators on adversarial inputs against brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, permutations, product
from random import Random
from unittest.mock import Mock

import pytest

from tests.support.compare import (
    assert_same_rows,
    non_null_values,
    group_rows,
    collect_rows,
)
from tillbook.operators import components
from tillbook.operators.baskets import find_frequent_itemsets, count_pairs
from tillbook.operators.components import connected_components
from tillbook.operators.ranges import find_range_gaps, find_points_in_ranges
from tillbook.operators.running import assign_range_blocks, add_running_aggregates
from tillbook.operators.similarity import find_long_set_candidates, find_similar_sets

MAX_BIGINT = 2**63 - 1
BASKETS_SCHEMA = "tenant string, idvenda string, codes array<string>"


def test_running_aggregates_span_blocks_of_skewed_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(2000).selectExpr(
        "if(id % 10 = 0, id % 30, -1) AS shop", "id", "nullif(hash(id) % 9, 0) AS value"
    )
    blocked_df = assign_range_blocks(df, "shop", "id")
    assert blocked_df.filter("shop = -1").select("block").distinct().count() > 1
    expected = []
    for rows in group_rows(collect_rows(df), "shop").values():
        for index, row in enumerate(rows):
            preceding = non_null_values(rows[:index], "value")
            expected.append(
                row
                | {
                    "so_far": sum(preceding) if preceding else None,
                    "record": max(preceding, default=None),
                }
            )
    actual_df = add_running_aggregates(
        blocked_df,
        ["shop"],
        "id",
        "block",
        so_far=("sum", "value"),
        record=("max", "value"),
    )
    assert_same_rows(actual_df.drop("block"), expected)


def test_points_match_wide_nested_and_duplicate_ranges(spark):
    rng = Random(1)
    ranges = [
        tuple(sorted(rng.randrange(2**bits) for _ in range(2)))
        for bits in (3, 6, 8, 40, 63)
        for _ in range(20)
    ]
    ranges += [(0, MAX_BIGINT), (MAX_BIGINT, MAX_BIGINT), (0, 0), (0, 0)]
    points = {
        *range(70),
        *(
            bound + offset
            for bounds in ranges
            for bound in bounds
            for offset in (-1, 0, 1)
        ),
    } - {MAX_BIGINT + 1}
    expected = []
    for point in points:
        if matching_ranges := {
            bounds for bounds in ranges if bounds[0] <= point <= bounds[1]
        }:
            lows, highs = zip(*matching_ranges)
            expected.append(
                {
                    "till": 1,
                    "n": point,
                    "n_ranges": len(lows),
                    "range_start": min(lows),
                    "range_end": max(highs),
                }
            )
    actual_df = find_points_in_ranges(
        spark.createDataFrame(list(product([1, 2], points)), "till int, n bigint"),
        "n",
        spark.createDataFrame(
            [(1, *bounds) for bounds in ranges], "till int, low bigint, high bigint"
        ),
        ["till"],
    )
    assert_same_rows(actual_df, expected)


def test_range_gaps_exclude_values_covered_by_multi_block_range(spark):
    ranges = [
        (1, 1),
        (3, 900_000),
        (3, 4),
        (200_000, 200_000),
        (900_001, 900_001),
        (MAX_BIGINT, MAX_BIGINT),
    ]
    ranges_df = spark.createDataFrame(
        [(1, *bounds) for bounds in ranges], "till int, low bigint, high bigint"
    )
    assert sorted(map(tuple, find_range_gaps(ranges_df, ["till"]).collect())) == [
        (1, 2, 2),
        (1, 900_002, MAX_BIGINT - 1),
    ]


def test_connected_components_labels_path_and_star_graphs(spark):
    path_nodes = [f"c{n}" for n in Random(2).sample(range(120), 120)]
    leaves = [f"s{n}" for n in range(50)]
    edges = [
        *pairwise(path_nodes),
        *(("hub", leaf) for leaf in leaves),
        ("x", "y"),
        ("y", "x"),
        ("x", None),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    actual = [
        sorted(non_null_values(rows, "node"))
        for rows in group_rows(collect_rows(labels_df), "component").values()
    ]
    assert sorted(actual) == [sorted(path_nodes), sorted(["hub", *leaves]), ["x", "y"]]


def test_large_star_graphs_are_contracted_in_two_iterations(spark, monkeypatch):
    contraction_spy = Mock(wraps=components._contracted)
    monkeypatch.setattr(components, "_contracted", contraction_spy)
    labels_df = connected_components(
        spark.range(3, 6000).selectExpr("id AS a", "id % 3 AS b")
    )
    actual = [
        sorted(non_null_values(rows, "node"))
        for rows in group_rows(collect_rows(labels_df), "component").values()
    ]
    assert sorted(actual) == [list(range(hub, 6000, 3)) for hub in range(3)]
    assert contraction_spy.call_count == 2


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5)])
def test_similar_sets_match_brute_force_across_set_sizes(spark, threshold):
    rng = Random(3)
    vocabulary = [f"W{n}" for n in range(90)]

    def generate_word_sets():
        sizes = [*range(21)] * 8 + [*range(21, 70)]
        return sorted(
            {
                tuple(sorted(rng.sample(vocabulary[: size + 4 + size // 21 * 5], size)))
                for size in sizes
            }
        )

    left = generate_word_sets() + [tuple(sorted(["ONLY", "HERE", *vocabulary[:12]]))]
    right = generate_word_sets()
    pairs = [
        {"a": " ".join(a), "tag": tag, "similarity": len({*a} & {*b}) / len({*a, *b})}
        for a, (tag, b) in product(left, enumerate(right))
        if a and Fraction(len({*a} & {*b}), len({*a, *b})) >= threshold
    ]
    input_dfs = [
        spark.createDataFrame(
            [("t", list(words), tag) for tag, words in enumerate(word_sets)],
            "tenant string, words array<string>, tag int",
        )
        for word_sets in (left, right)
    ]
    best_pairs = [
        max(matches, key=lambda pair: pair["similarity"])
        for matches in group_rows(pairs, "a").values()
    ]
    for best_only, expected in {False: pairs, True: best_pairs}.items():
        actual_df = find_similar_sets(*input_dfs, threshold, best_only)
        assert_same_rows(
            actual_df.selectExpr("concat_ws(' ', words_a) AS a", "tag", "similarity"),
            expected,
        )


def test_long_sets_from_small_vocabulary_yield_few_candidates(spark):
    rng = Random(5)
    vocabulary = [f"W{n}" for n in range(200)]
    rows = [("t", str(n), sorted(rng.sample(vocabulary, 12)), 12) for n in range(2000)]
    sets_df = spark.createDataFrame(
        rows, "tenant string, digest string, words array<string>, size int"
    )
    assert find_long_set_candidates(sets_df, sets_df, Fraction(3, 4)).filter(
        "a != b"
    ).count() < 10 * len(rows)


def random_baskets():
    rng = Random(4)
    small_baskets = [
        (tenant, sorted(rng.sample("ABCDEFGHIJ", rng.randrange(1, 6))))
        for tenant in "aaab" * 50
    ]
    return [
        (tenant, str(n), codes)
        for n, (tenant, codes) in enumerate(
            small_baskets + [("b", list("ABCDEFK"))] * 5
        )
    ]


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_pair_counts_are_exact(spark, min_baskets):
    baskets = random_baskets()
    counts = Counter(
        (tenant, *pair)
        for tenant, _, codes in baskets
        for pair in permutations(codes, 2)
    )
    actual = count_pairs(
        spark.createDataFrame(baskets, BASKETS_SCHEMA), min_baskets
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_count_pairs_handles_large_baskets_without_row_explosion(spark):
    """Enumerating every pair in the four large baskets would produce five billion rows."""
    codes = [f"{n:05d}" for n in range(50_000)]
    baskets = [codes] * 4 + [
        codes[start : start + 2] for start in range(0, len(codes), 2)
    ]
    baskets_df = spark.createDataFrame(
        [("t", str(n), basket) for n, basket in enumerate(baskets)], BASKETS_SCHEMA
    )
    assert Counter(
        non_null_values(collect_rows(count_pairs(baskets_df, 5)), "n_baskets")
    ) == {5: len(codes)}


def test_frequent_itemsets_of_any_size_use_per_tenant_min_support(spark):
    baskets = random_baskets()
    min_support = {"a": 8, "b": 5}
    counts = Counter(
        (tenant, itemset)
        for tenant, _, codes in baskets
        for size in range(1, 8)
        for itemset in combinations(codes, size)
    )
    actual = find_frequent_itemsets(
        spark.createDataFrame(baskets, BASKETS_SCHEMA), 5, Fraction(1, 20)
    ).collect()
    expected = [
        (tenant, list(itemset), n)
        for (tenant, itemset), n in counts.items()
        if n >= min_support[tenant]
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
