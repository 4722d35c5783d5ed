from itertools import combinations

import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    measure_peak_memory_mb,
    generate_text,
    assert_rows_equal,
    replace_words,
)
from tillbook.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps

BENCHMARK_ITEMS = [
    (1, generate_text(1, 13)),
    (2, generate_text(2, 40)),
    (3, generate_text(3, 8)),
    (4, generate_text(4, 5)),
    (5, None),
    (6, ""),
    (None, generate_text(7)),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, items, "item_id bigint, text string")


def brute_force_overlap(
    doc_text: str | None, item_text: str | None
) -> tuple[int, int] | None:
    """Try every alignment and return the first and last word index across windows with enough matching words, or None."""
    doc_words, item_words = (
        regex.findall(r"\w+", (text or "").lower()) for text in (doc_text, item_text)
    )
    min_matches = min(len(item_words) - (len(item_words) >= 7), 11)
    hits = []
    for offset in (
        range(-len(item_words), len(doc_words))
        if item_words and len(set(doc_words) & set(item_words)) >= min(min_matches, 7)
        else ()
    ):
        match_positions = [
            pos
            for pos, word in enumerate(item_words, offset)
            if 0 <= pos < len(doc_words) and doc_words[pos] == word
        ]
        spans = zip(match_positions, match_positions[min_matches - 1 :])
        hits += [
            pos for first, last in spans if last - first < 13 for pos in (first, last)
        ]
    return (min(hits), max(hits)) if hits else None


@pytest.mark.parametrize("bitmap_bits", [64, 1 << 20])
def test_overlaps_match_brute_force_for_all_substitution_positions(spark, bitmap_bits):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n % 4)} {replace_words(BENCHMARK_ITEMS[0][1], *positions)}",
        )
        for n, positions in enumerate(substitutions)
    ]
    rows += [
        (
            500,
            f"{generate_text(500)} {BENCHMARK_ITEMS[1][1].upper().replace(' ', ',\n ')} {generate_text(501)}",
        ),
        (501, " ".join(BENCHMARK_ITEMS[1][1].split()[10:20])),
        (502, f"{BENCHMARK_ITEMS[2][1]} {generate_text(502)} {BENCHMARK_ITEMS[3][1]}"),
        (503, f"{generate_text(503, 20_000)} {BENCHMARK_ITEMS[6][1]}"),
        *[(None, BENCHMARK_ITEMS[1][1])] * 2,
        *EDGE_CASE_ROWS,
    ]
    expected = {
        (doc_id, item_id, *span)
        for doc_id, text in rows
        for item_id, item_text in BENCHMARK_ITEMS
        if (span := brute_force_overlap(text, item_text))
    }
    result_df = find_overlaps(
        documents(spark, rows), create_benchmark_df(spark), bitmap_bits=bitmap_bits
    )
    assert_rows_equal(result_df.drop("text_hash"), expected)
    assert {row[0] for row in expected} == {*range(1 + 13 + 78), 500, 502, 503, None}


def test_shared_passage_without_spaces_matches_every_item(spark):
    passage = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    benchmark_df = create_benchmark_df(spark, [(9, passage), (8, passage)])
    result_df = find_overlaps(
        documents(spark, [(1, f"寒来{passage}暑往")]), benchmark_df
    )
    assert_rows_equal(result_df.drop("text_hash"), [(1, 8, 2, 17), (1, 9, 2, 17)])


def test_excerpt_of_shared_passage_matches_every_item(spark):
    passage = generate_text(20, 80)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (n, f"{generate_text(n, n)} {passage} {generate_text(30 + n)}")
            for n in (1, 2, 3)
        ],
    )
    result_df = find_overlaps(
        documents(spark, [(1, " ".join(passage.split()[30:45]))]), benchmark_df
    )
    assert_rows_equal(result_df.drop("text_hash"), [(1, n, 0, 14) for n in (1, 2, 3)])


def test_substitution_limit_for_short_items_depends_on_length(spark):
    items = [
        (size, " ".join(f"w{size}x{pos}" for pos in range(size)))
        for size in range(1, 13)
    ]
    cases = [
        (size, text, positions)
        for size, text in items
        for n in range(3)
        for positions in combinations(range(size), n)
    ]
    rows = [
        (n, f"some lead {replace_words(text, *positions)} end")
        for n, (_, text, positions) in enumerate(cases)
    ]
    expected = [
        (n, size)
        for n, (size, _, positions) in enumerate(cases)
        if len(positions) <= (size >= 7)
    ]
    result_df = find_overlaps(documents(spark, rows), create_benchmark_df(spark, items))
    assert_rows_equal(
        result_df.drop("text_hash"),
        [
            (n, size, *brute_force_overlap(rows[n][1], items[size - 1][1]))
            for n, size in expected
        ],
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[1][1]),
            (1, "clean"),
            (None, BENCHMARK_ITEMS[0][1]),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [(1, "clean"), (None, None)])


def test_search_setup_stays_within_driver_memory_limit(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[1][1]), (2, "clean")])
    benchmark_df = create_benchmark_df(spark)
    assert (
        measure_peak_memory_mb(
            lambda: assert_rows_equal(
                drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(2,)]
            )
        )
        < 12
    )


def test_empty_input_returns_no_overlaps(spark):
    assert find_overlaps(documents(spark, []), create_benchmark_df(spark)).isEmpty()
    assert find_overlaps(
        documents(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask avoids"):
        OverlapRule(masks=("######",))
