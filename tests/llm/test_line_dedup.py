import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
import regex
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    groups,
    simhash_from_hashes,
    generate_text,
    assert_rows_equal,
    replace_words,
)
from tests.test_data_movement import count_shuffled_rows
from tillbook.llm import edit_distance as bounds
from tillbook.llm import line_dedup
from tillbook.llm.corpus import settle
from tillbook.llm.edit_distance import within_edits
from tillbook.llm.line_dedup import LineMatchRule, dedup_lines
from tillbook.llm.line_fingerprints import fingerprint_lines
from tillbook.llm.line_keys import (
    LONG_WORDS,
    explode_prefix_words,
    generate_word_buckets,
)
from tillbook.operators import partitioning


def normalised(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", line.lower()))


def simhash(line: str) -> int:
    words = set(line.split(" "))
    return (
        simhash_from_hashes(
            [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
        )
        if len(words) < 1 << 15
        else 0
    )


def edit_distance(a: str, b: str) -> int:
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = offsets
    for char in a:
        row = np.r_[row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def reference_dedup_lines(rows: list[tuple], rule: LineMatchRule) -> list[tuple]:
    """Deduplicate lines by brute force, comparing all pairs on edit distance alone."""
    lines = {
        line for _, text in rows for line in map(normalised, text.split("\n")) if line
    }

    def is_near_duplicate(a: str, b: str) -> bool:
        max_edits = rule.max_edit_percent * max(len(a), len(b)) // 100
        lower_bound = max(
            (Counter(a) - Counter(b)).total(), (Counter(b) - Counter(a)).total()
        )
        return lower_bound <= max_edits and edit_distance(a, b) <= max_edits

    components = groups(lines, is_near_duplicate)
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            retained_lines += [] if normalised(line) in seen else [line]
            seen |= components.get(normalised(line), set())
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def test_fingerprints_match_reference_simhash(spark):
    lines = [
        generate_text(n, n) for n in (1, 2, 3, 14, 15, 16, 30, 31, 500, 20_000, 60_000)
    ] + ["Twice, TWICE; once!"]
    result = fingerprint_lines(documents(spark, [(1, "\n".join(lines))])).collect()
    expected = {
        line_no: simhash(normalised(line)) for line_no, line in enumerate(lines)
    }
    assert {row.line_no: row.fingerprint % 2**64 for row in result} == expected


def test_letter_count_and_longest_words_use_distinct_words(spark):
    def summarise_line(line: str) -> tuple:
        words = set(normalised(line).split(" "))
        ranks = (
            len(word) << 32 | xxhash.xxh64_intdigest(word.encode(), 42) >> 32
            for word in words
        )
        return (
            sum(map(len, words)),
            *(sorted(ranks, reverse=True) + [None] * 6)[: len(LONG_WORDS)],
        )

    lines = [generate_text(n, n) for n in (1, 6, 7, 15, 16, 500, 60_000)] + [
        "Twice, TWICE; once!"
    ]
    result_df = fingerprint_lines(documents(spark, [(1, "\n".join(lines))]))
    assert_rows_equal(
        result_df.select("n_letters", *LONG_WORDS), map(summarise_line, lines)
    )


def test_anchor_upper_bound_equals_edit_distance_for_shifted_typos(spark):
    line = generate_text(3, 200)
    words = [f"{word}s" if n % 9 == 4 else word for n, word in enumerate(line.split())]
    variants = [
        words,
        ["new", *words],
        words[2:],
        words[:100] + ["two", "more"] + words[100:],
    ]
    rows = [
        (line.split(), variant, edit_distance(line, " ".join(variant)))
        for variant in variants
    ]
    pairs_df = spark.createDataFrame(
        rows, "words_a array<string>, words_b array<string>, allowed int"
    )
    assert_rows_equal(
        pairs_df.selectExpr("allowed", bounds._anchor_upper_bound()),
        [(edits, edits) for *_, edits in rows],
    )


def test_fast_paths_preserve_exact_edit_distance_threshold(spark):
    rng, rows = random.Random(1), []
    for size in [*range(1, 12)] * 20 + [150] * 10:
        words = rng.choices(["a", "of", "thé", "words"], k=size)
        edited_words = [
            new_word
            for word in words
            for new_word in rng.choice([[word]] * 5 + [[], ["x"], [word, "of"]])
        ] or ["a"]
        a, b = " ".join(words), " ".join(edited_words)
        rows += [
            (a, b, max(edit_distance(a, b) - delta, 0), a == b or not delta)
            for delta in (0, 1)
        ]
    pairs_df = spark.createDataFrame(
        rows, "text_a string, text_b string, edits int, is_within boolean"
    )
    assert_rows_equal(within_edits(pairs_df, "edits"), [row for row in rows if row[3]])


@pytest.mark.parametrize(
    "rule",
    [
        LineMatchRule(),
        LineMatchRule(blocks=12, agreeing_blocks=1, max_bits=30, max_edit_percent=8),
    ],
)
def test_dedup_matches_brute_force(spark, rule):
    base = generate_text(1, 40)
    chain_start = generate_text(2, 30)
    variants = [replace_words(base, n % 40, word=f"v{n}") for n in range(60)]
    chain = [replace_words(chain_start, *range(n), word="link") for n in range(25)]
    edge_cases = [
        f"{base} added",
        base.partition(" ")[2],
        " ".join(reversed(base.split())),
        base.upper() + "!",
        "",
        "---",
    ]
    rows = [
        (n, f"{generate_text(100 + n, 5)}\n{line}\n---\nHome | About")
        for n, line in enumerate(variants + chain + edge_cases)
    ]
    rows.append((200, "Same line\nsame  line.\nAnother"))
    expected = reference_dedup_lines(rows, rule)
    assert_rows_equal(
        dedup_lines(documents(spark, rows), rule).select(
            "doc_id", "text", "n_dropped_lines"
        ),
        expected,
    )
    assert sum(n_dropped == 2 for _, _, n_dropped in expected[:60]) > 40


def test_removes_near_duplicates_regardless_of_hamming_distance(spark):
    rng = random.Random(2)
    pairs = [("thing", "thin"), ("log in", "login"), ("newsletters", "nowsleters")]
    for seed, size in enumerate([8, 12, 20, 40, 90] * 8):
        line = generate_text(seed, size)
        pairs.append(
            (line, replace_words(line, *rng.sample(range(size), size // 7), word="new"))
        )
    assert (
        sum(
            (simhash(a) ^ simhash(b)).bit_count() > LineMatchRule().max_bits
            for a, b in pairs
        )
        > 5
    )
    rows = list(enumerate(line for pair in pairs for line in pair))
    expected = reference_dedup_lines(rows, LineMatchRule())
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).select("doc_id", "text", "n_dropped_lines"),
        expected,
    )
    assert sum(n_dropped for _, _, n_dropped in expected) > 40


def test_avoids_all_pairs_comparison_when_bucket_representative_does_not_match(
    spark, monkeypatch
):
    base, pair_counts = generate_text(1, 40), []

    def within_edits_spy(pairs_df, max_edits):
        pair_counts.append(pairs_df.count())
        return within_edits(pairs_df, max_edits)

    monkeypatch.setattr(line_dedup, "within_edits", within_edits_spy)
    non_matching_line = " ".join(reversed(f"at an end {base}".split()))
    rows = list(
        enumerate([non_matching_line] * 3 + [f"{base} v{n}" for n in range(200)])
    )
    expected = [(n, text if n in (0, 3) else "") for n, text in rows]
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_shared_passage_yields_few_candidate_pairs_without_missing_duplicates(
    spark, monkeypatch
):
    passage = " ".join(f"quotation{'s' * n}" for n in range(1, 9))
    pair_counts = []

    def within_edits_spy(pairs_df, max_edits):
        pair_counts.append(pairs_df.count())
        return within_edits(pairs_df, max_edits)

    monkeypatch.setattr(line_dedup, "within_edits", within_edits_spy)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 16, raising=False)
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", -1)
    lines = [
        f"{generate_text(n, 15)} {replace_words(passage, n % 12)} {generate_text(500 + n, 15)}"
        for n in range(100)
    ]
    near_duplicates = [
        replace_words(line, 0, 15 + n % 8, 37) for n, line in enumerate(lines)
    ]
    rows = list(enumerate(lines + near_duplicates))
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).select("doc_id", "text"),
        enumerate(lines + [""] * len(near_duplicates)),
    )
    assert pair_counts[-1] < len(rows)


def test_singleton_buckets_are_not_shuffled(spark, monkeypatch, setting):
    setting("spark.sql.adaptive.enabled", "false")
    docs_df = documents(spark, [(n, generate_text(n)) for n in range(200)])
    shuffled_row_counts = []

    def settle_spy(df):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df, "bucket"))
        return settle(df)

    monkeypatch.setattr(line_dedup, "settle", settle_spy)
    lines_df = fingerprint_lines(docs_df).selectExpr(
        "*", "1L AS copies", "struct(doc_id, text_hash, line_no) AS first"
    )
    assert line_dedup._assign_key_buckets(
        docs_df, settle(lines_df), LineMatchRule()
    ).isEmpty()
    assert sum(shuffled_row_counts) == 0


def test_large_input_is_scanned_once_for_members_of_few_buckets(spark, monkeypatch):
    docs_df = documents(
        spark,
        [*((n, generate_text(n)) for n in range(200)), (200, f"{generate_text(0)} a")],
    )
    lines_df = fingerprint_lines(docs_df).selectExpr(
        "*", "1L AS copies", "struct(doc_id, text_hash, line_no) AS first"
    )
    lines_df = settle(lines_df)
    members_spy = Mock(wraps=line_dedup._members)
    monkeypatch.setattr(
        partitioning, "SMALL_INPUT_BYTES", partitioning.input_bytes(lines_df) - 1
    )
    monkeypatch.setattr(line_dedup, "_members", members_spy)
    members_df = line_dedup._assign_key_buckets(docs_df, lines_df, LineMatchRule())
    assert_rows_equal(
        members_df.select("a.line_id"),
        map(tuple, lines_df.filter("doc_id IN (0, 200)").select("line_id").collect()),
    )
    assert members_spy.call_count == 1


def test_skewed_word_bucket_is_split_and_counts_are_preserved(spark):
    rows = [
        (n, f"internationalisation {generate_text(n // 2, 2)} {n}") for n in range(200)
    ]
    prefix_words_df = settle(
        explode_prefix_words(fingerprint_lines(documents(spark, rows)))
    )
    partial_counts = line_dedup._aggregate_word_buckets(
        prefix_words_df, rows_per_pass=80
    ).collect()
    totals = Counter()
    for partial in partial_counts:
        totals[partial.bucket] += partial["count"]
    expected = Counter(
        row.bucket for row in generate_word_buckets(prefix_words_df).collect()
    )
    assert {item for item in totals.items() if item[1] > 1} == {
        item for item in expected.items() if item[1] > 1
    }
    assert (
        max(totals.values()) == 200
        and max(partial["count"] for partial in partial_counts) < 50
    )


def test_pairs_are_verified_once_and_small_input_uses_multiple_partitions(spark):
    texts_df = settle(
        spark.range(12).selectExpr(
            "id AS line_id", "concat('nearly the same line ', id) AS text"
        )
    )
    pairs_df = texts_df.selectExpr("struct(line_id) AS a").crossJoin(
        texts_df.selectExpr("struct(line_id) AS b")
    )
    matches_df = line_dedup._verify_pairs(
        pairs_df.filter("a != b"), texts_df, LineMatchRule()
    )
    partition_ids = [
        partition_id
        for (partition_id,) in matches_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 12 * 11 // 2 and len(set(partition_ids)) > 1


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(910)),
            (999, f"{generate_text(905, 70_000)} more"),
        ],
    )
    result_df = dedup_lines(docs_df, count_as="count")
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    expected = [
        *((*row, 0, "extra") for row in set(EDGE_CASE_ROWS)),
        (1, "", 1, "extra"),
        (999, "", 1, "extra"),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "count", "line_nos"), expected)


def test_drops_only_documents_emptied_by_dedup(spark):
    docs_df = documents(
        spark,
        [(1, "a line"), (2, "A line\n\n"), (3, ""), (4, None), (5, "a line\nmore")],
    )
    result_df = dedup_lines(docs_df, count_as=None, drop_emptied=True)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(1, "a line"), (3, ""), (4, None), (5, "more")],
    )


def test_empty_input_returns_no_documents(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
