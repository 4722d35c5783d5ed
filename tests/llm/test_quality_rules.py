import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    assert_rows_equal,
)
from tillbook.llm import jobs, quantile_sketch
from tillbook.llm.quality_rules import drop_low_quality, evaluate_quality_rules


def reference_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    metrics = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        len(words),
        *metrics,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 200).replace("a", "#").replace("b", "*")


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "#😀 ", "\n", "\t", "a b a b a\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [
        (
            100 + extra,
            f"{generate_text(1, 5)} {generate_text(2, 39 + extra)} {generate_text(1, 5)}",
        )
        for extra in range(3)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = evaluate_quality_rules(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", *columns),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_are_per_source_with_language_fallback(spark):
    rows = [(n, generate_text(n, 200), "en", "news") for n in range(130)]
    rows += [(n, generate_text_with_symbols(n), "en", None) for n in range(130, 160)]
    rows += [
        (n, generate_text_with_symbols(n), None, f"small{n % 5}")
        for n in range(160, 190)
    ]
    outliers = [
        (200, generate_text_with_symbols(200), "en", "news"),
        (201, generate_text_with_symbols(201), "en", "rare"),
        (0, None, "en", "news"),
    ]
    docs_df = documents(spark, rows + outliers)
    filtered_df = drop_low_quality(docs_df, min_group=30)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [row[:1] for row in rows])


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(1).lognormal(0, 3, 1700).tolist()
    rows = [(1, n % 7, value) for n, value in enumerate(values)] + [(1, 0, None)]
    sketches_df = quantile_sketch.build_sketch(
        spark.createDataFrame(rows, "whole int, part int, x double"),
        ["whole", "part"],
        "x",
    )
    estimates = quantile_sketch.estimate_quantiles(
        sketches_df, ["whole"], low=0.1, median=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates.n == 2000 and estimates[2:] == pytest.approx(
        tuple(exact), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_keeps_clean_and_drops_low_quality_sample_documents(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    pass_rate_exprs = (
        f"avg(int(kept)) FILTER (WHERE {condition})"
        for condition in ("quality = 1 AND NOT base_failed", "quality = 0")
    )
    clean_pass_rate, low_quality_pass_rate = (
        jobs.quality_verdicts(spark, sample_folder)
        .join(labels_df, "doc_id")
        .selectExpr(*pass_rate_exprs)
        .first()
    )
    assert clean_pass_rate > 0.98 and low_quality_pass_rate < 0.15


def test_empty_input_returns_no_rule_results(spark):
    assert evaluate_quality_rules(documents(spark, [])).isEmpty()
