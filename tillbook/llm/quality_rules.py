"""Quality rules whose thresholds adapt to each language and source, in built-in expressions only.

What is junk in prose may be normal in source code. So each ratio is sketched per language and
source over all documents, and a document is rejected if it lies far outside its own group's
quartiles. Unlike a cut at a fixed percentile, that costs a clean group nothing.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.llm import quantile_sketch
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    settle,
    exclude_documents,
)
from tillbook.operators.partitioning import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
GROUP_KEY = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


class QualityRule(NamedTuple):
    """A ratio of the counts. ``least_spread`` stands in for the interquartile range where that is smaller."""

    name: str
    ratio: str
    least_spread: float
    is_two_sided: bool = False


RULES = (
    QualityRule(
        "word_length", "try_divide(word_chars, n_words)", 0.4, is_two_sided=True
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.06),
)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """For every row: its key and group, the ``COUNTS``, ``base_failed``, ``failed_rules`` and ``kept``.

    A rule fails more than ``fence`` spreads beyond a quartile; a value on the threshold passes. The
    ratios of a text shorter than its group's median are noisier, so its interquartile range is
    widened by the root of that proportion. A group of fewer than ``min_group`` documents takes the
    merged sketch of its language, or else of the corpus. Texts with too few words, null and empty
    ones among them, or with too many repeated words are ``base_failed`` whatever their group.

    Texts of any length are measured whole. A null language or source counts as the empty one.
    Repeated rows are each counted and judged, as are null ids. Other columns are ignored.
    """
    counts = settle(count_text_features(documents))
    norms = settle(compute_group_quartiles(counts, rules, min_group))

    def failure(rule: QualityRule) -> str:
        low = f"norms['{rule.name}'].low"
        high = f"norms['{rule.name}'].high"
        noise = "sqrt(greatest(try_divide(norms['n_words'].median, n_words), 1))"
        reach = f"{fence}D * greatest(({high} - {low}) * {noise}, {rule.least_spread}D)"
        too_low = f"{rule.is_two_sided} AND {rule.ratio} < {low} - {reach}"
        return f"if({rule.ratio} > {high} + {reach} OR {too_low}, '{rule.name}', NULL)"

    verdicts = aliased_columns(
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
        failed_rules=f"array_compact(array({comma_join(map(failure, rules))}))",
    )
    return (
        counts.join(broadcast_if_small(norms, norms), list(GROUP_KEY), "left")
        .select(*DOCUMENT_KEY, *GROUP_KEY, *COUNT_COLUMNS, *verdicts)
        .selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """The rows, with all their columns, that ``judge_documents`` keeps."""
    return exclude_documents(
        documents, evaluate_quality_rules(documents, **options).filter("NOT kept")
    )


def compute_group_quartiles(
    counts: DataFrame, rules: Sequence[QualityRule], min_group: int
) -> DataFrame:
    """Per group, ``norms``: the quartiles ``low``, ``median`` and ``high`` of each rule and of ``n_words``."""
    metrics = {"n_words": "n_words", **{rule.name: rule.ratio for rule in rules}}
    pairs = comma_join(f"'{name}', double({value})" for name, value in metrics.items())
    values = counts.selectExpr(
        *GROUP_KEY, f"stack({len(metrics)}, {pairs}) AS (metric, value)"
    )
    sketches = settle(
        quantile_sketch.build_sketch(values, ["metric", *GROUP_KEY], "value")
    )

    def level(name: str, *by: str) -> DataFrame:
        found = quantile_sketch.estimate_quantiles(
            sketches, ["metric", *by], low=0.25, median=0.5, high=0.75
        )
        return found.selectExpr(
            "metric", *by, f"struct(n, low, median, high) AS {name}"
        )

    norm = f"CASE WHEN own.n >= {min_group} THEN own WHEN of_lang.n >= {min_group} THEN of_lang ELSE of_all END"
    return (
        level("own", *GROUP_KEY)
        .join(level("of_lang", "lang"), ["metric", "lang"])
        .join(level("of_all"), "metric")
        .groupBy(*GROUP_KEY)
        .agg(
            *aliased_columns(
                norms=f"map_from_entries(collect_list(struct(metric, {norm})))"
            )
        )
    )


def count_text_features(documents: DataFrame) -> DataFrame:
    """The key, group and ``COUNTS`` of every row. Words are split at ASCII white space.

    ``n_lines`` counts the lines with a word and ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts the words that lie in a window of five which occurs twice or more.
    """
    window = " ".join(["[^ ]++"] * WINDOW_WORDS)
    ranked = "sort_array(transform(windows, (words, start) -> named_struct('words', words, 'start', start)))"
    has_twin = "(own, i) -> own.words = get(ranked, i - 1).words OR own.words = get(ranked, i + 1).words"
    newly_covered = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {WINDOW_WORDS}))"
    steps = (
        aliased_columns(
            words=f"trim(regexp_replace(text, r'[{_WHITESPACE_CHARS}]+', ' '))",
            lines=rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
            n_symbols="regexp_count(text, '[#*$%&|<>]')",
            n_capitals=r"regexp_count(text, r'\p{Lu}')",
        ),
        aliased_columns(
            windows=rf"regexp_extract_all(words, r'\G(?=({window}))[^ ]++ ', 1)",
            word_chars="length(replace(words, ' '))",
            n_lines="size(lines)",
            n_dup_lines="size(lines) - size(array_distinct(lines))",
        ),
        aliased_columns(
            n_words="length(words) - word_chars + int(word_chars > 0)",
            ranked=f"if(size(array_distinct(windows)) < size(windows), {ranked}, array())",
        ),
        aliased_columns(starts=f"sort_array(filter(ranked, {has_twin}).start)"),
        aliased_columns(
            n_repeat_words=f"aggregate({newly_covered}, 0, (total, n) -> total + n)"
        ),
    )
    counted = select_keyed_texts(
        documents, *(f"coalesce({name}, '') AS {name}" for name in GROUP_KEY)
    )
    for step in steps:
        counted = counted.select("*", *step)
    return counted.selectExpr(
        *DOCUMENT_KEY,
        *GROUP_KEY,
        *(f"bigint({name}) AS {name}" for name in COUNT_COLUMNS),
    )
