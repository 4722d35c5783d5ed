"""Compute the SimHash (Charikar, 2002) of each line in a corpus using only built-in Spark expressions.

A line's features are its distinct words. Counting 64 bit positions with 64 separate sums would be slow,
so several counters are packed into each long. Fifteen hashes are first added in 4-bit lanes within one
row, and those rows are then summed in 16-bit lanes.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.llm.corpus import DOCUMENT_KEY, evaluate_once, select_keyed_texts
from tillbook.llm.line_keys import LONG_WORDS, rank_words

_WORDS_PER_ROW = 15
_NARROW_LANES = f"{0x1111111111111111}L"
_WIDE_LANES = f"{0x0001000100010001}L"
_WIDE_LANE_LIMIT = 0x7FFF
_SIGN_BIT = f"{-1 << 63}L"


def normalise_line(line: str) -> str:
    """Build a SQL expression that lowercases a line and replaces each run of non-alphanumeric characters with a space."""
    return rf"trim(regexp_replace(lower({line}), r'[^\p{{LD}}\p{{M}}]+', ' '))"


def fingerprint_lines(documents: DataFrame) -> DataFrame:
    """Fingerprint each line that contains at least one word.

    Each row has the document key, the zero-based ``line_no``, the normalised line's hash (``line_id``),
    ``n_chars`` and ``fingerprint``, and the ``n_letters`` and ``LONG_WORDS`` of its distinct words.

    A fingerprint bit is 1 if it is set in the ``xxhash64`` of more than half of the distinct words. Lines with
    more distinct words than a lane can count all get fingerprint 0, and so land in the same buckets.
    """
    line_cols = [*DOCUMENT_KEY, "line_no", "line_id", "n_chars"]
    features = evaluate_once(
        line_id="xxhash64(normal)",
        n_chars="length(normal)",
        words="array_distinct(split(normal, ' '))",
    )
    line_words = (
        select_keyed_texts(documents)
        .select("doc_id", "text", evaluate_once(text_hash="text_hash"))
        .selectExpr(*DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)")
        .select(
            *DOCUMENT_KEY, "line_no", *aliased_columns(normal=normalise_line("line"))
        )
        .select(*DOCUMENT_KEY, "line_no", features)
        .select(
            "*",
            *aliased_columns(
                n_words=f"if(size(words) > {_WIDE_LANE_LIMIT}, 0, size(words))"
            ),
        )
        .select("*", *aliased_columns(ranked=rank_words("words")))
    )
    hash_exprs = {
        f"hash{k}": f"if(start + {k} < n_words, xxhash64(words[start + {k}]), 0L)"
        for k in range(_WORDS_PER_ROW)
    }
    narrow_sums = {f"narrow{bit}": _narrow_sum(hash_exprs, bit) for bit in range(4)}
    wide_sums = {
        f"wide{bit}": f"sum(shiftright(narrow{bit % 4}, {bit // 4 * 4}) & 15 * {_WIDE_LANES})"
        for bit in range(16)
    }
    letter_count_expr = _balanced_sum(
        *(
            f"shiftright(coalesce(get(ranked, start + {k}), 0L), 32)"
            for k in range(_WORDS_PER_ROW)
        )
    )
    long_word_aggs = {
        name: f"min(try_element_at(ranked, {-1 - rank}))"
        for rank, name in enumerate(LONG_WORDS)
    }
    line_aggs = {name: f"min({name})" for name in ("line_id", "n_chars", "n_words")}
    # After adding this bias, bit 14 of a lane is set if and only if its count exceeds half the word count.
    bias = f"({(1 << 14) - 1} - n_words DIV 2) * {_WIDE_LANES}"
    majority_expr = " | ".join(
        f"shiftleft(shiftright(wide{bit} + {bias}, 14) & {_WIDE_LANES}, {bit})"
        for bit in range(16)
    )
    return (
        line_words.select(
            "*",
            *aliased_columns(
                start=f"explode(sequence(0, size(words) - 1, {_WORDS_PER_ROW}))"
            ),
        )
        .select(
            *line_cols, "n_words", "ranked", "start", *aliased_columns(**hash_exprs)
        )
        .select(
            *line_cols, "n_words", "ranked", "start", *aliased_columns(**narrow_sums)
        )
        .groupBy(*DOCUMENT_KEY, "line_no")
        .agg(
            *aliased_columns(
                **line_aggs,
                **long_word_aggs,
                **wide_sums,
                n_letters=f"sum({letter_count_expr})",
            )
        )
        .filter("n_chars > 0")
        .select(
            *line_cols,
            *aliased_columns(fingerprint=majority_expr),
            "n_letters",
            *LONG_WORDS,
        )
    )


def _narrow_sum(hash_cols: Iterable[str], bit: int) -> str:
    """Build a SQL expression that counts every fourth bit of the hashes in 4-bit lanes.

    Eight terms could overflow the top lane, so the sign bit of the larger half of the sum is flipped.
    """
    *terms, last_term = (
        f"(shiftright({name}, {bit}) & {_NARROW_LANES})" for name in hash_cols
    )
    return f"{_balanced_sum(*terms, f'({last_term} ^ {_SIGN_BIT})')} ^ {_SIGN_BIT}"


def _balanced_sum(*terms: str) -> str:
    """Build a SQL sum as a balanced expression tree, since Spark's planning time doubles with each nesting level."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(*terms[:mid])} + {_balanced_sum(*terms[mid:])})"
        if mid
        else terms[0]
    )
