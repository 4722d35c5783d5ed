"""Blocking keys that put near-duplicate lines in the same bucket regardless of fingerprint distance.

Word buckets use prefix filtering, with words ranked by length because long words are rare. By the
pigeonhole principle, if neither of two lines has more than four words missing from the other, their first
three shared words are among the first seven of each. If more words differ, it is enough that the first
seven still have three in common.

In a short line, every word may have been edited. Deletion buckets cover this case: two lines within
edit distance k become equal after deleting at most k characters from each.
"""

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns

LONG_WORDS = tuple(f"long_word{rank}" for rank in range(7))
MIN_SHARED_WORDS = 3
# The words after the prefix are too few to reach MIN_SHARED_WORDS and too short to cover half of a line.
N_PREFIX_WORDS = len(LONG_WORDS) - MIN_SHARED_WORDS + 1
SHORT_LINE_CHARS = 14


def rank_words(words: str) -> str:
    """Build a SQL expression that encodes the words as longs and sorts them ascending, so the ``LONG_WORDS`` come last.

    Each long holds the word's length in its upper 32 bits and a hash in its lower 32 bits.
    """
    sort_key_expr = (
        "shiftleft(bigint(length(word)), 32) | shiftrightunsigned(xxhash64(word), 32)"
    )
    # Spark sorts much faster in ascending order and when the elements are known to be non-nullable.
    return f"sort_array(transform({words}, word -> coalesce({sort_key_expr}, 0L)))"


def explode_prefix_words(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per prefix word (``leader``): a word that can come first in a word bucket key."""
    explode_expr = f"posexplode(array({comma_join(LONG_WORDS[:N_PREFIX_WORDS])})) AS (leader_rank, leader)"
    return lines.selectExpr("*", explode_expr).filter("leader IS NOT NULL")


def generate_word_buckets(prefix_words: DataFrame) -> DataFrame:
    """Expand ``explode_prefix_words`` rows with a ``bucket`` per combination of first words a near-duplicate could share.

    The shared words must cover half of the line's ``n_letters``, which prevents a short line's most common words
    from forming a bucket. One or two words that cover half on their own also count as a combination.
    """
    masks = [
        mask
        for mask in range(1, 1 << len(LONG_WORDS))
        if mask.bit_count() <= MIN_SHARED_WORDS
    ]
    masks_by_prefix = (
        f"array({comma_join(str(mask) for mask in masks if mask & -mask == 1 << rank)})"
        for rank in range(N_PREFIX_WORDS)
    )
    selected_words = [
        f"if(getbit(choice, {rank}) = 1, {word}, 0L)"
        for rank, word in enumerate(LONG_WORDS)
    ]
    scanned_words = [
        f"if(choice >= {1 << rank}, {word}, 0L)" for rank, word in enumerate(LONG_WORDS)
    ]
    # Both are null if the combination selects a rank past the line's last word.
    selected_letters, scanned_letters = (
        " + ".join(f"shiftright({word}, 32)" for word in words)
        for words in (selected_words, scanned_words)
    )
    remaining_letters = f"if(bit_count(choice) = {MIN_SHARED_WORDS}, n_letters - ({scanned_letters}), 0)"
    key_exprs = (
        f"if(getbit(choice, {rank}) = 1, {word}, NULL)"
        for rank, word in enumerate(LONG_WORDS)
    )
    return (
        prefix_words.select(
            "*",
            *aliased_columns(
                choice=f"explode(array({comma_join(masks_by_prefix)})[leader_rank])"
            ),
        )
        .filter(f"2 * ({selected_letters} + {remaining_letters}) >= n_letters")
        .select("*", *aliased_columns(bucket=f"xxhash64({comma_join(key_exprs)})"))
    )


def generate_deletion_buckets(texts: DataFrame, max_deletions: str) -> DataFrame:
    """Return each ``line_id`` with a ``bucket`` for every way to delete up to ``max_deletions`` characters, capped at two."""
    variant_expr = "concat(left(text, one - 1), substring(text, one + 1, other - one - 1), substring(text, other + 1))"
    return (
        texts.select(
            "*",
            *aliased_columns(
                other=f"explode(sequence(0, if({max_deletions} > 0, length(text), 0)))"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                one=f"explode(sequence(0, if({max_deletions} > 1, greatest(other - 1, 0), 0)))"
            ),
        )
        .select("line_id", *aliased_columns(bucket=f"xxhash64({variant_expr})"))
        .distinct()
    )
