"""An exact Jaccard similarity join of word sets, within each tenant.

Product descriptions are a few words from a small vocabulary, so nearly every word is common and
joining on single words would pair up most of a catalogue. Short sets instead use their full
intersection as the join key, which yields no false positives. Long sets have too many subsets; they
are joined on triples of their rarest words, of which a similar pair must share one (Wang, Xiao,
Qin, Wang, Zhang and Ishikawa, SIGMOD 2016), and then verified.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.functions.subsets import apply_mask, subset_masks
from tillbook.operators.partitioning import repartition_if_small

SHORT_SET_WORDS = 10
WORDS_PER_BUCKET = 16
# At or above this threshold, two similar sets share more than twice as many words as there are buckets.
MIN_THRESHOLD = Fraction(1, 3)

_SHARED_WORDS = "array_intersect(words_a, words_b)"


def find_similar_sets(
    left: DataFrame, right: DataFrame, threshold: Fraction, best_only: bool = False
) -> DataFrame:
    """Return the distinct pairs of left ``words_a`` and right ``words_b`` whose ``similarity`` meets the threshold.

    Both inputs hold one row per ``tenant`` and sorted distinct ``words``, and are read several
    times. ``right`` also has a ``tag``, which is passed through. ``best_only`` keeps each left set's
    best match, breaking ties by the smallest tag, without enumerating all of its matches.
    """
    if threshold < MIN_THRESHOLD:
        raise ValueError(f"Similarities below {MIN_THRESHOLD} cannot be joined exactly")
    left, right = (
        side.selectExpr("*", "array_size(words) AS size") for side in (left, right)
    )
    candidates = _find_short_set_pairs(left, right, threshold, best_only).unionByName(
        _find_long_set_pairs(left, right, threshold)
    )
    pairs = (
        candidates.selectExpr("*", f"array_size({_SHARED_WORDS}) AS n_shared")
        .selectExpr(
            "*", "array_size(words_a) + array_size(words_b) - n_shared AS n_either"
        )
        .filter(
            f"n_shared * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
        .selectExpr(*candidates.columns, "n_shared / n_either AS similarity")
    )
    if not best_only:
        return pairs
    best_match = aliased_columns(
        best="min_by(struct(words_b, tag, similarity), struct(-similarity, tag))"
    )
    return (
        pairs.groupBy("tenant", "words_a")
        .agg(*best_match)
        .select("tenant", "words_a", "best.*")
    )


def _find_short_set_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction, best_only: bool
) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()

    # Bound the size of the right set so that the shared subset still meets the threshold.
    candidate_sizes = f"sequence(bit_count(mask), int(bit_count(mask) * {numerator + denominator} div {numerator}) - size)"
    probes = _generate_large_subsets(left, threshold).selectExpr(
        "tenant",
        "subset",
        "words AS words_a",
        "bit_count(mask) AS n_subset",
        f"explode({candidate_sizes}) AS size_b",
    )
    join_key = ["tenant", "subset", "size_b"]
    index = _generate_large_subsets(right, threshold).selectExpr(
        "tenant", "subset", "size AS size_b", "words AS words_b", "tag"
    )
    if best_only:
        index = index.groupBy(*join_key).agg(
            *aliased_columns(words_b="min_by(words_b, tag)", tag="min(tag)")
        )
    # A pair joins on every large enough shared subset; deduplicate by keeping only the full intersection.
    matches = probes.join(index, join_key).filter(
        f"array_size({_SHARED_WORDS}) = n_subset"
    )
    return matches.select("tenant", "words_a", "words_b", "tag")


def _generate_large_subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``subset`` that covers at least the threshold fraction of a short set, with its bit ``mask``."""
    return (
        repartition_if_small(sets.filter(f"size BETWEEN 1 AND {SHORT_SET_WORDS}"))
        .selectExpr("*", f"explode({subset_masks('size')}) AS mask")
        .filter(
            f"bit_count(mask) * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .selectExpr(
            "*",
            f"concat_ws(' ', {apply_mask('words', 'mask', SHORT_SET_WORDS)}) AS subset",
        )
    )


def _find_long_set_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidate pairs by digest, so that each pair's words are fetched and compared only once."""
    numerator, denominator = threshold.as_integer_ratio()
    can_match_long_set = f"size * {denominator} >= {(SHORT_SET_WORDS + 1) * numerator}"
    digest = "sha2(concat_ws(' ', words), 256) AS digest"
    left, right = (
        side.filter(can_match_long_set).selectExpr("*", digest)
        for side in (left, right)
    )
    return (
        repartition_if_small(find_long_set_candidates(left, right, threshold))
        .join(
            left.selectExpr("tenant", "digest AS a", "words AS words_a"),
            ["tenant", "a"],
        )
        .join(
            right.selectExpr("tenant", "digest AS b", "words AS words_b", "tag"),
            ["tenant", "b"],
        )
        .drop("a", "b")
    )


def find_long_set_candidates(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``digest`` pairs ``a``, ``b`` that include a long set and share a triple of rare words.

    To keep the number of triples proportional to set size, words are hashed into buckets (``class``)
    and each triple is taken from one bucket. The right set's size determines the bucket count, and
    a left set probes every bucket count that a matching set could have.
    """
    numerator, denominator = threshold.as_integer_ratio()
    frequencies = (
        right.selectExpr("tenant", "explode(words) AS word")
        .groupBy("tenant", "word")
        .count()
    )

    def bucket_bits(size: str) -> str:
        return (
            f"length(bin(greatest({size} - 1, 0) div {WORDS_PER_BUCKET} * 2 + 1)) - 1"
        )

    is_long = f"size > {SHORT_SET_WORDS}"
    min_bits = bucket_bits(f"size * {numerator} div {denominator}")
    max_bits = bucket_bits(f"size * {denominator} div {numerator}")
    probes = _generate_rare_triples(
        left, f"explode(sequence({min_bits}, {max_bits}))", frequencies, threshold
    ).select(
        "triple",
        *aliased_columns(
            a="digest",
            size_a="size",
            is_long=f"explode(if({is_long}, array(true, false), array(true)))",
        ),
    )
    index = _generate_rare_triples(
        right, bucket_bits("size"), frequencies, threshold
    ).select(
        "tenant", "triple", *aliased_columns(b="digest", size_b="size", is_long=is_long)
    )
    return (
        probes.join(index, ["triple", "is_long"])
        .filter(
            f"least(size_a, size_b) * {denominator} >= greatest(size_a, size_b) * {numerator}"
        )
        .select("tenant", "a", "b")
        .distinct()
    )


def _generate_rare_triples(
    sets: DataFrame, bucket_bits: str, frequencies: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate hashed triples of each set's rarest words, for prefix filtering.

    Until a shared triple is found, each word after a bucket's second implies one more word missing
    from the other set, which bounds the prefix length.
    """
    numerator, denominator = threshold.as_integer_ratio()
    set_partition = "PARTITION BY tenant, digest, class_bits"
    preceding_rows = (
        "ORDER BY count, word ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        sets.selectExpr("*", f"{bucket_bits} AS class_bits")
        .selectExpr("tenant", "digest", "size", "class_bits", "explode(words) AS word")
        .join(frequencies, ["tenant", "word"], "left")
        .repartition("tenant", "digest")
        .selectExpr("*", "pmod(hash(word), shiftleft(1, class_bits)) AS class")
        .selectExpr(
            "*",
            f"row_number() OVER ({set_partition}, class ORDER BY count, word) AS place",
        )
        .selectExpr(
            "*",
            f"count_if(place > 2) OVER ({set_partition} {preceding_rows}) AS n_lacking",
        )
        .filter(f"n_lacking <= size * {denominator - numerator} div {denominator}")
        .groupBy("tenant", "digest", "size", "class_bits", "class")
        .agg(*aliased_columns(rare="sort_array(collect_list(word))"))
        .selectExpr("*", "posexplode(rare) AS (k, third)")
        .selectExpr("*", "posexplode(slice(rare, 1, k)) AS (j, second)")
        .selectExpr("*", "explode(slice(rare, 1, j)) AS first")
        .selectExpr(
            "tenant",
            "digest",
            "size",
            "xxhash64(tenant, class_bits, first, second, third) AS triple",
        )
    )
