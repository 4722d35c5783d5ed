"""Remove exact and near-duplicate lines across a corpus using only built-in Spark expressions.

The fingerprint of each distinct line is split into blocks. By the pigeonhole principle, fingerprints
within a small Hamming distance match on whole blocks (Manku, Jain and Das Sarma, 2007), so candidates
come from an equi-join. A few edits can flip many fingerprint bits, so the blocking keys in ``line_keys``
supply additional candidates. Candidates are verified by edit distance, and one occurrence is kept per
connected component.

A large bucket is almost always a single group of near-duplicates. Its lines are therefore first
compared with two pivots: the most frequent line, and the shortest, which is closest to any passage they
all quote. Only lines that are still unconnected after this step, across all buckets, need pairwise
comparison. That is quadratic, so it runs in tiles of bounded size, and a pair is emitted only if
comparing the ends of its texts does not rule out a match.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    evaluate_once,
    join_findings,
    lookup,
    deduplicate_documents,
    settle,
)
from tillbook.llm.edit_distance import ends_within_edits, within_edits
from tillbook.llm.line_fingerprints import fingerprint_lines, normalise_line
from tillbook.llm.line_keys import (
    LONG_WORDS,
    N_PREFIX_WORDS,
    SHORT_LINE_CHARS,
    generate_deletion_buckets,
    explode_prefix_words,
    generate_word_buckets,
)
from tillbook.operators.components import connected_components
from tillbook.operators.partitioning import is_small, repartition_if_small
from tillbook.operators.unions import union_all

LARGE_BUCKET_THRESHOLD = 256
TILE_LINES = 256
KEY_PASSES = 4
PREFIX_WORDS_PER_TASK = 100_000
_POSITION_STRUCT = "struct(doc_id, text_hash, line_no)"
_LINE_STRUCT = "struct(copies, line_id, n_chars, fingerprint)"


@dataclass(frozen=True)
class LineMatchRule:
    """Thresholds for matching two distinct normalised lines as near-duplicates.

    Lines match if their edit distance is at most ``max_edit_percent`` of the longer line's length. The
    distance is checked for pairs that share a ``line_keys`` bucket, regardless of fingerprint. It is also
    checked for pairs whose fingerprints differ in at most ``max_bits`` bits and match on ``agreeing_blocks``
    of ``blocks`` blocks, which is guaranteed for up to ``blocks - agreeing_blocks`` differing bits.
    """

    blocks: int = 5
    agreeing_blocks: int = 2
    max_bits: int = 12
    max_edit_percent: int = 20

    def masks(self) -> list[int]:
        """Return a bitmask for each combination of ``agreeing_blocks`` blocks."""
        boundaries = [
            1 << 64 * block // self.blocks for block in range(self.blocks + 1)
        ]
        return list(
            map(
                sum,
                combinations(
                    [high - low for low, high in zip(boundaries, boundaries[1:])],
                    self.agreeing_blocks,
                ),
            )
        )

    def allowed_edits(self, length_a: str, length_b: str) -> str:
        return f"int(bigint(greatest({length_a}, {length_b})) * {self.max_edit_percent} DIV 100)"


def dedup_lines(
    documents: DataFrame,
    rule: LineMatchRule = LineMatchRule(),
    count_as: str | None = "n_dropped_lines",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate lines from the documents and report the number removed in the ``count_as`` column.

    In each group, the occurrence with the lowest ``doc_id`` (nulls first) and line number is kept
    verbatim; different texts with the same id are ordered by hash. Lines of any length are deduplicated,
    except those without a letter or digit, which are always kept. Null and empty texts are unchanged.
    Documents left blank are kept unless ``drop_emptied`` is set. Duplicate rows are collapsed into one.
    Other columns pass through, but an existing ``count_as`` column is replaced.
    """
    documents = deduplicate_documents(documents)
    occurrences = settle(fingerprint_lines(documents))
    by_line = occurrences.groupBy(
        "line_id", "n_chars", "fingerprint", "n_letters", *LONG_WORDS
    )
    lines = settle(
        by_line.agg(
            *aliased_columns(first=f"min({_POSITION_STRUCT})", copies="count(*)")
        )
    )
    canonical = settle(
        _select_canonical_occurrences(
            lines, connected_components(_find_similarity_edges(documents, lines, rule))
        )
    )
    duplicates = occurrences.join(lookup(canonical), "line_id").filter(
        f"NOT {_POSITION_STRUCT} <=> keeper"
    )
    lines_to_drop = settle(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            *aliased_columns(line_nos="collect_set(line_no)")
        )
    )

    dropped_line_nos = lines_to_drop["line_nos"]
    deduplicated_text = transform(
        array(split(documents["text"], "\n")),
        lambda doc_lines: _concat_remaining_lines(doc_lines, dropped_line_nos),
    )[0]
    result = join_findings(documents, lines_to_drop, "left")
    # Using a generator (explode) stops the optimizer from recomputing each text for the filter below.
    result = result.withColumn(
        "text",
        explode(
            array(
                when(dropped_line_nos.isNull(), col("text")).otherwise(
                    deduplicated_text
                )
            )
        ),
    )
    if drop_emptied:
        result = result.filter(dropped_line_nos.isNull() | col("text").rlike(r"\S"))
    if count_as in documents.columns:
        result = result.drop(documents[count_as])
    count_cols = (
        [coalesce(array_size(dropped_line_nos), lit(0)).alias(count_as)]
        if count_as
        else []
    )
    return result.select("*", *count_cols).drop(
        *(lines_to_drop[name] for name in lines_to_drop.columns)
    )


def _concat_remaining_lines(lines: Column, line_nos: Column) -> Column:
    remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
    return concat_ws(
        "\n", transform(remaining_line_nos, lambda line_no: lines[line_no])
    )


def _select_canonical_occurrences(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Map each exact or near-duplicate line to the position of its group's canonical occurrence."""
    component_labels = lookup(components.toDF("line_id", "component"))
    duplicates = settle(
        lines.join(component_labels, "line_id", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
    )
    near_duplicates = duplicates.filter("component IS NOT NULL")
    first_occurrences = lookup(
        settle(
            near_duplicates.groupBy("component").agg(
                *aliased_columns(keeper="min(first)")
            )
        )
    )
    exact_duplicates = duplicates.filter("component IS NULL").selectExpr(
        "line_id", "first AS keeper"
    )
    return exact_duplicates.union(
        near_duplicates.join(first_occurrences, "component").select("line_id", "keeper")
    )


def _find_similarity_edges(
    documents: DataFrame, lines: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return edges between line ids that yield the same connected components as all pairs matching ``rule``."""
    candidates = settle(
        _filter_candidate_members(
            _assign_block_buckets(lines, rule).union(
                _assign_key_buckets(documents, lines, rule)
            ),
            rule,
        )
    )
    texts = settle(
        _texts(
            documents,
            lines.join(
                lookup(settle(candidates.select("a.line_id").distinct())), "line_id"
            ),
        )
    )

    pivot_aggs = aliased_columns(
        most_copied="max(a)", shortest="min_by(a, struct(a.n_chars, a.line_id))"
    )
    with_pivots = candidates.join(
        lookup(settle(candidates.groupBy("bucket").agg(*pivot_aggs))), "bucket"
    )
    pivot_pairs = with_pivots.selectExpr(
        "a", "explode(array(most_copied, shortest)) AS b"
    ).filter(_prefilter_condition(rule))
    pivot_components = connected_components(_verify_pairs(pivot_pairs, texts, rule))

    non_pivots = with_pivots.filter(
        "a.line_id NOT IN (most_copied.line_id, shortest.line_id)"
    )
    non_pivots = non_pivots.join(
        lookup(pivot_components), expr("a.line_id = node"), "left"
    )
    members = settle(
        non_pivots.selectExpr(
            "bucket", "count", "a", "coalesce(component, a.line_id) AS component"
        )
    )
    return pivot_components.toDF("a", "b").union(
        settle(
            _verify_pairs(
                settle(_find_cross_component_pairs(members, texts, rule)), texts, rule
            )
        )
    )


def _find_cross_component_pairs(
    members: DataFrame, texts: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return candidate pairs of lines ``a`` and ``b`` in the same bucket but different components.

    Pairs are pruned if the ends of their texts rule out a match. Among buckets that ignore fingerprints,
    two lines are compared only in the largest one they share.
    """
    unresolved = _filter_unresolved_buckets(members).join(lookup(texts), "line_id")
    n_tile_rows, n_tile_columns = (
        f"int(ceil({size_col} / {TILE_LINES}))" for size_col in ("n_apart", "n_lines")
    )
    # Precompute per line to keep the join's generated code small enough for the JVM to compile.
    max_edits = rule.allowed_edits("a.n_chars", "0")
    line_struct = f"struct(line_id, a.n_chars, a.fingerprint, component, is_apart, buckets, {max_edits} AS edits)"
    left_tile_keys = aliased_columns(
        tile_row=f"int(pmod(line_id, {n_tile_rows}))",
        tile_column=f"explode(sequence(0, {n_tile_columns} - 1))",
    )
    right_tile_keys = aliased_columns(
        tile_row=f"explode(sequence(0, {n_tile_rows} - 1))",
        tile_column=f"int(pmod(line_id, {n_tile_columns}))",
    )
    left = unresolved.filter("is_apart").select(
        "bucket", *left_tile_keys, *aliased_columns(a=line_struct, text_a="text")
    )
    right = unresolved.select(
        "bucket", *right_tile_keys, *aliased_columns(b=line_struct, text_b="text")
    )
    candidate_condition = f"""a.component != b.component AND (NOT b.is_apart OR a.line_id > b.line_id) AND {_prefilter_condition(rule)}
        AND coalesce(get(array_intersect(a.buckets, b.buckets), 0), bucket) = bucket
        AND {ends_within_edits("greatest(a.edits, b.edits)", "a.n_chars", "b.n_chars")}"""
    # Force a sort-merge join: a broadcast join would process all tiles in the few tasks that read the streamed side.
    tiled_pairs = left.join(right.hint("merge"), ["bucket", "tile_row", "tile_column"])
    return tiled_pairs.filter(candidate_condition).select(
        *aliased_columns(a="struct(a.line_id)", b="struct(b.line_id)")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still need comparisons, each with its ``buckets`` in descending size order.

    Lines need no comparison if they are in the same component, or if they have the same largest bucket and it
    is not the current one. Each such group is a ``circle``. Of a bucket's ``n_lines`` lines, the ``n_apart``
    outside its largest group are flagged ``is_apart``.
    """
    sorted_buckets_expr = "sort_array(collect_list(if(a.fingerprint = 0, struct(count, bucket), NULL)), false).bucket"
    line_buckets = settle(
        members.groupBy("a.line_id").agg(*aliased_columns(buckets=sorted_buckets_expr))
    )
    members = members.select("*", "a.line_id").join(lookup(line_buckets), "line_id")
    members = members.select(
        "*",
        *aliased_columns(circles="array(component, nullif(get(buckets, 0), bucket))"),
    )
    groups = members.selectExpr(
        "bucket", "posexplode(circles) AS (kind, circle)"
    ).filter("circle IS NOT NULL")
    n_lines = "sum(if(kind = 0, count, 0))"
    bucket_aggs = aliased_columns(
        largest="max(struct(count, kind, circle))",
        n_lines=n_lines,
        n_apart=f"{n_lines} - max(count)",
    )
    bucket_stats = (
        groups.groupBy("bucket", "kind", "circle")
        .count()
        .groupBy("bucket")
        .agg(*bucket_aggs)
    )
    unresolved = members.join(
        lookup(settle(bucket_stats.filter("n_apart > 0"))), "bucket"
    )
    return unresolved.select(
        "*", *aliased_columns(is_apart="NOT circles[largest.kind] <=> largest.circle")
    )


def _assign_block_buckets(lines: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Assign each line ``a`` to the fingerprint-block buckets it shares with other lines, with each bucket's ``count``."""
    bucket_exprs = [
        f"xxhash64({table_index}, fingerprint & {_long_literal(mask)})"
        for table_index, mask in enumerate(rule.masks())
    ]
    # Most shared buckets contain two or three unrelated lines. Recover their fingerprints from aggregates to avoid a join.
    middle_distance_expr = "if(count = 3, least(bit_count(mixed ^ lowest), bit_count(mixed ^ highest)), NULL)"
    fingerprint_aggs = aliased_columns(
        lowest="min(fingerprint)",
        highest="max(fingerprint)",
        mixed="bit_xor(fingerprint)",
    )
    shared_buckets = settle(
        union_all(
            lines.select("fingerprint", *aliased_columns(bucket=bucket_expr))
            for bucket_expr in bucket_exprs
        )
        .groupBy("bucket")
        .agg(*aliased_columns(count="count(*)"), *fingerprint_aggs)
        .filter(
            f"count > 3 OR count > 1 AND least(bit_count(lowest ^ highest), {middle_distance_expr}) <= {rule.max_bits}"
        )
        .select("bucket", "count")
    )
    entries = lines.select(
        "*", *aliased_columns(bucket=f"explode(array({comma_join(bucket_exprs)}))")
    )
    return _members(entries, shared_buckets)


def _assign_key_buckets(
    documents: DataFrame, lines: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Assign each line to its shared word and deletion buckets. Fingerprints are zeroed so that they filter out no pairs."""
    short_lines = lines.filter(f"n_chars <= {SHORT_LINE_CHARS}")
    deletion_buckets = generate_deletion_buckets(
        settle(_texts(documents, short_lines)), rule.allowed_edits("length(text)", "0")
    )
    deletion_buckets = settle(
        deletion_buckets.join(short_lines, "line_id").select(
            "bucket", "copies", "line_id", "n_chars"
        )
    )
    deletion_buckets = deletion_buckets.select("*", *aliased_columns(leader="bucket"))
    # The keys take more space than the texts, so process them in multiple passes to limit disk usage.
    n_passes = 1 if is_small(lines) else KEY_PASSES
    pass_filters = [
        f"pmod(leader, {n_passes}) = {pass_index}" for pass_index in range(n_passes)
    ]
    prefix_words = explode_prefix_words(repartition_if_small(lines))
    partial_counts = _aggregate_word_buckets(
        prefix_words, lines.count() * N_PREFIX_WORDS // n_passes
    )
    partial_counts = partial_counts.union(
        deletion_buckets.selectExpr(
            "leader", "bucket", "1L AS count", "line_id AS held"
        )
    )
    bucket_counts = partial_counts.groupBy("leader", "bucket").agg(
        *aliased_columns(count="sum(count)", held="bit_xor(held)")
    )
    shared_buckets = union_all(
        settle(bucket_counts.filter(f"{pass_filter} AND count > 1"))
        for pass_filter in pass_filters
    )
    # Near-duplicates share dozens of buckets. Deduplicate buckets with the same lines, keeping the longest prefix word.
    distinct_buckets = shared_buckets.groupBy("held", "count").agg(
        *aliased_columns(one="max(struct(leader, bucket))")
    )
    distinct_buckets = settle(distinct_buckets.select("one.*", "count"))
    matched_prefix_words = prefix_words.join(
        lookup(settle(distinct_buckets.select("leader").distinct())),
        "leader",
        "left_semi",
    )
    entries = union_all(
        df.selectExpr(
            "leader", "bucket", "copies", "line_id", "n_chars", "0L AS fingerprint"
        )
        for df in (generate_word_buckets(matched_prefix_words), deletion_buckets)
    )
    # A broadcast join writes no keys to disk, so one pass is enough when the bucket table is small.
    batches = (
        [entries] if is_small(distinct_buckets) else map(entries.where, pass_filters)
    )
    return union_all(
        _members(batch, distinct_buckets.drop("leader")) for batch in batches
    )


def _aggregate_word_buckets(prefix_words: DataFrame, rows_per_pass: int) -> DataFrame:
    """Partially aggregate each potentially shared word bucket into a line ``count`` and an XOR of line ids (``held``).

    Each line has dozens of buckets, almost all of them singletons. Repartitioning by prefix word (``leader``) first
    lets the task that generates them also drop them. Skewed prefix words that exceed one task's share are salted.
    """
    spark = prefix_words.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        rows_per_pass // PREFIX_WORDS_PER_TASK + 1,
    )
    rows_per_task = (
        rows_per_pass
        // max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )
    skewed_keys = settle(
        prefix_words.groupBy("leader").count().filter(f"count > {rows_per_task}")
    )
    salted = prefix_words.join(lookup(skewed_keys), "leader", "left").select(
        "*", *aliased_columns(part=f"pmod(line_id, count DIV {rows_per_task} + 1)")
    )
    return (
        generate_word_buckets(salted.repartition(n_tasks, "leader", "part"))
        .groupBy("leader", "part", "bucket")
        .agg(*aliased_columns(count="count(*)", held="bit_xor(line_id)"))
        .filter("count > 1 OR part IS NOT NULL")
        .drop("part")
    )


def _members(entries: DataFrame, shared: DataFrame) -> DataFrame:
    return settle(
        entries.join(lookup(shared), "bucket").select(
            "bucket", "count", *aliased_columns(a=_LINE_STRUCT)
        )
    )


def _filter_candidate_members(members: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Keep each line ``a`` only in the buckets where it may have a match."""
    small_buckets = members.filter(f"count < {LARGE_BUCKET_THRESHOLD}")
    other_members = small_buckets.selectExpr("bucket AS other_bucket", "a AS b")
    candidates = small_buckets.join(
        other_members,
        expr(f"bucket = other_bucket AND {_prefilter_condition(rule)}"),
        "left_semi",
    )
    return candidates.union(members.filter(f"count >= {LARGE_BUCKET_THRESHOLD}"))


def _texts(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each line's normalised text, read from its first occurrence."""
    positions = lines.select("line_id", "first.*")
    positions = settle(
        positions.groupBy(*DOCUMENT_KEY).agg(
            *aliased_columns(wanted="collect_list(struct(line_id, line_no))")
        )
    )
    return (
        join_findings(documents.select("doc_id", "text"), positions, "inner")
        .select("wanted", evaluate_once(own=r"split(text, '\n')"))
        .selectExpr(
            "inline(transform(wanted, it -> named_struct('line_id', it.line_id, 'line', own[it.line_no])))"
        )
        .select("line_id", *aliased_columns(text=normalise_line("line")))
    )


def _prefilter_condition(rule: LineMatchRule) -> str:
    """Build a SQL predicate on lines ``a`` and ``b`` from the checks that do not need their texts."""
    return f"""a.line_id != b.line_id AND bit_count(a.fingerprint ^ b.fingerprint) <= {rule.max_bits}
        AND abs(a.n_chars - b.n_chars) <= {rule.allowed_edits("a.n_chars", "b.n_chars")}"""


def _verify_pairs(pairs: DataFrame, texts: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Verify each distinct pair by edit distance. Pairs are small but expensive, so data size must not determine parallelism."""
    with_texts = (
        repartition_if_small(
            pairs.select(
                *aliased_columns(
                    a="least(a.line_id, b.line_id)", b="greatest(a.line_id, b.line_id)"
                )
            ).distinct()
        )
        .join(lookup(texts.toDF("a", "text_a")), "a")
        .join(lookup(texts.toDF("b", "text_b")), "b")
    )
    return within_edits(
        with_texts, rule.allowed_edits("length(text_a)", "length(text_b)")
    ).select("a", "b")


def _long_literal(bits: int) -> str:
    return f"{bits - (bits >> 63 << 64)}L"
