"""Checks exactly whether two normalised lines are within a given edit distance.

Levenshtein distance takes quadratic time, so cheaper bounds are tried first. Any edit script gives an
upper bound, and editing only the gaps between shared words confirms nearly all true matches.
The distances between prefixes and between suffixes give lower bounds that prune nearly all other pairs.
The rest need the exact distance, after three more cheap upper bounds if the lines are long and share most words.
"""

from pyspark.sql import DataFrame

from tillbook.llm.corpus import evaluate_once

MIN_LOOKAHEAD, MAX_LOOKAHEAD = 3, 64
ANCHOR_WORDS = 3
# Longer gaps between anchors are scored as a full replacement, since their exact distance is expensive.
GAP_WORDS = 32
CHUNK_CHARS = 256
PROBE_BYTES = 12
# Above this edit threshold, comparing prefixes and suffixes costs far more than the upper bounds for a true match.
MAX_END_EDITS = 1024


def within_edits(pairs: DataFrame, max_edits: str) -> DataFrame:
    """Return the rows whose ``text_a`` and ``text_b`` have a Levenshtein distance of at most ``max_edits``."""
    sizes = evaluate_once(
        length_a="length(text_a)", length_b="length(text_b)", allowed=max_edits
    )
    candidates = pairs.select("*", sizes).filter(
        ends_within_edits("allowed", "length_a", "length_b")
    )
    candidates = candidates.select(
        "*", evaluate_once(words_a="split(text_a, ' ')", words_b="split(text_b, ' ')")
    )
    shares_most_words = "3 * size(array_intersect(words_a, words_b)) >= 2 * (size(array_distinct(words_a)) - 1)"
    # Levenshtein fills a band twice as wide as the edit threshold, so extra bounds only save work when it is large.
    extra_bounds = " OR ".join(
        f"{bound()} <= allowed"
        for bound in (
            _wordwise_upper_bound,
            _word_skip_upper_bound,
            _chunkwise_upper_bound,
        )
    )
    bounds = f"{_anchor_upper_bound()} <= allowed OR allowed > {CHUNK_CHARS} AND {shares_most_words} AND ({extra_bounds})"
    return candidates.filter(
        f"{bounds} OR levenshtein(text_a, text_b, allowed) >= 0"
    ).select(pairs.columns)


def ends_within_edits(
    max_edits: str, length_a: str = "length(text_a)", length_b: str = "length(text_b)"
) -> str:
    """Build a cheap SQL prefilter that keeps every ``within_edits`` match but few pairs that only share a passage.

    Trimming the same number of characters from the same end of two texts never increases their distance. The
    remaining prefix or suffix is just long enough for unrelated texts to exceed ``max_edits``, and is not
    compared if it looks similar. Counting characters scans the text, so pass the lengths if they are known.
    """
    trim_length = (
        f"(greatest({length_a}, {length_b}) - int(({max_edits}) * 8 DIV 5) - 4)"
    )
    prefixes = f"left(text_a, {length_a} - {trim_length}), left(text_b, {length_b} - {trim_length})"
    suffixes = f"right(text_a, {length_a} - {trim_length}), right(text_b, {length_b} - {trim_length})"
    conditions = []
    for affixes, window, starts in (
        (prefixes, f"substring(binary(text_b), 1, {max_edits})", (1, PROBE_BYTES + 1)),
        (
            suffixes,
            f"substring(binary(text_b), -({max_edits}))",
            (-PROBE_BYTES, -2 * PROBE_BYTES),
        ),
    ):
        probes = (
            f"contains({window}, substring(binary(text_a), {start}, {PROBE_BYTES}))"
            for start in starts
        )
        conditions.append(
            f"({' OR '.join(probes)} OR levenshtein({affixes}) <= {max_edits})"
        )
    return f"({max_edits} > {MAX_END_EDITS} OR {' AND '.join(conditions)})"


def _anchor_upper_bound() -> str:
    """Build an upper bound by matching a two-word anchor every few words within a lookahead and summing the gap costs."""

    def make_state(offset_a: str, offset_b: str, cost: str) -> str:
        return f"named_struct('a', {offset_a}, 'b', {offset_b}, 'cost', {cost})"

    def peek_words(side: str, count: str) -> str:
        return f"slice(words_{side}, at.{side} + 1, {count})"

    def add_gap_cost(n_a: str, n_b: str) -> str:
        gap_a = f"concat_ws(' ', {peek_words('a', n_a)}, '')"
        gap_b = f"concat_ws(' ', {peek_words('b', n_b)}, '')"
        replacement_cost = f"greatest(length({gap_a}), length({gap_b}))"
        use_exact_distance = (
            f"at.cost <= allowed AND greatest({n_a}, {n_b}) <= {GAP_WORDS}"
        )
        return f"at.cost + if({use_exact_distance}, levenshtein({gap_a}, {gap_b}), {replacement_cost})"

    gap = "upto - at.a"
    lookahead = f"least(2 * ({gap}) + {MIN_LOOKAHEAD}, {MAX_LOOKAHEAD})"
    match_position = (
        f"int(array_position({peek_words('b', lookahead)}, get(words_a, upto - 1)))"
    )
    is_anchor = "place > 0 AND get(words_b, at.b + place) = get(words_a, upto)"
    is_unchanged = (
        f"{gap} <= {ANCHOR_WORDS} AND {peek_words('a', gap)} = {peek_words('b', gap)}"
    )
    anchored_state = make_state("upto", "at.b + place", add_gap_cost(gap, "place"))
    step = f"""CASE WHEN at.cost > allowed THEN at
        WHEN {is_unchanged} THEN {make_state("upto", f"at.b + {gap}", "at.cost")}
        ELSE transform(array({match_position}), place -> if({is_anchor}, {anchored_state}, at))[0] END"""
    anchor_positions = f"sequence(0, size(words_a), {ANCHOR_WORDS})"
    total_cost = add_gap_cost("size(words_a) - at.a", "size(words_b) - at.b")
    return f"aggregate({anchor_positions}, {make_state(*'000')}, (at, upto) -> {step}, at -> {total_cost})"


def _wordwise_upper_bound() -> str:
    """Build an upper bound by summing the edit distances between words at the same position."""
    cost = "CASE WHEN x = y THEN 0 ELSE coalesce(levenshtein(x, y), length(coalesce(x, y)) + 1) END"
    return f"aggregate(zip_with(words_a, words_b, (x, y) -> {cost}), 0, (total, n) -> total + n)"


def _word_skip_upper_bound() -> str:
    """Build an upper bound by greedily matching words within a lookahead and scoring the gaps as full replacements."""

    def make_state(next_index: str, n_missed: str, gap: str, cost: str) -> str:
        return f"named_struct('next', {next_index}, 'missed', {n_missed}, 'gap', {gap}, 'cost', {cost})"

    def peek_words(count: str) -> str:
        return f"slice(words_b, at.next + 1, {count})"

    match_position = f"int(array_position({peek_words(f'least(at.missed + {MIN_LOOKAHEAD}, {MAX_LOOKAHEAD})')}, word))"
    skipped_chars = f"length(array_join({peek_words('place')}, ' ')) - length(word)"
    matched_state = make_state(
        "at.next + place", "0", "0", f"at.cost + greatest(at.gap, {skipped_chars})"
    )
    unmatched_state = make_state(
        "at.next", "at.missed + 1", "at.gap + length(word) + 1", "at.cost"
    )
    step = f"""if(word = get(words_b, at.next), {make_state("at.next + 1", "0", "0", "at.cost + at.gap")},
        transform(array({match_position}), place -> if(place > 0, {matched_state}, {unmatched_state}))[0])"""
    remaining_chars = f"length(concat_ws(' ', '', {peek_words('size(words_b)')}))"
    return f"aggregate(words_a, {make_state(*'0000')}, (at, word) -> {step}, at -> at.cost + greatest(at.gap, {remaining_chars}))"


def _chunkwise_upper_bound() -> str:
    """Build an upper bound by summing the edit distances between fixed-size chunks at the same offset."""
    starts = f"sequence(1, greatest(length(text_a), length(text_b), 1), {CHUNK_CHARS})"
    cost = f"levenshtein(substring(text_a, start, {CHUNK_CHARS}), substring(text_b, start, {CHUNK_CHARS}))"
    return f"aggregate({starts}, 0, (total, start) -> total + {cost})"
