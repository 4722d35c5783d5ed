"""Finds benchmark passages in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's ``#`` positions and ignores those at its ``-`` positions, so it
tolerates substitutions that would break every contiguous n-gram. Document seeds are joined to benchmark
seeds, and each hit is verified by comparing the surrounding words. A bitmap of the benchmark seeds
filters out nearly all document seeds before the shuffle, with no false negatives.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    evaluate_once,
    select_keyed_texts,
    lookup,
    settle,
    exclude_documents,
)
from tillbook.llm.workers import map_texts

BITMAP_BITS = 1 << 27
# Tolerates one substitution anywhere in a seven-word window.
SHORT_MASK = "##-##"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# In scripts written without spaces, each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]+"
_SEPARATOR, _IN_WORD, _OWN_WORD = range(3)
# Limits memory use: each character is an object of about 80 bytes until joined, and Unicode has over a million.
_CHARS_PER_CHUNK = 4096
# Padding value for both ends of a text's word hashes.
_NO_WORD = 0


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must be lossless: for any substitution positions, some mask placement must avoid them all.
    An item shorter than the window is allowed proportionally fewer substitutions, rounded down.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self):
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(f"No mask avoids substitutions at the words {uncovered}")

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return lossless masks for an item of 1 to ``window`` words."""
        max_substitutions = n_words * self.substitutions // self.window
        candidates = (
            self.masks,
            ("#" * n_words,),
            (SHORT_MASK,),
            ("#" * (n_words // (max_substitutions + 1)),),
        )
        return next(
            masks
            for masks in candidates
            if _find_uncovered_substitutions(masks, n_words, max_substitutions) is None
        )

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        return max(
            size - len(mask)
            for size in range(1, self.window + 1)
            for mask in self.masks_for(size)
        )


def _find_uncovered_substitutions(
    masks: tuple[str, ...], window: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions that no mask placement avoids, or None if the masks are lossless."""
    placements = [
        {shift + offset for offset, char in enumerate(mask) if char == "#"}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    candidates = combinations(range(window), substitutions)
    return next(
        (
            positions
            for positions in candidates
            if not any(placement.isdisjoint(positions) for placement in placements)
        ),
        None,
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    The output has the document key, ``item_id``, and ``first_word`` and ``last_word``, which are zero-based
    word offsets in the document. Words are runs of letters and digits, compared case-insensitively. By default
    an item of 7 to 12 words allows one substitution. Shorter items must match in full, with no minimum length:
    an item of one common word overlaps every document containing it. Null and empty texts match nothing.
    A passage shared by several items is reported for each of them.
    Duplicate rows are reported once, a null id is treated like any other, and other columns are ignored.

    Increase ``bitmap_bits`` as needed to keep it around a hundred times the benchmark's word count or more.
    """
    hits, passage_items = _find_passage_matches(documents, benchmark, rule, bitmap_bits)
    spans = aliased_columns(first_word="min(first_word)", last_word="max(last_word)")
    return (
        hits.join(lookup(settle(passage_items)), "passage")
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(*spans)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the documents for which ``find_overlaps`` finds no match, preserving all columns."""
    return exclude_documents(
        documents, _find_passage_matches(documents, benchmark, rule, BITMAP_BITS)[0]
    )


def _find_passage_matches(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule, bitmap_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document spans matching the ``passage`` around each seed, and a passage-to-item mapping.

    Passages are deduplicated before comparison, so one shared by many items is compared only once.
    """
    min_matches = (
        f"int(item_window - item_window * {rule.substitutions} DIV {rule.window})"
    )
    passages = settle(
        _extract_seeds(benchmark.select("item_id", "text"), _SeedFinder(rule))
        .select("*", *aliased_columns(item_window=f"least(n_words, {rule.window})"))
        .select(
            "item_id",
            "item_window",
            "seed",
            *aliased_columns(item_words="words", needed=min_matches),
        )
        .select("*", *aliased_columns(passage="xxhash64(item_words, needed)"))
    )
    item_seeds = settle(
        passages.select("seed", "passage", "item_words", "needed").distinct()
    )
    active_masks = {
        mask
        for (size,) in passages.select("item_window").distinct().collect()
        for mask in rule.masks_for(size)
    }
    doc_seeds = _extract_seeds(
        select_keyed_texts(documents),
        _SeedFinder(rule, _SeedBitmap(item_seeds, bitmap_bits), active_masks),
    )

    match_positions = f"filter(sequence(0, size(words) - 1), i -> words[i] = item_words[i] AND words[i] != {_NO_WORD})"
    runs = "transform(agreeing, (first, i) -> named_struct('first', first, 'last', get(agreeing, i + needed - 1)))"
    span = aliased_columns(
        first_word="words_start + array_min(windows.first)",
        last_word="words_start + array_max(windows.last)",
    )
    hits = (
        doc_seeds.join(lookup(item_seeds), "seed")
        .select("*", *aliased_columns(agreeing=match_positions))
        .select(
            "*",
            evaluate_once(
                windows=f"filter({runs}, run -> run.last - run.first < {rule.window})"
            ),
        )
        .filter("size(windows) > 0")
        .select(*DOCUMENT_KEY, "passage", *span)
    )
    return hits, passages.select("passage", "item_id").distinct()


def _extract_seeds(texts: DataFrame, finder: "_SeedFinder") -> DataFrame:
    output_schema = "n_words int, seeds array<struct<seed: bigint, words_start: int, words: array<int>>>"
    return (
        map_texts(texts, ["text"], finder, output_schema)
        .selectExpr("*", "inline(seeds)")
        .drop("seeds")
    )


class _SeedBitmap:
    """A bitmap filter for seeds. Only non-zero cells are serialised; the dense array is built on the workers.

    At most one row per 64 bits is collected to the driver, regardless of benchmark size.
    """

    def __init__(self, seeds: DataFrame, bits: int):
        self._n_cells = max(bits // 64, 1)
        cells = seeds.groupBy(
            *aliased_columns(cell=f"pmod(shiftright(seed, 6), {self._n_cells})")
        )
        nonzero_cells = cells.agg(
            *aliased_columns(bits="bit_or(shiftleft(1L, int(seed & 63)))")
        ).toArrow()
        self._places = nonzero_cells["cell"].to_numpy()
        self._bits = nonzero_cells["bits"].to_numpy()

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        return self._cells[(seeds >> 6) % self._n_cells] >> (seeds & 63) & 1 == 1

    @cached_property
    def _cells(self) -> np.ndarray:
        cells = np.zeros(self._n_cells, np.int64)
        cells[self._places] = self._bits
        return cells


class _SeedFinder:
    """Extracts a text's word count and seeds, each with the hashes of its surrounding words.

    Benchmark items use the masks for their length. Documents use all ``active_masks``, with seeds filtered by ``bitmap``.
    """

    def __init__(
        self,
        rule: OverlapRule,
        bitmap: _SeedBitmap | None = None,
        active_masks: set[str] | None = None,
    ):
        self._lead = rule.lead
        self._window = rule.window
        self._bitmap = bitmap
        masks_by_length = [(), *map(rule.masks_for, range(1, rule.window + 1))]
        masks = sorted(set().union(*masks_by_length))
        is_active = np.array(
            [active_masks is None or mask in active_masks for mask in masks]
        )
        self._suits = np.array(
            [
                [mask in length_masks for mask in masks]
                for length_masks in masks_by_length
            ]
        )[:, is_active]
        self._spans = np.array([len(mask) for mask in masks])[is_active]
        is_hashed = np.array(
            [
                [char == "#" for char in mask.ljust(max(map(len, masks)))]
                for mask in masks
            ]
        ).T
        rng = np.random.default_rng(0)
        self._weights = (is_hashed * (rng.integers(1 << 63, size=is_hashed.shape) | 1))[
            :, is_active
        ]
        self._letter_weights = rng.integers(1 << 63, size=256)
        self._classes = _character_classes()

    def __call__(self, text: bytes) -> tuple[int, list]:
        hashes = self._word_hashes(text)
        n_words = len(hashes)
        padded_hashes = np.full(self._lead + n_words + self._window, _NO_WORD)
        padded_hashes[self._lead : -self._window] = hashes
        seeds = (
            sliding_window_view(padded_hashes[self._lead :], len(self._weights))[
                :n_words
            ]
            @ self._weights
            >> 8
        )
        is_candidate = np.arange(n_words)[:, None] + self._spans <= n_words
        if self._bitmap is None:
            is_candidate &= self._suits[min(n_words, self._window)]
        else:
            is_candidate &= self._bitmap.may_hold(seeds)
        context_size = self._lead + self._window
        return n_words, [
            (
                int(seeds[start, mask]),
                start - self._lead,
                padded_hashes[start : start + context_size].tolist(),
            )
            for start, mask in np.argwhere(is_candidate).tolist()
        ]

    def _word_hashes(self, text: bytes) -> np.ndarray:
        """Hash each word to the upper 32 bits of the sum of its code points, using a random weight per position."""
        normalised = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        code_points = np.frombuffer(f" {normalised}".encode("utf-32-le"), "<u4")
        classes = self._classes.take(code_points)
        letter_indices = np.flatnonzero(classes != _SEPARATOR)
        starts = np.flatnonzero(
            (classes.take(letter_indices) == _OWN_WORD)
            | (classes.take(letter_indices - 1) != _IN_WORD)
        )
        offsets = np.arange(len(letter_indices)) - np.repeat(
            starts, np.diff(starts, append=len(letter_indices))
        )
        weighted = code_points.take(letter_indices) * self._letter_weights.take(
            offsets & 255
        )
        return np.add.reduceat(weighted, starts) >> 32


def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _SEPARATOR, np.uint8)
    for chunk_start in range(0, len(classes), _CHARS_PER_CHUNK):
        characters = "".join(
            map(chr, range(len(classes))[chunk_start : chunk_start + _CHARS_PER_CHUNK])
        )
        for pattern, char_class in (
            (_WORD_PATTERN, _IN_WORD),
            (_UNSPACED_SCRIPT_PATTERN, _OWN_WORD),
        ):
            for match in regex.finditer(pattern, characters):
                classes[chunk_start + match.start() : chunk_start + match.end()] = (
                    char_class
                )
    return classes
