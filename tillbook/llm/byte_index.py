"""Links 64-bit fingerprints within a Hamming distance using an inverted index of their bytes.

Fingerprints that differ in at most d bits match in at least 8 - d of their 8 byte positions. Pairs
are counted across the (position, byte) posting lists, those with at least 8 - d matches become
candidates, and each candidate is verified against the exact Hamming distance.

A single index would put 1/256 of the corpus in every posting list. It is therefore sharded by the
values of a few anchor bytes, with enough anchor sets that any 8 - d positions contain one.
An oversized shard is split into slices, and each pair of slices forms a separate cell. Each task
returns a spanning forest for its cells rather than every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.llm.corpus import settle
from tillbook.operators.partitioning import broadcast_if_small

FINGERPRINT_BYTES = 8
SLICE_SIZE = 256
MAX_PAIRS_PER_BATCH = 1 << 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be a staged table with one row per distinct ``fingerprint``.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"No shared byte is guaranteed at a distance of {max_distance} bits"
        )
    min_matches = FINGERPRINT_BYTES - max_distance
    # Use enough anchor bytes to leave about one chance collision per posting list. This does not affect connectivity.
    anchor_width = min(fingerprints.count().bit_length() // 8, min_matches - 1)
    masks = comma_join(
        f"{_byte_mask(anchor)}L"
        for anchor in choose_anchor_positions(anchor_width, min_matches)
    )
    entries = fingerprints.select(
        "fingerprint", *aliased_columns(anchor=f"explode(array({masks}))")
    )
    entries = entries.select(
        "*", *aliased_columns(shard="xxhash64(anchor, fingerprint & anchor)")
    )

    slice_counts = entries.groupBy("shard").agg(
        *aliased_columns(slices=f"int(ceil(count(*) / {slice_size}))")
    )
    oversized_shards = settle(slice_counts.filter("slices > 1"))
    return (
        entries.join(
            broadcast_if_small(oversized_shards, oversized_shards), "shard", "left"
        )
        .fillna({"slices": 1})
        .select(
            "*",
            *aliased_columns(
                own="int(pmod(xxhash64(fingerprint), slices))",
                other="explode(sequence(0, slices - 1))",
            ),
        )
        .select(
            *aliased_columns(
                cell="xxhash64(shard, least(own, other), greatest(own, other))"
            ),
            "anchor",
            "fingerprint",
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(
                _find_cell_edges, max_distance=max_distance, anchor_width=anchor_width
            ),
            "a bigint, b bigint",
        )
    )


def choose_anchor_positions(width: int, min_matches: int) -> list[tuple[int, ...]]:
    """Greedily choose sets of ``width`` byte positions so that any ``min_matches`` positions contain one of the sets."""
    uncovered = list(map(set, combinations(range(FINGERPRINT_BYTES), min_matches)))
    anchors = []
    while uncovered:
        best = max(
            combinations(range(FINGERPRINT_BYTES), width),
            key=lambda anchor: sum(map(set(anchor).issubset, uncovered)),
        )
        anchors.append(best)
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(best)
        ]
    return anchors


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        [255 * (position in positions) for position in range(FINGERPRINT_BYTES)],
        "little",
        signed=True,
    )


def _find_cell_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    for cells, anchors, fingerprints in _rebatch_by_cell(batches):
        a, b, shared_bytes = _count_shared_bytes(cells, anchors, fingerprints)
        is_candidate = shared_bytes + anchor_width >= FINGERPRINT_BYTES - max_distance
        a, b = a[is_candidate], b[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = fingerprints[
            _find_component_roots(len(cells), a[is_match], b[is_match])
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup rows sorted by cell into batches of complete cells, each with a bounded number of pairs."""
    rows = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        _, cell_starts, cell_sizes = np.unique(
            rows[0], return_index=True, return_counts=True
        )
        batch_ids = np.cumsum(cell_sizes**2) // MAX_PAIRS_PER_BATCH
        batch_ids[-1] += 1
        *complete_batches, rows = np.split(
            rows, cell_starts[1:][np.diff(batch_ids) > 0], axis=1
        )
        yield from complete_batches
    yield rows


def _count_shared_bytes(
    cells: np.ndarray, anchors: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row pairs in each cell that share non-anchor bytes, and the number of such bytes per pair."""
    rows, positions = np.nonzero(
        anchors.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0
    )
    values = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)[rows, positions]
    posting_keys = (
        np.searchsorted(cells, cells)[rows] * FINGERPRINT_BYTES + positions
    ) * 256 + values
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    rows = rows[order]

    entries = np.arange(len(posting_keys))
    n_following = np.searchsorted(posting_keys, posting_keys, "right") - entries - 1
    first = np.repeat(entries, n_following)
    second = (
        first
        + 1
        + np.arange(len(first))
        - np.repeat(np.cumsum(n_following) - n_following, n_following)
    )
    pairs, shared_bytes = np.unique(
        rows[first] << 32 | rows[second], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, shared_bytes


def _find_component_roots(n_rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
