"""Synthetic corpora and helpers shared by the brute-force reference implementations."""

import random
import reprlib
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "line_nos",
        "line_id",
        "words",
        "fingerprint",
        "count",
        "kept",
        "score",
        "seed",
        "spans",
    ),
    *(
        "hex",
        "n_words",
        "component",
        "host",
        "wrapper",
        "turns",
        "layout",
        "token_ids",
        "a",
        "odd.name",
    ),
)


def generate_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if pos in positions else original
        for pos, original in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\n\x0b\x0c "),
    (903, "One"),
    (904, "ÀÉÎ İß ΟΔΟΣ 漢字かな 👩‍👩‍👧 á  x y\x1c\x00 it's <|endoftext|>"),
    (905, generate_text(905, 70_000)),
    (906, "x" * 20_000),
    (907, generate_text(907)),
    (907, generate_text(907)),
    (908, generate_text(908)),
    (908, generate_text(909)),
    (None, generate_text(910)),
    (None, None),
    (-(2**63), generate_text(911)),
]


def create_df(spark, rows: Iterable[tuple], schema: str):
    """Create a DataFrame from the rows, adding CONFLICTING_COLUMNS to expose column name collisions."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def documents(spark, rows: Iterable[tuple]):
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    return create_df(
        spark,
        [(*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def assert_rows_equal(actual_df, expected: Iterable[tuple]) -> None:
    actual_counts = Counter(map(tuple, actual_df.collect()))
    expected_counts = Counter(expected)
    assert actual_counts == expected_counts, reprlib.repr(
        {
            "surplus": list(actual_counts - expected_counts),
            "missing": list(expected_counts - actual_counts),
        }
    )


def measure_peak_memory_mb(func: Callable) -> float:
    """Return the peak memory allocated in this process while running `func`, in MiB."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def groups(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def simhash_from_hashes(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
