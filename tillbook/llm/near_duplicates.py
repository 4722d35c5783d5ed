"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.llm.byte_index import find_spanning_edges
from tillbook.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    lookup,
    deduplicate_documents,
    settle,
    exclude_documents,
)
from tillbook.llm.workers import map_texts
from tillbook.operators.components import connected_components

HASH_SEED = 42
SHINGLES_PER_BATCH = 0xFFFF


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the document key, ``fingerprint``, ``component_id`` and ``is_kept`` for each row.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. A component's id is its lowest ``doc_id`` (nulls last), and that document is the
    one kept; different texts with the same id are ordered by hash. Texts are hashed in full regardless
    of length. Null texts and texts without words get fingerprint 0 and are matched like any other.
    Duplicate rows get identical results, and other columns are ignored.
    """
    fingerprint_fn = partial(_fingerprint_row, shingle_words=shingle_words)
    fingerprinted = settle(
        map_texts(
            select_keyed_texts(documents),
            ["text"],
            fingerprint_fn,
            "fingerprint bigint",
        )
    )
    sort_key_expr = "struct(doc_id IS NULL AS is_unnamed, doc_id, text_hash)"
    distinct_fingerprints = settle(
        fingerprinted.groupBy("fingerprint").agg(
            *aliased_columns(first=f"min({sort_key_expr})")
        )
    )

    component_labels = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    canonical_by_component = (
        distinct_fingerprints.join(component_labels, "fingerprint")
        .groupBy("component")
        .agg(*aliased_columns(keeper="min(first)"))
    )
    canonical = distinct_fingerprints.join(
        component_labels.join(lookup(settle(canonical_by_component)), "component"),
        "fingerprint",
        "left",
    )
    canonical = settle(
        canonical.selectExpr("fingerprint", "coalesce(keeper, first) AS keeper")
    )
    return fingerprinted.join(canonical, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        *aliased_columns(
            component_id="keeper.doc_id", is_kept=f"{sort_key_expr} <=> keeper"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``group_near_duplicates``."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_documents(documents), groups.filter("NOT is_kept")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _fingerprint_row(text: bytes, shingle_words: int) -> tuple[int]:
    return (fingerprint(text, shingle_words),)
