"""Encode and decode a corpus with a byte-level BPE vocabulary, without a shuffle.

Token ids are packed into the binary ``token_ids`` column as little-endian unsigned 32-bit integers.
"""

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillbook.llm.transducers import MergeTransducer, StreamDecoder, require_all_bytes
from tillbook.llm.workers import MEGABYTE, ArrayMemoCache, map_slices
from tillbook.operators.partitioning import repartition_if_small

# Pre-tokenization regex that splits text into independently encoded pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
CACHE_BYTES = 224 * MEGABYTE
BYTES_PER_TRANSITION = 260
# Larger caches take longer to search, so batch size scales with cache size to amortise the cost.
CACHE_BYTES_PER_TEXT_BYTE = 64
_ENCODED_SCHEMA = "n_tokens bigint, token_ids binary"


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary with a base64 token and its rank on each line."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    documents: DataFrame, ranks: Mapping[bytes, int], cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every row, including duplicates and null ids.

    Text is never truncated, and special tokens are treated as ordinary text. Null or empty text produces
    no tokens. Other columns are ignored. ``cache_bytes`` is each Python worker's memory budget for cached
    transitions and words; it only affects performance.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    encoder = _Encoder(ranks, cache_bytes)
    return map_slices(
        texts,
        ["text"],
        encoder,
        _ENCODED_SCHEMA,
        cache_bytes // CACHE_BYTES_PER_TEXT_BYTE,
    )


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for every row. Null ids decode to an empty string."""
    ids = encoded.selectExpr("doc_id", "token_ids", "token_ids AS input")
    return map_slices(ids, ["input"], _Decoder(ranks), "text string")


def round_trip(
    documents: DataFrame, ranks: Mapping[bytes, int], cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Encode and decode in one pass, returning the ``encode_documents`` columns plus the decoded ``text``."""
    encoder = _Encoder(ranks, cache_bytes)
    decoder = _Decoder(ranks)

    def encode_and_decode(texts: pa.BinaryArray) -> tuple[pa.Array, ...]:
        n_tokens, ids = encoder(texts)
        return n_tokens, ids, *decoder(ids)

    texts = repartition_if_small(documents.select("doc_id", "text"))
    return map_slices(
        texts,
        ["text"],
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, text string",
        cache_bytes // CACHE_BYTES_PER_TEXT_BYTE,
    )


class _Encoder:
    """Batch BPE encoder with word-level and piece-level caches.

    A space followed by non-whitespace always starts a piece, so text is first split into words there.
    The regex only runs on uncached words, and the transducer only on uncached pieces. The transducer's
    tables are several times the size of the vocabulary, so each worker builds its own.
    """

    def __init__(self, ranks: Mapping[bytes, int], cache_bytes: int):
        require_all_bytes(ranks)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._ranks = ranks
        self._max_transitions = cache_bytes * 8 // 10 // BYTES_PER_TRANSITION
        self._words = ArrayMemoCache(self._encode_words, cache_bytes // 10)
        self._pieces = ArrayMemoCache(self._encode_pieces, cache_bytes // 10)

    def __call__(self, texts: pa.BinaryArray) -> tuple[pa.Int64Array, pa.BinaryArray]:
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        )
        ids = _concat_parts(
            self._words(words), np.searchsorted(word_offsets, text_offsets)
        )
        return pc.divide(pc.binary_length(ids).cast(pa.int64()), 4), ids

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks, self._max_transitions)

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        pieces, offsets = [], [0]
        for word in words.view(pa.binary()).to_numpy(zero_copy_only=False):
            pieces += self._pattern.findall(
                word.decode(errors="replace"), concurrent=False
            )
            offsets.append(len(pieces))
        return _concat_parts(
            self._pieces(pa.array(pieces, pa.string())), np.array(offsets)
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Encode pieces in sorted order so that consecutive pieces reuse transitions, improving CPU cache locality."""
        sort_order = pc.sort_indices(pieces)
        sorted_pieces = (
            pieces.take(sort_order).view(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return pa.array(
            list(map(self._transducer.encode, sorted_pieces)), pa.binary()
        ).take(pc.sort_indices(sort_order))


class _Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def __call__(self, packed_ids: pa.BinaryArray) -> tuple[pa.StringArray]:
        texts = [
            "".join(self._decoder.stream(np.frombuffer(ids, "<u4").tolist()))
            for ids in packed_ids.to_pylist()
        ]
        return (pa.array(texts, pa.string()),)

    @cached_property
    def _decoder(self) -> StreamDecoder:
        return StreamDecoder(self._ranks)


def _concat_parts(parts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
