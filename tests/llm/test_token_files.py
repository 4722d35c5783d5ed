import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    assert_rows_equal,
)
from tillbook.llm import jobs
from tillbook.llm.text_encoder import TextEncoder, WordEncoder
from tillbook.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tillbook.llm.workers import ArrayMemoCache

ROWS = [*((n * 7 % 50, generate_text(n, n)) for n in range(50)), *EDGE_CASE_ROWS]


def reference_encode(vocabulary: str, rows: list[tuple]) -> list[tuple]:
    """Return each row's doc ID, start offset and packed token IDs by calling the tokenizer directly."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is not None,
            row[0],
            int.from_bytes(
                xxhash.xxh64_digest((row[1] or "").encode(), 42), signed=True
            ),
        )

    tokenizer, rows = Tokenizer.from_file(jobs.vocabulary_file(vocabulary)), sorted(
        rows, key=sort_key
    )
    tokens_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, tokens_per_doc), initial=0)
    return [
        (row[0], start, np.array(token_ids, "<u4").tobytes())
        for row, start, token_ids in zip(rows, offsets, tokens_per_doc)
    ]


def test_per_word_encoding_matches_full_text_encoding(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids))
        for doc_id, start, packed_ids in reference_encode(jobs.WORD_VOCABULARY, ROWS)
    ]
    assert_rows_equal(jobs.token_file_index(spark, tmp_path), expected)


def test_word_encoder_matches_text_encoder_on_unicode_and_special_tokens():
    rng = random.Random(1)
    path = jobs.vocabulary_file(jobs.WORD_VOCABULARY)
    fragments = [
        *"aS.'!_<|1 \t",
        "İ",
        "Σ",
        "ß",
        "e\N{COMBINING ACUTE ACCENT}",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5_000)]
    texts += [f"{char} A{char}. {char}{char}z" for char in map(chr, range(0x600))]
    assert WordEncoder(path)(pa.array(texts)) == TextEncoder(path)(pa.array(texts))


@pytest.mark.parametrize(
    "packing", [PackingConfig(2, 16, 30), PackingConfig(2, 1, 100)]
)
def test_documents_and_sequences_round_trip_across_multiple_files(
    spark, setting, tmp_path, packing
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = f"{tmp_path}/tokens"
    expected = reference_encode("byte_bpe_50k.json", ROWS)
    encoder = TextEncoder(jobs.vocabulary_file("byte_bpe_50k.json"))
    manifest = (
        write_token_files(documents(spark, ROWS), output_dir, encoder, packing)
        .orderBy("start")
        .collect()
    )
    (tmp_path / "tokens" / "tokens-000001-of-a-lost-attempt.arrow").write_bytes(
        b"cut short"
    )
    assert_rows_equal(read_token_files(spark, output_dir), expected)

    token_ids = []
    for entry in manifest:
        with TokenFile(f"{output_dir}/{entry.file}") as token_file:
            allocated_before = pa.total_allocated_bytes()
            sequences = [token_file[i] for i in reversed(range(len(token_file)))]
            assert pa.total_allocated_bytes() <= allocated_before
            assert {len(array) for sequence in sequences for array in sequence} == {
                packing.sequence_length
            }
            token_ids += [
                token_id
                for input_ids, mask in reversed(sequences)
                for token_id in input_ids.filter(mask).to_pylist()
            ]
    assert len(manifest) > 1 and np.array(token_ids, "<u4").tobytes() == b"".join(
        row[2] for row in expected
    )


def test_empty_input_writes_no_token_files_and_existing_directory_is_rejected(
    spark, tmp_path
):
    encoder = TextEncoder(jobs.vocabulary_file(jobs.WORD_VOCABULARY))
    args = (documents(spark, []), f"{tmp_path}/tokens", encoder, PackingConfig(2))
    assert (
        write_token_files(*args).isEmpty()
        and read_token_files(spark, args[1]).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_array_memo_cache_returns_correct_values_under_eviction():
    cache = ArrayMemoCache(
        lambda keys: pa.array([key[::-1].encode() for key in keys.to_pylist()]),
        budget=500,
    )
    for seed in [1, 1, 2, 1, 3, 2]:
        words = generate_text(seed).split()
        assert cache(pa.array(words)).to_pylist() == [
            word[::-1].encode() for word in words
        ]
