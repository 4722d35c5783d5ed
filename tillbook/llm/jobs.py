"""Jobs that run each corpus operator on the tables in a data folder with production settings.

Vocabularies are read from ``tokenizer_folder``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.sql import aliased_columns
from tillbook.llm.byte_bpe import load_ranks, round_trip
from tillbook.llm.corpus import read_table
from tillbook.llm.decontamination import find_overlaps
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.quality_classifier import score_quality
from tillbook.llm.quality_rules import evaluate_quality_rules
from tillbook.llm.secret_scan import DETECTORS, find_secrets
from tillbook.llm.text_encoder import WordEncoder
from tillbook.llm.token_files import PackingConfig, read_token_files, write_token_files
from tillbook.storage.scratch import create_session_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
GOOD_SCORE_THRESHOLD = 0.3


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlaps between documents and benchmark items, with their positions."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return find_overlaps(*tables).drop("text_hash")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    hex_fingerprint = aliased_columns(
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))"
    )
    return groups.select("doc_id", *hex_fingerprint, "component_id", "is_kept")


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    encoder = WordEncoder(vocabulary_file(WORD_VOCABULARY, tokenizer_folder))
    output_path = f"{create_session_folder(spark)}/tokens"
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        encoder,
        PackingConfig(END_OF_DOCUMENT),
    )
    validation_cols = aliased_columns(
        n_tokens="length(token_ids) DIV 4", ids_crc32="crc32(token_ids)"
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", *validation_cols
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality_rules(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        *aliased_columns(reasons="array_join(failed_rules, ',')"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the quality classifier, holding out a fifth of the labels for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return score_quality(
        read_table(spark, folder, "documents"), train_labels
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {GOOD_SCORE_THRESHOLD}D) AS predicted",
    )


def byte_bpe_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return encode_and_verify(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("token_ids")


def encode_and_verify(
    documents: DataFrame, tokenizer_folder: str | None = None, **options
) -> DataFrame:
    """Return each document's token count, digests for verifying the round trip, and ``token_ids``."""
    ranks = load_ranks(vocabulary_file(BYTE_VOCABULARY, tokenizer_folder))
    digest_cols = aliased_columns(
        ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(text, 256)"
    )
    return round_trip(documents, ranks, **options).select(
        "doc_id", "n_tokens", *digest_cols, "token_ids"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of credentials in each document. Secret values are not included in the output."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    strong_kinds = [detector.name for detector in DETECTORS if detector.is_strong]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *aliased_columns(
            **{
                f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
                for kind in strong_kinds
            },
            base_sha256=f"sha2({format_spans('filter(spans, span -> span.is_strong)')}, 256)",
            spans=format_spans("spans"),
        ),
    )


def vocabulary_file(name: str, tokenizer_folder: str | None = None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)
