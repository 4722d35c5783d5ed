"""Data skipping that limits reads to the stored rows relevant to a batch.

A table's *span* is a numeric clustering key shared by rows that are likely to be read together, such
as a few hundred consecutive receipts from one till. Files are sorted by span, so readers can use
Parquet statistics and dictionaries to skip the pages and row groups of other spans.
"""

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join
from tillbook.storage.scratch import get_writer

NUMBERS_PER_SPAN = 500
MAX_LISTED_SPANS = 100_000
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2_000,
    "parquet.block.size": 32 * 1024 * 1024,
}


def sale_span_expr(sale_id: str) -> str:
    """Return a SQL expression that hashes the company, till and receipt number range parsed from a sale ID."""
    company = f"substring_index({sale_id}, ':', 2)"
    till = f"split_part({sale_id}, ':', -2)"
    return f"xxhash64({company}, {till}, {receipt_number_expr(sale_id)} div {NUMBERS_PER_SPAN})"


def receipt_number_expr(sale_id: str) -> str:
    return f"try_cast(substring_index({sale_id}, ':', -1) AS bigint)"


def append_by_span(
    frame: DataFrame, span_expr: str, path: str, *partition_cols: str
) -> None:
    """Append rows to a Parquet table, sorting each file by a derived ``span`` column.

    Rebalancing splits large partitions or spans across tasks and coalesces small ones.
    """
    rebalanced = frame.selectExpr("*", f"{span_expr} AS span").hint(
        "rebalance", *partition_cols or ["span"]
    )
    sorted_rows = rebalanced.sortWithinPartitions(*partition_cols, "span")
    get_writer(sorted_rows).options(**_FINE_GRAINED_PARQUET_OPTIONS).parquet(
        path, mode="append", partitionBy=list(partition_cols)
    )


def build_span_filter(batch: DataFrame, span_expr: str) -> str:
    """Build a SQL predicate matching rows whose span is null or occurs in the batch.

    Falls back to a full scan for bulk loads with more than ``MAX_LISTED_SPANS`` spans.
    """
    spans = (
        batch.selectExpr(f"{span_expr} AS span")
        .dropna()
        .distinct()
        .take(MAX_LISTED_SPANS + 1)
    )
    if len(spans) > MAX_LISTED_SPANS:
        return "true"
    return f"span IS NULL OR span IN ({comma_join(f'{row.span:d}L' for row in spans) or 'NULL'})"
