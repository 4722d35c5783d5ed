"""Check that every receipt number in a series is either used or voided, but never both."""

from pyspark.sql import DataFrame

from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.documents import IS_VOID, VOID_ROOT, read_documents
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.payloads import contains_element_name_expr
from tillbook.operators.ranges import find_range_gaps, find_points_in_ranges
from tillbook.operators.sales import exclude_cancelled, join_headers
from tillbook.operators.unions import union_all
from tillbook.storage.scratch import stage

SERIES_KEY = [*COMPANY_KEY, "caixa"]

# A document covers its own number. A void with a valid last_number covers the whole range up to it.
_COVERED_RANGE_EXPRS = ("numccf AS low", "greatest(numccf, last_number) AS high")


def find_numbering_gaps(
    headers: DataFrame, archive: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the receipt number ranges missing from both the stored ledger and the accepted documents."""
    document_ranges = stage(
        union_all(
            [
                documents.selectExpr(*SERIES_KEY, *_COVERED_RANGE_EXPRS),
                _get_archived_void_ranges(headers, archive),
            ]
        )
    )
    covered_ranges = union_all(
        [
            headers.selectExpr(*SERIES_KEY, "numccf AS low", "numccf AS high"),
            document_ranges,
        ]
    )
    return find_range_gaps(covered_ranges, SERIES_KEY).selectExpr(
        "*", "gap_end - gap_start + 1 AS n_missing"
    )


def find_sales_in_voided_ranges(
    merged_headers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return active sales numbered within a delivered void's range. The load cancels only a range's first number."""
    sales = exclude_cancelled(merged_headers).selectExpr(
        *SERIES_KEY, "id AS idvenda", "numccf", "valor"
    )
    voided_ranges = documents.filter(IS_VOID).selectExpr(
        *SERIES_KEY, *_COVERED_RANGE_EXPRS
    )
    return find_points_in_ranges(sales, "numccf", voided_ranges, SERIES_KEY).drop(
        *SERIES_KEY
    )


def _get_archived_void_ranges(headers: DataFrame, archive: DataFrame) -> DataFrame:
    candidates = repartition_if_small(archive.select("idvenda", "nfxml")).filter(
        contains_element_name_expr("nfxml", VOID_ROOT)
    )
    ranges = (
        read_documents(candidates, "nfxml")
        .filter("numccf <= last_number")
        .selectExpr("idvenda", *_COVERED_RANGE_EXPRS)
    )
    return join_headers(ranges, headers, "caixa").drop("idvenda")
