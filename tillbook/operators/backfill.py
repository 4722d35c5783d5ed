"""Backfill lines that were dropped during the load because their product was not yet in the catalogue."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.operators import rows
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.sales import exclude_cancelled, join_headers
from tillbook.operators.validation import validate_documents
from tillbook.schemas import LINES, Catalogue


def find_missing_lines(
    headers: DataFrame, lines: DataFrame, archive: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Reprocess active sales' archived receipts with the current catalogue and return lines missing from the ledger.

    Receipts go through the same validation as in the load. Duplicate item numbers are resolved by
    keeping the first line with a known product.
    """
    archived_documents = join_headers(
        repartition_if_small(archive.selectExpr("idvenda", "nfxml AS nfce")),
        exclude_cancelled(headers),
    )
    validation_results = validate_documents(
        archived_documents, catalogue, key=["idvenda", "tenant"], parts=["items"]
    )
    valid_receipts = validation_results.filter("reason IS NULL")
    missing_lines = rows.lines(valid_receipts, catalogue, origin=[]).join(
        lines, list(LINES.key), "left_anti"
    )
    first_line_agg = aliased_columns(
        line=f"min_by(struct({comma_join(LINES.columns)}), det_pos)"
    )
    return missing_lines.groupBy(*LINES.key).agg(*first_line_agg).select("line.*")
