"""Jobs that audit the ledger, the receipts and the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.audits import feeds, ledger, numbering, receipts
from tillbook.operators.feeds import get_latest_poll
from tillbook.operators.merge import (
    merge_archive,
    merge_headers,
    merge_affected_sales,
    filter_ledger_by_sales,
    get_affected_sales,
)
from tillbook.plans.inputs import JobInputs
from tillbook.schemas import COMPANIES


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the live sales whose lines or payments do not reconcile with their header."""
    inputs = JobInputs(spark, data_dir)
    return ledger.find_unreconciled_sales(
        inputs.headers(), inputs.lines(), inputs.payments()
    )


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales that are incomplete or inconsistent across the ledger tables."""
    return ledger.find_inconsistent_sales(JobInputs(spark, data_dir).ledger())


def archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the header amounts that differ from the archived document."""
    inputs = JobInputs(spark, data_dir)
    return ledger.find_mismatched_totals(inputs.headers(), inputs.archive())


def access_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archived sales with an invalid access key."""
    inputs = JobInputs(spark, data_dir)
    return ledger.find_invalid_access_keys(
        inputs.headers(), inputs.archive(), inputs.read(COMPANIES)
    )


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receipts whose latest version is not reflected in the ledger after the load."""
    inputs = JobInputs(spark, data_dir)
    documents = inputs.documents("items")
    sales = get_affected_sales(documents)
    merged = merge_affected_sales(
        filter_ledger_by_sales(inputs.ledger(), sales),
        sales,
        documents,
        inputs.catalogue(),
    )
    return receipts.find_unapplied_resends(merged.headers, merged.lines, documents)


def declared_tax_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that the tills tax differently from the catalogue."""
    inputs = JobInputs(spark, data_dir)
    return receipts.find_tax_discrepancies(
        inputs.documents("items", item_details=True), inputs.catalogue()
    )


def issuer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receipts that were loaded into a company other than their issuer."""
    return receipts.find_issuer_mismatches(JobInputs(spark, data_dir).documents())


def unauthorised_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the live sales that lack the tax authority's approval after the load."""
    inputs = JobInputs(spark, data_dir)
    return receipts.summarise_unauthorised_sales(
        *_merge_headers_and_archive(inputs), now=get_latest_poll(inputs.responses())
    )


def double_booked_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receipts that are booked as more than one live sale after the load."""
    return receipts.find_duplicate_bookings(
        *_merge_headers_and_archive(JobInputs(spark, data_dir))
    )


def ignored_fiscal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipts referenced by delivered fiscal events, which the load does not apply."""
    inputs = JobInputs(spark, data_dir)
    return receipts.find_unapplied_events(
        inputs.messages(), *_merge_headers_and_archive(inputs)
    )


def numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each company's receipt numbers that have not yet been declared unused."""
    inputs = JobInputs(spark, data_dir)
    return numbering.find_numbering_gaps(
        inputs.headers(), inputs.archive(), inputs.documents()
    )


def void_range_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales that are live after the load although their number was declared unused."""
    inputs = JobInputs(spark, data_dir)
    documents = inputs.documents()
    return numbering.find_sales_in_voided_ranges(
        merge_headers(inputs.headers(), documents), documents
    )


def company_sync_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each company's receipts are fetched, with the reason if they are not."""
    inputs = JobInputs(spark, data_dir)
    return feeds.sync_coverage(inputs.directory(), inputs.responses())


def stuck_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that are never acknowledged."""
    inputs = JobInputs(spark, data_dir)
    return feeds.stuck_messages(inputs.responses(), inputs.verdicts())


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplication within and between the two feeds."""
    return feeds.feed_overlap(JobInputs(spark, data_dir).messages())


def _merge_headers_and_archive(inputs: JobInputs) -> tuple[DataFrame, DataFrame]:
    documents = inputs.documents()
    return merge_headers(inputs.headers(), documents), merge_archive(
        inputs.archive(), documents
    )
