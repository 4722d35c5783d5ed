"""Jobs that report on sales and taxes, exactly or from sketches, and that export the fiscal books."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.merge import merge_headers, merge_ledger
from tillbook.plans.inputs import JobInputs
from tillbook.reports import accounting, baskets, bookkeeping, closing, estimates, sales
from tillbook.reports.archive_export import export_archive
from tillbook.schemas import COMPANIES, REGISTRATIONS
from tillbook.storage.scratch import new_scratch_path, write_table


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's daily sales after merging the feeds into the ledger."""
    inputs = JobInputs(spark, data_dir)
    return sales.compute_daily_sales(
        merge_headers(inputs.headers(), inputs.documents())
    )


def till_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each till's daily closing totals."""
    inputs = JobInputs(spark, data_dir)
    return sales.compute_till_closings(inputs.headers(), inputs.payments())


def unbooked_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each till's cash is overstated after merging the feeds into the ledger."""
    inputs = JobInputs(spark, data_dir)
    merged = merge_ledger(
        inputs.ledger(), inputs.documents("nfce", "tenders"), inputs.catalogue()
    )
    return closing.compute_unbooked_change(
        merged.headers, merged.payments, merged.archive
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's hourly traffic, for planning how many tills to staff."""
    return sales.compute_hourly_traffic(JobInputs(spark, data_dir).headers())


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the after-tax margin from product groups to the grand total."""
    return sales.compute_margin_rollup(JobInputs(spark, data_dir).live_lines())


def product_abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tenant's products to ABC classes by revenue share."""
    return sales.compute_abc_curve(JobInputs(spark, data_dir).live_lines())


def monthly_tax_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's monthly sales and taxes for its tax returns."""
    return accounting.monthly_tax_book(JobInputs(spark, data_dir).live_lines())


def tax_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each company's stored monthly taxes would change at current rates."""
    inputs = JobInputs(spark, data_dir)
    return accounting.compute_tax_restatement(inputs.live_lines(), inputs.catalogue())


def discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each receipt's discount, which the load stores on the header, across its lines."""
    inputs = JobInputs(spark, data_dir)
    return accounting.allocate_discounts(inputs.headers(), inputs.lines())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample of each company's receipts for auditing."""
    return accounting.draw_monetary_unit_sample(JobInputs(spark, data_dir).headers())


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for pairs of products that are bought together."""
    return baskets.mine_association_rules(JobInputs(spark, data_dir).live_lines())


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent itemsets that could be sold as product bundles."""
    return baskets.find_frequent_bundles(JobInputs(spark, data_dir).live_lines())


def approx_distinct_consumers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write weekly sketches of each tenant's consumers to ``target``, and estimate distinct counts from them."""
    sketches = estimates.build_weekly_consumer_sketches(
        JobInputs(spark, data_dir).documents()
    )
    return estimates.estimate_distinct_consumers(
        write_table(sketches, target or new_scratch_path(spark, "consumer-sketches"))
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of receipt totals per company and month."""
    return estimates.estimate_ticket_quantiles(JobInputs(spark, data_dir).headers())


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery lag of receipts from the till to the feed."""
    return estimates.estimate_delivery_lag(JobInputs(spark, data_dir).documents())


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which product codes are sold most often across all tenants."""
    return estimates.estimate_frequent_codes(JobInputs(spark, data_dir).live_lines())


def archive_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the archived documents per company and month to ``target``, and return the manifest."""
    inputs = JobInputs(spark, data_dir)
    return export_archive(
        inputs.headers(),
        inputs.archive(),
        target or new_scratch_path(spark, "archive-export"),
    )


def fiscal_bookkeeping_file(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each company's monthly fiscal book to ``target``, and return the totals read back from it."""
    inputs = JobInputs(spark, data_dir)
    target = target or new_scratch_path(spark, "fiscal-books")
    company_tables = (inputs.read(COMPANIES), inputs.read_optional(REGISTRATIONS))
    bookkeeping.write_books(
        inputs.ledger(), inputs.catalogue(), *company_tables, target
    )
    return bookkeeping.read_book_totals(spark, target)
