"""Approximate aggregations using sketches: a single pass, bounded memory per group, and known error bounds."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.functions.times import to_local_date, truncate_to_week, format_month
from tillbook.operators import rows
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.sales import exclude_cancelled

# These give a 0.8% standard error for distinct counts and a rank error of at most 0.1% for quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000

# Tracking this many codes bounds each count's error to 0.03% of all lines, so a 0.15% threshold
# reports every code above 0.2% and none below 0.1%.
MAX_TRACKED_CODES = 10_000
HEAVY_HITTER_SHARE = 0.0015
SKETCH_FAN_IN = 256

LATE_DELIVERY = timedelta(days=1)


def build_weekly_consumer_sketches(documents: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the consumers identified on receipts, per tenant and issue week."""
    week = aliased_columns(week_start=truncate_to_week(rows.ISSUE_DATE))
    sketch = aliased_columns(sketch=f"hll_sketch_agg(consumer, {DISTINCT_SKETCH_BITS})")
    return (
        documents.filter("consumer IS NOT NULL").groupBy("tenant", *week).agg(*sketch)
    )


def estimate_distinct_consumers(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct consumers per tenant, by week and over ``all`` weeks. Sketches for the same week are merged."""
    periods = weekly_sketches.selectExpr(
        "*", "explode(array(string(week_start), 'all')) AS period"
    )
    return periods.groupBy("tenant", "period").agg(
        *aliased_columns(consumers="hll_sketch_estimate(hll_union_agg(sketch))")
    )


def estimate_ticket_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of receipt value per company and business month.

    Headers created by a void are excluded because their amounts stay 0 even if a later sale reactivates them.
    """
    receipts = exclude_cancelled(headers).filter(
        "NOT canrejeicao AND valor IS NOT NULL AND data IS NOT NULL"
    )
    grouped = receipts.groupBy(
        *COMPANY_KEY, *aliased_columns(month=format_month(to_local_date("data")))
    )
    return _aggregate_with_percentiles(
        grouped, "valor", (50, 90, 99), n_sales="count(*)"
    )


def estimate_delivery_lag(documents: DataFrame) -> DataFrame:
    """Estimate the lag in seconds from a sale's issue to its first delivery, per feed and UTC date."""
    first_deliveries = rows.get_earliest_sales(documents, "feed", "polled_at", "data")
    lags = first_deliveries.selectExpr(
        "*", "unix_seconds(polled_at) - unix_seconds(data) AS lag"
    )
    return _aggregate_with_percentiles(
        lags.groupBy(
            "feed", *aliased_columns(poll_date=to_local_date("polled_at", "UTC"))
        ),
        "lag",
        (50, 95),
        n_sales="count(*)",
        n_late=f"count_if(lag > {LATE_DELIVERY.total_seconds():.0f})",
        n_ahead="count_if(lag < 0)",
    )


def estimate_frequent_codes(live_lines: DataFrame) -> DataFrame:
    """Estimate the most frequent product codes by line count across all tenants, using a frequent-items sketch.

    Each task builds one sketch. Sketches are merged in two stages so that no single task receives them all.
    """
    top_k = int(2 / HEAVY_HITTER_SHARE)
    return (
        live_lines.selectExpr(
            "codproduto", f"spark_partition_id() div {SKETCH_FAN_IN} AS batch"
        )
        .groupBy("batch")
        .agg(
            *aliased_columns(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(codproduto, {MAX_TRACKED_CODES})",
            )
        )
        # Group by a constant: on empty input, a global aggregate would try to combine zero sketches.
        .groupBy(*aliased_columns(scope="'all'"))
        .agg(
            *aliased_columns(
                n="sum(n)", sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_CODES})"
            )
        )
        .selectExpr(
            "n",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (codproduto, n_lines)",
        )
        .filter(f"n_lines >= n * {HEAVY_HITTER_SHARE}")
        .drop("n")
    )


def _aggregate_with_percentiles(
    grouped: GroupedData, value: str, percentiles: tuple[int, ...], **aggregations: str
) -> DataFrame:
    """Compute ``aggregations`` plus one column per percentile, using a single sketch per group."""
    fractions = comma_join(f"{percentile / 100}D" for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx({value}, array({fractions}), {QUANTILE_ACCURACY})"
    )
    columns = (
        f"found[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return grouped.agg(
        *aliased_columns(**aggregations, found=percentiles_expr)
    ).selectExpr("* EXCEPT (found)", *columns)
