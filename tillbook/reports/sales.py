"""Sales reports by day, till, hour, product group and product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillbook.functions.amounts import ratio, round_to_cents, total
from tillbook.functions.sql import first_matching_label, aliased_columns
from tillbook.functions.times import to_local_date, to_local_timestamp
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.rows import CASH, TAXES
from tillbook.operators.running import assign_range_blocks, add_running_aggregates
from tillbook.operators.sales import exclude_cancelled, join_headers
from tillbook.schemas import MONEY_TOTAL

# A product is class A or B if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def compute_daily_sales(headers: DataFrame) -> DataFrame:
    """Aggregate sales, cancellations, revenue, taxes and rolling 7-day revenue per company and business date."""
    amount_columns = {
        "revenue": "valor",
        "discount": "desconto",
        "state_tax": "estadual",
        "federal_tax": "federal",
    }
    aggregations = aliased_columns(
        n_sales="count_if(NOT cancelado)",
        n_cancelled="count_if(cancelado)",
        **{
            name: total(column, where="NOT cancelado")
            for name, column in amount_columns.items()
        },
    )
    window_7d = (
        "PARTITION BY tenant, idempresa ORDER BY unix_date(sale_date) RANGE 6 PRECEDING"
    )
    return (
        headers.filter("data IS NOT NULL")
        .groupBy(*COMPANY_KEY, *aliased_columns(sale_date=to_local_date("data")))
        .agg(*aggregations)
        .selectExpr(
            "*", f"CAST(sum(revenue) OVER ({window_7d}) AS {MONEY_TOTAL}) AS revenue_7d"
        )
    )


def compute_till_closings(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarise paid receipts, opening hours, and cash and non-cash totals per till and till-local date."""
    till_day_key = [*COMPANY_KEY, "caixa", "sale_date"]
    sale_aggs = aliased_columns(
        n_payments="count(*)",
        opened="min(hora)",
        closed="max(hora)",
        cash=total("valor", where=f"idfinalizadora = {CASH}"),
        non_cash=total("valor", where=f"idfinalizadora IS DISTINCT FROM {CASH}"),
    )
    till_aggs = aliased_columns(
        n_sales="count(*)",
        n_split="count_if(n_payments > 1)",
        first_number="min(numccf)",
        last_number="max(numccf)",
        opened="min(opened)",
        closed="max(closed)",
        cash=total("cash"),
        non_cash=total("non_cash"),
    )
    sale_payments = join_headers(
        payments.withColumnRenamed("data", "sale_date"),
        exclude_cancelled(headers),
        "caixa",
        "numccf",
    )
    return (
        sale_payments.groupBy(*till_day_key, "idvenda", "numccf")
        .agg(*sale_aggs)
        .groupBy(*till_day_key)
        .agg(*till_aggs)
    )


def compute_hourly_traffic(headers: DataFrame) -> DataFrame:
    """Compute sales totals and single-day peaks per company, weekday (Monday is 1) and local hour."""
    date_aggs = aliased_columns(
        n_sales="count(*)", revenue="sum(valor)", n_tills="count(DISTINCT caixa)"
    )
    hour_aggs = aliased_columns(
        n_sales="sum(n_sales)",
        revenue=total("revenue"),
        peak_sales="max(n_sales)",
        peak_tills="max(n_tills)",
    )
    share = "n_sales / sum(n_sales) OVER (PARTITION BY tenant, idempresa) AS share"
    return (
        exclude_cancelled(headers)
        .filter("data IS NOT NULL")
        .selectExpr("*", f"{to_local_timestamp('data')} AS clock")
        .groupBy(
            *COMPANY_KEY,
            *aliased_columns(sale_date="date(clock)", hour_of_day="hour(clock)"),
        )
        .agg(*date_aggs)
        .groupBy(
            *COMPANY_KEY,
            *aliased_columns(weekday="weekday(sale_date) + 1"),
            "hour_of_day",
        )
        .agg(*hour_aggs)
        .selectExpr(
            *COMPANY_KEY,
            "weekday",
            "hour_of_day",
            "n_sales",
            "revenue",
            share,
            "peak_sales",
            "peak_tills",
        )
    )


def compute_margin_rollup(live_lines: DataFrame) -> DataFrame:
    """Compute revenue, cost and after-tax margin per product group, with company, tenant and grand totals.

    Lines without a unit cost contribute to revenue only. Subtotals are rolled up from the exact
    group sums rather than from the lines, and rounding is applied last.
    """
    line_tax = " + ".join(f"coalesce(vlr{name}, 0)" for name in TAXES)
    group_aggs = aliased_columns(
        n_lines="count(*)",
        n_uncosted="count_if(compra IS NULL)",
        revenue="sum(subtotal)",
        cost="sum(qtd * compra)",
        margin=f"sum(subtotal - qtd * compra - ({line_tax}))",
    )
    level = first_matching_label(
        all="grouping(tenant) = 1",
        tenant="grouping(idempresa) = 1",
        company="grouping(idgrupo) = 1",
        group="true",
    )
    rollup_aggs = {
        "n_lines": "sum(n_lines)",
        "n_uncosted": "sum(n_uncosted)",
        "revenue": total("revenue"),
        "cost": round_to_cents("coalesce(sum(cost), 0)"),
        "margin": round_to_cents("coalesce(sum(margin), 0)"),
    }
    group_key = [*COMPANY_KEY, "idgrupo"]
    rolled_up = (
        live_lines.groupBy(*group_key)
        .agg(*group_aggs)
        .rollup(*group_key)
        .agg(*aliased_columns(level=level, **rollup_aggs))
    )
    return rolled_up.select("level", *group_key, *rollup_aggs)


def compute_abc_curve(live_lines: DataFrame) -> DataFrame:
    """Rank each tenant's products by revenue and assign ABC classes by the revenue share of higher-ranked products."""
    aggregations = aliased_columns(
        revenue=total("subtotal"), quantity=total("qtd", "decimal(25,4)")
    )
    products = (
        live_lines.groupBy("tenant", "codproduto")
        .agg(*aggregations)
        .filter("revenue > 0")
    )
    products = assign_range_blocks(products, "tenant", desc("revenue"), "codproduto")
    ranked = add_running_aggregates(
        products,
        ["tenant"],
        "revenue DESC, codproduto",
        "block",
        n_above=("sum", "1L"),
        above=("sum", "revenue"),
    )
    ranking_columns = aliased_columns(
        revenue_rank="coalesce(n_above, 0) + 1",
        cumulative_share=ratio("coalesce(above, 0) + revenue", "overall"),
        abc_class=first_matching_label(
            A=f"above IS NULL OR above < overall * {CLASS_A_PERCENT} * 0.01",
            B=f"above < overall * {CLASS_B_PERCENT} * 0.01",
            C="true",
        ),
    )
    tenant_totals = products.groupBy("tenant").agg(
        *aliased_columns(overall=total("revenue"))
    )
    return ranked.join(tenant_totals, "tenant").select(
        "tenant", "codproduto", "revenue", "quantity", *ranking_columns
    )
