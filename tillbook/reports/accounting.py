"""Reports for tax returns and audits, exact to the cent."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.functions.amounts import compute_tax, round_to_cents, total
from tillbook.functions.sql import aliased_columns
from tillbook.functions.times import format_month
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.ranges import NUMBERS_PER_BLOCK
from tillbook.operators.rows import TAXES, join_tax_profiles
from tillbook.operators.running import add_running_aggregates
from tillbook.operators.sales import exclude_cancelled, live_lines
from tillbook.schemas import MONEY, MONEY_TOTAL, TAX_TOTAL, Catalogue


def monthly_tax_book(lines: DataFrame) -> DataFrame:
    """Aggregate live lines by company, month, operation code, tax situation and ICMS rate.

    Taxes are rounded after summing.
    """
    aggregates = aliased_columns(
        n_lines="count(*)",
        n_sales="count(DISTINCT idvenda)",
        amount=total("subtotal"),
        **{tax: round_to_cents(f"sum(vlr{tax})") for tax in TAXES},
    )
    month = aliased_columns(month=format_month("data"))
    return lines.groupBy(
        *COMPANY_KEY, *month, "cfop", "sticms", "stpiscofins", "aliicms"
    ).agg(*aggregates)


def compute_tax_restatement(lines: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute how the taxes on live lines would change at current rates, per company and month.

    Only codes that match exactly one tax profile are restated, and only for its non-null rates.
    """
    current_rates = (
        join_tax_profiles(catalogue)
        .groupBy("tenant", "codproduto")
        .agg(
            *aliased_columns(
                n_matches="count(*)",
                **{f"new_{tax}": f"max(ali{tax})" for tax in TAXES},
            )
        )
        .filter("n_matches = 1")
    )
    rate_changed = {
        tax: f"(new_{tax} IS NOT NULL AND new_{tax} IS DISTINCT FROM ali{tax})"
        for tax in TAXES
    }
    deltas = {
        f"{tax}_delta": total(
            f"{compute_tax(f'new_{tax}', 'subtotal')} - coalesce(vlr{tax}, 0)",
            TAX_TOTAL,
            rate_changed[tax],
        )
        for tax in TAXES
    }
    return (
        lines.join(current_rates, ["tenant", "codproduto"])
        .filter(" OR ".join(rate_changed.values()))
        .groupBy(*COMPANY_KEY, *aliased_columns(month=format_month("data")))
        .agg(*aliased_columns(n_lines="count(*)", **deltas))
    )


def allocate_discounts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each receipt's discount across its live lines by largest remainder, preserving the exact total.

    Each window partition holds one receipt, which the fiscal layout limits to 990 items.
    """
    sale_partition = "PARTITION BY idvenda"
    weighted_cents = "CAST(cents AS decimal(17,0)) * subtotal"
    remaining_cents = f"cents - sum(whole_cents) OVER ({sale_partition})"
    gets_extra_cent = f"row_number() OVER ({sale_partition} ORDER BY cut_off DESC, item) <= {remaining_cents}"
    return (
        live_lines(
            lines.filter("subtotal > 0"),
            headers.filter("desconto > 0"),
            "bigint(desconto * 100) AS cents",
        )
        .selectExpr("*", f"sum(subtotal) OVER ({sale_partition}) AS sale_total")
        .selectExpr(
            "*",
            f"{weighted_cents} div sale_total AS whole_cents",
            f"{weighted_cents} % sale_total AS cut_off",
        )
        .selectExpr(
            "idvenda",
            "item",
            "subtotal",
            f"CAST((whole_cents + int({gets_extra_cent})) * 0.01 AS {MONEY}) AS discount",
        )
        .selectExpr("*", "subtotal - discount AS net")
    )


def draw_monetary_unit_sample(
    headers: DataFrame,
    start: Decimal = Decimal("250.00"),
    interval: Decimal = Decimal("500.00"),
) -> DataFrame:
    """Sample live sales at fixed intervals of each company's cumulative revenue.

    A sale's selection probability is proportional to its value, and the sample is deterministic for a given ledger.
    """
    if not 0 < start <= interval:
        raise ValueError("The first sampling point must lie within the first interval")

    def count_points_up_to(amount: str) -> str:
        return f"(({amount} + {interval - start:f}) div {interval:f})"

    sales = (
        exclude_cancelled(headers)
        .filter("valor > 0")
        .select("id", *COMPANY_KEY, "valor", "numccf")
    )
    return (
        add_running_aggregates(
            sales,
            COMPANY_KEY,
            "numccf, id",
            f"numccf div {NUMBERS_PER_BLOCK}",
            earlier=("sum", "valor"),
        )
        .selectExpr(
            "id AS idvenda",
            *COMPANY_KEY,
            "valor",
            f"CAST(coalesce(earlier, 0) + valor AS {MONEY_TOTAL}) AS running_total",
        )
        .selectExpr(
            "*",
            f"{count_points_up_to('running_total')} - {count_points_up_to('running_total - valor')} AS hits",
        )
        .filter("hits > 0")
    )
