"""Month-end close: three reports from one ledger snapshot, and till cash net of change."""

from functools import partial

from pyspark.sql import DataFrame

from tillbook.audits.ledger import find_unreconciled_sales
from tillbook.functions.amounts import total
from tillbook.functions.sql import aliased_columns
from tillbook.functions.times import to_local_date, format_month
from tillbook.functions.values import trim_whitespace
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.documents import IS_SALE, parse_documents
from tillbook.operators.rows import CASH, TAXES
from tillbook.operators.sales import exclude_cancelled, live_lines, join_headers
from tillbook.operators.unions import union_with_labels
from tillbook.reports.accounting import monthly_tax_book
from tillbook.reports.sales import compute_till_closings
from tillbook.schemas import MONEY, MONEY_TOTAL, Ledger
from tillbook.storage.scratch import run_concurrently, write_by_tenant


def close_months(ledger: Ledger, target: str) -> DataFrame:
    """Write the tax book, till closings and reconciliation under ``target``; return totals per company and month."""
    reports = {
        "monthly_tax_book": monthly_tax_book(live_lines(ledger.lines, ledger.headers)),
        "till_closing": compute_till_closings(ledger.headers, ledger.payments),
        "receipt_reconciliation": find_unreconciled_sales(
            ledger.headers, ledger.lines, ledger.payments
        ),
    }
    writes = (
        partial(write_by_tenant, report, f"{target}/{name}")
        for name, report in reports.items()
    )
    taxes, closings, unreconciled = run_concurrently(
        ledger.headers.sparkSession, *writes
    )

    sale_months = ledger.headers.selectExpr(
        "id AS idvenda",
        f"coalesce({format_month(to_local_date('data'))}, 'unknown') AS month",
    )
    reports_by_label = {
        "tax": taxes,
        "closing": closings.selectExpr("*", f"{format_month('sale_date')} AS month"),
        "unreconciled": unreconciled.join(sale_months, "idvenda"),
    }
    aggregations = aliased_columns(
        n_lines=total("n_lines", "bigint"),
        **{name: total(name) for name in ("amount", *TAXES)},
        n_till_days="count_if(part = 'closing')",
        cash=total("cash"),
        non_cash=total("non_cash"),
        n_unreconciled="count_if(part = 'unreconciled')",
        line_gap=total("line_gap"),
        payment_gap=total("payment_gap"),
    )
    return (
        union_with_labels("part", reports_by_label)
        .groupBy(*COMPANY_KEY, "month")
        .agg(*aggregations)
    )


def compute_unbooked_change(
    headers: DataFrame, payments: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compare cash booked for non-cancelled sales with the change declared in their documents, per till and day.

    The load books the amount tendered, so a till's cash is overstated by the change given. Each sale is
    dated by its first cash payment. Each document is reduced to a single amount before the join.
    """
    change_amount = rf"if({trim_whitespace('given')} RLIKE r'\A\d{{1,13}}(\.\d\d?)?\z', CAST(given AS {MONEY}), 0)"
    sum_lambda = f"(so_far, given) -> CAST(so_far + {change_amount} AS {MONEY_TOTAL})"
    declared_change = parse_documents(
        archive.select("idvenda", "nfxml"), "nfxml", item_details=True
    ).select(
        "idvenda",
        *aliased_columns(
            is_documented=IS_SALE,
            change=f"aggregate(sale.pag.vTroco, 0::{MONEY_TOTAL}, {sum_lambda})",
        ),
    )
    cash_by_sale = payments.filter(f"idfinalizadora = {CASH}").groupBy("idvenda")
    aggregations = aliased_columns(
        n_sales="count(*)",
        n_with_change="count_if(change > 0)",
        n_undocumented="count_if(is_documented IS NOT TRUE)",
        booked_cash=total("cash"),
        unbooked_change=total("change"),
        net_cash=total("cash - coalesce(change, 0)"),
    )
    return (
        join_headers(
            cash_by_sale.agg(
                *aliased_columns(sale_date="min(data)", cash="sum(valor)")
            ),
            exclude_cancelled(headers),
            "caixa",
        )
        .join(declared_change, "idvenda", "left")
        .groupBy(*COMPANY_KEY, "caixa", "sale_date")
        .agg(*aggregations)
    )
