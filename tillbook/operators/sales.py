"""Shared ledger views and control totals."""

from pyspark.sql import DataFrame

from tillbook.functions.amounts import coalesce_zero, total
from tillbook.functions.sql import column_map, aliased_columns
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import (
    ARCHIVE,
    HEADERS,
    LINES,
    MONEY_TOTAL,
    PAYMENTS,
    TAX_TOTAL,
    Ledger,
)

# Columns that ``summarise_sales`` reads in addition to the tenant and the sale id.
SUMMARISED_COLUMNS = (
    "cancelado",
    "canrejeicao",
    "valor",
    "subtotal",
    "vlricms",
    "status",
    "chave",
)


def exclude_cancelled(df: DataFrame) -> DataFrame:
    """Filter out cancelled headers or lines."""
    return df.filter("NOT cancelado")


def join_headers(df: DataFrame, headers: DataFrame, *header_cols: str) -> DataFrame:
    """Inner join rows to their headers, taking ``tenant``, ``idempresa`` and ``header_cols`` from the header."""
    header_lookup = headers.selectExpr(
        "id AS idvenda", "tenant", "idempresa", *header_cols
    )
    return df.drop("tenant").join(header_lookup, "idvenda")


def live_lines(lines: DataFrame, headers: DataFrame, *header_cols: str) -> DataFrame:
    """Return the lines that count as sold. A void leaves its lines uncancelled, so the header is also checked."""
    return join_headers(
        exclude_cancelled(lines), exclude_cancelled(headers), *header_cols
    )


def summarise_sales(ledger: Ledger) -> DataFrame:
    """Return one row per header, with its fiscal status and the counts and totals of its lines and payments."""
    line_totals = ledger.lines.groupBy("idvenda").agg(
        *aliased_columns(
            n_lines="count(*)", line_total="sum(subtotal)", line_icms="sum(vlricms)"
        )
    )
    payment_totals = ledger.payments.groupBy("idvenda").agg(
        *aliased_columns(n_payments="count(*)", paid="sum(valor)")
    )
    zero_filled_cols = column_map(
        n_lines=coalesce_zero("n_lines"),
        line_total=coalesce_zero("line_total", MONEY_TOTAL),
        line_icms=coalesce_zero("line_icms", TAX_TOTAL),
        n_payments=coalesce_zero("n_payments"),
        paid=coalesce_zero("paid", MONEY_TOTAL),
    )
    return (
        ledger.headers.selectExpr(
            "id AS idvenda", "tenant", "cancelado", "canrejeicao", "valor"
        )
        .join(line_totals, "idvenda", "left")
        .join(payment_totals, "idvenda", "left")
        .join(ledger.archive.select("idvenda", "status", "chave"), "idvenda", "left")
        .withColumns(zero_filled_cols)
    )


def compute_control_totals(ledger: Ledger) -> DataFrame:
    """Return the row count, distinct sale count and total amount or payload length per tenant and table."""
    control_exprs = {
        HEADERS: "valor",
        LINES: "subtotal",
        PAYMENTS: "valor",
        ARCHIVE: "length(nfxml)",
    }
    totals_by_table = {}
    for table, df in ledger.by_table().items():
        sale_count_expr = (
            f"count(DISTINCT {table.sale_id})" if len(table.key) > 1 else "count(*)"
        )
        metrics = aliased_columns(
            n_rows="count(*)",
            n_sales=sale_count_expr,
            control_total=total(control_exprs[table]),
        )
        totals_by_table[table.name] = df.groupBy("tenant").agg(*metrics)
    return union_with_labels("table_name", totals_by_table).select(
        "tenant", "table_name", "n_rows", "n_sales", "control_total"
    )


def compute_tenant_totals(ledger: Ledger) -> DataFrame:
    """Return the table row counts, cancellation count and total paid for each tenant that has a header."""
    dfs_by_label = {
        "header": ledger.headers.select("tenant", "cancelado"),
        "line": ledger.lines.select("tenant"),
        "payment": ledger.payments.select("tenant", "valor"),
        "archive": ledger.archive.select("tenant"),
    }
    metrics = aliased_columns(
        n_headers="count_if(part = 'header')",
        n_cancelled="count_if(cancelado)",
        n_lines="count_if(part = 'line')",
        n_payments="count_if(part = 'payment')",
        n_archived="count_if(part = 'archive')",
        paid=total("valor"),
    )
    return (
        union_with_labels("part", dfs_by_label)
        .groupBy("tenant")
        .agg(*metrics)
        .filter("n_headers > 0")
    )
