"""Check the stored ledger for internal consistency and reconcile it with archived documents."""

from pyspark.sql import DataFrame

from tillbook.functions import keys
from tillbook.functions.amounts import coalesce_zero
from tillbook.functions.sql import (
    explode_matching_labels,
    first_matching_label,
    comma_join,
    aliased_columns,
)
from tillbook.functions.values import is_digits, strip_non_digits
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.documents import (
    DECLARED_TOTALS,
    IS_SALE,
    IS_VOID,
    read_documents,
)
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.rows import VOID_STATUS
from tillbook.operators.sales import exclude_cancelled, join_headers
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import HEADERS, MONEY_TOTAL, Ledger

_WIDEST_AMOUNT_TYPE = HEADERS.columns["federal"]


def find_unreconciled_sales(
    headers: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return active sales whose header total is null or differs from the sum of active lines or payments."""
    line_totals = (
        exclude_cancelled(lines)
        .groupBy("idvenda")
        .agg(*aliased_columns(sold="sum(subtotal)"))
    )
    payment_totals = payments.groupBy("idvenda").agg(
        *aliased_columns(received="sum(valor)")
    )
    metrics = aliased_columns(
        line_total=coalesce_zero("sold", MONEY_TOTAL),
        paid=coalesce_zero("received", MONEY_TOTAL),
        line_gap=f"CAST(subtotal - coalesce(sold, 0) AS {MONEY_TOTAL})",
        payment_gap=f"CAST(valor - coalesce(received, 0) AS {MONEY_TOTAL})",
    )
    return (
        exclude_cancelled(headers)
        .withColumnRenamed("id", "idvenda")
        .join(line_totals, "idvenda", "left")
        .join(payment_totals, "idvenda", "left")
        .select("idvenda", *COMPANY_KEY, *metrics)
        .filter("line_gap IS DISTINCT FROM 0 OR payment_gap IS DISTINCT FROM 0")
    )


def find_inconsistent_sales(ledger: Ledger) -> DataFrame:
    """Find missing or conflicting records across the four ledger tables, returning one row per sale and problem.

    The tables are unioned and aggregated, which takes one shuffle instead of the four needed to join them.
    """
    tables = {
        "header": ledger.headers.selectExpr("id AS idvenda", "cancelado"),
        "line": ledger.lines.select("idvenda"),
        "payment": ledger.payments.select("idvenda"),
        "archive": ledger.archive.selectExpr(
            "idvenda", f"status = '{VOID_STATUS}' AS is_void"
        ),
    }
    aggregations = aliased_columns(
        cancelado="max(cancelado)",
        is_void="max(is_void)",
        n_lines="count_if(part = 'line')",
        n_payments="count_if(part = 'payment')",
    )
    problem_expr = explode_matching_labels(
        no_header="cancelado IS NULL",
        live_without_lines="NOT cancelado AND n_lines = 0",
        live_without_payments="NOT cancelado AND n_payments = 0",
        cancelled_with_payments="cancelado AND n_payments > 0",
        archive_disagrees="cancelado != is_void",
    )
    sales = union_with_labels("part", tables).groupBy("idvenda").agg(*aggregations)
    return sales.selectExpr(
        "idvenda", f"{problem_expr} AS problem", "n_lines", "n_payments"
    )


def find_mismatched_totals(headers: DataFrame, archive: DataFrame) -> DataFrame:
    """Return one row per header amount that differs from the archived receipt, and one per unparseable receipt."""
    archived_docs = read_documents(
        repartition_if_small(archive.select("idvenda", "nfxml")), "nfxml"
    ).filter(f"NOT {IS_VOID}")
    joined = join_headers(
        archived_docs,
        headers,
        *(f"{name} AS stored_{name}" for name in DECLARED_TOTALS),
    )

    amount_structs = comma_join(
        f"struct('{name}', CAST(stored_{name} AS {_WIDEST_AMOUNT_TYPE}), CAST({name} AS {_WIDEST_AMOUNT_TYPE}))"
        for name in DECLARED_TOTALS
    )
    comparisons = f"if({IS_SALE}, array({amount_structs}), array(struct('unreadable', NULL, NULL)))"
    compared = joined.selectExpr(
        "idvenda", f"inline({comparisons}) AS (field, stored_amount, document_amount)"
    )
    return compared.filter(
        "field = 'unreadable' OR stored_amount IS DISTINCT FROM document_amount"
    )


def find_invalid_access_keys(
    headers: DataFrame, archive: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return archived sales whose access key is malformed or does not match the receipt or issuer.

    Only the first failed check is reported.
    """
    problem_expr = first_matching_label(
        bad_format=f"chave IS NULL OR NOT {is_digits('chave', keys.ACCESS_KEY_LENGTH)}",
        bad_check_digit=f"NOT {keys.has_valid_check_digit('chave')}",
        wrong_number=f"{keys.extract_key_series('chave')} != caixa OR {keys.extract_key_number('chave')} != numccf",
        wrong_issuer=f"{keys.extract_key_issuer('chave')} != tax_id",
    )
    tax_ids = companies.selectExpr(
        "tenant", "id AS idempresa", f"{strip_non_digits('cnpj')} AS tax_id"
    )
    return (
        join_headers(
            archive.filter(f"status != '{VOID_STATUS}'"), headers, "caixa", "numccf"
        )
        .join(tax_ids, COMPANY_KEY, "left")
        .selectExpr("idvenda", "chave", f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
    )
