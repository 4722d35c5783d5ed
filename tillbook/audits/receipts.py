"""Audit delivered receipts for discrepancies and events that the load does not handle."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillbook.functions.amounts import round_to_cents, total
from tillbook.functions.sql import aliased_columns
from tillbook.functions.times import add_duration
from tillbook.functions.values import parse_timestamp, strip_non_digits, text
from tillbook.operators import rows
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.feeds import DELIVERY_KEY
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.payloads import contains_element_name_expr, parse_payloads
from tillbook.operators.sales import exclude_cancelled, join_headers
from tillbook.schemas import Catalogue
from tillbook.storage.scratch import stage

# Maximum time allowed to authorise a receipt issued in contingency mode.
AUTHORISATION_DEADLINE = timedelta(hours=24)

_EVENT_ROOT = "procEventoNFe"


def find_unapplied_resends(
    merged_headers: DataFrame, merged_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return active sales whose total or lines differ from their latest receipt, as the load is first-write-wins."""
    latest_sales = rows.get_latest_sales(documents, "tenant", "valor", "items")
    stale_line_counts = (
        merged_lines.join(latest_sales, "idvenda", "left_semi")
        .withColumnRenamed("codproduto", "cprod")
        .join(
            rows.items(latest_sales),
            ["idvenda", "item", "cprod", "qtd", "subtotal"],
            "left_anti",
        )
        .groupBy("idvenda")
        .count()
    )
    return (
        join_headers(
            latest_sales, exclude_cancelled(merged_headers), "valor AS ledger_valor"
        )
        .join(stale_line_counts, "idvenda", "left")
        .selectExpr(
            "idvenda",
            "ledger_valor",
            "valor AS latest_valor",
            "coalesce(count, 0) AS stale_lines",
            "n_deliveries",
        )
        .filter("stale_lines > 0 OR ledger_valor IS DISTINCT FROM latest_valor")
    )


def find_tax_discrepancies(documents: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return products with a line whose declared ICMS differs from the catalogue's by more than a cent.

    Only each sale's latest receipt is used. The documents must have been read with item details.
    """
    sold_items = rows.items(rows.get_latest_sales(documents, "tenant", "items"))
    metrics = aliased_columns(
        n_lines="count(*)",
        n_mismatched="count_if(abs(on_receipt - by_catalogue) > 0.01)",
        declared=total("on_receipt"),
        expected=total("by_catalogue"),
    )
    return (
        rows.compute_item_taxes(sold_items, catalogue)
        .filter("vlricms IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                on_receipt="coalesce(declared_icms, 0)",
                by_catalogue=round_to_cents("vlricms"),
            ),
        )
        .groupBy("tenant", "codproduto")
        .agg(*metrics)
        .filter("n_mismatched > 0")
    )


def find_issuer_mismatches(documents: DataFrame) -> DataFrame:
    """Summarise, by company and issuer, the sales whose earliest receipt has an issuer other than the company."""
    tax_ids = aliased_columns(
        issuer=strip_non_digits("coalesce(issuer, '')"),
        company_cnpj=strip_non_digits("cnpj"),
    )
    return (
        rows.get_earliest_sales(
            documents, *COMPANY_KEY, "issuer", "cnpj", "valor", "data"
        )
        .groupBy(*COMPANY_KEY, *tax_ids)
        .agg(
            *aliased_columns(
                n_sales="count(*)",
                amount=total("valor"),
                first_sold="min(data)",
                last_sold="max(data)",
            )
        )
        .filter("issuer != company_cnpj")
    )


def summarise_unauthorised_sales(
    headers: DataFrame, archive: DataFrame, now: DataFrame
) -> DataFrame:
    """Summarise active contingency or rejected sales by company and status, including an overdue count.

    ``now`` must contain a single row with a single timestamp column.
    """
    unauthorised = archive.filter(f"status NOT IN {rows.AUTHORISED_STATUSES}")
    metrics = aliased_columns(
        n_sales="count(*)",
        amount=total("valor"),
        oldest="min(data)",
        n_overdue=f"count_if({add_duration('data', AUTHORISATION_DEADLINE)} < as_of)",
    )
    sales = join_headers(
        unauthorised, exclude_cancelled(headers), "valor", "data"
    ).withColumn("as_of", now.scalar())
    return sales.groupBy(*COMPANY_KEY, "status").agg(*metrics)


def find_duplicate_bookings(headers: DataFrame, archive: DataFrame) -> DataFrame:
    """Return active sales with a duplicate access key, meaning the same receipt is counted more than once.

    This happens when companies share a feed. ``n_bookings`` and ``n_tenants`` count the sales and tenants per key.
    """
    bookings = stage(
        join_headers(
            archive.select("idvenda", "chave"), exclude_cancelled(headers), "valor"
        ).filter("chave != ''")
    )
    key_counts = bookings.groupBy("chave").agg(
        *aliased_columns(n_bookings="count(*)", n_tenants="count(DISTINCT tenant)")
    )
    return bookings.join(key_counts.filter("n_bookings > 1"), "chave")


def find_unapplied_events(
    messages: DataFrame, headers: DataFrame, archive: DataFrame
) -> DataFrame:
    """Count and total the active sales for each access key referenced by a fiscal event, such as a cancellation.

    The load only processes sales and voids, so these events need manual follow-up.
    """
    candidates = repartition_if_small(messages).filter(
        contains_element_name_expr("nfce", _EVENT_ROOT)
    )
    event_path = "tree.evento.infEvento"
    events = (
        parse_payloads(
            candidates,
            "nfce",
            "evento: struct<infEvento: struct<chNFe: string, dhEvento: string>>",
        )
        .filter(f"root_name = '{_EVENT_ROOT}'")
        .select(
            *DELIVERY_KEY,
            *aliased_columns(
                chave=text(f"{event_path}.chNFe"),
                event_at=parse_timestamp(f"{event_path}.dhEvento"),
            ),
        )
        .distinct()
    )
    sales = join_headers(
        archive.select("idvenda", "chave"), exclude_cancelled(headers), "valor"
    )
    return (
        events.groupBy("chave")
        .agg(*aliased_columns(n_deliveries="count(*)", last_event_at="max(event_at)"))
        .join(sales, "chave", "left")
        .groupBy("chave", "n_deliveries", "last_event_at")
        .agg(
            *aliased_columns(n_live_sales="count(idvenda)", live_amount=total("valor"))
        )
    )
