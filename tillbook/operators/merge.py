"""Merge a batch of documents into the ledger, with the same result as applying them sequentially.

Only the first and last deliveries of a row determine its values. Each batch is therefore reduced
to one change per key, with partial aggregation before the shuffle, and then joined to the stored
rows of the affected sales. Unaffected rows are not shuffled: they are identified by broadcasting
the affected ids or their Bloom filter. The documents are read more than once.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.operators import rows
from tillbook.operators.documents import IS_VOID
from tillbook.operators.feeds import DELIVERY_ORDER
from tillbook.operators.partitioning import (
    is_small,
    select_join_keys,
    semi_join,
    anti_join,
)
from tillbook.schemas import (
    ARCHIVE,
    HEADERS,
    LINES,
    PAYMENTS,
    Catalogue,
    Ledger,
    LedgerTable,
)
from tillbook.storage.scratch import Stage, stage


def merge_ledger(stored: Ledger, documents: DataFrame, catalogue: Catalogue) -> Ledger:
    """Merge the accepted documents into all four ledger tables."""
    sales = get_affected_sales(documents)
    merged = merge_affected_sales(
        filter_ledger_by_sales(stored, sales), sales, documents, catalogue
    ).by_table()
    unaffected = {
        table: _get_unaffected_rows(table, df, sales)
        for table, df in stored.by_table().items()
    }
    return Ledger._make(
        df.unionByName(merged[table]) for table, df in unaffected.items()
    )


def merge_affected_sales(
    touched: Ledger, sales: DataFrame, documents: DataFrame, catalogue: Catalogue
) -> Ledger:
    """Merge like ``merge_ledger``, but only the stored rows of the sales from ``get_affected_sales``."""
    return Ledger(
        _upsert_headers(touched.headers, documents),
        _upsert_lines(touched.lines, documents, catalogue),
        _upsert_payments(touched.payments, documents),
        _get_latest_documents(sales, documents),
    )


def merge_headers(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert headers. The first write wins, except for the cancellation status, where the last write wins."""
    return _merge_table(HEADERS, _upsert_headers, stored, documents)


def merge_lines(
    stored: DataFrame, documents: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Upsert lines. A redelivery may add lines or reinstate cancelled ones, but never overwrites or deletes any."""
    return _merge_table(
        LINES, partial(_upsert_lines, catalogue=catalogue), stored, documents
    )


def merge_payments(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert payments. A redelivery updates only the amount; a void deletes the payments delivered before it."""
    return _merge_table(PAYMENTS, _upsert_payments, stored, documents)


def merge_archive(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep the last delivered document for each sale, regardless of its date or status."""
    sales = get_affected_sales(documents)
    return _get_unaffected_rows(ARCHIVE, stored, sales).unionByName(
        _get_latest_documents(sales, documents)
    )


def get_affected_sales(documents: DataFrame, stage: Stage = stage) -> DataFrame:
    """Return each ``idvenda`` with its ``last_delivery`` sort key, staged so joins get an accurate size estimate."""
    return stage(
        documents.groupBy("idvenda").agg(
            *aliased_columns(last_delivery=f"max({DELIVERY_ORDER})")
        )
    )


def get_voided_sales(documents: DataFrame) -> DataFrame:
    """Return each voided sale id with its tenant and ``last_void``, the delivery sort key of its latest void."""
    voids = documents.filter(IS_VOID).groupBy("idvenda")
    return voids.agg(
        *aliased_columns(tenant="max(tenant)", last_void=f"max({DELIVERY_ORDER})")
    )


def void_lines(lines: DataFrame, voids: DataFrame) -> DataFrame:
    """Clear the cancelled flag on the lines of voided sales, since a void is recorded only on the header."""
    flagged_lines = lines.join(
        voids.selectExpr("idvenda", "true AS is_voided"), "idvenda", "left"
    )
    return LINES.project(flagged_lines, cancelado="cancelado AND is_voided IS NULL")


def void_payments(payments: DataFrame, voids: DataFrame) -> DataFrame:
    """Delete the payments of voided sales."""
    return payments.join(voids, "idvenda", "left_anti")


def upsert(table: LedgerTable, stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert rows with new keys; for existing keys, update only the columns in ``table.updated``."""
    return table.project(
        join_old_and_new(table, stored, changes),
        **{name: f"if(has_old, old.{name}, new.{name})" for name in table.write_once},
        **{name: f"if(has_new, new.{name}, old.{name})" for name in table.updated},
    )


def join_old_and_new(
    table: LedgerTable, old: DataFrame, new: DataFrame, how: str = "full"
) -> DataFrame:
    """Join on the table key, giving ``old.*`` and ``new.*``; ``has_old`` and ``has_new`` are true or null."""
    old = old.selectExpr("*", "true AS has_old").alias("old")
    new = new.selectExpr("*", "true AS has_new").alias("new")
    return old.join(new, list(table.key), how)


def filter_ledger_by_sales(ledger: Ledger, sales: DataFrame) -> Ledger:
    """Filter all four tables to the rows that belong to an ``idvenda`` in ``sales``."""
    sale_ids = select_join_keys(sales, "idvenda")
    return Ledger._make(
        semi_join(df, _ids(table, sale_ids)) for table, df in ledger.by_table().items()
    )


def _ids(table: LedgerTable, sales: DataFrame) -> DataFrame:
    return sales.selectExpr(f"idvenda AS {table.sale_id}")


def _get_unaffected_rows(
    table: LedgerTable, stored: DataFrame, sales: DataFrame
) -> DataFrame:
    return table.project(anti_join(stored, _ids(table, sales)))


def _merge_table(
    table: LedgerTable, upsert_fn: Callable, stored: DataFrame, documents: DataFrame
) -> DataFrame:
    sales = get_affected_sales(documents)
    merged = upsert_fn(semi_join(stored, _ids(table, sales)), documents)
    return _get_unaffected_rows(table, stored, sales).unionByName(merged)


def _upsert_headers(touched: DataFrame, documents: DataFrame) -> DataFrame:
    return upsert(HEADERS, touched, _fold(HEADERS, rows.headers(documents)))


def _upsert_lines(
    touched: DataFrame, documents: DataFrame, catalogue: Catalogue
) -> DataFrame:
    changes = _fold(
        LINES, rows.lines(documents, catalogue), f"struct({DELIVERY_ORDER}, det_pos)"
    )
    return upsert(LINES, void_lines(touched, get_voided_sales(documents)), changes)


def _upsert_payments(touched: DataFrame, documents: DataFrame) -> DataFrame:
    voids = get_voided_sales(documents)
    payments = rows.payments(documents).join(voids.drop("tenant"), "idvenda", "left")
    changes = _fold(
        PAYMENTS, payments.filter(f"last_void IS NULL OR {DELIVERY_ORDER} > last_void")
    )
    return upsert(PAYMENTS, void_payments(touched, voids), changes)


def _get_latest_documents(sales: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the archive row of each sale's last delivered document.

    It replaces the stored row entirely, so stored payloads are not read and new ones are not aggregated.
    """
    records = rows.archive(documents).selectExpr(
        "*", f"{DELIVERY_ORDER} AS last_delivery"
    )
    join_keys = ["idvenda", "last_delivery"]
    if is_small(sales):
        return ARCHIVE.project(semi_join(records, sales.select(join_keys)))
    # Most documents are the latest for their sale, so an anti join on the superseded ones shuffles few payloads.
    return ARCHIVE.project(
        anti_join(
            records, records.select(join_keys).join(sales, join_keys, "left_anti")
        )
    )


def _fold(
    table: LedgerTable, changes: DataFrame, order_by: str = DELIVERY_ORDER
) -> DataFrame:
    """Reduce to one row per key: write-once columns from the earliest change, updated columns from the latest."""
    agg_exprs = {"latest": f"max_by(struct({comma_join(table.updated)}), {order_by})"}
    if table.write_once:
        agg_exprs["earliest"] = (
            f"min_by(struct({comma_join(table.write_once)}), {order_by})"
        )
    return (
        changes.groupBy(*table.key)
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr(*table.key, *(f"{name}.*" for name in agg_exprs))
    )
