"""Accept or reject each document as a whole, so that no partial sale reaches the ledger."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.keys import sale_id
from tillbook.functions.sql import (
    any_null,
    column_map,
    first_matching_label,
    aliased_columns,
)
from tillbook.functions.values import parse_money, text, trim_whitespace
from tillbook.operators.directory import COMPANY_KEY, join_feed_owners
from tillbook.operators.documents import (
    IS_SALE,
    IS_VOID,
    TOTAL_ELEMENTS,
    read_documents,
)
from tillbook.operators.feeds import DELIVERY_KEY, unpack_messages
from tillbook.operators.partitioning import broadcast_if_small, repartition_if_small
from tillbook.operators.unions import union_all
from tillbook.schemas import Catalogue, Directory
from tillbook.session import default_setting
from tillbook.storage.scratch import Stage, run_concurrently, stage

AMBIGUOUS_PRODUCT = "ambiguous_product"

OWNED_DELIVERY_KEY = (*DELIVERY_KEY, *COMPANY_KEY)

# Parsing is expensive, and a load's polls are concentrated in a few files. Small splits spread them across all cores.
PARSE_SPLIT_BYTES = 8 * 1024 * 1024

LARGE_COLUMNS = ("nfce", "items", "tenders")
_SUBTREES = ("root_name", "sale", "protocol", "void")


def get_owned_messages(responses: DataFrame, directory: Directory) -> DataFrame:
    """Return one row per delivered message and company that owns its feed, ready for validation."""
    return join_feed_owners(repartition_if_small(unpack_messages(responses)), directory)


def validate_documents(
    messages: DataFrame,
    catalogue: Catalogue,
    key: Sequence[str] = OWNED_DELIVERY_KEY,
    item_details: bool = False,
    parts: Collection[str] = LARGE_COLUMNS,
    stage: Stage = stage,
) -> DataFrame:
    """Return one row per ``key`` with the document's typed values and a rejection ``reason``, null if accepted.

    ``messages`` must contain the ``nfce`` payload, and its key must include the ``tenant`` whose
    catalogue applies. The reason is the first failed check, in order: an unusable document kind,
    ``missing_field``, ``bad_value`` and ``ambiguous_product``. Unknown products and fiscal statuses
    never cause a rejection.

    Documents are parsed once and staged, populating only the large columns listed in ``parts``. The
    few ambiguous or duplicate ones are identified from their keys and codes alone, and joined back.
    """
    documents = read_documents(messages, item_details=item_details)
    nulled_columns = {
        part: f"if(false, {part}, NULL)" for part in LARGE_COLUMNS if part not in parts
    }
    helper_columns = column_map(
        fault=_document_error_expr(),
        codes="array_distinct(items.cprod)",
        copy="monotonically_increasing_id()",
    )
    typed = documents.withColumns(helper_columns | column_map(**nulled_columns)).drop(
        *_SUBTREES
    )
    staging_tasks = (
        partial(stage, df) for df in (typed, find_ambiguous_codes(catalogue))
    )
    with default_setting(
        messages.sparkSession,
        "spark.sql.files.maxPartitionBytes",
        str(PARSE_SPLIT_BYTES),
    ):
        parsed, ambiguous_codes = run_concurrently(
            messages.sparkSession, *staging_tasks
        )

    codes = parsed.selectExpr(*key, "explode(codes) AS codproduto")
    ambiguous_matches = codes.join(
        broadcast_if_small(ambiguous_codes, ambiguous_codes),
        ["tenant", "codproduto"],
        "left_semi",
    )
    flagged_keys = stage(
        union_all([parsed.select(*key, "copy"), ambiguous_matches])
        .groupBy(*key)
        .agg(
            *aliased_columns(
                first_copy="min(copy)",
                n_copies="count(copy)",
                is_ambiguous="count(codproduto) > 0",
            )
        )
        .filter("is_ambiguous OR n_copies > 1")
    )
    value_columns = [
        name for name in documents.columns if name not in (*key, *_SUBTREES)
    ]
    return (
        parsed.join(broadcast_if_small(flagged_keys, flagged_keys), list(key), "left")
        .filter("first_copy IS NULL OR copy = first_copy")
        .selectExpr(
            *key,
            *value_columns,
            f"coalesce(fault, if(is_ambiguous, '{AMBIGUOUS_PRODUCT}', NULL)) AS reason",
        )
    )


def filter_accepted(documents: DataFrame) -> DataFrame:
    """Return the validated documents that have no rejection reason, each with its sale id."""
    sale_id_expr = sale_id("tenant", "idempresa", "caixa", "numccf")
    return documents.filter("reason IS NULL").selectExpr(
        "*", f"{sale_id_expr} AS idvenda"
    )


def filter_rejected(documents: DataFrame) -> DataFrame:
    return documents.filter("reason IS NOT NULL")


def get_fully_accepted_messages(validated: DataFrame) -> DataFrame:
    """Return the distinct (feed, message_id) pairs that have a delivery accepted by all of its owners."""
    return (
        validated.filter("reason IS NULL AND message_id IS NOT NULL")
        .groupBy(*DELIVERY_KEY, "message_id")
        .agg(*aliased_columns(is_stored="count(*) >= max(n_owners)"))
        .filter("is_stored")
        .select("feed", "message_id")
        .distinct()
    )


def find_ambiguous_codes(catalogue: Catalogue) -> DataFrame:
    """Return the (tenant, codproduto) pairs that match several products, or one product with several tax profiles."""
    products = catalogue.products.selectExpr(
        "tenant", "id", "codproduto", "0 AS n_profiles"
    )
    profiles = catalogue.profiles.selectExpr(
        "tenant", "idproduto AS id", "1 AS n_profiles"
    )
    return (
        union_all([products, profiles])
        .groupBy("tenant", "id")
        .agg(
            *aliased_columns(
                codproduto="max(codproduto)", n_matches="greatest(sum(n_profiles), 1)"
            )
        )
        .groupBy("tenant", "codproduto")
        .agg(*aliased_columns(n_matches="sum(n_matches)"))
        .filter("n_matches > 1 AND codproduto IS NOT NULL")
    )


def _document_error_expr() -> str:
    """Build the SQL expression for a document's first validation error, excluding catalogue checks."""
    sale_has_missing_field = f"""
        {any_null(text("sale._Id"), "sale.ide", "sale.total.ICMSTot", "sale.det", "sale.pag")}
        OR exists(sale.det, det -> det.prod IS NULL)
        OR exists(sale.pag, pag -> pag.detPag IS NULL)"""
    totals = [f"sale.total.ICMSTot.{element}" for element in TOTAL_ELEMENTS]
    has_bad_value = f"""
        {any_null("data", "caixa", "numccf")}
        OR exists(array({", ".join(totals)}), total -> {parse_money("total")} IS NULL AND {trim_whitespace("total")} != '')
        OR exists(items, sold -> {any_null("sold.qtd", "sold.venda", "sold.subtotal")})
        OR array_size(items) > 1 AND exists(items, sold -> sold.item IS NULL)
        OR exists(tenders, tender -> tender.amount IS NULL)"""
    error_expr = first_matching_label(
        missing_field=f"if({IS_SALE}, {sale_has_missing_field}, void IS NULL)",
        bad_value=has_bad_value,
    )
    return f"if({IS_SALE} OR {IS_VOID}, {error_expr}, kind)"
