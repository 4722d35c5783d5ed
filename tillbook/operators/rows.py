"""Build unmerged ledger rows from accepted documents, one set per delivery.

Each row keeps the ``feed``, ``poll_seq`` and ``pos`` of its delivery, which determine the merge order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.amounts import compute_tax
from tillbook.functions.keys import extract_access_key, format_document_number
from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.functions.values import trim_whitespace
from tillbook.operators.documents import DECLARED_TOTALS, IS_SALE, IS_VOID
from tillbook.operators.feeds import DELIVERY_ORDER, ORIGIN_COLUMNS
from tillbook.operators.partitioning import broadcast_if_small
from tillbook.schemas import ARCHIVE, HEADERS, LINES, PAYMENTS, Catalogue

# Fiscal codes and descriptions that the tenants' applications expect in the ledger.
CONSUMER_RECEIPT_MODEL = "65"
SALE_MOVEMENT = 2
CASH_TENDER_CODE = "01"
CASH, CASH_NAME = 1, "Dinheiro"
CARD_TERMINAL, CARD_TERMINAL_NAME = 2, "POS"
AUTHORISED_STATUSES = ("100", "150")
CONTINGENCY_STATUS = "9"
CONTINGENCY_REASON = "Emissão em Contingência"
VOID_STATUS = "102"
VOID_REASON = "Inutilizacao de numero homologado"
VOID_CFOP = "5102"

TAXES = ("icms", "pis", "cofins")

# Use the issuer's local time. Converting to UTC would shift late-evening sales to the next day.
ISSUE_DATE = "try_cast(substring(issued, 1, 10) AS date)"
ISSUE_TIME = "substring(issued, 12, 8)"

# A sale with no response from the tax authority defaults to contingency status.
FISCAL_STATUS = (
    f"if({IS_VOID}, '{VOID_STATUS}', coalesce(status, '{CONTINGENCY_STATUS}'))"
)


def headers(documents: DataFrame) -> DataFrame:
    """Build an active header with the declared totals per sale, and a cancelled one with zero totals per void.

    A void produces a header only for the first number in its range.
    """
    return HEADERS.project(
        documents,
        *ORIGIN_COLUMNS,
        id="idvenda",
        documento=format_document_number("numccf"),
        tipomovimento=str(SALE_MOVEMENT),
        tipodoc=f"'{CONSUMER_RECEIPT_MODEL}'",
        cfop=f"if({IS_VOID}, '{VOID_CFOP}', cfop)",
        cancelado=IS_VOID,
        canrejeicao=IS_VOID,
        **{name: f"if({IS_VOID}, 0, {name})" for name in DECLARED_TOTALS},
        **dict.fromkeys(
            ("idusuarioope", "ipi", "acrescimo", "comissao", "icmssubst", "pedido"), "0"
        ),
        **dict.fromkeys(
            (
                "idusuariores",
                "idusuarioven",
                "cpfcnpjavulso",
                "nomecliavulso",
                "idcliente",
            ),
            "NULL",
        ),
    )


def items(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode receipts into one row per item, with its position ``det_pos``. A sole item is always numbered 1."""
    item_fields = documents.schema["items"].dataType.elementType.names
    return (
        documents.selectExpr(
            *passthrough_cols,
            "idvenda",
            "tenant",
            "items",
            "array_size(items) = 1 AS is_sole",
        )
        .selectExpr("*", "posexplode(items) AS (index, sold)")
        .selectExpr(
            *passthrough_cols,
            "idvenda",
            "index + 1 AS det_pos",
            "tenant",
            "if(is_sole, 1, sold.item) AS item",
            *(f"sold.{name}" for name in item_fields if name != "item"),
        )
    )


def join_products(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    """Join items to products on tenant and product code, dropping items with an unknown code."""
    product_lookup = products.withColumnsRenamed(
        {"id": "idproduto", "codgrupo": "idgrupo"}
    )
    return sale_items.withColumnRenamed("cprod", "codproduto").join(
        product_lookup, ["tenant", "codproduto"]
    )


def find_unmatched_items(sale_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the items with no matching product, which ``join_products`` drops."""
    product_codes = products.selectExpr("tenant", "codproduto AS cprod").distinct()
    return sale_items.join(product_codes, ["tenant", "cprod"], "left_anti")


def join_tax_profiles(catalogue: Catalogue) -> DataFrame:
    """Add tax codes and rates to products under their ledger column names, or nulls if there is no profile."""
    code_renames = {
        "cfopvenda": "cfop",
        "csticms": "sticms",
        "cstpiscofins": "stpiscofins",
    }
    rate_renames = {f"aliquota{tax}": f"ali{tax}" for tax in TAXES}
    profiles = catalogue.profiles.withColumnsRenamed(
        {"idproduto": "id", **code_renames, **rate_renames}
    )
    return catalogue.products.join(profiles, ["tenant", "id"], "left")


def compute_item_taxes(sale_items: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Join items to their products and compute ICMS, PIS and COFINS at the catalogue's rates.

    The receipt's declared taxes and discount are ignored. Profiles are joined to the products
    first, so the much larger items DataFrame is joined only once.
    """
    products = broadcast_if_small(join_tax_profiles(catalogue), *catalogue)
    tax_exprs = (f"{compute_tax(f'ali{tax}', 'subtotal')} AS vlr{tax}" for tax in TAXES)
    return join_products(sale_items, products).selectExpr("*", *tax_exprs)


def lines(
    documents: DataFrame, catalogue: Catalogue, origin: Sequence[str] = ORIGIN_COLUMNS
) -> DataFrame:
    """Build one line per item whose product is in the catalogue."""
    return LINES.project(
        compute_item_taxes(items(documents, *origin, "issued"), catalogue),
        *origin,
        "det_pos",
        data=ISSUE_DATE,
        hora=ISSUE_TIME,
        cancelado="false",
        idusuacan="NULL",
        **dict.fromkeys(
            ("antes", "depois", "comissao", "desconto", "stipi", "aliipi", "vlripi"),
            "0",
        ),
    )


def payments(documents: DataFrame) -> DataFrame:
    """Build one numbered payment per tender. All non-cash tenders are treated as card terminal payments."""
    is_cash = f"tender.code = '{CASH_TENDER_CODE}'"
    return PAYMENTS.project(
        documents.selectExpr(
            *ORIGIN_COLUMNS,
            "idvenda",
            "tenant",
            "issued",
            "posexplode(tenders) AS (index, tender)",
        ),
        *ORIGIN_COLUMNS,
        ntef="index + 1",
        idfinalizadora=f"if({is_cash}, {CASH}, {CARD_TERMINAL})",
        descricaofin=f"if({is_cash}, '{CASH_NAME}', '{CARD_TERMINAL_NAME}')",
        data=ISSUE_DATE,
        hora=ISSUE_TIME,
        valor="tender.amount",
        nsu="'NA'",
        rede="'NA'",
        msg="''",
        nrparcelas="1",
        **dict.fromkeys(("troco", "tef", "origem"), "0"),
    )


def archive(documents: DataFrame) -> DataFrame:
    """Build one archive row per document, with its original payload, access key and fiscal status."""
    access_key = extract_access_key("document_id")
    return ARCHIVE.project(
        documents,
        *ORIGIN_COLUMNS,
        datanf="data",
        chave=f"CASE WHEN {IS_SALE} THEN {access_key} WHEN {trim_whitespace('document_id')} != '' THEN {trim_whitespace(access_key)} END",
        status=FISCAL_STATUS,
        motivo=f"if({IS_VOID}, '{VOID_REASON}', coalesce(motivo, '{CONTINGENCY_REASON}'))",
        nfxml="nfce",
    )


def get_earliest_sales(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the first receipt delivered for each sale id, with its ``n_deliveries``."""
    return _deduplicate_sales(documents, "min_by", columns)


def get_latest_sales(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the last receipt delivered for each sale id, with its ``n_deliveries``."""
    return _deduplicate_sales(documents, "max_by", columns)


def _deduplicate_sales(
    documents: DataFrame, agg_fn: str, columns: Sequence[str]
) -> DataFrame:
    return (
        documents.filter(IS_SALE)
        .groupBy("idvenda")
        .agg(
            *aliased_columns(
                chosen=f"{agg_fn}(struct({comma_join(columns)}), {DELIVERY_ORDER})",
                n_deliveries="count(*)",
            )
        )
        .selectExpr("idvenda", "chosen.*", "n_deliveries")
    )
