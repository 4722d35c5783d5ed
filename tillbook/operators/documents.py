"""Classify parsed payloads as sales or voids, and extract their values into typed columns.

A sale is an electronic consumer receipt. A void is a notice that receipt numbers were not used.
"""

from pyspark.sql import DataFrame

from tillbook.functions.keys import last_digits
from tillbook.functions.sql import first_matching_label, comma_join, aliased_columns
from tillbook.functions.values import (
    parse_timestamp,
    parse_money,
    parse_quantity,
    text,
    parse_unit_price,
    parse_integer,
)
from tillbook.operators.feeds import DELIVERY_KEY
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.payloads import parse_payloads

IS_SALE = "kind = 'sale'"
IS_VOID = "kind = 'void'"
VOID_ROOT = "ProcInutNFe"

# Maps each header amount column to the receipt total elements that are summed to compute it.
DECLARED_TOTALS = {
    "valor": ["vNF"],
    "estadual": ["vICMS"],
    "federal": ["vPIS", "vCOFINS"],
    "desconto": ["vDesc"],
    "subtotal": ["vProd"],
    "basecalcicms": ["vBC"],
}
TOTAL_ELEMENTS = [
    element for elements in DECLARED_TOTALS.values() for element in elements
]

_SERIES = "coalesce(sale.ide.serie, void.serie)"
_NUMBER = "coalesce(sale.ide.nNF, void.nNFIni)"
_ISSUED = "coalesce(sale.ide.dhEmi, void.dhRecbto)"


def parse_documents(
    df: DataFrame, payload_col: str = "nfce", item_details: bool = False
) -> DataFrame:
    """Add each payload's ``kind`` and ``root_name``, and its ``sale``, ``protocol`` or ``void`` subtree.

    The kind is ``sale``, ``void``, ``unknown_root``, ``bad_xml`` or ``bad_payload``. Every leaf is
    read as a string to preserve codes such as ``007``. ``item_details`` also reads each item's
    printed name and declared tax, and the receipt's change amount, which the load does not need.
    """
    is_wrapped = "root_name = 'nfeProc' AND tree.NFe IS NOT NULL"
    is_unwrapped = "root_name = 'NFe'"
    is_void = f"root_name = '{VOID_ROOT}'"
    kind_expr = first_matching_label(
        sale=f"{is_wrapped} OR {is_unwrapped}", void=is_void, unknown_root="true"
    )
    return parse_payloads(
        df, payload_col, *_build_root_fields(item_details)
    ).selectExpr(
        *df.columns,
        f"coalesce(fault, {kind_expr}) AS kind",
        "root_name",
        f"CASE WHEN {is_wrapped} THEN tree.NFe.infNFe WHEN {is_unwrapped} THEN tree.infNFe END AS sale",
        f"if({is_wrapped}, tree.protNFe.infProt, NULL) AS protocol",
        f"if({is_void}, tree.retInutNFe.infInut, NULL) AS void",
    )


def describe_documents(messages: DataFrame) -> DataFrame:
    """Return the document kind and identifying text fields for each delivery."""
    summary_cols = aliased_columns(
        serie=text(_SERIES),
        numero=text(_NUMBER),
        issued=text(_ISSUED),
        motivo=text("protocol.xMotivo"),
        n_items=f"if({IS_SALE}, coalesce(array_size(sale.det), 0), NULL)",
    )
    return (
        parse_documents(repartition_if_small(messages))
        .select(*DELIVERY_KEY, "kind", "root_name", *summary_cols)
        .distinct()
    )


def read_documents(
    df: DataFrame, payload_col: str = "nfce", item_details: bool = False
) -> DataFrame:
    """Parse each payload and add typed columns, with nulls for missing or malformed values.

    Header values use their ledger column names. ``issued`` is the issuer's local timestamp as
    written, ``last_number`` is the end of a void's range, and ``items`` and ``tenders`` are arrays
    in document order.
    """
    total_exprs = {
        column: " + ".join(
            parse_money(f"sale.total.ICMSTot.{element}") for element in elements
        )
        for column, elements in DECLARED_TOTALS.items()
    }
    tender_expr = (
        f"struct({text('paid.tPag')} AS code, {parse_money('paid.vPag')} AS amount)"
    )
    typed_cols = aliased_columns(
        caixa=last_digits(parse_integer(_SERIES), 3),
        numccf=parse_integer(_NUMBER),
        last_number=parse_integer("void.nNFFin"),
        issued=text(_ISSUED),
        data=parse_timestamp(_ISSUED),
        document_id="coalesce(sale._Id, void._Id)",
        status=text("protocol.cStat"),
        motivo=text("protocol.xMotivo"),
        issuer=text("sale.emit.CNPJ"),
        consumer=text("sale.dest.CPF"),
        cfop=text("get(sale.det, 0).prod.CFOP"),
        **total_exprs,
        items=f"transform(sale.det, det -> {_item_struct_expr(item_details)})",
        tenders=f"transform(flatten(sale.pag.detPag), paid -> {tender_expr})",
    )
    return parse_documents(df, payload_col, item_details).select("*", *typed_cols)


def _item_struct_expr(item_details: bool) -> str:
    fields = {
        "item": parse_integer("det._nItem", "int"),
        "cprod": text("get(det.prod.cProd._VALUE, 0)"),
        "qtd": parse_quantity("det.prod.qCom"),
        "venda": parse_unit_price("det.prod.vUnCom"),
        "subtotal": parse_money("det.prod.vProd"),
    }
    if item_details:
        icms_expr = "regexp_extract(det.imposto.ICMS.xs_any, '<vICMS(?: [^>]*)?>([^<]*)</vICMS>', 1)"
        fields |= {
            "printed_name": text("det.prod.xProd"),
            "declared_icms": parse_money(icms_expr),
        }
    return f"struct({comma_join(f'{expr} AS {name}' for name, expr in fields.items())})"


def _build_root_fields(item_details: bool) -> list[str]:
    """Return DDL fields for the children of the three known roots. Attributes have an underscore prefix."""
    # Read cProd as a struct: as a string, it would include the markup of any unexpected child element.
    product_ddl = "cProd: struct<_VALUE: array<string>>, CFOP: string, qCom: string, vUnCom: string, vProd: string"
    item_ddl = f"prod: struct<{product_ddl}>"
    payment_ddl = f"detPag: array<{_string_struct_ddl('tPag', 'vPag')}>"
    if item_details:
        # The tax group's element name varies by tax regime, so read its content with a wildcard.
        item_ddl = f"prod: struct<{product_ddl}, xProd: string>, imposto: struct<ICMS: {_string_struct_ddl('xs_any')}>"
        payment_ddl += ", vTroco: string"
    receipt_ddl = f"""struct<
        _Id: string,
        ide: {_string_struct_ddl("serie", "nNF", "dhEmi")},
        emit: {_string_struct_ddl("CNPJ")},
        dest: {_string_struct_ddl("CPF")},
        det: array<struct<_nItem: string, {item_ddl}>>,
        total: struct<ICMSTot: {_string_struct_ddl(*TOTAL_ELEMENTS)}>,
        pag: array<struct<{payment_ddl}>>
    >"""
    return [
        f"NFe: struct<infNFe: {receipt_ddl}>",
        f"infNFe: {receipt_ddl}",
        f"protNFe: struct<infProt: {_string_struct_ddl('cStat', 'xMotivo')}>",
        f"retInutNFe: struct<infInut: {_string_struct_ddl('_Id', 'serie', 'nNFIni', 'nNFFin', 'dhRecbto')}>",
    ]


def _string_struct_ddl(*field_names: str) -> str:
    return f"struct<{comma_join(f'{name}: string' for name in field_names)}>"
