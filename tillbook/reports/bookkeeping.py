"""Monthly fiscal books per company, written as pipe-delimited records in the public EFD ICMS/IPI layout.

    0000, 0200   company, reporting period, and products sold in the period
    C100, C190   one record per receipt, followed by its totals per tax status, operation and rate
    E100, E110   ICMS due for the period
    1601         card terminal payments
    9900, 9999   record counts per type and in total

Each block has an opening and a closing record. A receipt's C100 holds its declared amounts, while its
C190 records aggregate its lines, net of allocated discounts, at the rates they were loaded with.
If the two do not reconcile, for example after a dropped line, the book is not ready to be filed. The
``_discrepancies/receipts`` table, written alongside the books, lists the receipts to investigate.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import compute_tax, round_to_cents, total
from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.functions.times import to_local_date, format_month
from tillbook.functions.values import strip_non_digits
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.rows import CASH, CONSUMER_RECEIPT_MODEL, join_tax_profiles
from tillbook.operators.sales import exclude_cancelled, join_headers
from tillbook.operators.unions import union_all
from tillbook.reports.accounting import allocate_discounts
from tillbook.schemas import MONEY_TOTAL, Catalogue, Ledger
from tillbook.storage.scratch import staged, write_table

BOOK_KEY = [*COMPANY_KEY, "month"]

# Record types in file order. The first character of a type identifies its block.
LAYOUT = (
    *("0000", "0001", "0200", "0990"),
    *("C001", "C100", "C190", "C990"),
    *("E001", "E100", "E110", "E990"),
    *("1001", "1601", "1990"),
    *("9001", "9900", "9990", "9999"),
)
REPEATING_RECORD_TYPES = ("0200", "C100", "C190")

# Document status codes defined by the layout.
REGULAR = "00"
CANCELLED = "02"
NUMBER_UNUSED = "05"

DISCREPANCIES = "_discrepancies/receipts"
# Tills round tax per item, whereas the book rounds it per summary record.
ICMS_TOLERANCE = "0.05"
_DISCREPANCY_CHECKS = {
    "without_summary": "n_summaries = 0",
    "without_key": "NOT has_key",
    "amount_untied": "amount_gap IS DISTINCT FROM 0",
    "icms_untied": f"(abs(icms_gap) <= {ICMS_TOLERANCE}) IS NOT TRUE",
}

_PERIOD_START = "try_cast(concat(month, '-01') AS date)"
_EMPTY_FIELD = "NULL"


def write_books(
    ledger: Ledger,
    catalogue: Catalogue,
    companies: DataFrame,
    registrations: DataFrame,
    target: str,
) -> None:
    """Write each book to a new ``tenant=/idempresa=/month=`` partition under ``target``.

    A large book is written by multiple tasks; concatenate its part files in filename order to get
    the full book. Receipts with no date are written to a book for the month ``unknown``.
    """
    receipts = (
        ledger.headers.join(
            ledger.archive.selectExpr("idvenda AS id", "chave", "datanf"), "id", "left"
        )
        .selectExpr("*", f"{to_local_date('coalesce(data, datanf)')} AS issued_on")
        .selectExpr("*", f"coalesce({format_month('issued_on')}, 'unknown') AS month")
    )
    lines = join_headers(
        exclude_cancelled(ledger.lines),
        exclude_cancelled(receipts),
        "month",
        "caixa",
        "numccf",
    )
    discounts = allocate_discounts(ledger.headers, ledger.lines).select(
        "idvenda", "item", "discount"
    )
    net_lines = lines.join(discounts, ["idvenda", "item"], "left").selectExpr(
        "*", "subtotal - nvl(discount, 0) AS net"
    )
    card_payments = join_headers(
        ledger.payments.filter(f"idfinalizadora != {CASH}"),
        exclude_cancelled(receipts),
        "month",
    )
    detail_records = union_all(
        [
            _build_product_records(lines, catalogue),
            _build_receipt_records(receipts),
            _build_tax_records(net_lines),
        ]
    )
    with staged(detail_records) as staged_details:
        books = (
            union_all(
                [
                    staged_details,
                    card_payments.selectExpr(*BOOK_KEY, "valor AS by_card"),
                ]
            )
            .groupBy(*BOOK_KEY)
            .agg(
                *aliased_columns(
                    icms=total("icms"),
                    by_card=total("by_card"),
                    **_repeating_record_count_exprs(),
                )
            )
            .join(companies.withColumnRenamed("id", "idempresa"), COMPANY_KEY, "left")
            .join(registrations, COMPANY_KEY, "left")
        )
        sort_columns = [*BOOK_KEY, "section", "caixa", "numccf", "record"]
        with staged(_build_control_records(books)) as control_records:
            records = (
                union_all([staged_details, control_records])
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
            records.select(*BOOK_KEY, "record").write.partitionBy(*BOOK_KEY).text(
                target
            )
        write_table(_find_discrepancies(staged_details), f"{target}/{DISCREPANCIES}")


def read_book_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read the written books and return their control totals and receipt counts per discrepancy type.

    ``is_intact`` means a book matches its own trailer and tax statement. ``is_balanced`` also requires
    every receipt's C100 to reconcile with its C190 records. The gap columns are C100 minus C190.
    """

    def sum_field(record_type: str, field_number: int) -> str:
        value = f"try_cast(replace(field_{field_number}, ',', '.') AS {MONEY_TOTAL})"
        return total(value, where=f"field_1 = '{record_type}'")

    aggregations = aliased_columns(
        n_records="count(*)",
        n_receipts="count_if(field_1 = 'C100')",
        n_cancelled=f"count_if(field_1 = 'C100' AND field_6 != '{REGULAR}')",
        n_products="count_if(field_1 = '0200')",
        amount=sum_field("C100", 12),
        icms=sum_field("C190", 7),
        by_card=sum_field("1601", 4),
        amount_gap=f"CAST({sum_field('C100', 12)} - {sum_field('C190', 5)} AS {MONEY_TOTAL})",
        icms_gap=f"CAST({sum_field('C100', 22)} - {sum_field('C190', 7)} AS {MONEY_TOTAL})",
        is_intact=f"{sum_field('9999', 2)} = count(*) AND {sum_field('E110', 2)} = {sum_field('C190', 7)}",
    )
    # Field 0 is the text before the first delimiter, so the remaining fields match the layout's numbering.
    fields_ddl = comma_join(f"field_{number} string" for number in range(23))
    reader = spark.read.schema(
        f"{fields_ddl}, tenant string, idempresa bigint, month string"
    )
    count_exprs = {f"n_{check}": f"count_if({check})" for check in _DISCREPANCY_CHECKS}
    discrepancy_counts = (
        spark.read.parquet(f"{target}/{DISCREPANCIES}")
        .groupBy(*BOOK_KEY)
        .agg(*aliased_columns(**count_exprs))
    )
    return (
        reader.csv(target, sep="|", quote="")
        .groupBy(*BOOK_KEY)
        .agg(*aggregations)
        .join(discrepancy_counts, BOOK_KEY, "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "*",
            "is_intact AND n_amount_untied + n_icms_untied + n_without_summary = 0 AS is_balanced",
        )
    )


def _find_discrepancies(detail_records: DataFrame) -> DataFrame:
    """Return the regular receipts that fail at least one discrepancy check."""
    aggregations = aliased_columns(
        has_key="bool_or(has_key)",
        n_summaries="count(summed)",
        amount_gap=f"max(valor) - {total('summed')}",
        icms_gap=f"coalesce(max(estadual), 0) - {total('icms')}",
    )
    receipts = (
        detail_records.filter("idvenda IS NOT NULL")
        .groupBy(*BOOK_KEY, "idvenda")
        .agg(*aggregations)
    )
    return receipts.select(
        *BOOK_KEY,
        "idvenda",
        "amount_gap",
        "icms_gap",
        *aliased_columns(**_DISCREPANCY_CHECKS),
    ).filter(" OR ".join(_DISCREPANCY_CHECKS))


def _build_product_records(lines: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Build 0200 records from the current catalogue, falling back to the latest sale for unlisted products."""
    attributes = "struct(descricao, unidade, ncm, aliicms, cest) AS facts"
    by_code = join_tax_profiles(catalogue).groupBy("tenant", "codproduto")
    listed_products = by_code.agg(
        *aliased_columns(listed=f"min(struct(id, {attributes}))")
    )
    sold_products = lines.groupBy(*BOOK_KEY, "codproduto").agg(
        *aliased_columns(sold=f"max(struct(data, {attributes}))")
    )
    products = sold_products.join(
        listed_products, ["tenant", "codproduto"], "left"
    ).selectExpr("*", "coalesce(listed.facts, sold.facts) AS it")
    id_fields = (
        _sanitise_text("codproduto"),
        _sanitise_text("it.descricao"),
        _EMPTY_FIELD,
        _EMPTY_FIELD,
        _sanitise_text("it.unidade"),
        "'00'",
    )
    tax_fields = (
        _sanitise_text("it.ncm"),
        _EMPTY_FIELD,
        _EMPTY_FIELD,
        _EMPTY_FIELD,
        _format_amount("it.aliicms"),
        _sanitise_text("it.cest"),
    )
    return products.selectExpr(
        *BOOK_KEY,
        *_section_record_exprs("0200", _format_record("0200", *id_fields, *tax_fields)),
    )


def _build_receipt_records(receipts: DataFrame) -> DataFrame:
    """Build C100 records. The layout requires empty dates and amounts for cancelled or unissued receipts."""
    status = (
        f"if(cancelado, if(canrejeicao, '{NUMBER_UNUSED}', '{CANCELLED}'), '{REGULAR}')"
    )
    outgoing = "'1'"
    self_issued = "'0'"
    no_freight = "'9'"
    access_key = f"if(cancelado AND canrejeicao, NULL, {_sanitise_text('chave')})"
    id_fields = (
        outgoing,
        self_issued,
        _EMPTY_FIELD,
        f"'{CONSUMER_RECEIPT_MODEL}'",
        status,
        _sanitise_text("caixa"),
        "numccf",
        access_key,
    )
    value_fields = (
        *(
            _format_date("issued_on"),
            _format_date("issued_on"),
            _format_amount("valor"),
            "'0'",
            _format_amount("desconto"),
            _EMPTY_FIELD,
        ),
        *(
            _format_amount("subtotal"),
            no_freight,
            _EMPTY_FIELD,
            _EMPTY_FIELD,
            _EMPTY_FIELD,
            _format_amount("basecalcicms"),
            _format_amount("estadual"),
        ),
    )
    record = _format_record(
        "C100",
        *id_fields,
        *(f"if(cancelado, NULL, {field})" for field in value_fields),
        *[_EMPTY_FIELD] * 7,
    )
    reconciliation_columns = (
        "if(cancelado, NULL, id) AS idvenda",
        "valor",
        "estadual",
        f"nvl({access_key}, '') != '' AS has_key",
    )
    return receipts.selectExpr(
        *BOOK_KEY,
        "caixa",
        "numccf",
        *reconciliation_columns,
        *_section_record_exprs("C100", record),
    )


def _build_tax_records(lines: DataFrame) -> DataFrame:
    """Build C190 records. They share the C100 section so that each sorts after its receipt."""
    aggregations = aliased_columns(
        summed=total("net"),
        base=total("net", where="aliicms > 0"),
        icms=round_to_cents(f"coalesce(sum({compute_tax('aliicms', 'net')}), 0)"),
    )
    tax_totals = lines.groupBy(
        *BOOK_KEY, "idvenda", "caixa", "numccf", "sticms", "cfop", "aliicms"
    ).agg(*aggregations)
    amounts = map(
        _format_amount, ("aliicms", "summed", "base", "icms", "0", "0", "0", "0")
    )
    record = _format_record(
        "C190",
        f"lpad({_sanitise_text('sticms')}, 3, '0')",
        _sanitise_text("cfop"),
        *amounts,
        _EMPTY_FIELD,
    )
    return tax_totals.selectExpr(
        *BOOK_KEY,
        "caixa",
        "numccf",
        "idvenda",
        "summed",
        "icms",
        *_section_record_exprs("C100", record),
    )


def _build_control_records(books: DataFrame) -> DataFrame:
    """Build the records that occur once per book, plus a 9900 record for each record type present."""
    count_exprs = dict.fromkeys(LAYOUT, "1") | {
        record_type: f"n_{record_type}" for record_type in REPEATING_RECORD_TYPES
    }
    count_exprs["9900"] = " + ".join(
        f"int({count} > 0)" for count in count_exprs.values()
    )

    def record_count_expr(*blocks: str) -> str:
        return " + ".join(
            count
            for record_type, count in count_exprs.items()
            if record_type[0] in blocks
        )

    blocks = list(dict.fromkeys(record_type[0] for record_type in LAYOUT))
    period = (_format_date(_PERIOD_START), _format_date(f"last_day({_PERIOD_START})"))
    icms = _format_amount("icms")
    zero = _format_amount("0")
    company = (
        _sanitise_text("nome"),
        strip_non_digits("cnpj"),
        _EMPTY_FIELD,
        _sanitise_text("uf"),
        strip_non_digits("ie"),
        _sanitise_text("codmunicipio"),
    )
    fields_by_type = {
        "0000": (
            "'018'",
            "'0'",
            *period,
            *company,
            _EMPTY_FIELD,
            _EMPTY_FIELD,
            "'A'",
            "'1'",
        ),
        "E100": period,
        "E110": (icms, *[zero] * 8, icms, zero, icms, zero, zero),
        "1601": (_EMPTY_FIELD, _EMPTY_FIELD, _format_amount("by_card"), zero, zero),
        "9999": (record_count_expr(*blocks),),
        **{f"{block}001": ("'0'",) for block in blocks},
        **{f"{block}990": (record_count_expr(block),) for block in blocks},
    }
    record_exprs = [
        _section_record_exprs(record_type, _format_record(record_type, *fields))
        for record_type, fields in fields_by_type.items()
    ]
    record_exprs += [
        _section_record_exprs(
            "9900", f"if({n} > 0, {_format_record('9900', repr(record_type), n)}, NULL)"
        )
        for record_type, n in count_exprs.items()
    ]
    record_structs = comma_join(
        f"struct({comma_join(columns)})" for columns in record_exprs
    )
    return books.selectExpr(*BOOK_KEY, f"inline(array({record_structs}))").filter(
        "record IS NOT NULL"
    )


def _repeating_record_count_exprs() -> dict[str, str]:
    return {
        f"n_{record_type}": f"count_if(startswith(record, '|{record_type}|'))"
        for record_type in REPEATING_RECORD_TYPES
    }


def _section_record_exprs(section: str, record: str) -> tuple[str, str]:
    return f"{LAYOUT.index(section)} AS section", f"{record} AS record"


def _format_record(record_type: str, *fields: str) -> str:
    return f"concat('|{record_type}|', array_join(array({comma_join(f'string({field})' for field in fields)}), '|', ''), '|')"


def _sanitise_text(value: str) -> str:
    return rf"trim(regexp_replace({value}, r'[|\p{{Cntrl}}]', ' '))"


def _format_amount(value: str) -> str:
    return f"replace(string({round_to_cents(value)}), '.', ',')"


def _format_date(value: str) -> str:
    return f"date_format({value}, 'ddMMyyyy')"
