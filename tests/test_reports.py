"""Tests for reports that cannot be expressed in SQL: feed-based reports, approximate aggregations and exports."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from tests.support import documents as build
from tests.support.compare import (
    assert_same_rows,
    non_null_values,
    group_rows,
    live_lines,
    collect_rows,
)
from tests.support.dataset import Dataset
from tests.support.model import Document, text, get_local_issue_time
from tillbook.plans import reports
from tillbook.reports import bookkeeping, estimates

COMPANY_KEY = ("tenant", "idempresa")


def business_date(timestamp):
    return timestamp.astimezone(ZoneInfo("America/Sao_Paulo")).date()


def business_month(timestamp):
    return f"{business_date(timestamp):%Y-%m}" if timestamp else "unknown"


def assert_percentile(row, percentile, values):
    estimate = row[f"p{percentile}"]
    assert estimate in values
    assert sum(value < estimate for value in values) * 100 <= (percentile + 1) * len(
        values
    )
    assert sum(value <= estimate for value in values) * 100 >= (percentile - 1) * len(
        values
    )


def pair_with_input_groups(result_df, input_rows, *key_columns):
    """Pair each result row with its group's input rows, asserting that both sides have the same group keys."""
    result_groups = group_rows(collect_rows(result_df), *key_columns)
    input_groups = group_rows(input_rows, *key_columns)
    assert input_groups and result_groups.keys() == input_groups.keys()
    return [(row, input_groups[key]) for key, (row,) in result_groups.items()]


def test_daily_sales(spark, dataset):
    amount_columns = {
        "revenue": "valor",
        "discount": "desconto",
        "state_tax": "estadual",
        "federal_tax": "federal",
    }
    dated_headers = [
        row | {"sale_date": business_date(row["data"])}
        for row in dataset.model.ledger.rows("venda")
        if row["data"]
    ]
    live_sales = group_rows(
        (row for row in dated_headers if not row["cancelado"]),
        *COMPANY_KEY,
        "sale_date",
    )
    expected = []
    for (*company, day), headers in group_rows(
        dated_headers, *COMPANY_KEY, "sale_date"
    ).items():
        sales, sales_7d = live_sales[*company, day], [
            row
            for offset in range(7)
            for row in live_sales[*company, day - timedelta(offset)]
        ]
        row = headers[0] | {
            name: sum(non_null_values(sales, source))
            for name, source in amount_columns.items()
        }
        row |= {"n_sales": len(sales), "n_cancelled": len(headers) - len(sales)}
        expected.append(row | {"revenue_7d": sum(non_null_values(sales_7d, "valor"))})
    assert_same_rows(reports.daily_sales(spark, dataset.folder), expected)


def test_distinct_consumers_are_within_five_percent(spark, dataset):
    visits = []
    for sale in dataset.model.sales:
        if consumer := sale["document"].text("dest/CPF"):
            day = get_local_issue_time(sale["document"])["data"]
            visits += [
                sale | {"consumer": consumer, "period": str(period)}
                for period in (day - timedelta(day.weekday()), "all")
            ]
    for row, rows in pair_with_input_groups(
        reports.approx_distinct_consumers(spark, dataset.folder),
        visits,
        "tenant",
        "period",
    ):
        exact_count = len(group_rows(rows, "consumer"))
        assert abs(row["consumers"] - exact_count) <= max(2, exact_count * 0.05)


def test_ticket_quantile_rank_error_is_within_one_percent(spark, dataset):
    tickets = [
        row | {"month": business_month(row["data"])}
        for row in dataset.rows.venda
        if not row["cancelado"]
        and not row["canrejeicao"]
        and None not in (row["valor"], row["data"])
    ]
    for row, rows in pair_with_input_groups(
        reports.approx_ticket_quantiles(spark, dataset.folder),
        tickets,
        *COMPANY_KEY,
        "month",
    ):
        assert row["n_sales"] == len(rows)
        for percentile in (50, 90, 99):
            assert_percentile(row, percentile, non_null_values(rows, "valor"))


def test_delivery_lag_quantile_rank_error_is_within_one_percent(spark, dataset):
    first_deliveries = [
        first
        | {
            "poll_date": first["polled_at"].date(),
            "lag": (first["polled_at"] - first["data"]) // timedelta(seconds=1),
        }
        for first, *_ in group_rows(dataset.model.sales, "idvenda").values()
    ]
    for row, rows in pair_with_input_groups(
        reports.approx_delivery_lag(spark, dataset.folder),
        first_deliveries,
        "feed",
        "poll_date",
    ):
        lags = non_null_values(rows, "lag")
        assert row["n_sales"] == len(lags)
        assert (row["n_late"], row["n_ahead"]) == (
            sum(lag > 86400 for lag in lags),
            sum(lag < 0 for lag in lags),
        )
        for percentile in (50, 95):
            assert_percentile(row, percentile, lags)


def assert_heavy_hitters(result_df, exact_counts):
    approx_counts = {
        row["codproduto"]: row["n_lines"] for row in collect_rows(result_df)
    }
    total = exact_counts.total()
    assert (
        approx_counts
        and {code for code, count in exact_counts.items() if count >= 0.002 * total}
        <= approx_counts.keys()
    )
    for code, estimate in approx_counts.items():
        assert (
            exact_counts[code] >= 0.001 * total
            and abs(estimate - exact_counts[code]) <= 0.0005 * total
        )


def test_heavy_hitters_are_within_error_bounds(spark, dataset):
    exact_counts = Counter(non_null_values(live_lines(dataset.rows), "codproduto"))
    assert_heavy_hitters(
        reports.approx_heavy_codes(spark, dataset.folder), exact_counts
    )


def test_heavy_hitters_are_within_error_bounds_when_cardinality_exceeds_sketch_size(
    spark,
):
    lines_df = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, -int(sqrt(id / 15)), id)) AS codproduto"
    )
    assert_heavy_hitters(
        estimates.estimate_frequent_codes(lines_df),
        Counter(non_null_values(collect_rows(lines_df), "codproduto")),
    )


def test_archive_export_preserves_every_readable_document_byte_for_byte(
    spark, dataset, tmp_path
):
    headers, joined_rows = group_rows(dataset.rows.venda, "id"), []
    for row in dataset.rows.vendaxml:
        document = Document(row["nfxml"])
        content = {
            "month": business_month(row["datanf"]),
            "xml": None if document.root is None else document.raw,
        }
        joined_rows += [row | header | content for header in headers[row["idvenda"]]]
    manifest = []
    for rows in group_rows(joined_rows, *COMPANY_KEY, "month").values():
        exported = non_null_values(rows, "xml")
        voids = non_null_values(group_rows(rows, "status")["102"], "xml")
        counts = {
            "n_documents": len(exported),
            "n_voids": len(voids),
            "n_unreadable": len(rows) - len(exported),
        }
        manifest.append(rows[0] | counts | {"xml_bytes": sum(map(len, exported))})

    assert_same_rows(
        reports.archive_export(spark, dataset.folder, str(tmp_path)), manifest
    )
    documents_df, unreadable_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("documents", "unreadable")
    )
    assert_same_rows(
        documents_df.fillna({"tenant": ""}), [row for row in joined_rows if row["xml"]]
    )
    assert_same_rows(
        unreadable_df.select("idvenda"), [row for row in joined_rows if not row["xml"]]
    )


def read_books(output_dir):
    return [
        "".join(
            part.read_text() for part in sorted(partition_dir.glob("part-*"))
        ).splitlines()
        for partition_dir in output_dir.glob("tenant=*/idempresa=*/month=*")
    ]


def test_bookkeeping_control_counts_are_correct_and_totals_reconcile_with_ledger(
    spark, dataset, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = collect_rows(
        reports.fiscal_bookkeeping_file(spark, dataset.folder, str(tmp_path / "books"))
    )
    assert all(non_null_values(totals, "is_intact"))
    assert sum(non_null_values(totals, "n_receipts")) == len(dataset.rows.venda)
    assert sum(non_null_values(totals, "amount")) == sum(
        non_null_values(group_rows(dataset.rows.venda, "cancelado")[False], "valor")
    )
    books = read_books(tmp_path / "books")
    assert len(books) == len(totals)
    for book in books:
        records = [line.split("|")[1:-1] for line in book]
        record_types = [record[0] for record in records]
        assert record_types[0] == "0000" and records[-1] == ["9999", str(len(book))]
        assert {
            record[1]: int(record[2]) for record in records if record[0] == "9900"
        } == Counter(record_types)
        assert {
            record[0][0]: int(record[1]) for record in records if record[0][1:] == "990"
        } == Counter(record_type[0] for record_type in record_types)
        receipt_keys = [
            (record[6], int(record[7])) for record in records if record[0] == "C100"
        ]
        assert receipt_keys == sorted(receipt_keys)


def test_bookkeeping_writes_tax_summary_after_receipt_and_omits_void_amounts(
    spark, tmp_path
):
    sale = build.make_header(1, valor=Decimal("10.50"))
    voided_sale = build.make_header(2, cancelado=True, canrejeicao=True)
    tax_fields = {
        "cfop": "5102",
        "sticms": "00",
        "aliicms": Decimal(18),
        "vlricms": Decimal("0.945"),
    }
    lines = [
        build.make_line(sale, number, "007", "5.25", **tax_fields) for number in (1, 2)
    ]
    payments = [
        build.make_payment(sale, 1, "4.00"),
        build.make_payment(sale, 2, "6.50", idfinalizadora=2),
    ]
    data = Dataset.write(
        tmp_path,
        **build.make_single_company_tables(),
        venda=[voided_sale, sale],
        vendamov=lines,
        vendarec=payments,
    )
    reports.fiscal_bookkeeping_file(spark, data.folder, str(tmp_path / "books"))
    (book,) = read_books(tmp_path / "books")
    assert book[:14] == [
        f"|0000|018|0|01022024|29022024||{build.CNPJ}|||||||A|1|",
        "|0001|0|",
        "|0200|007|||||00|||||18,00||",
        "|0990|4|",
        "|C001|0|",
        "|C100|1|0||65|00|004|1||01022024|01022024|10,50|0||||9|||||||||||||",
        "|C190|000|5102|18,00|10,50|10,50|1,89|0,00|0,00|0,00|0,00||",
        "|C100|1|0||65|05|004|2||||||||||||||||||||||",
        "|C990|5|",
        "|E001|0|",
        "|E100|01022024|29022024|",
        "|E110|1,89|0,00|0,00|0,00|0,00|0,00|0,00|0,00|0,00|1,89|0,00|1,89|0,00|0,00|",
        "|E990|4|",
        "|1001|0|",
    ]
    assert book[14] == "|1601|||6,50|0,00|0,00|"


def test_bookkeeping_reconciles_discounts_and_reports_missing_lines_and_keys(
    spark, tmp_path
):
    declared_amounts = {
        "subtotal": Decimal(30),
        "desconto": Decimal(10),
        "valor": Decimal(20),
        "estadual": Decimal("3.60"),
    }
    sales = discounted_sale, sale_missing_line, sale_missing_key = [
        build.make_header(1, company=company, **declared_amounts)
        for company in (1, 2, 3)
    ]
    lines = [
        build.make_line(
            sale, number, "007", "10.00", cfop=str(number), aliicms=Decimal(18)
        )
        for sale in sales
        for number in range(2 if sale is sale_missing_line else 3)
    ]
    archive = [
        build.make_archive_row(
            sale, "<a/>", chave=build.make_access_key(build.CNPJ, 4, 1)
        )
        for sale in (discounted_sale, sale_missing_line)
    ]
    registration = {
        "tenant": build.TENANT,
        "idempresa": 1,
        "nome": " Loja|Um\n",
        "uf": "SP",
        "ie": "12.3",
    }
    data = Dataset.write(
        tmp_path,
        venda=sales,
        vendamov=lines,
        vendaxml=archive,
        empresa_fiscal=[registration],
    )
    totals_df = reports.fiscal_bookkeeping_file(
        spark, data.folder, str(tmp_path / "books")
    ).orderBy("idempresa")
    check_columns = (
        "amount_gap",
        "icms_gap",
        "n_amount_untied",
        "n_icms_untied",
        "n_without_key",
        "is_balanced",
    )
    assert totals_df.select(*check_columns).collect() == [
        (0, 0, 0, 0, 0, True),
        (10, Decimal("1.80"), 1, 1, 0, False),
        (0, 0, 0, 0, 1, True),
    ]
    discrepancies_df = spark.read.parquet(
        str(tmp_path / "books" / bookkeeping.DISCREPANCIES)
    )
    assert sorted(non_null_values(collect_rows(discrepancies_df), "idvenda")) == [
        sale_missing_line["id"],
        sale_missing_key["id"],
    ]
    assert any(
        "|Loja Um|||SP|123||||A|" in book[0] for book in read_books(tmp_path / "books")
    )


@pytest.mark.also_on_sample
def test_unbooked_change_is_counted_once_per_cash_sale(spark, dataset):
    ledger = dataset.model.ledger
    cash_payments = group_rows(
        group_rows(ledger.rows("vendarec"), "idfinalizadora")[1], "idvenda"
    )
    documents = {
        row["idvenda"]: Document(row["nfxml"]) for row in ledger.rows("vendaxml")
    }
    daily_totals = defaultdict(Counter)
    for sale in ledger.rows("venda"):
        if not sale["cancelado"] and (payments := cash_payments[sale["id"]]):
            document = documents.get(sale["id"], Document(None))
            change_values = (
                []
                if document.body is None
                else [text(pag, "vTroco") for pag in document.body.findall("pag")]
            )
            change = sum(
                Decimal(value)
                for value in change_values
                if re.fullmatch(r"[0-9]{1,13}(\.[0-9]{1,2})?", value or "")
            )
            cash = sum(non_null_values(payments, "valor"))
            totals = daily_totals[
                sale["tenant"],
                sale["idempresa"],
                sale["caixa"],
                min(non_null_values(payments, "data")),
            ]
            totals.update(
                n_sales=1,
                n_with_change=change > 0,
                n_undocumented=document.kind != "sale",
            )
            totals.update(
                booked_cash=cash, unbooked_change=change, net_cash=cash - change
            )
    expected = [
        dict(zip((*COMPANY_KEY, "caixa", "sale_date"), key), **metrics)
        for key, metrics in daily_totals.items()
    ]
    assert_same_rows(reports.unbooked_change(spark, dataset.folder), expected)
