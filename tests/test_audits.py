"""Compare the document audits against brute-force reference implementations."""

import re
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support.compare import assert_same_rows, non_null_values, group_rows
from tests.support.model import (
    Document,
    expected_acknowledgements,
    parse_timestamp,
    parse_integer,
    text,
)
from tillbook.plans import audits

SERIES_KEY = ("tenant", "idempresa", "caixa")
CENT = Decimal("0.01")


def join_archive_to_headers(dataset):
    headers = group_rows(dataset.rows.venda, "id")
    return [
        (header, Document(row["nfxml"]))
        for row in dataset.rows.vendaxml
        for header in headers[row["idvenda"]]
    ]


def get_void_range(document):
    low = parse_integer(document.text("nNFIni"))
    high = parse_integer(document.text("nNFFin"))
    return (
        (low, high)
        if document.kind == "void" and None not in (low, high) and low <= high
        else None
    )


def test_archive_drift(spark, dataset):
    expected = []
    for header, document in join_archive_to_headers(dataset):
        if document.kind == "sale":
            diffs = [
                (name, header[name], value)
                for name, value in document.totals().items()
                if header[name] != value
            ]
        else:
            diffs = [] if document.kind == "void" else [("unreadable", None, None)]
        expected += [
            dict(
                zip(
                    ("idvenda", "field", "stored_amount", "document_amount"),
                    (header["id"], *row),
                )
            )
            for row in diffs
        ]
    assert_same_rows(audits.archive_drift(spark, dataset.folder), expected)


def test_resend_conflicts(spark, dataset):
    expected, ledger = [], dataset.model.ledger
    for sale_id, deliveries in group_rows(dataset.model.sales, "idvenda").items():
        (header,), latest = ledger.of_sale("venda", sale_id), deliveries[-1]
        latest_items = group_rows(
            latest["document"].items(), "item", "cprod", "qtd", "subtotal"
        )
        stale = (
            group_rows(
                ledger.of_sale("vendamov", sale_id),
                "item",
                "codproduto",
                "qtd",
                "subtotal",
            ).keys()
            - latest_items
        )
        if not header["cancelado"] and (stale or header["valor"] != latest["valor"]):
            amounts = {"ledger_valor": header["valor"], "latest_valor": latest["valor"]}
            expected.append(
                latest
                | amounts
                | {"stale_lines": len(stale), "n_deliveries": len(deliveries)}
            )
    assert_same_rows(audits.resend_conflicts(spark, dataset.folder), expected)


def test_declared_tax_gap(spark, dataset):
    taxed_lines = [
        line | {"expected": line["vlricms"].quantize(CENT, ROUND_HALF_UP)}
        for *_, latest in group_rows(dataset.model.sales, "idvenda").values()
        for line in dataset.model.catalogue.lines(latest, latest["document"])
        if line["vlricms"] is not None
    ]
    expected = []
    for lines in group_rows(taxed_lines, "tenant", "codproduto").values():
        if n_mismatched := sum(
            abs(line["declared"] - line["expected"]) > CENT for line in lines
        ):
            totals = {
                name: sum(non_null_values(lines, name))
                for name in ("declared", "expected")
            }
            expected.append(
                lines[0]
                | totals
                | {"n_lines": len(lines), "n_mismatched": n_mismatched}
            )
    assert_same_rows(audits.declared_tax_gap(spark, dataset.folder), expected)


def test_issuer_mismatch(spark, dataset):
    first_deliveries = [
        first
        | {"issuer": re.sub(r"\D", "", first["document"].text("emit/CNPJ") or "")}
        | {"company_cnpj": re.sub(r"\D", "", first["cnpj"])}
        for first, *_ in group_rows(dataset.model.sales, "idvenda").values()
    ]
    expected = [
        sales[0]
        | {"n_sales": len(sales), "amount": sum(non_null_values(sales, "valor"))}
        | {
            "first_sold": min(non_null_values(sales, "data")),
            "last_sold": max(non_null_values(sales, "data")),
        }
        for sales in group_rows(
            first_deliveries, "tenant", "idempresa", "issuer"
        ).values()
        if sales[0]["issuer"] != sales[0]["company_cnpj"]
    ]
    assert_same_rows(audits.issuer_mismatch(spark, dataset.folder), expected)


def test_unauthorised_sales(spark, dataset):
    live_sales = [
        sale for sale in dataset.model.ledger.summaries() if not sale["cancelado"]
    ]
    expected = [
        sales[0]
        | {
            "n_sales": len(sales),
            "amount": sum(non_null_values(sales, "valor")),
            "oldest": min(non_null_values(sales, "data"), default=None),
        }
        | {
            "n_overdue": sum(
                dataset.model.now - issued_at > timedelta(hours=24)
                for issued_at in non_null_values(sales, "data")
            )
        }
        for (*_, status), sales in group_rows(
            live_sales, "tenant", "idempresa", "status"
        ).items()
        if status not in (None, "100", "150")
    ]
    assert_same_rows(audits.unauthorised_sales(spark, dataset.folder), expected)


def live_sales_by_key(dataset):
    return group_rows(
        (
            sale
            for sale in dataset.model.ledger.summaries()
            if sale["chave"] and not sale["cancelado"]
        ),
        "chave",
    )


def test_double_booked_receipts(spark, dataset):
    expected = [
        sale | {"n_bookings": len(sales), "n_tenants": len(group_rows(sales, "tenant"))}
        for sales in live_sales_by_key(dataset).values()
        for sale in sales
        if len(sales) > 1
    ]
    assert_same_rows(audits.double_booked_receipts(spark, dataset.folder), expected)


def test_ignored_fiscal_events(spark, dataset):
    events = [
        {
            "chave": text(root, "evento/infEvento/chNFe"),
            "at": parse_timestamp(text(root, "evento/infEvento/dhEvento")),
        }
        for root in (message["document"].root for message in dataset.model.messages)
        if root is not None and root.tag == "procEventoNFe"
    ]
    sales = live_sales_by_key(dataset)
    expected = [
        {
            "chave": key,
            "n_deliveries": len(rows),
            "last_event_at": max(non_null_values(rows, "at"), default=None),
        }
        | {
            "n_live_sales": len(sales[key]),
            "live_amount": sum(non_null_values(sales[key], "valor")),
        }
        for key, rows in group_rows(events, "chave").items()
    ]
    assert_same_rows(audits.ignored_fiscal_events(spark, dataset.folder), expected)


def test_numbering_gaps(spark, dataset):
    range_rows = [
        header | {"range": (header["numccf"],) * 2}
        for header in dataset.model.ledger.rows("venda")
    ]
    range_rows += [
        void | {"range": get_void_range(void["document"])}
        for void in dataset.model.voids
    ]
    range_rows += [
        header | {"range": get_void_range(document)}
        for header, document in join_archive_to_headers(dataset)
    ]
    expected = []
    for rows in group_rows(range_rows, *SERIES_KEY).values():
        (_, running_max), *ranges = sorted(non_null_values(rows, "range"))
        for low, high in ranges:
            if low > running_max + 1:
                expected.append(
                    rows[0]
                    | {
                        "gap_start": running_max + 1,
                        "gap_end": low - 1,
                        "n_missing": low - running_max - 1,
                    }
                )
            running_max = max(running_max, high)
    assert_same_rows(audits.numbering_gaps(spark, dataset.folder), expected)


def test_void_range_conflicts(spark, dataset):
    voids = group_rows(dataset.model.voids, *SERIES_KEY)
    expected = []
    for series, sales in group_rows(
        dataset.model.ledger.summaries(), *SERIES_KEY
    ).items():
        ranges = {
            get_void_range(void["document"]) or (void["numccf"],) * 2
            for void in voids[series]
        }
        for sale in sales:
            matches = [
                (low, high) for low, high in ranges if low <= sale["numccf"] <= high
            ]
            if matches and not sale["cancelado"]:
                lows, highs = zip(*matches)
                expected.append(
                    sale
                    | {
                        "n_ranges": len(matches),
                        "range_start": min(lows),
                        "range_end": max(highs),
                    }
                )
    assert_same_rows(audits.void_range_conflicts(spark, dataset.folder), expected)


def test_stuck_messages(spark, dataset):
    delivery_key = ("poll_seq", "pos", "remote_id", "feed")
    validation_results = group_rows(dataset.model.verdicts, *delivery_key)
    acknowledged = group_rows(
        expected_acknowledgements(dataset.model.verdicts), "feed", "message_id"
    )
    expected = []
    for message_key, deliveries in group_rows(
        dataset.model.messages, "feed", "message_id"
    ).items():
        if message_key[1] is not None and message_key not in acknowledged:
            latest_key, (latest,) = max(group_rows(deliveries, *delivery_key).items())
            poll_times = non_null_values(deliveries, "polled_at")
            reason = min(
                non_null_values(validation_results[latest_key], "reason"),
                default="no_owner",
            )
            expected.append(
                latest
                | {
                    "reason": reason,
                    "n_deliveries": len(poll_times),
                    "first_seen": min(poll_times),
                    "last_seen": max(poll_times),
                }
            )
    assert_same_rows(audits.stuck_messages(spark, dataset.folder), expected)
