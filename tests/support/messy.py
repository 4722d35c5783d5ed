"""Generate a small synthetic dataset dominated by edge cases and malformed rows.

Receipt numbers are sampled from a small range so that sales, redeliveries and voids share keys in every order.
"""

import re
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import documents as build
from tests.support.documents import (
    CNPJ,
    ISSUED_AT,
    encode,
    make_item_xml,
    receipt,
    void,
)

TENANTS = ["DB-SL-a", "DB-SL-A", "DB-SL-b 2.0/%x=1"]
CODES = [
    "007",
    "7",
    "008",
    "d'o&ro",
    "CX1",
    "cx1",
    "2900000000011",
    "2900000000028",
    "2900000000035",
]
WORDS = [
    "Pão",
    "PAO",
    "doce",
    "café",
    "MOÍDO",
    "500g",
    "extra",
    "leite",
    "integral",
    "1L",
    "c/12",
]
COMPANIES = [
    (TENANTS[0], 1, CNPJ, "r1"),
    (TENANTS[0], 0, "00.000.000/0000-02", "r2"),
    (TENANTS[1], 1, CNPJ, "r1"),
    (TENANTS[2], 1, "00000000000003", "r3"),
    (TENANTS[2], 2, "00000000000004", "r3"),
    (TENANTS[2], 3, "00000000000005", "silent"),
    (TENANTS[2], 4, "00000000000006", None),
    (TENANTS[2], 5, None, None),
    ("db-sl-a", 1, "00000000000007", "r7"),
    ("DB-SL-template", 1, "00000000000008", "r7"),
]


def remove_element(tag: str, xml: str) -> str:
    return re.sub(rf"<{tag}[ >].*?</{tag}>", "", xml)


# Maps each case name to (payload, expected rejection reason). The reason is None for accepted payloads.
EDGE_CASE_PAYLOADS = {
    "null": (None, "bad_payload"),
    "one character": ("a", "bad_payload"),
    "not encoded": (receipt(), "bad_payload"),
    "padding inside": ("QQ==QQ==", "bad_payload"),
    "empty": ("", "bad_xml"),
    "line-wrapped": (re.sub("(.{76})", "\\1\r\n", encode(receipt())), None),
    "unpadded": (encode(receipt().ljust(3001)).rstrip("="), None),
    "latin-1": (
        encode('<?xml version="1.0" encoding="UTF-8"?>' + receipt(), "latin-1"),
        None,
    ),
    **{
        name: (encode(xml), reason)
        for name, (xml, reason) in {
            "json": ('{"erro": 1}', "bad_xml"),
            "cut short": (receipt()[:-30], "bad_xml"),
            "cut after an end tag": (receipt().removesuffix("</nfeProc>"), "bad_xml"),
            "bare ampersand in a skipped element": (
                receipt().replace("<infNFeSupl>", "<infNFeSupl>a & b"),
                "bad_xml",
            ),
            "unknown entity": (receipt().replace("concedida", "&nbsp;"), "bad_xml"),
            "text after the root": (receipt() + "junk", "bad_xml"),
            "two roots": (receipt() + receipt(), "bad_xml"),
            "two empty roots": ("<a/><b/>", "bad_xml"),
            "stray end tag": (receipt() + "</nfeProc>", "bad_xml"),
            "unclosed root": ("<NFe><a>", "bad_xml"),
            "forged end mark": (
                receipt().replace("<protNFe>", "<end_of_root/><protNFe>")
                + "<x></nfeProc>",
                "bad_xml",
            ),
            "own end mark": (
                receipt().replace("<protNFe>", "<end_of_root/><protNFe>"),
                None,
            ),
            "code with a child": (
                receipt(81).replace("007</cProd>", "007<x/></cProd>"),
                None,
            ),
            "byte-order mark": ("\N{BYTE ORDER MARK}" + receipt(), None),
            "comments around": (
                f"<!-- <NFe> -->\n{receipt()}\n<!-- </x> --> <?note end?>\n",
                None,
            ),
            "indented": (
                receipt().replace("><", ">\r\n\t<").replace(">42<", ">\n 042 <"),
                None,
            ),
            "declared latin-1": (
                '<?xml version="1.0" encoding="ISO-8859-1"?>' + receipt(),
                None,
            ),
            "bare": (receipt(status=None), None),
            "no protocol": (remove_element("protNFe", receipt()), None),
            "empty status": (receipt(status=" "), None),
            "refused": (receipt(status="999"), None),
            "extra elements": (
                receipt().replace(
                    "<pag>", '<x a="1">t<y/>u<y>2</y></x><pag><vTroco>1</vTroco>'
                ),
                None,
            ),
            "no discount": (remove_element("vDesc", receipt()), None),
            "no PIS": (remove_element("vPIS", receipt()), None),
            "no issuer": (receipt(77, issuer=None), None),
            "sole unnumbered item": (
                receipt(78, items=[make_item_xml(number="x")]),
                None,
            ),
            "seven-digit number": (receipt(1234567, 1004), None),
            "trailing zeros": (receipt(79, due="+13.5000"), None),
            "void without an id": (void().replace(' Id="ID9900000000042"', ""), None),
            "void with a padded id": (void().replace('42"', '42  "'), None),
            "void of millions": (void(5000, 90_000_000), None),
            "lower-case void": (void().replace("ProcInut", "procInut"), "unknown_root"),
            "fiscal event": (
                build.make_fiscal_event_xml(build.make_access_key(CNPJ, 4, 42)),
                "unknown_root",
            ),
            "fiscal event without a key": (
                build.make_fiscal_event_xml(None),
                "unknown_root",
            ),
            "wrapper without a sale": ("<nfeProc><other/></nfeProc>", "unknown_root"),
            "lower-case sale": (
                receipt().replace("<NFe>", "<nfe>").replace("</NFe>", "</nfe>"),
                "unknown_root",
            ),
            "empty unknown root": ('<evento a="1/>"/>', "unknown_root"),
            "empty sale": ("<NFe/>", "missing_field"),
            "no id": (receipt().replace(" Id=", " versao="), "missing_field"),
            "upper-case id": (receipt().replace(" Id=", " ID="), "missing_field"),
            "upper-case totals": (
                receipt().replace("total>", "TOTAL>"),
                "missing_field",
            ),
            **{
                f"no {tag}": (remove_element(tag, receipt()), "missing_field")
                for tag in ("ide", "ICMSTot", "det", "prod", "pag")
            },
            "second pag without a payment": (
                receipt().replace("</pag>", "</pag><pag/>"),
                "missing_field",
            ),
            "void without a notice": (
                remove_element("infInut", void()),
                "missing_field",
            ),
            "void without a number": (void(number=None), "bad_value"),
            "no such day": (receipt(issued="2023-02-29T10:00:00-03:00"), "bad_value"),
            "no offset": (receipt(issued=ISSUED_AT[:19]), "bad_value"),
            "lettered series": (receipt(series="A1"), "bad_value"),
            "negative number": (receipt(-1), "bad_value"),
            "huge number": (receipt(10**19), "bad_value"),
            "decimal comma": (receipt(due="13,00"), "bad_value"),
            "exponent": (receipt(due="1e2"), "bad_value"),
            "fraction of a cent": (receipt(due="13.005"), "bad_value"),
            "huge total": (receipt(due="1" + "0" * 13), "bad_value"),
            "lettered quantity": (
                receipt(items=[make_item_xml(quantity="abc")]),
                "bad_value",
            ),
            "huge item number": (
                receipt(items=[make_item_xml(), make_item_xml(number=2**31)]),
                "bad_value",
            ),
            "empty payment": (receipt(paid=[("01", "")]), "bad_value"),
        }.items()
    },
}


def generate_messy_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return (
        _generate_directory()
        | _generate_catalogue(rng)
        | _generate_ledger(rng)
        | _generate_feeds(rng)
    )


def _generate_directory() -> dict:
    database_names = [
        *TENANTS,
        "DB-SL-empty",
        "DB-SL-template",
        "db-sl-a",
        "DB_SL_a",
        " DB-SL-a",
        "postgres",
    ]
    terminals = [
        {"tenant": tenant, "idempresa": company, "equipamento": 3}
        for tenant, company, *_ in COMPANIES
    ]
    invalid_terminals = [
        {"idempresa": 9, "equipamento": 1},
        {"idempresa": 9},
        {"equipamento": 3},
        {"idempresa": 77, "equipamento": 3},
    ]
    remote_by_cnpj = {
        cnpj: {"id": remote_id} for *_, cnpj, remote_id in COMPANIES if cnpj
    } | {"unlisted": None}
    companies = [*COMPANIES, (TENANTS[0], 9, CNPJ, "r1")]
    return {
        "tenant_dbs": [
            {"datname": name, "datistemplate": "template" in name}
            for name in database_names
        ],
        "empresa": [
            {"tenant": tenant, "id": company, "cnpj": cnpj}
            for tenant, company, cnpj, _ in companies
        ],
        "configcaixa": terminals
        + terminals[:2]
        + [{"tenant": TENANTS[0]} | terminal for terminal in invalid_terminals],
        "remote_companies": [
            {"cnpj": cnpj, "empresa": company}
            for cnpj, company in remote_by_cnpj.items()
        ],
    }


def _generate_catalogue(rng: Random) -> dict:
    products, profiles = [], []
    for tenant in [*TENANTS, "db-sl-a"]:
        for product_id, code in enumerate(
            [
                *CODES,
                "twice",
                "twice",
                "overtaxed",
                None,
                None,
                "",
                "",
                *map(str, range(20, 35)),
            ]
        ):
            attributes = {
                "descricao": _maybe_null(rng, _random_description(rng)),
                "unidade": "UN",
                "codgrupo": product_id % 3,
            }
            products.append(
                {
                    "tenant": tenant,
                    "id": product_id,
                    "codproduto": code,
                    "compra": _random_amount(rng),
                }
                | attributes
            )
            rates = {
                f"aliquota{tax}": _maybe_null(rng, _random_rate(rng))
                for tax in ("icms", "pis", "cofins")
            }
            ncm_code = rng.choice(
                ["11111111", "11111111", "11111111", "22222222", "123", None]
            )
            profile = {
                "tenant": tenant,
                "idproduto": product_id,
                "cfopvenda": "5102",
                "csticms": "00",
                "ncm": ncm_code,
            }
            if code != "008":
                profiles.append(profile | rates)
            if code == "overtaxed":
                profiles += [profile, profile | {"aliquotaicms": Decimal(25)}]
    return {"produto": products, "produtoimp": profiles + [{"tenant": TENANTS[0]}] * 2}


def _generate_ledger(rng: Random) -> dict:
    headers, lines, payments, archive = [], [], [], []
    for tenant, company, cnpj, _ in [
        *COMPANIES[:4],
        COMPANIES[-2],
        ("", 1, CNPJ, None),
    ]:
        for number in rng.sample([*range(1, 80), 70_000, 140_000, 2_000_001], 55):
            issued_at = _maybe_null(
                rng, build.NOON + timedelta(hours=rng.randrange(-200, 600, 12))
            )
            amounts = {
                name: _maybe_null(rng, _random_amount(rng, 700))
                for name in ("valor", "subtotal", "desconto", "estadual")
            }
            flags = {
                "cancelado": rng.random() < 0.15,
                "canrejeicao": rng.random() < 0.1,
            }
            sale = build.make_header(
                number,
                tenant,
                company,
                rng.choice([1, 4]),
                data=issued_at,
                **amounts,
                **flags,
            )
            headers += [sale] * (rng.random() < 0.95)
            parent_sale = sale | {
                "tenant": tenant if rng.random() < 0.9 else TENANTS[1]
            }
            lines += [
                _random_line(rng, parent_sale, position)
                for position in range(1, rng.choice([1, 2, 3, 5, 8, 14]))
            ]
            for position in range(1, rng.choice([1, 2, 2, 4])):
                overrides = {
                    "idfinalizadora": rng.choice([1, 2]),
                    "hora": f"{rng.randrange(24):02d}:00:00",
                }
                payments.append(
                    build.make_payment(
                        parent_sale, position, _random_amount(rng), **overrides
                    )
                )
            if rng.random() < 0.6:
                archive.append(
                    _random_archive_row(rng, parent_sale, re.sub(r"\D", "", cnpj))
                )
    return {
        "venda": headers,
        "vendamov": lines,
        "vendarec": payments,
        "vendaxml": archive,
    }


def _random_line(rng: Random, sale: dict, position: int) -> dict:
    return build.make_line(
        sale,
        position,
        rng.choice([*CODES, "twice", "overtaxed", "gone|\n", ""]),
        rng.choice(
            [
                _random_amount(rng),
                _random_amount(rng),
                "10.00",
                "10.00",
                "0.00",
                "-1.50",
            ]
        ),
        venda=Decimal(
            rng.choice(
                ["3", "3", "3", "3.5", "3.5", "9", "9.0000000001", "1", "0.9", "0"]
            )
        ),
        qtd=Decimal(rng.choice(["1", "2", "0.3333", "0"])),
        cancelado=rng.random() < 0.1,
        compra=_maybe_null(rng, _random_amount(rng)),
        idgrupo=_maybe_null(rng, rng.randrange(4)),
        cfop=_maybe_null(rng, "5102"),
        aliicms=_maybe_null(rng, _random_rate(rng)),
        vlricms=_maybe_null(rng, _random_amount(rng) / 200),
        vlrpis=_maybe_null(rng, _random_amount(rng) / 1000),
    )


def _random_archive_row(rng: Random, sale: dict, cnpj: str) -> dict:
    number = sale["numccf"]
    series = int(sale["caixa"])
    valid_key = build.make_access_key(cnpj, series, number)
    invalid_keys = [
        None,
        valid_key[:-1],
        valid_key + "\n",
        valid_key[:-1] + "5",
        build.make_access_key(cnpj, 9, number),
        build.make_access_key("9" * 14, series, number),
    ]
    payload = _random_payload(rng, number) or ""
    status = rng.choice(["100", "100", "150", "9", "102", "301"])
    return build.make_archive_row(
        sale,
        "",
        nfxml=payload,
        status=status,
        chave=rng.choice([valid_key] * 6 + invalid_keys),
    )


def _generate_feeds(rng: Random) -> dict:
    edge_cases = [
        {"id": name, "nfce": payload}
        for name, (payload, _) in EDGE_CASE_PAYLOADS.items()
    ]
    feeds = ([build.make_response(0, dados=edge_cases)], [])
    sent_entries = [None, {"id": None, "nfce": encode(receipt(80))}]
    polled_at = build.FIRST_POLL
    for poll_seq in range(1000, 90_000, 1000):
        polled_at += timedelta(
            minutes=rng.choice([0, 10, 30, 30, 120, 240]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        for responses in feeds:
            entries = []
            for _ in range(rng.choice([0, 1, 2, 3, 6])):
                new_entry = {
                    "id": str(rng.randrange(200)),
                    "nfce": _random_payload(rng, rng.randrange(1, 40)),
                }
                entries.append(
                    new_entry if rng.random() < 0.8 else rng.choice(sent_entries)
                )
            sent_entries += entries
            remote_id = rng.choice(["r1", "r1", "r1", "r2", "r3", "r7", "nobody"])
            response = {
                "remote_id": remote_id,
                "poll_seq": poll_seq,
                "polled_at": polled_at,
                "dados": _maybe_null(rng, entries),
            }
            responses += [response] * rng.choice([1, 1, 1, 3])
    feeds[1].append(
        build.make_response(1, dados=sent_entries[:2], polled_at=build.FIRST_POLL)
    )
    for responses in feeds:
        rng.shuffle(responses)
    return {"responses_xml": feeds[0], "responses_tratados": feeds[1]}


def _random_payload(rng: Random, number: int) -> str | None:
    series = rng.choice([1, 4])
    random_draw = rng.random()
    if random_draw < 0.1:
        return rng.choice(list(EDGE_CASE_PAYLOADS.values()))[0]
    if random_draw < 0.35:
        return encode(
            void(
                number,
                rng.choice([number, number + 1, number + 6, number - 1, None, "x"]),
                series,
            )
        )
    items = [
        make_item_xml(
            code=rng.choice(
                CODES * 4
                + ["twice", "overtaxed", " 007 ", None, *(f"new{n}" for n in range(6))]
            ),
            number=rng.randrange(1, 6),
            amount=_random_amount(rng),
            name=_maybe_null(rng, _random_description(rng)),
            cfop=_maybe_null(rng, "5102"),
            icms=rng.choice([None, "x", _random_amount(rng, 2)]),
        )
        for _ in range(rng.randrange(1, 5))
    ]
    xml = receipt(
        number,
        series,
        items,
        paid=[
            (rng.choice(["01", " 01", "1", "03", None]), _random_amount(rng))
            for _ in range(rng.randrange(1, 4))
        ],
        due=_maybe_null(rng, _random_amount(rng)),
        status=rng.choice(["100", "100", "150", None, None, "301"]),
        issued=f"2024-03-0{rng.randrange(1, 7)}T{rng.choice(['00', '12', '23'])}:30:00-0{rng.choice('35')}:00",
        issuer=rng.choice([CNPJ, "00000000000002"]),
        consumer=_maybe_null(rng, f"{rng.randrange(30):011d}"),
    )
    return encode(
        xml.replace(
            "</detPag><detPag>", "</detPag></pag><pag><detPag>", rng.randrange(2)
        )
    )


def _random_description(rng: Random) -> str:
    return rng.choice([" ", "  ", "-"]).join(
        sorted(rng.sample(WORDS, rng.choice([0, 2, 3, 3, 3, 4, 5, 10, 11])))
    )


def _random_amount(rng: Random, upper_bound: int = 20) -> Decimal:
    return Decimal(rng.randrange(upper_bound * 100)).scaleb(-2)


def _random_rate(rng: Random) -> Decimal:
    return Decimal(rng.choice(["18", "13.3333", "0"]))


def _maybe_null(rng: Random, value):
    return value if rng.random() < 0.9 else None
