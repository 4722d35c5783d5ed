"""Builders for test XML documents and table rows. All names, tax IDs and keys are synthetic."""

import base64
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

TENANT, CNPJ = "DB-SL-a", "00000000000001"
ISSUED_AT = "2024-03-09T23:30:15-03:00"
FIRST_POLL = datetime(2024, 3, 1, tzinfo=UTC)
NOON = datetime(2024, 2, 1, 15, tzinfo=UTC)


def elements(**text_by_tag) -> str:
    return "".join(
        f"<{tag}>{escape(str(text))}</{tag}>"
        for tag, text in text_by_tag.items()
        if text is not None
    )


def make_item_xml(
    code="007",
    number=1,
    quantity="3.0000",
    price="1.15",
    amount="3.45",
    name=None,
    cfop="5405",
    icms=None,
):
    product = elements(
        cProd=code, xProd=name, CFOP=cfop, qCom=quantity, vUnCom=price, vProd=amount
    )
    taxes = f"<imposto><ICMS><ICMS00>{elements(CST='00', vICMS=icms)}</ICMS00></ICMS></imposto>"
    return f'<det nItem="{number}"><prod>{product}</prod>{taxes}</det>'


def receipt(
    number=42,
    series=4,
    items=None,
    paid=(("01", "13.00"),),
    due="13.00",
    status="100",
    **details,
) -> str:
    """Build sale XML, authorised by default. With ``status=None``, return an ``NFe`` with no protocol wrapper."""
    totals = elements(
        vBC="12.00",
        vICMS="2.16",
        vProd="13.45",
        vDesc="0.45",
        vPIS="0.21",
        vCOFINS="0.99",
        vNF=due,
    )
    body = (
        f'<infNFe Id="NFe{make_access_key(CNPJ, 4, 42)}">'
        f"<ide>{elements(serie=series, nNF=number, dhEmi=details.get('issued', ISSUED_AT))}</ide>"
        f"<emit>{elements(CNPJ=details.get('issuer', CNPJ))}</emit><dest>{elements(CPF=details.get('consumer'))}</dest>"
        + "".join(
            items
            or [
                make_item_xml(),
                make_item_xml("008", 2, "0.5000", "20.00", "10.00", cfop="5102"),
            ]
        )
        + f"<total><ICMSTot>{totals}</ICMSTot></total>"
        + f"<pag>{''.join(f'<detPag>{elements(tPag=code, vPag=amount)}</detPag>' for code, amount in paid)}</pag>"
        + "</infNFe><infNFeSupl><qrCode><![CDATA[q?a=1&b=2]]></qrCode></infNFeSupl>"
    )
    if status is None:
        return f'<NFe xmlns="urn:example:receipt">{body}</NFe>'
    protocol = f"<protNFe><infProt>{elements(cStat=status, xMotivo='Autorização concedida')}</infProt></protNFe>"
    return f'<nfeProc xmlns="urn:example:receipt"><NFe>{body}</NFe>{protocol}</nfeProc>'


def void(number=42, last=44, series=4, received="2024-03-10T08:00:00-03:00") -> str:
    body = elements(serie=series, nNFIni=number, nNFFin=last, dhRecbto=received)
    return f'<ProcInutNFe><retInutNFe><infInut Id="ID9900000000042">{body}</infInut></retInutNFe></ProcInutNFe>'


def make_fiscal_event_xml(access_key: str | None) -> str:
    event = f"<evento><infEvento>{elements(chNFe=access_key, dhEvento=ISSUED_AT)}</infEvento></evento>"
    return f"<procEventoNFe>{event}</procEventoNFe>"


def encode(xml: str, encoding: str = "utf-8") -> str:
    return base64.b64encode(xml.encode(encoding)).decode()


def make_access_key(cnpj: str, series: int, number: int) -> str:
    digits = f"992403{cnpj}65{series:03d}{number:09d}100000001"
    remainder = (
        sum(
            int(digit) * (2 + index % 8) for index, digit in enumerate(reversed(digits))
        )
        % 11
    )
    return f"{digits}{0 if remainder < 2 else 11 - remainder}"


def make_response(
    poll_number: int, *documents: str, remote_id: str = "r1", **overrides
) -> dict:
    """Build a poll response row containing the given documents. Consecutive polls are one hour apart."""
    entries = [
        {"id": f"{poll_number}-{pos}", "nfce": encode(xml)}
        for pos, xml in enumerate(documents, 1)
    ]
    polled_at = FIRST_POLL + timedelta(hours=poll_number)
    return {
        "remote_id": remote_id,
        "poll_seq": poll_number,
        "polled_at": polled_at,
        "dados": entries,
    } | overrides


def make_single_company_tables() -> dict[str, list[dict]]:
    """Build lookup tables for one company with feed ``r1`` and products ``007`` (taxed) and ``008`` (untaxed)."""
    rates = {
        "aliquotaicms": Decimal(18),
        "aliquotapis": Decimal("1.65"),
        "aliquotacofins": Decimal("7.6"),
    }
    return {
        "tenant_dbs": [{"datname": TENANT, "datistemplate": False}],
        "empresa": [{"tenant": TENANT, "id": 1, "cnpj": CNPJ}],
        "configcaixa": [{"tenant": TENANT, "idempresa": 1, "equipamento": 3}],
        "remote_companies": [{"cnpj": CNPJ, "empresa": {"id": "r1"}}],
        "produto": [
            {"tenant": TENANT, "id": 7, "codproduto": "007"},
            {"tenant": TENANT, "id": 8, "codproduto": "008"},
        ],
        "produtoimp": [{"tenant": TENANT, "idproduto": 7, "cfopvenda": "5101"} | rates],
    }


def make_header(
    number: int, tenant: str = TENANT, company: int = 1, series: int = 4, **overrides
) -> dict:
    key = {
        "tenant": tenant,
        "idempresa": company,
        "documento": f"{number:06d}"[-6:],
        "caixa": f"{series:03d}",
    }
    sale_id = ":".join(map(str, [*key.values(), number]))
    return (
        key
        | {
            "id": sale_id,
            "numccf": number,
            "data": NOON,
            "cancelado": False,
            "canrejeicao": False,
        }
        | overrides
    )


def make_line(sale: dict, number: int, code: str, amount="1.00", **overrides) -> dict:
    item_fields = {
        "codproduto": code,
        "qtd": Decimal(1),
        "venda": Decimal(amount),
        "subtotal": Decimal(amount),
    }
    return (
        _common_child_fields(sale)
        | item_fields
        | {"item": number, "cancelado": False}
        | overrides
    )


def make_payment(sale: dict, number: int, amount="1.00", **overrides) -> dict:
    payment_fields = {
        "ntef": number,
        "valor": Decimal(amount),
        "idfinalizadora": 1,
        "descricaofin": "Dinheiro",
    }
    return _common_child_fields(sale) | payment_fields | overrides


def make_archive_row(sale: dict, xml: str, **overrides) -> dict:
    archive_fields = {
        "datanf": sale["data"],
        "status": "100",
        "motivo": "ok",
        "nfxml": encode(xml),
    }
    return (
        {"idvenda": sale["id"], "tenant": sale["tenant"]} | archive_fields | overrides
    )


def _common_child_fields(sale: dict) -> dict:
    sale_date = sale["data"].date() if sale["data"] else date(2024, 2, 1)
    return {
        "idvenda": sale["id"],
        "tenant": sale["tenant"],
        "data": sale_date,
        "hora": "12:00:00",
    }
