"""Pure-Python reference implementation of the load, processing one document at a time with dictionaries."""

import base64
import re
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree

from tests.support.compare import non_null_values, group_rows

TOTALS = {
    "valor": "vNF",
    "estadual": "vICMS",
    "desconto": "vDesc",
    "subtotal": "vProd",
    "basecalcicms": "vBC",
}
PRIMARY_KEYS = {
    "venda": ("id",),
    "vendamov": ("idvenda", "item"),
    "vendarec": ("idvenda", "ntef"),
    "vendaxml": ("idvenda",),
}


class Document:
    """A parsed payload. ``body`` is the ``infNFe`` element of a sale or the ``infInut`` element of a void."""

    def __init__(self, payload: str | None):
        self.kind = "bad_payload"
        self.raw = None
        self.xml = None
        self.root = None
        self.body = None
        stripped = re.sub(r"\s", "", payload or "")
        if payload is None or not re.fullmatch(
            r"(?i)([a-z0-9+/]{4})*([a-z0-9+/]{2}(==)?|[a-z0-9+/]{3}=?)?", stripped
        ):
            return
        self.kind = "bad_xml"
        self.raw = base64.b64decode(stripped + "==")
        content = self.raw.removeprefix(b"\xef\xbb\xbf")
        try:
            self.xml = content.decode()
        except UnicodeDecodeError:
            self.xml = content.decode("latin-1")
        try:
            self.root = ElementTree.fromstring(self.xml)
        except ElementTree.ParseError:
            return
        for element in self.root.iter():
            element.tag = element.tag.rpartition("}")[2]
        sale = {"NFe": self.root, "nfeProc": self.root.find("NFe")}.get(self.root.tag)
        if sale is not None:
            self.kind, self.body = "sale", sale.find("infNFe")
        elif self.root.tag == "ProcInutNFe":
            self.kind, self.body = "void", self.root.find("retInutNFe/infInut")
        else:
            self.kind = "unknown_root"

    def text(self, path: str) -> str | None:
        return text(self.body, path)

    def identity(self) -> list[str | None]:
        paths = (
            ("ide/serie", "ide/nNF", "ide/dhEmi")
            if self.kind == "sale"
            else ("serie", "nNFIni", "dhRecbto")
        )
        return [self.text(path) for path in paths]

    def protocol(self, tag: str) -> str | None:
        return (
            text(self.root, f"protNFe/infProt/{tag}") if self.kind == "sale" else None
        )

    def totals(self) -> dict:
        pis, cofins = (
            amount(self.text(f"total/ICMSTot/{tag}")) for tag in ("vPIS", "vCOFINS")
        )
        declared_totals = {
            column: amount(self.text(f"total/ICMSTot/{tag}"))
            for column, tag in TOTALS.items()
        }
        return declared_totals | {
            "federal": None if None in (pis, cofins) else pis + cofins
        }

    def items(self) -> list[dict]:
        det_elements = [] if self.body is None else self.body.findall("det")
        return [
            {
                "det_pos": position,
                "item": (
                    1
                    if len(det_elements) == 1
                    else parse_integer(det.get("nItem", "").strip(), bits=31)
                ),
                "cprod": text(det, "prod/cProd"),
                "name": text(det, "prod/xProd"),
                "qtd": amount(text(det, "prod/qCom"), 15, 4),
                "venda": amount(text(det, "prod/vUnCom"), 21, 10),
                "subtotal": amount(text(det, "prod/vProd")),
                "declared": amount(text(det, "imposto/ICMS/*/vICMS")) or 0,
            }
            for position, det in enumerate(det_elements, 1)
        ]

    def tenders(self) -> list[tuple]:
        return [
            (text(payment, "tPag"), amount(text(payment, "vPag")))
            for payment in self.body.findall("pag/detPag")
        ]

    def fault(self) -> str | None:
        if self.kind not in ("sale", "void"):
            return self.kind
        if self.body is None or self.kind == "sale" and self._lacks_field():
            return "missing_field"
        series, receipt_number, issued_at = self.identity()
        parsed_values = [
            parse_integer(series),
            parse_integer(receipt_number),
            parse_timestamp(issued_at),
        ]
        raw_totals = filter(
            None,
            (
                self.text(f"total/ICMSTot/{tag}")
                for tag in [*TOTALS.values(), "vPIS", "vCOFINS"]
            ),
        )
        parsed_values += map(amount, raw_totals)
        parsed_values += [
            item[name]
            for item in self.items()
            for name in ("item", "qtd", "venda", "subtotal")
        ]
        parsed_values += [paid_amount for _, paid_amount in self.tenders()]
        return "bad_value" if None in parsed_values else None

    def _lacks_field(self) -> bool:
        required_elements = [
            self.body.find(path) for path in ("ide", "total/ICMSTot", "det", "pag")
        ]
        required_elements += [det.find("prod") for det in self.body.findall("det")]
        required_elements += [pag.find("detPag") for pag in self.body.findall("pag")]
        return None in required_elements or not self.body.get("Id", "").strip()


class CatalogueModel:
    def __init__(self, products: list[dict], profiles: list[dict]):
        self._products = group_rows(products, "tenant", "codproduto")
        self._profiles = group_rows(profiles, "tenant", "idproduto")

    def matches(self, tenant: str, code: str | None) -> list[tuple[dict, dict]]:
        products = self._products.get((tenant, code), []) if code else []
        return [
            (product, profile)
            for product in products
            for profile in self._profiles.get((tenant, product["id"]), [{}])
        ]

    def reason(self, tenant: str, document: Document) -> str | None:
        is_ambiguous = any(
            len(self.matches(tenant, item["cprod"])) > 1 for item in document.items()
        )
        return document.fault() or ("ambiguous_product" if is_ambiguous else None)

    def lines(self, sale: dict, document: Document) -> list[dict]:
        lines = []
        for item in document.items():
            for product, profile in self.matches(sale["tenant"], item["cprod"]):
                row = (
                    sale
                    | item
                    | get_local_issue_time(document)
                    | {"cancelado": False, "idusuacan": None, "stipi": "0"}
                )
                row |= dict.fromkeys(
                    ("antes", "depois", "comissao", "desconto", "aliipi", "vlripi"), 0
                )
                row |= {
                    name: product[name]
                    for name in ("codproduto", "descricao", "unidade", "compra")
                }
                row |= {
                    "idgrupo": product["codgrupo"],
                    "cfop": profile.get("cfopvenda"),
                    "ncm": profile.get("ncm"),
                }
                row |= {
                    "sticms": profile.get("csticms"),
                    "stpiscofins": profile.get("cstpiscofins"),
                }
                for tax in ("icms", "pis", "cofins"):
                    rate = row[f"ali{tax}"] = profile.get(f"aliquota{tax}")
                    row[f"vlr{tax}"] = (
                        None if rate is None else rate * item["subtotal"] / 100
                    )
                lines.append(row | {"cest": profile.get("cest")})
        return lines


class LedgerModel:
    """In-memory ledger with rows indexed by table, sale ID and primary key."""

    def __init__(self, tables):
        self._sales = {name: {} for name in PRIMARY_KEYS}
        for name in PRIMARY_KEYS:
            for row in getattr(tables, name):
                self._insert(name, row)

    def apply(self, event: dict, catalogue: CatalogueModel) -> None:
        self._insert("venda", event["header"])["cancelado"] = event["kind"] == "void"
        self._insert("vendaxml", event["archive"]).update(event["archive"])
        if event["kind"] == "void":
            self._sales["vendarec"].pop(event["idvenda"], None)
            for line in self.of_sale("vendamov", event["idvenda"]):
                line["cancelado"] = False
        for line in catalogue.lines(event, event["document"]):
            self._insert("vendamov", line)["cancelado"] = False
        for payment in event["payments"]:
            self._insert("vendarec", payment)["valor"] = payment["valor"]

    def rows(self, table: str) -> list[dict]:
        return [
            row
            for sale_rows in self._sales[table].values()
            for row in sale_rows.values()
        ]

    def of_sale(self, table: str, sale_id: str) -> list[dict]:
        return list(self._sales[table].get(sale_id, {}).values())

    def summaries(self) -> list[dict]:
        summaries = []
        for header in self.rows("venda"):
            lines, payments, archive = (
                self.of_sale(name, header["id"])
                for name in ("vendamov", "vendarec", "vendaxml")
            )
            summary = header | {
                "idvenda": header["id"],
                "n_lines": len(lines),
                "n_payments": len(payments),
            }
            summary |= {
                "line_total": sum(non_null_values(lines, "subtotal")),
                "line_icms": sum(non_null_values(lines, "vlricms")),
            }
            summary |= {
                name: archive[0][name] if archive else None
                for name in ("status", "chave")
            }
            summaries.append(
                summary | {"paid": sum(non_null_values(payments, "valor"))}
            )
        return summaries

    def _insert(self, table: str, row: dict) -> dict:
        key = tuple(row[name] for name in PRIMARY_KEYS[table])
        return self._sales[table].setdefault(key[0], {}).setdefault(key, dict(row))


class LoadModel:
    """Expected load results: ``messages``, per-owner validation ``verdicts``, ordered valid ``events`` and ``ledger``."""

    def __init__(self, tables):
        self.tables = tables
        self.catalogue = CatalogueModel(tables.produto, tables.produtoimp)
        self.messages = _extract_messages(tables)
        owners_by_remote_id = group_rows(_get_feed_owners(tables), "remote_id")
        self.verdicts = [
            message
            | owner
            | {"reason": self.catalogue.reason(owner["tenant"], message["document"])}
            for message in self.messages
            for owner in owners_by_remote_id[message["remote_id"]]
        ]
        self.rejects = [result for result in self.verdicts if result["reason"]]
        self.events = [
            verdict_to_event(result) for result in self.verdicts if not result["reason"]
        ]
        self.sales, self.voids = (
            group_rows(self.events, "kind")[kind] for kind in ("sale", "void")
        )
        self.ledger = self.ledger_after(self.events)
        self.now = max(
            non_null_values(
                tables.responses_xml + tables.responses_tratados, "polled_at"
            ),
            default=None,
        )

    def ledger_after(self, events: list[dict]) -> LedgerModel:
        ledger = LedgerModel(self.tables)
        for event in events:
            ledger.apply(event, self.catalogue)
        return ledger


def expected_acknowledgements(validation_results: list[dict]) -> list[dict]:
    deliveries = group_rows(
        validation_results, "feed", "message_id", "remote_id", "poll_seq", "pos"
    )
    ack_keys = {
        key[:2]
        for key, results in deliveries.items()
        if key[1] is not None and not non_null_values(results, "reason")
    }
    return [{"feed": feed, "message_id": message_id} for feed, message_id in ack_keys]


def verdict_to_event(delivery: dict) -> dict:
    """Convert an accepted delivery to an event with its ``header``, ``payments`` and ``archive`` rows."""
    document = delivery["document"]
    is_void = delivery["document"].kind == "void"
    series, receipt_number, issued_at = document.identity()
    key = {
        "documento": receipt_number.zfill(6)[-6:],
        "caixa": series.zfill(3)[-3:],
        "numccf": int(receipt_number),
    }
    sale_id = ":".join(
        map(str, [delivery["tenant"], delivery["idempresa"], *key.values()])
    )
    event = (
        delivery
        | key
        | {
            "idvenda": sale_id,
            "kind": document.kind,
            "data": parse_timestamp(issued_at),
        }
    )

    header = event | {
        "id": sale_id,
        "tipomovimento": 2,
        "tipodoc": "65",
        "cancelado": is_void,
        "canrejeicao": is_void,
    }
    header |= dict.fromkeys(
        ("idusuarioope", "ipi", "acrescimo", "comissao", "icmssubst", "pedido"), 0
    )
    header |= dict.fromkeys(
        ("idusuariores", "idusuarioven", "cpfcnpjavulso", "nomecliavulso", "idcliente")
    )
    document_id = document.body.get("Id", "")
    archive = event | {
        "datanf": event["data"],
        "nfxml": delivery["nfce"],
        "chave": document_id[3:47],
    }
    if is_void:
        header |= dict.fromkeys(document.totals(), 0) | {"cfop": "5102"}
        archive |= {"status": "102", "motivo": "Inutilizacao de numero homologado"}
        archive["chave"] = archive["chave"].strip() if document_id.strip() else None
    else:
        header |= document.totals() | {
            "cfop": text(document.body.find("det"), "prod/CFOP")
        }
        archive["status"] = document.protocol("cStat") or "9"
        archive["motivo"] = document.protocol("xMotivo") or "Emissão em Contingência"

    payment = (
        event
        | get_local_issue_time(document)
        | {"troco": 0, "tef": 0, "origem": 0, "nrparcelas": 1}
    )
    payment |= {
        "nsu": "NA",
        "rede": "NA",
        "msg": "",
        "idfinalizadora": 2,
        "descricaofin": "POS",
    }
    cash_payment = payment | {"idfinalizadora": 1, "descricaofin": "Dinheiro"}
    payments = [
        (cash_payment if code == "01" else payment)
        | {"ntef": position, "valor": paid_amount}
        for position, (code, paid_amount) in enumerate(document.tenders(), 1)
    ]
    return event | {
        "valor": header["valor"],
        "header": header,
        "archive": archive,
        "payments": payments,
    }


def text(element, path: str) -> str | None:
    return None if element is None else (element.findtext(path) or "").strip() or None


def parse_integer(value: str | None, bits: int = 63) -> int | None:
    return (
        int(value)
        if re.fullmatch("[0-9]+", value or "") and int(value) < 2**bits
        else None
    )


def amount(value: str | None, digits: int = 15, places: int = 2) -> Decimal | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value or ""):
        return None
    unscaled = Decimal(value).scaleb(places)
    return (
        Decimal(value)
        if unscaled == int(unscaled) and abs(unscaled) < 10**digits
        else None
    )


def parse_timestamp(value: str | None) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(r".{10}T.{8}(Z|[+-]\d\d:\d\d)", value or "")
            else None
        )
    except ValueError:
        return None


def get_local_issue_time(document: Document) -> dict:
    issued_at = document.identity()[2]
    return {"data": date.fromisoformat(issued_at[:10]), "hora": issued_at[11:19]}


def _extract_messages(tables) -> list[dict]:
    messages = {}
    for feed_rank, (feed, responses) in enumerate(
        [
            ("pegaXML", tables.responses_xml),
            ("pegaXMLTratados", tables.responses_tratados),
        ]
    ):
        for response in responses:
            for pos, entry in enumerate(response["dados"] or [], 1):
                message_id = (entry or {}).get("id")
                payload = (entry or {}).get("nfce")
                message_fields = {
                    "feed": feed,
                    "pos": pos,
                    "message_id": message_id,
                    "nfce": payload,
                    "document": Document(payload),
                }
                messages[
                    response["poll_seq"], feed_rank, pos, response["remote_id"]
                ] = (response | message_fields)
    return [messages[sort_key] for sort_key in sorted(messages)]


def _get_feed_owners(tables) -> list[dict]:
    tenants = {
        row["datname"]
        for row in tables.tenant_dbs
        if row["datname"][:6] == "DB-SL-" and not row["datistemplate"]
    }
    eligible_companies = {
        (row["tenant"], row["idempresa"])
        for row in tables.configcaixa
        if row["equipamento"] == 3
    }
    remote_ids = {
        row["cnpj"]: (row["empresa"] or {}).get("id") for row in tables.remote_companies
    }
    return [
        {
            "tenant": row["tenant"],
            "idempresa": row["id"],
            "cnpj": row["cnpj"],
            "remote_id": remote_ids.get(row["cnpj"]),
        }
        for row in tables.empresa
        if row["tenant"] in tenants and (row["tenant"], row["id"]) in eligible_companies
    ]
