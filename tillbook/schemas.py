"""Definitions of the tables that the jobs read and write. Schemas are always declared, never inferred.

The ledger keeps the Portuguese names that the tenants' applications use: ``venda`` is a sale's
header, ``vendamov`` its lines, ``vendarec`` its payments and ``vendaxml`` its archived document.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(15,2)"
QUANTITY = "decimal(15,4)"
UNIT_PRICE = "decimal(21,10)"
RATE = "decimal(7,4)"
TAX = "decimal(26,8)"
MONEY_TOTAL = "decimal(25,2)"
TAX_TOTAL = "decimal(36,8)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and primary key.

    ``span`` is the expression used to sort the stored table and prune reads; see ``storage.spans``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    span: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def project(
        self, df: DataFrame, *leading_columns: str, **expressions: str
    ) -> DataFrame:
        """Select ``leading_columns``, then this table's columns, each cast from its SQL expression or taken by name."""
        table_columns = (
            (
                f"CAST({expressions[name]} AS {data_type}) AS {name}"
                if name in expressions
                else name
            )
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*leading_columns, *table_columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which the optimizer can eliminate from any join."""
        return self.project(
            spark.range(0).limit(0), **dict.fromkeys(self.columns, "NULL")
        )


@dataclass(frozen=True, eq=False)
class LedgerTable(Table):
    """A ledger table definition. ``updated`` lists the columns that an upsert overwrites for an existing key."""

    updated: tuple[str, ...] = ()

    @property
    def sale_id(self) -> str:
        return self.key[0]

    @property
    def write_once(self) -> list[str]:
        return [name for name in self.columns if name not in self.key + self.updated]


DATABASES = Table("tenant_dbs", {"datname": "string", "datistemplate": "boolean"})

COMPANIES = Table("empresa", {"tenant": "string", "id": "bigint", "cnpj": "string"})

REGISTRATIONS = Table(
    "empresa_fiscal",
    {
        "tenant": "string",
        "idempresa": "bigint",
        **dict.fromkeys(("nome", "uf", "codmunicipio", "ie"), "string"),
    },
)

TERMINALS = Table(
    "configcaixa",
    {
        "tenant": "string",
        "idempresa": "bigint",
        "caixa": "string",
        "serial": "string",
        "equipamento": "int",
    },
)

REMOTE_COMPANIES = Table(
    "remote_companies", {"cnpj": "string", "empresa": "struct<id: string>"}
)

RESPONSES = Table(
    "responses",
    {
        "remote_id": "string",
        "poll_seq": "bigint",
        "polled_at": "timestamp",
        "dados": "array<struct<id: string, nfce: string>>",
    },
)

PRODUCTS = Table(
    "produto",
    {
        "tenant": "string",
        "id": "bigint",
        "codproduto": "string",
        "descricao": "string",
        "unidade": "string",
        "compra": MONEY,
        "codgrupo": "bigint",
    },
)

TAX_PROFILES = Table(
    "produtoimp",
    {
        "tenant": "string",
        "idproduto": "bigint",
        "cfopvenda": "string",
        "csticms": "string",
        "cstpiscofins": "string",
        "aliquotaicms": RATE,
        "aliquotapis": RATE,
        "aliquotacofins": RATE,
        "ncm": "string",
        "cest": "string",
    },
)

HEADERS = LedgerTable(
    "venda",
    {
        "id": "string",
        "tenant": "string",
        "idempresa": "bigint",
        "data": "timestamp",
        "documento": "string",
        "caixa": "string",
        "idusuarioope": "int",
        "idusuariores": "int",
        "idusuarioven": "int",
        "tipomovimento": "int",
        "cfop": "string",
        "cancelado": "boolean",
        "canrejeicao": "boolean",
        "valor": MONEY,
        "estadual": MONEY,
        "federal": "decimal(16,2)",
        "ipi": MONEY,
        "desconto": MONEY,
        "acrescimo": MONEY,
        "subtotal": MONEY,
        "comissao": MONEY,
        "basecalcicms": MONEY,
        "icmssubst": MONEY,
        "pedido": "int",
        "tipodoc": "string",
        "numccf": "bigint",
        "cpfcnpjavulso": "string",
        "nomecliavulso": "string",
        "idcliente": "bigint",
    },
    key=("id",),
    updated=("cancelado",),
)

LINES = LedgerTable(
    "vendamov",
    {
        "idvenda": "string",
        "tenant": "string",
        "data": "date",
        "hora": "string",
        "codproduto": "string",
        "descricao": "string",
        "unidade": "string",
        "antes": QUANTITY,
        "qtd": QUANTITY,
        "depois": QUANTITY,
        "compra": MONEY,
        "venda": UNIT_PRICE,
        "comissao": MONEY,
        "cancelado": "boolean",
        "desconto": MONEY,
        "item": "int",
        "subtotal": MONEY,
        "idgrupo": "bigint",
        "cfop": "string",
        "sticms": "string",
        "stpiscofins": "string",
        "stipi": "string",
        "aliicms": RATE,
        "alipis": RATE,
        "alicofins": RATE,
        "aliipi": RATE,
        "vlricms": TAX,
        "vlripi": TAX,
        "vlrpis": TAX,
        "vlrcofins": TAX,
        "ncm": "string",
        "cest": "string",
        "idusuacan": "int",
    },
    key=("idvenda", "item"),
    updated=("cancelado",),
)

PAYMENTS = LedgerTable(
    "vendarec",
    {
        "idvenda": "string",
        "tenant": "string",
        "idfinalizadora": "int",
        "descricaofin": "string",
        "data": "date",
        "hora": "string",
        "valor": MONEY,
        "troco": MONEY,
        "tef": "int",
        "nsu": "string",
        "rede": "string",
        "msg": "string",
        "nrparcelas": "int",
        "origem": "int",
        "ntef": "int",
    },
    key=("idvenda", "ntef"),
    updated=("valor",),
)

ARCHIVE = LedgerTable(
    "vendaxml",
    {
        "idvenda": "string",
        "tenant": "string",
        "datanf": "timestamp",
        "chave": "string",
        "status": "string",
        "motivo": "string",
        "nfxml": "string",
    },
    key=("idvenda",),
    updated=("tenant", "datanf", "chave", "status", "motivo", "nfxml"),
)

LEDGER_TABLES = (HEADERS, LINES, PAYMENTS, ARCHIVE)


class Directory(NamedTuple):
    """Reference data for tenants, companies and terminals, plus the feed service's company ids."""

    databases: DataFrame
    companies: DataFrame
    terminals: DataFrame
    remote_companies: DataFrame


class Catalogue(NamedTuple):
    """Products and their tax profiles for all tenants."""

    products: DataFrame
    profiles: DataFrame


class Ledger(NamedTuple):
    """DataFrames for the four ledger tables."""

    headers: DataFrame
    lines: DataFrame
    payments: DataFrame
    archive: DataFrame

    def by_table(self) -> dict[LedgerTable, DataFrame]:
        return dict(zip(LEDGER_TABLES, self))
