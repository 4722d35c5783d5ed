"""A data folder as the tests see it: plain rows, SQL, and a document-by-document model of the load."""

from functools import cached_property
from importlib.resources import files
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.model import LoadModel
from tillbook import schemas
from tillbook.sources.tables import RESPONSE_TABLES

TABLES = dict.fromkeys(RESPONSE_TABLES.values(), schemas.RESPONSES) | {
    table.name: table
    for table in (
        *(
            schemas.DATABASES,
            schemas.COMPANIES,
            schemas.TERMINALS,
            schemas.REMOTE_COMPANIES,
        ),
        *(
            schemas.REGISTRATIONS,
            schemas.PRODUCTS,
            schemas.TAX_PROFILES,
            *schemas.LEDGER_TABLES,
        ),
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct<id: string>": pa.struct({"id": pa.string()}),
    "array<struct<id: string, nfce: string>>": pa.list_(
        pa.struct({"id": pa.string(), "nfce": pa.string()})
    ),
}


class Dataset:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, **rows: list[dict]) -> "Dataset":
        """Write every table; those not given are empty, and columns not given are null."""
        folder.mkdir(exist_ok=True)
        for name, table in TABLES.items():
            schema = pa.schema(
                {column: _to_arrow_type(kind) for column, kind in table.columns.items()}
            )
            pq.write_table(
                pa.Table.from_pylist(rows.get(name, []), schema),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    @cached_property
    def rows(self) -> SimpleNamespace:
        return SimpleNamespace(
            **{
                name: pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
                for name in TABLES
            }
        )

    @cached_property
    def model(self) -> LoadModel:
        return LoadModel(self.rows)

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as database:
            for name in TABLES:
                database.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return pa.table(database.sql(query)).to_pylist()

    def sql_file(self, name: str) -> list[dict]:
        """Run one of the library's SQL statements of what a job returns."""
        return self.sql((files("tillbook") / f"{name}.sql").read_text(encoding="utf-8"))


def _to_arrow_type(kind: str) -> pa.DataType:
    if kind.startswith("decimal"):
        return pa.decimal128(
            *map(int, kind.removeprefix("decimal").strip("()").split(","))
        )
    return _ARROW_TYPES[kind]
