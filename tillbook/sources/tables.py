"""Reader for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators.feeds import NEW_FEED, PROCESSED_FEED, union_feeds
from tillbook.schemas import Catalogue, Directory, Ledger, Table
from tillbook.storage.files import HadoopFileSystem

RESPONSE_TABLES = {NEW_FEED: "responses_xml", PROCESSED_FEED: "responses_tratados"}


class Tables:
    """Reader for a folder with one ``NAME.parquet`` file or directory per table.

    Nothing is cached between calls, so a long-running job always reads each table's current data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def read(self, table: Table, name: str | None = None) -> DataFrame:
        return table.project(
            self.spark.read.schema(table.ddl).parquet(
                f"{self.folder}/{name or table.name}.parquet"
            )
        )

    def read_optional(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        exists = HadoopFileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{table.name}.parquet"
        )
        return self.read(table) if exists else table.empty(self.spark)

    def directory(self) -> Directory:
        tables = (
            schemas.DATABASES,
            schemas.COMPANIES,
            schemas.TERMINALS,
            schemas.REMOTE_COMPANIES,
        )
        return Directory._make(map(self.read, tables))

    def catalogue(self) -> Catalogue:
        return Catalogue(self.read(schemas.PRODUCTS), self.read(schemas.TAX_PROFILES))

    def responses(self) -> DataFrame:
        return union_feeds(
            {
                feed: self.read(schemas.RESPONSES, name)
                for feed, name in RESPONSE_TABLES.items()
            }
        )

    def ledger(self) -> Ledger:
        return Ledger._make(map(self.read, schemas.LEDGER_TABLES))

    def headers(self) -> DataFrame:
        return self.read(schemas.HEADERS)

    def lines(self) -> DataFrame:
        return self.read(schemas.LINES)

    def payments(self) -> DataFrame:
        return self.read(schemas.PAYMENTS)

    def archive(self) -> DataFrame:
        return self.read(schemas.ARCHIVE)
