"""Job inputs: a data folder's tables and the derived views shared by several jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sales, validation
from tillbook.operators.feeds import unpack_messages
from tillbook.schemas import LEDGER_TABLES, Table
from tillbook.session import apply_runtime_settings
from tillbook.sources.tables import Tables
from tillbook.storage.ledger_store import LedgerStore


class WithStore(NamedTuple):
    """A source that any job accepts in place of its data folder, to read the ledger from a store."""

    folder: str
    store: LedgerStore


class JobInputs(Tables):
    """The tables in a job's data folder, read with the runtime settings applied to the session."""

    def __init__(self, spark: SparkSession, source: str | WithStore):
        folder, self._store = (
            source if isinstance(source, WithStore) else (source, None)
        )
        super().__init__(apply_runtime_settings(spark), folder)

    def read(self, table: Table, name: str | None = None) -> DataFrame:
        return (
            self._store.read(table)
            if self._store and table in LEDGER_TABLES
            else super().read(table, name)
        )

    def messages(self) -> DataFrame:
        return unpack_messages(self.responses())

    def verdicts(self, *parts: str, item_details: bool = False) -> DataFrame:
        """Validate the owned documents, parsing them once for reuse and populating only the large columns in ``parts``."""
        messages = validation.get_owned_messages(self.responses(), self.directory())
        return validation.validate_documents(
            messages, self.catalogue(), item_details=item_details, parts=parts
        )

    def documents(self, *parts: str, item_details: bool = False) -> DataFrame:
        return validation.filter_accepted(
            self.verdicts(*parts, item_details=item_details)
        )

    def live_lines(self) -> DataFrame:
        return sales.live_lines(self.lines(), self.headers())
