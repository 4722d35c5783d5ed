"""Assertions that compare a ledger store with the reference model."""

from tests.support.compare import assert_same_rows
from tests.support.model import LedgerModel, LoadModel, expected_acknowledgements
from tillbook.storage.ledger_store import LedgerStore


def assert_ledger_matches(store: LedgerStore, expected: LedgerModel) -> None:
    for table, actual_df in store.ledger().by_table().items():
        assert_same_rows(actual_df, expected.rows(table.name))


def assert_load_matches(store: LedgerStore, model: LoadModel) -> None:
    assert_ledger_matches(store, model.ledger)
    assert_same_rows(store.quarantine().drop("n_owners"), model.rejects)
    assert_same_rows(store.outbox.read(), expected_acknowledgements(model.verdicts))
