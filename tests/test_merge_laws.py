"""Check merge invariants for every short event sequence of a sale, split into two batches at every position."""

from itertools import product

import pytest

from tests.support.compare import assert_same_rows
from tests.support.dataset import Dataset
from tests.support.documents import (
    make_item_xml,
    make_single_company_tables,
    receipt,
    make_response,
    void,
)
from tillbook.operators.merge import merge_ledger
from tillbook.operators.validation import LARGE_COLUMNS
from tillbook.plans.inputs import JobInputs
from tillbook.schemas import Ledger
from tillbook.storage.scratch import stage

MAX_HISTORY_LENGTH = 4


def corrected_receipt(number):
    items = [
        make_item_xml("unknown", 1),
        make_item_xml("008", 3),
        make_item_xml("007", 3),
        make_item_xml("007", 2, amount="9.99"),
    ]
    return receipt(
        number,
        items=items,
        paid=[("03", "5.00"), ("01", "15.00")],
        due="20.00",
        status=None,
    )


@pytest.fixture(scope="module")
def histories(tmp_path_factory):
    """Build a dataset with a unique receipt number for each event sequence and split point.

    Poll 1 contains the events before the split and poll 2 contains the rest.
    """
    cases = [
        (builders[:split], builders[split:])
        for length in range(1, MAX_HISTORY_LENGTH + 1)
        for builders in product([receipt, corrected_receipt, void], repeat=length)
        for split in range(length + 1)
    ]
    polls = [
        make_response(
            poll_seq,
            *(
                builder(number)
                for number, case in enumerate(cases)
                for builder in case[poll_seq - 1]
            ),
        )
        for poll_seq in (1, 2)
    ]
    return Dataset.write(
        tmp_path_factory.mktemp("histories"),
        **make_single_company_tables(),
        responses_xml=polls,
    )


def test_merge_is_idempotent_and_independent_of_batch_boundaries(spark, histories):
    inputs = JobInputs(spark, histories.folder)
    documents_df = inputs.documents(*LARGE_COLUMNS)

    def merge_poll(ledger, poll_seq):
        return Ledger._make(
            map(
                stage,
                merge_ledger(
                    ledger,
                    documents_df.filter(f"poll_seq = {poll_seq}"),
                    inputs.catalogue(),
                ),
            )
        )

    merged_ledger = merge_poll(merge_poll(inputs.ledger(), 1), 2)
    for ledger in (merged_ledger, merge_poll(merged_ledger, 2)):
        for table, df in ledger.by_table().items():
            assert_same_rows(df, histories.model.ledger.rows(table.name))
