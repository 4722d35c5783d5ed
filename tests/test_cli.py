"""Tests for the command-line interface."""

import json

import pytest
from tests.support.dataset import Dataset
from tests.support.documents import (
    CNPJ,
    TENANT,
    make_header,
    make_single_company_tables,
    receipt,
    make_response,
    void,
)
from tests.support.stores import assert_ledger_matches
from tillbook.cli import main
from tillbook.sources.tables import RESPONSE_TABLES
from tillbook.storage.ledger_store import LedgerStore


def test_report_reads_data_loaded_into_store(spark, tmp_path):
    data = Dataset.write(
        tmp_path,
        **make_single_company_tables(),
        responses_xml=[make_response(1, receipt(1), receipt(2))],
    )
    store_args = ["--store", str(tmp_path / "store")]
    with pytest.raises(SystemExit, match="no ledger store"):
        main(["monthly_tax_book", *store_args])
    main(["load", *store_args, "--data", data.folder])
    main(["monthly_tax_book", *store_args, "--output", str(tmp_path / "book")])
    tax_book_df = spark.read.parquet(str(tmp_path / "book"))
    assert tax_book_df.select("month", "n_sales").collect() == [("2024-03", 2)] * 2


def test_load_follow_and_compact_end_to_end(spark, tmp_path):
    tables = make_single_company_tables() | {
        "venda": [make_header(7)],
        "responses_xml": [make_response(1, receipt(1), receipt(2))],
    }
    initial = Dataset.write(tmp_path / "earlier", **tables)
    updated = Dataset.write(
        tmp_path / "later",
        **tables,
        responses_tratados=[make_response(2, void(2), void(7))],
    )
    for feed, table in RESPONSE_TABLES.items():
        (tmp_path / "landing" / feed).mkdir(parents=True)
        lines = [json.dumps(row, default=str) for row in getattr(updated.rows, table)]
        # The last line is deliberately malformed to simulate a corrupt download.
        (tmp_path / "landing" / feed / "polls.json").write_text(
            "\n".join([*lines, "{"])
        )
    store_args = ["--store", str(tmp_path / "store")]

    main(
        [
            "load",
            *store_args,
            "--data",
            initial.folder,
            "--opening",
            initial.folder,
            "--company",
            TENANT,
            "1",
            CNPJ,
        ]
    )
    main(
        [
            "follow",
            *store_args,
            "--data",
            updated.folder,
            "--landing",
            str(tmp_path / "landing"),
            "--json",
            "--every",
            "0",
        ]
    )
    main(["compact", *store_args])

    compacted_store = LedgerStore(spark, tmp_path / "store")
    assert (compacted_store.version, len(compacted_store.runs)) == (3, 1)
    assert_ledger_matches(compacted_store, updated.model.ledger)
    assert spark.read.parquet(f"{compacted_store.root}/broken_downloads").count() == 2
