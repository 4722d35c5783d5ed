"""Tests for table sets, the ledger store layout and the shared scratch directory."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import (
    TENANT,
    make_header,
    make_single_company_tables,
    make_response,
)
from tests.support.messy import TENANTS
from tests.support.model import LedgerModel
from tests.support.stores import assert_ledger_matches
from tillbook.functions.keys import sale_id
from tillbook.schemas import HEADERS, LEDGER_TABLES, Ledger, Table
from tillbook.sources.tables import Tables
from tillbook.storage import scratch, table_set
from tillbook.storage.ledger_store import LedgerStore
from tillbook.storage.table_set import TableSet

STOCK = Table("stock", {"id": "bigint", "units": "bigint"}, key=("id",))
MOVES = Table("moves", STOCK.columns)


def open_table_set(spark, path):
    return TableSet(spark, path, [STOCK, MOVES])


def create_stock_df(spark, id_range, units_expr):
    return spark.range(id_range.start, id_range.stop).selectExpr(
        "id", f"bigint({units_expr}) AS units"
    )


def test_commits_upsert_keyed_tables_and_append_to_others_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "RUNS_PER_FOLD", 2)
    for step in range(6):
        batch_df = create_stock_df(spark, range(step, step + 2), step)
        open_table_set(spark, tmp_path).commit({STOCK: batch_df, MOVES: batch_df})
    tables = open_table_set(spark, tmp_path)
    for commits_per_run in ([1, 4, 1], [6]):
        assert [run.n_commits for run in tables.runs] == commits_per_run
        assert_same_rows(
            tables.read(STOCK), [{"id": n, "units": min(n, 5)} for n in range(7)]
        )
        assert tables.read(MOVES).count() == 12
        tables.compact()


def test_commit_is_atomic_when_one_table_fails(spark, tmp_path):
    failing_df = create_stock_df(spark, range(2), "raise_error('made-up failure')")
    with pytest.raises(PySparkException, match="made-up failure"):
        open_table_set(spark, tmp_path).commit(
            {STOCK: create_stock_df(spark, range(2), 1), MOVES: failing_df}
        )
    assert open_table_set(spark, tmp_path).read(STOCK).isEmpty()


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = open_table_set(spark, tmp_path)
    stale_writer = open_table_set(spark, tmp_path)
    writer.commit({STOCK: create_stock_df(spark, range(1), 1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({STOCK: create_stock_df(spark, range(1), 2)})
    assert collect_rows(open_table_set(spark, tmp_path).read(STOCK)) == [
        {"id": 0, "units": 1}
    ]


def test_replace_tenants_preserves_other_tenants(spark, messy, tmp_path):
    ledger = Tables(spark, messy.folder).ledger()
    store = LedgerStore(spark, tmp_path)
    target_tenant = TENANTS[0]
    store.commit(ledger.by_table())
    assert_ledger_matches(store, LedgerModel(messy.rows))

    store.replace_tenants(
        Ledger(
            ledger.headers.filter("numccf < 9"), *(df.limit(0) for df in ledger[1:])
        ),
        [target_tenant],
    )

    expected_rows = {
        table.name: [
            row
            for row in getattr(messy.rows, table.name)
            if row["tenant"] != target_tenant or row.get("numccf", 9) < 9
        ]
        for table in LEDGER_TABLES
    }
    assert_ledger_matches(store, LedgerModel(SimpleNamespace(**expected_rows)))
    assert {
        partition_dir.name
        for partition_dir in (tmp_path / store.runs[-1].folder).glob("*/tenant=*")
    } == {f"tenant={target_tenant}"}


def count_scanned_rows(df):
    """Collect `df` and count the rows its Parquet scans return after data skipping."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_staged_table_is_written_to_scratch_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        path = staged_df.inputFiles()[0].removeprefix("file://")
        assert (
            path.startswith(spark.conf.get(scratch.CHECKPOINT_SETTING))
            and staged_df.count() == 3
        )
    assert not os.path.exists(path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
