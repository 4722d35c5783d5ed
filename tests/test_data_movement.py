"""Tests for the load's shuffle and I/O behaviour when tables are too large to broadcast."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.dataset import Dataset
from tests.support.documents import make_single_company_tables, receipt, make_response
from tillbook.operators import merge, partitioning, validation
from tillbook.plans.inputs import JobInputs
from tillbook.schemas import HEADERS
from tillbook.storage.progress import DELIVERY_LOG, get_pending_messages
from tillbook.storage.scratch import (
    get_scratch_root,
    stage,
    write_by_tenant,
    write_table,
)
from tillbook.storage.spans import append_by_span
from tillbook.storage.table_set import TableSet


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, setting):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(partitioning, "BUSY_BYTES_PER_CORE", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def inputs(spark, tmp_path):
    """Build job inputs with 20 receipts in poll 1 and a redelivery of the first receipt in poll 2."""
    polls = [
        make_response(1, *map(receipt, range(1, 21))),
        make_response(2, receipt(1)),
    ]
    return JobInputs(
        spark,
        Dataset.write(
            tmp_path, **make_single_company_tables(), responses_xml=polls
        ).folder,
    )


@pytest.fixture
def pending(spark, inputs, tmp_path, monkeypatch):
    """Return a function that gets the pending messages matching a poll filter.

    The directory is treated as small. The delivery log is treated as large and already contains poll 1.
    """
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 1_000_000)
    monkeypatch.setattr("tillbook.storage.progress.is_small", lambda log: False)
    log = TableSet(spark, tmp_path / "log", [DELIVERY_LOG])
    messages_df = inputs.responses().filter("poll_seq = 1")
    logged_df = validation.get_owned_messages(messages_df, inputs.directory())
    log.commit({DELIVERY_LOG: DELIVERY_LOG.project(logged_df, reason="NULL")})
    return lambda poll_filter: get_pending_messages(
        log, inputs.responses().filter(poll_filter), inputs.directory()
    )


def count_shuffled_rows(df, column):
    """Count the rows written by shuffle exchanges that include `column`. `df` must already have been collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize(("filter_words", "n_shuffled"), [(1 << 19, 500), (1, 5_000)])
def test_unaffected_sales_skip_shuffle_and_saturated_filter_loses_no_rows(
    spark, monkeypatch, filter_words, n_shuffled
):
    monkeypatch.setattr(partitioning, "FILTER_WORDS", filter_words)
    columns = dict.fromkeys(HEADERS.columns, "NULL") | {"id": "nullif(id, 1)"}
    stored_df = stage(HEADERS.project(spark.range(5_000), **columns))
    unaffected_df = merge._get_unaffected_rows(
        HEADERS,
        stored_df,
        spark.range(0, 5_000, 10).selectExpr("string(id) AS idvenda"),
    )
    expected = [None, *(str(n) for n in range(2, 5_000) if n % 10)]
    assert sorted((row.id for row in unaffected_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert count_shuffled_rows(unaffected_df, "valor") == n_shuffled


def test_stored_payloads_are_compressed_below_base64_size(spark, tmp_path):
    archive_df = spark.range(4_000).selectExpr(
        "'a' AS tenant", "base64(unhex(sha2(string(id), 384))) AS nfxml"
    )
    write_table(archive_df, f"{tmp_path}/staged")
    write_by_tenant(archive_df, f"{tmp_path}/copied")
    append_by_span(archive_df, "0L", f"{tmp_path}/stored")
    for name in ("staged", "copied", "stored"):
        row_groups_by_file = [
            pq.read_metadata(file).to_dict()["row_groups"]
            for file in (tmp_path / name).rglob("*.parquet")
        ]
        chunks = [
            chunk
            for row_groups in row_groups_by_file
            for group in row_groups
            for chunk in group["columns"]
        ]
        assert 0 < sum(chunk["total_compressed_size"] for chunk in chunks) < 4_000 * 56


def test_archive_deduplication_shuffles_only_superseded_payloads(inputs):
    archive_df = merge.merge_archive(inputs.archive(), stage(inputs.documents("nfce")))
    sale_ids = [row.idvenda for row in archive_df.collect()]
    assert len(sale_ids) == len(set(sale_ids)) == 20
    assert count_shuffled_rows(archive_df, "nfxml") == 1


def test_replayed_batch_shuffles_no_payloads_and_partial_replay_keeps_new_messages(
    pending,
):
    replayed_df = pending("poll_seq = 1")
    assert replayed_df.collect() == [] and count_shuffled_rows(replayed_df, "nfce") == 0
    assert [row.poll_seq for row in pending("poll_seq <= 2").collect()] == [2]


def test_single_file_is_parsed_by_multiple_tasks(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(validation, "PARSE_SPLIT_BYTES", 8_000)
    messages_df = validation.get_owned_messages(
        inputs.responses(), inputs.directory()
    ).drop("polled_at")
    pq.write_table(
        messages_df.toArrow(), tmp_path / "messages.parquet", row_group_size=1
    )
    validated_df = validation.validate_documents(
        spark.read.parquet(f"{tmp_path}/messages.parquet"), inputs.catalogue()
    )
    assert validated_df.filter("reason IS NULL").count() == 21
    assert (
        sum("nfce" in pq.read_schema(file).names for file in validated_df.inputFiles())
        > 1
    )


def test_new_polls_are_checked_against_log_without_shuffling_payloads(pending):
    pending_df = pending("poll_seq = 2")
    assert [row.poll_seq for row in pending_df.collect()] == [
        2
    ] and count_shuffled_rows(pending_df, "nfce") == 0
