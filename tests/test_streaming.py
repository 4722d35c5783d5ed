"""Tests for streaming ingestion and streaming views."""

from datetime import UTC, timedelta

import pytest

from tests.support.compare import (
    assert_same_rows,
    non_null_values,
    group_rows,
    collect_rows,
)
from tests.support.dataset import Dataset
from tests.support.documents import (
    FIRST_POLL,
    make_single_company_tables,
    make_response,
    void,
)
from tillbook.plans import streams
from tillbook.sources.tables import Tables
from tillbook.streaming.views import RejectionRateMonitor

DAY = timedelta(hours=24)


def test_hourly_revenue(spark, dataset):
    latest_kind_by_sale = {
        event["idvenda"]: event["kind"] for event in dataset.model.events
    }
    live_sales = [
        first
        | {"hour_start": first["data"].astimezone(UTC).replace(minute=0, second=0)}
        for first, *_ in group_rows(dataset.model.sales, "idvenda").values()
        if latest_kind_by_sale[first["idvenda"]] == "sale"
    ]
    expected = [
        sales[0]
        | {"n_sales": len(sales), "revenue": sum(non_null_values(sales, "valor"))}
        for sales in group_rows(
            live_sales, "tenant", "idempresa", "hour_start"
        ).values()
    ]
    assert_same_rows(streams.stream_hourly_revenue(spark, dataset.folder), expected)


def test_reject_monitor(spark, dataset):
    def get_window_starts(timestamp):
        latest_start = timestamp.replace(
            hour=timestamp.hour // 2 * 2, minute=0, second=0, microsecond=0
        )
        return [latest_start - timedelta(hours=hours) for hours in (0, 2, 4)]

    events = [
        row | {"window_start": start}
        for row in dataset.model.verdicts
        for start in get_window_starts(row["polled_at"])
    ]
    expected = []
    for rows in group_rows(events, "tenant", "window_start").values():
        n = len(rows)
        n_rejected = len(non_null_values(rows, "reason"))
        expected.append(
            rows[0]
            | {
                "n_documents": n,
                "n_rejected": n_rejected,
                "alert": n >= 10 and n_rejected * 5 > n,
            }
        )
    assert_same_rows(streams.stream_reject_monitor(spark, dataset.folder), expected)


def test_contingency_clearance(spark, dataset):
    expected = []
    for sale_id, events in group_rows(
        non_null_values(dataset.model.events, "archive"), "idvenda"
    ).items():
        by_status = group_rows(events, "status")
        if by_status["9"]:
            first_seen = min(non_null_values(by_status["9"], "polled_at"))
            authorised_times = non_null_values(
                by_status["100"] + by_status["150"], "polled_at"
            )
            cleared_at = min(
                (
                    time
                    for time in authorised_times
                    if first_seen <= time <= first_seen + DAY
                ),
                default=None,
            )
            outcome = (
                "cleared"
                if cleared_at
                else "overdue" if dataset.model.now > first_seen + DAY else "pending"
            )
            expected.append(
                {
                    "idvenda": sale_id,
                    "first_seen": first_seen,
                    "cleared_at": cleared_at,
                    "outcome": outcome,
                }
            )
    assert_same_rows(
        streams.stream_contingency_clearance(spark, dataset.folder), expected
    )


def test_view_update_is_idempotent(spark, tmp_path):
    tables = Tables(
        spark,
        Dataset.write(
            tmp_path,
            **make_single_company_tables(),
            responses_xml=[make_response(1, void(), "<broken")],
        ).folder,
    )
    for _ in range(2):
        view = RejectionRateMonitor(spark, str(tmp_path / "view"))
        view.update(tables.responses(), tables.directory(), tables.catalogue())
    assert [
        (row["n_documents"], row["n_rejected"]) for row in collect_rows(view.read())
    ] == [(2, 1)] * 3


def test_feed_sessions_include_out_of_order_responses(spark, tmp_path):
    minute_offsets = [0, 60, 90_000, 90_001, 90_002, 90_040, 30]
    polls = [
        make_response(
            poll_seq, "<a/>", polled_at=FIRST_POLL + timedelta(minutes=offset)
        )
        for poll_seq, offset in enumerate(minute_offsets)
    ]
    sessions = collect_rows(
        streams.stream_feed_sessions(
            spark, Dataset.write(tmp_path, responses_xml=polls).folder
        )
    )
    assert sorted(non_null_values(sessions, "n_responses")) == [1, 3, 3]
