"""Jobs that replay the stored responses through a live view at ``target`` and return its final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.inputs import JobInputs
from tillbook.storage.scratch import new_scratch_path
from tillbook.streaming import feed_sessions, first_deliveries
from tillbook.streaming.replay import replay, replay_source, split_by_poll
from tillbook.streaming.views import (
    ContingencyClearance,
    HourlyRevenue,
    LiveView,
    RejectionRateMonitor,
)


def stream_first_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate deliveries by company and payload, keeping the earliest.

    The query restarts for each batch, like a scheduled job, and restores its state from the checkpoint.
    """
    target = target or new_scratch_path(spark, "first-deliveries")
    with replay_source(split_by_poll(JobInputs(spark, data_dir).responses())) as (
        stream,
        batches,
    ):
        for _ in batches:
            first_deliveries.write_first_deliveries(
                stream, target, cycle=None
            ).awaitTermination()
    return first_deliveries.read_first_deliveries(spark, target)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionise each company's feed activity."""
    target = target or new_scratch_path(spark, "feed-sessions")
    replay(
        split_by_poll(JobInputs(spark, data_dir).responses()),
        partial(feed_sessions.track_activity, target=target),
    )
    return feed_sessions.read_sessions(spark, target)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate each company's revenue by hour of issue."""
    return _replay_stream(
        HourlyRevenue(spark, target or new_scratch_path(spark, "hourly-revenue")),
        JobInputs(spark, data_dir),
    )


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor each tenant's document rejection rate."""
    return _replay_stream(
        RejectionRateMonitor(
            spark, target or new_scratch_path(spark, "reject-monitor")
        ),
        JobInputs(spark, data_dir),
    )


def stream_contingency_clearance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the receipts issued in contingency mode until they are authorised or overdue."""
    return _replay_stream(
        ContingencyClearance(spark, target or new_scratch_path(spark, "contingency")),
        JobInputs(spark, data_dir),
    )


def _replay_stream(view: LiveView, inputs: JobInputs) -> DataFrame:
    replay(split_by_poll(inputs.responses()), partial(view.follow, tables=inputs))
    return view.read()
