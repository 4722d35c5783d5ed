"""Sessionize each company's feed activity to reveal inactive tills and backlog bursts.

The stream aggregates activity into slots: tumbling windows as long as the session gap, so no slot
can span two sessions. Slots are merged into sessions on read. Unlike a streaming session window,
this exposes sessions that are still open and spreads a busy company's state over many keys. Slots
are stored in a table and committed atomically with the responses they count, so late data is never
dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.sql import aliased_columns
from tillbook.functions.times import floor_timestamp, add_duration
from tillbook.operators.feeds import RESPONSE_KEY, get_response_sizes
from tillbook.schemas import Table
from tillbook.storage.scratch import staged
from tillbook.storage.table_set import TableSet
from tillbook.streaming.cycles import CYCLE, start_cycles

SESSION_GAP = timedelta(minutes=30)

ACTIVITY = Table(
    "feed_activity",
    {
        "remote_id": "string",
        "slot_start": "timestamp",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "n_responses": "bigint",
        "n_messages": "bigint",
        "largest_response": "int",
    },
    key=("remote_id", "slot_start"),
    span="unix_seconds(slot_start)",
)
COUNTED_RESPONSES = Table(
    "counted_responses",
    {"feed": "string", "remote_id": "string", "poll_seq": "bigint"},
    span="poll_seq",
)


def track_activity(
    responses: DataFrame, target: str, cycle: timedelta | None = CYCLE
) -> StreamingQuery:
    """Start a query that upserts activity slots under ``target``. Each response is counted once, even if late."""
    tables = TableSet(responses.sparkSession, target, [ACTIVITY, COUNTED_RESPONSES])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(
            batch.join(
                tables.matching(COUNTED_RESPONSES, batch, *RESPONSE_KEY),
                RESPONSE_KEY,
                "left_anti",
            ).distinct()
        ) as new_responses:
            events = ACTIVITY.project(
                new_responses,
                slot_start=floor_timestamp("polled_at", SESSION_GAP),
                first_seen="polled_at",
                last_seen="polled_at",
                n_responses="1",
                largest_response="n_messages",
            )
            slots = (
                tables.matching(ACTIVITY, events, *ACTIVITY.key)
                .unionByName(events)
                .groupBy(*ACTIVITY.key)
            )
            tables.commit(
                {
                    ACTIVITY: slots.agg(*_build_activity_aggregates()),
                    COUNTED_RESPONSES: new_responses,
                }
            )

    return start_cycles(get_response_sizes(responses), process_batch, target, cycle)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Return all sessions, including open ones. Inactivity longer than ``SESSION_GAP`` starts a new session."""
    over_clause = "OVER (PARTITION BY remote_id ORDER BY slot_start)"
    return (
        TableSet(spark, target, [ACTIVITY])
        .read(ACTIVITY)
        .selectExpr(
            "*",
            f"lag({add_duration('last_seen', SESSION_GAP)}) {over_clause} AS open_until",
        )
        .selectExpr("*", f"count_if(first_seen > open_until) {over_clause} AS session")
        .groupBy("remote_id", "session")
        .agg(*_build_activity_aggregates())
        .withColumnRenamed("first_seen", "session_start")
        .drop("session")
    )


def _build_activity_aggregates() -> list[Column]:
    return aliased_columns(
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        n_responses="sum(n_responses)",
        n_messages="sum(n_messages)",
        largest_response="max(largest_response)",
    )
