"""Deduplicate payloads per company across feeds, emitting each exactly once however late duplicates arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.sql import aliased_columns
from tillbook.operators.feeds import DELIVERY_ORDER, unpack_messages
from tillbook.schemas import Table
from tillbook.session import default_setting
from tillbook.streaming.cycles import CYCLE, append_once, start_cycles

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

FIRST_DELIVERIES = Table(
    "first_deliveries",
    {
        "remote_id": "string",
        "payload_sha256": "string",
        "feed": "string",
        "poll_seq": "bigint",
        "pos": "int",
        "message_id": "string",
    },
)


def deduplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Return a stream with the earliest delivery of each payload per company.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so this aggregates instead and
    emits a payload only in the batch where it first appears. The state holds one digest per payload
    and is never evicted, because duplicates can arrive arbitrarily late.
    """
    messages = unpack_messages(responses).filter("nfce IS NOT NULL")
    messages = messages.selectExpr(
        "*", "sha2(nfce, 256) AS payload_sha256", "current_timestamp() AS batch_time"
    )
    aggregates = aliased_columns(
        earliest=f"min(struct(batch_time, {DELIVERY_ORDER} AS place, feed, poll_seq, pos, message_id))",
        last_batch_time="max(batch_time)",
    )
    payloads = (
        messages.groupBy("remote_id", "payload_sha256")
        .agg(*aggregates)
        .select("*", "earliest.*")
    )
    return FIRST_DELIVERIES.project(payloads.filter("batch_time = last_batch_time"))


def write_first_deliveries(
    responses: DataFrame, target: str, cycle: timedelta | None = CYCLE
) -> StreamingQuery:
    """Append each first delivery to ``target`` exactly once. RocksDB keeps the state on disk, off the heap."""
    with default_setting(
        responses.sparkSession,
        "spark.sql.streaming.stateStore.providerClass",
        ROCKSDB_STATE_STORE,
    ):
        return start_cycles(
            deduplicate_deliveries(responses),
            partial(append_once, target),
            target,
            cycle,
        )


def read_first_deliveries(spark: SparkSession, target: str) -> DataFrame:
    return FIRST_DELIVERIES.project(
        spark.read.schema(FIRST_DELIVERIES.ddl).parquet(target)
    )
