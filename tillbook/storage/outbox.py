"""Outbox of messages for the feed client to acknowledge."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.partitioning import is_small
from tillbook.schemas import Table
from tillbook.storage.files import HadoopFileSystem
from tillbook.storage.spans import append_by_span, build_span_filter

# Message IDs are sequential per feed, so IDs that differ only in their last digits arrive together.
ACKS = Table(
    "acks",
    {"feed": "string", "message_id": "string"},
    span="xxhash64(feed, left(message_id, length(message_id) - 3))",
)


class Outbox:
    """An append-only Parquet table with one row per (feed, message_id)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def read(self, within: str = "true") -> DataFrame:
        if not HadoopFileSystem(self.spark, self.path).exists(self.path):
            return ACKS.empty(self.spark)
        return (
            self.spark.read.schema(f"{ACKS.ddl}, span bigint")
            .parquet(self.path)
            .filter(within)
            .drop("span")
        )

    def add(self, messages: DataFrame) -> None:
        """Idempotently append messages that are not yet stored. ``messages`` must already be deduplicated.

        If the table is large, only the spans of the incoming messages are read.
        """
        history = self.read()
        existing = (
            history
            if is_small(history)
            else self.read(within=build_span_filter(messages, ACKS.span))
        )
        append_by_span(
            messages.join(existing, list(ACKS.columns), "left_anti"),
            ACKS.span,
            self.path,
        )
