"""Combine the two receipt feeds into a single ordered sequence of deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.unions import union_with_labels

# The feed service's names for its new-document and processed-document feeds.
NEW_FEED = "pegaXML"
PROCESSED_FEED = "pegaXMLTratados"
FEEDS = (NEW_FEED, PROCESSED_FEED)

RESPONSE_KEY = ["feed", "remote_id", "poll_seq"]
DELIVERY_KEY = [*RESPONSE_KEY, "pos"]
ORIGIN_COLUMNS = ["feed", "poll_seq", "pos"]

# Documents are applied in this order: by poll, then by feed (new feed first), then by position.
DELIVERY_ORDER = f"struct(poll_seq, feed = '{PROCESSED_FEED}' AS second_feed, pos)"


def union_feeds(responses_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming responses, labelling each with its ``feed`` name."""
    return union_with_labels("feed", responses_by_feed)


def unpack_messages(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per entry, with its ``pos``, ``message_id`` and ``nfce`` payload.

    A response ingested twice produces duplicate rows. Callers deduplicate after extracting what
    they need from the payload, to avoid shuffling the full payloads.
    """
    entries = responses.selectExpr(
        *RESPONSE_KEY, "polled_at", "posexplode(dados) AS (index, entry)"
    )
    return entries.selectExpr(
        *RESPONSE_KEY,
        "index + 1 AS pos",
        "polled_at",
        "entry.id AS message_id",
        "entry.nfce",
    )


def get_feed_messages(responses: DataFrame) -> DataFrame:
    """Return one row per delivery, with the payload replaced by its length."""
    messages = unpack_messages(responses)
    return messages.selectExpr(
        *DELIVERY_KEY, "polled_at", "message_id", "length(nfce) AS payload_chars"
    ).distinct()


def get_message_ids(responses: DataFrame) -> DataFrame:
    """Return one row per delivery with its ``message_id``, without reading the payloads."""
    entries = responses.selectExpr(
        *RESPONSE_KEY, "polled_at", "posexplode(dados.id) AS (index, message_id)"
    )
    return entries.selectExpr(
        *RESPONSE_KEY, "index + 1 AS pos", "polled_at", "message_id"
    ).distinct()


def get_response_sizes(responses: DataFrame) -> DataFrame:
    """Return the entry count ``n_messages`` of each non-empty response, including duplicates."""
    sizes = responses.selectExpr(
        *RESPONSE_KEY, "polled_at", "array_size(dados.id) AS n_messages"
    )
    return sizes.filter("n_messages > 0")


def compute_feed_volumes(responses: DataFrame) -> DataFrame:
    """Return the message count and latest message time for each remote id that has deliveries."""
    sizes = get_response_sizes(responses).distinct()
    return sizes.groupBy("remote_id").agg(
        *aliased_columns(n_messages="sum(n_messages)", last_message_at="max(polled_at)")
    )


def get_latest_poll(responses: DataFrame) -> DataFrame:
    """Return a single row with the latest ``polled_at``, which serves as the feeds' current time."""
    return responses.selectExpr("max(polled_at) AS polled_at")
