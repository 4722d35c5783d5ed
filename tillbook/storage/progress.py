"""Log of processed deliveries, used to make loads idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators.directory import COMPANY_KEY, join_feed_owners
from tillbook.operators.feeds import RESPONSE_KEY, get_response_sizes
from tillbook.operators.partitioning import is_small
from tillbook.operators.validation import get_owned_messages
from tillbook.schemas import Directory, Table
from tillbook.storage.table_set import TableSet

# Progress is tracked per owning company, so loading one company leaves a shared feed pending for the others.
DELIVERY_LOG = Table(
    "deliveries",
    {
        "feed": "string",
        "remote_id": "string",
        "poll_seq": "bigint",
        "pos": "int",
        "polled_at": "timestamp",
        "tenant": "string",
        "idempresa": "bigint",
        "n_owners": "bigint",
        "message_id": "string",
        "reason": "string",
    },
)


def get_pending_messages(
    tables: TableSet, responses: DataFrame, directory: Directory
) -> DataFrame:
    """Return the owned messages whose response is not yet in the delivery log for that owner.

    Joining messages to a large log would shuffle their payloads, so a key-only check first determines
    whether the join is needed.
    """
    messages = get_owned_messages(responses, directory)
    log = tables.read(DELIVERY_LOG)
    join_key = [*RESPONSE_KEY, *COMPANY_KEY]
    processed = filter_to_poll_range(responses, log)
    if not is_small(log):
        if processed.isEmpty():
            return messages
        if (
            join_feed_owners(get_response_sizes(responses), directory)
            .join(processed, join_key, "left_anti")
            .isEmpty()
        ):
            return messages.limit(0)
    return messages.join(processed, join_key, "left_anti")


def filter_to_poll_range(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Filter a large log to the batch's ``poll_seq`` range so that the scan can skip older files."""
    if is_small(log):
        return log
    min_seq, max_seq = batch.selectExpr("min(poll_seq)", "max(poll_seq)").first()
    return log.filter(col("poll_seq").between(min_seq, max_seq))
