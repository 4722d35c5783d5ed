"""Live views over the validated documents of a response stream.

Validation needs the current directory and catalogue in every micro-batch, which a join inside a
streaming plan would not provide. These views therefore process each batch separately and store their
state in tables. State is committed atomically with the delivery log, so each response is counted
exactly once. There is no watermark, so late data is never dropped. Each batch reads only the spans
of the state that it affects.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tillbook.audits.receipts import AUTHORISATION_DEADLINE
from tillbook.functions.amounts import total
from tillbook.functions.sql import column_map, first_matching_label, aliased_columns
from tillbook.functions.times import floor_timestamp, format_interval, add_duration
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.documents import IS_SALE
from tillbook.operators.feeds import DELIVERY_ORDER, get_latest_poll
from tillbook.operators.rows import (
    AUTHORISED_STATUSES,
    CONTINGENCY_STATUS,
    FISCAL_STATUS,
)
from tillbook.operators.unions import union_with_labels
from tillbook.operators.validation import filter_accepted, validate_documents
from tillbook.schemas import MONEY, MONEY_TOTAL, Catalogue, Directory, Table
from tillbook.sources.tables import Tables
from tillbook.storage.progress import DELIVERY_LOG, get_pending_messages
from tillbook.storage.scratch import Stage, staging
from tillbook.storage.spans import sale_span_expr
from tillbook.storage.table_set import TableSet
from tillbook.streaming.cycles import CYCLE, start_cycles

_POSITION_TYPE = "struct<poll_seq: bigint, second_feed: boolean, pos: int>"


class LiveView(ABC):
    """A materialized view stored under ``target`` and updated incrementally from batches of responses."""

    def __init__(self, spark: SparkSession, target: str, *tables: Table):
        self.state = TableSet(spark, target, [*tables, DELIVERY_LOG])

    def follow(
        self, responses: DataFrame, tables: Tables, cycle: timedelta | None = CYCLE
    ) -> StreamingQuery:
        """Start updating the view from a stream, using the directory and catalogue in ``tables``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.update(batch, tables.directory(), tables.catalogue())

        return start_cycles(responses, process_batch, self.state.root, cycle)

    def update(
        self, responses: DataFrame, directory: Directory, catalogue: Catalogue
    ) -> None:
        """Update the view with the responses it has not yet processed."""
        messages = get_pending_messages(self.state, responses, directory)
        with staging(self.state.spark) as stage:
            validation_results = validate_documents(
                messages, catalogue, parts=(), stage=stage
            )
            self.state.commit(
                self._changed_rows(validation_results, responses, stage)
                | {DELIVERY_LOG: validation_results}
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last committed batch."""

    @abstractmethod
    def _changed_rows(
        self, validation_results: DataFrame, responses: DataFrame, stage: Stage
    ) -> dict[Table, DataFrame]:
        """Return the rows that a batch appends or upserts in each of the view's tables."""

    def _incremented(self, table: Table, increments: DataFrame) -> DataFrame:
        """Add the staged ``increments`` to the table's stored metrics and return the totals for those keys."""
        metric_cols = [name for name in increments.columns if name not in table.key]
        stored = self.state.matching(table, increments, *table.key)
        previous_totals = stored.selectExpr(
            *table.key, *(f"{name} AS old_{name}" for name in metric_cols)
        )
        sum_exprs = {
            name: f"CAST({name} + coalesce(old_{name}, 0) AS {table.columns[name]})"
            for name in metric_cols
        }
        return increments.join(previous_totals, list(table.key), "left").withColumns(
            column_map(**sum_exprs)
        )


class HourlyRevenue(LiveView):
    """Revenue per company and UTC hour of issue, corrected as late receipts, resends and voids arrive.

    A sale is included as long as its latest document is a receipt. Its timestamp and amount come from
    its first receipt.
    """

    SALES = Table(
        "sales",
        {
            "idvenda": "string",
            "tenant": "string",
            "idempresa": "bigint",
            "first_receipt": f"struct<place: {_POSITION_TYPE}, hour_start: timestamp, valor: {MONEY}>",
            "latest": f"struct<place: {_POSITION_TYPE}, is_sale: boolean>",
        },
        key=("idvenda",),
        span=sale_span_expr("idvenda"),
    )
    TOTALS = Table(
        "hourly_revenue",
        {
            "tenant": "string",
            "idempresa": "bigint",
            "hour_start": "timestamp",
            "n_sales": "bigint",
            "revenue": MONEY_TOTAL,
        },
        key=(*COMPANY_KEY, "hour_start"),
        span="unix_seconds(hour_start)",
    )

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, self.SALES, self.TOTALS)

    def read(self) -> DataFrame:
        return self.state.read(self.TOTALS).filter("n_sales > 0")

    def _changed_rows(
        self, validation_results: DataFrame, responses: DataFrame, stage: Stage
    ) -> dict[Table, DataFrame]:
        """Retract the affected sales' previous contributions to the totals and add their updated ones."""
        receipt_expr = f"struct({DELIVERY_ORDER}, {floor_timestamp('data', timedelta(hours=1))}, valor)"
        events = self.SALES.project(
            filter_accepted(validation_results),
            first_receipt=f"if({IS_SALE}, {receipt_expr}, NULL)",
            latest=f"struct({DELIVERY_ORDER}, {IS_SALE})",
        )
        previous_sales = self.state.matching(self.SALES, events, "idvenda")
        aggregates = aliased_columns(
            first_receipt="min(first_receipt)", latest="max(latest)"
        )
        updated_sales = (
            previous_sales.unionByName(events)
            .groupBy("idvenda", *COMPANY_KEY)
            .agg(*aggregates)
        )
        increments = stage(
            union_with_labels("sign", {-1: previous_sales, 1: updated_sales})
            .filter("latest.is_sale")
            .groupBy(*COMPANY_KEY, "first_receipt.hour_start")
            .agg(
                *aliased_columns(
                    n_sales="sum(sign)", revenue=total("sign * first_receipt.valor")
                )
            )
        )
        return {
            self.SALES: updated_sales,
            self.TOTALS: self._incremented(self.TOTALS, increments),
        }


class RejectionRateMonitor(LiveView):
    """Document rejection rate per tenant over sliding windows of poll time, with an alert on spikes."""

    WINDOW, SLIDE = timedelta(hours=6), timedelta(hours=2)
    MIN_DOCUMENTS, ALERT_PERCENT = 10, 20

    WINDOWS = Table(
        "reject_windows",
        {
            "tenant": "string",
            "window_start": "timestamp",
            "n_documents": "bigint",
            "n_rejected": "bigint",
            "alert": "boolean",
        },
        key=("tenant", "window_start"),
        span="unix_seconds(window_start)",
    )

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, self.WINDOWS)

    def read(self) -> DataFrame:
        return self.state.read(self.WINDOWS)

    def _changed_rows(
        self, validation_results: DataFrame, responses: DataFrame, stage: Stage
    ) -> dict[Table, DataFrame]:
        increments = stage(
            validation_results.groupBy(
                "tenant",
                window(
                    "polled_at",
                    format_interval(self.WINDOW),
                    format_interval(self.SLIDE),
                ),
            )
            .agg(*aliased_columns(n_documents="count(*)", n_rejected="count(reason)"))
            .selectExpr(
                "tenant", "window.start AS window_start", "n_documents", "n_rejected"
            )
        )
        alert_condition = f"n_documents >= {self.MIN_DOCUMENTS} AND n_rejected * 100 > n_documents * {self.ALERT_PERCENT}"
        return {
            self.WINDOWS: self.WINDOWS.project(
                self._incremented(self.WINDOWS, increments), alert=alert_condition
            )
        }


class ContingencyClearance(LiveView):
    """Receipts issued without authorisation, and whether an authorised version arrived by the deadline."""

    SIGHTINGS = Table(
        "sightings",
        {"idvenda": "string", "polled_at": "timestamp", "is_authorised": "boolean"},
        span=sale_span_expr("idvenda"),
    )
    CASES = Table(
        "cases",
        {"idvenda": "string", "first_seen": "timestamp", "cleared_at": "timestamp"},
        ("idvenda",),
    )
    CLOCK = Table("clock", {"polled_at": "timestamp"})

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, self.SIGHTINGS, self.CASES, self.CLOCK)

    def read(self) -> DataFrame:
        """Return each case with its outcome as of the latest poll time.

        The outcome is computed on read, so a case can become overdue without its row being rewritten.
        """
        outcome = first_matching_label(
            cleared="cleared_at IS NOT NULL",
            overdue=f"as_of > {add_duration('first_seen', AUTHORISATION_DEADLINE)}",
            pending="true",
        )
        cases = self.state.read(self.CASES).withColumn(
            "as_of", get_latest_poll(self.state.read(self.CLOCK)).scalar()
        )
        return cases.selectExpr(*self.CASES.columns, f"{outcome} AS outcome")

    def _changed_rows(
        self, validation_results: DataFrame, responses: DataFrame, stage: Stage
    ) -> dict[Table, DataFrame]:
        relevant_documents = filter_accepted(validation_results).filter(
            f"{FISCAL_STATUS} IN {(CONTINGENCY_STATUS, *AUTHORISED_STATUSES)}"
        )
        new_events = self.SIGHTINGS.project(
            relevant_documents,
            is_authorised=f"{FISCAL_STATUS} IN {AUTHORISED_STATUSES}",
        ).distinct()
        previous_events = self.state.matching(
            self.SIGHTINGS, relevant_documents, "idvenda"
        )
        all_events = previous_events.unionByName(new_events)
        is_authorised_in_time = f"is_authorised AND polled_at BETWEEN first_seen AND {add_duration('first_seen', AUTHORISATION_DEADLINE)}"
        cases = (
            all_events.filter("NOT is_authorised")
            .groupBy("idvenda")
            .agg(*aliased_columns(first_seen="min(polled_at)"))
            .join(all_events, "idvenda")
            .groupBy("idvenda", "first_seen")
            .agg(
                *aliased_columns(
                    cleared_at=f"min(polled_at) FILTER (WHERE {is_authorised_in_time})"
                )
            )
        )
        return {
            self.SIGHTINGS: new_events,
            self.CASES: cases,
            self.CLOCK: get_latest_poll(responses),
        }
