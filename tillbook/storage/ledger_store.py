"""Storage for the four ledger tables (partitioned by tenant), the quarantine, the delivery log and the outbox."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillbook.functions.amounts import total
from tillbook.functions.sql import aliased_columns
from tillbook.operators.feeds import DELIVERY_KEY
from tillbook.operators.merge import filter_ledger_by_sales
from tillbook.operators.partitioning import is_small
from tillbook.operators.unions import union_with_labels
from tillbook.operators.validation import (
    OWNED_DELIVERY_KEY,
    filter_rejected,
    get_fully_accepted_messages,
)
from tillbook.schemas import (
    ARCHIVE,
    HEADERS,
    LEDGER_TABLES,
    LINES,
    PAYMENTS,
    Ledger,
    Table,
)
from tillbook.storage.outbox import ACKS, Outbox
from tillbook.storage.progress import DELIVERY_LOG, filter_to_poll_range
from tillbook.storage.spans import (
    MAX_LISTED_SPANS,
    append_by_span,
    build_span_filter,
    receipt_number_expr,
    sale_span_expr,
)
from tillbook.storage.table_set import Run, TableSet

QUARANTINE = Table(
    "rejects", {**DELIVERY_LOG.columns, "nfce": "string"}, key=OWNED_DELIVERY_KEY
)

NUMBERS_PER_BLOCK = 1_000_000
# Holds rows whose partition cannot be derived from the sale id. Every lookup scans it.
FALLBACK_BLOCK = -1


class LedgerStore(TableSet):
    """A table set whose runs store complete sales: a run containing a sale's header contains all its rows.

    This allows payments to be deleted without tombstones. Ledger files are partitioned as
    ``tenant=<name>/block=<n>``, where a block is a wide range of receipt numbers, and sorted by span.
    A load therefore reads only a few pages per affected till, regardless of the ledger's age.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, [*LEDGER_TABLES, QUARANTINE, DELIVERY_LOG])
        self.outbox = Outbox(spark, f"{self.root}/{ACKS.name}")

    def ledger(self) -> Ledger:
        return Ledger._make(map(self.read, LEDGER_TABLES))

    def sales(self, sale_ids: DataFrame) -> Ledger:
        """Return the current rows for each ``idvenda`` in ``sale_ids``, pruning by span if the ledger is large."""
        pruning_filter = (
            "true" if is_small(self.read(HEADERS)) else _build_pruning_filter(sale_ids)
        )
        return filter_ledger_by_sales(
            Ledger._make(
                self.read(table, within=pruning_filter) for table in LEDGER_TABLES
            ),
            sale_ids,
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected deliveries. Recommitting one without a rejection reason removes it from quarantine."""
        return filter_rejected(self.read(QUARANTINE))

    def totals(self) -> DataFrame:
        """Return the count and total amount of visible rows in each output, per tenant (per feed for the outbox)."""
        ledger = self.ledger()
        outputs = {
            HEADERS.name: ledger.headers.selectExpr("tenant AS grp", "valor AS amount"),
            LINES.name: ledger.lines.selectExpr("tenant AS grp", "subtotal AS amount"),
            PAYMENTS.name: ledger.payments.selectExpr(
                "tenant AS grp", "valor AS amount"
            ),
            ARCHIVE.name: ledger.archive.selectExpr("tenant AS grp"),
            QUARANTINE.name: self.quarantine().selectExpr("tenant AS grp"),
            ACKS.name: self.outbox.read().selectExpr("feed AS grp"),
        }
        aggregations = aliased_columns(n_rows="count(*)", amount=total("amount"))
        return (
            union_with_labels("output_name", outputs)
            .groupBy("output_name", "grp")
            .agg(*aggregations)
        )

    def replace_tenants(self, ledger: Ledger, tenants: Collection[str]) -> None:
        """Overwrite the given tenants' ledger data with ``ledger``, leaving other tenants' files untouched."""
        tenant_filter = col("tenant").isin(list(tenants))
        self.commit(
            {
                table: df.filter(tenant_filter)
                for table, df in ledger.by_table().items()
            },
            replaced_tenants=tenants,
        )

    def acknowledge(self) -> None:
        """Add messages to the outbox once committed runs have stored them for all their owners.

        A marker file is then written for each run, so after a crash the next call resumes with the unmarked runs.
        """
        log_runs = [run for run in self.runs if DELIVERY_LOG.name in run.tables]
        pending_runs = [
            run
            for run in log_runs
            if not self._files.exists(self._acknowledged_mark(run))
        ]
        if not pending_runs:
            return
        pending_deliveries = self.read(DELIVERY_LOG, pending_runs)
        prior_deliveries = self.read(
            DELIVERY_LOG, [run for run in log_runs if run not in pending_runs]
        ).filter("n_owners > 1")
        other_owner_deliveries = filter_to_poll_range(
            pending_deliveries, prior_deliveries
        ).join(pending_deliveries, DELIVERY_KEY, "left_semi")
        self.outbox.add(
            get_fully_accepted_messages(
                pending_deliveries.unionByName(other_owner_deliveries)
            )
        )
        for run in pending_runs:
            self._files.create_text(self._acknowledged_mark(run), "")

    def _fold(self, n_runs: int) -> None:
        """Acknowledge pending runs before compacting, so the compacted run does not need to be reprocessed."""
        self.acknowledge()
        super()._fold(n_runs)
        self._files.create_text(self._acknowledged_mark(self.runs[-1]), "")

    def _acknowledged_mark(self, run: Run) -> str:
        return f"{self.root}/{run.folder}/_ACKNOWLEDGED"

    def _visible(self, table: Table, run: Run, later_runs: Sequence[Run]) -> DataFrame:
        if table not in LEDGER_TABLES:
            return super()._visible(table, run, later_runs)
        return _exclude_tenants(
            self._rows(table, run),
            [
                tenant
                for later_run in later_runs
                for tenant in later_run.replaced_tenants
            ],
        )

    def _unit(self, table: Table) -> Sequence[str]:
        return [table.sale_id] if table in LEDGER_TABLES else table.key

    def _superseding(self, table: Table, run: Run) -> DataFrame:
        if table not in LEDGER_TABLES:
            return super()._superseding(table, run)
        return _exclude_tenants(
            self._rows(HEADERS, run), run.replaced_tenants
        ).withColumnRenamed("id", table.sale_id)

    def _open(self, table: Table, path: str) -> DataFrame:
        if table not in LEDGER_TABLES:
            return super()._open(table, path)
        df = self.spark.read.schema(f"{table.ddl}, span bigint, block bigint").parquet(
            path
        )
        # Partition paths do not distinguish empty strings from nulls, and tenant is never null.
        return df.selectExpr("* EXCEPT (tenant)", "coalesce(tenant, '') AS tenant")

    def _write(self, table: Table, df: DataFrame, path: str) -> None:
        if table not in LEDGER_TABLES:
            return super()._write(table, df, path)
        block = f"if({_tenant_expr(table.sale_id)} = tenant, {_block_expr(table.sale_id)}, {FALLBACK_BLOCK})"
        append_by_span(
            table.project(df, f"{block} AS block"),
            sale_span_expr(table.sale_id),
            path,
            "tenant",
            "block",
        )


def _exclude_tenants(df: DataFrame, tenants: Sequence[str]) -> DataFrame:
    return df.filter(~col("tenant").isin(list(tenants))) if tenants else df


def _build_pruning_filter(sale_ids: DataFrame) -> Column:
    """Build a predicate that selects the partitions and spans that may contain the given sales."""
    span_filter = expr(build_span_filter(sale_ids, sale_span_expr("idvenda")))
    partitions = sale_ids.selectExpr(
        f"concat({_tenant_expr('idvenda')}, '/', {_block_expr('idvenda')})"
    ).distinct()
    partition_keys = [key for (key,) in partitions.take(MAX_LISTED_SPANS + 1)]
    if len(partition_keys) > MAX_LISTED_SPANS:
        return span_filter
    return span_filter & (
        expr(f"block = {FALLBACK_BLOCK}")
        | expr("concat(tenant, '/', block)").isin(partition_keys)
    )


def _tenant_expr(sale_id: str) -> str:
    return f"substring_index({sale_id}, ':', 1)"


def _block_expr(sale_id: str) -> str:
    return f"coalesce({receipt_number_expr(sale_id)} div {NUMBERS_PER_BLOCK}, {FALLBACK_BLOCK})"
