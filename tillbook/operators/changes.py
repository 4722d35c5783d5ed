"""Change data capture for ledger loads, including the state history that upserts overwrite."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import first_matching_label, comma_join
from tillbook.operators.documents import IS_VOID
from tillbook.operators.feeds import DELIVERY_ORDER
from tillbook.operators.merge import (
    merge_affected_sales,
    filter_ledger_by_sales,
    join_old_and_new,
    get_affected_sales,
)
from tillbook.operators.partitioning import broadcast_if_small
from tillbook.operators.running import add_running_aggregates
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import ARCHIVE, Catalogue, Ledger, LedgerTable
from tillbook.storage.scratch import stage

POLLS_PER_BLOCK = 4096

_STORED, _DELIVERED, _END = 0, 1, 2


def compute_ledger_changes(
    stored_ledger: Ledger, documents: DataFrame, catalogue: Catalogue
) -> Ledger:
    """Compute the net inserts, updates and deletes that the staged documents produce in each table.

    Only the sales affected by the documents are compared.
    """
    affected_sales = get_affected_sales(documents)
    before = filter_ledger_by_sales(stored_ledger, affected_sales)
    after = merge_affected_sales(
        before, affected_sales, documents, catalogue
    ).by_table()
    return Ledger._make(
        diff_table(table, old_df, after[table])
        for table, old_df in before.by_table().items()
    )


def diff_table(table: LedgerTable, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed key with its ``change_type``, ``changed_columns`` (for updates) and new values."""
    value_cols = [name for name in table.columns if name not in table.key]
    new_values = {name: f"new.{name}" for name in value_cols}
    if table is ARCHIVE:
        # Archive rows are never deleted, so a right join against the old hashes can avoid shuffling the new payloads.
        old_hashes = stage(ARCHIVE.project(old_df, nfxml="sha2(nfxml, 256)"))
        joined = join_old_and_new(
            table, broadcast_if_small(old_hashes, old_hashes), new_df, "right"
        )
        new_values["nfxml"] = "sha2(new.nfxml, 256)"
    else:
        joined = join_old_and_new(table, old_df, new_df)
    diff_exprs = (
        f"if(old.{name} <=> {value}, NULL, '{name}')"
        for name, value in sorted(new_values.items())
    )
    changes = joined.selectExpr(
        f"{first_matching_label(insert='has_old IS NULL', delete='has_new IS NULL', update='true')} AS change_type",
        f"if(has_old AND has_new, concat_ws(',', {comma_join(diff_exprs)}), NULL) AS changed_columns",
        *table.key,
        *(f"new.{name}" for name in value_cols),
    )
    return changes.filter("changed_columns IS DISTINCT FROM ''")


def build_change_index(changes: Ledger) -> DataFrame:
    """Union the changes from all four tables, omitting the value columns."""
    changes_by_table = {}
    for table, df in changes.by_table().items():
        row_no = table.key[1] if len(table.key) > 1 else "0"
        changes_by_table[table.name] = df.selectExpr(
            f"{table.sale_id} AS idvenda",
            f"{row_no} AS row_no",
            "change_type",
            "changed_columns",
        )
    return union_with_labels("table_name", changes_by_table)


def extract_state_events(documents: DataFrame) -> DataFrame:
    """Extract the sale state (active or cancelled), poll time and delivery order from each accepted document."""
    return documents.selectExpr(
        "idvenda", f"{IS_VOID} AS cancelado", "polled_at", f"{DELIVERY_ORDER} AS place"
    )


def build_state_history(stored_headers: DataFrame, events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 active/cancelled history of each sale in the staged ``extract_state_events`` output.

    A stored header opens the first period, with an unknown start time. Each period is emitted by the state
    transition that closes it, and the last by a sentinel row. This needs only running aggregates, so a
    sale with unbounded redeliveries never has to fit in a single task.
    """
    sale_ids = events.select("idvenda").distinct()
    initial_states = stored_headers.selectExpr("id AS idvenda", "cancelado").join(
        sale_ids, "idvenda", "left_semi"
    )
    timeline = union_with_labels(
        "phase", {_DELIVERED: events, _STORED: initial_states, _END: sale_ids}
    )
    window_args = (
        ["idvenda"],
        "place",
        f"struct(phase, place.poll_seq div {POLLS_PER_BLOCK})",
    )

    transitions = add_running_aggregates(
        timeline,
        *window_args,
        previous=("max", "struct(phase, place, cancelado)"),
        n_earlier=("sum", f"bigint(phase = {_DELIVERED})"),
    ).filter("cancelado IS DISTINCT FROM previous.cancelado")
    periods = add_running_aggregates(
        stage(transitions.drop("previous")),
        *window_args,
        opening=("max", "struct(phase, place, cancelado, polled_at, n_earlier)"),
        n_turns=("sum", "1L"),
    )
    return periods.filter("n_turns IS NOT NULL").selectExpr(
        "idvenda",
        "int(n_turns) AS version",
        "opening.cancelado",
        "opening.polled_at AS valid_from",
        "polled_at AS valid_to",
        "n_earlier - coalesce(opening.n_earlier, 0) AS n_deliveries",
    )
