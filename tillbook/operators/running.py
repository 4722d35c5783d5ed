"""Running aggregates over groups that may be too large for one task.

A window function processes each group in a single task. To avoid this, each group is split into
consecutive blocks that are aggregated separately. One carry row per block holds the aggregate of
all preceding blocks, so the row-level window only spans one block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.sql import column_map, comma_join, aliased_columns
from tillbook.operators.unions import union_all
from tillbook.storage.scratch import stage


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    block_expr: str,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add one column per keyword argument, aggregating the group's preceding rows (null for its first row).

    Each aggregate is a ``(function, expression)`` pair, where the function is ``sum``, ``min`` or ``max``.
    ``block_expr`` must be non-decreasing when sorted by ``order_by``. The input is read twice.
    """

    def build_window_exprs(
        partition_cols: Sequence[str], sort_expr: str
    ) -> dict[str, str]:
        window_spec = f"PARTITION BY {comma_join(partition_cols)} ORDER BY {sort_expr}"
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return {
            name: f"{expr} OVER ({window_spec} {window_frame})"
            for name, expr in agg_exprs.items()
        }

    agg_exprs = {name: f"{agg_fn}({name})" for name, (agg_fn, _) in aggregates.items()}
    input_exprs = {name: expr for name, (_, expr) in aggregates.items()}
    data_rows = df.select(
        "*", *aliased_columns(_block=block_expr, _is_carry="false", **input_exprs)
    )
    carry_rows = (
        data_rows.groupBy(*group_cols, "_block")
        .agg(*aliased_columns(**agg_exprs))
        .withColumns(
            column_map(_is_carry="true", **build_window_exprs(group_cols, "_block"))
        )
    )
    return (
        union_all([data_rows, carry_rows])
        .withColumns(
            column_map(
                **build_window_exprs(
                    [*group_cols, "_block"], f"_is_carry DESC, {order_by}"
                )
            )
        )
        .filter("NOT _is_carry")
        .drop("_block", "_is_carry")
    )


def assign_range_blocks(df: DataFrame, *sort_cols) -> DataFrame:
    """Add a ``block`` column for ``add_running_aggregates`` when the sort key has no natural block boundaries.

    ``sort_cols`` must start with the grouping columns. Range partitioning finds balanced boundaries by
    sampling, so the result is staged to keep them stable across reads.
    """
    return stage(
        df.repartitionByRange(*sort_cols).selectExpr(
            "*", "spark_partition_id() AS block"
        )
    )
