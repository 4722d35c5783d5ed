"""Integer range operations that work on endpoints, so their cost does not depend on range width."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.running import add_running_aggregates

NUMBERS_PER_BLOCK = 65_536


def find_range_gaps(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the gaps (``gap_start`` to ``gap_end``) between each group's ranges (``low`` to ``high``)."""
    widest_ranges = ranges.groupBy(*group_cols, "low").agg(
        *aliased_columns(high="max(high)")
    )
    coverage = add_running_aggregates(
        widest_ranges,
        group_cols,
        "low",
        f"low div {NUMBERS_PER_BLOCK}",
        covered_to=("max", "high"),
    )
    return coverage.filter("low - 1 > covered_to").selectExpr(
        *group_cols, "covered_to + 1 AS gap_start", "low - 1 AS gap_end"
    )


def find_points_in_ranges(
    points: DataFrame, value_col: str, ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct points whose ``value_col`` falls in a range (``low`` to ``high``) of their group.

    Adds ``n_ranges``, the number of distinct ranges that contain the point, and their overall bounds
    ``range_start`` and ``range_end``.

    Each range is split into the fewest aligned cells whose width is a power of two (dyadic intervals),
    and the ranges are aggregated per cell. A point looks up one cell for each width its group uses. The
    resulting equi-join never materialises point-range pairs, even for wide or overlapping ranges.
    """
    cells = (
        _split_ranges_into_cells(ranges.select(*group_cols, "low", "high").distinct())
        .groupBy(*group_cols, "level", "cell")
        .agg(*aliased_columns(n_ranges="count(*)", low="min(low)", high="max(high)"))
    )
    levels = cells.groupBy(*group_cols).agg(
        *aliased_columns(levels="collect_set(level)")
    )
    return (
        points.join(levels, list(group_cols))
        .selectExpr(*points.columns, "explode(levels) AS level")
        .selectExpr("*", f"shiftright({value_col}, level) AS cell")
        .join(cells, [*group_cols, "level", "cell"])
        .groupBy(*points.columns)
        .agg(
            *aliased_columns(
                n_ranges="sum(n_ranges)", range_start="min(low)", range_end="max(high)"
            )
        )
    )


def _split_ranges_into_cells(ranges: DataFrame) -> DataFrame:
    """Return each range's boundary cells per level, excluding those covered by a wider cell within the range."""
    cell_bounds = aliased_columns(
        leftmost="shiftright(low - 1, level) + 1",
        rightmost="shiftright(high - shiftleft(1L, level) + 1, level)",
    )
    boundary_cells = "array(if(leftmost % 2 = 1, leftmost, NULL), if(rightmost % 2 = 0, rightmost, NULL))"
    return (
        ranges.selectExpr("*", "explode(sequence(0, 62)) AS level")
        .select("*", *cell_bounds)
        .filter("leftmost <= rightmost")
        .selectExpr(
            "*",
            f"explode(if(level = 62, sequence(leftmost, rightmost), {boundary_cells})) AS cell",
        )
        .filter("cell IS NOT NULL")
    )
