"""Mergeable quantile sketches stored as DataFrames, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts non-negative values in logarithmic buckets, with one row per bucket.
Sketches merge by summing counts, so partitions, groups and days combine exactly and in any order,
and task retries do not affect the result. Every estimate is within ``RELATIVE_ERROR`` of the true quantile.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns

RELATIVE_ERROR = 0.005
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return the count ``n`` per group and ``bucket``. Zeros go in the null bucket, and null values are ignored."""
    bucket_expr = f"int(ceil(ln(nullif({value_column}, 0)) / {math.log(_GAMMA)}D))"
    return (
        df.filter(f"{value_column} IS NOT NULL")
        .groupBy(*group_columns, *aliased_columns(bucket=bucket_expr))
        .agg(*aliased_columns(n="count(*)"))
    )


def merge_sketches(sketches_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches into one sketch per group."""
    return sketches_df.groupBy(*group_columns, "bucket").agg(
        *aliased_columns(n="sum(n)")
    )


def estimate_quantiles(
    sketches_df: DataFrame, group_columns: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per ``name=probability`` keyword argument."""
    partition_clause = f"PARTITION BY {comma_join(group_columns)}"
    cdf_df = merge_sketches(sketches_df, group_columns).select(
        "*",
        *aliased_columns(
            value=f"coalesce(2 * pow({_GAMMA}D, bucket) / {_GAMMA + 1}D, 0)",
            reached=f"sum(n) OVER ({partition_clause} ORDER BY bucket) / sum(n) OVER ({partition_clause})",
        ),
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE reached >= {probability}D)"
        for name, probability in probabilities.items()
    }
    return cdf_df.groupBy(*group_columns).agg(
        *aliased_columns(n="sum(n)", **quantile_exprs)
    )
