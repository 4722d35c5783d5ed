"""Cluster receipts into segments by their share of spend in each product group."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillbook.functions.amounts import ratio, total
from tillbook.functions.sql import aliased_columns
from tillbook.operators.running import add_running_aggregates
from tillbook.storage.scratch import stage

N_SEGMENTS = 6
AXIS_BLOCKS = 64


class Segmentation(NamedTuple):
    """Clustering result: each sale's ``segment``, plus ``n_sales`` and ``mean_share`` by segment and product group."""

    sales: DataFrame
    profiles: DataFrame


def segment_baskets(
    active_lines: DataFrame, n_segments: int = N_SEGMENTS, seed: int = 1
) -> Segmentation:
    """Fit k-means to the spend shares of all sales. A null product group is treated as a separate group."""
    group_spend = stage(
        active_lines.filter("subtotal > 0")
        .groupBy("idvenda", "idgrupo")
        .agg(*aliased_columns(spent="sum(subtotal)"))
    )
    group_indices = _index_product_groups(group_spend)
    sale_aggs = aliased_columns(
        amount=total("spent"),
        parts="sort_array(collect_list(struct(axis, idgrupo, spent)))",
    )
    shares_expr = f"transform(parts, part -> struct(part.idgrupo AS idgrupo, {ratio('part.spent', 'amount')} AS share))"
    sales = (
        group_spend.join(
            group_indices, group_spend.idgrupo.eqNullSafe(group_indices.of_group)
        )
        .groupBy("idvenda")
        .agg(*sale_aggs)
        .selectExpr(
            "idvenda",
            "amount",
            "array_size(parts) AS n_groups",
            "parts.axis AS axes",
            f"{shares_expr} AS shares",
        )
    )
    segmented = _assign_segments(sales, group_indices.count(), n_segments, seed)
    # Each sale has exactly one exploded row with index 0, so sales can be counted in the same pass.
    profiles = (
        segmented.selectExpr("segment", "posexplode(shares) AS (index, part)")
        .groupBy("segment", "part.idgrupo")
        .agg(*aliased_columns(n_first="count_if(index = 0)", summed="sum(part.share)"))
        .selectExpr("*", "sum(n_first) OVER (PARTITION BY segment) AS n_sales")
        .selectExpr("segment", "n_sales", "idgrupo", "summed / n_sales AS mean_share")
    )
    return Segmentation(
        segmented.select("idvenda", "amount", "n_groups", "segment"), profiles
    )


def _index_product_groups(group_spend: DataFrame) -> DataFrame:
    """Assign a zero-based feature index to each product group."""
    groups = group_spend.selectExpr("0 AS whole", "idgrupo").distinct()
    block_expr = f"pmod(hash(idgrupo), {AXIS_BLOCKS})"
    indexed = add_running_aggregates(
        groups, ["whole"], "idgrupo", block_expr, axis=("sum", "1L")
    )
    return stage(
        indexed.selectExpr("idgrupo AS of_group", "int(coalesce(axis, 0)) AS axis")
    )


def _assign_segments(
    sales: DataFrame, n_features: int, n_segments: int, seed: int
) -> DataFrame:
    if n_features < 2:
        return sales.selectExpr("*", "0 AS segment")
    # No built-in function creates a sparse vector, so write its Parquet struct and read it back as VectorUDT.
    sparse_vector_expr = f"named_struct('type', 0Y, 'size', {n_features}, 'indices', axes, 'values', shares.share)"
    files = stage(
        sales.select("*", *aliased_columns(features=sparse_vector_expr))
    ).inputFiles()
    schema = StructType([*sales.schema, StructField("features", VectorUDT())])
    vectors = sales.sparkSession.read.schema(schema).parquet(*files)
    return (
        KMeans(k=n_segments, seed=seed, tol=0.01, predictionCol="segment")
        .fit(vectors)
        .transform(vectors)
    )
