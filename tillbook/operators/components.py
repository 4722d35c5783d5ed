"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the lowest-hash node among itself and its neighbours. This shrinks any graph,
including chains, by a constant factor, so passes get progressively cheaper and their number is
logarithmic in the graph size. Neighbours of high-degree nodes are aggregated, never collected.

Several consecutive passes reuse the same hash seed, so the lowest-hash node absorbs one more hop of neighbours in each.
A high-degree node's neighbourhood is then fully merged after two passes; with a new seed, each would merge only about half.
"""

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.partitioning import broadcast_if_small
from tillbook.storage.scratch import stage

PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``'s representative. Self-loops are ignored."""
    node_mappings: list[DataFrame] = []
    edges = stage(edges.select("a", "b").filter("a != b").distinct())
    while not edges.isEmpty():
        node_mappings.append(
            stage(
                _find_min_neighbours(edges, seed=len(node_mappings) // PASSES_PER_SEED)
            )
        )
        edges = stage(_contracted(edges, node_mappings[-1]))

    labels = (node_mappings.pop() if node_mappings else edges).toDF("node", "component")
    for mapping in reversed(node_mappings):
        joined = mapping.join(
            broadcast_if_small(labels, labels).toDF("target", "component"),
            "target",
            "left",
        )
        labels = stage(
            joined.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_expr = (
        f"least({_node_rank_expr('a', seed)}, {_node_rank_expr('b', seed)})"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_expr} AS lower_end"
    )
    return endpoints.groupBy("node").agg(*aliased_columns(target="min(lower_end).node"))


def _node_rank_expr(node_col: str, seed: int) -> str:
    return f"struct(xxhash64({seed}, {node_col}) AS rank, {node_col} AS node)"


def _contracted(edges: DataFrame, move: DataFrame) -> DataFrame:
    move = broadcast_if_small(move, move)
    remapped_edges = edges.join(move.toDF("a", "new_a"), "a").join(
        move.toDF("b", "new_b"), "b"
    )
    return (
        remapped_edges.filter("new_a != new_b")
        .select(*aliased_columns(a="least(new_a, new_b)", b="greatest(new_a, new_b)"))
        .distinct()
    )
