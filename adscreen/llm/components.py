"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscreen.operators.distributed import lookup_join, materialize_columns


def _node_sort_key(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("rank"), F.col(node_col).alias("name")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_mapping_rows: int
) -> DataFrame:
    joined = lookup_join(
        df, mapping.toDF(column, "renamed"), column, at_most=max_mapping_rows
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(node, other)``; a component's ID is one of its nodes.

    Each iteration orders the nodes randomly, labels each with the minimum node within two hops, and merges
    nodes with the same label. A star converges in one iteration and a path in O(log n).
    Minima are partially aggregated before the shuffle, so nodes may have any degree. The input is
    scanned several times, so it should be materialized.
    """
    input_edges = input_edges.select("node", "other")
    edges = input_edges.union(input_edges.select("other", "node"))
    labels = None
    iteration = 0
    while n_edges := edges.count():
        one_hop_min = edges.groupBy("other").agg(
            F.min(
                F.least(
                    _node_sort_key("node", iteration),
                    _node_sort_key("other", iteration),
                )
            ).alias("best")
        )
        candidates = lookup_join(edges, one_hop_min, "other", at_most=n_edges)
        mapping = materialize_columns(
            candidates.groupBy("node").agg(F.min("best")["name"].alias("component")),
            n_edges,
        )
        labels = (
            mapping
            if labels is None
            else _relabel_nodes(labels, "component", mapping, n_edges)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping, n_edges), "other", mapping, n_edges
        )
        edges = materialize_columns(
            contracted.filter(F.col("node") != F.col("other")), n_edges
        )
        iteration += 1
    return (
        edges.toDF("node", "component")
        if labels is None
        else materialize_columns(labels)
    )
