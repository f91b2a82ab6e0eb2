"""Connected components by alternating large-star and small-star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Its
iteration count grows with the logarithm of a component's size, not its diameter, and the edge
count never increases. Minima use partial aggregation, so no task collects all the edges of a
high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wattloom.operators.skew import join_lookup
from wattloom.workspace import cut_lineage


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in a connected component.

    `root` is the smallest node in the component. Roots themselves get no row.
    """
    edges = cut_lineage(
        input_edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(cut_lineage(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `lowest`: the minimum lower neighbour of the `node_col` node, or null if it has none."""
    min_neighbours = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's higher neighbours to its lowest neighbour."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its lower neighbours to the lowest of them."""
    joined = _with_min_neighbour(edges, "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where((col("is_high") == 1) & (col("n") > 1)).isEmpty()
