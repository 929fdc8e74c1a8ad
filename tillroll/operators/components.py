"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and long chains shrink geometrically rather than by one edge per iteration.
"""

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

from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates


def components_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Find the connected components of nodes linked by a shared key.

    Each node is connected only to the minimum node for its key. This yields the same components
    as connecting every pair, with just one edge per row.
    """
    hubs = (
        df.groupBy(key_col)
        .agg(F.min(node_col).alias("hub"), F.max(node_col).alias("highest"))
        .filter(col("hub") != col("highest"))
        .drop("highest")
    )
    return connected_components(
        join_dimension(df, hubs, key_col, spread_by=node_col).select(node_col, "hub")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the nodes in a two-column edge list, ignoring self-loops.

    Each component is identified by its minimum node.
    """
    left, right = (col(name) for name in edges.columns)
    with Intermediates() as scratch:
        current_edges = scratch.table(
            edges.filter(left != right)
            .select(
                greatest(left, right).alias("high"), least(left, right).alias("low")
            )
            .distinct()
        )
        while not _is_star_forest(current_edges):
            large_star_edges = scratch.table(_large_star(current_edges))
            scratch.release(current_edges)
            current_edges = scratch.table(_small_star(large_star_edges))
            scratch.release(large_star_edges)
        scratch.keep(current_edges)
    roots = current_edges.select("low").distinct().select("low", "low")
    return current_edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_dimension(
        edges, min_neighbours, "low", "left", spread_by="high"
    ).select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_dimension(edges, min_neighbours, "high", spread_by="low")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter((col("leaf") == 1) & (col("degree") > 1)).isEmpty()
