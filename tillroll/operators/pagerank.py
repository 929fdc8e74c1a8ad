"""Weighted PageRank on an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, create_map, explode, lit

from tillroll.operators.joins import join_dimension
from tillroll.sources.scratch import Intermediates, materialize

# Broadcast the scores of graphs with at most this many nodes to avoid shuffling the edges.
MAX_BROADCAST_NODES = 200_000
ITERATIONS_PER_JOB = 5


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return ``(node, neighbours, score)`` after a fixed number of iterations. Scores sum to 1.

    ``nodes`` has one column. ``edges`` has one row per edge: both endpoints and the weight. A node
    distributes its score to its neighbours by weight or, if isolated, uniformly to all nodes.
    """
    both_directions = explode(create_map("a", "b", "b", "a")).alias("source", "node")
    with Intermediates() as scratch:
        directed_edges = scratch.table(
            edges.toDF("a", "b", "weight").select(both_directions, "weight")
        )
        nodes = scratch.table(nodes.toDF("node"))
        num_nodes = max(nodes.count(), 1)
        use_broadcast = num_nodes <= max_broadcast_nodes

        # Isolated nodes receive only the base score, so a single scalar represents them all
        # and no extra pass is needed to sum their scores in each iteration.
        base_score = 1 / num_nodes
        scores = checkpoint = scratch.table(
            _aggregate_per_node(directed_edges, lit(base_score))
        )
        num_isolated = num_nodes - scores.count()

        for iteration in range(1, iterations + 1):
            rates = scores.select("node", col("score") / col("strength")).toDF(
                "source", "rate"
            )
            if use_broadcast:
                contribs = directed_edges.join(broadcast(rates), "source")
            else:
                contribs = join_dimension(
                    directed_edges, rates, "source", spread_by="node"
                )
            base_score = (1 - damping + damping * num_isolated * base_score) / num_nodes
            scores = _aggregate_per_node(
                contribs, base_score + damping * F.sum(col("rate") * col("weight"))
            )
            if iteration % ITERATIONS_PER_JOB == 0 or not use_broadcast:
                scores = scratch.table(scores)
                scratch.release(checkpoint)
                checkpoint = scores
        ranked = nodes.join(scores.drop("strength"), "node", "left")
        return materialize(ranked.fillna({"neighbours": 0, "score": base_score}))


def _aggregate_per_node(directed_edges: DataFrame, score: Column) -> DataFrame:
    """Aggregate each node's incoming edges. By symmetry, incoming weight equals outgoing weight."""
    return directed_edges.groupBy("node").agg(
        count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        score.alias("score"),
    )
