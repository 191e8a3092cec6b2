"""PageRank and shortest paths on a weighted, directed graph, such as trips aggregated by zone pair.

`nodes` has one column, `node`. `edges` has `source`, `target` and a positive integer `weight`,
with one row per node pair. Both algorithms run iterative joins until convergence. They checkpoint
their state to shared storage and check convergence using metrics observed during that same write.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, lit, when

from tripwell.session import materialize

_TOLERANCE = 1e-10
_ITERATIONS_PER_CHECKPOINT = 6


def stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the PageRank `score` of each `node`, following edges in proportion to their weight.

    The random walk teleports with probability 1 - `damping`, and always from a dangling node.
    Teleportation is uniform, so the scores are proportional to the solution of
    x = c + damping * x P for any constant c, where P is the transition matrix. Iterations
    therefore need no normalization and can be chained. Resetting c to the actual teleport mass at
    each checkpoint only speeds up convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transition_prob = (damping * col("weight") / col("leaving")).alias("share")
    transitions = materialize(
        edges.join(out_weights, "source").select(
            col("source").alias("node"), "target", transition_prob
        )
    )
    teleport_prob = when(isnull("leaving"), 1.0).otherwise(1 - damping).alias("jumps")
    state = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    ).select("node", teleport_prob, lit(1.0).alias("visits"), lit(0.0).alias("before"))
    contraction = damping**_ITERATIONS_PER_CHECKPOINT
    while True:
        state, metrics = _materialize_with_metrics(
            state,
            total=F.sum("visits"),
            jump=avg(col("visits") * col("jumps")),
            change=F.sum(F.abs(col("visits") - col("before"))),
        )
        if (
            not metrics["total"]
            or metrics["change"] * contraction / (1 - contraction)
            < _TOLERANCE * metrics["total"]
        ):
            return state.select(
                "node", (col("visits") / metrics["total"]).alias("score")
            )
        ranks = state
        teleport_mass = state.select("node", lit(metrics["jump"]).alias("visits"))
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = transitions.join(ranks, "node").selectExpr(
                "target", "share * visits"
            )
            ranks = (
                teleport_mass.union(contributions)
                .groupBy("node")
                .agg(F.sum("visits").alias("visits"))
            )
        state = state.selectExpr("node", "jumps", "visits AS before").join(
            ranks, "node"
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` and direct edge `weight` per reachable `source` and `target`.

    Paths from a node to itself are excluded. Each iteration adds one edge, and only to the paths
    that the previous iteration improved.
    """
    edges = materialize(edges)
    pair_cols = ["source", "target"]
    next_edges = edges.withColumnRenamed("source", "via")
    paths = edges.selectExpr(*pair_cols, "weight AS distance", "true AS improved")
    while True:
        frontier = paths.where("improved").withColumnRenamed("target", "via")
        extended_paths = frontier.join(next_edges, "via").selectExpr(
            *pair_cols, "try_add(distance, weight)", "NULL"
        )
        is_improved = ~F.min("distance").eqNullSafe(F.min("known"))
        paths, metrics = _materialize_with_metrics(
            paths.selectExpr(*pair_cols, "distance", "distance AS known")
            .union(extended_paths)
            .where("source != target AND distance IS NOT NULL")
            .groupBy(*pair_cols)
            .agg(F.min("distance").alias("distance"), is_improved.alias("improved")),
            improved=count_if("improved"),
        )
        if not metrics["improved"]:
            return paths.join(edges, pair_cols, "left").select(
                *pair_cols, "distance", "weight"
            )


def _materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *aliased_metrics)), observation.get
