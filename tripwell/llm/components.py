"""Connected components of an edge list, by iterative contraction in bounded-size partitions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tripwell.llm.columns import hash_bucket
from tripwell.llm.tasks import repartition_and_group
from tripwell.session import materialize_with_aggregates

_COMPONENT_SCHEMA = "node long, component long"


def compute_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest, returning each node and the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def connected_components(
    links_df: DataFrame, *, links_per_task: int = 250_000
) -> DataFrame:
    """Return each non-root `node` with its `component`, the smallest node id reachable from it.

    `links_df` has two id columns and is read twice, so it should be materialized. Each iteration
    partitions the edges by their larger endpoint, contracts each partition to stars, and applies
    pointer jumping. Batches are contracted before the shuffle, so a high-degree node sends only
    one edge per batch.
    """
    id_cols = links_df.columns
    edges_df = links_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("component")
    )
    num_edges = edges_df.count()
    while True:
        num_tasks = num_edges // links_per_task + 1
        bucketed_df = edges_df.mapInArrow(
            _contract_batches, _COMPONENT_SCHEMA
        ).withColumn("lane", hash_bucket(num_tasks, "node"))
        contracted_df = repartition_and_group(
            bucketed_df, num_tasks, "lane"
        ).applyInArrow(_contract_edges, _COMPONENT_SCHEMA)
        stars_df, num_edges = materialize_with_aggregates(contracted_df, count("*"))
        if _are_stars_disjoint(stars_df):
            return stars_df
        parents_df = stars_df.toDF("component", "above")
        edges_df = stars_df.join(parents_df, "component", "left").select(
            "node", coalesce("above", "component").alias("component")
        )


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes, roots = compute_spanning_stars(
        edges["node"].to_numpy(), edges["component"].to_numpy()
    )
    return pa.table({"node": nodes, "component": roots}).filter(nodes != roots)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    roles_df = stars_df.selectExpr("stack(2, node, 1, component, 0) AS (id, is_leaf)")
    node_stats_df = roles_df.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return node_stats_df.where("is_leaf = 1 AND n > 1").count() == 0
