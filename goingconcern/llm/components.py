"""Distributed connected components for graphs that may not fit on one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goingconcern.llm.frames import Store
from goingconcern.llm.hot_keys import HotKeys, estimate_key_bytes


def connected_components(
    edges: DataFrame, materialize: Store, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given edges ``(node, root)``, return each node with its component's minimum ID as ``root``.

    Root nodes themselves are omitted. In each iteration, every task contracts its partition of the
    edges to stars, and then pointer jumping moves every edge to its root's root. Both steps
    preserve the components and never add edges. Edges are partitioned by their larger endpoint, so
    even the largest star is spread over all tasks.
    """
    edges = materialize(
        edges.filter("node != root").select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
    )
    while num_edges := edges.count():
        num_tasks = math.ceil(num_edges / edges_per_task)
        grouped = edges.withColumn(
            "task", F.pmod(F.xxhash64("node"), num_tasks)
        ).groupBy("task")
        edges = materialize(
            grouped.applyInArrow(_contract_to_stars, "node long, root long")
        )
        if num_tasks == 1 or _is_star_forest(edges):
            break
        parents = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        hot_roots = HotKeys.of(edges.groupBy("root").agg(estimate_key_bytes()), "root")
        joined = hot_roots.join(edges, parents, "node", "left")
        edges = materialize(
            joined.select("node", F.coalesce("above", "root").alias("root")).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    roots = edges.select(F.col("root").alias("node")).distinct()
    return (
        edges.select("node")
        .union(roots)
        .groupBy("node")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    endpoints = np.stack((edges["node"].to_numpy(), edges["root"].to_numpy()))
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    left, right = node_idx.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_root = nodes != nodes[parent]
    return pa.table({"node": nodes[non_root], "root": nodes[parent[non_root]]})
