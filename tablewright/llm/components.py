"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, label each ``node`` with its smallest reachable node as ``component``.

    The smallest node of each component is omitted. In each iteration, every node reconnects its other neighbours
    to its parent (its smallest neighbour) and then links to its grandparent. This pointer jumping lets even long
    chains converge quickly. The minimum is pre-aggregated, and plain equi-joins let Spark split skewed keys.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        parents = materialize(edges.groupBy("a").agg(F.min("b").alias("parent")))
        edges_with_parents = edges.join(parents, "a").join(
            parents.toDF("b", "beyond"), "b", "left"
        )
        is_parent = F.col("b") == F.col("parent")
        updated_edges = edges_with_parents.select(
            F.when(is_parent, F.col("a")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("beyond", "b").alias("b"),
            (~is_parent | F.col("beyond").isNotNull()).alias("moved"),
        )
        edges = materialize(
            _canonicalize_edges(updated_edges, F.bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame, *aggregates) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    oriented_edges = edges.filter("a != b").withColumns(
        {"a": F.greatest("a", "b"), "b": F.least("a", "b")}
    )
    return (
        oriented_edges.groupBy("a", "b").agg(*aggregates)
        if aggregates
        else oriented_edges.select("a", "b").distinct()
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a forest with the same connected components and at most one edge per node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    non_root_mask = root != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[root[non_root_mask]]
