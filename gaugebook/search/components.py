"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. Each
step is an aggregation and a salted join, so a high-degree node's edges never all land in one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.skew import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one edge from each node to the smallest node in its component.

    The smallest node itself has no row.
    """
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]`` with vectorized union-find, using the smallest member as root."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    new_root = coalesce("least", "root").alias("root")
    return (
        salted_join(edges, min_neighbours, ["root"], "left")
        .select("node", new_root)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        salted_join(edges, min_neighbours, ["node"])
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
