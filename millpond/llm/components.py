"""Connected components of a graph whose nodes are long integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.llm.frames import stored
from millpond.operators.skew import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Takes edges (node, root) with node > root, and returns one row (node, root) per non-root node.

    Large-star and small-star steps alternate (Kiveris et al., 2014) until every component is a star around its
    smallest node, which takes about log n iterations. Each step is a partial aggregate and an equi-join, so adjacency
    lists are never collected, and the number of edges never grows.
    """
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct())
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components within a task, returning the fewest edges (node, root) that preserve connectivity."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = join_lookup(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _min_neighbours(edges, "node"), ["node"])
    return joined.select(node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if the larger endpoint of every edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 and degree > 1").isEmpty()
