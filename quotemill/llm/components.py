"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce", SoCC 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.plumbing import ScratchTables
from quotemill.operators.skew import skew_safe_lookup


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Given edges from ``node`` to a smaller ``root``, label each node with its component's minimum id as ``root``.

    The minimum node of each component has no output row. The iteration count is logarithmic in the longest path.
    The result is materialized in ``scratch``.
    """
    edges = scratch.table(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(edges).distinct())
        edges = scratch.table(_large_star(edges).distinct())
    return edges


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on node pairs within a task. ``labels`` holds the minimum known node in each node's component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed_labels := labels[labels]) != labels).any():
            labels = compressed_labels
    return labels


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or appears as both a ``node`` and a ``root``."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter("links > 1 and side = 0").count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_safe_lookup(edges, min_neighbours, "node", "root").select(
        node.alias("node"), F.col("smallest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return skew_safe_lookup(edges, min_neighbours, "root", "node").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )
