"""Connected components for in-memory and distributed graphs. Each component is labeled with its smallest node ID."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its component, given edges between `left` and `right`."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `node` and `component` for every node connected to another in the two-column `edges` DataFrame.

    Each iteration hooks every node to its smallest neighbor, shortcuts it to that neighbor's hook, and
    relabels the remaining edges (Liu and Tarjan, 2019). The edge count never grows, and path lengths halve.
    `checkpoint` materializes each iteration, which truncates the lineage and lets Spark split skewed
    joins on high-degree nodes.
    """
    left, right = edges.columns
    edges = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    )
    edges = checkpoint(edges.filter("node != parent").distinct())
    while True:
        hooks = checkpoint(edges.groupBy("node").agg(F.min("parent").alias("hook")))
        joined = edges.join(hooks, "node").join(
            hooks.toDF("parent", "parents_hook"), "parent", "left"
        )
        src = F.when(F.col("hook") == F.col("parent"), F.col("node")).otherwise(
            F.col("hook")
        )
        dst = F.coalesce("parents_hook", "parent")
        changed = (src != F.col("node")) | (dst != F.col("parent"))
        relabeled = joined.select(
            F.greatest(src, dst), F.least(src, dst), changed
        ).toDF("node", "parent", "moved")
        edges = checkpoint(
            relabeled.filter("node != parent")
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        if not edges.agg(F.max("moved")).first()[0]:
            members = edges.select("node", F.col("parent").alias("component"))
            return members.unionByName(
                members.select(F.col("component").alias("node"), "component").distinct()
            )
