"""Convert trained trees to a Spark ML model that scores, saves and loads like one fitted by `GBTRegressor`."""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from loadbay.functions.frames import create_small_dataframe
from loadbay.scoring.validation import STEP_SIZE, TreeLevel, Trial
from loadbay.shared import get_scratch_folder, ship_library

NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""

# Sentinel values for a leaf node's gain, left child, right child and split.
LEAF_NODE_FIELDS = (-1.0, -1, -1, (-1, [], -1))


def to_spark_model(
    spark: SparkSession,
    trial: Trial,
    trees: Sequence[Sequence[TreeLevel]],
    params: Mapping[str, object],
) -> GBTRegressionModel:
    """Build a `GBTRegressionModel` from trained trees.

    Spark only accepts pretrained trees by loading a saved model, so they are written to a temporary
    folder in its ML persistence format and loaded back.
    """
    ship_library(spark)
    counts = {"numFeatures": len(trial.bin_counts), "numTrees": len(trees)}
    model_metadata = _metadata(
        "GBTRegressionModel", {**params, "impurity": "variance"}, **counts
    )
    tree_metadata = _metadata(
        "DecisionTreeRegressionModel", {"maxDepth": trial.max_depth}
    )
    tree_rows = [
        (tree_id, tree_metadata, STEP_SIZE if tree_id else 1.0)
        for tree_id in range(len(trees))
    ]
    nodes = spark.sparkContext.parallelize(enumerate(trees), len(trees)).flatMapValues(
        partial(_iter_tree_nodes, trial)
    )
    with get_scratch_folder(spark).temporary_child("trees") as folder:
        (folder / "metadata").create_once("part-00000", model_metadata)
        trees_metadata_df = create_small_dataframe(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_metadata_df.write.parquet((folder / "treesMetadata").path)
        spark.createDataFrame(nodes, NODE_SCHEMA, verifySchema=False).write.parquet(
            (folder / "data").path
        )
        return GBTRegressionModel.load(folder.path)


def _metadata(kind: str, params: Mapping[str, object], **counts: int) -> str:
    header = {
        "class": f"org.apache.spark.ml.regression.{kind}",
        "uid": kind,
        "timestamp": int(time.time() * 1000),
    }
    # The version is pinned to the persistence format written here. Later Spark releases can still read it.
    return json.dumps(
        {
            **header,
            "sparkVersion": "4.1.0",
            "paramMap": params,
            "defaultParamMap": {},
            **counts,
        }
    )


def _iter_tree_nodes(trial: Trial, levels: Sequence[TreeLevel]) -> Iterator[tuple]:
    """Yield a tree's nodes, with IDs assigned in breadth-first order."""
    queue = deque([_make_root_node(levels[0])])
    next_id = 1
    for level in levels:
        stats = np.stack(
            [level.weights, level.means, level.variances, level.open_sides], axis=2
        ).tolist()
        for feature, right_mask, children in zip(
            level.features.tolist(), np.unpackbits(level.right_bins, axis=1), stats
        ):
            _, _, variance, (weight, *_), _ = node = queue.popleft()
            if not any(child_weight for child_weight, *_ in children):
                yield *node, *LEAF_NODE_FIELDS
                continue
            gain = (
                variance
                - sum(
                    child_weight * child_var
                    for child_weight, _, child_var, _ in children
                )
                / weight
            )
            yield *node, gain, next_id, next_id + 1, _split(trial, feature, right_mask)
            for *moments, is_splittable in children:
                child = _make_node(next_id, *moments)
                next_id = next_id + 1
                if is_splittable and level is not levels[-1]:
                    queue.append(child)
                else:
                    yield *child, *LEAF_NODE_FIELDS


def _make_root_node(root_level: TreeLevel) -> tuple:
    if not root_level.weights.any():
        return _make_node(0, 0.0, float(root_level.means[0, 0]), 0.0)
    mean = np.average(root_level.means, weights=root_level.weights)
    variance = np.average(
        root_level.variances + (root_level.means - mean) ** 2,
        weights=root_level.weights,
    )
    return _make_node(0, *map(float, (root_level.weights.sum(), mean, variance)))


def _make_node(node_id: int, weight: float, mean: float, variance: float) -> tuple:
    return (
        node_id,
        mean,
        variance,
        [weight, weight * mean, weight * (variance + mean * mean)],
        round(weight),
    )


def _split(
    trial: Trial, feature_index: int, right_mask: np.ndarray
) -> tuple[int, list[float], int]:
    """Build a node's split.

    Continuous values go left if they are at or below the threshold; categories go left if they are listed.
    """
    if feature_index < len(trial.edges):
        return (
            feature_index,
            [float(trial.edges[feature_index][right_mask.argmax() - 1])],
            -1,
        )
    _, num_categories = trial.digits[feature_index - len(trial.edges)]
    return (
        feature_index,
        np.flatnonzero(right_mask[:num_categories] == 0).astype(float).tolist(),
        num_categories,
    )
