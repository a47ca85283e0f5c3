"""A random projection forest with best-first leaf traversal for approximate nearest neighbor search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomProjectionForest:
    """Complete binary trees of equal depth. Node 1 is the root, and node n has children 2n and 2n + 1.

    A vector goes to the right child if its projection onto the node's direction exceeds the node's
    split threshold in `cuts`. Leaf IDs are consecutive across all trees.
    """

    directions: np.ndarray  # Unit vectors, indexed by (tree, node, component)
    cuts: np.ndarray  # Split thresholds, indexed by (tree, node)

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, leaf_rows: int, seed: int
    ) -> RandomProjectionForest:
        """Build a forest with about `leaf_rows` sample vectors per leaf.

        Each node splits at the median projection onto the line through two of its vectors, chosen at random.
        """
        num_leaves = 2 ** max((len(sample) // leaf_rows).bit_length() - 1, 0)
        forest = cls(
            np.zeros((trees, num_leaves, sample.shape[1])),
            np.zeros((trees, num_leaves)),
        )
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            vectors_by_node = {1: sample}
            for node in range(1, num_leaves):
                vectors = vectors_by_node.pop(node)
                direction = (
                    np.subtract(*rng.choice(vectors, 2))
                    if len(vectors)
                    else np.zeros(1)
                )
                if not direction.any():
                    direction = rng.normal(size=sample.shape[1])
                direction /= np.linalg.norm(direction)
                projections = (vectors * direction).sum(axis=1)
                threshold = np.median(projections) if len(vectors) else 0.0
                forest.directions[tree, node], forest.cuts[tree, node] = (
                    direction,
                    threshold,
                )
                vectors_by_node[2 * node], vectors_by_node[2 * node + 1] = (
                    vectors[projections <= threshold],
                    vectors[projections > threshold],
                )
        return forest

    @property
    def dimension(self) -> int:
        return self.directions.shape[2]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        trees, num_leaves = self.cuts.shape
        leaf_ids = np.empty((len(vectors), trees), np.int32)
        for tree in range(trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    (vectors * self.directions[tree, nodes]).sum(axis=1)
                    > self.cuts[tree, nodes]
                )
            leaf_ids[:, tree] = (tree - 1) * num_leaves + nodes
        return leaf_ids

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order for `query`.

        Branches from all trees share one priority queue, ordered by the sum of squared distances to the
        split hyperplanes that separate them from the query. Trees with closer leaves are thus probed more often.
        """
        trees, num_leaves = self.cuts.shape
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = float(
                    self.directions[tree, node] @ query - self.cuts[tree, node]
                )
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + (margin <= 0))
                )
                node = 2 * node + (margin > 0)
            yield (tree - 1) * num_leaves + node
