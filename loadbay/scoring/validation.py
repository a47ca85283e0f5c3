"""Cross-validation of gradient-boosted regression trees, training all trials in shared passes over the examples.

Each upper tree level takes one Spark job, regardless of the number of trials. Tasks aggregate residuals
by node and bin, the non-empty bins are shuffled by node, and the driver collects the best splits.
Once all nodes of a tree are small, the examples are shuffled by node and a single job grows all lower levels.
Binning, gains and step sizes follow `GBTRegressor`, so the errors match those of the estimator being tuned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise, zip_longest
from math import ceil
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from loadbay.scoring.features import FEATURES, LABEL, NUMERIC_FEATURES
from loadbay.scoring.split import SEED
from loadbay.shared import ship_library

STEP_SIZE = 0.1

EXAMPLES_PER_BATCH = 2**21
NODES_PER_GROUP = 256

# Sized so that a block fits in the CPU cache during tree traversal.
EXAMPLES_PER_BLOCK = 2**13

# A node's examples are shuffled to a single task only after this many levels, and only up to this total weight.
MIN_UPPER_LEVELS = 3
MOST_NODE_WEIGHT = 2**20

# Small adjacent nodes are grouped for the shuffle, up to roughly this total weight.
WEIGHT_PER_GROUP = 2**16


@dataclass(frozen=True)
class Trial:
    """The configuration for training an ensemble on all examples outside `fold`.

    `edges` holds each numeric feature's bin edges. `digits` holds the place value and cardinality of each country digit.
    """

    fold: int
    max_depth: int
    edges: Sequence[np.ndarray]
    digits: Sequence[tuple[int, int]]

    @property
    def bin_counts(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges] + [
            cardinality for _, cardinality in self.digits
        ]


@dataclass(frozen=True)
class _ExampleBlock:
    """A block of examples binned for one trial, with that trial's current predictions."""

    trial: int
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    predicted: np.ndarray | None = None

    @property
    def targets(self) -> np.ndarray:
        """The next tree's targets: labels in the first round, pseudo-residuals afterwards."""
        return (
            self.labels
            if self.predicted is None
            else 2 * (self.labels - self.predicted)
        )


class TreeLevel(NamedTuple):
    """One tree level: each node's split feature, bitmask of bins routed right, and statistics for both children."""

    features: np.ndarray
    right_bins: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    weights: np.ndarray

    @property
    def open_sides(self) -> np.ndarray:
        """A mask of the children with non-zero variance, which become the nodes of the next level."""
        return np.abs(self.variances) >= np.finfo(float).eps


def compute_bin_edges(
    examples: DataFrame, count: int, max_bins: int
) -> list[np.ndarray]:
    """Compute weighted quantile bin edges for each numeric feature, using the same sample size as `GBTRegressor`."""
    num_bins = min(max_bins, count)
    sample_df = examples.sample(min(1.0, max(num_bins**2, 10_000) / count), SEED)
    value_weights_df = (
        sample_df.select(F.posexplode(F.array(*NUMERIC_FEATURES)), "weight")
        .groupBy("pos", "col")
        .sum("weight")
    )
    totals = np.array(sorted(value_weights_df.collect()), float)
    return [
        _weighted_quantile_edges(*totals[totals[:, 0] == feature_idx, 1:].T, num_bins)
        for feature_idx in range(len(NUMERIC_FEATURES))
    ]


def errors_on_unseen(
    examples: DataFrame, trials: Sequence[Trial], rounds: int
) -> list[float]:
    """Train each trial for `rounds` boosting rounds and return its mean absolute error on its validation fold."""
    rows = _to_packed_rdd(examples)
    validation_rdd = rows.mapPartitions(partial(_blocks, trials, True))
    with _run_boosting(rows, trials, rounds) as trees_by_round:
        for trees in trees_by_round:
            validation_rdd = validation_rdd.mapPartitions(
                partial(_update_predictions, trees)
            )
        error_totals = validation_rdd.map(_absolute_error).reduceByKeyLocally(np.add)
    return [
        float(np.divide(*error_totals[trial_idx])) for trial_idx in range(len(trials))
    ]


def fit_boosted_trees(
    examples: DataFrame, trial: Trial, rounds: int
) -> list[list[TreeLevel]]:
    """Train one trial for `rounds` boosting rounds and return the levels of each round's tree."""
    with _run_boosting(_to_packed_rdd(examples), [trial], rounds) as trees_by_round:
        return [trees.value[0] for trees in trees_by_round]


@contextmanager
def _run_boosting(
    rows: RDD, trials: Sequence[Trial], rounds: int
) -> Iterator[list[Broadcast]]:
    """Train all trials and yield a list with one broadcast of their trees per round. The broadcasts are destroyed on exit."""
    train_rdd = rows.mapPartitions(partial(_blocks, trials, False))
    previous_rdd = None
    trees_by_round = []
    with ExitStack() as stack:
        for _ in range(rounds):
            stack.callback(train_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            trees = rows.context.broadcast(_grow_trees(train_rdd, trials))
            stack.callback(trees.destroy)
            trees_by_round.append(trees)
            if previous_rdd:
                previous_rdd.unpersist()
            previous_rdd, train_rdd = train_rdd, train_rdd.mapPartitions(
                partial(_update_predictions, trees)
            )
        yield trees_by_round


def _grow_trees(blocks: RDD, trials: Sequence[Trial]) -> list[list[TreeLevel]]:
    """Grow the next tree for each trial."""
    trees = [[] for _ in trials]
    node_counts = dict.fromkeys(range(len(trials)), 1)
    upper_levels = {}
    while node_counts:
        broadcast_trees = blocks.context.broadcast(
            {trial_idx: trees[trial_idx] for trial_idx in node_counts}
        )
        num_partitions = min(
            blocks.context.defaultParallelism,
            sum(node_counts.values()) // (4 * NODES_PER_GROUP) + 1,
        )
        try:
            bin_stats_rdd = blocks.mapPartitionsWithIndex(
                partial(_compute_bin_stats, trials, broadcast_trees)
            )
            splits_rdd = bin_stats_rdd.groupByKey(num_partitions).map(
                partial(_grow_next_level, trials, broadcast_trees)
            )
            splits = splits_rdd.collectAsMap()
            splits_rdd.cleanShuffleDependencies()
        finally:
            broadcast_trees.destroy()
        for trial_idx in list(node_counts):
            level = _concat_levels(
                splits[trial_idx, first_node]
                for first_node in range(0, node_counts.pop(trial_idx), NODES_PER_GROUP)
            )
            trees[trial_idx].append(level)
            weights = level.weights[level.open_sides]
            if len(trees[trial_idx]) >= trials[trial_idx].max_depth or not len(weights):
                continue
            if (
                len(trees[trial_idx]) >= MIN_UPPER_LEVELS
                and weights.max() <= MOST_NODE_WEIGHT
            ):
                upper_levels[trial_idx] = trees[trial_idx]
            else:
                node_counts[trial_idx] = len(weights)
    lower_levels = (
        _grow_lower_levels(blocks, trials, upper_levels) if upper_levels else {}
    )
    return [
        levels + lower_levels.get(trial_idx, [])
        for trial_idx, levels in enumerate(trees)
    ]


def _grow_lower_levels(
    blocks: RDD, trials: Sequence[Trial], upper_levels: dict[int, list[TreeLevel]]
) -> dict[int, list[TreeLevel]]:
    """Grow the remaining levels of the given trees. Node groups are partitioned round-robin by descending weight."""
    group_weights = {}
    for trial_idx, (*_, last_level) in upper_levels.items():
        for first_node, end_node in pairwise(_group_bounds(last_level)):
            group_weights[trial_idx, first_node] = last_level.weights[
                last_level.open_sides
            ][first_node:end_node].sum()
    group_ranks = {
        group: rank
        for rank, group in enumerate(
            sorted(group_weights, key=group_weights.get, reverse=True)
        )
    }
    num_cores = blocks.context.defaultParallelism
    num_partitions = min(
        len(group_ranks),
        num_cores
        * ceil(sum(group_weights.values()) / (num_cores * EXAMPLES_PER_BATCH)),
    )
    broadcast_trees = blocks.context.broadcast(upper_levels)
    try:
        examples_rdd = blocks.mapPartitionsWithIndex(
            partial(_group_examples_by_node, broadcast_trees)
        )
        subtrees_rdd = examples_rdd.groupByKey(num_partitions, group_ranks.get).map(
            partial(_grow_subtrees, trials, broadcast_trees)
        )
        subtrees = subtrees_rdd.collectAsMap()
        subtrees_rdd.cleanShuffleDependencies()
    finally:
        broadcast_trees.destroy()
    return {
        trial_idx: [
            _concat_levels(filter(None, parts))
            for parts in zip_longest(*map(subtrees.get, group_keys))
        ]
        for trial_idx, group_keys in groupby(sorted(subtrees), itemgetter(0))
    }


def _group_bounds(parent_level: TreeLevel) -> list[int]:
    """Return the first node index of each group in the next level, followed by the total node count."""
    group_ids = (
        parent_level.weights[parent_level.open_sides].cumsum() // WEIGHT_PER_GROUP
    )
    return [*np.unique(group_ids, return_index=True)[1].tolist(), len(group_ids)]


def _concat_levels(parts: Iterable[TreeLevel]) -> TreeLevel:
    return TreeLevel(*map(np.concatenate, zip(*parts)))


def _weighted_quantile_edges(
    values: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= num_bins:
        return midpoints
    stride = weights.sum() / num_bins
    edges, target_weight = [], stride
    for midpoint, (weight_before, weight_after) in zip(
        midpoints, pairwise(np.cumsum(weights))
    ):
        if abs(weight_before - target_weight) < abs(weight_after - target_weight):
            edges.append(midpoint)
            target_weight += stride
    return np.array(edges)


def _to_packed_rdd(examples: DataFrame) -> RDD:
    ship_library(examples.sparkSession)
    return (
        examples.select(*FEATURES, LABEL, "weight", "fold")
        .mapInArrow(_pack_batches, "values binary")
        .rdd
    )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as a single matrix to avoid creating a Python object per example."""
    for batch in batches:
        values = np.column_stack(
            [np.asarray(column, float) for column in batch.columns]
        )
        yield pa.RecordBatch.from_pydict({"values": [values.tobytes()]})


def _unpack_rows(rows: Iterable[Row]) -> Iterator[np.ndarray]:
    """Deserialize packed examples into matrices of about `EXAMPLES_PER_BATCH` rows."""
    matrices, num_rows = [], 0
    for (values,) in rows:
        matrices.append(np.frombuffer(values).reshape(-1, len(FEATURES) + 3))
        num_rows += len(matrices[-1])
        if num_rows >= EXAMPLES_PER_BATCH:
            yield np.concatenate(matrices)
            matrices, num_rows = [], 0
    if matrices:
        yield np.concatenate(matrices)


def _blocks(
    trials: Sequence[Trial], in_fold: bool, rows: Iterable[Row]
) -> Iterator[_ExampleBlock]:
    for values in _unpack_rows(rows):
        *columns, folds = map(_downcast, values.T)
        for trial_idx, trial in enumerate(trials):
            row_indices = np.flatnonzero((folds == trial.fold) == in_fold)
            *numeric_features, country, labels, weights = (
                column.take(row_indices) for column in columns
            )
            bins = [
                edges.searchsorted(feature)
                for edges, feature in zip(trial.edges, numeric_features)
            ]
            bins += [
                country.astype(int) // place_value % cardinality
                for place_value, cardinality in trial.digits
            ]
            arrays = np.column_stack([*map(_downcast, bins)]), labels, weights
            # Absolute error needs the individual labels, so validation examples are not merged.
            arrays = arrays if in_fold else _merge_duplicate_examples(*arrays)
            for start in range(0, len(arrays[0]), EXAMPLES_PER_BLOCK):
                yield _ExampleBlock(
                    trial_idx,
                    *(
                        _downcast(array[start : start + EXAMPLES_PER_BLOCK])
                        for array in arrays
                    ),
                )


def _merge_duplicate_examples(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge examples with identical bins into their weighted mean label and total weight, if that saves at least a block.

    No split can separate them, and under squared loss merging changes neither split gains nor leaf values.
    """
    order = np.lexsort(bins.T)
    sorted_bins = bins.take(order, axis=0)
    group_starts = np.flatnonzero(
        np.append(True, (sorted_bins[1:] != sorted_bins[:-1]).any(axis=1))
    )
    if len(bins) - len(group_starts) < EXAMPLES_PER_BLOCK:
        return bins, labels, weights
    weights = weights.take(order).astype(float)
    weight_sums, label_sums = (
        np.add.reduceat(terms, group_starts)
        for terms in (weights, weights * labels.take(order))
    )
    return sorted_bins.take(group_starts, axis=0), label_sums / weight_sums, weight_sums


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless dtype to reduce the data read on every pass."""
    with np.errstate(invalid="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.uint8, np.int16, np.int32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _make_tree_router(
    levels: Sequence[TreeLevel],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping binned examples to leaf slots. Indexed across all levels, node n has child slots 2n and 2n + 1."""
    tree = _concat_levels(levels)
    goes_right = np.unpackbits(np.pad(tree.right_bins, ((0, 1), (0, 0))), axis=1)
    # An internal child points to its node. A leaf loops back to itself via a sentinel node that always routes left.
    is_internal = tree.open_sides.ravel()
    is_internal[-levels[-1].means.size :] = False
    node = np.where(is_internal, np.cumsum(is_internal), len(tree.features))
    left_slot = np.where(is_internal, 2 * node, np.arange(len(node)))
    feature = np.append(tree.features, 0)[node]
    bit_offset = node * goes_right.shape[1]

    def find_leaves(bins: np.ndarray) -> np.ndarray:
        slot = goes_right.take(bins[:, tree.features[0]]).astype(int)
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        for _ in levels[1:]:
            slot = left_slot.take(slot) + goes_right.take(
                bit_offset.take(slot) + bins.take(row_offsets + feature.take(slot))
            )
        return slot

    return find_leaves


def _make_node_finder(
    levels: Sequence[TreeLevel],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping binned examples to next-level nodes. Examples already at a leaf get the index after the last."""
    if not levels:
        return lambda bins: np.zeros(len(bins), int)
    earlier_slots = np.zeros(sum(level.means.size for level in levels[:-1]), bool)
    find_leaves = _make_tree_router(levels)
    node_by_slot = _child_node_indices(np.append(earlier_slots, levels[-1].open_sides))
    return lambda bins: node_by_slot.take(find_leaves(bins))


def _child_node_indices(is_splittable: np.ndarray) -> np.ndarray:
    return np.where(is_splittable, is_splittable.cumsum() - 1, is_splittable.sum())


def _compute_bin_stats(
    trials: Sequence[Trial],
    trees: Broadcast,
    partition: int,
    blocks: Iterable[_ExampleBlock],
) -> Iterator:
    """Yield the weight, sum and sum of squares of each feature's non-empty bins, keyed by trial and node group."""
    for trial_idx, trial_blocks in groupby(blocks, attrgetter("trial")):
        if trial_idx not in trees.value:
            continue
        feature_stats = []
        for weights, moments in _build_histograms(
            trees.value[trial_idx], trials[trial_idx].bin_counts, trial_blocks
        ):
            flat_indices = np.flatnonzero(weights > 0)
            group_starts = np.arange(0, len(weights), NODES_PER_GROUP)
            group_offsets = flat_indices.searchsorted(
                group_starts[1:] * weights.shape[1]
            )
            moments = moments.take(flat_indices)
            sums = np.array([weights.take(flat_indices), moments.real, moments.imag])
            feature_stats.append(
                zip(
                    np.split(flat_indices, group_offsets),
                    np.split(sums, group_offsets, axis=1),
                )
            )
        for group_idx, group_stats in enumerate(zip(*feature_stats)):
            yield (trial_idx, group_idx * NODES_PER_GROUP), (partition, group_stats)


def _build_histograms(
    levels: Sequence[TreeLevel],
    bin_counts: Sequence[int],
    blocks: Iterable[_ExampleBlock],
) -> list[tuple]:
    """Sum each feature's weights and residual moments by node and bin. Moments are complex: real = sum, imag = sum of squares."""
    num_nodes = int(levels[-1].open_sides.sum()) if levels else 1
    find_nodes = _make_node_finder(levels)
    histograms = [
        (
            np.zeros((num_nodes + 1, num_bins)),
            np.zeros((num_nodes + 1, num_bins), complex),
        )
        for num_bins in bin_counts
    ]
    for block in blocks:
        nodes = find_nodes(block.bins)
        targets = block.targets
        weights = block.weights.astype(float)
        moments = np.empty(len(nodes), complex)
        moments.real = weights * targets
        moments.imag = moments.real * targets
        for bins, num_bins, (weight_sums, moment_sums) in zip(
            block.bins.T, bin_counts, histograms
        ):
            flat_indices = nodes * num_bins + bins
            np.add.at(weight_sums.ravel(), flat_indices, weights)
            np.add.at(moment_sums.ravel(), flat_indices, moments)
    return [
        (weight_sums[:-1], moment_sums[:-1]) for weight_sums, moment_sums in histograms
    ]


def _grow_next_level(
    trials: Sequence[Trial], trees: Broadcast, group: tuple
) -> tuple[tuple[int, int], TreeLevel]:
    """Merge the per-partition histograms of a node group and find its best splits."""
    (trial_idx, first_node), partition_stats = group
    trial = trials[trial_idx]
    levels = trees.value[trial_idx]
    histograms = _merge_histograms(partition_stats, first_node, trial.bin_counts)
    if levels:
        parent_level = levels[-1]
        group_slice = slice(first_node, first_node + NODES_PER_GROUP)
        mean = parent_level.means[parent_level.open_sides][group_slice]
        variance = parent_level.variances[parent_level.open_sides][group_slice]
    else:
        mean, variance = _mean_and_variance(histograms[0].cumsum(axis=2)[:, :1, -1])
    return (trial_idx, first_node), _find_best_splits(trial, histograms, mean, variance)


def _group_examples_by_node(
    trees: Broadcast, partition: int, blocks: Iterable[_ExampleBlock]
) -> Iterator:
    """Yield the examples' group-relative node indices, bins, targets and weights, keyed by trial and node group."""
    for trial_idx, trial_blocks in groupby(blocks, attrgetter("trial")):
        if trial_idx not in trees.value:
            continue
        find_nodes, bounds = _make_node_finder(trees.value[trial_idx]), _group_bounds(
            trees.value[trial_idx][-1]
        )
        routed_blocks = (
            (
                _downcast(find_nodes(block.bins)),
                block.bins,
                block.targets,
                block.weights,
            )
            for block in trial_blocks
        )
        nodes, *arrays = map(np.concatenate, zip(*routed_blocks))
        order = nodes.argsort(kind="stable")
        for first_node, row_indices in zip(
            bounds[:-1], np.split(order, nodes.take(order).searchsorted(bounds[1:]))
        ):
            if len(row_indices):
                examples = [
                    nodes.take(row_indices) - first_node,
                    *(array.take(row_indices, axis=0) for array in arrays),
                ]
                yield (trial_idx, first_node), (partition, examples)


def _grow_subtrees(
    trials: Sequence[Trial], trees: Broadcast, group: tuple
) -> tuple[tuple[int, int], list[TreeLevel]]:
    """Grow all remaining levels of a node group locally from its examples."""
    (trial_idx, first_node), partition_examples = group
    trial = trials[trial_idx]
    upper_levels = trees.value[trial_idx]
    levels = []
    nodes, bins, targets, weights = map(
        np.concatenate, zip(*_sort_by_partition(partition_examples))
    )
    nodes, bins, weights, row_indices = (
        nodes.astype(int),
        bins.T.copy(),
        weights.astype(float),
        np.arange(len(nodes)),
    )
    terms = weights, weights * targets, weights * targets * targets
    parent_level = upper_levels[-1]
    group_slice = slice(first_node, first_node + nodes.max() + 1)
    mean, variance = (
        parent_level.means[parent_level.open_sides][group_slice],
        parent_level.variances[parent_level.open_sides][group_slice],
    )
    while True:
        num_nodes = len(mean)
        histograms = [
            _accumulate_bin_totals(
                nodes * num_bins + feature_bins, terms, num_nodes + 1, num_bins
            )
            for feature_bins, num_bins in zip(bins, trial.bin_counts)
        ]
        chunks = (
            slice(start, start + NODES_PER_GROUP)
            for start in range(0, num_nodes, NODES_PER_GROUP)
        )
        level = _concat_levels(
            _find_best_splits(
                trial,
                [sums[:, chunk] for sums in histograms],
                mean[chunk],
                variance[chunk],
            )
            for chunk in chunks
        )
        levels.append(level)
        mean, variance = (
            level.means[level.open_sides],
            level.variances[level.open_sides],
        )
        if len(upper_levels) + len(levels) == trial.max_depth or not len(mean):
            return (trial_idx, first_node), levels
        # A trailing sentinel node holds the examples that have already reached a leaf.
        goes_right = np.unpackbits(np.pad(level.right_bins, ((0, 1), (0, 0))), axis=1)
        child_nodes = _child_node_indices(
            np.append(level.open_sides, [False, False])
        ).reshape(-1, 2)
        split_feature_bins = bins.take(
            np.append(level.features * len(row_indices), 0).take(nodes) + row_indices
        )
        nodes = np.where(goes_right, child_nodes[:, 1:], child_nodes[:, :1]).take(
            nodes * goes_right.shape[1] + split_feature_bins
        )


def _find_best_splits(
    trial: Trial,
    histograms: Sequence[np.ndarray],
    mean: np.ndarray,
    variance: np.ndarray,
) -> TreeLevel:
    """Find the split with the largest variance reduction for each node. Ties go to the first feature and bin."""
    num_nodes = len(mean)
    best_gains = np.zeros(num_nodes)
    features = np.zeros(num_nodes, int)
    means = np.column_stack([mean, mean])
    variances = np.zeros((num_nodes, 2))
    weights = np.zeros((num_nodes, 2))
    goes_right = np.zeros((num_nodes, max(trial.bin_counts)), bool)
    for feature_idx, sums in enumerate(histograms if trial.max_depth else ()):
        sums, num_bins = sums[:, :num_nodes], sums.shape[2]
        order = np.broadcast_to(np.arange(num_bins), (num_nodes, num_bins))
        if feature_idx >= len(trial.edges):
            # Sort categories by mean target before splitting. Categories absent from the node sort last.
            order = _mean_and_variance(sums)[0].argsort(kind="stable")
            nonempty_bins = np.arange(np.count_nonzero(sums[0], axis=1).max())
            sums = np.take_along_axis(sums, order[None, :, nonempty_bins], axis=2)
        else:
            nonempty_bins = np.flatnonzero(sums[0].any(axis=0))
            sums = sums.take(nonempty_bins, axis=2)
        left = sums.cumsum(axis=2)
        right = left[:, :, -1:] - left
        node_weight = left[0, :, -1:]
        left_variance = _mean_and_variance(left)[1]
        right_variance = _mean_and_variance(right)[1]
        with np.errstate(invalid="ignore"):
            gains = (
                variance[:, None]
                - left[0] / node_weight * left_variance
                - right[0] / node_weight * right_variance
            )
        gains[(left[0] == 0) | (right[0] == 0)] = 0
        improved_nodes = np.flatnonzero(gains.max(axis=1) > best_gains)
        split_idx = gains[improved_nodes].argmax(axis=1)
        best_gains[improved_nodes], features[improved_nodes] = (
            gains[improved_nodes, split_idx],
            feature_idx,
        )
        goes_right[improved_nodes[:, None], order[improved_nodes]] = (
            np.arange(num_bins) > nonempty_bins[split_idx, None]
        )
        child_sums = np.stack(
            [left[:, improved_nodes, split_idx], right[:, improved_nodes, split_idx]],
            axis=2,
        )
        weights[improved_nodes], (means[improved_nodes], variances[improved_nodes]) = (
            child_sums[0],
            _mean_and_variance(child_sums),
        )
    return TreeLevel(
        features, np.packbits(goes_right, axis=1), means, variances, weights
    )


def _merge_histograms(
    partition_stats: Iterable[tuple], first: int, bin_counts: Sequence[int]
) -> list[np.ndarray]:
    """Merge per-partition statistics into each feature's weight, sum and sum of squares by node and bin."""
    histograms = []
    for num_bins, feature_stats in zip(
        bin_counts, zip(*_sort_by_partition(partition_stats))
    ):
        flat_indices, terms = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*feature_stats)
        )
        histograms.append(
            _accumulate_bin_totals(
                flat_indices - first * num_bins, terms, NODES_PER_GROUP, num_bins
            )
        )
    return histograms


def _sort_by_partition(partition_results: Iterable[tuple]) -> list:
    """Return the results in partition order, so that floating-point summation is deterministic."""
    return [result for _, result in sorted(partition_results, key=itemgetter(0))]


def _accumulate_bin_totals(
    flat_indices: np.ndarray, terms: Iterable[np.ndarray], count: int, width: int
) -> np.ndarray:
    return np.reshape(
        [np.bincount(flat_indices, term, count * width) for term in terms],
        (3, count, width),
    )


def _mean_and_variance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weighted mean and variance from the weight, sum and sum of squares."""
    weight, total, sum_of_squares = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        return total / weight, (sum_of_squares - total * total / weight) / weight


def _update_predictions(
    trees: Broadcast, blocks: Iterable[_ExampleBlock]
) -> Iterator[_ExampleBlock]:
    for trial_idx, trial_blocks in groupby(blocks, attrgetter("trial")):
        levels = trees.value[trial_idx]
        find_leaves = _make_tree_router(levels)
        means = np.concatenate([level.means for level in levels])
        for block in trial_blocks:
            leaf_values = means.take(find_leaves(block.bins))
            yield replace(
                block,
                predicted=(
                    leaf_values
                    if block.predicted is None
                    else block.predicted + leaf_values * STEP_SIZE
                ),
            )


def _absolute_error(block: _ExampleBlock) -> tuple[int, np.ndarray]:
    return block.trial, np.array(
        [
            np.sum(np.abs(block.predicted - block.labels) * block.weights),
            block.weights.sum(),
        ]
    )
