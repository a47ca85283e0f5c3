"""Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018) over sets of word shingles.

Each set is represented by a signature of MinHash tokens. A bucket samples 1/threshold token positions
on average and partitions its sets by the token at each one. In expectation, two sets at the threshold
therefore collide on one path, while less similar sets quickly diverge on all paths.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadbay.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    hash_to_unit_interval,
)
from loadbay.llm.components import label_components
from loadbay.llm.words import WordSpans

TOKENS = 128
BRUTE_FORCE_SETS = 64
SKETCH_SCHEMA = "digest binary, size long, tokens binary, buckets array<bigint>"

# Recursion limits: the maximum expected number of paths per set in one run, and the maximum depth.
_MOST_PATHS, _MOST_DEPTH = 5, 12
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class ChosenPaths:
    """Generates candidate pairs for a set similarity join.

    `recall` is the minimum probability of finding a pair at the threshold; it is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "the threshold has to be in (0, 1], the recall in (0, 1), and a shingle needs a word"
            )

    @cached_property
    def depth(self) -> int:
        return max(
            depth
            for depth in range(1, _MOST_DEPTH + 1)
            if self.threshold ** (1 - depth) <= _MOST_PATHS
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), (1 - self.recall) / 10, side="right"
            )
        )

    @cached_property
    def runs(self) -> int:
        """The minimum number of runs needed to reach the target recall for a pair at the threshold."""
        match_rate = np.arange(TOKENS + 1) / TOKENS
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_collision = np.ones(TOKENS + 1)
        for _ in range(self.depth - 1):
            p_collision = 1 - (1 - match_rate * p_collision) ** min_branches * (
                1 - p_extra_branch * match_rate * p_collision
            )
        for runs in range(1, TOKENS + 1):
            p_found = (
                1 - (1 - match_rate * p_collision) ** runs
            ) * self._agreement_chances
            if p_found[self.least_agreement :].sum() >= self.recall:
                return runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
        )

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct lowercase shingles as sorted 64-bit hashes."""
        hashes, offsets = WordSpans(pc.utf8_lower(texts)).shingles(self.shingle_words)
        sorted_hashes = (
            np.sort(hashes[start:stop]) for start, stop in pairwise(offsets.tolist())
        )
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_hashes
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set digest and size, 16-bit MinHash tokens, and root bucket for each run."""
        sets = self.shingle_sets(texts)
        multipliers = splitmix64(
            splitmix64(np.arange(TOKENS)) + np.uint64(self.seed)
        ) | np.uint64(1)
        signatures = np.full((len(sets), TOKENS), 2**64 - 1, np.uint64)
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_STEP, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        tokens = splitmix64(signatures)
        row_bounds = np.arange(len(sets) + 1)
        fields = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": pa.array(map(len, sets), pa.int64()),
            "tokens": to_binary_array(
                tokens.astype("<u2").ravel(), row_bounds * TOKENS
            ),
            "buckets": to_list_array(
                tokens[:, : self.runs].ravel().view(np.int64), row_bounds * self.runs
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def candidate_edges(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Recursively split complete root buckets and link each candidate to the smallest node ID in its component.

        Sets in small buckets are compared pairwise on their tokens. Sets that are still in a large
        bucket at the maximum depth are all treated as candidates.
        """
        tokens = _get_token_matrix(members)
        nodes = members["node"].to_numpy()
        rows, buckets, pairs = np.arange(len(nodes)), members["bucket"].to_numpy(), []
        for depth in range(1, self.depth + 1):
            if depth > 1:
                rows, buckets = self._split(rows, buckets, tokens)
            order = np.argsort(buckets, kind="stable")
            rows, buckets = rows[order], buckets[order]
            sizes = np.unique_counts(buckets).counts
            in_small_bucket = np.repeat(sizes, sizes) <= BRUTE_FORCE_SETS
            pairs += self._agreeing(
                rows[in_small_bucket], buckets[in_small_bucket], tokens
            )
            rows = rows[~in_small_bucket]
            buckets = buckets[~in_small_bucket]
        pairs.append((rows, rows[np.searchsorted(buckets, buckets)]))

        unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
        labels = label_components(
            len(unique_nodes),
            *(node_indices[np.concatenate(side)] for side in zip(*pairs)),
        )
        has_parent = labels != np.arange(len(unique_nodes))
        return pa.record_batch(
            {
                "node": unique_nodes[has_parent],
                "parent": unique_nodes[labels[has_parent]],
            }
        )

    def deepest_buckets(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Return each member's buckets at the maximum depth. The batch does not need to contain complete buckets."""
        tokens = _get_token_matrix(members)
        rows = np.arange(len(members))
        buckets = members["bucket"].to_numpy()
        for _ in range(self.depth - 1):
            rows, buckets = self._split(rows, buckets, tokens)
        return pa.record_batch({"node": members["node"].take(rows), "bucket": buckets})

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """The binomial distribution of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n)
                for n in range(TOKENS + 1)
            ]
        )

    def _split(
        self, rows: np.ndarray, buckets: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets by one level. The bucket hash seeds the sampling, so all members use the same token positions."""
        hashes = buckets
        child_rows = []
        child_buckets = []
        for branch in range(math.ceil(1 / self.threshold)):
            hashes = splitmix64(hashes)
            sampled = hash_to_unit_interval(hashes) < 1 / self.threshold - branch
            child_rows.append(rows[sampled])
            child_buckets.append(
                splitmix64(
                    splitmix64(~hashes[sampled])
                    + tokens[rows[sampled], hashes[sampled] % TOKENS]
                )
            )
        return np.concatenate(child_rows), np.concatenate(child_buckets).view(np.int64)

    def _agreeing(
        self, rows: np.ndarray, buckets: np.ndarray, tokens: np.ndarray
    ) -> list[tuple]:
        """Return the candidate pairs within sorted buckets by comparing rows at increasing offsets."""
        pairs, positions = [], np.arange(len(rows))
        for offset in range(1, BRUTE_FORCE_SETS):
            positions = positions[positions + offset < len(rows)]
            positions = positions[buckets[positions] == buckets[positions + offset]]
            left = rows[positions]
            right = rows[positions + offset]
            is_candidate = (
                np.count_nonzero(tokens[left] == tokens[right], axis=1)
                >= self.least_agreement
            )
            pairs.append((left[is_candidate], right[is_candidate]))
        return pairs


def jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact Jaccard similarities between the sets indexed by `left` and `right`. Not valid for self-pairs."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.unique_counts(shingles).counts
    # Build the incidence matrix of sets and shared shingles in blocks to bound memory use.
    set_indices = offsets_to_row_indices(lengths_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    columns = offsets_to_row_indices(offsets)
    block_width = max(2**22 // len(sets), 1)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(offsets) - 1, block_width):
        stop = min(start + block_width, len(offsets) - 1)
        block = np.zeros((len(sets), stop - start), np.float32)
        entries = slice(offsets[start], offsets[stop])
        block[set_indices[entries], columns[entries] - start] = 1
        intersection_sizes += block[left] @ block[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)


def _get_token_matrix(members: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(members["tokens"])[0].view("<u2").reshape(-1, TOKENS)
