"""SentencePiece encoding and decoding, with sampling of multiple distinct segmentations per text.

Sampling without replacement uses the Gumbel-top-k trick (Kool, van Hoof and Welling, 2019): add Gumbel
noise to each segmentation's log probability and take the k largest. An A* search finds these without
enumerating the rest, scoring each set of paths by its maximum perturbed value, sampled top-down. The
best path in a set is then an ordinary random path, which the lattice samples for a whole batch at once.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.functions.frames import named
from loadbay.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from loadbay.llm.batches import document_text, map_text_batches
from loadbay.llm.lattice import Lattice, Vocabulary
from loadbay.shared import ship_library

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, lossless boolean"


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int,
    alpha: float = 1.0,
    seed: int = 0,
    key_column: str = "doc_id",
) -> DataFrame:
    """Return up to `samples` rows per document, each with a distinct segmentation of the full text.

    The columns are the key, `sample` (0-based, in sampling order), `ids`, `log_probability`,
    `log_inclusion` and `lossless`. `log_inclusion` is the log inclusion probability; weighting by
    the inverse of that probability makes sums over the samples unbiased. `lossless` indicates whether
    the ids decode to exactly the original text, which the model's normalization may prevent.

    Sampling depends only on the key, seed and text, so retries and duplicate rows give the same
    results. Null keys are allowed. A text with fewer than `samples` segmentations returns all of them,
    each with inclusion probability 1. A null or empty text has one segmentation, with no ids.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        Vocabulary(model_path, alpha)
    )
    row_seed = F.xxhash64(named(key_column), F.lit(seed).cast("long"))
    seeded_df = documents.select(
        named(key_column).alias("key"),
        document_text().alias("text"),
        row_seed.alias("seed"),
    )
    schema = StructType([seeded_df.schema["key"], *StructType.fromDDL(_SAMPLES_SCHEMA)])
    sampled_df = map_text_batches(
        seeded_df, lambda batch: _sample_batch(vocabulary.value, batch, samples), schema
    )
    return sampled_df.withColumnRenamed("key", key_column)


def decode(df: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a `text` column.

    The text is null if the list is null or contains a null or out-of-vocabulary id. Invalid UTF-8
    bytes become the Unicode replacement character.
    """
    ship_library(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(model_path))

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.value.decode(id_lists)

    return df.withColumn(
        "text", F.make_valid_utf8(decode_ids(named(ids_column)).cast("string"))
    )


class _Path(NamedTuple):
    edges: np.ndarray
    # costs[i] is the negative log probability of the first i edges.
    costs: np.ndarray


class _DeviationRange(NamedTuple):
    """The set of paths that deviate from a previously found path at a position in [`first`, `stop`)."""

    earlier: _Path
    first: int
    stop: int


class _UnexploredPrefix(NamedTuple):
    """The set of paths that start with these edges, none of which has been found yet."""

    edges: np.ndarray


class _PerturbedSearch:
    """Enumerates the lattice paths of one text in descending order of perturbed log probability."""

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice = lattice
        self.random = random.Random(seed)
        self.arrivals = count()
        self.frontier: list[tuple[float, int, _DeviationRange | _UnexploredPrefix]] = []
        self._queue(_UnexploredPrefix(np.empty(0, np.int64)), self._gumbel(0.0))

    @property
    def threshold(self) -> float:
        """The perturbed log probability of the best remaining path."""
        return -self.frontier[0][0] if self.frontier else -math.inf

    def next_path(
        self, sampled_edges: np.ndarray, segment_offsets: np.ndarray
    ) -> _Path | None:
        """Return the next best path, or None if no paths remain.

        `sampled_edges` must contain a random path through the text, independent of all previous ones.
        """
        while self.frontier:
            neg_score, _, path_set = heapq.heappop(self.frontier)
            if isinstance(path_set, _DeviationRange):
                self._expand(path_set, -neg_score)
                continue
            segments_started = np.count_nonzero(
                self.lattice.is_joint[self.lattice.starts[path_set.edges]]
            )
            prefix_parts = (
                [path_set.edges[:-1], self._to_joint(path_set.edges[-1])]
                if segments_started
                else []
            )
            edges = np.concatenate(
                [
                    *prefix_parts,
                    sampled_edges[
                        segment_offsets[segments_started] : segment_offsets[-1]
                    ],
                ]
            )
            path = _Path(
                edges, np.cumsum(np.append(0.0, -self.lattice.log_probabilities[edges]))
            )
            self._offer_departures(
                path, len(path_set.edges), len(edges), below=-neg_score
            )
            return path
        return None

    def _expand(self, deviations: _DeviationRange, max_score: float) -> None:
        """Split a path set at the point where its best path deviates, sampled by probability mass.

        The subset containing the best path keeps `max_score`, and the others score lower.
        """
        lattice, (parent_path, start, stop) = self.lattice, deviations
        low = parent_path.costs[start]
        high = parent_path.costs[stop]
        cost = low - math.log1p(self.random.random() * math.expm1(low - high))
        position = (
            int(
                np.searchsorted(
                    parent_path.costs, min(cost, math.nextafter(high, 0)), side="right"
                )
            )
            - 1
        )
        self._offer_departures(parent_path, start, position, below=max_score)
        self._offer_departures(parent_path, position + 1, stop, below=max_score)

        node = lattice.starts[parent_path.edges[position]]
        alternative_edges = [
            edge
            for edge in lattice.edges_from(node)
            if edge != parent_path.edges[position]
        ]
        best_edge = self._choice(alternative_edges)
        for edge in alternative_edges:
            log_mass = lattice.log_probabilities[edge] - parent_path.costs[position]
            score = (
                max_score
                if edge == best_edge
                else self._gumbel(log_mass, below=max_score)
            )
            self._queue(
                _UnexploredPrefix(np.append(parent_path.edges[:position], edge)), score
            )

    def _offer_departures(
        self, parent_path: _Path, start: int, stop: int, below: float
    ) -> None:
        if deviation_probability := -math.expm1(
            parent_path.costs[start] - parent_path.costs[stop]
        ):
            log_mass = math.log(deviation_probability) - parent_path.costs[start]
            self._queue(
                _DeviationRange(parent_path, start, stop), self._gumbel(log_mass, below)
            )

    def _queue(
        self, path_set: _DeviationRange | _UnexploredPrefix, score: float
    ) -> None:
        heapq.heappush(self.frontier, (-score, next(self.arrivals), path_set))

    def _to_joint(self, edge: int) -> list[int]:
        """Return `edge` followed by randomly sampled edges up to the end of its segment."""
        edges = [edge]
        while not self.lattice.is_joint[node := self.lattice.ends[edges[-1]]]:
            edges.append(self._choice(self.lattice.edges_from(node)))
        return edges

    def _choice(self, edges: Iterable[int]) -> int:
        return max(
            edges, key=lambda edge: self._gumbel(self.lattice.log_probabilities[edge])
        )

    def _gumbel(self, location: float, below: float = math.inf) -> float:
        """Sample from a truncated Gumbel distribution with upper bound `below`."""
        untruncated = float(location) - math.log(
            self.random.expovariate() or math.ulp(0.0)
        )
        return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))


def _sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int
) -> pa.RecordBatch:
    lattice, seeds = Lattice(vocabulary, batch["text"]), splitmix64(
        batch["seed"].to_numpy()
    )
    searches = [_PerturbedSearch(lattice, seed) for seed in seeds.tolist()]
    samples_by_row = [[] for _ in searches]
    for _ in range(samples):
        seeds = splitmix64(seeds)
        edges, offsets = lattice.draw(seeds)
        for row, search in enumerate(searches):
            bounds = offsets[
                lattice.segment_offsets[row] : lattice.segment_offsets[row + 1] + 1
            ]
            if path := search.next_path(edges, bounds):
                samples_by_row[row].append(
                    (lattice.pieces[path.edges], 0.0 - float(path.costs[-1]))
                )

    sample_counts = np.array(list(map(len, samples_by_row)))
    row_indices = np.repeat(np.arange(len(samples_by_row)), sample_counts)
    pieces, log_probabilities = zip(
        *(sample for row_samples in samples_by_row for sample in row_samples)
    )
    token_ids = to_list_array(
        np.concatenate(pieces), lengths_to_offsets(list(map(len, pieces)))
    )
    margins = (
        np.array(log_probabilities)
        - np.array([search.threshold for search in searches])[row_indices]
    )
    # The inclusion probability is 1 - exp(-exp(margin)), which approaches exp(margin) for very negative margins.
    log_inclusion = np.where(
        margins < -40, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -40, 40))))
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "sample": concat_ranges(0, sample_counts).astype(np.int32),
            "ids": token_ids,
            "log_probability": np.array(log_probabilities),
            "log_inclusion": log_inclusion,
            "lossless": pc.equal(
                vocabulary.decode(token_ids),
                batch["text"].cast(pa.binary()).take(row_indices),
            ),
        }
    )
