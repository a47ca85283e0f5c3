"""A lattice of all SentencePiece segmentations of a batch of texts, with their probabilities."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loadbay.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    hash_to_unit_interval,
)

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary:
    """A model's pieces as UTF-8 bytes with regular spaces, and their log weights.

    Unigram scores are log probabilities. BPE scores are merge ranks, which are converted to probabilities
    using Zipf's law. Probabilities are raised to the power `alpha`; lower values give more diverse samples.
    """

    def __init__(self, model_path: str, alpha: float = 1.0):
        self.processor = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        model = self.processor
        ids = range(len(self.processor))
        self.surfaces = pa.array(map(self._surface, ids), pa.binary())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ordinary = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(self.ordinary))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.weights = np.full(len(ids), alpha * scores.min())
        self.weights[self.ordinary] = alpha * scores
        # Out-of-vocabulary text falls back to byte pieces or, if the model has none, one unknown token per character.
        self.fallback_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        utf8_lengths = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
        )
        self.fallback_lengths = np.where(
            self.fallback_ids == model.unk_id(), utf8_lengths, 1
        )
        self.adds_blank = model.normalize("a").startswith(SPACE_MARK)

    def normalized(self, texts: pa.Array) -> pa.Array:
        normalized_texts = map(self.processor.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized_texts], pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Return null for a list that is null or has a null or out-of-range id."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))),
            ids,
            None,
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = pc.binary_join(
            to_list_array(self.surfaces.take(valid_ids), lengths_to_offsets(lengths)),
            b"",
        )
        if self.adds_blank:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of each match with `end <= limits[start]`, sorted by start, longest first."""
        transitions, piece_by_transition = self._trie
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        match_batches = []
        has_match = np.zeros(len(data), bool)
        while len(starts):
            ends = starts + len(match_batches) + 1
            transition_ids = transitions.get_indexer(nodes << 8 | data[ends - 1])
            piece_ids = piece_by_transition[transition_ids]
            matched = np.flatnonzero(piece_ids >= 0)
            match_batches.append((starts[matched], ends[matched], piece_ids[matched]))
            has_match[starts[matched]] = True
            active = np.flatnonzero((transition_ids >= 0) & (ends < limits[starts]))
            starts = starts[active]
            nodes = transition_ids[active] + 1
        unmatched = np.flatnonzero(~has_match)
        match_batches.append(
            (
                unmatched,
                unmatched + self.fallback_lengths[data[unmatched]],
                self.fallback_ids[data[unmatched]],
            )
        )
        starts, ends, piece_ids = map(np.concatenate, zip(*reversed(match_batches)))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], piece_ids[order].astype(np.int32)

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build the trie, returning its transitions and the piece id that each one completes.

        Transition i, keyed by node and byte, leads to node i + 1. The last piece id is a sentinel for
        index -1, which means there is no transition.
        """
        transitions, piece_by_node = {}, {}
        for piece_id in self.ordinary:
            node = 0
            for byte in self.surfaces[piece_id].as_py():
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_by_node[node] = piece_id
        return pd.Index(list(transitions)), np.array(
            [piece_by_node.get(node, -1) for node in range(1, len(transitions) + 2)]
        )

    def _surface(self, piece_id: int) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes.fromhex(self.processor.id_to_piece(piece_id)[3:5])
        if self.processor.is_control(piece_id) or self.processor.is_unknown(piece_id):
            return self.processor.decode([piece_id]).encode()
        return self.processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()


class Lattice:
    """The segmentations of a batch of texts, stored once per distinct word. Pieces never cross word boundaries.

    Nodes are byte offsets in the words, and edges are pieces. A segment lies between two boundary nodes,
    which every path passes through, so a text is a sequence of segments with independent paths. An edge's
    probability is the probability that a complete path includes it, given that the path reaches its start.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        data, text_offsets = flatten_bytes(vocabulary.normalized(texts))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_starts).dictionary_encode()
        data, word_offsets = flatten_bytes(words.dictionary)

        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        self.starts, self.ends, self.pieces = vocabulary.matches(data, word_ends)
        self.first_edge = lengths_to_offsets(np.bincount(self.starts))
        max_ends = np.maximum.accumulate(self.ends[self.first_edge[:-1]])
        self.is_joint = np.append(True, max_ends == np.arange(1, len(data) + 1))
        boundaries = np.flatnonzero(self.is_joint)
        self.log_probabilities = self._conditioned(
            vocabulary.weights[self.pieces], boundaries
        )
        self._probabilities = np.exp(self.log_probabilities)
        self._probabilities[self.first_edge[1:] - 1] = np.inf

        first_boundary = np.searchsorted(boundaries, word_offsets)
        word_ids = words.indices.to_numpy()
        segments_per_word = np.diff(first_boundary)[word_ids]
        # The start node of every segment in every text, and each text's offset into that array.
        self.segments = boundaries[
            concat_ranges(first_boundary[word_ids], segments_per_word)
        ]
        self.segment_offsets = lengths_to_offsets(segments_per_word)[
            np.searchsorted(word_starts, text_offsets)
        ]

    def edges_from(self, node: int) -> range:
        return range(self.first_edge[node], self.first_edge[node + 1])

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, determined only by its seed. Return the edges and each segment's offset."""
        counts = np.diff(self.segment_offsets)
        rng_state = np.repeat(seeds, counts) ^ concat_ranges(0, counts).view(np.uint64)
        active_segments = np.arange(len(self.segments))
        nodes = self.segments
        steps = []
        lengths = np.zeros(len(self.segments), np.int64)
        while len(active_segments):
            rng_state = splitmix64(rng_state)
            edges = self.first_edge[nodes]
            residual = hash_to_unit_interval(rng_state) - self._probabilities[edges]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= self._probabilities[edges[pending]]
                pending = pending[residual[pending] >= 0]
            steps.append((active_segments, edges))
            lengths[active_segments], nodes = len(steps), self.ends[edges]
            unfinished = np.flatnonzero(~self.is_joint[nodes])
            active_segments = active_segments[unfinished]
            nodes = nodes[unfinished]
            rng_state = rng_state[unfinished]
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int32)
        for step, (segments, edges) in enumerate(steps):
            path[offsets[segments] + step] = edges
        return path, offsets

    def _conditioned(self, weights: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Compute conditional edge log probabilities with the backward algorithm.

        Vectorized over all nodes at the same distance from the end of their segment.
        """
        distances = np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(
            boundaries[-1]
        )
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        degrees = np.diff(self.first_edge)
        backward_scores = np.zeros(len(self.is_joint))
        log_probs = np.empty(len(weights))
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(distances)[1:]).tolist()
        ):
            nodes = order[start:end]
            counts = degrees[nodes]
            edges = concat_ranges(self.first_edge[nodes], counts)
            offsets = lengths_to_offsets(counts)[:-1]
            scores = weights[edges] + backward_scores[self.ends[edges]]
            max_scores = np.maximum.reduceat(scores, offsets)
            log_sums = max_scores + np.log(
                np.add.reduceat(np.exp(scores - np.repeat(max_scores, counts)), offsets)
            )
            log_probs[edges] = scores - np.repeat(log_sums, counts)
            backward_scores[nodes] = np.where(self.is_joint[nodes], 0.0, log_sums)
        return log_probs
