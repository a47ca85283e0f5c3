"""Vectorized word splitting and hashing on Arrow buffers, without creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from loadbay.llm.arrays import (
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)


class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_offsets = flatten_bytes(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        chunk_starts = np.repeat(self.starts, chunk_counts) + chunk_offsets
        excess_bytes = np.maximum(
            chunk_starts + 8 - np.repeat(self.ends, chunk_counts), 0
        )
        chunks = uint64_view[chunk_starts] << (8 * excess_bytes).view(np.uint64)
        return np.add.reduceat(
            splitmix64(chunks ^ splitmix64(chunk_offsets + excess_bytes)),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of `shingle_size` words, and the per-text offsets.

        A non-empty text with fewer words yields a single shingle.
        """
        text_starts = self.offsets[:-1] + (shingle_size - 1) * np.arange(
            len(self.counts)
        )
        padded_hashes = np.zeros(
            len(self.starts) + (shingle_size - 1) * len(self.counts), np.uint64
        )
        padded_hashes[concat_ranges(text_starts, self.counts)] = self.hashes
        shingle_counts = np.maximum(self.counts - shingle_size + 1, self.counts > 0)
        shingle_starts = concat_ranges(text_starts, shingle_counts)
        shingle_hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(shingle_size):
            shingle_hashes = splitmix64(
                shingle_hashes ^ padded_hashes[shingle_starts + i]
            )
        return shingle_hashes, lengths_to_offsets(shingle_counts)
