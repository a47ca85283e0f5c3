"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.arrays import to_list_array, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each call scans the whole word cache once, so pass this much text per call to amortize the cost.
SLICE_BYTES = 3 * 2**20
REMEMBERED_BYTES = 48 * 2**20

_TEXTS_PER_CALL = 512
_PROBE_TEXT = " It's  a\tprobe,\n\nÉtÉ 2021 (x)\r\nend. "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """A tokenizer that can be broadcast, so executors do not need the tokenizer file.

    If the tokenizer drops whitespace and uses an end-of-word suffix, texts can be encoded word by
    word. Each worker then caches the token ids of the words it has seen, which is many times faster.
    """

    def __init__(self, path: str, special_tokens_as_text: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.special_tokens_as_text = special_tokens_as_text
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, eod_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `eod_id` appended to each text, and the per-text offsets."""
        if self._works_by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            token_ids = self._ids_of_words(words.flatten())
            offsets = token_ids.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            token_ids = self._ids_of(texts)
            offsets = token_ids.offsets.to_numpy()
        return np.insert(
            token_ids.flatten().to_numpy(), offsets[1:], eod_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_tokens_as_text
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        full_text_ids, per_word_ids = (
            self._ids_of(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and full_text_ids == per_word_ids
        )

    def _ids_of(self, texts: pa.Array) -> pa.ListArray:
        chunks, lengths = [np.empty(0, np.uint32)], []
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            token_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(np.fromiter(chain.from_iterable(token_ids), np.uint32))
            lengths += map(len, token_ids)
        return to_list_array(np.concatenate(chunks), lengths_to_offsets(lengths))

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        self._word_ids = pa.concat_arrays([self._word_ids, self._ids_of(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices[encoded.indices.to_numpy()])
