"""Toxicity scoring by compression distance: a text window is suspect if a toxic dictionary compresses it better.

Labels apply to whole documents, but a toxic document is mostly non-toxic text with a few abusive words.
Dictionaries trained on whole documents would differ only by noise. Instead, one zstandard dictionary is
trained on the words that distinguish toxic texts, and another on the most similar words from non-toxic
texts. Both compressors include the non-toxic dictionary, so a non-toxic window compresses equally well.

The bytes saved per window are bucketed by threshold and mapped to weights calibrated on held-out texts.
A document is scored by its highest-weighted run of consecutive windows, however long the rest of it is.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import union_all
from loadbay.llm.arrays import splitmix64
from loadbay.llm.batches import document_text, make_text_udf
from loadbay.llm.labels import deduplicate_labels
from loadbay.shared import pinned

SAMPLE_DOCUMENTS_PER_CLASS = 3000
SAMPLE_BYTES_PER_CLASS = 6 * 2**20
WINDOW_WORDS = 8
DICTIONARY_BYTES = 128 * 2**10
SEGMENT_BYTES = 48
MIN_MATCH_LENGTH = 6
# Bucket boundaries for the bytes saved per window. Each bucket has its own weight.
THRESHOLDS = (1, 2, 3, 4, 6, 8)
CALIBRATION_FOLDS = 4

# A stem (word prefix) is discriminative if its fraction of toxic occurrences and its log-likelihood ratio exceed these minimums.
STEM_LENGTHS = range(3, 13)
MIN_TOXIC_FRACTION = 0.7
MIN_EVIDENCE = 9.0

# Two spaces let even short words reach the minimum match length.
_SEPARATOR = b"  "
# zstandard stores a block uncompressed unless it shrinks enough. This padding ensures that it does.
_TAIL_PADDING = b"\x01" * 24
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    def savings(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary for each window of each normalized text."""
        # Zero padding keeps non-toxic words at the same match offset, so they cost the same in both compressors.
        compress_nontoxic = _make_compressor(self.ordinary + bytes(len(self.toxic)))
        compress_toxic = _make_compressor(self.ordinary + self.toxic)

        def compute_savings(text: bytes) -> np.ndarray:
            windows = (
                _SEPARATOR.join((b"", *words, _TAIL_PADDING))
                for words in batched(text.split(), WINDOW_WORDS)
            )
            return np.array(
                [
                    len(compress_nontoxic(window)) - len(compress_toxic(window))
                    for window in windows
                ],
                np.int64,
            )

        return list(map(compute_savings, texts))


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    window_weights: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        documents_per_class: int = SAMPLE_DOCUMENTS_PER_CLASS,
        bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
    ) -> ToxicityModel:
        """Fit the model on a sample of whole labelled texts, capped per class by document count and bytes.

        `labels_df` has `doc_id` and `label` (1 for toxic). Duplicate texts, and rows with the same id,
        count as one example. Without toxic examples, every text gets a low score.
        """
        texts, is_toxic = _sample_labelled_texts(
            documents_df, labels_df, documents_per_class, bytes_per_class
        )
        occurrences = _WordOccurrences(texts, is_toxic)
        folds = np.arange(len(texts)) % CALIBRATION_FOLDS
        held_out_savings = {}
        for fold in range(CALIBRATION_FOLDS):
            held_out = np.flatnonzero(folds == fold).tolist()
            held_out_savings |= zip(
                held_out,
                occurrences.dictionaries(folds != fold).savings(
                    [texts[i] for i in held_out]
                ),
            )
        savings = [held_out_savings[i] for i in range(len(texts))]
        weights = _fit_window_weights(savings, is_toxic)
        return cls(
            occurrences.dictionaries(folds >= 0),
            weights,
            _fit_logistic_regression(_extract_features(savings, weights), is_toxic),
        )

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add a toxicity `score` column ranging from 0 to 1.

        Null and empty texts carry no evidence of toxicity. Identical texts get the same score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(
                self.dictionaries.savings(_normalize_texts(texts)), self.window_weights
            )
            return pa.array(_sigmoid((features * self.coefficients).sum(axis=1)))

        return documents_df.withColumn(
            "score",
            make_text_udf(documents_df.sparkSession, score_batch, "double")(
                document_text()
            ),
        )


class _WordOccurrences:
    """An index of word occurrences in the sample, used to train dictionaries on any subset of its texts."""

    def __init__(self, texts: list[bytes], is_toxic: np.ndarray):
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        self.words = [
            _SEPARATOR + word.encode() + _SEPARATOR
            for word in encoded.dictionary.to_pylist()
        ]
        terminated_words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
        self.stems = [
            pc.utf8_slice_codeunits(terminated_words, 0, n)
            .dictionary_encode()
            .indices.to_numpy()
            for n in STEM_LENGTHS
        ]
        self.word = encoded.indices.to_numpy().astype(np.int64)
        self.text = word_lists.value_parent_indices().to_numpy()
        self.toxic = is_toxic
        self.context = is_toxic[self.text].astype(np.uint64)
        for shift in (-1, 0, 1):
            self.context = splitmix64(self.context) ^ np.roll(self.word, shift).view(
                np.uint64
            )

    def dictionaries(self, text_mask: np.ndarray) -> CompressionDictionaries:
        toxic_counts, nontoxic_counts = (
            self._counts(text_mask & class_mask)
            for class_mask in (self.toxic, ~self.toxic)
        )
        is_toxic_word = self._have_toxic_stem(toxic_counts, nontoxic_counts) & (
            toxic_counts > nontoxic_counts
        )
        toxic_ngrams = {
            ngram
            for word_id in np.flatnonzero(is_toxic_word)
            for ngram in _byte_ngrams(self.words[word_id])
        }
        nontoxic_ids = np.flatnonzero((nontoxic_counts > 0) & ~is_toxic_word).tolist()
        similar_ids = [
            word_id
            for word_id in nontoxic_ids
            if not toxic_ngrams.isdisjoint(_byte_ngrams(self.words[word_id]))
        ]
        return CompressionDictionaries(
            self._trained(similar_ids, nontoxic_counts),
            self._trained(np.flatnonzero(is_toxic_word), toxic_counts),
        )

    def _counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's document frequency in the selected texts.

        Occurrences with the same neighbouring words count once, so near-duplicate texts also count once.
        """
        indices = np.flatnonzero(text_mask[self.text])
        indices = indices[np.unique(self.context[indices], return_index=True)[1]]
        indices = indices[
            np.unique(
                self.text[indices] * len(self.words) + self.word[indices],
                return_index=True,
            )[1]
        ]
        return np.bincount(self.word[indices], minlength=len(self.words))

    def _have_toxic_stem(
        self, toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
    ) -> np.ndarray:
        prior = (toxic_counts.sum() + 1) / (
            toxic_counts.sum() + nontoxic_counts.sum() + 2
        )
        has_toxic_stem = np.zeros(len(self.words), bool)
        for stem_ids in self.stems:
            toxic_freq = np.bincount(stem_ids, toxic_counts)
            nontoxic_freq = np.bincount(stem_ids, nontoxic_counts)
            toxic_rate = np.clip(
                toxic_freq / np.maximum(toxic_freq + nontoxic_freq, 1), 1e-9, 1 - 1e-9
            )
            llr = toxic_freq * np.log(toxic_rate / prior) + nontoxic_freq * np.log(
                (1 - toxic_rate) / (1 - prior)
            )
            has_toxic_stem |= (
                (toxic_rate > max(MIN_TOXIC_FRACTION, (3 + prior) / 4))
                & (llr > MIN_EVIDENCE)
            )[stem_ids]
        return has_toxic_stem

    def _trained(self, word_ids: Sequence[int], counts: np.ndarray) -> bytes:
        """Train a zstandard dictionary on the given words.

        A word gets one extra sample for each doubling of its count. Samples are padded so that the
        trainer splits on word boundaries. They are repeated because it needs a few dozen samples, and
        shuffled because it stops early after a run with no new content.
        """
        samples = [
            self.words[i].ljust(24, b"\0")
            for i in word_ids
            for _ in range(int(counts[i]).bit_length())
        ]
        if not samples:
            return b""
        samples *= 1 + math.ceil(32 / len(samples))
        random.Random(0).shuffle(samples)
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=6, split_point=1.0
        ).as_bytes()


def _sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_docs: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Return distinct labelled texts in a deterministic pseudorandom order, and a mask of the toxic ones."""
    with pinned(
        deduplicate_labels(labels_df).join(
            documents_df.select("doc_id").distinct(), "doc_id"
        )
    ) as matched_df:
        class_dfs = (
            matched_df.filter(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_docs)
            for label in (0, 1)
        )
        labelled_df = documents_df.select("doc_id", document_text().alias("text")).join(
            F.broadcast(union_all(class_dfs)), "doc_id"
        )
        deduped_df = labelled_df.groupBy("doc_id", "label").agg(
            F.max("text").alias("text")
        )
        with pinned(
            deduped_df.select(
                "label", "text", F.xxhash64("label", "text").alias("draw")
            )
        ) as candidates_df:
            remaining_bytes = [max_bytes, max_bytes]
            selected_hashes = []
            sizes = (
                candidates_df.select("draw", "label", F.octet_length("text"))
                .distinct()
                .collect()
            )
            for row_hash, label, size in sorted(sizes):
                if size <= remaining_bytes[label]:
                    remaining_bytes[label] -= size
                    selected_hashes.append(f"{row_hash}L")
            sample = (
                candidates_df.filter(
                    f"draw IN ({', '.join(selected_hashes) or 'NULL'})"
                )
                .distinct()
                .toArrow()
            )
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    return _normalize_texts(sample["text"]), sample["label"].to_numpy() == 1


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase the texts and replace non-alphanumeric characters with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in lowercased.cast(pa.large_binary()).to_pylist()
    ]


def _byte_ngrams(word: bytes) -> list[bytes]:
    return [
        word[start : start + MIN_MATCH_LENGTH]
        for start in range(len(word) - MIN_MATCH_LENGTH + 1)
    ]


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a compression function that uses only the dictionary's raw content.

    Its entropy tables are ignored because character frequencies would detect language rather than toxicity.
    """
    params = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=MIN_MATCH_LENGTH,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=params
    ).compress


def _bucketize_savings(savings: np.ndarray) -> np.ndarray:
    return np.searchsorted(THRESHOLDS, savings, side="right")


def _fit_window_weights(savings: list[np.ndarray], is_toxic: np.ndarray) -> np.ndarray:
    """Return each savings bucket's toxic to non-toxic log-likelihood ratio, made monotonically non-decreasing."""
    counts = np.zeros((2, len(THRESHOLDS) + 1))
    for text_savings, label in zip(savings, is_toxic):
        counts[int(label)] += np.bincount(
            _bucketize_savings(text_savings), minlength=counts.shape[1]
        )
    frequencies = counts / (counts.sum(axis=1, keepdims=True) + 1) + 1 / (
        counts.sum() + 1
    )
    return np.maximum.accumulate(np.log(frequencies[1] / frequencies[0]))


def _extract_features(savings: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Return three features per text: an intercept, the maximum subarray sum of window weights, and log length.

    Length is included because longer texts have higher-weighted runs by chance.
    """

    def compute_features(text_savings: np.ndarray) -> tuple[float, float, float]:
        prefix_sums = np.fromiter(
            accumulate(weights[_bucketize_savings(text_savings)].tolist(), initial=0.0),
            float,
        )
        return (
            1.0,
            (prefix_sums - np.minimum.accumulate(prefix_sums)).max(),
            math.log1p(len(text_savings)),
        )

    return np.array(list(map(compute_features, savings))).reshape(-1, 3)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray,
    is_toxic: np.ndarray,
    l2_penalty: float = 0.5,
    iterations: int = 40,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method.

    An empty non-toxic example is always added, so the model defaults to low scores when there is no signal.
    """
    features = np.vstack([features, [1, 0, 0]])
    is_toxic = np.append(is_toxic, False)
    coefficients = np.zeros(3)
    for _ in range(iterations):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (scores * (1 - scores))[:, None]
        ) + l2_penalty * np.eye(3)
        coefficients += np.linalg.solve(
            hessian, features.T @ (is_toxic - scores) - l2_penalty * coefficients
        )
    return coefficients
