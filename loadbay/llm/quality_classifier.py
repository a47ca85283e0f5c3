"""Score document quality from text statistics, using kernel ridge regression on random Fourier features.

The features approximate a Gaussian kernel (Rahimi and Recht, 2007), so the model is linear. Each
partition of the labelled documents computes a partial sum of the normal equations, whose size does
not depend on the number of labels. Isotonic regression on the leave-one-out scores then calibrates
the ridge scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.arrays import (
    to_list_array,
    to_matrix,
    count_flags_per_row,
    offsets_to_row_indices,
)
from loadbay.llm.batches import document_text, map_batches, make_text_udf
from loadbay.llm.labels import deduplicate_labels
from loadbay.llm.words import WordSpans
from loadbay.shared import pinned, ship_library

FOURIER_FEATURES = 256
# Measured in standard deviations of each statistic.
KERNEL_WIDTH = 4.0
RIDGE_PENALTY = 0.03
CALIBRATION_BINS_PER_UNIT = 100

# Each class yields one statistic, based on the fraction of the text's bytes in that class.
BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:?",
    "symbols": b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
STATISTICS = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "repeated_words",
    "repeated_triples",
    "stutter",
)


@dataclass(frozen=True)
class FourierFeatures:
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def over(
        cls, statistics: DataFrame, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features, scaling the kernel by each statistic's standard deviation over all documents."""
        stddevs = statistics.agg(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
        ).first()
        # Rounding removes summation-order noise, and the lower bound avoids a zero scale for constant statistics.
        scales = (
            np.array([max(round(stddev or 0.0, 6), 0.01) for stddev in stddevs])
            * KERNEL_WIDTH
        )
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(scales), num_features)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, with a column of ones appended for the intercept."""
        cosines = np.cos(
            to_matrix(statistics, len(STATISTICS)) @ self.frequencies + self.phases
        )
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        num_features: int = FOURIER_FEATURES,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the model on all labelled rows from `compute_document_statistics`.

        `statistics` is read twice, so it is best persisted first. `labels` has `doc_id` and `label`
        (1 for good). If there are no labels, every text scores 0.5.
        """
        ship_library(statistics.sparkSession)
        features = FourierFeatures.over(statistics, num_features, seed)
        with pinned(deduplicate_labels(labels)) as unique_labels_df, pinned(
            statistics.join(unique_labels_df, "doc_id")
        ) as labelled_df:
            gram, moments = _compute_normal_equations(labelled_df, features)
            # Avoid `inv`: it hangs on some OpenBLAS builds after a fork, and the PySpark process has forked.
            inverse_gram = np.linalg.pinv(
                gram + RIDGE_PENALTY * np.eye(len(gram)), hermitian=True
            )
            weights = inverse_gram @ moments
            return cls(
                features,
                weights,
                *fit_isotonic_regression(
                    _bin_leave_one_out_scores(
                        labelled_df, features, weights, inverse_gram
                    )
                ),
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1. Null text is treated as empty, and identical texts get the same score."""
        return documents.withColumn(
            "score", self.probability(text_statistics_column(documents.sparkSession))
        )

    def passing(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the documents that score at least `min_score`, with their columns unchanged."""
        return documents.filter(
            self.probability(text_statistics_column(documents.sparkSession))
            >= min_score
        )

    def probability(self, statistics: Column) -> Column:
        @F.arrow_udf("double")
        def predict_quality(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features.of(batch) @ self.weights,
                    self.ridge_scores,
                    self.probabilities,
                )
            )

        return F.round(predict_quality(statistics), 6)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and a `statistics` array in `STATISTICS` order. Null or empty text yields all zeros."""
    return documents.select(
        "doc_id", text_statistics_column(documents.sparkSession).alias("statistics")
    )


def text_statistics_column(spark: SparkSession) -> Column:
    return make_text_udf(spark, _statistics, "array<double>")(document_text())


def fit_isotonic_regression(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on (score sum, label sum, row count) bins sorted by score.

    Returns the mean score and mean label of each pool, both non-decreasing.
    """
    pools = []
    for bin_totals in bins:
        pools.append(np.array(bin_totals, float))
        while (
            len(pools) > 1 and pools[-2][1] / pools[-2][2] > pools[-1][1] / pools[-1][2]
        ):
            pools.append(pools.pop() + pools.pop())
    score_sums, label_sums, row_counts = np.array(pools or [(0.0, 0.5, 1.0)]).T
    return score_sums / row_counts, label_sums / row_counts


def _statistics(texts: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    word_row_indices = offsets_to_row_indices(words.offsets)
    safe_word_counts = np.maximum(words.counts, 1)

    def compute_byte_ratio(byte_class: bytes) -> np.ndarray:
        lookup_table = bytes(code in byte_class for code in range(256))
        is_member = np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
        return count_flags_per_row(is_member, words.byte_offsets) / np.maximum(
            np.diff(words.byte_offsets), 1
        )

    def compute_adjacent_duplicate_ratio(
        values: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        is_duplicate = (values[1:] == values[:-1]) & (
            row_indices[1:] == row_indices[:-1]
        )
        return (
            np.bincount(row_indices[1:][is_duplicate], minlength=len(texts))
            / safe_word_counts
        )

    def compute_duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row_indices = offsets_to_row_indices(offsets)
        return compute_adjacent_duplicate_ratio(
            np.sort(row_indices << 40 | (hashes >> np.uint64(24)).view(np.int64)),
            row_indices,
        )

    word_bytes = np.bincount(word_row_indices, words.ends - words.starts, len(texts))
    columns = [
        *(
            np.sqrt(compute_byte_ratio(byte_class))
            for byte_class in BYTE_CLASSES.values()
        ),
        np.log1p(words.counts),
        np.log1p(word_bytes / safe_word_counts),
        compute_duplicate_ratio(words.hashes, words.offsets),
        compute_duplicate_ratio(*words.shingles(3)),
        compute_adjacent_duplicate_ratio(words.hashes, word_row_indices),
    ]
    return to_list_array(
        np.column_stack(columns).ravel(), np.arange(len(texts) + 1) * len(columns)
    )


def _compute_normal_equations(
    labelled_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y for the features Z and labels y of all labelled rows, using one partial sum per core."""
    size = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            feature_matrix = features.of(batch["statistics"])
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy()]
            )
        yield pa.record_batch({"entry": np.arange(total.size), "value": total.ravel()})

    coalesced_df = labelled_df.coalesce(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    sums_df = (
        coalesced_df.mapInArrow(compute_partial_sums, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    total = sums_df.toArrow().sort_by("entry")["value"].to_numpy()
    total = total.reshape(size, size + 1) if len(total) else np.zeros((size, size + 1))
    return total[:, :-1], total[:, -1]


def _bin_leave_one_out_scores(
    labelled_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse_gram: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Compute each labelled row's leave-one-out score in closed form and aggregate the scores into bins."""

    def score_leave_one_out(batch: pa.RecordBatch) -> pa.RecordBatch:
        feature_matrix = features.of(batch["statistics"])
        labels = batch["label"].to_numpy()
        leverage = ((feature_matrix @ inverse_gram) * feature_matrix).sum(axis=1)
        scores = (feature_matrix @ weights - leverage * labels) / (1 - leverage)
        return pa.record_batch({"score": np.clip(scores, -1, 2), "label": labels})

    scored_df = map_batches(labelled_df, score_leave_one_out, "score double, label int")
    by_bin = scored_df.groupBy(F.floor(F.col("score") * CALIBRATION_BINS_PER_UNIT))
    return [
        row[1:]
        for row in sorted(
            by_bin.agg(F.sum("score"), F.sum("label"), F.count("*")).collect()
        )
    ]
