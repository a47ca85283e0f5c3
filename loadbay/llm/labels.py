"""Label preparation and the train/holdout split for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Flag the holdout split: a deterministic 20% of ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(True),
    )


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col`, aliased as `label`, for the training split."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document: 1 if any of its labels is positive, else 0. Null ids and labels are ignored."""
    valid_labels = labels.select("doc_id", "label").dropna()
    return valid_labels.groupBy("doc_id").agg(
        F.max((F.col("label").cast("int") > 0).cast("int")).alias("label")
    )
