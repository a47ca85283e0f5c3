"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
All but the last preserve their input columns. The first stage drops null and empty texts; if a later
stage receives any, its operator determines how they are handled. The fourth stage keeps one row per
set of duplicates, including texts left empty by line deduplication. Empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.workspace import read_source
from loadbay.llm import jobs, quality_rules
from loadbay.llm.jaccard_join import drop_near_duplicates
from loadbay.llm.line_dedup import LineIndex
from loadbay.llm.quality_classifier import compute_document_statistics
from loadbay.shared import pin, pinned, pinning


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality_rules.passing(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents the classifier accepts. It trains on the raw corpus, which still has negative examples."""
    with pinned(
        compute_document_statistics(read_source(spark, sf_dir, "documents"))
    ) as statistics:
        return jobs.quality_model(statistics, sf_dir).passing(
            docs, jobs.QUALITY_THRESHOLD
        )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars` if present. No documents are dropped."""
    cleaned_df = LineIndex.build(
        docs, jobs.COMMON_LINE_DOC_THRESHOLD
    ).without_common_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, each reading the previous stage's Parquet output."""
    docs = read_source(spark, sf_dir, "documents")
    with pinning() as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return pin(STAGES[-1][1](spark, docs, sf_dir))
