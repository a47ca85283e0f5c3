"""Predefined jobs that read the Parquet tables `documents`, `labels` and `embeddings` from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.workspace import read_source
from loadbay.llm import packing, quality_rules
from loadbay.llm.jaccard_join import similarity_classes
from loadbay.llm.labels import is_held_out, get_training_labels
from loadbay.llm.line_dedup import LineIndex
from loadbay.llm.neighbours import ForestIndex
from loadbay.llm.quality_classifier import QualityModel, compute_document_statistics
from loadbay.llm.segmentation import sample_segmentations
from loadbay.llm.sharding import HashRing, assign_shards
from loadbay.llm.tokenizing import get_tokenizer_path
from loadbay.llm.toxicity import ToxicityModel
from loadbay.shared import pin

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NEIGHBOURS, IDS_PER_QUERY = 10, 100
SEGMENTATION_MODEL = "piece_bpe_32k.model"
SEGMENTATIONS = 3
COMMON_LINE_DOC_THRESHOLD = 10
NUM_SHARDS = 8
SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    documents = read_source(spark, data_dir, "documents").select("doc_id", "text")
    model = ToxicityModel.fit(
        documents, get_training_labels(read_source(spark, data_dir, "labels"), "toxic")
    )
    return _build_predictions(model.score(documents), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    statistics = pin(
        compute_document_statistics(read_source(spark, data_dir, "documents"))
    )
    score = quality_model(statistics, data_dir).probability(F.col("statistics"))
    return _build_predictions(statistics.withColumn("score", score), QUALITY_THRESHOLD)


def quality_model(statistics: DataFrame, data_dir: str) -> QualityModel:
    """Fit the model used by `quality_scores`."""
    return QualityModel.fit(
        statistics,
        get_training_labels(
            read_source(statistics.sparkSession, data_dir, "labels"), "quality"
        ),
    )


def _build_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, with flags for failing either base rule and for passing all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.apply_rules(
        read_source(spark, data_dir, "documents").select("doc_id", "text"),
        report=metric_names,
    )
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = quality_rules.TOO_SHORT.rejects(
        metrics
    ) | quality_rules.REPEATED_PASSAGES.rejects(metrics)
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


RULE_RESULTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (FROM documents ORDER BY doc_id, text)
), numbered AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row, place,
           list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered QUALIFY len(five) = 5
), covered AS (
    SELECT row, count(DISTINCT place + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, five) > 1), range(5) AS steps(step) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 4 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars AS kept
FROM split LEFT JOIN covered USING (row)
"""


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and return each document's line counts and cleaned text digest."""
    documents = read_source(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex.build(documents, COMMON_LINE_DOC_THRESHOLD).drop_common_lines(
        documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


KEPT_LINE_DIGESTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT [doc_id]) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return similarity_classes(read_source(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_source(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % IDS_PER_QUERY == 0), NEIGHBOURS
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, and check that each decodes to its text."""
    return sample_segmentations(
        read_source(spark, data_dir, "documents"),
        get_tokenizer_path(SEGMENTATION_MODEL),
        SEGMENTATIONS,
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to eight shards whose row counts differ by at most one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    document_sizes = read_source(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(
        document_sizes.withColumn("law", F.lit("rows")), HashRing(NUM_SHARDS)
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 2,048-token sequences, and return each piece's position and token id checksum."""
    return packing_plan(read_source(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Compute the `packed_sequences` result for the given documents. Only checksums are shuffled, not token ids."""
    pieces = packing.tokenize_and_split(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
