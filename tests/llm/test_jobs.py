"""Tests for the built-in jobs and the pipeline, using the sample tables and a small corpus with known results."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm import jobs
from loadbay.llm.line_dedup import LineIndex
from loadbay.llm.sharding import HashRing, assign_shards
from loadbay.shared import pin
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    inject_task_failure,
    make_df,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.quality_rule_verdicts, jobs.RULE_RESULTS_SQL),
        (jobs.common_line_removal, jobs.KEPT_LINE_DIGESTS_SQL),
    ],
    ids=["rules", "lines"],
)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job, sql):
    edge_case_df = documents(spark, EDGE_CASE_TEXTS[:-1] * 10).withColumn(
        "doc_id", -1 - F.col("doc_id")
    )
    table(spark, sample_dir, "documents").select(*edge_case_df.columns).union(
        edge_case_df
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(job(spark, str(tmp_path)), sql, str(tmp_path))


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path, job):
    scored_rows = job(spark, sample_dir).collect()
    held_out_ids = [
        row.doc_id
        for row in scored_rows
        if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    ]
    assert [row.doc_id for row in scored_rows if row.held_out] == held_out_ids
    flip_mask = F.col("doc_id").isin(held_out_ids).cast("int")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(flip_mask) for name in ("quality", "toxic")
    }
    table(spark, sample_dir, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, sample_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), scored_rows)


def test_task_retries_do_not_change_results(spark, sample_dir):
    def pack_and_shard(df):
        cleaned_df = LineIndex.build(df, min_documents=3).without_common_lines(df)
        return jobs.packing_plan(cleaned_df).join(
            assign_shards(df, HashRing(4)), "doc_id"
        )

    docs_df = table(spark, sample_dir, "documents")
    assert_rows_equal(
        pack_and_shard(inject_task_failure(docs_df, "doc_id", 150, attempts=1)),
        pack_and_shard(docs_df),
    )


def test_shards_report_size_and_checksum_per_document(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (n, len(content) + 1, zlib.crc32(content), "rows", 0, None)
        for n, content in enumerate(contents)
    ]
    assert_rows_equal(jobs.ring_shards(spark, str(tmp_path)).drop("shard"), expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [(n, prose(rng, rng.randint(120, 300))) for n in range(60)]
    footer_docs = [
        (n, f"{text}\nThe same footer on every page") for n, text in clean_docs
    ]
    duplicates = [
        footer_docs[0],
        (None, footer_docs[1][1]),
        (101, apply_random_edits(rng, clean_docs[2][1], 1)),
    ]
    numeric_docs = [
        (200 + n, " ".join(str(rng.randrange(10**6)) for _ in range(150)))
        for n in range(30)
    ]
    junk_docs = list(enumerate([None, "", *(junk(rng, 80) for _ in range(10))], 300))
    labels = [
        *((n, 1) for n, _ in clean_docs),
        *((n, 0) for n, _ in numeric_docs + junk_docs),
    ]
    make_df(spark, "doc_id bigint, quality int", *labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def make_documents_df(rows):
        df = make_df(spark, SCHEMA, *rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        return with_conflicting_columns(df, "kept", "score", "n_lines")

    make_documents_df(
        footer_docs + duplicates + numeric_docs + junk_docs
    ).write.parquet(f"{tmp_path}/documents.parquet")
    docs_df = table(spark, tmp_path, "documents")
    expected_by_stage = (
        footer_docs + duplicates + numeric_docs,
        footer_docs + duplicates,
        [*clean_docs, clean_docs[0], (None, clean_docs[1][1]), duplicates[2]],
        clean_docs,
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = pin(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == make_documents_df([]).columns
        assert_rows_equal(docs_df, make_documents_df(expected))
    assert_rows_equal(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).select("doc_id"),
        spark.range(60),
    )


def test_pipeline_returns_no_sequences_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
