"""Accuracy tests for the toxicity and quality classifiers on held-out documents. The abusive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm.labels import is_held_out, get_training_labels
from loadbay.llm.quality_classifier import (
    RIDGE_PENALTY,
    QualityModel,
    compute_document_statistics,
    fit_isotonic_regression,
)
from loadbay.llm.toxicity import ToxicityModel
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

ABUSIVE_WORDS = ("grubwit", "Snivelgux", "zurf", "flüxhead!", "jowlquix")
LABEL_SCHEMA = "doc_id bigint, label int"


def abusive(draw, words):
    tokens = prose(draw, words).split(" ")
    for _ in range(2 + words // 50):
        tokens.insert(draw.randrange(len(tokens)), draw.choice(ABUSIVE_WORDS))
    return " ".join(tokens)


def fit_quality(rows, labels):
    return QualityModel.fit(compute_document_statistics(rows), labels)


def make_labelled_documents(spark, make_negative_text, make_positive_text):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    texts = [
        (make_negative_text, make_positive_text)[label](rng, rng.randint(20, 300))
        for label in labels
    ]
    return documents(spark, texts), make_df(spark, LABEL_SCHEMA, *enumerate(labels))


@pytest.fixture(scope="module")
def toxicity(spark):
    docs_df, labels_df = make_labelled_documents(spark, prose, abusive)
    return (
        ToxicityModel.fit(docs_df, get_training_labels(labels_df, "label")),
        docs_df,
        labels_df,
    )


@pytest.fixture(scope="module")
def quality(spark):
    docs_df, labels_df = make_labelled_documents(spark, junk, prose)
    return (
        fit_quality(docs_df, get_training_labels(labels_df, "label")),
        docs_df,
        labels_df,
    )


@pytest.fixture(params=["toxicity", "quality"])
def fitted(request):
    return request.getfixturevalue(request.param)


def test_classifies_held_out_documents_accurately(fitted):
    model, docs_df, labels_df = fitted
    held_out_rows = (
        model.score(docs_df).filter(is_held_out()).join(labels_df, "doc_id").collect()
    )
    assert (
        len(held_out_rows) > 70
        and np.mean([(row.score >= 0.5) == row.label for row in held_out_rows]) >= 0.98
    )


def test_edge_case_scores_depend_only_on_text(spark, fitted):
    docs_df = make_df(
        spark,
        SCHEMA,
        *((doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)),
    )
    scored_df = fitted[0].score(with_conflicting_columns(docs_df, "score"))
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    assert len(scores) == len(EDGE_CASE_TEXTS) - 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert_rows_equal(scored_df.drop("score"), with_conflicting_columns(docs_df))


def test_detects_toxicity_at_end_of_long_text(spark, toxicity):
    rng = random.Random(2)
    clean_text = prose(rng, 30_000)
    scored_df = (
        toxicity[0]
        .score(
            documents(spark, [clean_text, f"{clean_text} {abusive(rng, 200)}", None])
        )
        .orderBy("doc_id")
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [False, True, False]


def test_toxicity_sample_respects_byte_limit(toxicity):
    _, docs_df, labels_df = toxicity
    assert (
        ToxicityModel.fit(docs_df, labels_df, bytes_per_class=50).dictionaries.toxic
        == b""
    )


def test_aggregated_normal_equations_give_ridge_solution(quality):
    model, docs_df, labels_df = quality
    training_data = (
        compute_document_statistics(docs_df)
        .join(get_training_labels(labels_df, "label"), "doc_id")
        .toArrow()
    )
    features = model.features.of(pa.concat_arrays(training_data["statistics"].chunks))
    gradient = (
        features.T @ (features @ model.weights - training_data["label"].to_numpy())
        + RIDGE_PENALTY * model.weights
    )
    assert np.abs(gradient).max() < 1e-6


def test_isotonic_calibration_pools_decreasing_bins():
    scores, probabilities = fit_isotonic_regression(
        [(0.1, 0, 1), (0.2, 1, 1), (0.9, 0, 3), (0.9, 1, 1)]
    )
    assert scores == pytest.approx(
        [0.1, 0.275, 0.9]
    ) and probabilities == pytest.approx([0, 0.25, 1])


@pytest.mark.parametrize("fit", [ToxicityModel.fit, fit_quality])
def test_fit_handles_null_duplicate_orphaned_and_missing_labels(spark, fit):
    docs_df = documents(spark, ["some words", None])
    empty_df = documents(spark, [])
    negative_only_model = fit(
        docs_df,
        make_df(spark, LABEL_SCHEMA, (0, 0), (0, 0), (1, None), (None, 1), (7, 1)),
    )
    assert all(row.score < 0.5 for row in negative_only_model.score(docs_df).collect())
    untrained_model = fit(empty_df, make_df(spark, LABEL_SCHEMA))
    assert (
        all(0 <= row.score <= 0.5 for row in untrained_model.score(docs_df).collect())
        and untrained_model.score(empty_df).isEmpty()
    )
