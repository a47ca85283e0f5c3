import math
import random
from collections import Counter, defaultdict

import pytest

from loadbay.llm.lattice import SPACE_MARK, Vocabulary
from loadbay.llm.segmentation import decode, sample_segmentations
from loadbay.llm.tokenizing import get_tokenizer_path
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path("piece_bpe_32k.model")


def probabilities(vocabulary, text):
    """Compute the probability of every segmentation of `text` by brute force."""
    ids = {
        vocabulary.processor.id_to_piece(piece_id): piece_id
        for piece_id in vocabulary.ordinary
    }

    def segment(suffix):
        ends = (end for end in range(1, len(suffix) + 1) if suffix[:end] in ids)
        return (
            [
                (ids[suffix[:end]], *tail)
                for end in ends
                for tail in segment(suffix[end:])
            ]
            if suffix
            else [()]
        )

    weights = {
        seg: math.exp(vocabulary.weights[list(seg)].sum())
        for seg in segment(f" {text}".replace(" ", SPACE_MARK))
    }
    return {seg: weight / sum(weights.values()) for seg, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 500),
        "  two  blanks   ",
        "<s> <0x41>",
    ]
    sampled_df = sample_segmentations(
        with_conflicting_columns(documents(spark, texts), "ids", "seed"),
        model,
        samples=3,
    )
    rows = decode(sampled_df, model).collect()
    processor = Vocabulary(model).processor
    assert all(
        row.lossless
        and row.text == processor.decode(row.ids) == (texts[row.doc_id] or "")
        for row in rows
    )
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in rows}
    )
    assert distinct_counts.total() == len(rows) and [
        distinct_counts[doc_id] for doc_id in (0, 1, 3, 7, 8)
    ] == [1, 1, 3, 3, 3]


def test_requesting_excess_samples_returns_each_segmentation_once(spark, model):
    expected = probabilities(Vocabulary(model), "the cat")
    rows = sample_segmentations(
        documents(spark, ["the cat"]), model, samples=len(expected) + 5
    ).collect()
    assert len(rows) == len(expected) and all(row.log_inclusion == 0 for row in rows)
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in rows
    } == pytest.approx(expected, rel=1e-9, abs=0)


def test_samples_are_drawn_without_replacement_and_inclusion_scores_are_unbiased(
    spark, model
):
    trials = 20_000
    expected = probabilities(Vocabulary(model, alpha=0.15), "to be")
    sampled_df = sample_segmentations(
        documents(spark, ["to be"] * trials), model, samples=3, alpha=0.15
    )
    rows = sampled_df.toArrow().to_pylist()
    sample_counts = Counter((row["sample"], tuple(row["ids"])) for row in rows)
    estimated = defaultdict(float)
    for row in rows:
        estimated[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / trials
        )
    for seg, p_first in expected.items():
        p_second = sum(
            p * p_first / (1 - p) for other, p in expected.items() if other != seg
        )
        actual = (
            sample_counts[0, seg] / trials,
            sample_counts[1, seg] / trials,
            estimated[seg],
        )
        assert actual == pytest.approx((p_first, p_second, p_first), abs=0.015)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    rng = random.Random(2)
    df = make_df(
        spark, SCHEMA, *((doc_id, prose(rng, 200)) for doc_id in (None, *range(20)))
    )
    sampled_df = sample_segmentations(df.coalesce(1), model, samples=2)
    assert_rows_equal(
        sample_segmentations(df.union(df).repartition(7), model, samples=2),
        sampled_df.union(sampled_df),
    )
    assert (
        sample_segmentations(df, model, samples=2, seed=1)
        .select("ids")
        .intersect(sampled_df.select("ids"))
        .isEmpty()
    )


def test_handles_edge_case_ids_and_empty_input(spark, model):
    ids_df = make_df(
        spark,
        "ids array<int>",
        (None,),
        ([],),
        ([1, 2],),
        ([None],),
        ([32_000],),
        ([-1],),
        ([258],),
    )
    assert [row.text for row in decode(ids_df, model).collect()] == [
        None,
        "",
        "",
        None,
        None,
        None,
        "�",
    ]
    assert sample_segmentations(documents(spark, []), model, samples=2).isEmpty()
    assert_rows_equal(
        sample_segmentations(documents(spark, [None]), model, samples=2),
        [(0, 0, [], 0.0, 0.0, True)],
    )
    assert (
        not sample_segmentations(
            documents(spark, [f"a{SPACE_MARK}b"]), model, samples=1
        )
        .first()
        .lossless
    )
