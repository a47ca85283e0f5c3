import math

import numpy as np
import pytest

from loadbay.llm.forest import RandomProjectionForest
from loadbay.llm.neighbours import ForestIndex
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("spread", "most_share"), [(0.0, 0.25), (8.0, 0.05)])
def test_search_achieves_high_recall_while_visiting_few_leaves(
    spark, spread, most_share
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(3000, 24))
        + spread * rng.normal(size=(100, 24))[rng.integers(100, size=3000)]
    )
    df = make_df(spark, SCHEMA, *enumerate(vectors.tolist())).repartition(3)
    index = ForestIndex.build(df, sample_rows=2048, sample_rows_per_leaf=32)
    actual = index.search(df.filter("vec_id % 20 = 0")).collect()
    distances = {
        query_id: np.linalg.norm(vectors - vectors[query_id], axis=1)
        for query_id in range(0, 3000, 20)
    }
    expected = {
        (query_id, int(vec_id))
        for query_id, dists in distances.items()
        for vec_id in np.argsort(dists)[1:11]
    }
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.93 * len(expected)
    assert all(
        row.score == pytest.approx(distances[row.query_id][row.vec_id], rel=1e-14)
        for row in actual
    )
    assert (
        index.leaf_sizes.sum() == 8 * 3000
        and index.visits_for(10, 0.96) <= most_share * index.forest.cuts.size
    )


def test_nearest_leaves_starts_with_query_leaves_and_covers_all_leaves():
    vectors = np.random.default_rng(2).normal(size=(256, 5))
    forest = RandomProjectionForest.grow(vectors, trees=3, leaf_rows=16, seed=0)
    leaf_order = list(forest.nearest_leaves(vectors[7]))
    assert leaf_order[:3] == forest.leaves_of(vectors[7:8])[0].tolist() and sorted(
        leaf_order
    ) == list(range(48))


def test_duplicate_vectors_are_split_into_blocks_and_ties_break_by_id(spark):
    df = make_df(
        spark, SCHEMA, *((n, [1.0, 0.0 if n % 3 == 0 else n]) for n in range(300))
    )
    result_df = ForestIndex.build(df, trees=2).search(
        df.filter("vec_id IN (0, 150)"), k=2, block_rows=16
    )
    assert_rows_equal(
        result_df, [(0, 1, 3, 0.0), (0, 2, 6, 0.0), (150, 1, 0, 0.0), (150, 2, 3, 0.0)]
    )


def test_search_limits_candidates_per_duplicate_vector(spark):
    df = make_df(
        spark,
        SCHEMA,
        *((n, [1.0, 0.0 if n % 3 == 0 else n]) for n in [*range(300), 0, 0, 3])
    )
    candidates_df, leaf_sizes = ForestIndex.build(df, trees=2).contenders(k=2)
    assert_rows_equal(
        candidates_df.filter("embedding[1] = 0").select("vec_id"), [(0,), (3,), (6,)]
    )
    assert candidates_df.count() == 203 == leaf_sizes.sum() / 2


@pytest.mark.parametrize(("centre", "step"), [(1.0, 1.0), (1e9, 1e-3)])
def test_reranking_is_exact_with_ties_duplicate_ids_and_large_coordinates(
    spark, centre, step
):
    rng = np.random.default_rng(3)
    ids = [*range(90), *[89] * 10]
    vectors = centre + step * rng.integers(4, size=(100, 4))
    df = make_df(spark, SCHEMA, *zip(ids, vectors.tolist()))
    expected = []
    for query_id in range(30):
        nearest = {}
        for distance, vec_id in sorted(
            zip(np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1)).tolist(), ids)
        ):
            nearest.setdefault(vec_id, distance)
        del nearest[query_id]
        expected += [
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(list(nearest.items())[:5], 1)
        ]
    assert_rows_equal(
        ForestIndex.build(df, trees=1).search(df.filter("vec_id < 30"), k=5), expected
    )


def test_search_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    )
    valid_rows = (
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [5.0, 0.0]),
        (None, [1.0, 1.0]),
    )
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10)),
        "leaves",
        "score",
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 5.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 5.0),
    ]
    assert_rows_equal(ForestIndex.build(df).search(df), expected)


def test_empty_index_returns_no_results(spark):
    assert (
        ForestIndex.build(make_df(spark, SCHEMA))
        .search(make_df(spark, SCHEMA, (1, [1.0])))
        .isEmpty()
    )
