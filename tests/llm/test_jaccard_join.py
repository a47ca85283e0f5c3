import random
from itertools import combinations

import pyarrow as pa
import pytest

from loadbay.llm import jaccard_join
from loadbay.llm.chosen_paths import ChosenPaths
from loadbay.llm.components import connected_components
from loadbay.llm.jaccard_join import drop_near_duplicates, similarity_classes
from loadbay.llm.words import WordSpans
from loadbay.shared import pin
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def classify_by_brute_force(texts):
    def get_shingles(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, text is not None))
        }

    shingle_sets, degrees, class_ids = (
        list(map(get_shingles, texts)),
        [0] * len(texts),
        list(range(len(texts))),
    )
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            low, high = sorted((class_ids[left], class_ids[right]))
            if low != high:
                class_ids = [
                    low if class_id == high else class_id for class_id in class_ids
                ]
    return list(zip(range(len(texts)), class_ids, degrees))


def test_classes_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_TASK", 100)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 40)
    rng = random.Random(1)
    loose_cluster_text = prose(rng, 200)
    dense_cluster_text = prose(rng, 300)
    shared_prefix = prose(rng, 60)
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            apply_random_edits(rng, loose_cluster_text, rng.randint(0, 5))
            for _ in range(220)
        ),
        *(apply_random_edits(rng, dense_cluster_text, 2) for _ in range(85)),
        *(f"{shared_prefix} {prose(rng, rng.randint(3, 60))}" for _ in range(150)),
        *(prose(rng, 40) for _ in range(30)),
        *edit_chain,
        "a b c d e f g h",
        "A b c\nd e f g h i",
    ]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(documents(spark, texts))
    expected = classify_by_brute_force(texts)
    assert_rows_equal(similarity_classes(docs_df), expected)
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id"),
        list({(class_id,) for _, class_id, _ in expected}),
    )


def test_links_large_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 20)
    monkeypatch.setattr(jaccard_join, "_compare", None)
    rng = random.Random(4)
    original = prose(rng, 300)
    classes_df = similarity_classes(
        documents(spark, [apply_random_edits(rng, original, 2) for _ in range(200)])
    )
    assert_rows_equal(classes_df, [(doc_id, 0, 199) for doc_id in range(200)])


def test_deduplicates_large_loose_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 60)
    monkeypatch.setattr(jaccard_join, "_compare", None)
    rng = random.Random(5)
    original = prose(rng, 200)
    texts = [
        apply_random_edits(rng, original, 1 if n % 3 == 0 else 3) for n in range(240)
    ]
    assert min(degree for _, _, degree in classify_by_brute_force(texts)) < 120
    assert_rows_equal(drop_near_duplicates(documents(spark, texts)), [(0, texts[0])])


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    first, second, third = (prose(rng, 100) for _ in range(3))
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (5, None),
        (5, None),
        (6, ""),
    ]
    duplicate_rows = [
        (1, first),
        (2, first),
        (3, apply_random_edits(rng, first, 1)),
        (None, second),
        (None, third),
        (7, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_df(spark, SCHEMA, *duplicate_rows, *expected_rows)
        )
    )
    assert_rows_equal(
        deduplicated_df,
        with_conflicting_columns(make_df(spark, SCHEMA, *expected_rows)),
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("recall", [0.7, 0.999])
def test_pairs_at_threshold_meet_target_recall_at_full_depth(recall):
    paths, num_pairs = ChosenPaths(recall=recall), 600
    texts = [
        " ".join(f"w{pair}.{n}" for n in range(num_words))
        for pair in range(num_pairs)
        for num_words in (44, 54)
    ]
    sketches = paths.sketches(pa.array(texts))
    nodes = sketches.field("buckets").value_parent_indices()
    buckets = sketches.field("buckets").flatten()
    members = {
        "node": nodes,
        "bucket": buckets,
        "tokens": sketches.field("tokens").take(nodes),
    }
    deepest = paths.deepest_buckets(pa.record_batch(members))
    assignments = set(zip(deepest["node"].to_pylist(), deepest["bucket"].to_pylist()))
    colliding_pairs = {
        node // 2 for node, bucket in assignments if (node ^ 1, bucket) in assignments
    }
    assert len(colliding_pairs) >= (recall - 0.01) * num_pairs
    assert (
        paths.runs <= ChosenPaths(recall=0.999).runs < ChosenPaths(recall=0.9999).runs
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 150)),
        (7, 7),
    )
    expected = [*((n, 0) for n in chain), *((n, 100) for n in (*range(100, 150), 200))]
    assert_rows_equal(connected_components(edges_df, pin), expected)


def test_word_spans_and_hashes_are_independent_of_batch():
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            "abcdefgh abcdefghi abcdefgh\x00 \x00 \x00\x00 one",
        )
    ]
    spans = WordSpans(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert [
        spans.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ] == expected
    assert (
        len(set(zip(expected, spans.hashes.tolist())))
        == len(set(expected))
        == len(set(spans.hashes.tolist()))
    )
