import random
from collections import defaultdict

import numpy as np
import pytest

from loadbay.llm.cuckoo import CuckooFilter, FilterFull
from loadbay.llm.line_dedup import BROADCAST_BYTES, LineIndex
from tests.helpers import assert_rows_equal, make_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    with_conflicting_columns,
)


def reference_deduplicate_lines(rows, indexed_rows, min_documents):
    def normalize(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def generate_random_rows(seed, doc_ids):
    rng = random.Random(seed)
    templates = "line {}", " LINE {}\r", "É {}", "é {}", ""
    return [
        (
            n,
            "\n".join(
                rng.choice(templates).format(rng.randrange(150)) for _ in range(20)
            ),
        )
        for n in doc_ids
    ]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_drops_common_lines_with_broadcast_or_shuffle(spark, broadcast_bytes):
    rows = [
        *generate_random_rows(1, [*range(60), 3, None, None]),
        *enumerate(EDGE_CASE_TEXTS * 3, 100),
        *[(200, "alone")] * 3,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, *rows), "n_lines", "common"
    )
    cleaned_df = LineIndex.build(docs_df, 3, shard_count=3).drop_common_lines(
        docs_df, broadcast_bytes
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_deduplicate_lines(rows, rows, 3),
    )
    assert ("Exchange" in get_query_plan(cleaned_df)) == (broadcast_bytes == 0)


def test_index_supports_upserting_and_removing_documents(spark, tmp_path):
    first_batch = generate_random_rows(2, range(40))
    second_batch = generate_random_rows(3, range(30, 90))
    all_docs_df = make_df(spark, SCHEMA, *first_batch, *second_batch)
    initial_index = LineIndex.build(
        make_df(spark, SCHEMA, *first_batch), 3, shard_count=2
    )
    initial_index.add(make_df(spark, SCHEMA, *second_batch)).save(
        str(tmp_path / "grown")
    )
    upserted_index = LineIndex.load(spark, str(tmp_path / "grown"))
    pruned_index = upserted_index.remove(spark.range(30, 999).toDF("doc_id"))
    for index, indexed_rows in (
        (initial_index, first_batch),
        (upserted_index, first_batch[:30] + second_batch),
        (pruned_index, first_batch[:30]),
    ):
        assert_rows_equal(
            index.drop_common_lines(all_docs_df),
            reference_deduplicate_lines(first_batch + second_batch, indexed_rows, 3),
        )
    empty_index = pruned_index.remove(all_docs_df)
    assert empty_index.reference_counts().isEmpty() and not any(
        any(row.filter) for row in empty_index.shards.collect()
    )
    assert_rows_equal(empty_index.without_common_lines(all_docs_df), all_docs_df)


def test_index_handles_empty_input(spark):
    assert (
        LineIndex.build(documents(spark, []))
        .drop_common_lines(documents(spark, []))
        .isEmpty()
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    members, non_members = np.random.default_rng(1).integers(
        2**64, size=(2, 6500), dtype=np.uint64
    )
    cuckoo_filter = CuckooFilter.with_room_for(len(members))
    for member in members.tolist():
        cuckoo_filter.insert(member)
    assert (
        cuckoo_filter.may_hold(members).all()
        and cuckoo_filter.may_hold(non_members).sum() < 10
    )
    for member in members[::2].tolist():
        cuckoo_filter.delete(member)
    restored_filter = CuckooFilter(bytes(cuckoo_filter))
    assert (
        restored_filter.may_hold(members[1::2]).all()
        and restored_filter.may_hold(members[::2]).sum() < 10
    )
    with pytest.raises(FilterFull):
        for member in non_members.tolist():
            restored_filter.insert(member)
