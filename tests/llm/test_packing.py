import random
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from loadbay.llm import tokenizing
from loadbay.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from loadbay.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)


def compute_min_bins(sizes, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin fill) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        candidates = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for n, fill, size in candidates
            )
        )
    return best[-1][0]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 40) | st.integers(9, 19), max_size=11))
def test_bin_completion_is_optimal(sizes):
    bins = pack_sizes(sizes, 40)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 40 for bin_items in bins
    )
    assert lower_bound(sizes, 40) <= len(bins) == compute_min_bins(sizes, 40)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [5, 5, 4, 4, 3, 3, 3, 3] * 30
    assert len(pack_sizes(sizes, 10)) == 90 < len(best_fit_decreasing(sizes, 10))
    assert pack_sizes(sizes, 10, steps=3) == best_fit_decreasing(sizes, 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_with_word_cache_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    path = tokenizing.get_tokenizer_path(name)
    rng = random.Random(1)
    encoder = tokenizing.Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = [*"aB's 1.\n\t\x0b\x1c\x85 ́Σİ\U0001f600", "  ", "<|endoftext|>"]
    for _ in range(20):
        texts = ["", *("".join(rng.choices(fragments, k=30)) for _ in range(20))]
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:], 0)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_sequences_contain_each_document_piece_exactly_once(spark):
    path = tokenizing.get_tokenizer_path("word_bpe_49k.json")
    rng = random.Random(2)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 60)) for _ in range(150))]
        ),
        *[(None, "twice")] * 2,
    ]
    tokenizer = Tokenizer.from_file(path)
    tokens = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for n, text in rows
    ]
    expected = Counter(
        (n, tuple(ids[start : start + 64]))
        for n, ids in tokens
        for start in range(0, len(ids), 64)
    )

    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_df(spark, SCHEMA, *rows), "ids"), path, 64, 0
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 64, pieces_per_group=200
    )
    sequences = [
        (row, np.frombuffer(row.ids, "<u4"))
        for row in assemble_sequences(packed_df).collect()
    ]
    actual = (
        zip(row.doc_ids, map(tuple, np.split(ids, row.offsets[1:])))
        for row, ids in sequences
    )
    assert (
        Counter(chain(*actual)) == expected
        and max(len(ids) for _, ids in sequences) == 64
    )
    assert len(sequences) <= 1.03 * sum(len(ids) for _, ids in tokens) / 64
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 64, 200),
        packed_df.select(*pieces_df.columns, "sequence_id", "offset"),
    )


def test_packing_handles_empty_input_and_rejects_oversized_piece(spark):
    path = tokenizing.get_tokenizer_path("word_bpe_49k.json")
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), path, 8, 0), 8
    ).isEmpty()
    with pytest.raises(PySparkException, match="from 1 to 8"):
        pack_pieces(
            make_df(spark, "doc_id bigint, piece int, length bigint", (1, 0, 9)), 8
        )
