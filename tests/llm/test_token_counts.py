import numpy as np
import pytest
from pyspark.errors import PySparkException

from loadbay.llm import token_counts
from loadbay.llm.token_counts import count_tokens, list_token_files
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import with_conflicting_columns

END = 258


def reference_scan_tokens(path, tokens):
    start = doc_index = 0
    for offset, token in enumerate(tokens):
        if token == END:
            yield path, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(tokens):
        yield path, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("id_type", "block_bytes"), [("<u2", 14), ("<u4", 4), (">u4", 2**20)]
)
def test_counts_document_tokens_across_blocks_and_block_groups(
    spark, tmp_path, monkeypatch, id_type, block_bytes
):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_STRETCH", 5)
    files = {
        "random 100%": np.random.default_rng(1)
        .choice([END, 513, 1, 2, 7, 9], 500)
        .tolist(),
        "long": [1] * 300 + [END] + [2] * 200,
        "only ends": [END] * 9,
        "no end": [5],
        "empty": [],
    }
    for name, tokens in files.items():
        np.array(tokens, id_type).tofile(tmp_path / name)
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        make_df(spark, "path string, length bigint", (None, 4), ("unknown", None))
    )
    result_df = count_tokens(
        with_conflicting_columns(files_df, "block"), END, id_type, block_bytes
    )
    assert_rows_equal(
        result_df,
        [
            row
            for name, tokens in files.items()
            for row in reference_scan_tokens(f"file:{tmp_path}/{name}", tokens)
        ],
    )


def test_empty_file_list_returns_no_documents(spark):
    assert count_tokens(make_df(spark, "path string, length bigint"), END).isEmpty()


def test_file_with_truncated_token_id_raises(spark, tmp_path):
    (tmp_path / "torn").write_bytes(bytes(5))
    with pytest.raises(PySparkException, match="stops within a token id"):
        count_tokens(list_token_files(spark, str(tmp_path)), END)
