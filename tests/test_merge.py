"""Tests for key-based merges and their idempotency."""

import re

from loadbay import load
from loadbay.operators.merge import (
    append_new_dimension_members,
    build_key_slice_expr,
    upsert_latest,
)
from tests.helpers import assert_rows_equal, make_df


def test_upsert_replaces_entire_row_only_with_newer_version(spark, database):
    schema = "key string, version int, note string"
    table = database.table("notes")
    load(
        make_df(
            spark, schema, ("a", 2, "stays"), ("b", None, "goes"), (None, 5, "stays")
        ),
        table,
    )
    updates = (
        ("a", 1, "older"),
        ("b", 1, "older"),
        ("b", 3, None),
        ("b", 3, None),
        (None, 4, "older"),
        ("c", 0, "new"),
    )
    for expected_count in (2, 0):
        assert (
            upsert_latest(
                make_df(spark, schema, *updates), table, "key", ["version"]
            ).rows_written
            == expected_count
        )
    assert_rows_equal(
        table.read(),
        [("a", 2, "stays"), ("b", 3, None), (None, 5, "stays"), ("c", 0, "new")],
    )
    assert table.staging() == []


def test_upsert_reads_and_writes_only_affected_partitions(spark, folders):
    table = folders.create_table(
        "notes",
        "key bigint, version int",
        slice_by=build_key_slice_expr("key", width=10),
    )
    load(
        spark.range(40).selectExpr("nullif(id, 0) AS key", "1 AS version"),
        table,
        "append",
        ignoreNullability=True,
    )
    updates_df = make_df(spark, "key bigint, version int", (12, 2), (25, 0), (None, 2))
    old_files = set(table.read().inputFiles())
    assert table.read_around(updates_df.select("key")).count() == 21
    upsert_latest(updates_df, table, "key", ["version"])
    assert old_files & set(table.read().inputFiles()) == {
        file for file in old_files if re.search("slice=[023]/", file)
    }
    assert_rows_equal(
        table.read(), [(key or None, 1 + (key in (0, 12))) for key in range(40)]
    )


def test_new_dimension_members_are_added_once_with_sequential_keys_in_name_order(
    spark, database
):
    dimension = database.table("members")
    load(
        make_df(
            spark, "id bigint, name string, size int", (7, "known", 1), (3, None, 2)
        ),
        dimension,
    )
    for first_key in (8, 11):
        candidates_df = make_df(
            spark, "name string", ("known",), ("new",), ("Known",), ("",)
        )
        assert (
            append_new_dimension_members(candidates_df, dimension, "name", "id")
            == first_key
        )
    added_rows = [(8, "", None), (9, "Known", None), (10, "new", None)]
    assert_rows_equal(dimension.read(), [(7, "known", 1), (3, None, 2), *added_rows])
