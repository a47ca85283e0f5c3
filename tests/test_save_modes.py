"""Tests for save modes and schema validation on each database backend."""

import logging

import pytest
from pyspark.sql import functions as F

from loadbay import BEST_EFFORT, NO_DUPLICATES, Action, load, load_verified
from loadbay.errors import (
    InvalidName,
    InvalidOption,
    NoSuchTable,
    ReadOnlyDatabase,
    SchemaMismatch,
    TableExists,
)
from tests.helpers import assert_rows_equal, settings

SCHEMA = "number int, word string"
EXISTING_ROWS = [(1, "one"), (None, "none"), (3, None), (1, "one")]
NEW_ROWS = [(7, "seven "), (None, None)]

parametrize_guarantees = pytest.mark.parametrize(
    "guarantee", [BEST_EFFORT, NO_DUPLICATES]
)


@pytest.fixture
def table(spark, database):
    table = database.table("words")
    load(spark.createDataFrame(EXISTING_ROWS, SCHEMA), table)
    return table


@pytest.fixture
def new(spark):
    return spark.createDataFrame(NEW_ROWS, SCHEMA)


@parametrize_guarantees
@pytest.mark.parametrize(
    "mode", ["append", "OVERWRITE", "errorifexists", "ignore", None]
)
def test_every_mode_creates_missing_table(database, new, mode, guarantee):
    result = load(new, database.table("fresh"), mode, reliabilityLevel=guarantee)
    assert (result.action, result.rows_written) == (Action.CREATE, 2)
    assert_rows_equal(database.table("fresh").read(), NEW_ROWS)


@parametrize_guarantees
@pytest.mark.parametrize(
    ("mode", "truncate", "action", "rows"),
    [
        ("append", False, Action.APPEND, EXISTING_ROWS + NEW_ROWS),
        ("overwrite", False, Action.RECREATE, NEW_ROWS),
        ("overwrite", True, Action.TRUNCATE, NEW_ROWS),
        ("ignore", True, Action.SKIP, EXISTING_ROWS),
    ],
)
def test_save_modes_on_existing_table(
    table, new, mode, truncate, action, rows, guarantee
):
    assert (
        load(new, table, mode, truncate=truncate, reliabilityLevel=guarantee).action
        is action
    )
    assert_rows_equal(table.read(), rows)
    assert table.count() == len(rows)
    assert table.staging() == []


def test_rejected_modes_leave_table_unchanged(table, new):
    with pytest.raises(TableExists):
        load(new, table)
    with pytest.raises(InvalidOption, match="mode"):
        load(new, table, "upsert")
    assert_rows_equal(table.read(), EXISTING_ROWS)


@parametrize_guarantees
def test_overwrite_recreates_table_with_dataframe_schema(spark, table, guarantee):
    load(spark.range(3), table, "overwrite", reliabilityLevel=guarantee)
    assert table.definition().schema == spark.range(3).schema
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


@parametrize_guarantees
def test_empty_dataframe_creates_or_truncates_table(database, table, new, guarantee):
    for target in (database.table("fresh"), table):
        assert (
            load(
                new.limit(0),
                target,
                "overwrite",
                truncate=True,
                reliabilityLevel=guarantee,
            ).rows_written
            == 0
        )
        assert target.read().columns == ["number", "word"]
        assert target.count() == 0


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.withColumn("more", F.col("number")), "more is not in the table"),
        (lambda df: df.drop("word"), "word is missing"),
        (
            lambda df: df.withColumn("number", F.col("number").cast("long")),
            "bigint in the frame but int",
        ),
        (
            lambda df: df.withColumn("number", F.lit(1)),
            "number is not null in the frame",
        ),
        (
            lambda df: df.select("*", F.col("word").alias("WORD")),
            "word matches several",
        ),
    ],
)
def test_schema_mismatch_is_rejected_before_truncate(table, new, change, message):
    with pytest.raises(SchemaMismatch, match=message):
        load(change(new), table, "overwrite", truncate=True)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_lenient_schema_check_logs_tolerated_mismatches(table, new, caplog):
    df = new.select("word", F.col("number").cast("long"), F.lit(0).alias("more"))
    with caplog.at_level(logging.WARNING):
        result = load(df, table, "append", schemaCheckEnabled=False)
    assert [(finding.rule, finding.column) for finding in result.tolerated] == [
        ("type", "number"),
        ("extra", "more"),
    ]
    assert len(caplog.records) == 2
    assert_rows_equal(table.read(), EXISTING_ROWS + NEW_ROWS)
    with pytest.raises(SchemaMismatch, match="word is missing"):
        load(df.drop("word"), table, "append", schemaCheckEnabled=False)


def test_column_matching_respects_session_case_sensitivity(spark, table, new):
    mixed_case_df = new.toDF("NUMBER", "Word")
    with settings(spark, {"spark.sql.caseSensitive": "true"}), pytest.raises(
        SchemaMismatch
    ):
        load(mixed_case_df, table, "append", schemaCheckEnabled=False)
    load(mixed_case_df, table, "append")
    assert table.read().columns == ["number", "word"]
    assert_rows_equal(table.read(), EXISTING_ROWS + NEW_ROWS)


@parametrize_guarantees
def test_special_characters_in_identifiers_are_preserved(database, new, guarantee):
    df = new.toDF("a.b `c`", "select, {x}")
    table = database.table("[odd schema].[50% [x]]_y.z*]")
    for mode in ("overwrite", "append"):
        load(df, table, mode, reliabilityLevel=guarantee)
    assert table.read().columns == df.columns
    assert_rows_equal(table.read(), NEW_ROWS * 2)
    assert [(t.name.schema, t.name.table) for t in database.tables()] == [
        ("odd schema", "50% [x]_y.z*")
    ]


def test_equivalent_names_resolve_to_same_table(database, new):
    for name in ("t", "[t]", "dbo.t", "[DEPOT].[dbo].t", "depot..t"):
        load(new, database.table(name), "append")
    assert [table.count() for table in database.tables()] == [10]
    with pytest.raises(InvalidName):
        database.table("elsewhere.dbo.t")


def test_catalog_lists_columns(database):
    database.create_table(
        "sums", "a int not null, b bigint", generated={"b": '"a" + 1'}
    )
    expected = [
        ("dbo", "sums", None, 1, "a", "int", False, False),
        ("dbo", "sums", None, 2, "b", "bigint", True, True),
    ]
    assert_rows_equal(database.catalog(), expected)


def test_operations_on_missing_table_raise(database):
    for operation in ("read", "count", "drop", "truncate"):
        with pytest.raises(NoSuchTable):
            getattr(database.table("nothing"), operation)()


def test_replica_is_read_only(database, table, new):
    replica_table = database.replica().table("words")
    assert_rows_equal(replica_table.read(), EXISTING_ROWS)
    for write in (
        lambda: load(new, replica_table, "append"),
        replica_table.drop,
        replica_table.truncate,
    ):
        with pytest.raises(ReadOnlyDatabase):
            write()


@parametrize_guarantees
def test_load_caps_writers_and_counts_rows_per_writer(spark, database, guarantee):
    table = database.table("numbers")
    capped = load_verified(
        spark.range(0, 90, 1, 9), table, numPartitions=3, reliabilityLevel=guarantee
    )
    assert capped.rows_written == 90 and set(capped.rows_by_writer) == {0, 1, 2}
    below_cap = load_verified(
        spark.range(0, 10, 1, 2), table, "append", numPartitions=8
    )
    assert below_cap.rows_by_writer == {0: 5, 1: 5}
