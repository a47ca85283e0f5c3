"""Tests for generated columns, defaults, identity columns, constraints and column types across database backends."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from loadbay import BEST_EFFORT, NO_DUPLICATES, ColumnDefinition, TableDefinition, load
from loadbay.errors import InvalidOption, LoadFailed
from loadbay.operators.copying import copy_table
from loadbay.operators.rejects import append_with_rejects
from loadbay.parallel import parallel_map
from tests.helpers import assert_rows_equal, make_df, settings

parametrize_guarantees = pytest.mark.parametrize(
    "guarantee", [BEST_EFFORT, NO_DUPLICATES]
)


@parametrize_guarantees
def test_source_values_for_generated_column_are_ignored(spark, database, guarantee):
    table = database.create_table(
        "sums", "a int, total int, b int", generated={"total": '"a" + "b"'}
    )
    df = make_df(
        spark, "b int, total string, a int", (1, "ignored", 2), (None, "ignored", 3)
    )
    load(df, table, "append", reliabilityLevel=guarantee)
    assert_rows_equal(table.read(), [(2, 3, 1), (3, None, None)])


@parametrize_guarantees
def test_defaults_replace_nulls_unless_keep_nulls_is_set(spark, database, guarantee):
    defaults = {"level": "'it''s'", "step": "-1"}
    table = database.create_table(
        "levels", "id int, level string, step int", defaults=defaults
    )
    for row_id, keep_nulls in ((1, False), (2, True)):
        df = make_df(
            spark, "id int, level string, step int", (row_id, None, None), (None, "", 0)
        )
        load(df, table, "append", keepNulls=keep_nulls, reliabilityLevel=guarantee)
    assert_rows_equal(
        table.read(), [(1, "it's", -1), (2, None, None), (None, "", 0), (None, "", 0)]
    )


@parametrize_guarantees
def test_concurrent_loads_generate_unique_identity_values(spark, database, guarantee):
    table = database.create_table(
        "keyed", "key bigint, id bigint not null", identity="key"
    )
    parallel_map(
        spark,
        lambda _: load(
            spark.range(0, 50, 1, 3), table, "append", reliabilityLevel=guarantee
        ),
        range(2),
    )
    keys = [row.key for row in table.read().collect()]
    assert len(set(keys)) == 100 and min(keys) > 0


def test_identity_sequence_continues_after_explicit_values(spark, folders):
    table = folders.create_table(
        "keyed", "key bigint, id bigint not null", identity="key"
    )
    load(
        spark.range(1).selectExpr("id + 40 AS key", "id"),
        table,
        "append",
        keepIdentity=True,
    )
    load(spark.range(1, 2), table, "append")
    assert_rows_equal(table.read(), [(40, 0), (41, 1)])


@pytest.mark.parametrize("row", [(-1, "a"), (1, None)])
def test_constraint_violation_publishes_no_rows(spark, database, row):
    table = database.create_table(
        "checked", "amount int, word string not null", checks=('"amount" >= 0',)
    )
    options = {
        "reliabilityLevel": NO_DUPLICATES,
        "checkConstraints": True,
        "ignoreNullability": True,
    }
    load(
        make_df(spark, "amount int, word string", (None, "")),
        table,
        "append",
        **options,
    )
    with pytest.raises(LoadFailed, match="(?i)check constraint|null"):
        load(
            make_df(spark, "amount int, word string", (5, "fine"), row),
            table,
            "append",
            **options,
        )
    assert_rows_equal(table.read(), [(None, "")])


@pytest.mark.parametrize(
    "row", [("12", "long"), ("twelve", "ok"), ("99999999999", "ok")]
)
def test_load_fails_instead_of_truncating_or_nulling_values(spark, database, row):
    table = database.create_table("narrow", "amount int, code varchar(3)")
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        LoadFailed, match="a value of column"
    ):
        load(
            make_df(spark, "amount string, code string", row),
            table,
            "append",
            schemaCheckEnabled=False,
        )


@pytest.mark.parametrize(
    ("column_type", "exact", "lossy"),
    [
        ("int", "2.0D", "1.9D"),
        ("float", "0.5D", "0.1D"),
        ("double", "9007199254740992L", "9007199254740993L"),
        ("decimal(5,1)", "1.20", "1.25"),
        ("decimal(5,1)", "'01.20'", "'1.25'"),
        (
            "date",
            "TIMESTAMP_NTZ'2021-03-14 00:00:00'",
            "TIMESTAMP_NTZ'2021-03-14 08:00:00'",
        ),
        ("date", "'2021-03-14'", "'2021-03-14 08:00:00'"),
    ],
)
def test_load_without_schema_check_allows_only_lossless_casts(
    spark, folders, column_type, exact, lossy
):
    table = folders.create_table("narrow", f"value {column_type}")
    load(
        spark.sql(f"SELECT {exact} AS value"), table, "append", schemaCheckEnabled=False
    )
    with pytest.raises(LoadFailed, match="would not be the same"):
        load(
            spark.sql(f"SELECT {lossy} AS value"),
            table,
            "append",
            schemaCheckEnabled=False,
        )
    assert table.count() == 1


def test_char_column_is_padded(spark, database):
    table = database.table("codes")
    load(
        make_df(spark, "code string", ("a",), (None,)),
        table,
        createTableColumnTypes="CODE char(3)",
    )
    assert_rows_equal(table.read(), [("a  ",), (None,)])
    with pytest.raises(InvalidOption, match="no column other"):
        load(table.read(), table, "overwrite", createTableColumnTypes="other int")


def test_nested_columns_round_trip_through_strings(spark, database):
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456, UTC)
    df = spark.createDataFrame(
        [({"a": [1, None]}, (timestamp, b"\x00")), ({}, None)],
        "counts map<string, array<int>>, seen struct<at: timestamp, mark: binary>",
    )
    table = database.table("nested")
    load(df, table)
    load(df, table, "append")
    assert dict(table.read(as_stored=True).dtypes) == {
        "counts": "string",
        "seen": "string",
    }
    assert_rows_equal(table.read(), df.union(df))


def test_invalid_rows_are_written_intact_to_reject_table(spark, database):
    table = database.create_table("codes", "id int not null, code varchar(2)")
    rejects = database.table("rejects")
    df = make_df(
        spark, "code string, ID int", ("ab", 1), ("abc", 2), ("abc", None), (None, 3)
    )
    accepted, rejected = append_with_rejects(df, table, rejects)
    assert (accepted.rows_written, rejected.rows_written) == (2, 2)
    assert_rows_equal(table.read(), [(1, "ab"), (3, None)])
    assert_rows_equal(rejects.read(), [("abc", 2, "code"), ("abc", None, "id")])


@pytest.mark.parametrize(
    ("sql_type", "held", "not_held"),
    [
        ("tinyint", "255", "-1"),
        ("smallmoney", "-214748.3648", "214748.3648"),
        ("money", "922337203685477.5807", "922337203685477.5808"),
        ("datetime", "1753-01-01", "1752-12-31"),
        ("uniqueidentifier", "00000000-0000-0000-0000-0000000000aB", ""),
        ("datetimeoffset", "2021-03-14 02:30:00.1234567 -08:00", "2021-03-14 noon"),
    ],
)
def test_native_type_rejects_invalid_values(spark, folders, sql_type, held, not_held):
    column = ColumnDefinition.native("value", sql_type)
    table = folders.table("native")
    table.create(TableDefinition((column,)))
    valid_df, invalid_df = (
        spark.range(1).select(F.lit(text).cast(column.data_type).alias("value"))
        for text in (held, not_held)
    )
    with pytest.raises(LoadFailed, match=f"is no {sql_type}"):
        load(invalid_df, table, "append", ignoreNullability=True)
    append_with_rejects(valid_df.union(invalid_df), table, folders.table("rejects"))
    assert_rows_equal(table.read(), valid_df)


def test_copy_preserves_definition_identities_and_nulls_across_backends(
    spark, folders, derby
):
    rules = {
        "identity": "key",
        "defaults": {"amount": "7"},
        "generated": {"twice": '"amount" * 2'},
    }
    source_table = folders.create_table(
        "amounts", "key bigint, amount int, twice int", **rules
    )
    df = make_df(spark, "key bigint, amount int", (10, None), (20, 4))
    load(
        df,
        source_table,
        "append",
        keepIdentity=True,
        keepNulls=True,
        ignoreNullability=True,
    )
    copy_table(source_table, derby.table("amounts"))
    copy_table(derby.table("amounts"), folders.table("back"))
    assert_rows_equal(folders.table("back").read(), [(10, None, None), (20, 4, 8)])
