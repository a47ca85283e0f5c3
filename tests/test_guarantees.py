"""Tests for write guarantees under failures, retries, restarts and concurrent loads."""

import pytest
from pyspark.sql import functions as F

from loadbay import (
    BEST_EFFORT,
    NO_DUPLICATES,
    Action,
    RowsWhere,
    RowsWithSameKey,
    StagedLoad,
    load,
)
from loadbay.errors import InvalidOption, LoadbayError, LoadFailed, SchemaMismatch
from loadbay.parallel import parallel_map
from tests.helpers import assert_rows_equal, inject_task_failure

EXACTLY_ONCE_OPTIONS = {"reliabilityLevel": NO_DUPLICATES, "ignoreNullability": True}


def numbers(*ranges):
    return [(number,) for id_range in ranges for number in id_range]


@pytest.fixture
def table(spark, database):
    table = database.create_table("numbers", "id bigint")
    load(spark.range(-3, 0), table, "append", ignoreNullability=True)
    return table


@pytest.mark.parametrize("guarantee", [BEST_EFFORT, NO_DUPLICATES])
def test_failed_task_attempt_leaves_no_partial_writes(spark, table, guarantee):
    flaky_df = inject_task_failure(spark.range(0, 2000, 1, 4), "id", 900, attempts=1)
    result = load(flaky_df, table, "append", reliabilityLevel=guarantee, batchsize=50)
    assert result.rows_written == 2000
    assert_rows_equal(table.read(), numbers(range(-3, 2000)))


def test_failed_best_effort_load_commits_only_complete_partitions(spark, table):
    with pytest.raises(LoadFailed, match="provoked failure"):
        load(
            inject_task_failure(spark.range(0, 2000, 1, 4), "id", 900, attempts=9),
            table,
            "append",
            batchsize=50,
        )
    partition_counts_df = (
        table.read()
        .filter("id >= 0")
        .groupBy(F.floor(F.col("id") / 500).alias("partition"))
        .count()
    )
    assert all(
        row["count"] == 500 and row["partition"] != 1
        for row in partition_counts_df.collect()
    )


@pytest.mark.parametrize(
    ("mode", "truncate"), [("append", False), ("overwrite", False), ("overwrite", True)]
)
def test_failed_no_duplicates_load_leaves_table_unchanged(spark, table, mode, truncate):
    failing_df = inject_task_failure(spark.range(0, 2000, 1, 4), "id", 900, attempts=9)
    with pytest.raises(LoadFailed, match="(?s)nothing was published.*provoked failure"):
        load(failing_df, table, mode, truncate=truncate, **EXACTLY_ONCE_OPTIONS)
    assert_rows_equal(table.read(), numbers(range(-3, 0)))
    assert table.staging() == []


def test_staged_parts_are_deduplicated_and_published_atomically(spark, table):
    with StagedLoad(spark.range(1), table, "append", **EXACTLY_ONCE_OPTIONS) as staged:
        for part, df in (
            ("low", spark.range(5)),
            ("high", spark.range(5, 9)),
            ("low", spark.range(5)),
        ):
            staged.add(part, df)
        assert (table.count(), len(table.staging())) == (3, 2)
        assert staged.publish().rows_written == 9
    assert_rows_equal(table.read(), numbers(range(-3, 9)))
    assert table.staging() == []


def test_publish_fails_when_part_is_missing(spark, table):
    with StagedLoad(spark.range(1), table, "append", **EXACTLY_ONCE_OPTIONS) as staged:
        staged.add("good", spark.range(5))
        with pytest.raises(SchemaMismatch):
            staged.add("bad", spark.range(5).toDF("other"))
        with pytest.raises(LoadFailed, match="bad"):
            staged.publish()
    assert table.count() == 3


def test_load_is_idempotent_per_load_id_and_sequence(spark, table):
    actions = [
        load(
            spark.range(start, start + 2),
            table,
            "append",
            loadId=load_id,
            loadSequence=sequence,
            **EXACTLY_ONCE_OPTIONS,
        ).action
        for load_id, sequence, start in [
            ("a", 0, 0),
            ("a", 0, 50),
            ("a", 1, 2),
            ("a", 0, 60),
            ("b", 0, 4),
        ]
    ]
    assert actions == [
        Action.APPEND,
        Action.SKIP,
        Action.APPEND,
        Action.SKIP,
        Action.APPEND,
    ]
    assert_rows_equal(table.read(), numbers(range(-3, 6)))
    table.truncate()
    assert not table.has_published("a")


@pytest.mark.parametrize("guarantee", [BEST_EFFORT, NO_DUPLICATES])
@pytest.mark.parametrize("truncate", [False, True])
def test_load_id_can_be_reused_after_overwrite(spark, table, guarantee, truncate):
    load(spark.range(2), table, "append", loadId="a", **EXACTLY_ONCE_OPTIONS)
    load(
        spark.range(2, 4),
        table,
        "overwrite",
        truncate=truncate,
        **EXACTLY_ONCE_OPTIONS | {"reliabilityLevel": guarantee},
    )
    load(spark.range(2), table, "append", loadId="a", **EXACTLY_ONCE_OPTIONS)
    assert_rows_equal(table.read(), numbers(range(4)))


def test_repeated_overwrite_with_same_load_id_is_skipped(spark, table):
    actions = [
        load(
            spark.range(2), table, "overwrite", loadId="a", **EXACTLY_ONCE_OPTIONS
        ).action
        for _ in range(2)
    ]
    assert actions == [Action.RECREATE, Action.SKIP]


def test_stale_attempt_cannot_publish_after_restart(spark, table):
    with StagedLoad(
        spark.range(1), table, "append", loadId="a", **EXACTLY_ONCE_OPTIONS
    ) as stale_load:
        stale_load.add("all", spark.range(5))
        with StagedLoad(
            spark.range(1), table, "append", loadId="a", **EXACTLY_ONCE_OPTIONS
        ), pytest.raises(LoadbayError):
            stale_load.publish()
    assert table.count() == 3


def test_restart_discards_staging_only_for_same_load_id(spark, table):
    stale_load, other_load = (
        StagedLoad(
            spark.range(1), table, "append", loadId=load_id, **EXACTLY_ONCE_OPTIONS
        )
        for load_id in "ab"
    )
    stale_load.add("all", spark.range(100, 105))
    other_load.add("all", spark.range(5, 7))
    load(spark.range(5), table, "append", loadId="a", **EXACTLY_ONCE_OPTIONS)
    assert len(table.staging()) == 1
    with other_load:
        other_load.publish()
    assert_rows_equal(table.read(), numbers(range(-3, 7)))
    assert table.staging() == []


def test_concurrent_loads_all_commit(spark, table):
    def append(start):
        load(
            spark.range(start, start + 100),
            table,
            "append",
            loadId=f"from {start}",
            **EXACTLY_ONCE_OPTIONS,
        )

    parallel_map(spark, append, range(0, 600, 100))
    assert_rows_equal(table.read(), numbers(range(-3, 600)))
    assert table.staging() == []


def test_table_can_be_overwritten_from_itself(table):
    load(
        table.read().select((F.col("id") * 2).alias("id")),
        table,
        "overwrite",
        truncate=True,
        **EXACTLY_ONCE_OPTIONS,
    )
    assert_rows_equal(table.read(), [(-6,), (-4,), (-2,)])


@pytest.mark.parametrize(
    ("replacing", "kept"),
    [
        (RowsWhere('"k" >= 2'), [(1, "a"), (None, "d")]),
        (RowsWithSameKey(("k",)), [(1, "a"), (3, "c")]),
        (RowsWithSameKey(("k", "v")), [(1, "a"), (2, "b"), (2, "b"), (3, "c")]),
        (RowsWithSameKey(("k", "V")), [(1, "a"), (2, "b"), (2, "b"), (3, "c")]),
    ],
)
def test_replaces_rows_by_predicate_or_key(spark, database, replacing, kept):
    table = database.table("pairs")
    schema = "k int, v string"
    load(
        spark.createDataFrame(
            [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")], schema
        ),
        table,
    )
    new_rows = [(2, "x"), (None, "d")]
    load(
        spark.createDataFrame(new_rows, schema),
        table,
        "append",
        replacing=replacing,
        **EXACTLY_ONCE_OPTIONS,
    )
    assert_rows_equal(table.read(), kept + new_rows)
    assert table.staging() == []


def test_load_id_and_row_replacement_require_no_duplicates_guarantee(spark, table):
    with pytest.raises(InvalidOption):
        load(spark.range(1), table, "append", loadId="a")
    with pytest.raises(InvalidOption):
        load(spark.range(1), table, "append", replacing=RowsWhere("1 = 1"))


@pytest.mark.parametrize("key", [("id", "misspelled"), ()])
def test_upsert_rejects_unknown_or_empty_key(spark, table, key):
    with pytest.raises(InvalidOption, match="replacing"):
        load(
            spark.range(-1, 1),
            table,
            "append",
            replacing=RowsWithSameKey(key),
            **EXACTLY_ONCE_OPTIONS,
        )
    assert table.count() == 3
