"""Tests for tables sharded across folder-backed or JDBC nodes."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import loadbay
from loadbay import (
    NO_DUPLICATES,
    REPLICATED,
    ROUND_ROBIN,
    ColumnDefinition,
    TableDefinition,
    load,
)
from loadbay.errors import (
    LoadFailed,
    NoSuchTable,
    PlacementRefused,
    ReadOnlyDatabase,
    SchemaMismatch,
)
from loadbay.operators import shards
from loadbay.streaming.sinks import MicroBatch, append_once
from loadbay.targets.sharded import ShardedDatabase
from tests.helpers import (
    assert_rows_equal,
    make_derby_url,
    inject_task_failure,
    make_df,
    settings,
)


@pytest.fixture(params=["folders", "derby"])
def nodes(request, spark, tmp_path) -> ShardedDatabase:
    addresses = [
        (
            f"{tmp_path}/{node_no}/depot"
            if request.param == "folders"
            else make_derby_url()
        )
        for node_no in range(3)
    ]
    return loadbay.connect(spark, addresses)


def with_last_node_read_only(sharded_db):
    return ShardedDatabase(
        sharded_db.spark, {**sharded_db.nodes, 2: sharded_db.nodes[2].replica()}
    )


def test_partitions_are_assigned_round_robin_and_task_retry_is_idempotent(spark, nodes):
    table = nodes.table("numbers")
    result = load(
        inject_task_failure(spark.range(0, 70, 1, 7), "id", 45, attempts=1), table
    )
    assert_rows_equal(
        table.read_nodes(), [(row_id, row_id // 10 % 3) for row_id in range(70)]
    )
    assert result.rows_by_writer == {0: 30, 1: 20, 2: 20}


def test_row_level_round_robin_balances_skewed_partitions(spark, nodes):
    skewed_df = spark.range(0, 300, 1, 1).union(spark.range(300, 303, 1, 1))
    assert load(
        skewed_df, nodes.table("numbers"), dataPoolSpread="ROWS"
    ).rows_by_writer == {0: 101, 1: 101, 2: 101}
    assert_rows_equal(nodes.table("numbers").read(), skewed_df)


def test_every_node_applies_defaults_and_generated_columns(spark, nodes):
    table_options = {
        "defaults": {"a": "5"},
        "generated": {"twice": '"a" * 2'},
        "slice_by": '"a"',
    }
    table = nodes.create_table("doubles", "twice int, a int", **table_options)
    load(
        make_df(spark, "a int", (1,), (None,), (3,), (4,)),
        table,
        "append",
        dataPoolSpread="ROWS",
        numPartitions=2,
    )
    assert_rows_equal(
        nodes.query('SELECT * FROM "doubles" WHERE "a" > 1'), [(10, 5), (6, 3), (8, 4)]
    )


def test_replicas_are_identical_for_nondeterministic_input(spark, nodes):
    table = nodes.table("draws")
    result = load(
        spark.range(20).select(F.expr("uuid()").alias("draw")),
        table,
        dataPoolDistPolicy=REPLICATED,
    )
    assert result.rows_written == table.count() == 20
    assert_rows_equal(
        table.read_nodes().groupBy("draw").count().select("count"), [(3,)] * 20
    )


@pytest.mark.parametrize(
    ("columns", "options", "error"),
    [
        (["id"], {"dataPoolDistPolicy": REPLICATED}, PlacementRefused),
        (["id"], {"dataPoolDistPolicy": "HASH"}, PlacementRefused),
        (["id"], {"reliabilityLevel": NO_DUPLICATES}, PlacementRefused),
        (["other"], {}, SchemaMismatch),
    ],
)
def test_incompatible_load_is_rejected_before_any_shard_is_truncated(
    spark, nodes, columns, options, error
):
    table = nodes.table("numbers")
    load(spark.range(6), table)
    with pytest.raises(error):
        load(
            spark.range(1).toDF(*columns), table, "overwrite", truncate=True, **options
        )
    assert table.count() == 6


def test_missing_shard_fails_round_robin_read_but_not_replicated_read(spark, nodes):
    for policy in (ROUND_ROBIN, REPLICATED):
        load(spark.range(6), nodes.table(policy), dataPoolDistPolicy=policy)
        nodes.table(policy).shards[0].drop()
    assert nodes.table(REPLICATED).count() == 6
    with pytest.raises(NoSuchTable, match=r"nodes \[0\]"):
        nodes.table(ROUND_ROBIN).read()


def listing(sharded_db, *node_numbers):
    return ShardedDatabase(
        sharded_db.spark, [sharded_db.nodes[node_no] for node_no in node_numbers]
    )


def test_incomplete_node_list_is_rejected_before_any_read_or_write(spark, nodes):
    load(spark.range(0, 30, 1, 3), nodes.table("numbers"))
    partial_table = listing(nodes, 0, 2).table("numbers")
    loads = (
        partial(load, spark.range(3), partial_table, mode)
        for mode in ("append", "overwrite")
    )
    for action in (
        partial_table.read,
        partial_table.count,
        partial_table.read_nodes,
        partial_table.truncate,
        *loads,
    ):
        with pytest.raises(NoSuchTable, match=r"nodes \[1\]"):
            action()
    assert nodes.table("numbers").count() == 30


def test_load_resumes_correctly_with_reordered_node_list(spark, nodes):
    table = nodes.create_table("numbers", "id bigint")
    with pytest.raises(ReadOnlyDatabase):
        shards.append_once_per_node(
            spark.range(60), with_last_node_read_only(nodes).table("numbers"), "first"
        )
    shards.append_once_per_node(
        spark.range(60), listing(nodes, 2, 0, 1).table("numbers"), "first"
    )
    assert_rows_equal(table.read(), spark.range(60))


def test_shards_from_different_tables_are_rejected(spark, nodes):
    listing(nodes, 0, 1).create_table("numbers", "id bigint")
    listing(nodes, 2).create_table("numbers", "id bigint")
    with pytest.raises(PlacementRefused, match="different tables"):
        nodes.table("numbers").read()


def test_externally_created_shards_accept_appends_after_registration(spark, nodes):
    for node_no, node in nodes.nodes.items():
        load(spark.range(node_no, node_no + 1), node.table("numbers"))
        node.create_table("unlike", "id int" if node_no else "id bigint")
    table = nodes.table("numbers")
    with pytest.raises(PlacementRefused, match="registered"):
        load(spark.range(3, 6, 1, 3), table, "append")
    table.register_nodes(ROUND_ROBIN)
    load(spark.range(3, 6, 1, 3), listing(nodes, 2, 1, 0).table("numbers"), "append")
    assert_rows_equal(table.read_nodes(), [(row_id, row_id % 3) for row_id in range(6)])
    for name, message in (
        ("numbers", "in another way"),
        ("unlike", "another definition"),
    ):
        with pytest.raises(PlacementRefused, match=message):
            nodes.table(name).register_nodes(REPLICATED)


def test_repair_rewrites_only_inconsistent_keys_and_is_idempotent(spark, nodes):
    table = nodes.create_table("words", "id int, word string")
    schema = "id int, word string"
    existing_rows = (
        (1, "sound", 2),
        (2, "doubled", 0),
        (2, "doubled", 1),
        (3, "changed", 1),
        (9, "unknown", 0),
    )
    shards.restore_nodes(
        make_df(spark, f"{schema}, node_no int", *existing_rows), table
    )
    source_df = make_df(
        spark, schema, (1, "sound"), (2, "doubled"), (3, None), (4, "lost")
    )
    assert [shards.repair_table(source_df, table, "id").count() for _ in range(2)] == [
        4,
        0,
    ]
    assert_rows_equal(table.read(), source_df)
    assert_rows_equal(table.read_nodes().filter("id = 1"), existing_rows[:1])


def test_large_object_types_cannot_be_sharded(nodes):
    with pytest.raises(PlacementRefused, match="xml"):
        nodes.table("pages").create(
            TableDefinition((ColumnDefinition.native("body", "xml"),))
        )


@pytest.mark.parametrize("policy", [ROUND_ROBIN, REPLICATED])
def test_interrupted_append_resumes_with_repartitioned_input(spark, nodes, policy):
    df = spark.range(60).selectExpr("id % 40 AS rest")
    table = nodes.create_table("rests", df.schema, policy=policy)
    with pytest.raises(ReadOnlyDatabase):
        shards.append_once_per_node(
            df, with_last_node_read_only(nodes).table("rests"), "first"
        )
    assert table.shards[0].count() > 0 == table.shards[2].count()
    for _ in range(2):
        shards.append_once_per_node(df.repartition(5), table, "first")
    assert_rows_equal(table.read(), df)
    assert table.read_nodes().count() == (180 if policy == REPLICATED else 60)


def test_replayed_micro_batch_is_written_once_per_node(spark, nodes):
    table = nodes.create_table("numbers", "id bigint")
    for batch_id in (0, 1, 1):
        append_once(table)(
            MicroBatch(
                spark.range(batch_id * 10, batch_id * 10 + 10), "stream", batch_id
            )
        )
    assert_rows_equal(table.read(), spark.range(20))


def test_interrupted_deduplication_loses_no_data(spark, nodes):
    table = nodes.create_table("words", "word string")
    existing_rows = [
        ("a", 0),
        ("a", 0),
        ("a", 2),
        (None, 1),
        (None, 2),
        ("b", 2),
        ("b", 2),
    ]
    shards.restore_nodes(
        make_df(spark, "word string, node_no int", *existing_rows), table
    )
    with pytest.raises(ReadOnlyDatabase):
        shards.deduplicate_shards(with_last_node_read_only(nodes).table("words"))
    assert_rows_equal(table.read_nodes(), existing_rows[1:])
    shards.deduplicate_shards(table)
    assert_rows_equal(table.read_nodes(), [("a", 0), (None, 1), ("b", 2)])


def test_row_routed_to_unknown_node_fails_write(spark, nodes):
    with pytest.raises(LoadFailed, match="meant for a node"):
        shards.restore_nodes(
            make_df(spark, "id int, node_no int", (1, 3)),
            nodes.create_table("numbers", "id int"),
        )


def test_data_pool_is_resolved_by_name_from_session_config(spark, tmp_path):
    options = {"dataPoolDataSource": "main", "dbtable": "numbers"}
    with pytest.raises(PlacementRefused, match="no nodes"):
        loadbay.save(spark.range(4), "append", options)
    with settings(
        spark, {"spark.loadbay.pool.main": f"{tmp_path}/depot {make_derby_url()}"}
    ):
        loadbay.save(spark.range(0, 4, 1, 2), "append", options)
        assert_rows_equal(loadbay.read(spark, options), spark.range(4))
