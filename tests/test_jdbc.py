"""JDBC-specific tests: externally created tables, pushdown, staging recovery and SQL dialects."""

from contextlib import nullcontext

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import loadbay
from loadbay import (
    BEST_EFFORT,
    NO_DUPLICATES,
    ColumnDefinition,
    RowsWithSameKey,
    TableDefinition,
    load,
)
from loadbay.errors import CountMismatch, InvalidOption, LoadbayError, LoadFailed
from loadbay.plans.load_plan import plan_load
from loadbay.plans.names import TableName
from loadbay.plans.options import ISOLATION_LEVELS, LoadOptions
from loadbay.targets.dialects import PostgresDialect, TransactSqlDialect, detect_dialect
from loadbay.targets.jdbc import split_reads
from loadbay.targets.jdbc.connection import Connection
from loadbay.targets.jdbc.sign_in import JdbcAuth
from tests.helpers import assert_rows_equal, make_df, get_query_plan, settings
from tests.odd_tables import EMOJI


def execute(database, *statements):
    with database.connect() as connection:
        for statement in statements:
            connection.execute(statement)


@pytest.fixture
def numbers(spark, derby):
    table = derby.table("numbers")
    load(
        spark.range(100).selectExpr(
            "nullif(id, 0) AS id", "id * 2 AS twice", "'x' AS word"
        ),
        table,
    )
    return table


def test_external_table_definition_is_read_from_catalog(spark, derby):
    execute(
        derby,
        "CREATE TABLE gains (row_no INT GENERATED BY DEFAULT AS IDENTITY, net GENERATED ALWAYS AS (gain - loss), "
        "gain INT, loss INT DEFAULT 3, note VARCHAR(4))",
    )
    table = derby.table("gains")
    load(
        make_df(spark, "note string, loss int, gain int", ("four", None, 10)),
        table,
        "append",
    )
    assert_rows_equal(table.read(), [(1, 7, 10, 3, "four")])
    assert table.existing_definition().columns[-1].max_length == 4


def test_alter_table_invalidates_stored_definition(derby):
    table = derby.create_table("small", "tiny tinyint")
    assert table.read().dtypes == [("tiny", "tinyint")]
    execute(derby, 'ALTER TABLE "small" ADD COLUMN "more" BIGINT')
    assert table.read().columns == ["tiny", "more"]


def test_filters_and_projections_are_pushed_down_unless_disabled(numbers):
    pushed_df, unpushed_df = (
        numbers.read(pushDownPredicate=on).filter("id > 97").select("twice")
        for on in (True, False)
    )
    assert (
        'SELECT "twice" FROM "dbo"."numbers"  WHERE ("id" IS NOT NULL) AND ("id" > 97)'
        in get_query_plan(pushed_df)
    )
    assert 'SELECT "twice","id" FROM' in get_query_plan(
        unpushed_df
    ) and "WHERE" not in get_query_plan(unpushed_df)
    assert_rows_equal(pushed_df, [(196,), (198,)])
    assert_rows_equal(unpushed_df, pushed_df)


def test_partitioned_read_opens_one_connection_per_range_and_returns_all_rows(
    derby, numbers
):
    execute(derby, "CREATE TABLE sessions (started INT)")
    partitioning = {
        "partitionColumn": "id",
        "lowerBound": 20,
        "upperBound": 60,
        "numPartitions": 4,
        "fetchSize": 10,
    }
    df = numbers.read(
        **partitioning,
        queryTimeout=60,
        sessionInitStatement="INSERT INTO sessions VALUES (1)",
    )
    assert_rows_equal(df, numbers.read())
    assert derby.table("sessions").count() == 4


def test_wide_primary_key_range_is_read_in_parallel(derby):
    execute(derby, "CREATE TABLE keyed (note INT, id BIGINT PRIMARY KEY)")
    assert derby.table("keyed").read().rdd.getNumPartitions() == 1
    execute(derby, "INSERT INTO keyed VALUES (1, -1000000), (2, 5), (3, 2500000)")
    assert derby.table("keyed").read().rdd.getNumPartitions() == 4
    assert derby.table("keyed").read(numPartitions=2).rdd.getNumPartitions() == 2
    assert_rows_equal(
        derby.table("keyed").read("note <> 2"), [(1, -1000000), (3, 2500000)]
    )


def test_save_and_read_accept_same_options(spark, derby):
    partitioning = {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "9",
        "NUMPARTITIONS": "2",
    }
    options = {
        "URL": derby.url,
        "dbTable": "numbers",
        "customSchema": "id double",
        "truncate": "true",
        **partitioning,
    }
    for _ in range(2):
        loadbay.save(spark.range(9), "overwrite", options)
    assert loadbay.read(spark, options).dtypes == [("id", "double")]
    assert_rows_equal(loadbay.read(spark, options), spark.range(9))


def test_read_accepts_query_or_subquery_as_source(spark, derby, numbers):
    query = 'SELECT "twice" FROM "numbers" ORDER BY "twice" DESC {limit 2}'
    for source in ({"query": query}, {"DBTABLE": f"({query}) newest"}):
        assert_rows_equal(
            loadbay.read(spark, {"url": derby.url, **source}), [(198,), (196,)]
        )


def test_session_credentials_apply_to_all_replica_connections(spark, derby, numbers):
    # The password is a dummy value for this test.
    execute(derby, """CALL SYSCS_UTIL.SYSCS_CREATE_USER('"dbo"', 'made-up')""")
    with pytest.raises(Py4JJavaError, match="shutdown"):
        loadbay.connect(spark, derby.url.replace("create=true", "shutdown=true"))

    def connect_replica(password):
        with settings(
            spark,
            {
                "spark.loadbay.signIn.user": '"dbo"',
                "spark.loadbay.signIn.password": password,
            },
        ):
            return derby.replica(**JdbcAuth.from_session(spark).properties)

    assert connect_replica("made-up").table("numbers").read().count() == 100
    with pytest.raises(Py4JJavaError, match="authentication failure"):
        connect_replica("wrong")


def inject_duplicate_commits(monkeypatch, database, times):
    """Make one task commit twice in each of the first `times` writes, simulating a retry after executor loss."""
    original_append = database.append
    injections = iter(range(times))

    def append_with_duplicates(df, name, options):
        original_append(df, name, options)
        if next(injections, None) is not None:
            original_append(df.filter(F.col("loadbay_chunk") == 1), name, options)

    monkeypatch.setattr(database, "append", append_with_duplicates)


def test_duplicate_commit_is_restaged_and_source_duplicates_are_preserved(
    spark, derby, monkeypatch
):
    df = spark.range(0, 400, 1, 4).selectExpr("id % 3 AS rest")
    table = derby.table("rests")
    inject_duplicate_commits(monkeypatch, derby, times=2)
    assert load(df, table, reliabilityLevel=NO_DUPLICATES).rows_written == 400
    assert_rows_equal(table.read(), df)


@pytest.mark.parametrize(
    ("state", "rows_after"),
    [("40001", 105), ("40003", 100), ("23505", 100), (None, 100)],
)
def test_publish_is_retried_only_after_database_rollback(
    spark, numbers, monkeypatch, state, rows_after
):
    original_execute = Connection.execute
    errors = [spark._jvm.java.sql.SQLException("provoked failure", state)]

    def fail_once_after_insert(connection, sql, *parameters):
        affected_rows = original_execute(connection, sql, *parameters)
        if sql.startswith("INSERT") and errors:
            raise Py4JJavaError("provoked failure", errors.pop())
        return affected_rows

    monkeypatch.setattr(Connection, "execute", fail_once_after_insert)
    with (
        nullcontext()
        if rows_after > 100
        else pytest.raises(LoadFailed, match="provoked")
    ):
        load(
            numbers.read('"id" <= 5'),
            numbers,
            "append",
            reliabilityLevel=NO_DUPLICATES,
            ignoreNullability=True,
        )
    assert numbers.count() == rows_after and numbers.staging() == []


def test_persistent_duplicate_commits_fail_load(spark, derby, monkeypatch):
    table = derby.table("numbers")
    inject_duplicate_commits(monkeypatch, derby, times=99)
    with pytest.raises(CountMismatch):
        load(spark.range(0, 40, 1, 4), table, reliabilityLevel=NO_DUPLICATES)
    assert not table.exists() and table.staging() == []


@pytest.mark.parametrize(
    "option",
    [
        {"isolationLevel": "SNAPSHOT"},
        {"checkConstraints": False},
        {"fireTriggers": False},
    ],
)
def test_unsupported_option_is_rejected_before_overwrite(spark, numbers, option):
    with pytest.raises(InvalidOption, match=next(iter(option))):
        load(spark.range(1), numbers, "overwrite", **option)
    assert numbers.count() == 100


def test_table_is_not_dropped_if_it_cannot_be_recreated(spark, numbers):
    with pytest.raises(LoadbayError, match="no type for column pause"):
        load(spark.sql("SELECT INTERVAL '1' DAY AS pause"), numbers, "overwrite")
    with pytest.raises(InvalidOption, match="createTableColumnTypes"):
        load(
            spark.range(1),
            numbers,
            "overwrite",
            createTableColumnTypes="id no_such_type",
        )
    assert numbers.count() == 100


@pytest.mark.parametrize(
    "level", ["READ_UNCOMMITTED", "READ_COMMITTED", "REPEATABLE_READ", "SERIALIZABLE"]
)
@pytest.mark.parametrize("guarantee", [BEST_EFFORT, NO_DUPLICATES])
def test_table_lock_is_held_at_configured_isolation_level(
    spark, derby, monkeypatch, level, guarantee
):
    table = derby.create_table("numbers", "id bigint not null")
    original_execute = Connection.execute
    observed = []
    locks_sql = "SELECT mode FROM SYSCS_DIAG.LOCK_TABLE WHERE tablename = 'numbers' AND type = 'TABLE'"

    def spy_on_insert(connection, sql, *parameters):
        if sql.startswith("INSERT"):
            observed.append(
                (
                    connection.java.getTransactionIsolation(),
                    ("X",) in connection.select(locks_sql),
                )
            )
        return original_execute(connection, sql, *parameters)

    monkeypatch.setattr(Connection, "execute", spy_on_insert)
    load(spark.range(5), table, "append", isolationLevel=level)
    load(
        spark.range(5),
        table,
        "append",
        isolationLevel=level,
        tableLock=True,
        reliabilityLevel=guarantee,
    )
    assert observed == [(ISOLATION_LEVELS[level], True)]
    assert table.count() == 10 and table.staging() == []


@pytest.mark.parametrize("guarantee", [BEST_EFFORT, NO_DUPLICATES])
def test_existing_varchar_column_accepts_nulls_and_never_truncates(
    spark, derby, guarantee
):
    execute(derby, "CREATE TABLE notes (note VARCHAR(4))")
    table = derby.table("notes")
    notes = [(None,), ("",), ("ab  ",), (EMOJI * 2,)]
    load(
        make_df(spark, "note string", *notes),
        table,
        "append",
        reliabilityLevel=guarantee,
    )
    with pytest.raises(LoadFailed, match="NOTE is longer than 4"):
        load(
            make_df(spark, "note string", (EMOJI * 2 + " ",)),
            table,
            "append",
            reliabilityLevel=guarantee,
        )
    assert_rows_equal(table.read(), notes)


@pytest.mark.parametrize("guarantee", [BEST_EFFORT, NO_DUPLICATES])
def test_triggers_fire_once_per_row(spark, derby, guarantee):
    action = "INSERT INTO audit VALUES (n.id)"
    trigger = f"CREATE TRIGGER noted AFTER INSERT ON items REFERENCING NEW AS n FOR EACH ROW {action}"
    execute(
        derby,
        "CREATE TABLE items (id BIGINT NOT NULL)",
        "CREATE TABLE audit (id BIGINT)",
        trigger,
    )
    load(
        spark.range(0, 5, 1, 1),
        derby.table("items"),
        "append",
        fireTriggers=True,
        reliabilityLevel=guarantee,
    )
    assert_rows_equal(derby.table("audit").read(), spark.range(5))


def test_string_keys_match_exactly_and_oversized_keys_are_rejected(spark, derby):
    table = derby.table("words")
    max_length_key = "x" * derby.dialect.longest_key
    load(make_df(spark, "word string", ("a",), ("a ",), (max_length_key + "y",)), table)
    upsert_options = {
        "replacing": RowsWithSameKey(("word",)),
        "reliabilityLevel": NO_DUPLICATES,
    }
    load(
        make_df(spark, "word string", ("a",), (max_length_key,)),
        table,
        "append",
        **upsert_options,
    )
    with pytest.raises(InvalidOption, match="more than 32672"):
        load(
            make_df(spark, "word string", (max_length_key + "z",)),
            table,
            "append",
            **upsert_options,
        )
    assert_rows_equal(
        table.read(), [("a",), ("a ",), (max_length_key,), (max_length_key + "y",)]
    )


@pytest.mark.parametrize(
    "value",
    [
        "id * 90000000000000000",
        "CAST(id / 3 AS DECIMAL(9, 2))",
        "date_add(DATE'2021-01-01', CAST(id AS INT))",
        "timestamp_seconds(id * 1000)",
        "repeat('x', CAST(id AS INT))",
    ],
)
def test_table_without_primary_key_is_read_in_parallel(
    spark, derby, monkeypatch, value
):
    df = spark.range(100).selectExpr(
        f"if(id > 0, {value}, NULL) AS value", "true AS flag"
    )
    table = derby.table("rows")
    load(df, table)
    assert table.read(numPartitions=3).rdd.getNumPartitions() == 3
    monkeypatch.setattr(split_reads, "ROWS_PER_CONNECTION", 25)
    partition_sizes = [
        size
        for _, size in table.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and all(
        20 <= size <= 30 for size in partition_sizes
    )
    assert_rows_equal(table.read(), df)


def test_create_table_ddl_is_dialect_specific(spark):
    rules = {
        "identity": "id",
        "generated": {"next": '"id" + 1'},
        "defaults": {"code": "'x'"},
        "options": "TAIL",
    }
    definition = TableDefinition.of(
        "id bigint, code varchar(8), body string, flag boolean, next bigint", **rules
    )
    assert detect_dialect("any", ["DATETIME2", "uniqueidentifier"]).create_table(
        "t", definition
    ) == (
        'CREATE TABLE t ("id" BIGINT IDENTITY(1, 1) NOT NULL, "code" NVARCHAR(8) DEFAULT \'x\', '
        '"body" NVARCHAR(MAX), "flag" BIT, "next" AS ("id" + 1)) TAIL'
    )
    assert PostgresDialect().create_table("t", definition) == (
        'CREATE TABLE t ("id" BIGINT GENERATED BY DEFAULT AS IDENTITY NOT NULL, "code" VARCHAR(8) DEFAULT \'x\', '
        '"body" TEXT, "flag" BOOLEAN, "next" BIGINT GENERATED ALWAYS AS ("id" + 1) STORED) TAIL'
    )
    assert (
        TransactSqlDialect().column_type(ColumnDefinition.native("price", "money"))
        == "money"
    )


def test_load_options_apply_to_bulk_copy_and_publish_statements(spark):
    options = LoadOptions.parse(
        {"tableLock": True, "keepIdentity": True, "fireTriggers": True}
    )
    properties = TransactSqlDialect().bulk_properties(options)
    assert properties["bulkCopyForBatchInsertTableLock"] == "true"
    assert properties["bulkCopyForBatchInsertCheckConstraints"] == "false"

    schema = StructType.fromDDL("id bigint not null")
    plan = plan_load(
        schema,
        TableName("s", "t"),
        TableDefinition.of(schema, identity="id"),
        "append",
        options,
        False,
    )
    assert TransactSqlDialect().around_insert(
        "t", plan, [("check", "positive"), ("trigger", "audit")]
    ) == [
        (
            'ALTER TABLE t NOCHECK CONSTRAINT "positive"',
            'ALTER TABLE t CHECK CONSTRAINT "positive"',
        ),
        ("SET IDENTITY_INSERT t ON", "SET IDENTITY_INSERT t OFF"),
    ]
