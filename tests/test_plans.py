"""Tests for load planning: table names, options, table definitions and schema validation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from loadbay import ColumnDefinition, TableDefinition
from loadbay.errors import InvalidName, InvalidOption
from loadbay.jobs.planned_loads import (
    REPORTED_OPTIONS,
    load_option_validation,
    table_name_resolution,
)
from loadbay.plans.definition import ShardMembership
from loadbay.plans.names import TableName
from loadbay.plans.options import LoadOptions, ReadOptions
from loadbay.plans.reconcile import reconcile_schema, same_schema
from loadbay.targets.jdbc.sign_in import JdbcAuth
from tests import odd_tables
from tests.helpers import assert_rows_equal

FIELDS = [
    StructField("id", LongType(), False),
    StructField("small", ShortType()),
    StructField("first word", StringType()),
    StructField("last.word", StringType()),
]
TABLE = TableDefinition.of(
    StructType([StructField("twice", LongType()), *FIELDS]),
    generated={"twice": '"id" * 2'},
)


def get_findings(fields, case_sensitive=False, **options):
    findings = reconcile_schema(
        StructType(fields), TABLE, LoadOptions.parse(options), case_sensitive
    ).findings
    return [(finding.rule, finding.column) for finding in findings]


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("t", TableName("dbo", "t")),
        ("d..t", TableName("dbo", "t", "d")),
        ("[a.b]", TableName("dbo", "a.b")),
        ("[d].[a]]b].[ C ]", TableName("a]b", " C ", "d")),
    ],
)
def test_table_names_are_parsed(text, name):
    assert TableName.parse(text) == name


@pytest.mark.parametrize("text", ["", "s.", "[]", "[t", "t]", "[a]b", "a.b.c.d"])
def test_malformed_table_names_are_rejected(text):
    with pytest.raises(InvalidName):
        TableName.parse(text)


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab.[] \n", min_size=1), min_size=2, max_size=3))
def test_table_name_round_trips_through_string(parts):
    assert TableName.parse(str(TableName(*parts))) == TableName(*parts)


def test_option_keys_are_case_insensitive_and_last_value_wins():
    options = LoadOptions.parse(
        {
            "BATCHSIZE": "oops",
            "batchSize": 7,
            "TableLock": "TRUE",
            "applicationName": "x",
        }
    )
    assert (options.batch_size, options.table_lock, options.passed_on) == (
        7,
        True,
        {"applicationName": "x"},
    )
    assert (
        LoadOptions.parse({"vendorIsolationLevel": "SNAPSHOT"}).isolation_level
        == "SNAPSHOT"
    )


def test_isolation_connection_property_is_passed_through():
    assert LoadOptions.parse({"defaultIsolationLevel": 2}).passed_on == {
        "defaultIsolationLevel": "2"
    }


def test_load_defaults_to_best_effort_with_schema_check():
    options = LoadOptions.parse(None)
    assert (options.reliability_level, options.isolation_level) == (
        "BEST_EFFORT",
        "READ_COMMITTED",
    )
    assert options.schema_check_enabled and not (
        options.keep_nulls or options.table_lock or options.fire_triggers
    )


@pytest.mark.parametrize(
    ("key", "value"),
    [
        ("numPartitions", 0),
        ("batchsize", "-1"),
        ("truncate", "yes"),
        ("isolationLevel", "NONE"),
        ("loadId", "a"),
    ],
)
def test_invalid_option_error_reports_key(key, value):
    with pytest.raises(InvalidOption, match=key) as exc_info:
        LoadOptions.parse({key.upper(): value})
    assert exc_info.value.key == key.lower()


def test_partitioned_read_requires_all_four_options():
    with pytest.raises(InvalidOption, match="lowerBound"):
        ReadOptions.parse({"partitionColumn": "id", "numPartitions": 2})


@settings(database=None, deadline=None)
@given(
    st.permutations(FIELDS),
    st.lists(st.sampled_from([str, str.upper, str.title]), min_size=4, max_size=4),
)
def test_column_mapping_ignores_order_and_case(fields, case_fns):
    source_fields = [
        StructField(case_fn(f.name), f.dataType, f.nullable)
        for f, case_fn in zip(fields, case_fns)
    ]
    match = reconcile_schema(
        StructType(source_fields), TABLE, LoadOptions(), case_sensitive=False
    )
    assert match.findings == []
    assert [(field.name.lower(), column.name) for field, column in match.pairs] == [
        (f.name, f.name) for f in FIELDS
    ]


def test_each_kind_of_schema_mismatch_is_detected():
    id_field, _, *string_fields = FIELDS
    assert get_findings([*FIELDS, StructField("TWICE", StringType())]) == []
    assert (
        get_findings([id_field, StructField("small", ByteType()), *string_fields]) == []
    )
    assert get_findings(
        [id_field, StructField("small", IntegerType()), *string_fields]
    ) == [("type", "small")]
    assert get_findings([*FIELDS, StructField("SMALL", ShortType())]) == [
        ("ambiguous", "small")
    ]
    assert get_findings(
        [id_field, StructField("SMALL", ShortType()), *string_fields], True
    ) == [
        ("missing", "small"),
        ("extra", "SMALL"),
    ]
    nullable = [StructField("id", LongType()), *FIELDS[1:]]
    assert (get_findings(nullable), get_findings(nullable, ignoreNullability=True)) == (
        [("nullability", "id")],
        [],
    )


def test_findings_are_reported_as_dataframe(spark):
    match = reconcile_schema(
        StructType([StructField("id", IntegerType(), False), *FIELDS[1:3]]),
        TABLE,
        LoadOptions(),
        False,
    )
    assert_rows_equal(
        match.report(spark),
        [("type", "id", "int", "bigint"), ("missing", "last.word", None, None)],
    )


def test_schema_comparison_ignores_metadata():
    assert same_schema(
        StructType(FIELDS[:1]),
        StructType([StructField("id", LongType(), False, {"note": "x"})]),
    )
    assert not same_schema(
        StructType(FIELDS[:1]), StructType([StructField("id", LongType())])
    )


def test_table_definition_round_trips_through_json(spark):
    rules = {
        "checks": ('"id" > 0',),
        "membership": ShardMembership("table", 1, (0, 1)),
        "policy": "REPLICATED",
    }
    definition = TableDefinition.of(
        "id bigint, code char(3), tags map<string, array<int>>", identity="id", **rules
    )
    assert TableDefinition.from_json(definition.to_json()) == definition
    assert (
        ColumnDefinition.native("price", "NUMERIC(10, 3)").data_type.simpleString()
        == "decimal(10,3)"
    )


def test_bulk_name_resolution_matches_table_name_parser(spark, odd_dir):
    def resolve_name(text):
        try:
            name = TableName.parse(text or "")
        except InvalidName:
            return False, None, None, None
        return True, name.database, name.schema, name.table

    expected = [
        (request[0], *resolve_name(request[3]))
        for request in odd_tables.load_requests()
    ]
    assert_rows_equal(table_name_resolution(spark, odd_dir), expected)


def test_bulk_option_validation_matches_load_options_parser(spark, odd_dir):
    rows_by_load_id = {
        row.load_id: row for row in load_option_validation(spark, odd_dir).collect()
    }
    for load_id, *_, option_pairs, _ in odd_tables.load_requests():
        row = rows_by_load_id[load_id]
        if row.invalid_count:
            with pytest.raises(InvalidOption):
                LoadOptions.parse(dict(option_pairs))
        else:
            options = LoadOptions.parse(dict(option_pairs or []))
            assert all(
                row[column] == getattr(options, field)
                for column, field in REPORTED_OPTIONS.items()
            )


# These credentials are dummy values for this test.
@pytest.mark.parametrize(
    ("credentials", "method"),
    [
        ({}, "platform"),
        ({"accessToken": "made-up"}, "token"),
        ({"user": "someone", "password": "made-up"}, "directory_password"),
        ({"principal": "someone@EXAMPLE.ORG", "keytab": "made-up.keytab"}, "key_file"),
    ],
)
def test_auth_methods_enable_encryption_and_redact_secrets(credentials, method):
    auth = JdbcAuth.of(**credentials)
    assert auth.method == method and "made-up" not in repr(auth)
    assert {
        **credentials,
        "encrypt": "true",
        "trustServerCertificate": "false",
    }.items() <= auth.properties.items()


def test_incomplete_credentials_are_rejected():
    with pytest.raises(InvalidOption, match="user and password"):
        JdbcAuth.of(user="someone")
