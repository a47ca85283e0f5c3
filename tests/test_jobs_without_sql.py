"""Check jobs whose output is only partly specified against plain Python, on edge-case data."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from loadbay.jobs import (
    census,
    column_types,
    feed,
    reads,
    recovery,
    sales,
    sharding,
    table_rules,
)
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    json_object,
    collect_rows,
)


def test_sharded_census_load_writes_each_record_twice_and_balances_nodes(
    spark, odd_dir
):
    result_df = census.census_sharded_load(spark, odd_dir)
    assert_matches_sql(
        result_df.drop("node_no"), census.CENSUS_RECORDS_TWICE_SQL, odd_dir
    )
    counts_by_node = dict(result_df.groupBy("node_no").count().collect())
    assert set(counts_by_node) == {0, 1, 2, 3}
    assert max(counts_by_node.values()) - min(counts_by_node.values()) <= 2


def test_resharding_preserves_all_rows_and_balances_nodes(spark, odd_dir):
    rows = [
        (row[0], *row[3:], *[None] * (8 - len(row)))
        for row in odd_tables.node_copies()
        if row[1] == "ROUND_ROBIN"
    ]
    resharded_df = sharding.reshard_to_more_nodes(spark, odd_dir)
    assert_rows_equal(resharded_df.drop("node_no"), rows)
    counts_by_node = dict(resharded_df.groupBy("node_no").count().collect())
    assert set(counts_by_node) == set(range(6))
    assert all(abs(count - len(rows) / 6) <= 3 for count in counts_by_node.values())


def test_partition_write_counts_sum_to_source_count(spark, odd_dir):
    source_count = len(odd_tables.store_sales())
    partitions = sales.partition_write_counts(spark, odd_dir).collect()
    assert [row.partition_no for row in partitions] == [0, 1, 2, 3]
    assert all(
        row.rows_written > 0 and row.source_rows == row.target_rows == source_count
        for row in partitions
    )
    assert sum(row.rows_written for row in partitions) == source_count


def test_benchmark_covers_all_overwrite_strategies(spark, odd_dir):
    timings = sales.store_sales_load_benchmark(spark, odd_dir).collect()
    strategies = {
        (level, lock)
        for level in ("BEST_EFFORT", "NO_DUPLICATES")
        for lock in (False, True)
    }
    assert {(row.writer, row.table_lock) for row in timings} == {
        ("PLAIN", False),
        *strategies,
    }
    for row in timings:
        assert (row.runs, row.row_count) == (3, len(odd_tables.store_sales()))
        assert row.rows_per_second * row.mean_seconds == pytest.approx(row.row_count)


def test_identity_keys_are_preserved_or_generated(spark, odd_dir):
    entries = odd_tables.entries()
    result_df = table_rules.identity_column_load(spark, odd_dir)
    assert_rows_equal(
        result_df.filter("keep_identity"),
        [(True, row[0], row[0], row[2]) for row in entries],
    )
    generated_df = result_df.filter("NOT keep_identity")
    assert_rows_equal(
        generated_df.select("source_id", "entry_word"),
        [(row[0], row[2]) for row in entries],
    )
    assert_rows_equal(
        generated_df.select("entry_key"), [(key + 1,) for key in range(len(entries))]
    )


def test_nested_values_round_trip_through_json(spark, odd_dir):
    def drop_null_fields(origin):
        return origin and {
            key: value for key, value in origin.items() if value is not None
        }

    source_df = spark.read.parquet(f"{odd_dir}/typed_rows.parquet").select(
        "row_id", "v_tags", "v_origin"
    )
    result_df = column_types.nested_json_round_trip(spark, odd_dir)
    assert_rows_equal(result_df.select(*source_df.columns), source_df)
    for row in result_df.toArrow().to_pylist():
        assert (row["tags_json"] and json.loads(row["tags_json"])) == row["v_tags"]
        assert drop_null_fields(
            row["origin_json"] and json.loads(row["origin_json"])
        ) == drop_null_fields(row["v_origin"])
        assert "null" not in (row["tags_json"], row["origin_json"])


def test_native_type_report_counts_overflowing_values(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/typed_rows.parquet").toArrow().to_pylist()
    report = column_types.native_type_fit_report(spark, odd_dir).collect()
    validators = {
        "tinyint": lambda value: value >= 0,
        "smallmoney": lambda value: -(2**31) <= value * 10_000 < 2**31,
        "money": lambda value: -(2**63) <= value * 10_000 < 2**63,
        **dict.fromkeys(("char(8)", "varchar(8)"), lambda value: len(value) <= 8),
        **dict.fromkeys(
            ("nchar(8)", "nvarchar(8)"),
            lambda value: len(value.encode("utf-16-le")) <= 16,
        ),
    }
    assert len({row.sql_type for row in report}) == 27
    for name, sql_type, value_count, overflow_count in report:
        values = [row[name] for row in rows if row[name] is not None]
        expected_overflows = (
            sum(not validators[sql_type](value) for value in values)
            if sql_type in validators
            else 0
        )
        assert (value_count, overflow_count) == (len(values), expected_overflows)


def test_only_unlocked_best_effort_load_allows_partial_reads(spark, odd_dir):
    rows = odd_tables.store_sales()
    trials = sales.isolated_load_under_readers(spark, odd_dir).collect()
    initial_count = sum(
        len(row) > 2 and row[2] is not None and row[2] < sales.START_OF_2023
        for row in rows
    )
    assert {trial[:2] for trial in trials} == set(
        product(("BEST_EFFORT", "NO_DUPLICATES"), (False, True))
    )
    assert all(
        (trial.rows_before, trial.rows_after) == (initial_count, len(rows))
        for trial in trials
    )
    assert all(
        trial.partial_reads == 0
        for trial in trials
        if trial[:2] != ("BEST_EFFORT", False)
    )


def test_migration_reports_exact_column_totals(spark, odd_dir):
    def to_number(value):
        if isinstance(value, datetime):
            return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        if isinstance(value, date):
            return (value - date(1970, 1, 1)).days
        return len(value.encode()) if isinstance(value, str) else value

    expected = [
        (
            table,
            ordinal,
            name,
            len(values),
            values.count(None),
            sum(to_number(v) for v in values if v is not None),
        )
        for table in recovery.MIGRATED_TABLES
        for ordinal, (name, values) in enumerate(
            pq.read_table(f"{odd_dir}/{table}.parquet").to_pydict().items(), 1
        )
    ]
    assert_rows_equal(recovery.database_migration(spark, odd_dir), expected)


def test_line_items_reference_generated_order_keys(spark, tmp_path):
    line_items = (5, 1, 10), (5, 1, 10), (5, None, None), (6, 1, 11), (9, 2, 12)
    odd_tables.write_table(tmp_path, "lineitem", line_items)
    odd_tables.write_table(tmp_path, "orders", [(5, 1), (6, None), (7, 1)])
    df = table_rules.orders_with_lines_load(spark, str(tmp_path))
    matched = [
        ("line", key, {5: 1, 6: None}[key], *rest) for key, *rest in line_items[:4]
    ]
    assert_rows_equal(
        df.drop("order_id"),
        [*matched, ("empty_order", 7, 1, None, None), ("rejected", 9, None, 2, 12)],
    )
    keys = df.select("source_key", "order_id").distinct().collect()
    assert len(keys) == 4 and {order_id for _, order_id in keys} == {1, 2, 3, None}


def get_rows_with_node(spark, folder, policy):
    copies_df = spark.read.parquet(f"{folder}/node_copies.parquet").filter(
        f"dist_policy = '{policy}'"
    )
    return copies_df.select(*sharding.WARNING_COLUMNS, "node_no")


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_repair_matches_source_without_moving_valid_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    warnings_df = spark.read.parquet(f"{folder}/geo_warnings.parquet")
    initial_rows = get_rows_with_node(spark, folder, "ROUND_ROBIN").collect()
    counts_by_id = Counter(row.warning_id for row in initial_rows)
    source_rows = set(warnings_df.collect())
    repaired_df = sharding.sharded_load_repair(spark, folder)
    assert_rows_equal(repaired_df.drop("action", "node_no"), warnings_df)
    valid_rows = [
        row
        for row in initial_rows
        if counts_by_id[row.warning_id] == 1 and row[:-1] in source_rows
    ]
    assert_rows_equal(repaired_df.filter("action = 'kept'").drop("action"), valid_rows)


def test_append_to_registered_node_tables_preserves_existing_rows(spark, odd_dir):
    warnings_df = spark.read.parquet(f"{odd_dir}/geo_warnings.parquet")
    result_df = sharding.existing_node_tables_append(spark, odd_dir)
    for policy in ("ROUND_ROBIN", "REPLICATED"):
        initial_df = get_rows_with_node(spark, odd_dir, policy)
        added_rows = collect_rows(
            result_df.filter(f"dist_policy = '{policy}'").select(*initial_df.columns)
        )
        assert collect_rows(initial_df) <= added_rows
        added_rows -= collect_rows(initial_df)
        nodes = {0, 1, 2, 3, *(row.node_no for row in initial_df.collect())}
        assert set(added_rows.values()) == {1}
        replication_factor = len(nodes) if policy == "REPLICATED" else 1
        assert Counter(row[:-1] for row in added_rows) == dict.fromkeys(
            collect_rows(warnings_df), replication_factor
        )


def test_balanced_ranges_are_ordered_and_split_skewed_key(spark, tmp_path):
    sales_rows = [
        (ticket, 1, None, None, (7, None, ticket)[ticket % 3]) for ticket in range(9000)
    ]
    odd_tables.write_table(tmp_path, "store_sales", sales_rows)
    result = (
        reads.balanced_range_read(spark, str(tmp_path))
        .orderBy("ss_customer_sk", "ss_ticket_number")
        .collect()
    )
    range_ids = [row.range_no for row in result]
    assert sorted(row.ss_ticket_number for row in result) == list(
        range(9000)
    ) and range_ids == sorted(range_ids)
    assert all(
        abs(range_ids.count(range_id) - 9000 / 16) <= 0.02 * 9000
        for range_id in range(16)
    )


def test_range_bounds_are_quantiles_of_skewed_column(spark, tmp_path):
    customers = [
        *[7] * 2000,
        *range(-1000, 1000),
        *range(2**62 + 1, 2**62 + 4001, 2),
        *[None] * 500,
    ]
    odd_tables.write_table(
        tmp_path,
        "store_sales",
        [(1, item, None, None, key) for item, key in enumerate(customers)],
    )
    non_null_keys = [key for key in customers if key is not None]
    bounds = dict(reads.balanced_range_bounds(spark, str(tmp_path)).collect())
    assert list(bounds) == list(range(1, 16)) and set(bounds.values()) <= set(
        non_null_keys
    )
    for index, bound in bounds.items():
        assert sum(key < bound for key in non_null_keys) <= (index / 16 + 0.01) * len(
            non_null_keys
        )
        assert sum(key <= bound for key in non_null_keys) >= (index / 16 - 0.01) * len(
            non_null_keys
        )


def test_all_null_column_has_no_range_bounds(spark, tmp_path):
    odd_tables.write_table(tmp_path, "store_sales", [(1, 1)])
    assert reads.balanced_range_bounds(spark, str(tmp_path)).isEmpty()


def test_text_columns_are_sized_in_utf16_units(spark, odd_dir):
    expected = []
    for index, name in enumerate(reads.TEXT_COLUMNS, 2):
        counts = Counter(row[index] for row in odd_tables.entries())
        null_count = counts.pop(None, 0)
        max_len = max(len(value.encode("utf-16-le")) // 2 for value in counts)
        expected.append(
            (
                name,
                null_count,
                max_len,
                f"NVARCHAR({'MAX' if max_len > 4000 else max_len})",
                len(counts),
            )
        )
    assert_rows_equal(reads.column_sizing_profile(spark, odd_dir), expected)


def leaves_of(values, path):
    """Yield (path, inferred type) for each leaf field under `path`, given every record's value at that path."""
    values = [value for value in values if value is not None]
    types = {type(value) for value in values}
    if types == {dict}:
        for key in {key for value in values for key in value}:
            yield from leaves_of(
                [value.get(key) for value in values],
                key if path is None else f"{path}.{key}",
            )
    elif types == {list}:
        yield from leaves_of(
            [element for value in values for element in value], f"{path}[]"
        )
    elif types == {int} and all(
        odd_tables.LONG_MIN <= value <= odd_tables.LONG_MAX for value in values
    ):
        yield path, "bigint"
    else:
        yield path, (
            "boolean"
            if types == {bool}
            else "double" if types and types <= {int, float} else "string"
        )


# Synthetic records covering every kind of field type conflict.
MIXED_TYPE_RECORDS = (
    '{"whole": 1, "wide": 1, "huge": 9223372036854775808, "point": 1.0, "power": 1e2, "digits": 1, "flag": true}',
    '{"whole": -0, "wide": 0.5, "huge": 1, "point": 2, "power": 3, "digits": "1", "flag": null, "blank": 1}',
    '{"blank": "", "mixed": {"a": 1}, "lists": [[1], []], "never": null, "bare": [], "hollow": {"inner": {}}}',
    '{"mixed": [1], "some": [1, {"a": 1}], "either": true, "Case": 1, "case": "x", "deep": [{"a": [{"b": 1.5}]}]}',
    '{"either": 1, "a.b": 1, "back`tick": {"OBJECT<": 1}, "with blank": [{}], "select": 1, "1e5": 2, "caf\\u00e9": 1}',
    '{"twice": 1, "twice": 2, "": {"in_empty": false}}',
)


def test_inferred_schema_covers_all_records(spark, tmp_path):
    lines = [*(row[3] for row in odd_tables.post_lines()), *MIXED_TYPE_RECORDS]
    odd_tables.write_table(
        tmp_path, "post_lines", [(i, i % 5, None, line) for i, line in enumerate(lines)]
    )
    assert_rows_equal(
        feed.json_schema_inference(spark, str(tmp_path)),
        leaves_of(map(json_object, lines), None),
    )
