"""Tests for file ingestion, exports, and partitioned or filtered reads. The malformed lines are synthetic."""

import random
import re
from datetime import UTC, date, datetime
from operator import contains, eq

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import load
from loadbay.errors import LoadFailed
from loadbay.functions.lines import is_json_object
from loadbay.sources import csv_files, ranges
from loadbay.sources.exports import Export, IncrementalExtract
from loadbay.sources.json_files import LandedFeed, apply_declared_schema
from loadbay.sources.text_match import read_matching
from tests.helpers import (
    assert_rows_equal,
    inject_task_failure,
    make_df,
    json_object,
    get_query_plan,
    settings,
)


def test_json_line_validation_matches_strict_parser(spark):
    rng = random.Random(2)
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "c": "x\\n\\u00e9", "d": {"e": true}}'
    tokens = [*"{}[],:\"\\ 0e.-'\t/", "", "NaN", "{}", "},{", "}],[{"]

    def mutate_json() -> str:
        start = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:start]
            + rng.choice(tokens)
            + valid_json[start + rng.choice((0, 0, 1, 4)) :]
        )

    lines = {mutate_json() for _ in range(5000)}
    validated_df = make_df(spark, "line string", *zip(lines)).withColumn(
        "valid", is_json_object(F.col("line"))
    )
    assert_rows_equal(
        validated_df, [(line, json_object(line) is not None) for line in lines]
    )


def test_landing_same_interval_is_idempotent(spark, tmp_path):
    feed = LandedFeed(spark, str(tmp_path), "drop_no")
    schema = "drop_no int, line string"
    first_batch = [(1, '{"id": 1}'), (1, '{"id":\n1}'), (1, "cut {")]
    feed.land(make_df(spark, schema, *first_batch), "line")
    feed.land(make_df(spark, schema, *first_batch, (2, '{"late": "yes"}')), "line")
    assert_rows_equal(
        feed.read(feed.inferred_schema()),
        [(1, None, 1), (1, None, 1), (None, "yes", 2)],
    )


def test_json_keys_are_case_sensitive(spark, tmp_path):
    feed = LandedFeed(spark, str(tmp_path), "drop_no")
    feed.land(
        make_df(
            spark, "drop_no int, line string", (1, '{"Geo": 1, "geo": 2, "ID": 3}')
        ),
        "line",
    )
    df = feed.read(
        apply_declared_schema(feed.inferred_schema(), StructType.fromDDL("id bigint"))
    )
    assert df.first().asDict() == {
        "Geo": 1,
        "geo": 2,
        "ID": 3,
        "id": None,
        "drop_no": 1,
    }


def test_single_value_in_any_file_widens_inferred_csv_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "small, big, real, word, nothing\n" + "1, 1, 1, 1,\n" * 500
    )
    (tmp_path / "b.csv").write_text(
        "small,big,real,word,nothing\n-07,2147483648,1e3,NaN\n"
    )
    schema = csv_files.infer_csv_schema(spark, str(tmp_path))
    assert (
        schema.simpleString()
        == "struct<small:int,big:bigint,real:double,word:string,nothing:string>"
    )
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path), schema).filter("small < 0"),
        [(-7, 2**31, 1000.0, "NaN", None)],
    )


def test_each_output_file_has_one_header(spark, tmp_path):
    lines_df = spark.range(0, 50, 1, 7).selectExpr("CAST(id AS STRING) AS line")
    path = str(tmp_path / "files")
    csv_files.write_lines(lines_df.filter("line <> '0'"), "line", path, header="id")
    assert_rows_equal(
        csv_files.read_csv(spark, path, spark.range(1).schema), spark.range(1, 50)
    )


@pytest.mark.parametrize(
    "slice_by", ['FLOOR("id" / 10)', 'COALESCE(FLOOR("id" / 10), 9)']
)
def test_range_read_prunes_partitions(spark, folders, slice_by):
    table = folders.create_table(
        "numbers", "id bigint", slice_by=slice_by, slices_rise=True
    )
    load(spark.range(50).selectExpr("nullif(id, 0) AS id"), table, "append")
    key_ranges = ranges.build_key_ranges("id", [15, 30])
    assert_rows_equal(
        ranges.read_ranges(table, key_ranges),
        [((n >= 15) + (n >= 30), n or None) for n in range(50)],
    )
    assert set(
        re.findall(r"slice=(\d)", str(table.read_range(key_ranges[1]).inputFiles()))
    ) == {"1", "2"}


@pytest.mark.parametrize("frequent", [7, None])
def test_balanced_ranges_split_hot_key_evenly(spark, database, frequent):
    key = (
        F.when(F.col("id") % 2 == 0, frequent).otherwise(F.col("id") % 500).alias("key")
    )
    df = spark.range(8000).select(key, F.nullif("id", F.lit(4)).alias("line"))
    table = database.table("lines")
    load(df, table)
    partitioned_df = ranges.read_ranges(
        table, ranges.build_balanced_predicates(table.read(), ["key", "line"], 6)
    )
    assert_rows_equal(partitioned_df.drop(ranges.RANGE_COLUMN), df)
    sizes = [
        size
        for _, size in partitioned_df.groupBy(ranges.RANGE_COLUMN).count().collect()
    ]
    assert len(sizes) == 6 and max(sizes) < 1.2 * 8000 / 6


def test_text_is_matched_literally(spark, database):
    texts = [
        "a%",
        "a_",
        "ab",
        "A%",
        "a% ",
        "[a]",
        "a!",
        "a\\",
        "'a",
        "${a}",
        "{limit 1}",
        '"a"',
    ]
    table = database.table("texts")
    load(make_df(spark, "text string", *zip([*texts, None])), table)
    matchers = {
        "equals": eq,
        "starts_with": str.startswith,
        "ends_with": str.endswith,
        "contains": contains,
    }
    for i, term in enumerate([*texts, "%", "_", "!", "["]):
        kind, matcher = list(matchers.items())[i % len(matchers)]
        assert_rows_equal(
            read_matching(table, "text", kind, term),
            [(text,) for text in texts if matcher(text, term)],
        )


def test_query_can_reference_tables_in_any_schema(spark, database):
    for row_id, name in enumerate(("ledger", "stage.ledger", "[stage.ledger]")):
        load(spark.range(row_id, row_id + 1), database.table(name))
    names = '"ledger"', '"dbo"."ledger"', '"stage"."ledger"', '"stage.ledger"'
    sql = " UNION ALL ".join(
        f"""SELECT CAST('{name}' AS VARCHAR(20)) AS "name", "id" FROM {name}"""
        for name in names
    )
    assert_rows_equal(database.query(sql), zip(names, (0, 0, 1, 2)))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_export_replaces_previous_output_only_on_success(spark, tmp_path, file_format):
    export = Export(spark, str(tmp_path))
    df = spark.range(6).selectExpr("nullif(id % 3, 0) AS rest", "id")
    export.replace(spark.range(99), file_format)
    export.replace(df, file_format, "rest")
    with pytest.raises(LoadFailed, match="provoked"):
        export.replace(inject_task_failure(df, "id", 3, attempts=9), file_format)
    assert_rows_equal(export.read(), df)
    assert export.folder.names() == ["_journal", "current"]


def test_partitioned_export_distinguishes_empty_string_from_null(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    df = make_df(spark, "word string", ("",), (None,), ("a/b",), ("007",))
    export.replace(df, "parquet", "word")
    assert_rows_equal(export.read(), df)


@pytest.mark.parametrize(
    ("data_type", "marks"),
    [
        ("bigint", [-5, 9, 10]),
        ("date", [date(2021, 3, day) for day in (13, 14, 15)]),
        (
            "timestamp_ntz",
            [datetime(2021, 3, 14, 2, 30, 0, micros) for micros in (1, 2, 3)],
        ),
        (
            "timestamp",
            [datetime(2021, 11, 7, 5, 30, 0, micros, UTC) for micros in (1, 2, 3)],
        ),
    ],
)
def test_incremental_extract_resumes_from_watermark(
    spark, database, tmp_path, data_type, marks
):
    table = database.table("growing")

    def append_and_get_extract(*values):
        load(make_df(spark, f"mark {data_type}", *zip(values)), table, "append")
        return IncrementalExtract(table, "mark", str(tmp_path / "extract"))

    append_and_get_extract(None).run()
    append_and_get_extract(*marks[:2]).copy_new_rows()
    extract = append_and_get_extract(marks[2])
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        extract.run()
    assert re.search(
        r"PushedFilters: .*GreaterThan\(mark", get_query_plan(extract.new_rows())
    )
    append_and_get_extract().run()
    append_and_get_extract().run()
    assert_rows_equal(
        append_and_get_extract().read(), zip([None, *marks], [1, 2, 2, 3])
    )
