"""Test helpers for comparing results and injecting failures that loads must tolerate."""

from __future__ import annotations

import datetime
import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe

# Derby ships with Spark and runs inside its JVM, so the JDBC tests need no server.
DERBY_URL_TEMPLATE = 'jdbc:derby:memory:{id}/{name};create=true;user="dbo"'


def make_derby_url() -> str:
    return DERBY_URL_TEMPLATE.format(id=uuid.uuid4().hex, name="depot")


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def collect_rows(source: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Collect rows into a multiset, rounding floats to 12 significant digits."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = zip(*(column.to_pylist() for column in source.columns))
    return Counter(_normalize_value(row) for row in source)


def assert_rows_equal(
    df: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = collect_rows(df)
    expected_rows = collect_rows(expected)
    unexpected, missing = (
        str(diff.most_common(3))[:900]
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected rows like {unexpected}; missing rows like {missing}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` matches the result of running `sql` in DuckDB over the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS FROM '{file / '*.parquet' if file.is_dir() else file}'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected)


def json_object(line: str) -> dict | None:
    """Parse a line with Python's JSON parser, returning None unless it is a single valid JSON object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_task_failure(
    df: DataFrame, column: str, value: int, attempts: int
) -> DataFrame:
    """Return the same rows, but fail the task that processes `value` on its first `attempts` attempts."""

    @F.udf("bigint")
    def fail_on_value(number):
        if number == value and TaskContext.get().attemptNumber() < attempts:
            raise RuntimeError("provoked failure")
        return number

    return df.withColumn(column, fail_on_value(column))


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return bytes(value) if isinstance(value, bytearray) else value
