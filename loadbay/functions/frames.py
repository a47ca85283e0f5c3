"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(quote_spark_identifier(name))


def quote_spark_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a load report, without requiring a Python worker."""
    parsed_schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_label(label_col: str, frames: Mapping[object, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend a column named `label_col` that holds each DataFrame's key."""
    return union_all(
        frame.select(F.lit(key).alias(label_col), "*") for key, frame in frames.items()
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_column_evaluated_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed line, that is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter that
    references it. Spark never does this with the output of a generator such as `explode`.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def enforce_not_null(frame: DataFrame, *names: str) -> DataFrame:
    """Mark columns of primitive types as non-nullable. A null in any of them fails the job."""

    def make_non_nullable(name: str) -> Column:
        data_type = frame.schema[name].dataType
        # Never reached, but ending the coalesce with a literal makes Spark infer a non-nullable result.
        placeholder = F.expr(
            _PLACEHOLDER_LITERALS.get(
                data_type.typeName(), f"CAST(0 AS {data_type.simpleString()})"
            )
        )
        return F.coalesce(
            named(name), F.raise_error(f"column {name} must not be null"), placeholder
        )

    return frame.withColumns({name: make_non_nullable(name) for name in names})


_PLACEHOLDER_LITERALS = {
    "string": "''",
    "binary": "X''",
    "boolean": "false",
    "date": "DATE'1970-01-01'",
    "timestamp": "TIMESTAMP_LTZ'1970-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ'1970-01-01'",
}


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the first non-null value whose condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, value) for condition, value in cases), F.lit(None)
    )


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    literals = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*literals), key)
