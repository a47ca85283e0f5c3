"""Automatic partitioning of JDBC reads when the caller has not specified a partition column.

Spark's first and last partitions are unbounded and the first includes nulls, so the bounds never filter rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loadbay.functions.sql_text import quote_identifier
from loadbay.plans.definition import TableDefinition
from loadbay.plans.names import TableName
from loadbay.plans.options import MAX_LONG, ReadOptions
from loadbay.targets.dialects import Dialect
from loadbay.targets.jdbc.catalog import INTERNAL_PREFIX, first_key_column, sql_name
from loadbay.targets.jdbc.connection import Connection

# Target key range or row count per connection. Connections are capped to avoid overloading the server.
KEYS_PER_CONNECTION = 1_000_000
ROWS_PER_CONNECTION = 50_000
MAX_CONNECTIONS = 64

LENGTH_COLUMN = INTERNAL_PREFIX + "length"


def plan_partitioned_read(
    connection: Connection,
    dialect: Dialect,
    name: TableName,
    definition: TableDefinition,
    predicate: str | None,
    options: ReadOptions,
) -> tuple[str, dict[str, object]]:
    """Return the `dbtable` value and the range partitioning options for a JDBC read.

    An integer primary key is preferred, since its index serves the bound lookups and range scans.
    Otherwise, collect statistics in one scan and partition by the numeric column with the widest
    range, falling back to a date or timestamp column and then to the length of a string column,
    which the source query exposes as `LENGTH_COLUMN`.
    """
    table = sql_name(name)
    alias = INTERNAL_PREFIX + "query"
    filtered_table = f"{table} WHERE {predicate}" if predicate else table
    source = f"(SELECT * FROM {filtered_table}) {alias}" if predicate else table
    if options.partition_column or options.num_partitions == 1:
        return source, {}

    def get_columns_of_type(*types: type) -> list[str]:
        return [
            quote_identifier(column.name)
            for column in definition.columns
            if isinstance(column.stored_type, types)
        ]

    def build_partition_options(
        column: str, lower: object, upper: object, estimated_partitions: int
    ) -> dict[str, object]:
        num_partitions = options.num_partitions or min(
            estimated_partitions, MAX_CONNECTIONS
        )
        return {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": num_partitions,
        }

    if (
        key := quote_identifier(first_key_column(connection, name) or "")
    ) in get_columns_of_type(IntegralType):
        lower, upper = (
            _to_partition_bound(
                connection.select(f"SELECT {agg}({key}) FROM {table}")[0][0]
            )
            for agg in ("MIN", "MAX")
        )
        return source, build_partition_options(
            key, lower, upper, (upper - lower) // KEYS_PER_CONNECTION + 1
        )

    numeric_columns = get_columns_of_type(NumericType)
    temporal_columns = get_columns_of_type(DateType, TimestampType, TimestampNTZType)
    length_exprs = (
        []
        if numeric_columns or temporal_columns
        else [
            f"{dialect.length_function}({column})"
            for column in get_columns_of_type(StringType)
        ]
    )
    candidates = [*numeric_columns, *temporal_columns, *length_exprs]
    aggregates = "".join(f", MIN({expr}), MAX({expr})" for expr in candidates)
    ((row_count, *bounds),) = connection.select(
        f"SELECT SUM(CAST(1 AS BIGINT)){aggregates} FROM {filtered_table}"
    )
    candidate_bounds = {
        expr: (low, high)
        for expr, low, high in zip(candidates, bounds[::2], bounds[1::2])
        if low != high
    }
    estimated_partitions = math.ceil(int(row_count or 0) / ROWS_PER_CONNECTION)
    if not candidate_bounds or (options.num_partitions or estimated_partitions) < 2:
        return source, {}
    numeric_bounds = {
        expr: tuple(map(_to_partition_bound, min_max))
        for expr, min_max in candidate_bounds.items()
        if expr not in temporal_columns
    }
    if not numeric_bounds:
        temporal_column = next(iter(candidate_bounds))
        return source, build_partition_options(
            temporal_column, *candidate_bounds[temporal_column], estimated_partitions
        )
    partition_expr = max(
        numeric_bounds,
        key=lambda expr: numeric_bounds[expr][1] - numeric_bounds[expr][0],
    )
    if partition_expr in numeric_columns:
        return source, build_partition_options(
            partition_expr, *numeric_bounds[partition_expr], estimated_partitions
        )
    source_with_length = f"(SELECT {table}.*, {partition_expr} AS {quote_identifier(LENGTH_COLUMN)} FROM {filtered_table}) {alias}"
    return source_with_length, build_partition_options(
        quote_identifier(LENGTH_COLUMN),
        *numeric_bounds[partition_expr],
        estimated_partitions,
    )


def _to_partition_bound(number: str | None) -> int:
    """Convert and clamp a value to a 64-bit integer, as Spark requires for numeric partition bounds."""
    value = Decimal(number or 0)
    return MAX_LONG if value.is_nan() else int(max(-MAX_LONG, min(value, MAX_LONG)))
