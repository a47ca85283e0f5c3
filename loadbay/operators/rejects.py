"""Load valid rows into a table and quarantine invalid rows, intact and with a reason, in a rejects table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import first_match, named
from loadbay.functions.values import exceeds_max_length, exceeds_native_type_limits
from loadbay.operators.load import LoadResult, load
from loadbay.parallel import run_in_parallel
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.options import LoadOptions
from loadbay.targets.base import Table

INVALID_COLUMN = "unfit_column"


def first_invalid_column(
    definition: TableDefinition, options: LoadOptions = LoadOptions()
) -> Column:
    """Return the name of the first column that lacks a required value or exceeds its type's limits, or null."""
    cases = (
        (is_invalid_value(column, options), column.name)
        for column in definition.writable(options)
    )
    return first_match(cases).cast("string")


def is_invalid_value(
    column: ColumnDefinition, options: LoadOptions = LoadOptions()
) -> Column:
    """Return whether the target column would reject the source value of the same name. The result is never null."""
    value = named(column.name)
    is_invalid = F.lit(False)
    if not column.nullable and (column.default is None or options.keep_nulls):
        is_invalid |= value.isNull()
    if column.max_length is not None:
        is_invalid |= exceeds_max_length(value, column)
    if (is_out_of_range := exceeds_native_type_limits(column)) is not None:
        is_invalid |= is_out_of_range
    return is_invalid.eqNullSafe(True)


def append_with_rejects(
    df: DataFrame, table: Table, rejects_table: Table, **options
) -> tuple[LoadResult, LoadResult]:
    """Append valid rows to `table`, and invalid rows to `rejects_table` with an added `unfit_column`.

    Constraints come from the table definition, or from the options if the table does not exist
    yet. `df` is evaluated once for each table, so it must be deterministic.
    """
    load_options = LoadOptions.parse(options)
    definition = table.definition() or TableDefinition.for_new_table(
        df.schema, load_options
    )
    invalid_column_name = first_invalid_column(definition, load_options)
    valid_df = df.filter(invalid_column_name.isNull())
    invalid_df = df.withColumn(INVALID_COLUMN, invalid_column_name).filter(
        F.col(INVALID_COLUMN).isNotNull()
    )
    reliability_options = {
        key: value
        for key, value in options.items()
        if key.lower().startswith(("reliability", "load"))
    }
    accepted_result, rejected_result = run_in_parallel(
        df.sparkSession,
        lambda: load(
            valid_df, table, "append", **options | {"ignoreNullability": True}
        ),
        lambda: load(invalid_df, rejects_table, "append", **reliability_options),
    )
    return accepted_result, rejected_result
