"""Column defaults, generated columns and constraints implemented as Spark expressions.

A JDBC database enforces these rules itself. For folder tables, they are evaluated in the
write tasks, in the same pass as the rest of the load.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import quote_spark_identifier, named
from loadbay.functions.sql_text import to_spark_column
from loadbay.functions.values import (
    strict_cast,
    raise_error_if,
    exceeds_native_type_limits,
)
from loadbay.plans.load_plan import LoadPlan


def apply_row_rules(df: DataFrame, plan: LoadPlan, *extra_columns: str) -> DataFrame:
    """Apply defaults, generated columns and constraints, then select the table's columns and `extra_columns`."""
    columns = plan.definition.columns
    options = plan.options
    default_exprs = {
        column.name: F.coalesce(
            named(column.name), to_spark_column(column.default).cast(column.stored_type)
        )
        for column in columns
        if column.default is not None and not options.keep_nulls
    }
    generated_exprs = {
        column.name: strict_cast(
            to_spark_column(column.generated), column.stored_type, column.name
        )
        for column in columns
        if column.generated is not None
    }
    for exprs in filter(None, (default_exprs, generated_exprs)):
        df = df.withColumns(exprs)

    # Attach the checks to the first column so that they are evaluated for every written row.
    first_column = named(columns[0].name)
    for message, is_violated in _iter_violation_conditions(plan):
        first_column = raise_error_if(is_violated, message, first_column)
    return df.select(
        first_column.alias(columns[0].name),
        *(quote_spark_identifier(column.name) for column in columns[1:]),
        *extra_columns,
    )


def _iter_violation_conditions(plan: LoadPlan) -> Iterator[tuple[str, Column]]:
    for column in plan.definition.columns:
        if not column.nullable:
            yield f"column {column.name} must not be null", named(column.name).isNull()
        if (exceeds_limits := exceeds_native_type_limits(column)) is not None:
            yield f"a value of column {column.name} is no {column.sql_type}", exceeds_limits
    for check in plan.definition.checks if plan.options.check_constraints else ():
        yield f"a row violates the check constraint {check}", ~to_spark_column(check)
