"""Query execution and read options for databases that have no SQL engine of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import quote_spark_identifier, named
from loadbay.functions.sql_text import (
    to_spark_sql,
    quote_identifier,
    replace_identifiers,
)
from loadbay.functions.values import strict_cast
from loadbay.plans.definition import chosen_types
from loadbay.plans.options import ReadOptions
from loadbay.targets.base import Database


def query_with_spark(database: Database, query: str, options: ReadOptions) -> DataFrame:
    """Run a SELECT statement with Spark SQL. Qualify tables outside the default schema as `"schema"."table"`."""
    tables = database.tables()
    qualified_names = {
        f"{quote_identifier(t.name.schema)}.{quote_identifier(t.name.table)}": quote_identifier(
            str(t.name)
        )
        for t in tables
    }
    query = replace_identifiers(query, qualified_names)

    tables_by_alias = {str(table.name): table for table in tables}
    tables_by_alias |= {
        table.name.table: table
        for table in tables
        if table.name.schema == database.default_schema
    }
    referenced_aliases = {
        f"table{i}": alias
        for i, alias in enumerate(tables_by_alias)
        if alias.lower() in query.lower()
    }
    statement = f"SELECT * FROM ({to_spark_sql(query)}\n)"
    if referenced_aliases:
        ctes = (
            f"{_escape_braces(quote_spark_identifier(alias))} AS (SELECT * FROM {{{key}}})"
            for key, alias in referenced_aliases.items()
        )
        statement = f"WITH {', '.join(ctes)} {_escape_braces(statement)}"
    table_dfs = {
        key: tables_by_alias[alias].read(as_stored=True)
        for key, alias in referenced_aliases.items()
    }
    return apply_read_options(database.spark.sql(statement, **table_dfs), options)


def apply_read_options(df: DataFrame, options: ReadOptions) -> DataFrame:
    """Apply the custom schema and predicate pushdown options.

    The other options do not apply, since file reads are already partitioned and need no connection.
    """
    if type_overrides := chosen_types(
        df.columns, options.custom_schema, "customSchema"
    ):
        df = df.withColumns(
            {
                name: strict_cast(named(name), target_type, name)
                for name, target_type in type_overrides.items()
            }
        )
    # This always-true filter is nondeterministic, so Spark cannot push predicates down past it.
    return df if options.push_down_predicate else df.filter(F.spark_partition_id() >= 0)


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
