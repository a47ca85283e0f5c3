"""Jobs that load tables with identity columns, defaults, constraints or concurrent writers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import LoadFailed, SchemaMismatch
from loadbay.functions.frames import enforce_not_null, union_all, union_with_label
from loadbay.functions.joins import lookup_join
from loadbay.functions.sql_text import to_spark_column
from loadbay.jobs.workspace import (
    create_temp_database,
    refused,
    require_no_staging,
    read_source,
)
from loadbay.operators.families import append_children
from loadbay.operators.load import load
from loadbay.operators.rejects import (
    INVALID_COLUMN,
    append_with_rejects,
    first_invalid_column,
)
from loadbay.parallel import parallel_map
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.options import NO_DUPLICATES
from loadbay.targets.base import Table

log = logging.getLogger(__name__)

SHORT_ENTRY_COLUMNS = {
    "entry_id": "bigint",
    "entry_number": "int",
    "entry_word": "nvarchar(8)",
    "remark": "nvarchar(100)",
}
NON_NEGATIVE_COUNTS_CHECK = '"cases" >= 0 AND "deaths" >= 0'
REQUIRED_REPORT_SCHEMA = (
    "report_id bigint not null, date_rep date not null, cases int not null, deaths int not null, "
    "countries_and_territories string not null"
)


def identity_column_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with an identity column twice: once preserving the source keys and once generating new ones."""
    entries = read_source(spark, data_dir, "entries")
    keyed_df = entries.selectExpr(
        "entry_id AS entry_key", "entry_id AS source_id", "entry_word"
    )
    tables = _load_with_and_without_flag(
        "keepIdentity", enforce_not_null(keyed_df, "entry_key"), identity="entry_key"
    )
    return _read_and_union_tables("keep_identity", tables).select(
        "keep_identity", "source_id", "entry_key", "entry_word"
    )


def null_defaults_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with column defaults twice: once preserving nulls and once replacing them with the defaults."""
    warnings = read_source(spark, data_dir, "geo_warnings")
    defaults = {"warning_level": "'unrated'", "recovery_month": "0"}
    return _read_and_union_tables(
        "keep_nulls",
        _load_with_and_without_flag("keepNulls", warnings, defaults=defaults),
    )


WARNINGS_WITH_AND_WITHOUT_DEFAULTS_SQL = """
    SELECT true AS keep_nulls, * FROM geo_warnings
    UNION ALL
    SELECT false, * REPLACE (
        coalesce(warning_level, 'unrated') AS warning_level, coalesce(recovery_month, 0) AS recovery_month)
    FROM geo_warnings"""


def orders_with_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with generated surrogate keys, then load their line items by those keys, rejecting orphans."""
    database = create_temp_database(spark)
    order_schema = "o_orderkey bigint, o_custkey bigint, order_id bigint"
    orders = database.create_table("orders", order_schema, identity="order_id")
    lines = database.create_table(
        "order_lines", "order_id bigint, l_linenumber int, l_partkey bigint"
    )
    rejects = database.table("rejected_lines")
    new_orders = read_source(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey"
    )
    load(new_orders, orders, "append", reliabilityLevel=NO_DUPLICATES)
    new_lines = read_source(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS o_orderkey", "l_linenumber", "l_partkey"
    )
    append_children(new_lines, lines, orders, "o_orderkey", rejects)
    dfs_by_kind = {
        "line": lookup_join(lines.read(), orders.read(), "order_id", "inner"),
        "empty_order": orders.read().join(
            lines.read().select("order_id").distinct(), "order_id", "left_anti"
        ),
        "rejected": rejects.read(),
    }
    columns = (
        "row_kind",
        "o_orderkey AS source_key",
        "order_id",
        "o_custkey",
        "l_linenumber",
        "l_partkey",
    )
    return union_with_label("row_kind", dfs_by_kind).selectExpr(*columns)


def existing_bounded_text_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append entries to an existing table with length-limited text columns. One overlong value fails the whole load.

    The load is then retried with only the valid entries, preserving nulls and without truncation.
    """
    entries = read_source(spark, data_dir, "entries")
    table = create_temp_database(spark).table("short_entries")
    table.create(
        TableDefinition(
            tuple(
                ColumnDefinition.native(*column)
                for column in SHORT_ENTRY_COLUMNS.items()
            )
        )
    )
    definition = table.existing_definition()
    is_old = F.col("year_text").eqNullSafe("2023")
    is_valid = first_invalid_column(definition).isNull()
    old_df, new_df = (
        entries.filter(period).select(*definition.schema.names)
        for period in (is_old, ~is_old)
    )
    load(old_df.filter(is_valid), table, "append")
    try:
        load(new_df, table, "append", reliabilityLevel=NO_DUPLICATES)
    except LoadFailed as exc:
        if "is longer than" not in str(exc):
            raise
        log.warning("appending only the entries that fit, since %s", exc)
        load(new_df.filter(is_valid), table, "append")
    require_no_staging(table)
    return table.read()


_UTF16_UNITS_SQL = (
    r"coalesce(length(regexp_replace({}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')), 0)"
)
SHORT_ENTRIES_SQL = f"""
    SELECT entry_id, entry_number, entry_word, remark FROM entries
    WHERE {_UTF16_UNITS_SQL.format("entry_word")} <= 8 AND {_UTF16_UNITS_SQL.format("remark")} <= 100"""


def constraint_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table whose CHECK constraint forbids negative counts: unchecked, checked, and checked after filtering."""
    reports = read_source(spark, data_dir, "case_reports").select(
        "report_id", "cases", "deaths"
    )
    database = create_temp_database(spark)

    def run_variant(variant: str) -> DataFrame:
        table = database.create_table(
            variant, reports.schema, checks=(NON_NEGATIVE_COUNTS_CHECK,)
        )
        (check,) = table.existing_definition().checks
        violates_check = to_spark_column(check).eqNullSafe(False)
        df = reports.filter(~violates_check) if variant == "filtered" else reports
        load_options = {} if variant == "unchecked" else {"checkConstraints": True}
        try:
            load(df, table, "append", reliabilityLevel=NO_DUPLICATES, **load_options)
            outcome = "loaded"
        except LoadFailed as exc:
            if "check constraint" not in str(exc).lower():
                raise
            outcome = "failed"
        require_no_staging(table)
        labels = F.lit(variant).alias("variant"), F.lit(outcome).alias("outcome")
        counts = F.count("*").alias("row_count"), F.count_if(violates_check).alias(
            "violating_rows"
        )
        return table.read().select(*labels, *counts)

    return union_all(
        parallel_map(spark, run_variant, ("unchecked", "checked", "filtered"))
    )


CONSTRAINT_OUTCOMES_SQL = """
    WITH counts AS (SELECT count(*) AS total, count(*) FILTER (cases < 0 OR deaths < 0) AS bad FROM case_reports)
    SELECT 'unchecked' AS variant, 'loaded' AS outcome, total AS row_count, bad AS violating_rows FROM counts
    UNION ALL SELECT 'checked', if(bad > 0, 'failed', 'loaded'), if(bad > 0, 0, total), 0 FROM counts
    UNION ALL SELECT 'filtered', 'loaded', total - bad, 0 FROM counts"""


def not_null_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reports into a table with NOT NULL columns, routing rows that contain nulls to a reject table."""
    database = create_temp_database(spark)
    table = database.create_table("reports", REQUIRED_REPORT_SCHEMA)
    rejects = database.table("rejected_reports")
    reports = read_source(spark, data_dir, "case_reports").select(
        *table.existing_definition().schema.names
    )
    with refused(SchemaMismatch, naming="not null in the table"):
        load(reports, table, "append")
    append_with_rejects(reports, table, rejects)
    result_df = union_with_label(
        "destination", {"target": table.read(), "reject": rejects.read()}
    )
    return result_df.select(
        "destination", F.col(INVALID_COLUMN).alias("null_column"), *reports.columns
    )


REPORTS_BY_COMPLETENESS_SQL = """
    SELECT if(null_column IS NULL, 'target', 'reject') AS destination, *
    FROM (
        SELECT CASE WHEN report_id IS NULL THEN 'report_id' WHEN date_rep IS NULL THEN 'date_rep'
                WHEN cases IS NULL THEN 'cases' WHEN deaths IS NULL THEN 'deaths'
                WHEN countries_and_territories IS NULL THEN 'countries_and_territories' END AS null_column,
            report_id, date_rep, cases, deaths, countries_and_territories
        FROM case_reports)"""


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three no-duplicates appends concurrently, one to table a and two to table b."""
    entries = read_source(spark, data_dir, "entries").select(
        "entry_id", "entry_number", "entry_word"
    )
    database = create_temp_database(spark)
    tables = {name: database.create_table(name, entries.schema) for name in ("a", "b")}

    def append_to(name: str) -> None:
        load(entries, tables[name], "append", reliabilityLevel=NO_DUPLICATES)

    parallel_map(spark, append_to, ("a", "b", "b"))
    require_no_staging(*tables.values())
    return _read_and_union_tables("target", tables)


ENTRIES_BY_TARGET_SQL = "SELECT unnest(['a', 'b', 'b']) AS target, entry_id, entry_number, entry_word FROM entries"


def _load_with_and_without_flag(
    flag: str, df: DataFrame, **table_options
) -> dict[bool, Table]:
    """Load `df` into two identically defined tables, one with `flag` enabled and one with its default."""

    def create_and_load(enabled: bool) -> Table:
        table = create_temp_database(df.sparkSession).create_table(
            "target", df.schema, **table_options
        )
        load(df, table, "append", **({flag: True} if enabled else {}))
        return table

    return dict(
        zip(
            (True, False), parallel_map(df.sparkSession, create_and_load, (True, False))
        )
    )


def _read_and_union_tables(label_col: str, tables: dict[object, Table]) -> DataFrame:
    return union_with_label(
        label_col, {key: table.read() for key, table in tables.items()}
    )
