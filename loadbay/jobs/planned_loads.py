"""Jobs that validate the planned loads in `load_requests` against the column catalog in `catalog_columns`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.workspace import read_source, create_table_from_dataframe
from loadbay.operators import preflight

# Maps each report column to its `LoadOptions` field.
REPORTED_OPTIONS = {
    "reliability_level": "reliability_level",
    "isolation_level": "isolation_level",
    "truncate_on": "truncate",
    "table_lock": "table_lock",
    "keep_nulls": "keep_nulls",
    "check_constraints": "check_constraints",
    "schema_check_enabled": "schema_check_enabled",
    "num_partitions": "num_partitions",
    "batch_size": "batch_size",
}

_READ_TYPE_SQL = """CASE
    WHEN sql_type IN ('bigint', 'int', 'smallint', 'date') THEN sql_type
    WHEN sql_type = 'tinyint' THEN 'smallint' WHEN sql_type = 'bit' THEN 'boolean'
    WHEN sql_type = 'real' THEN 'float' WHEN sql_type = 'float' THEN 'double'
    WHEN sql_type = 'money' THEN 'decimal(19,4)' WHEN sql_type = 'smallmoney' THEN 'decimal(10,4)'
    WHEN sql_type IN ('decimal', 'numeric') THEN 'decimal(' || num_precision || ',' || num_scale || ')'
    WHEN sql_type IN ('datetime', 'datetime2') THEN 'timestamp'
    WHEN sql_type IN ('binary', 'varbinary', 'image') THEN 'binary'
    WHEN sql_type IN ('char', 'nchar', 'varchar', 'nvarchar', 'text', 'ntext', 'xml', 'uniqueidentifier',
        'datetimeoffset') THEN 'string' END"""


def _option_sql(key: str) -> str:
    return f"list_filter(option_pairs, lambda pair: lower(pair.opt_key) = '{key}')[-1].opt_value"


def _flag_sql(key: str, default: str = "false") -> str:
    return f"CASE lower(coalesce({_option_sql(key)}, '{default}')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _positive_int_sql(expr: str) -> str:
    return f"nullif(try_cast(regexp_extract({expr}, '^[0-9]+$') AS INTEGER), 0)"


def _choice_sql(key: str, default: str, alternatives: str) -> str:
    return f"nullif(regexp_extract(coalesce({_option_sql(key)}, '{default}'), '^({default}|{alternatives})$'), '')"


def load_option_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load's string options to typed settings with defaults, and count the invalid ones."""
    return preflight.resolve_options(
        read_source(spark, data_dir, "load_requests"), REPORTED_OPTIONS
    )


RESOLVED_OPTIONS_SQL = f"""
    SELECT load_id,
        {_choice_sql("reliabilitylevel", "BEST_EFFORT", "NO_DUPLICATES")} AS reliability_level,
        {_choice_sql("isolationlevel", "READ_COMMITTED", "READ_UNCOMMITTED|REPEATABLE_READ|SERIALIZABLE|SNAPSHOT")}
            AS isolation_level,
        {_flag_sql("truncate")} AS truncate_on,
        {_flag_sql("tablelock")} AS table_lock,
        {_flag_sql("keepnulls")} AS keep_nulls,
        {_flag_sql("checkconstraints")} AS check_constraints,
        {_flag_sql("schemacheckenabled", "true")} AS schema_check_enabled,
        {_positive_int_sql(_option_sql("numpartitions"))} AS num_partitions,
        {_positive_int_sql(f"coalesce({_option_sql('batchsize')}, '1000')")} AS batch_size,
        list_sum([reliability_level IS NULL, isolation_level IS NULL, truncate_on IS NULL, table_lock IS NULL,
            keep_nulls IS NULL, check_constraints IS NULL, schema_check_enabled IS NULL, batch_size IS NULL,
            num_partitions IS NULL AND {_option_sql("numpartitions")} IS NOT NULL]::INTEGER[])::INTEGER AS invalid_count
    FROM load_requests"""


def table_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each load's target identifier into database, schema and table, and flag malformed names."""
    return preflight.resolve_table_names(read_source(spark, data_dir, "load_requests"))


RESOLVED_NAMES_SQL = r"""
    SELECT load_id, coalesce(well_formed AND parts[-1] IS NOT NULL, false) AS is_valid,
        if(is_valid, parts[-3], NULL) AS db_name,
        if(is_valid, coalesce(parts[-2], 'dbo'), NULL) AS db_schema,
        if(is_valid, parts[-1], NULL) AS db_table
    FROM (
        SELECT load_id, regexp_full_match('.' || dbtable, '(\.(\[([^\]]|\]\])*\]|[^.\[\]]*)){1,3}') AS well_formed,
            list_transform(
                regexp_extract_all('.' || dbtable, '\.(\[(?:[^\]]|\]\])*\]|[^.\[\]]*)', 1),
                lambda part: nullif(if(part[1] = '[', replace(part[2:-2], ']]', ']'), part), '')) AS parts
        FROM load_requests)"""


def load_write_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load's save mode to a write action, with the reason for any rejected sharded write."""
    return preflight.build_write_plans(*_read_requests_and_catalog(spark, data_dir))


WRITE_PLANS_SQL = f"""
    SELECT load_id,
        CASE WHEN mode NOT IN ('append', 'overwrite', 'errorifexists', 'error', 'ignore') THEN 'invalid'
            WHEN col_pos IS NULL THEN 'create'
            WHEN mode = 'append' THEN 'append' WHEN mode = 'ignore' THEN 'skip' WHEN mode <> 'overwrite' THEN 'fail'
            WHEN lower({_option_sql("truncate")}) = 'true' THEN 'truncate' ELSE 'recreate' END AS action,
        if({_option_sql("datapooldatasource")} <> '', coalesce({_option_sql("datapooldistpolicy")}, 'ROUND_ROBIN'),
            NULL) AS policy,
        CASE WHEN policy IS NULL OR action IN ('invalid', 'fail', 'skip') THEN NULL
            WHEN policy NOT IN ('ROUND_ROBIN', 'REPLICATED') THEN 'unknown_policy'
            WHEN action IN ('append', 'truncate') AND dist_policy IS DISTINCT FROM policy THEN 'policy_mismatch'
            WHEN {_option_sql("reliabilitylevel")} = 'NO_DUPLICATES' THEN 'no_duplicates' END AS refusal
    FROM (SELECT *, lower(coalesce(save_mode, 'error')) AS mode FROM load_requests)
    LEFT JOIN (FROM catalog_columns QUALIFY col_pos = min(col_pos) OVER (PARTITION BY table_id)) USING (table_id)"""


def load_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each load's writable target columns to their source DataFrame columns."""
    return preflight.build_column_mappings(*_read_requests_and_catalog(spark, data_dir))


_MATCHED_COLUMNS_SQL = f"""
    SELECT load_id, col_pos, col_name, is_nullable, {_READ_TYPE_SQL} AS read_type, frame_cols,
        list_max(list_transform(frame_cols, lambda offered, place: if(
            if(case_sensitive, offered.col_name = col_name, lower(offered.col_name) = lower(col_name)), place, NULL)))
            ::INTEGER AS frame_pos
    FROM load_requests JOIN catalog_columns USING (table_id) WHERE NOT is_computed"""
_NEW_COLUMNS_SQL = """
    SELECT load_id, generate_subscripts(frame_cols, 1)::INTEGER AS col_pos, unnest(frame_cols, recursive := true)
    FROM load_requests ANTI JOIN catalog_columns USING (table_id)"""
COLUMN_MAPPINGS_SQL = f"""
    SELECT load_id, row_number() OVER (PARTITION BY load_id ORDER BY col_pos)::INTEGER AS write_pos, col_name, frame_pos
    FROM ({_MATCHED_COLUMNS_SQL})
    UNION ALL SELECT load_id, col_pos, col_name, col_pos FROM ({_NEW_COLUMNS_SQL})"""


def load_schema_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per schema mismatch between a load's DataFrame and its target table."""
    return preflight.find_schema_mismatches(
        *_read_requests_and_catalog(spark, data_dir)
    )


SCHEMA_FINDINGS_SQL = f"""
    WITH matched AS (SELECT *, frame_cols[frame_pos] AS offered FROM ({_MATCHED_COLUMNS_SQL})),
    counted AS (
        SELECT load_id, writable, len(list_filter(frame_cols, lambda offered: NOT if(case_sensitive,
            list_contains(computed, offered.col_name), list_contains(folded, lower(offered.col_name))))) AS sent
        FROM load_requests JOIN (
            SELECT table_id, count(*) FILTER (NOT is_computed) AS writable,
                coalesce(list(col_name) FILTER (is_computed), []) AS computed,
                coalesce(list(lower(col_name)) FILTER (is_computed), []) AS folded
            FROM catalog_columns GROUP BY table_id) USING (table_id))
    SELECT load_id, 'missing' AS finding, col_pos, NULL::VARCHAR AS frame_value, col_name AS table_value
    FROM matched WHERE frame_pos IS NULL
    UNION ALL SELECT load_id, 'type', col_pos, offered.spark_type, read_type FROM matched
    WHERE frame_pos IS NOT NULL AND NOT coalesce(
        offered.spark_type = read_type OR (offered.spark_type = 'tinyint' AND read_type = 'smallint'), false)
    UNION ALL SELECT load_id, 'nullability', col_pos, offered.is_nullable::VARCHAR, is_nullable::VARCHAR FROM matched
    WHERE offered.is_nullable <> is_nullable
    UNION ALL SELECT load_id, 'count', NULL, sent::VARCHAR, writable::VARCHAR FROM counted WHERE sent <> writable"""


def create_table_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the column definitions of every table that a load has to create."""
    return preflight.plan_new_table_columns(
        *_read_requests_and_catalog(spark, data_dir)
    )


NEW_TABLE_COLUMNS_SQL = rf"""
    SELECT load_id, col_pos, col_name,
        CASE WHEN regexp_full_match(spark_type, 'tinyint|smallint|bigint|date|decimal\([0-9]+,[0-9]+\)')
                THEN upper(spark_type)
            ELSE CASE spark_type WHEN 'int' THEN 'INTEGER' WHEN 'float' THEN 'REAL'
                WHEN 'double' THEN 'DOUBLE PRECISION' WHEN 'boolean' THEN 'BIT' WHEN 'binary' THEN 'VARBINARY(MAX)'
                WHEN 'timestamp' THEN 'DATETIME' WHEN 'timestamp_ntz' THEN 'DATETIME2' ELSE 'NVARCHAR(MAX)' END
            END AS sql_type,
        if(is_nullable, 'NULL', 'NOT NULL') AS null_clause,
        regexp_matches(spark_type, '^(array|map|struct)<') AS as_json
    FROM ({_NEW_COLUMNS_SQL})"""


def create_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the CREATE TABLE statement for every load that creates a table, for the database owner to review."""
    return preflight.build_create_statements(
        *_read_requests_and_catalog(spark, data_dir)
    )


def _bracket_quote_sql(name: str) -> str:
    return f"'[' || replace({name}, ']', ']]') || ']'"


CREATE_STATEMENTS_SQL = f"""
    SELECT load_id, if(is_valid, 'CREATE TABLE ' || name || ' (' || columns || ')', NULL) AS statement
    FROM (FROM load_requests ANTI JOIN catalog_columns USING (table_id))
    JOIN (
        SELECT *, concat_ws('.', {", ".join(map(_bracket_quote_sql, ("db_name", "db_schema", "db_table")))}) AS name
        FROM ({RESOLVED_NAMES_SQL})) USING (load_id)
    LEFT JOIN (
        SELECT load_id,
            string_agg(concat_ws(' ', {_bracket_quote_sql("col_name")}, sql_type, null_clause), ', ' ORDER BY col_pos)
                AS columns
        FROM ({NEW_TABLE_COLUMNS_SQL}) GROUP BY load_id) USING (load_id)"""


def load_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load is ready to run, or the first preflight check that blocks it."""
    return preflight.run_preflight_checks(*_read_requests_and_catalog(spark, data_dir))


LOAD_VALIDATION_SQL = f"""
    SELECT load_id, CASE
        WHEN invalid_count > 0 THEN 'invalid_option' WHEN NOT is_valid THEN 'invalid_name'
        WHEN action = 'invalid' THEN 'invalid_mode' WHEN action = 'fail' THEN 'table_exists'
        WHEN action = 'skip' THEN 'skipped' WHEN refusal IS NOT NULL THEN refusal
        WHEN action IN ('create', 'recreate') OR misses IS NULL THEN 'ready'
        WHEN misses THEN 'missing_column' WHEN schema_check_enabled THEN 'schema_mismatch' ELSE 'ready' END AS verdict
    FROM ({RESOLVED_OPTIONS_SQL}) JOIN ({RESOLVED_NAMES_SQL}) USING (load_id) JOIN ({WRITE_PLANS_SQL}) USING (load_id)
    LEFT JOIN (SELECT load_id, bool_or(finding = 'missing') AS misses FROM ({SCHEMA_FINDINGS_SQL}) GROUP BY load_id)
        USING (load_id)"""


def catalog_read_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog as a regular table, and report each table's Spark types and whether it can be sharded."""
    return preflight.derive_read_schemas(
        create_table_from_dataframe(
            read_source(spark, data_dir, "catalog_columns"), "meta.columns"
        ).read()
    )


READ_SCHEMAS_SQL = f"""
    SELECT table_id, arg_min(db_schema, col_pos) AS db_schema, arg_min(db_table, col_pos) AS db_table,
        count(*)::INTEGER AS column_count, count(*) FILTER (NOT is_computed)::INTEGER AS writable_count,
        (count(*) - count(read_type))::INTEGER AS unreadable_count,
        if(unreadable_count = 0, string_agg(read_type, ';' ORDER BY col_pos), NULL) AS read_types,
        bool_and(sql_type NOT IN ('text', 'ntext', 'image', 'xml')) AS shardable
    FROM (SELECT *, {_READ_TYPE_SQL} AS read_type FROM catalog_columns) GROUP BY table_id"""


def frame_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive loads into the same table."""
    return preflight.detect_schema_changes(
        read_source(spark, data_dir, "load_requests")
    )


SCHEMA_CHANGES_SQL = """
    SELECT load_id, table_id, previous_load_id, frame_cols = previous_cols AS same_schema,
        if(previous_load_id IS NULL, NULL, len(names) - len(list_intersect(names, previous_names)))::INTEGER
            AS added_count,
        (len(previous_names) - len(list_intersect(names, previous_names)))::INTEGER AS removed_count
    FROM (
        SELECT *, lag(load_id) OVER earlier AS previous_load_id, lag(frame_cols) OVER earlier AS previous_cols,
            lag(names) OVER earlier AS previous_names
        FROM (SELECT *, list_distinct(list_transform(frame_cols, lambda c: c.col_name)) AS names FROM load_requests)
        WHERE table_id IS NOT NULL
        WINDOW earlier AS (PARTITION BY table_id ORDER BY submitted_at, load_id))"""


def _read_requests_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, data_dir, "load_requests"), read_source(
        spark, data_dir, "catalog_columns"
    )
