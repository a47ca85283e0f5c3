"""Validate planned loads in bulk against a column catalog before running any of them.

`requests_df` has one row per load: load_id, submitted_at, table_id, dbtable, save_mode, case_sensitive,
option_pairs (an array of opt_key and opt_value) and frame_cols (an array of col_name, spark_type and
is_nullable). `catalog_df` has one row per table column: table_id, db_schema, db_table, dist_policy,
col_pos, col_name, sql_type, num_precision, num_scale, is_nullable and is_computed.

The option, mode, name and type rules come from `loadbay.plans` and are shared with individual loads.
The catalog is aggregated to one row per table before it is joined to the loads, and skew towards
a single table does not cause a straggler task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import first_match, map_lookup
from loadbay.functions.joins import lookup_join
from loadbay.functions.ordering import with_previous_row
from loadbay.plans import sql_types
from loadbay.plans.names import DEFAULT_SCHEMA, NAME_PATTERN
from loadbay.plans.options import (
    NO_DUPLICATES,
    POLICIES,
    ChoiceParser,
    IntegerParser,
    BooleanParser,
    LoadOptions,
    Setting,
)
from loadbay.plans.save_modes import ACTION_ON_EXISTING, DEFAULT_MODE, Action

# Possible outcomes for a load, in evaluation order.
VERDICTS = (
    "invalid_option",
    "invalid_name",
    "invalid_mode",
    "table_exists",
    "skipped",
    "unknown_policy",
    "policy_mismatch",
    "no_duplicates",
    "missing_column",
    "schema_mismatch",
    "ready",
)

_SETTINGS = LoadOptions.settings()
_NAME_PARTS = ("db_name", "db_schema", "db_table")


def resolve_options(requests_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return each load's effective settings, with null for invalid values, and its `invalid_count`.

    `columns` maps each output column to a field of `LoadOptions`.
    """
    return _with_settings(requests_df, columns).select(
        "load_id", *columns, "invalid_count"
    )


def _with_settings(requests_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    settings = {column: _SETTINGS[name] for column, name in columns.items()}
    raw_df = _with_options(
        requests_df, {f"_{column}": setting.key for column, setting in settings.items()}
    )
    parsed_df = raw_df.withColumns(
        {
            column: _parse_option_value(F.col(f"_{column}"), s)
            for column, s in settings.items()
        }
    )
    invalid_flags = (
        (F.isnotnull(f"_{column}") & F.isnull(column)).cast("int") for column in columns
    )
    return parsed_df.withColumn("invalid_count", sum(invalid_flags))


def resolve_table_names(requests_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each `dbtable` into database, schema and table (all null if malformed), then add `passthrough_columns`."""
    is_valid = F.isnotnull("db_table")
    return _with_name_parts(requests_df).select(
        "load_id",
        is_valid.alias("is_valid"),
        F.when(is_valid, F.col("db_name")).alias("db_name"),
        F.when(is_valid, F.coalesce("db_schema", F.lit(DEFAULT_SCHEMA))).alias(
            "db_schema"
        ),
        "db_table",
        *passthrough_columns,
    )


def _with_name_parts(requests_df: DataFrame) -> DataFrame:
    def extract_part(group_index: int) -> Column:
        return F.regexp_extract("dbtable", rf"\A{NAME_PATTERN}\z", group_index)

    def unquote(name: str) -> Column:
        unescaped = F.replace(
            F.substr(name, F.lit(2), F.length(name) - 2), F.lit("]]"), F.lit("]")
        )
        return F.nullif(
            F.when(F.col(name).startswith("["), unescaped).otherwise(F.col(name)),
            F.lit(""),
        )

    parts_df = requests_df.withColumns(
        {name: extract_part(index) for index, name in enumerate(_NAME_PARTS, 1)}
    )
    return parts_df.withColumns({name: unquote(name) for name in _NAME_PARTS})


def build_write_plans(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each load's save mode action, its distribution policy if sharded, and any rejection reason."""
    loads_df = lookup_join(
        requests_df,
        catalog_df.groupBy("table_id").agg(*_table_policy_aggregates()),
        "table_id",
    )
    return _with_write_plan(loads_df).select("load_id", "action", "policy", "refusal")


def _with_write_plan(loads_df: DataFrame) -> DataFrame:
    option_keys = {
        name: _SETTINGS[name].key
        for name in ("truncate", "policy", "reliability_level")
    }
    loads_df = _with_options(loads_df, {**option_keys, "pool": "dataPoolDataSource"})

    mode = F.lower(F.coalesce("save_mode", F.lit(DEFAULT_MODE)))
    action_if_exists = map_lookup(
        {name: action.value for name, action in ACTION_ON_EXISTING.items()}, mode
    )
    action = (
        F.when(action_if_exists.isNull(), "invalid")
        .when(F.isnull("table_exists"), Action.CREATE.value)
        .when(
            (action_if_exists == Action.RECREATE.value)
            & (F.lower("truncate") == "true"),
            Action.TRUNCATE.value,
        )
        .otherwise(action_if_exists)
    )
    policy = F.when(
        F.col("pool") != "", _parse_option_value(F.col("policy"), _SETTINGS["policy"])
    )
    planned_df = loads_df.withColumns({"action": action, "policy": policy})

    action, policy = F.col("action"), F.col("policy")
    rejection_reason = first_match(
        [
            (~policy.isin(*POLICIES), "unknown_policy"),
            (
                _preserves_table(action) & ~policy.eqNullSafe(F.col("table_policy")),
                "policy_mismatch",
            ),
            (F.col("reliability_level") == NO_DUPLICATES, "no_duplicates"),
        ]
    )
    is_sharded_write = policy.isNotNull() & ~action.isin(
        "invalid", Action.FAIL.value, Action.SKIP.value
    )
    return planned_df.withColumn("refusal", F.when(is_sharded_write, rejection_reason))


def build_column_mappings(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Map each written column to its source position, matching by name, or by position for a new table."""
    tables_df = _collect_table_columns(catalog_df).select(
        "table_id", F.col("writable.col_name").alias("table_names")
    )
    target_names = F.coalesce("table_names", "frame_cols.col_name")
    columns_df = _with_frame_names(
        lookup_join(requests_df, tables_df, "table_id")
    ).select(
        "load_id",
        "case_sensitive",
        "frame_names",
        F.isnull("table_names").alias("creates"),
        F.posexplode(target_names).alias("index", "col_name"),
    )
    write_pos = F.col("index") + 1
    frame_pos = F.when(F.col("creates"), write_pos).otherwise(
        _frame_position(F.col("col_name"))
    )
    return columns_df.select(
        "load_id",
        write_pos.alias("write_pos"),
        "col_name",
        frame_pos.alias("frame_pos"),
    )


def find_schema_mismatches(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per schema mismatch between a load's DataFrame and its existing target table."""
    loads_df = _with_schema_mismatches(
        lookup_join(
            requests_df, _collect_table_columns(catalog_df), "table_id", "inner"
        )
    )
    # Use inline_outer so that Spark does not recompute the findings just to check whether the array is empty.
    return loads_df.select("load_id", F.inline_outer("findings")).filter(
        "finding IS NOT NULL"
    )


def _with_schema_mismatches(loads_df: DataFrame) -> DataFrame:
    def build_finding(
        name: str,
        condition: Column,
        position: Column,
        frame_value: Column,
        table_value: Column,
    ) -> Column:
        values = (
            frame_value.cast("string").alias("frame_value"),
            table_value.cast("string").alias("table_value"),
        )
        return F.when(
            condition,
            F.struct(F.lit(name).alias("finding"), position.alias("col_pos"), *values),
        )

    def compare_columns(target: Column, source: Column) -> Column:
        position = target["col_pos"]
        types = (source["spark_type"], target["read_type"])
        nullable_flags = source["is_nullable"], target["is_nullable"]
        is_compatible = types[0].eqNullSafe(types[1]) | (
            F.array(*types) == F.lit(list(sql_types.ALLOWED_WIDENING))
        )
        return F.array(
            build_finding(
                "missing", source.isNull(), position, F.lit(None), target["col_name"]
            ),
            build_finding(
                "type", source.isNotNull() & ~is_compatible, position, *types
            ),
            build_finding(
                "nullability",
                nullable_flags[0] != nullable_flags[1],
                position,
                *nullable_flags,
            ),
        )

    computed_names = F.transform("computed_names", _normalize_name)
    counts = F.size(
        F.filter("frame_names", lambda name: ~F.array_contains(computed_names, name))
    ), F.size("writable")
    source_columns = F.transform(
        "writable",
        lambda target: F.get("frame_cols", _frame_position(target["col_name"]) - 1),
    )
    count_findings = F.array(
        build_finding("count", counts[0] != counts[1], F.lit(None).cast("int"), *counts)
    )
    findings = F.array_compact(
        F.concat(
            F.flatten(F.zip_with("writable", source_columns, compare_columns)),
            count_findings,
        )
    )
    return _with_frame_names(loads_df).withColumn("findings", findings)


def plan_new_table_columns(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the column definitions for each load whose table is not in the catalog."""
    columns_df = _filter_new_table_requests(requests_df, catalog_df).select(
        "load_id", F.posexplode("frame_cols").alias("index", "column")
    )
    return columns_df.select(
        "load_id",
        (F.col("index") + 1).alias("col_pos"),
        "column.col_name",
        _ddl_type(F.col("column")).alias("sql_type"),
        _null_clause(F.col("column")).alias("null_clause"),
        F.col("column.spark_type")
        .rlike(rf"\A({'|'.join(sql_types.NESTED_PREFIXES)})")
        .alias("as_json"),
    )


def build_create_statements(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Build a CREATE TABLE `statement` for each load whose table is not in the catalog, for review before it runs.

    The statement is null if the table name is malformed or the DataFrame has no columns.
    """

    def quote(name: Column) -> Column:
        return F.concat(
            F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]")
        )

    def build_column_ddl(column: Column) -> Column:
        return F.concat_ws(
            " ", quote(column["col_name"]), _ddl_type(column), _null_clause(column)
        )

    table_name = F.concat_ws(".", *(quote(F.col(part)) for part in _NAME_PARTS))
    statement = F.format_string(
        "CREATE TABLE %s (%s)",
        table_name,
        F.array_join(F.transform("frame_cols", build_column_ddl), ", "),
    )
    can_create = F.col("is_valid") & (F.size("frame_cols") > 0)
    loads_df = resolve_table_names(
        _filter_new_table_requests(requests_df, catalog_df), "frame_cols"
    )
    return loads_df.select("load_id", F.when(can_create, statement).alias("statement"))


def run_preflight_checks(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Run all checks with one lookup and one pass. Each load's `verdict` is the first of `VERDICTS` that applies."""
    loads_df = _with_write_plan(
        _with_schema_mismatches(
            lookup_join(requests_df, _collect_table_columns(catalog_df), "table_id")
        )
    )
    loads_df = _with_settings(
        _with_name_parts(loads_df), {f"set_{name}": name for name in _SETTINGS}
    )
    action = F.col("action")
    findings = F.col("findings.finding")
    # The existing schema is enforced only for loads that preserve the table.
    schema_verdict = F.when(F.array_contains(findings, "missing"), "missing_column")
    schema_verdict = schema_verdict.when(
        (F.size(findings) > 0) & F.col("set_schema_check_enabled"), "schema_mismatch"
    )
    verdict = F.coalesce(
        F.when(F.col("invalid_count") > 0, "invalid_option"),
        F.when(F.isnull("db_table"), "invalid_name"),
        map_lookup(
            {"invalid": "invalid_mode", "fail": "table_exists", "skip": "skipped"},
            action,
        ),
        "refusal",
        F.when(_preserves_table(action), schema_verdict),
        F.lit("ready"),
    )
    return loads_df.select("load_id", verdict.alias("verdict"))


def derive_read_schemas(catalog_df: DataFrame) -> DataFrame:
    """Return each table's Spark types (null if any column type is unsupported) and whether it can be sharded."""
    unreadable_count = F.count_if(F.isnull("read_type")).cast("int")
    return (
        catalog_df.withColumn("read_type", _spark_read_type())
        .groupBy("table_id")
        .agg(
            F.min_by("db_schema", "col_pos").alias("db_schema"),
            F.min_by("db_table", "col_pos").alias("db_table"),
            F.count("*").cast("int").alias("column_count"),
            F.count_if(~F.col("is_computed")).cast("int").alias("writable_count"),
            unreadable_count.alias("unreadable_count"),
            F.when(
                unreadable_count == 0,
                F.expr("listagg(read_type, ';') WITHIN GROUP (ORDER BY col_pos)"),
            ).alias("read_types"),
            F.bool_and(~F.col("sql_type").isin(*sql_types.UNSHARDABLE_TYPES)).alias(
                "shardable"
            ),
        )
    )


def detect_schema_changes(requests_df: DataFrame) -> DataFrame:
    """Compare each load's schema with that of the previous load into the same table."""
    loads_df = requests_df.filter("table_id IS NOT NULL").select(
        "load_id", "table_id", "submitted_at", "frame_cols"
    )
    current_columns = F.col("frame_cols")
    previous_columns = F.col("previous.frame_cols")
    return with_previous_row(
        loads_df, "table_id", ["submitted_at", "load_id"], "previous"
    ).select(
        "load_id",
        "table_id",
        F.col("previous.load_id").alias("previous_load_id"),
        (current_columns == previous_columns).alias("same_schema"),
        F.array_size(
            F.array_except(current_columns["col_name"], previous_columns["col_name"])
        ).alias("added_count"),
        F.array_size(
            F.array_except(previous_columns["col_name"], current_columns["col_name"])
        ).alias("removed_count"),
    )


def _preserves_table(action: Column) -> Column:
    return action.isin(Action.APPEND.value, Action.TRUNCATE.value)


def _filter_new_table_requests(
    requests_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    tables_df = (
        catalog_df.select("table_id").distinct().withColumn("table_exists", F.lit(True))
    )
    return lookup_join(requests_df, tables_df, "table_id").filter(
        "table_exists IS NULL"
    )


def _ddl_type(column: Column) -> Column:
    spark_type = column["spark_type"]
    return F.coalesce(
        F.when(spark_type.rlike(r"\Adecimal\([0-9]+,[0-9]+\)\z"), F.upper(spark_type)),
        map_lookup(sql_types.CREATE_TYPES, spark_type),
        F.lit(sql_types.UNBOUNDED_TEXT),
    )


def _null_clause(column: Column) -> Column:
    return F.when(column["is_nullable"], "NULL").otherwise("NOT NULL")


def _with_options(requests_df: DataFrame, option_keys: Mapping[str, str]) -> DataFrame:
    """Add a column for each option key containing the last raw value set for it, or null if unset."""
    reversed_df = requests_df.withColumns(
        {
            "_keys": F.reverse(F.transform("option_pairs.opt_key", F.lower)),
            "_values": F.reverse("option_pairs.opt_value"),
        }
    )
    indices = {
        column: (F.array_position("_keys", key.lower()) - 1).cast("int")
        for column, key in option_keys.items()
    }
    return reversed_df.withColumns(
        {column: F.get("_values", indices[column]) for column in option_keys}
    )


def _parse_option_value(raw_value: Column, setting: Setting) -> Column:
    """Parse an option string into its typed value. Return the default if it is unset, or null if it is invalid."""
    match setting.kind:
        case BooleanParser():
            value = map_lookup({"true": True, "false": False}, F.lower(raw_value))
        case ChoiceParser(choices):
            value = F.when(raw_value.isin(*choices), raw_value)
        case IntegerParser(min_value, max_value):
            number = raw_value.try_cast("int" if max_value < 2**31 else "bigint")
            value = F.when(
                raw_value.rlike(r"\A[0-9]+\z") & number.between(min_value, max_value),
                number,
            )
        case _:
            value = raw_value
    return F.when(raw_value.isNull(), setting.default).otherwise(value)


def _spark_read_type() -> Column:
    decimal_type = F.concat(
        F.lit("decimal("), "num_precision", F.lit(","), "num_scale", F.lit(")")
    )
    sql_type = F.col("sql_type")
    return F.when(sql_type.isin(*sql_types.DECIMAL_TYPES), decimal_type).otherwise(
        map_lookup(sql_types.READ_TYPES, sql_type)
    )


def _collect_table_columns(catalog_df: DataFrame) -> DataFrame:
    """Aggregate the catalog to one row per table. The arrays are bounded by the database's column limit per table."""
    column = F.struct(
        "col_pos", "col_name", _spark_read_type().alias("read_type"), "is_nullable"
    )
    is_computed = F.col("is_computed")
    return catalog_df.groupBy("table_id").agg(
        F.sort_array(F.collect_list(F.when(~is_computed, column))).alias("writable"),
        F.collect_list(F.when(is_computed, F.col("col_name"))).alias("computed_names"),
        *_table_policy_aggregates(),
    )


def _table_policy_aggregates() -> tuple[Column, Column]:
    return F.min_by("dist_policy", "col_pos").alias("table_policy"), F.lit(True).alias(
        "table_exists"
    )


def _normalize_name(name: Column) -> Column:
    return F.when(F.col("case_sensitive"), name).otherwise(F.lower(name))


def _with_frame_names(requests_df: DataFrame) -> DataFrame:
    """Add the normalized source column names, reversed so that the last duplicate name takes precedence."""
    return requests_df.withColumn(
        "frame_names", F.reverse(F.transform("frame_cols.col_name", _normalize_name))
    )


def _frame_position(name: Column) -> Column:
    reverse_position = F.nullif(
        F.array_position("frame_names", _normalize_name(name)), F.lit(0)
    )
    return (F.size("frame_names") + 1 - reverse_position).cast("int")
