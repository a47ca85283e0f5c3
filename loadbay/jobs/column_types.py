"""Round-trip and type conversion jobs covering every column data type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import LoadbayError, SchemaMismatch
from loadbay.functions.frames import union_with_label
from loadbay.functions.values import parse_nested_columns
from loadbay.jobs.workspace import create_temp_database, refused, read_source
from loadbay.operators.load import load
from loadbay.operators.rejects import append_with_rejects, is_invalid_value
from loadbay.plans.definition import ColumnDefinition
from loadbay.plans.reconcile import same_schema

# Config key for a suffix, such as a storage clause, for the CREATE TABLE statement in `create_with_column_types`.
TABLE_OPTIONS_SETTING = "spark.loadbay.jobs.tableOptions"

NUMBER_COLUMNS = ("v_tiny", "v_small", "v_int", "v_big", "v_real", "v_double")
DECIMAL_COLUMNS = ("v_price", "v_dec", "v_small_money", "v_money")
OTHER_PRIMITIVE_COLUMNS = (
    "v_flag",
    "v_code",
    "v_text",
    "v_bytes",
    "v_date",
    "v_local",
    "v_instant",
)
PRIMITIVE_COLUMNS = (
    "row_id",
    *NUMBER_COLUMNS,
    *DECIMAL_COLUMNS,
    *OTHER_PRIMITIVE_COLUMNS,
)

# Maps columns of typed_rows to their target native database types.
NATIVE_TYPES = {
    "v_tiny": ["tinyint"],
    "v_small": ["smallint"],
    "v_int": ["int"],
    "v_big": ["bigint"],
    "v_real": ["real"],
    "v_double": ["float"],
    "v_flag": ["bit"],
    "v_dec": ["decimal(10,3)", "numeric(10,3)"],
    "v_small_money": ["smallmoney"],
    "v_money": ["money"],
    "v_code": ["char(8)", "nchar(8)", "varchar(8)", "nvarchar(8)"],
    "v_guid": ["uniqueidentifier"],
    "v_text": ["nvarchar(max)", "text", "ntext"],
    "v_bytes": ["binary(8000)", "varbinary(max)", "image"],
    "v_xml": ["xml"],
    "v_date": ["date"],
    "v_instant": ["datetime", "datetime2"],
    "v_offset_text": ["datetimeoffset"],
}


def all_types_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from a DataFrame with every primitive type and verify that the schema round-trips."""
    source_df = read_source(spark, data_dir, "typed_rows").select(*PRIMITIVE_COLUMNS)
    table = create_temp_database(spark).table("typed_rows")
    load(source_df, table, nonFiniteAsNull=True)
    stored_df = table.read()
    if not (
        same_schema(source_df.schema, stored_df.schema)
        and same_schema(source_df.schema, table.existing_definition().schema)
    ):
        raise LoadbayError(
            f"{source_df.schema.simpleString()} came back as {stored_df.schema.simpleString()}"
        )
    return stored_df


PRIMITIVE_VALUES_SQL = f"""
    SELECT * REPLACE (if(isfinite(v_real), v_real, NULL) AS v_real, if(isfinite(v_double), v_double, NULL) AS v_double)
    FROM (SELECT {", ".join(PRIMITIVE_COLUMNS)} FROM typed_rows)"""


def native_type_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are invalid for each of 27 native column types, before loading.

    Examples are a negative tinyint, a money overflow or an overlong code. Ranges, string lengths and
    GUID and datetimeoffset formats are validated in one pass; XML and binary values are not validated.
    """

    def build_summary(column: ColumnDefinition) -> Column:
        return F.struct(
            F.lit(column.name).alias("col_name"),
            F.lit(column.sql_type).alias("sql_type"),
            F.count(column.name).alias("value_count"),
            F.count_if(is_invalid_value(column)).alias("unfit_count"),
        )

    columns = (
        ColumnDefinition.native(name, sql_type)
        for name, types in NATIVE_TYPES.items()
        for sql_type in types
    )
    summaries = F.array(*map(build_summary, columns)).alias("summaries")
    return (
        read_source(spark, data_dir, "typed_rows")
        .agg(summaries)
        .select(F.inline("summaries"))
    )


def lenient_type_conversion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a table with wider types. The strict schema check rejects this; disabling it casts the values."""
    schema = "row_id bigint, v_tiny smallint, v_int bigint, v_real double, v_price decimal(10,4), v_date timestamp_ntz"
    table = create_temp_database(spark).create_table("wide_values", schema)
    source_df = read_source(spark, data_dir, "typed_rows").select(
        "row_id", "v_tiny", "v_int", "v_real", "v_price", "v_date"
    )
    with refused(SchemaMismatch, naming="v_int"):
        load(source_df, table, "append")
    load(source_df, table, "append", schemaCheckEnabled=False, nonFiniteAsNull=True)
    return table.read()


WIDENED_VALUES_SQL = """
    SELECT row_id, v_tiny::SMALLINT AS v_tiny, v_int::BIGINT AS v_int,
        if(isfinite(v_real), v_real, NULL)::DOUBLE AS v_real, v_price::DECIMAL(10, 4) AS v_price,
        v_date::TIMESTAMP AS v_date
    FROM typed_rows"""


def create_with_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with three column type overrides. Rows with overlong codes are quarantined, never truncated."""
    source_df = read_source(spark, data_dir, "typed_rows").select(
        "row_id", "v_int", "v_dec", "v_code", "v_text"
    )
    database = create_temp_database(spark)
    append_with_rejects(
        source_df,
        database.table("chosen_types"),
        database.table("overlong_rows"),
        createTableColumnTypes="v_int bigint, v_dec decimal(12,1), v_code varchar(8)",
        createTableOptions=spark.conf.get(TABLE_OPTIONS_SETTING, ""),
    )
    return database.table("chosen_types").read()


ROWS_WITH_TYPE_OVERRIDES_SQL = """
    SELECT row_id, v_int::BIGINT AS v_int, round(v_dec::DECIMAL(18, 3), 1)::DECIMAL(12, 1) AS v_dec, v_code, v_text
    FROM typed_rows WHERE coalesce(length(v_code), 0) <= 8"""


def nested_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an array and a struct column as JSON, and return the JSON strings alongside the parsed values."""
    table = create_temp_database(spark).table("nested_values")
    load(
        read_source(spark, data_dir, "typed_rows").select(
            "row_id", "v_tags", "v_origin"
        ),
        table,
    )
    columns = (
        "row_id",
        "v_tags AS tags_json",
        "v_origin AS origin_json",
        "v_tags",
        "v_origin",
    )
    return parse_nested_columns(
        table.read(as_stored=True).selectExpr(*columns), table.existing_definition()
    )


def large_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents and raw web pages into one unbounded text column, and return the stored lengths and hashes."""
    bodies_by_source = {
        "documents": read_source(spark, data_dir, "documents").selectExpr(
            "doc_id AS item_id", "text AS body"
        ),
        "pages": read_source(spark, data_dir, "pages").selectExpr(
            "page_id AS item_id", "html AS body"
        ),
    }
    table = create_temp_database(spark).table("bodies")
    load(union_with_label("origin", bodies_by_source), table)
    return table.read().select(
        "origin",
        "item_id",
        F.length("body").cast("bigint").alias("char_count"),
        F.octet_length("body").cast("bigint").alias("byte_count"),
        F.sha2("body", 256).alias("digest"),
    )


BODY_METRICS_SQL = """
    SELECT origin, item_id, length(body) AS char_count, strlen(body) AS byte_count, sha256(body) AS digest
    FROM (SELECT 'documents' AS origin, doc_id AS item_id, text AS body FROM documents
        UNION ALL SELECT 'pages', page_id, html FROM pages)"""
