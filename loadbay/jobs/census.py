"""Jobs that load census CSV data from the raw lines in `census_lines`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from loadbay.errors import CountMismatch, SchemaMismatch
from loadbay.functions.frames import union_with_label
from loadbay.functions.lines import is_blank
from loadbay.jobs.workspace import (
    create_temp_database,
    create_sharded_database,
    new_temp_path,
    refused,
    read_source,
)
from loadbay.operators.load import load
from loadbay.parallel import run_in_parallel
from loadbay.plans.options import BY_ROW
from loadbay.sources import csv_files
from loadbay.targets.base import Table

# Census CSV fields in header order, followed by the subset of integer fields.
HEADER = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education-num",
    "marital-status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital-gain",
    "capital-loss",
    "hours-per-week",
    "native-country",
    "income",
)
INT_FIELDS = (
    "age",
    "fnlwgt",
    "education-num",
    "capital-gain",
    "capital-loss",
    "hours-per-week",
)

FILE_SCHEMA = StructType(
    [
        StructField(name, IntegerType() if name in INT_FIELDS else StringType())
        for name in HEADER
    ]
)
TABLE_SCHEMA = StructType(
    [
        StructField(csv_files.clean_name(field.name), field.dataType)
        for field in FILE_SCHEMA
    ]
)

_FIELDS_SQL = r"""
    SELECT line_id, list_transform(
        regexp_extract_all(',' || raw_line, ',((?:"[^"]*"|[^,])*)', 1),
        lambda field: nullif(replace(regexp_replace(field, '^\s+|\s+$', '', 'g'), '"', ''), '')) AS fields
    FROM census_lines WHERE line_no <> 1 AND regexp_matches(raw_line, '\S')"""
_VALUE_SQL = {
    field.name: (
        f"try_cast(regexp_extract(fields[{position}], '^[+-]?[0-9]+$') AS INTEGER)"
        if field.dataType == IntegerType()
        else f"fields[{position}]"
    )
    for position, field in enumerate(TABLE_SCHEMA, 1)
}
_RECORDS_SQL = f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in _VALUE_SQL.items())} FROM ({_FIELDS_SQL})"


def census_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the typed CSV records, append them again, and read the table back."""
    records_df = _read_records(spark, data_dir)
    table = create_temp_database(spark).table("census")
    load(records_df, table, "overwrite")
    load(records_df, table, "append")
    return table.read()


CENSUS_RECORDS_TWICE_SQL = f"{_RECORDS_SQL} UNION ALL {_RECORDS_SQL}"


def census_generated_column_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records, with strict schema validation, to a table with a generated net capital gain column."""
    table = _create_table_with_net_gain(spark, TABLE_SCHEMA.fields)
    load(_read_records(spark, data_dir), table, "append")
    return table.read()


CENSUS_WITH_NET_GAIN_SQL = f"SELECT *, capital_gain::BIGINT - capital_loss AS net_capital_gain FROM ({_RECORDS_SQL})"


def census_lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records to a table with no `age` column, which succeeds only with schema validation disabled."""
    records_df = _read_records(spark, data_dir)
    table = _create_table_with_net_gain(
        spark, [field for field in TABLE_SCHEMA if field.name != "age"]
    )
    with refused(SchemaMismatch, naming="age"):
        load(records_df, table, "append")
    load(records_df, table, "append", schemaCheckEnabled=False)
    return table.read()


CENSUS_WITHOUT_AGE_SQL = f"SELECT * EXCLUDE (age) FROM ({CENSUS_WITH_NET_GAIN_SQL})"


def census_sharded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and then append to a round-robin table on four nodes, and return each row with its node."""
    records_df = _read_records(spark, data_dir)
    table = create_sharded_database(spark).table("census")
    load(records_df, table, "overwrite", dataPoolSpread=BY_ROW)
    load(records_df, table, "append", dataPoolSpread=BY_ROW)
    return table.read_nodes()


def census_untyped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every CSV line, including headers, into a raw table as untrimmed strings for later inspection."""
    path = new_temp_path(spark, "census")
    table = create_temp_database(spark).table("census_raw")
    csv_files.write_lines(
        read_source(spark, data_dir, "census_lines"), "raw_line", path
    )
    load(
        csv_files.read_untyped_csv(spark, path, len(HEADER), lineSep="\n"),
        table,
        "overwrite",
    )
    return table.read()


CENSUS_RAW_FIELDS_SQL = rf"""
    SELECT {", ".join(f"fields[{index + 1}] AS c{index}" for index in range(len(HEADER)))}
    FROM (
        SELECT list_transform(
            regexp_extract_all(',' || raw_line, ',("[^"]*"|[^,]*)', 1),
            lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS fields
        FROM census_lines WHERE regexp_matches(raw_line, '\S'))"""


def census_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, quarantine malformed lines with a reason, and return each line's destination."""
    database = create_temp_database(spark)
    target = database.table("census")
    quarantine = database.table("census_quarantine")
    lines_df = _read_data_lines(spark, data_dir)
    validated_df = csv_files.validate_csv_lines(lines_df, "raw_line", TABLE_SCHEMA)
    loaded_count, quarantined_count, input_count = run_in_parallel(
        spark,
        lambda: load(
            validated_df.filter("reason IS NULL").select("line_id", "record.*"),
            target,
            "append",
        ).rows_written,
        lambda: load(
            validated_df.filter("reason IS NOT NULL").drop("record"),
            quarantine,
            "append",
        ).rows_written,
        lines_df.count,
    )
    if loaded_count + quarantined_count != input_count:
        raise CountMismatch(
            f"of {input_count} lines, {loaded_count} were loaded and {quarantined_count} set aside"
        )
    outputs = {
        "target": target.read().withColumn("field_count", F.lit(len(HEADER))),
        "quarantine": quarantine.read(),
    }
    return union_with_label("destination", outputs).select(
        "line_id", "destination", "reason", "bad_column", "field_count"
    )


_BAD_COLUMN_SQL = " ".join(
    f"WHEN fields[{position}] IS NOT NULL AND {expr} IS NULL THEN '{name}'"
    for position, (name, expr) in enumerate(_VALUE_SQL.items(), 1)
)
CENSUS_LINE_VALIDATION_SQL = f"""
    SELECT line_id, if(reason IS NULL, 'target', 'quarantine') AS destination, reason, bad_column, field_count
    FROM (
        SELECT line_id, len(fields)::INTEGER AS field_count,
            CASE WHEN field_count <> 15 THEN NULL {_BAD_COLUMN_SQL} END AS bad_column,
            CASE WHEN field_count <> 15 THEN 'field_count' WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
        FROM ({_FIELDS_SQL}))"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column from all CSV records, before any table is created."""
    return csv_files.infer_column_types(
        _read_records(spark, data_dir, csv_files.as_text(FILE_SCHEMA))
    )


CENSUS_COLUMN_TYPES_SQL = rf"""
    WITH names AS (SELECT unnest(range(1, 16))::INTEGER AS col_pos, unnest({TABLE_SCHEMA.names}) AS col_name),
    cells AS (SELECT unnest(range(1, 16)) AS col_pos, unnest(list_resize(fields, 15)) AS cell FROM ({_FIELDS_SQL})),
    widths AS (
        SELECT col_pos, count(*) - count(cell) AS null_count, max(CASE
            WHEN try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS INTEGER) IS NOT NULL THEN 1
            WHEN try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL THEN 2
            WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 3
            WHEN cell IS NOT NULL THEN 4 END) AS width
        FROM cells GROUP BY col_pos)
    SELECT col_pos, col_name, ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS spark_type,
        coalesce(null_count, 0) AS null_count
    FROM names LEFT JOIN widths USING (col_pos)"""


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new table using a schema inferred from all CSV records, and return each row's values grouped by type."""
    path = _write_csv_files(spark, data_dir)
    table = create_temp_database(spark).table("census")
    schema = csv_files.infer_csv_schema(spark, path, FILE_SCHEMA, lineSep="\n")
    records_df = csv_files.with_clean_names(
        csv_files.read_csv(spark, path, schema, lineSep="\n")
    )
    load(records_df, table, nonFiniteAsNull=True)
    loaded_df = table.read()

    def build_typed_array(*types: str) -> Column:
        return F.array(
            *(name for name, dtype in loaded_df.dtypes if dtype in types)
        ).cast(f"array<{types[-1]}>")

    return loaded_df.select(
        F.lit(";".join(dtype for _, dtype in loaded_df.dtypes)).alias("column_types"),
        build_typed_array("int", "bigint").alias("whole_values"),
        build_typed_array("double").alias("double_values"),
        build_typed_array("string").alias("text_values"),
    )


CENSUS_VALUES_BY_TYPE_SQL = f"""
    SELECT array_to_string(types, ';') AS column_types,
        [fields[i]::BIGINT FOR i IN range(1, 16) IF types[i] IN ('int', 'bigint')] AS whole_values,
        [if(isfinite(fields[i]::DOUBLE), fields[i]::DOUBLE, NULL) FOR i IN range(1, 16) IF types[i] = 'double']
            AS double_values,
        [fields[i] FOR i IN range(1, 16) IF types[i] = 'string'] AS text_values
    FROM ({_FIELDS_SQL}), (SELECT list(spark_type ORDER BY col_pos) AS types FROM ({CENSUS_COLUMN_TYPES_SQL}))"""


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "census_lines").filter(
        (F.col("line_no") != 1) & ~is_blank(F.col("raw_line"))
    )


def _read_records(
    spark: SparkSession, data_dir: str, schema: StructType = FILE_SCHEMA
) -> DataFrame:
    return csv_files.with_clean_names(
        csv_files.read_csv(
            spark, _write_csv_files(spark, data_dir), schema, lineSep="\n"
        )
    )


def _write_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the source data lines as CSV files and return the output path."""
    path = new_temp_path(spark, "census")
    csv_files.write_lines(
        _read_data_lines(spark, data_dir), "raw_line", path, header=",".join(HEADER)
    )
    return path


def _create_table_with_net_gain(
    spark: SparkSession, fields: list[StructField]
) -> Table:
    schema = StructType([*fields, StructField("net_capital_gain", LongType())])
    net_gain_sql = 'CAST("capital_gain" AS BIGINT) - "capital_loss"'
    return create_temp_database(spark).create_table(
        "census", schema, generated={"net_capital_gain": net_gain_sql}
    )
