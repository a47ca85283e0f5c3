"""CSV utilities: write raw lines, read typed or untyped data, and validate individual lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from loadbay.functions.frames import first_match, named, with_column_evaluated_once
from loadbay.functions.lines import csv_field_count
from loadbay.functions.ordering import row_index_in_partition

# Quotes inside quoted fields are escaped by doubling; backslashes are treated literally.
QUOTE_OPTIONS = {"escape": '"'}
TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def write_lines(
    lines_df: DataFrame, column: str, path: str, header: str | None = None
) -> None:
    """Write lines unchanged to text files, one per task, each starting with `header` if provided.

    No shuffle is needed, and an input file of any size is split into files that can be read in parallel.
    """
    line = F.col(column)
    if header is not None:
        line = F.concat(
            F.when(row_index_in_partition() == 0, header + "\n").otherwise(""), line
        )
    lines_df.select(line).write.option("maxRecordsPerFile", 0).text(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read CSV files, validating their headers against `schema` and trimming every field.

    Missing fields become null and extra fields are dropped. A value that cannot be cast to its
    column's type becomes null without affecting the rest of the record.
    """
    raw_df = spark.read.options(**QUOTE_OPTIONS, **TRIM_OPTIONS, **options).csv(
        path, as_text(schema), header=True, enforceSchema=False
    )
    return raw_df.withColumns(
        {f.name: named(f.name).try_cast(f.dataType) for f in _non_string_fields(schema)}
    )


def infer_csv_schema(
    spark: SparkSession, path: str, header: StructType | None = None, **options
) -> StructType:
    """Infer a schema using the header's column names and the narrowest type that fits each column.

    If provided, `header` is validated against every file and supplies the names even if there are no files.
    """
    header = (
        header
        or spark.read.options(**QUOTE_OPTIONS, **TRIM_OPTIONS, **options)
        .csv(path, header=True)
        .schema
    )
    columns = infer_column_types(
        read_csv(spark, path, as_text(header), **options)
    ).collect()
    return StructType(
        [
            StructField(column.col_name, DataType.fromDDL(column.spark_type))
            for column in columns
        ]
    )


def read_untyped_csv(
    spark: SparkSession, path: str, num_columns: int, **options
) -> DataFrame:
    """Read every line, including headers, into string columns c0, c1, etc. without trimming."""
    schema = StructType(
        [StructField(f"c{index}", StringType()) for index in range(num_columns)]
    )
    return spark.read.options(**QUOTE_OPTIONS, **options).csv(path, schema)


def clean_name(name: str) -> str:
    """Replace hyphens in a column name with underscores to avoid quoting in SQL."""
    return name.replace("-", "_")


def with_clean_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(clean_name, df.columns))


def as_text(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Return each string column's narrowest compatible type in `INFERRED_TYPES` and its null count.

    All columns are profiled in a single full scan. All-null columns are inferred as string.
    """

    def profile_column(name: str) -> Column:
        type_index = F.coalesce(
            F.max(_narrowest_type(named(name))), F.lit(len(INFERRED_TYPES) - 1)
        )
        spark_type = F.get(F.lit(list(INFERRED_TYPES)), type_index).alias("spark_type")
        return F.struct(
            F.lit(name).alias("col_name"),
            spark_type,
            F.count_if(named(name).isNull()).alias("null_count"),
        )

    profile_df = raw_df.agg(
        F.array(*map(profile_column, raw_df.columns)).alias("all")
    ).select(F.posexplode("all"))
    return profile_df.select((F.col("pos") + 1).alias("col_pos"), "col.*")


def validate_csv_lines(
    lines_df: DataFrame, column: str, schema: StructType
) -> DataFrame:
    """Add each line's typed `record` and `field_count`, plus a `reason` if it is malformed.

    The reason is "field_count" or "bad_number". For the latter, `bad_column` names the first invalid field.
    """
    parsed_line = F.struct(
        F.from_csv(
            column, as_text(schema).toDDL(), {**QUOTE_OPTIONS, **TRIM_OPTIONS}
        ).alias("texts"),
        csv_field_count(F.col(column)).alias("count"),
    )
    raw_values = F.col("_split.texts")
    field_count = F.col("_split.count")
    values = {
        field.name: raw_values[field.name].try_cast(field.dataType) for field in schema
    }
    cast_columns = [field.name for field in _non_string_fields(schema)]
    bad_column = first_match(
        (raw_values[name].isNotNull() & values[name].isNull(), name)
        for name in cast_columns
    )
    field_count_matches = field_count == len(schema)
    validation_columns = {
        "record": F.struct(*(value.alias(name) for name, value in values.items())),
        "field_count": field_count,
        "reason": first_match(
            [
                (~field_count_matches, "field_count"),
                (bad_column.isNotNull(), "bad_number"),
            ]
        ),
        "bad_column": F.when(field_count_matches, bad_column),
    }
    return (
        with_column_evaluated_once(lines_df, "_split", parsed_line)
        .withColumns(validation_columns)
        .drop("_split")
    )


def _non_string_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if field.dataType != StringType()]


def _narrowest_type(value: Column) -> Column:
    """Return the value's type index in `INFERRED_TYPES`. The regex runs first because failed casts are slow."""
    type_index = INFERRED_TYPES.index
    return (
        F.when(~value.rlike(_DECIMAL_PATTERN), type_index("string"))
        .when(value.try_cast("int").isNotNull(), type_index("int"))
        .when(value.try_cast("bigint").isNotNull(), type_index("bigint"))
        .when(value.isNotNull(), type_index("double"))
    )
