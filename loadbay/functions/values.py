"""Convert DataFrame values to and from table storage types without silent data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NullType,
    StringType,
    StructField,
    TimestampNTZType,
)

from loadbay.functions.frames import quote_spark_identifier, named
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.options import LoadOptions
from loadbay.plans.sql_types import READ_TYPES, TEXT_PATTERNS, VALUE_RANGES, is_nested

# Spark's JSON writer truncates timestamps to milliseconds by default.
JSON_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def cast_to_target_column(
    field: StructField,
    column: ColumnDefinition,
    options: LoadOptions,
    allow_lossy: bool = False,
) -> Column | str:
    """Cast the source column `field` to the storage type of the target column.

    An invalid cast or a string over the maximum length fails the load. So does a cast that would
    lose precision or drop the time component, unless `allow_lossy` is set.
    """
    finite_only = options.non_finite_as_null and isinstance(
        field.dataType, (FloatType, DoubleType)
    )
    if (field.name, field.dataType) == (column.name, column.stored_type) and not (
        finite_only or column.max_length
    ):
        return quote_spark_identifier(field.name)
    value = named(field.name)
    if finite_only:
        value = F.when(F.abs(value) < float("inf"), value)
    if is_nested(field.dataType) and column.stored_type == StringType():
        value = F.to_json(value, JSON_TIME_FORMATS)
    elif field.dataType != column.stored_type:
        result = strict_cast(value, column.stored_type, column.name)
        is_lossy = (
            F.lit(False)
            if allow_lossy
            else _is_lossy_cast(value, field.dataType, result, column.stored_type)
        )
        message = f"a value of column {column.name} would not be the same as {column.stored_type.simpleString()}"
        value = raise_error_if(is_lossy, message, result)
    if column.max_length is not None:
        message = f"a value of column {column.name} is longer than {column.max_length} characters"
        padded_value = F.rpad(value, column.max_length, " ") if column.padded else value
        value = raise_error_if(exceeds_max_length(value, column), message, padded_value)
    return value.alias(column.name)


def exceeds_max_length(text: Column, column: ColumnDefinition) -> Column:
    return (
        utf16_length(text) if column.counts_utf16 else F.length(text)
    ) > column.max_length


def utf16_length(text: Column) -> Column:
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def exceeds_native_type_limits(column: ColumnDefinition) -> Column | None:
    """Return a predicate for values the column's database type cannot represent, or None if no limits apply."""
    if READ_TYPES.get(column.sql_type) != column.data_type.simpleString():
        # The same type name has a different meaning in another SQL dialect.
        return None
    if column.sql_type in VALUE_RANGES:
        min_value, max_value = (
            F.lit(bound).cast(column.data_type)
            for bound in VALUE_RANGES[column.sql_type]
        )
        return ~named(column.name).between(min_value, max_value)
    if column.sql_type in TEXT_PATTERNS:
        return ~named(column.name).rlike(TEXT_PATTERNS[column.sql_type])
    return None


def parse_nested_columns(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Deserialize nested columns from their stored JSON strings to their declared types."""
    json_options = {**JSON_TIME_FORMATS, "mode": "FAILFAST"}
    nested_columns = [
        column for column in definition.columns if is_nested(column.data_type)
    ]
    parsed = {
        column.name: F.from_json(named(column.name), column.data_type, json_options)
        for column in nested_columns
    }
    return df.withColumns(parsed) if parsed else df


def strict_cast(value: Column, data_type: DataType, column_name: str) -> Column:
    """Cast to `data_type` and fail on invalid values, regardless of the session's ANSI mode."""
    result = value.try_cast(data_type)
    message = f"a value of column {column_name} is no {data_type.simpleString()}"
    return raise_error_if(value.isNotNull() & result.isNull(), message, result)


def raise_error_if(condition: Column, message: str, value: Column) -> Column:
    return F.when(condition, F.raise_error(message)).otherwise(value)


def _is_lossy_cast(
    value: Column, source_type: DataType, result: Column, target_type: DataType
) -> Column:
    """Check whether a cast lost information. Strings are compared by parsed value, ignoring formatting."""
    if (
        target_type == StringType()
        or is_nested(target_type)
        or source_type == NullType()
    ):
        return F.lit(False)
    if source_type != StringType():
        return ~result.try_cast(source_type).eqNullSafe(value)
    if isinstance(target_type, DecimalType):
        max_precision_type = DecimalType(
            38, 38 - target_type.precision + target_type.scale
        )
    elif target_type == DateType():
        max_precision_type = TimestampNTZType()
    else:
        return F.lit(False)
    return result.try_cast(max_precision_type) != value.try_cast(max_precision_type)
