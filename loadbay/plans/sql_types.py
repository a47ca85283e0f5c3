"""Type mappings between Transact-SQL and Spark, for reads and table creation."""

from __future__ import annotations

import re

from pyspark.sql.types import DataType

# SQL-to-Spark type mapping for reads. T-SQL tinyint is unsigned, so it needs a Spark smallint.
READ_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "smallint": "smallint",
    "tinyint": "smallint",
    "bit": "boolean",
    "real": "float",
    "float": "double",
    "money": "decimal(19,4)",
    "smallmoney": "decimal(10,4)",
    "date": "date",
    "datetime": "timestamp",
    "datetime2": "timestamp",
    "binary": "binary",
    "varbinary": "binary",
    "image": "binary",
    "char": "string",
    "nchar": "string",
    "varchar": "string",
    "nvarchar": "string",
    "text": "string",
    "ntext": "string",
    "xml": "string",
    "uniqueidentifier": "string",
    "datetimeoffset": "string",
}

# SQL types that are read as decimals with their declared precision and scale.
DECIMAL_TYPES = ("decimal", "numeric")

# Minimum and maximum values of the SQL types with a narrower range than their Spark type.
VALUE_RANGES = {
    "tinyint": ("0", "255"),
    "smallmoney": ("-214748.3648", "214748.3647"),
    "money": ("-922337203685477.5808", "922337203685477.5807"),
    "datetime": ("1753-01-01", "9999-12-31 23:59:59.997"),
}

# Validation regexes for the SQL types that are read as strings but require a specific format.
TEXT_PATTERNS = {
    "uniqueidentifier": r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    "datetimeoffset": r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,7})?( ?[+-]\d\d:\d\d|Z)?\z",
}

# Large-object (LOB) types that sharded tables do not support.
UNSHARDABLE_TYPES = ("text", "ntext", "image", "xml")

# Spark-to-SQL type mapping for table creation. Decimals keep their precision and scale.
CREATE_TYPES = {
    "tinyint": "TINYINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "boolean": "BIT",
    "binary": "VARBINARY(MAX)",
    "date": "DATE",
    "timestamp": "DATETIME",
    "timestamp_ntz": "DATETIME2",
}
UNBOUNDED_TEXT = "NVARCHAR(MAX)"
MAX_BOUNDED_TEXT_LENGTH = 4000

# The only type widening that the strict schema check accepts, as (DataFrame type, table type).
ALLOWED_WIDENING = ("tinyint", "smallint")

# Prefixes of the nested Spark types, which flat tables store as JSON strings.
NESTED_PREFIXES = ("array<", "map<", "struct<")


def is_nested(data_type: DataType) -> bool:
    return data_type.simpleString().startswith(NESTED_PREFIXES)


def read_type(sql_type: str) -> str:
    """Return the Spark type for a SQL type such as `nchar(8)` or `numeric(10, 3)`.

    Length-limited string types map to `char(n)` or `varchar(n)`.
    """
    type_name, size = re.fullmatch(
        r"(\w+)(?:\((.*)\))?", sql_type.lower().replace(" ", "")
    ).groups()
    if type_name in DECIMAL_TYPES:
        return f"decimal({size or '18,0'})"
    if type_name.endswith("char") and size and size != "max":
        return f"{type_name.removeprefix('n')}({size})"
    return READ_TYPES[type_name]
