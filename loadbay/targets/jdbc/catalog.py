"""Table and column metadata lookups for JDBC databases."""

from __future__ import annotations

import hashlib
import re
import threading

from pyspark.sql.types import StructType

from loadbay.functions.sql_text import quote_identifier
from loadbay.plans.definition import ColumnDefinition
from loadbay.plans.names import TableName
from loadbay.targets.jdbc.connection import Connection, fetch_rows

INTERNAL_PREFIX = "loadbay_"

_COLUMN_METADATA_FIELDS = (
    "DATA_TYPE",
    "TYPE_NAME",
    "COLUMN_SIZE",
    "IS_NULLABLE",
    "COLUMN_DEF",
    "IS_AUTOINCREMENT",
    "IS_GENERATEDCOLUMN",
)

# JDBC type codes for CHAR, VARCHAR, NCHAR and NVARCHAR, and the size at which they are treated as unbounded.
_BOUNDED_TEXT_CODES = ("1", "12", "-15", "-9")
_UNBOUNDED_SIZE = 2**30 - 1

# Prevents deadlocks: catalog lookups and DDL statements lock the same system tables in different orders.
catalog_lock = threading.RLock()


def sql_name(name: TableName) -> str:
    return ".".join(
        quote_identifier(part)
        for part in (name.database, name.schema, name.table)
        if part is not None
    )


def digest(*parts: str | None) -> str:
    """Hash names of any length into a short hex string that compares exactly in every database."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def list_tables(
    connection: Connection,
    schema: str | None = None,
    pattern: str = "%",
    database: str | None = None,
) -> dict[TableName, str]:
    """Return the tables and views matching a LIKE pattern, mapped to their table types."""
    with catalog_lock:
        result_set = connection.metadata.getTables(
            database, schema and _to_like_pattern(schema), pattern, None
        )
        rows = fetch_rows(result_set, ("TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE"))
    return {
        TableName(table_schema, table, database): table_type
        for table_schema, table, table_type in rows
    }


def find_table(connection: Connection, name: TableName) -> TableName | None:
    """Return the table name as stored in the catalog, or None. Databases case-fold unquoted identifiers."""
    case_fns = (str, str.upper, str.lower)
    for schema, table in dict.fromkeys(
        (a(name.schema), b(name.table)) for a in case_fns for b in case_fns
    ):
        for candidate in list_tables(
            connection, schema, _to_like_pattern(table), name.database
        ):
            if (candidate.schema.lower(), candidate.table.lower()) == (
                schema.lower(),
                table.lower(),
            ):
                return candidate
    return None


def count_rows(connection: Connection, name: TableName) -> int:
    # Avoid overflow: COUNT returns a 32-bit integer in some databases.
    return int(
        connection.select(f"SELECT SUM(CAST(1 AS BIGINT)) FROM {sql_name(name)}")[0][0]
        or 0
    )


def ensure_schema(connection: Connection, schema: str) -> None:
    with catalog_lock:
        if (schema,) not in fetch_rows(
            connection.metadata.getSchemas(), ["TABLE_SCHEM"]
        ):
            connection.execute(f"CREATE SCHEMA {quote_identifier(schema)}")


def shape(connection: Connection, name: TableName) -> str:
    """Return a fingerprint of the table's column names and types, for detecting schema changes."""
    return digest(
        *(
            repr((column, metadata[:3]))
            for column, metadata in _fetch_column_metadata(connection, name).items()
        )
    )


def describe_columns(
    connection: Connection,
    name: TableName,
    spark_schema: StructType,
    counts_utf16: bool,
) -> list[ColumnDefinition]:
    """Build column definitions by combining the Spark read schema with catalog metadata."""
    column_metadata = _fetch_column_metadata(connection, name)
    columns = []
    for field in spark_schema:
        type_code, sql_type, size, nullable, default, identity, generated = (
            column_metadata[field.name]
        )
        is_bounded = (
            type_code in _BOUNDED_TEXT_CODES and 0 < int(size) < _UNBOUNDED_SIZE
        )
        columns.append(
            ColumnDefinition(
                field.name,
                field.dataType,
                nullable=nullable != "NO",
                max_length=int(size) if is_bounded else None,
                default=None if "YES" in (identity, generated) else default,
                generated=(
                    (default or "").removeprefix("GENERATED ALWAYS AS ")
                    if generated == "YES"
                    else None
                ),
                identity=identity == "YES",
                sql_type=sql_type,
                counts_utf16=is_bounded and counts_utf16,
            )
        )
    return columns


def first_key_column(connection: Connection, name: TableName) -> str | None:
    """Return the first primary key column, or None if the table has no primary key."""
    with catalog_lock:
        result_set = connection.metadata.getPrimaryKeys(
            name.database, name.schema, name.table
        )
        return dict(fetch_rows(result_set, ("KEY_SEQ", "COLUMN_NAME"))).get("1")


def _fetch_column_metadata(connection: Connection, name: TableName) -> dict[str, tuple]:
    with catalog_lock:
        result_set = connection.metadata.getColumns(
            name.database, *map(_to_like_pattern, (name.schema, name.table)), "%"
        )
        rows = fetch_rows(
            result_set,
            ("TABLE_SCHEM", "TABLE_NAME", "COLUMN_NAME", *_COLUMN_METADATA_FIELDS),
        )
    return {row[2]: row[3:] for row in rows if row[:2] == (name.schema, name.table)}


def _to_like_pattern(name: str) -> str:
    """Replace special characters with the `_` wildcard, as escaping varies by database. Callers must verify matches."""
    return re.sub(r"[%\\\[]", "_", name)
