"""Database-specific SQL generation. Data transfer is handled by Spark's built-in JDBC dialects."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql.types import DecimalType, StringType

from loadbay.errors import LoadbayError
from loadbay.functions.sql_text import quote_literal, quote_identifier
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.options import LoadOptions
from loadbay.plans.sql_types import (
    CREATE_TYPES,
    MAX_BOUNDED_TEXT_LENGTH,
    UNBOUNDED_TEXT,
)


class Dialect:
    """Base dialect that generates standard SQL."""

    column_types: Mapping[str, str] = {
        "tinyint": "SMALLINT",
        "smallint": "SMALLINT",
        "int": "INTEGER",
        "bigint": "BIGINT",
        "float": "REAL",
        "double": "DOUBLE PRECISION",
        "boolean": "BOOLEAN",
        "string": "CLOB",
        "binary": "BLOB",
        "date": "DATE",
        "timestamp": "TIMESTAMP",
        "timestamp_ntz": "TIMESTAMP",
    }
    identity_clause = "GENERATED BY DEFAULT AS IDENTITY"
    generated_clause = "{type} GENERATED ALWAYS AS ({expression})"
    length_function = "LENGTH"
    # Whether check constraints and triggers can be disabled during a load.
    can_suspend_rules = False
    # Whether string column lengths are measured in UTF-16 code units.
    counts_utf16 = False
    # Maximum string length supported in key comparisons, or None if unlimited.
    longest_key: int | None = None

    def text(self, value: str) -> str:
        return quote_literal(value)

    def first_rows(self, limit: int) -> str:
        """Return the row limit clause that follows ORDER BY."""
        return f"OFFSET 0 ROWS FETCH NEXT {limit} ROWS ONLY"

    def equal(self, left: str, right: str, column: ColumnDefinition) -> str:
        """Return an equality predicate for two values of the given column."""
        return f"{left} = {right}"

    def takes_straight(self, plan: LoadPlan) -> bool:
        """Return whether parallel connections can write directly to the table. An exclusive lock allows only one."""
        return not plan.options.table_lock

    def bounded_text(self, column: ColumnDefinition) -> str:
        return f"{'CHAR' if column.padded else 'VARCHAR'}({column.max_length})"

    def column_type(self, column: ColumnDefinition) -> str:
        spark_type = column.stored_type.simpleString()
        if column.max_length is not None:
            return self.bounded_text(column)
        if isinstance(column.stored_type, DecimalType):
            return spark_type.upper()
        if spark_type not in self.column_types:
            raise LoadbayError(
                f"the database has no type for column {column.name}, a {spark_type}"
            )
        return self.column_types[spark_type]

    def create_table(self, table: str, definition: TableDefinition) -> str:
        clauses = [
            f"{quote_identifier(column.name)} {self._column_rules(column)}"
            for column in definition.columns
        ]
        clauses += [f"CHECK ({check})" for check in definition.checks]
        return (
            f"CREATE TABLE {table} ({', '.join(clauses)}) {definition.options}".rstrip()
        )

    def _column_rules(self, column: ColumnDefinition) -> str:
        if column.generated is not None:
            return self.generated_clause.format(
                type=self.column_type(column), expression=column.generated
            )
        clauses = (
            self.column_type(column),
            column.identity and self.identity_clause,
            column.default is not None and f"DEFAULT {column.default}",
            not column.nullable and "NOT NULL",
        )
        return " ".join(filter(None, clauses))

    def bulk_properties(self, options: LoadOptions) -> dict[str, str]:
        """Return the connection properties that enable the fastest batch insert path on executors."""
        return {}

    def lock(self, table: str) -> str:
        """Return a statement that locks the table exclusively until the transaction ends."""
        return f"LOCK TABLE {table} IN EXCLUSIVE MODE"

    def empty(self, table: str) -> str:
        """Return a statement that deletes all rows and can be rolled back."""
        return f"DELETE FROM {table}"

    def insert_into(self, table: str, options: LoadOptions) -> str:
        return f"INSERT INTO {table}"

    def active_rules(self, table: str) -> str | None:
        """Return a query for the type and name of each constraint or trigger that `around_insert` may disable."""
        return None

    def around_insert(
        self, table: str, plan: LoadPlan, rules: Iterable[tuple]
    ) -> list[tuple[str, str]]:
        """Return (setup, teardown) statement pairs to run before and after publishing to the table."""
        return []


class DerbyDialect(Dialect):
    counts_utf16 = True
    longest_key = 32672

    def bounded_text(self, column: ColumnDefinition) -> str:
        # Spark binds null strings as CLOB, which VARCHAR rejects. The load validates the length instead.
        return self.column_types["string"]

    def equal(self, left: str, right: str, column: ColumnDefinition) -> str:
        if column.stored_type != StringType():
            return super().equal(left, right, column)
        # CLOBs are not comparable, and VARCHAR comparisons ignore trailing spaces.
        varchar_predicate = " = ".join(
            f"CAST({value} AS VARCHAR({self.longest_key}))" for value in (left, right)
        )
        return f"(LENGTH({left}) = LENGTH({right}) AND {varchar_predicate})"

    def takes_straight(self, plan: LoadPlan) -> bool:
        rejects_null_clob = (
            c.sql_type in ("CHAR", "VARCHAR", "LONG VARCHAR")
            for c in plan.sent_columns
            if c.nullable
        )
        return super().takes_straight(plan) and not any(rejects_null_clob)


class PostgresDialect(Dialect):
    column_types = {
        **Dialect.column_types,
        "string": "TEXT",
        "binary": "BYTEA",
        "timestamp": "TIMESTAMPTZ",
    }
    generated_clause = Dialect.generated_clause + " STORED"

    def bulk_properties(self, options: LoadOptions) -> dict[str, str]:
        return {"reWriteBatchedInserts": "true"}

    def empty(self, table: str) -> str:
        return f"TRUNCATE TABLE {table}"


class TransactSqlDialect(Dialect):
    # Override the lossy planning defaults: TINYINT is unsigned and DATETIME lacks microsecond precision.
    column_types = {
        **CREATE_TYPES,
        "string": UNBOUNDED_TEXT,
        "tinyint": "SMALLINT",
        "timestamp": "DATETIME2",
    }
    identity_clause = "IDENTITY(1, 1)"
    generated_clause = "AS ({expression})"
    length_function = "LEN"
    can_suspend_rules = True
    counts_utf16 = True

    def takes_straight(self, plan: LoadPlan) -> bool:
        """Always allow direct writes, because bulk writers share the table lock."""
        return True

    def text(self, value: str) -> str:
        return "N" + quote_literal(value)

    def bounded_text(self, column: ColumnDefinition) -> str:
        if column.max_length > MAX_BOUNDED_TEXT_LENGTH:
            return UNBOUNDED_TEXT
        return "N" + super().bounded_text(column)

    def column_type(self, column: ColumnDefinition) -> str:
        return column.sql_type or super().column_type(column)

    def bulk_properties(self, options: LoadOptions) -> dict[str, str]:
        bulk_options = {
            "BatchSize": options.batch_size,
            "TableLock": options.table_lock,
            "KeepNulls": options.keep_nulls,
            "KeepIdentity": options.keep_identity,
            "CheckConstraints": options.check_constraints,
            "FireTriggers": options.fire_triggers,
            "AllowEncryptedValueModifications": options.allow_encrypted_values,
        }
        properties = {
            f"bulkCopyForBatchInsert{name}": str(value).lower()
            for name, value in bulk_options.items()
        }
        return {"useBulkCopyForBatchInsert": "true", **properties}

    def lock(self, table: str) -> str:
        return f"SELECT TOP (1) 1 FROM {table} WITH (TABLOCKX, HOLDLOCK)"

    def empty(self, table: str) -> str:
        return f"TRUNCATE TABLE {table}"

    def insert_into(self, table: str, options: LoadOptions) -> str:
        return f"INSERT INTO {table}" + (
            " WITH (TABLOCK)" if options.table_lock else ""
        )

    def active_rules(self, table: str) -> str:
        parent_filter = f"OBJECT_ID({self.text(table)}) AND is_disabled = 0"
        return (
            f"SELECT 'check', name FROM sys.check_constraints WHERE parent_object_id = {parent_filter} "
            f"UNION ALL SELECT 'trigger', name FROM sys.triggers WHERE parent_id = {parent_filter}"
        )

    def around_insert(
        self, table: str, plan: LoadPlan, rules: Iterable[tuple]
    ) -> list[tuple[str, str]]:
        def build_toggle_statements(
            disable: str, enable: str, target: str
        ) -> tuple[str, str]:
            return (
                f"ALTER TABLE {table} {disable} {target}",
                f"ALTER TABLE {table} {enable} {target}",
            )

        pairs = []
        for rule_type, name in rules:
            if rule_type == "check" and not plan.options.check_constraints:
                pairs.append(
                    build_toggle_statements(
                        "NOCHECK", "CHECK", f"CONSTRAINT {quote_identifier(name)}"
                    )
                )
            if rule_type == "trigger" and not plan.options.fire_triggers:
                pairs.append(
                    build_toggle_statements(
                        "DISABLE", "ENABLE", f"TRIGGER {quote_identifier(name)}"
                    )
                )
        if any(column.identity for column in plan.sent_columns):
            pairs.append(
                (f"SET IDENTITY_INSERT {table} ON", f"SET IDENTITY_INSERT {table} OFF")
            )
        return pairs


class SparkSqlDialect(Dialect):
    """Spark SQL syntax for queries and predicates on folder tables."""

    def first_rows(self, limit: int) -> str:
        return f"LIMIT {limit}"


def detect_dialect(product_name: str, type_names: Collection[str]) -> Dialect:
    """Return the database's dialect. Transact-SQL is detected by its data types, as several products use it."""
    if {"datetime2", "uniqueidentifier"} <= {name.lower() for name in type_names}:
        return TransactSqlDialect()
    return {"Apache Derby": DerbyDialect, "PostgreSQL": PostgresDialect}.get(
        product_name, Dialect
    )()
