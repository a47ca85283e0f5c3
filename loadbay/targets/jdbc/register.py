"""Table metadata that the library stores in the target JDBC database."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError

from loadbay.functions.sql_text import quote_literal
from loadbay.plans.names import TableName
from loadbay.targets.dialects import Dialect
from loadbay.targets.jdbc.catalog import (
    INTERNAL_PREFIX,
    catalog_lock,
    digest,
    ensure_schema,
    list_tables,
    sql_name,
)
from loadbay.targets.jdbc.connection import Connection

DEFINITION_SUBJECT = "definition"


class MetadataRegistry:
    """An internal key-value table, keyed by target table and subject.

    It tracks the load IDs published to a table and any parts of the table definition that the
    database cannot represent. Using a table lets metadata and data commit in the same transaction.
    """

    def __init__(self, connection: Connection, schema: str, target_table: TableName):
        self._connection = connection
        self._name = TableName(schema, INTERNAL_PREFIX + "register")
        self._sql_name = sql_name(self._name)
        self._key = digest(sql_name(target_table).lower())
        self.exists = self._is_created()

    def ensure(self, dialect: Dialect) -> None:
        """Create the registry table on first use, so it only exists in databases that need it."""
        key_columns = "table_key CHAR(16) NOT NULL, subject_key CHAR(16) NOT NULL"
        columns = f"{key_columns}, recorded {dialect.column_types['string']}, PRIMARY KEY (table_key, subject_key)"
        with catalog_lock:
            if not self.exists and not self._is_created():
                ensure_schema(self._connection, self._name.schema)
                try:
                    self._connection.execute(
                        f"CREATE TABLE {self._sql_name} ({columns})"
                    )
                except Py4JJavaError:
                    if not self._is_created():
                        raise
        self.exists = True

    def get(self, subject: str) -> str | None:
        query = f"SELECT recorded FROM {self._sql_name} {self._where(subject)}"
        rows = self._connection.select(query) if self.exists else []
        return rows[0][0] if rows else None

    def swap(self, subject: str, value: str) -> str | None:
        """Upsert a value and return the previous one. Concurrent writers block until the transaction ends."""
        update = f"UPDATE {self._sql_name} SET"
        where = self._where(subject)
        if not self._connection.execute(f"{update} recorded = recorded {where}"):
            insert = f"INSERT INTO {self._sql_name} VALUES (?, ?, ?)"
            self._connection.execute(insert, self._key, digest(subject), value)
            return None
        previous_value = self.get(subject)
        self._connection.execute(f"{update} recorded = ? {where}", value)
        return previous_value

    def forget(self, but: Sequence[str] = ()) -> None:
        if self.exists:
            exclusions = "".join(
                f" AND subject_key <> {quote_literal(digest(subject))}"
                for subject in but
            )
            self._connection.execute(
                f"DELETE FROM {self._sql_name} WHERE table_key = {quote_literal(self._key)}{exclusions}"
            )

    def _where(self, subject: str) -> str:
        return f"WHERE table_key = {quote_literal(self._key)} AND subject_key = {quote_literal(digest(subject))}"

    def _is_created(self) -> bool:
        return self._name in list_tables(
            self._connection, self._name.schema, self._name.table
        )
