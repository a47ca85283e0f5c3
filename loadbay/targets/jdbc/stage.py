"""Staged loads that write to a JDBC table without introducing duplicates.

Each part is staged in a table without keys or indexes. One transaction then copies them all to the target.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from typing import TYPE_CHECKING

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from loadbay.errors import CountMismatch, InvalidOption
from loadbay.functions.sql_text import quote_identifier
from loadbay.plans.definition import ColumnDefinition, TableDefinition
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.names import TableName
from loadbay.plans.options import ISOLATION_LEVELS
from loadbay.plans.replacement import Replacement, RowsWhere, RowsWithSameKey
from loadbay.plans.save_modes import Action
from loadbay.shared import pinned
from loadbay.targets.base import Stage
from loadbay.targets.jdbc import catalog
from loadbay.targets.jdbc.catalog import catalog_lock, digest, sql_name
from loadbay.targets.jdbc.connection import Connection, was_rolled_back
from loadbay.targets.jdbc.register import DEFINITION_SUBJECT
from loadbay.targets.writers import write_and_count_by_partition

if TYPE_CHECKING:
    from loadbay.targets.jdbc.table import JdbcTable

MAX_STAGING_REPAIRS = 3
RETRY_DELAYS_SECONDS = (0.1, 1, 10)

_CHUNK_COLUMN = "loadbay_chunk"

# Sentinel for the part that holds the keys of rows to delete. It cannot collide with a caller's part name.
_REMOVED = None


class JdbcStage(Stage):
    def __init__(self, table: JdbcTable, plan: LoadPlan):
        self.table = table
        self.plan = plan
        self._database = table.database
        self._load_key = digest(plan.options.load_id or uuid.uuid4().hex)
        self._parts: dict[str | None, TableName] = {}
        with catalog_lock, self._database.connect() as connection:
            for stale_table in table.staging_tables(connection, self._load_key):
                connection.execute(f"DROP TABLE {sql_name(stale_table)}")

    def write(self, part: str | None, df: DataFrame) -> Counter[int]:
        """Stage a part, reconciling row counts to detect duplicates from tasks retried after committing.

        The input is materialized with a chunk ID per partition, so only affected chunks are rewritten.
        """
        staging_table = self._fresh_table(part)
        # The staging table is private to this load, so always use a table lock for the fastest inserts.
        options = replace(self.plan.options, table_lock=True, keep_nulls=True)

        def write_chunks(chunked_df: DataFrame) -> Counter[int]:
            return write_and_count_by_partition(
                chunked_df,
                options.num_partitions,
                lambda output_df: self._database.append(
                    output_df, staging_table, options
                ),
            )

        with pinned(df.withColumn(_CHUNK_COLUMN, F.spark_partition_id())) as chunked_df:
            written_counts = write_chunks(chunked_df)
            for repairs_left in range(MAX_STAGING_REPAIRS, -1, -1):
                with self._database.connect(options.query_timeout) as connection:
                    if (
                        catalog.count_rows(connection, staging_table)
                        == written_counts.total()
                    ):
                        return written_counts
                    duplicated_chunk_ids = _remove_duplicated_chunks(
                        connection, staging_table, chunked_df
                    )
                if repairs_left:
                    write_chunks(
                        chunked_df.filter(
                            F.col(_CHUNK_COLUMN).isin(duplicated_chunk_ids)
                        )
                    )
        raise CountMismatch(
            f"tasks kept repeating while rows were staged for {self.table.name}"
        )

    def publish(self, replacing: Replacement | None) -> bool:
        """Publish the staged rows, retrying on transaction conflicts because restaging would cost far more."""
        if isinstance(replacing, RowsWithSameKey) and replacing.removed is not None:
            self.write(_REMOVED, replacing.removed.toDF(*replacing.columns))
        for delay_seconds in RETRY_DELAYS_SECONDS:
            try:
                return self._publish_in_one_transaction(replacing)
            except Py4JJavaError as error:
                if not was_rolled_back(error):
                    raise
            time.sleep(delay_seconds)
        return self._publish_in_one_transaction(replacing)

    def discard(self) -> None:
        for part in list(self._parts):
            self._drop(part)

    def _publish_in_one_transaction(self, replacing: Replacement | None) -> bool:
        options = self.plan.options
        with self._database.connect(options.query_timeout) as connection:
            registry = self.table.register(connection)
            if options.load_id:
                registry.ensure(self._database.dialect)
            with catalog_lock if self.plan.action.defines_table else nullcontext():
                with connection.transaction(ISOLATION_LEVELS[options.isolation_level]):
                    if options.load_id:
                        last_sequence = registry.swap(
                            f"load {options.load_id}", str(options.load_sequence)
                        )
                        if int(last_sequence or -1) >= options.load_sequence:
                            connection.java.rollback()
                            return False
                    if self.plan.action is not Action.APPEND:
                        # Earlier loads are being overwritten, so clear their load IDs to allow reruns.
                        registry.forget(
                            but=(DEFINITION_SUBJECT, f"load {options.load_id}")
                        )
                    self._make_room(connection, replacing)
                    self._copy_parts(connection)
        return True

    def _fresh_table(self, part: str | None) -> TableName:
        if part in self._parts:
            self._drop(part)
        staging_columns = [
            replace(c, nullable=True, default=None, identity=False, sql_type=None)
            for c in self.plan.sent_columns
        ]
        definition = TableDefinition(
            (*staging_columns, ColumnDefinition(_CHUNK_COLUMN, IntegerType()))
        )
        name = self.table.staging_name(f"{self._load_key}_{uuid.uuid4().hex[:12]}")
        with catalog_lock, self._database.connect() as connection:
            catalog.ensure_schema(connection, name.schema)
            connection.execute(
                self._database.dialect.create_table(sql_name(name), definition)
            )
        self._parts[part] = name
        return name

    def _drop(self, part: str | None) -> None:
        with catalog_lock, self._database.connect() as connection:
            name = self._parts.pop(part)
            if catalog.find_table(connection, name):
                connection.execute(f"DROP TABLE {sql_name(name)}")

    def _make_room(self, connection: Connection, replacing: Replacement | None) -> None:
        action = self.plan.action
        dialect = self._database.dialect
        target = sql_name(self.table.name)
        if action is Action.RECREATE:
            connection.execute(f"DROP TABLE {target}")
        if action.defines_table:
            self.table.create_in(connection, self.plan.definition)
            return
        if self.plan.options.table_lock:
            connection.execute(dialect.lock(target))
        if action is Action.TRUNCATE:
            connection.execute(dialect.empty(target))
        elif isinstance(replacing, RowsWhere):
            connection.execute(f"DELETE FROM {target} WHERE {replacing.condition}")
        elif replacing:
            keys = [
                column
                for column in self.plan.sent_columns
                if column.name in replacing.columns
            ]
            join_condition = " AND ".join(
                self._same_value(target, "staged", column) for column in keys
            )
            for staging_table in map(sql_name, self._parts.values()):
                self._require_comparable(connection, staging_table, keys)
                connection.execute(
                    f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})"
                )

    def _require_comparable(
        self, connection: Connection, staging_table: str, keys: list[ColumnDefinition]
    ) -> None:
        dialect = self._database.dialect
        for name in (
            key.name
            for key in keys
            if dialect.longest_key and key.stored_type == StringType()
        ):
            ((max_length,),) = connection.select(
                f"SELECT MAX({dialect.length_function}({quote_identifier(name)})) FROM {staging_table}"
            )
            if int(max_length or 0) > dialect.longest_key:
                raise InvalidOption(
                    "replacing",
                    f"{name} has a key of more than {dialect.longest_key} characters",
                )

    def _same_value(self, left: str, right: str, column: ColumnDefinition) -> str:
        left_column, right_column = (
            f"{side}.{quote_identifier(column.name)}" for side in (left, right)
        )
        equality = self._database.dialect.equal(left_column, right_column, column)
        return (
            f"({equality} OR ({left_column} IS NULL AND {right_column} IS NULL))"
            if column.nullable
            else equality
        )

    def _copy_parts(self, connection: Connection) -> None:
        plan = self.plan
        dialect = self._database.dialect
        target = sql_name(self.table.name)
        column_names = [quote_identifier(column.name) for column in plan.sent_columns]
        select_exprs = [
            (
                name
                if column.default is None or plan.options.keep_nulls
                else f"COALESCE({name}, {column.default})"
            )
            for name, column in zip(column_names, plan.sent_columns)
        ]
        insert = f"{dialect.insert_into(target, plan.options)} ({', '.join(column_names)}) SELECT {', '.join(select_exprs)}"
        rules_query = dialect.active_rules(target)
        pre_post_statements = dialect.around_insert(
            target, plan, connection.select(rules_query) if rules_query else []
        )
        inserts = [
            f"{insert} FROM {sql_name(name)}"
            for part, name in self._parts.items()
            if part is not _REMOVED
        ]
        for statement in (
            *(pre for pre, _ in pre_post_statements),
            *inserts,
            *(post for _, post in pre_post_statements),
        ):
            connection.execute(statement)


def _remove_duplicated_chunks(
    connection: Connection, staging_table: TableName, chunked_df: DataFrame
) -> list[int]:
    """Delete staged chunks whose row counts differ from the input, and return their IDs."""
    table = sql_name(staging_table)
    chunk_column = quote_identifier(_CHUNK_COLUMN)
    count_rows = connection.select(
        f"SELECT {chunk_column}, SUM(CAST(1 AS BIGINT)) FROM {table} GROUP BY {chunk_column}"
    )
    staged_counts = {int(chunk_id): int(count) for chunk_id, count in count_rows}
    mismatched_ids = [
        chunk_id
        for chunk_id, count in chunked_df.groupBy(_CHUNK_COLUMN).count().collect()
        if staged_counts.get(chunk_id) != count
    ]
    if mismatched_ids:
        connection.execute(
            f"DELETE FROM {table} WHERE {chunk_column} IN ({', '.join(map(str, mismatched_ids))})"
        )
    return mismatched_ids
