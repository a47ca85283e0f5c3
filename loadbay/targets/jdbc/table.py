"""JDBC implementations of the database and table interfaces."""

from __future__ import annotations

import json
import logging
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import InvalidOption, NoSuchTable, TableExists
from loadbay.functions.frames import quote_spark_identifier, named
from loadbay.functions.sql_text import LITERAL_PATTERN, to_spark_column
from loadbay.parallel import supervised
from loadbay.plans.definition import (
    ColumnDefinition,
    ShardMembership,
    TableDefinition,
    chosen_types,
)
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.names import DEFAULT_SCHEMA, TableName
from loadbay.plans.options import (
    ISOLATION_LEVELS,
    LoadOptions,
    ReadOptions,
    normalize_options,
)
from loadbay.plans.save_modes import Action
from loadbay.targets.base import Database, Table
from loadbay.targets.dialects import detect_dialect
from loadbay.targets.jdbc import catalog
from loadbay.targets.jdbc.catalog import INTERNAL_PREFIX, catalog_lock, digest, sql_name
from loadbay.targets.jdbc.connection import Connection, fetch_rows
from loadbay.targets.jdbc.register import DEFINITION_SUBJECT, MetadataRegistry
from loadbay.targets.jdbc.split_reads import LENGTH_COLUMN, plan_partitioned_read
from loadbay.targets.jdbc.stage import JdbcStage
from loadbay.targets.writers import write_and_count_by_partition

log = logging.getLogger(__name__)

_CONSTANT_DEFAULT_PATTERN = rf"\(*N?({LITERAL_PATTERN}|[-+]?[0-9.]+|true|false|current_date|current_timestamp)\)*(::.*)?"


class JdbcDatabase(Database):
    """A JDBC database. `properties` (user, password, token, encryption, etc.) are passed as is to every connection."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        settings = normalize_options(
            dict(re.findall(r"[;?&](\w+)=([^;&]*)", url)) | self.properties
        )
        self.read_only = settings.get("applicationintent", "").lower() == "readonly"
        with self.connect() as connection:
            metadata = connection.metadata
            type_names = [
                name for (name,) in fetch_rows(metadata.getTypeInfo(), ["TYPE_NAME"])
            ]
            self.dialect = detect_dialect(metadata.getDatabaseProductName(), type_names)
            self.name = (
                connection.java.getCatalog()
                or re.split("[/:]", re.split("[;?]", url)[0])[-1]
            )
            self.default_schema = connection.java.getSchema() or DEFAULT_SCHEMA
            self.isolation_levels = [
                name
                for name, code in ISOLATION_LEVELS.items()
                if metadata.supportsTransactionIsolationLevel(code)
            ]
            self._reaches_other_databases = (
                metadata.supportsCatalogsInDataManipulation()
            )

    def connect(self, timeout_seconds: int = 0) -> Connection:
        return Connection(self.spark, self.url, self.properties, timeout_seconds)

    def table(self, name: str) -> JdbcTable:
        parsed = TableName.parse(name, self.default_schema)
        is_cross_database = (
            self._reaches_other_databases
            and (parsed.database or self.name).lower() != self.name.lower()
        )
        return JdbcTable(self, parsed if is_cross_database else self._local_name(name))

    def tables(self) -> list[Table]:
        with self.connect() as connection:
            table_types = catalog.list_tables(connection)
        names = [
            name
            for name, table_type in table_types.items()
            if table_type == "TABLE" and not name.table.startswith(INTERNAL_PREFIX)
        ]
        return [JdbcTable(self, name) for name in names]

    def query(self, text: str, **options) -> DataFrame:
        return (
            self.reader(f"({text}\n) {INTERNAL_PREFIX}query")
            .options(**ReadOptions.parse(options).as_text())
            .load()
        )

    def replica(self, **properties) -> JdbcDatabase:
        return JdbcDatabase(
            self.spark,
            self.url,
            {**self.properties, **properties, "applicationIntent": "ReadOnly"},
        )

    def reader(self, source: str) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self.properties)
            .options(url=self.url, dbtable=source)
        )

    def append(self, df: DataFrame, name: TableName, options: LoadOptions) -> None:
        """Append rows to a table in batches, committing one transaction per partition."""
        isolation_level = options.isolation_level
        if isolation_level == "SNAPSHOT":
            isolation_level = "READ_COMMITTED"
            log.warning(
                "Spark's writer lacks SNAPSHOT, so rows go to %s as %s; its inserts read nothing",
                name,
                isolation_level,
            )
        writer = df.write.format("jdbc").mode("append")
        writer = writer.options(
            **{
                **self.dialect.bulk_properties(options),
                **self.properties,
                **options.passed_on,
            }
        )
        with supervised(self.spark):
            writer.save(
                url=self.url,
                dbtable=sql_name(name),
                batchsize=options.batch_size,
                queryTimeout=options.query_timeout,
                isolationLevel=isolation_level,
            )


class JdbcTable(Table):
    database: JdbcDatabase

    def definition(self) -> TableDefinition | None:
        """Return the catalog's table definition, enriched with any metadata recorded at table creation."""
        with self.database.connect() as connection:
            if not self._locate(connection):
                return None
            spark_schema = self.database.reader(sql_name(self.name)).load().schema
            columns = catalog.describe_columns(
                connection, self.name, spark_schema, self.database.dialect.counts_utf16
            )
            metadata = json.loads(
                self.register(connection).get(DEFINITION_SUBJECT) or "{}"
            )
            if metadata.get("shape") != catalog.shape(connection, self.name):
                return TableDefinition(tuple(columns))
        recorded_definition = TableDefinition.from_json(metadata[DEFINITION_SUBJECT])
        merged_columns = tuple(
            replace(recorded, nullable=current.nullable, default=current.default)
            for recorded, current in zip(recorded_definition.columns, columns)
        )
        return replace(recorded_definition, columns=merged_columns)

    def scan(
        self, definition: TableDefinition, predicate: str | None, options: ReadOptions
    ) -> DataFrame:
        types = {field.name: field.dataType for field in definition.stored_schema}
        types |= chosen_types(list(types), options.custom_schema, "customSchema")
        schema = ", ".join(
            f"{quote_spark_identifier(name)} {data_type.simpleString()}"
            for name, data_type in types.items()
        )
        with self.database.connect(options.query_timeout or 0) as connection:
            source, partition_options = plan_partitioned_read(
                connection,
                self.database.dialect,
                self.name,
                definition,
                predicate,
                options,
            )
        df = (
            self.database.reader(source)
            .options(**options.as_text() | partition_options)
            .load(customSchema=schema)
        )
        return df.drop(LENGTH_COLUMN)

    def count(self) -> int:
        with self.database.connect() as connection:
            return catalog.count_rows(connection, self._existing_name(connection))

    def create(self, definition: TableDefinition) -> None:
        self.database.require_writable()
        with catalog_lock, self.database.connect() as connection:
            if self._locate(connection):
                raise TableExists(f"{self.name} exists already")
            with connection.transaction():
                self.create_in(connection, definition)

    def drop(self) -> None:
        self.database.require_writable()
        with (
            catalog_lock
        ), self.database.connect() as connection, connection.transaction():
            connection.execute(
                f"DROP TABLE {sql_name(self._existing_name(connection))}"
            )
            self.register(connection).forget()

    def truncate(self) -> None:
        self.database.require_writable()
        with (
            catalog_lock
        ), self.database.connect() as connection, connection.transaction():
            connection.execute(
                f"TRUNCATE TABLE {sql_name(self._existing_name(connection))}"
            )
            self.register(connection).forget(but=[DEFINITION_SUBJECT])

    def record_membership(self, policy: str, membership: ShardMembership) -> None:
        self.database.require_writable()
        definition = self.existing_definition().placed(policy, membership)
        with catalog_lock, self.database.connect() as connection:
            self._record(connection, definition)

    def has_published(self, load_id: str, sequence: int = 0) -> bool:
        with self.database.connect() as connection:
            return (
                int(self.register(connection).get(f"load {load_id}") or -1) >= sequence
            )

    def staging(self) -> list[str]:
        with self.database.connect() as connection:
            return [name.table for name in self.staging_tables(connection, "")]

    def check_load(self, plan: LoadPlan) -> None:
        super().check_load(plan)
        options = plan.options
        if plan.action.defines_table:
            # Build the DDL without executing it to catch column types the database does not support.
            self.database.dialect.create_table(sql_name(self.name), plan.definition)
        if options.isolation_level not in self.database.isolation_levels:
            raise InvalidOption(
                "isolationLevel",
                f"the database does not offer {options.isolation_level}",
            )
        for flag in {"check_constraints", "fire_triggers"} & options.given:
            if (
                not getattr(options, flag)
                and not self.database.dialect.can_suspend_rules
            ):
                raise InvalidOption(
                    options.settings()[flag].key,
                    "cannot be switched off in this database",
                )

    def insert(self, df: DataFrame, plan: LoadPlan) -> Counter[int]:
        """Insert rows, falling back to staging when a direct write is unsupported, e.g. under an exclusive lock."""
        options = plan.options
        if not self.database.dialect.takes_straight(plan):
            stage = self.open_stage(replace(plan, action=Action.APPEND))
            try:
                written_counts = stage.write("all", df)
                stage.publish(None)
            finally:
                stage.discard()
            return written_counts
        if not options.keep_nulls and not self.database.dialect.can_suspend_rules:
            df = df.select(
                *(
                    _fill_null_with_default(column).alias(column.name)
                    for column in plan.sent_columns
                )
            )
        return write_and_count_by_partition(
            df,
            options.num_partitions,
            lambda output_df: self.database.append(output_df, self.name, options),
        )

    def open_stage(self, plan: LoadPlan) -> JdbcStage:
        return JdbcStage(self, plan)

    def register(self, connection: Connection) -> MetadataRegistry:
        return MetadataRegistry(connection, self.database.default_schema, self.name)

    def staging_name(self, suffix: str) -> TableName:
        table = f"{INTERNAL_PREFIX}stage_{digest(sql_name(self.name).lower())}_{suffix}"
        return TableName(self.database.default_schema, table)

    def staging_tables(
        self, connection: Connection, load_key_prefix: str
    ) -> list[TableName]:
        prefix = self.staging_name(load_key_prefix)
        return sorted(
            catalog.list_tables(connection, prefix.schema, prefix.table + "%")
        )

    def create_in(self, connection: Connection, definition: TableDefinition) -> None:
        """Create the table, and record its definition if the registry exists or the catalog cannot reproduce it."""
        if self.name.database is None:
            catalog.ensure_schema(connection, self.name.schema)
        connection.execute(
            self.database.dialect.create_table(sql_name(self.name), definition)
        )
        round_trips = not (definition.policy or definition.checks) and all(
            map(_round_trips_without_metadata, definition.columns)
        )
        if self.register(connection).exists or not round_trips:
            self._record(connection, definition)

    def _record(self, connection: Connection, definition: TableDefinition) -> None:
        registry = self.register(connection)
        registry.ensure(self.database.dialect)
        metadata = {
            DEFINITION_SUBJECT: definition.to_json(),
            "shape": catalog.shape(connection, self.name),
        }
        registry.swap(DEFINITION_SUBJECT, json.dumps(metadata))

    def _locate(self, connection: Connection) -> bool:
        resolved_name = catalog.find_table(connection, self.name)
        self.name = resolved_name or self.name
        return resolved_name is not None

    def _existing_name(self, connection: Connection) -> TableName:
        if not self._locate(connection):
            raise NoSuchTable(f"{self.name} does not exist")
        return self.name


def _fill_null_with_default(column: ColumnDefinition) -> Column:
    """Replace nulls with the column default, since a plain INSERT does not apply defaults to explicit nulls."""
    if column.default is None or column.default.strip("()").upper() == "NULL":
        return named(column.name)
    constant_match = re.fullmatch(
        _CONSTANT_DEFAULT_PATTERN, column.default, re.IGNORECASE
    )
    error_message = f"only the database can compute the default of {column.name}: set keepNulls or NO_DUPLICATES"
    default = (
        to_spark_column(constant_match[1]).cast(column.stored_type)
        if constant_match
        else F.raise_error(error_message)
    )
    return F.coalesce(named(column.name), default)


def _round_trips_without_metadata(column: ColumnDefinition) -> bool:
    round_trip_types = (
        "integer",
        "long",
        "float",
        "double",
        "decimal",
        "boolean",
        "string",
        "binary",
        "date",
        "timestamp",
    )
    return (
        column.data_type.typeName() in round_trip_types
        and column.max_length is None
        and not column.encrypted
    )
