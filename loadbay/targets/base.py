"""Abstract read and load interfaces implemented by every storage backend."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.errors import InvalidName, NoSuchTable, PlacementRefused, ReadOnlyDatabase
from loadbay.functions.frames import create_small_dataframe
from loadbay.functions.values import parse_nested_columns
from loadbay.plans.definition import ShardMembership, TableDefinition
from loadbay.plans.key_range import KeyRange
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.names import DEFAULT_SCHEMA, TableName
from loadbay.plans.options import ReadOptions
from loadbay.plans.replacement import Replacement
from loadbay.targets.dialects import Dialect

CATALOG_SCHEMA = (
    "db_schema string, db_table string, dist_policy string, "
    "col_pos int, col_name string, spark_type string, is_nullable boolean, is_computed boolean"
)

LOADS_PER_COMPACTION = 16


class Database(ABC):
    spark: SparkSession
    name: str
    dialect: Dialect
    default_schema: str = DEFAULT_SCHEMA
    read_only: bool = False

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a table handle for a one-, two- or three-part name. The table need not exist."""

    @abstractmethod
    def tables(self) -> list[Table]:
        """List the existing tables."""

    @abstractmethod
    def query(self, text: str, **options) -> DataFrame:
        """Run a SELECT statement on the backend and return the result."""

    @abstractmethod
    def replica(self, **properties) -> Database:
        """Return a read-only handle to this database, with any additional connection properties."""

    def create_table(
        self, name: str, schema: StructType | str, **table_options
    ) -> Table:
        """Create an empty table. `table_options` are passed to `TableDefinition.of`."""
        table = self.table(name)
        table.create(TableDefinition.of(schema, **table_options))
        return table

    def catalog(self) -> DataFrame:
        """Return one row of metadata for each column of each table."""
        rows = []
        for table in self.tables():
            definition = table.existing_definition()
            for position, column in enumerate(definition.columns, 1):
                column_metadata = (
                    column.data_type.simpleString(),
                    column.nullable,
                    column.generated is not None,
                )
                name_parts = table.name.schema, table.name.table
                rows.append(
                    (
                        *name_parts,
                        definition.policy,
                        position,
                        column.name,
                        *column_metadata,
                    )
                )
        return create_small_dataframe(self.spark, rows, CATALOG_SCHEMA)

    def require_writable(self) -> None:
        if self.read_only:
            raise ReadOnlyDatabase(f"{self.name} was opened for reading only")

    def _local_name(self, text: str) -> TableName:
        """Parse a table name and validate that it belongs to this database."""
        name = TableName.parse(text, self.default_schema)
        if name.database is not None and name.database.lower() != self.name.lower():
            raise InvalidName(f"{name} is not in the database {self.name}")
        return TableName(name.schema, name.table)


class Table(ABC):
    """A named table. Write to it with `loadbay.load`, which calls the load hooks at the end of this class."""

    def __init__(self, database: Database, name: TableName):
        self.database = database
        self.spark = database.spark
        self.name = name

    @abstractmethod
    def definition(self) -> TableDefinition | None:
        """Return the table's current columns and constraints, or None if it does not exist."""

    def exists(self) -> bool:
        return self.definition() is not None

    def existing_definition(self) -> TableDefinition:
        definition = self.definition()
        if definition is None:
            raise NoSuchTable(f"{self.name} does not exist")
        return definition

    def read(
        self, where: str | None = None, *, as_stored: bool = False, **options
    ) -> DataFrame:
        """Read the table, optionally pushing the SQL predicate `where` down to the database.

        Nested columns are parsed back to their declared types, or left as JSON strings if `as_stored` is set.
        """
        read_options = ReadOptions.parse(options)
        definition = self.existing_definition()
        df = self.scan(definition, where, read_options)
        return df if as_stored else parse_nested_columns(df, definition)

    def read_range(self, keys: KeyRange, **options) -> DataFrame:
        return self.read(keys.condition, **options)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys`, pruning as much as the table's layout allows."""
        return self.read()

    @abstractmethod
    def scan(
        self, definition: TableDefinition, where: str | None, options: ReadOptions
    ) -> DataFrame:
        """Read the rows as stored, with nested columns still serialized as strings."""

    def count(self) -> int:
        return self.read(as_stored=True).count()

    @abstractmethod
    def create(self, definition: TableDefinition) -> None:
        """Create an empty table from the definition."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the table and clear its history of named loads."""

    @abstractmethod
    def truncate(self) -> None:
        """Delete all rows and clear the history of named loads, keeping the table definition."""

    def record_membership(self, policy: str, membership: ShardMembership) -> None:
        """Register this existing table as a node of a sharded table, without modifying its rows."""
        raise PlacementRefused(f"{self.name} cannot be a node of a sharded table")

    @abstractmethod
    def has_published(self, load_id: str, sequence: int = 0) -> bool:
        """Return whether `load_id` has been committed with this sequence number or a later one."""

    @abstractmethod
    def staging(self) -> list[str]:
        """Return the names of the staging locations that hold unpublished rows for this table."""

    def vacuum(self, grace_seconds: float = 0) -> None:
        """Reclaim storage for rows that were written in this run and replaced through this instance.

        Readers that started before a replacement get `grace_seconds` to finish. JDBC databases
        handle this internally.
        """

    def gather_small_loads(self, at_once: int = LOADS_PER_COMPACTION) -> None:
        """Compact small loads when `at_once` of them have accumulated, without changing the data.

        JDBC databases handle this internally.
        """

    def unused_folders(self) -> list[str]:
        """Return the paths that hold replaced or unpublished rows, including those of in-progress loads."""
        return []

    def check_load(self, plan: LoadPlan) -> None:
        """Raise an error if this table cannot execute the load plan."""
        self.database.require_writable()

    def create_for(self, plan: LoadPlan) -> None:
        self.create(plan.definition)

    @abstractmethod
    def insert(self, df: DataFrame, plan: LoadPlan) -> Counter[int]:
        """Insert each partition atomically and return the row count per writer."""

    @abstractmethod
    def open_stage(self, plan: LoadPlan) -> Stage:
        """Begin a no-duplicates load, discarding data staged by an earlier attempt with the same load ID."""


class Stage(ABC):
    """A staging area alongside a table. Its rows are not visible to readers until published."""

    @abstractmethod
    def write(self, part: str, df: DataFrame) -> Counter[int]:
        """Stage the rows exactly once, overwriting any previously staged under the same `part`."""

    @abstractmethod
    def publish(self, replacing: Replacement | None) -> bool:
        """Atomically apply the plan's action to all staged parts. Return False if already published."""

    @abstractmethod
    def discard(self) -> None:
        """Delete any staged data that has not become part of the table."""
