"""Folder-backed database and table implementations."""

from __future__ import annotations

import logging
import math
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import (
    ConcurrentModification,
    CountMismatch,
    InvalidOption,
    NoSuchTable,
    TableExists,
)
from loadbay.functions.frames import named
from loadbay.functions.ordering import numbered
from loadbay.functions.sql_text import to_spark_column
from loadbay.functions.values import strict_cast, parse_nested_columns
from loadbay.journal import Journal
from loadbay.parallel import parallel_map, supervised
from loadbay.plans.definition import ShardMembership, TableDefinition
from loadbay.plans.key_range import KeyRange
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.names import TableName
from loadbay.plans.options import ReadOptions
from loadbay.shared import Folder, get_scratch_folder
from loadbay.targets.base import LOADS_PER_COMPACTION, Database, Table
from loadbay.targets.dialects import SparkSqlDialect
from loadbay.targets.folder import files
from loadbay.targets.folder.manifest import Manifest
from loadbay.targets.folder.row_rules import apply_row_rules
from loadbay.targets.folder.stage import FolderStage
from loadbay.targets.spark_reads import query_with_spark, apply_read_options
from loadbay.targets.writers import (
    write_and_count_by_value,
    write_and_count_by_partition,
)

log = logging.getLogger(__name__)

SMALL_LOAD_BYTES = 2**30

_DRAFT = "_draft"
_SHARD_COLUMN = "loadbay_share"
_JDBC_ONLY_OPTIONS = {"batch_size", "fire_triggers", "isolation_level"}


class FolderDatabase(Database):
    """A database rooted at `path`, with one folder per schema and one subfolder per table."""

    dialect = SparkSqlDialect()

    def __init__(self, spark: SparkSession, path: str, read_only: bool = False):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = self.folder.name
        self.read_only = read_only

    def table(self, name: str) -> FolderTable:
        return FolderTable(self, self._local_name(name))

    def tables(self) -> list[Table]:
        candidates = (
            FolderTable(self, TableName(unquote(schema), unquote(table)))
            for schema in self.folder.names()
            for table in (self.folder / schema).names()
        )
        return [table for table in candidates if table.exists()]

    def query(self, text: str, **options) -> DataFrame:
        return query_with_spark(self, text, ReadOptions.parse(options))

    def replica(self, **properties) -> FolderDatabase:
        """Return a read-only view. Connection properties are rejected because the file system controls access."""
        if properties:
            raise InvalidOption(
                min(properties), "is for a JDBC database, and a folder would ignore it"
            )
        return FolderDatabase(self.spark, self.folder.path, read_only=True)


class FolderTable(Table):
    def __init__(self, database: FolderDatabase, name: TableName):
        super().__init__(database, name)
        self.folder = (
            database.folder
            / _escape_folder_name(name.schema)
            / _escape_folder_name(name.table)
        )
        self._journal = Journal(self.folder)
        self._replaced_at: dict[str, float] = {}
        self._sizes: dict[str, int] = {}

    def manifest(self) -> Manifest:
        return Manifest.from_json(self._journal.read())

    def definition(self) -> TableDefinition | None:
        return self.manifest().definition

    def scan(
        self, definition: TableDefinition, where: str | None, options: ReadOptions
    ) -> DataFrame:
        manifest = self.manifest()
        df = self.rows_in(manifest.folders, manifest.definition or definition)
        return apply_read_options(
            df.filter(to_spark_column(where)) if where else df, options
        )

    def read_range(self, keys: KeyRange, **options) -> DataFrame:
        definition = self.existing_definition()
        if not (
            definition.slices_rise and files.is_sliced_by(definition, [keys.column])
        ):
            return super().read_range(keys, **options)
        entries = files.prune_entries_by_range(
            self.spark, keys, self.manifest().folders, definition
        )
        df = self.rows_in(entries, definition).filter(to_spark_column(keys.condition))
        return parse_nested_columns(
            apply_read_options(df, ReadOptions.parse(options)), definition
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        definition = self.existing_definition()
        if not files.is_sliced_by(definition, keys.columns):
            return self.read()
        typed_keys_df = keys.select(
            *(
                named(name).try_cast(definition.stored_schema[name].dataType)
                for name in keys.columns
            )
        )
        entries = files.prune_entries_by_keys(
            typed_keys_df.toDF(*keys.columns), self.manifest().folders, definition
        )
        return parse_nested_columns(self.rows_in(entries, definition), definition)

    def rows_in(self, entries: Iterable[str], definition: TableDefinition) -> DataFrame:
        paths = [(self.folder / entry).path for entry in entries]
        return self.spark.read.schema(definition.stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def create(self, definition: TableDefinition) -> None:
        if not self.change(
            lambda current: None if current.definition else current.emptied(definition)
        ):
            raise TableExists(f"{self.name} exists already")

    def drop(self) -> None:
        self._change_existing(lambda current: current.emptied(None))

    def truncate(self) -> None:
        self._change_existing(lambda current: current.emptied(current.definition))

    def record_membership(self, policy: str, membership: ShardMembership) -> None:
        self._change_existing(
            lambda current: replace(
                current, definition=current.definition.placed(policy, membership)
            )
        )

    def has_published(self, load_id: str, sequence: int = 0) -> bool:
        return self.manifest().has_published(load_id, sequence)

    def staging(self) -> list[str]:
        return [
            name for name in self.manifest().staged if (self.folder / name).exists()
        ]

    def vacuum(self, grace_seconds: float = 0) -> None:
        for name, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= grace_seconds:
                (self.folder / name).remove_if_own()
                self._replaced_at.pop(name, None)

    def gather_small_loads(self, at_once: int = LOADS_PER_COMPACTION) -> None:
        """Compact small load folders. Compaction is size-tiered, so each row is rewritten O(log n) times."""
        manifest = self.manifest()
        completed_folders = manifest.load_folders - set(
            map(files.load_folder_of, filter(files.is_growing, manifest.folders))
        )
        if len(completed_folders) < at_once:
            return
        self._sizes = {
            name: self._sizes.get(name) or (self.folder / name).size()
            for name in completed_folders
        }
        size_tiers = defaultdict(set)
        for name, size in self._sizes.items():
            if size < SMALL_LOAD_BYTES:
                size_tiers[int(math.log(1 + size, at_once))].add(name)
        for names in size_tiers.values():
            if len(names) >= at_once:
                self._gather(
                    {
                        entry
                        for entry in manifest.folders
                        if files.load_folder_of(entry) in names
                    },
                    manifest,
                )

    def unused_folders(self) -> list[str]:
        names = {
            name
            for name in self.folder.names()
            if name.startswith((files.ROWS, _DRAFT))
        }
        return [
            (self.folder / name).path
            for name in sorted(names - self.manifest().load_folders)
        ]

    def check_load(self, plan: LoadPlan) -> None:
        super().check_load(plan)
        options = plan.options
        if ignored_options := [
            *options.passed_on,
            *(
                options.settings()[name].key
                for name in options.given & _JDBC_ONLY_OPTIONS
            ),
        ]:
            log.warning(
                "%s has no use for the options %s",
                self.name,
                ", ".join(sorted(ignored_options)),
            )

    def insert(self, df: DataFrame, plan: LoadPlan) -> Counter[int]:
        """Append rows. Partitions become visible as they finish or, with a table lock, all at once at the end.

        The manifest is updated again when the load completes. If a concurrent rewrite has read only
        part of the load, whichever commits last fails, which prevents silent data loss.
        """
        if plan.options.table_lock:
            with self.folder.child_unless_failed(files.ROWS) as folder:
                row_counts = self.write_files(df, plan, folder)
            self._list_finished(folder, plan)
            return row_counts

        folder = self.folder.new_child(files.ROWS).make()
        in_progress_entry = files.growing_entry(folder.name)
        self._change_existing(lambda current: current.listing([in_progress_entry]))
        row_counts = self.write_files(df, plan, folder)
        completed_entries = files.list_manifest_entries(folder, plan.definition)
        if not self.change(
            lambda current: (
                current.listing(completed_entries, [in_progress_entry])
                if in_progress_entry in current.folders
                else None
            )
        ):
            raise ConcurrentModification(
                f"the rows of {self.name} were replaced while this load was running"
            )
        return row_counts

    def adopt(self, source_folder: Folder, plan: LoadPlan) -> None:
        """Add a fully written folder to the table by renaming it. It must be on the same file system."""
        folder = self.folder.new_child(files.ROWS)
        source_folder.become(folder)
        self._list_finished(folder, plan)

    def open_stage(self, plan: LoadPlan) -> FolderStage:
        return FolderStage(self, plan)

    def change(
        self, update_fn: Callable[[Manifest], Manifest | None]
    ) -> Manifest | None:
        """Commit an atomic, durable manifest update. `update_fn` returns None to leave the manifest unchanged."""
        self.database.require_writable()
        previous = updated = None

        def apply_update(state: dict) -> dict | None:
            nonlocal previous, updated
            previous = Manifest.from_json(state)
            updated = update_fn(previous)
            return updated and updated.to_json()

        if self._journal.update(apply_update):
            self._replaced_at |= dict.fromkeys(
                previous.load_folders - updated.load_folders, time.monotonic()
            )
        return updated

    def write_files(
        self, df: DataFrame, plan: LoadPlan, folder: Folder
    ) -> Counter[int]:
        """Assign identity values, apply the table's row rules and write the result to `folder`."""
        write_fn = partial(files.store, definition=plan.definition, folder=folder)
        with supervised(self.spark, plan.options.query_timeout), self._with_identity(
            df, plan
        ) as keyed_df:
            return write_and_count_by_partition(
                apply_row_rules(keyed_df, plan), plan.options.num_partitions, write_fn
            )

    @contextmanager
    def _with_identity(self, df: DataFrame, plan: LoadPlan) -> Iterator[DataFrame]:
        """Assign identity values if needed, reserving a range in the manifest so concurrent loads never collide."""
        column = next(
            (column for column in plan.definition.columns if column.identity), None
        )
        if column is None:
            yield df
        elif plan.options.keep_identity:
            max_key = int(df.agg(F.max(named(column.name))).first()[0] or 0)
            self._change_existing(
                lambda current: replace(
                    current, last_key=max(current.last_key, max_key)
                )
            )
            yield df
        else:
            with get_scratch_folder(self.spark).temporary_child("numbered") as folder:
                df, row_count = numbered(df, column.name, folder)
                last_key = self._change_existing(
                    lambda current: replace(
                        current, last_key=current.last_key + row_count
                    )
                ).last_key
                identity_expr = named(column.name) + (last_key - row_count + 1)
                yield df.withColumn(
                    column.name,
                    strict_cast(identity_expr, column.data_type, column.name),
                )

    def _gather(self, entries: set[str], manifest: Manifest) -> None:
        """Compact the entries into one folder. Discard the result if a concurrent job has replaced any of them."""
        df = self.rows_in(entries, manifest.definition)
        with self.folder.child_unless_failed(files.ROWS) as folder, supervised(
            self.spark
        ):
            files.store(df, manifest.definition, folder)
            if self.rows_in([folder.name], manifest.definition).count() != df.count():
                raise CountMismatch(
                    f"the gathered loads of {self.name} differ from their originals"
                )
        new_entries = files.list_manifest_entries(folder, manifest.definition)
        if not self.change(
            lambda current: (
                current.listing(new_entries, entries)
                if entries <= set(current.folders)
                else None
            )
        ):
            folder.remove_if_own()

    def _list_finished(self, folder: Folder, plan: LoadPlan) -> None:
        new_entries = files.list_manifest_entries(folder, plan.definition)
        if not self.change(
            lambda current: (
                current.listing(new_entries)
                if current.has_columns_of(plan.definition)
                else None
            )
        ):
            folder.remove_if_own()
            raise ConcurrentModification(
                f"{self.name} was changed while this load was running"
            )

    def _change_existing(self, update_fn: Callable[[Manifest], Manifest]) -> Manifest:
        updated = self.change(lambda current: current.definition and update_fn(current))
        if updated is None:
            raise NoSuchTable(f"{self.name} does not exist")
        return updated


def insert_into_shards(
    df: DataFrame, shard_expr: Column, tables: Mapping[int, FolderTable], plan: LoadPlan
) -> Counter[int]:
    """Insert each row into the table keyed by its `shard_expr` value, and return the row count per shard.

    The tables must share a definition and a file system. This lets every row be written once,
    without a shuffle, before each shard's folder is moved into its table.
    """
    first_table = next(iter(tables.values()))
    output_df = apply_row_rules(
        df.withColumn(_SHARD_COLUMN, shard_expr), plan, _SHARD_COLUMN
    )
    if plan.options.num_partitions:
        output_df = output_df.coalesce(plan.options.num_partitions)
    with first_table.folder.temporary_child(_DRAFT) as temp_folder:
        with supervised(first_table.spark, plan.options.query_timeout):
            write_fn = partial(
                files.store,
                definition=plan.definition,
                folder=temp_folder,
                split_by=[_SHARD_COLUMN],
            )
            row_counts = write_and_count_by_value(
                output_df, _SHARD_COLUMN, len(tables), write_fn
            )
        shard_folders = {
            int(name.partition("=")[2]): temp_folder / name
            for name in temp_folder.names()
            if name.startswith(_SHARD_COLUMN)
        }
        parallel_map(
            first_table.spark,
            lambda shard: tables[shard].adopt(shard_folders[shard], plan),
            shard_folders,
        )
    return row_counts


def _escape_folder_name(identifier: str) -> str:
    return quote(identifier, safe="").replace(".", "%2E")
