"""Export database tables to files, as full snapshots or incremental extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from loadbay.errors import ConcurrentModification, NoSuchTable
from loadbay.functions.frames import named
from loadbay.functions.values import JSON_TIME_FORMATS
from loadbay.journal import Journal
from loadbay.operators.copying import EXACT_COPY_OPTIONS
from loadbay.operators.load import LoadResult, load
from loadbay.parallel import supervised
from loadbay.plans.options import NO_DUPLICATES
from loadbay.shared import Folder
from loadbay.targets.base import Table
from loadbay.targets.writers import failures_explained

RUN_COLUMN = "run_no"

# File readers ignore names that start with an underscore.
_COPY_COLUMN = "_copy"


class Export:
    """A full table export that keeps only the latest snapshot in `<path>/current`.

    Each snapshot is written to a sibling staging directory and swapped in once complete, so a failed
    export never loses the last successful one. The previous snapshot is deleted if this process wrote
    it. A snapshot from an earlier run is only renamed, and is listed by `unused_folders`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.current = self.folder / "current"
        self._journal = Journal(self.folder)

    def replace(
        self, rows: DataFrame, file_format: str, split_by: str | None = None
    ) -> str:
        """Write a new snapshot, optionally partitioned by `split_by`, and return its path.

        The rows are not shuffled, so a skewed partition value is still written by all tasks.
        """
        output_df, partition_column = rows, split_by
        if split_by and rows.schema[split_by].dataType == StringType():
            # Partition paths cannot distinguish empty strings from nulls, so keep the original column in the data files.
            partition_column = f"{split_by}_folder"
            output_df = rows.withColumn(partition_column, named(split_by))
        with (
            failures_explained(f"the export to {self.folder.path} was left as it was"),
            self.folder.child_unless_failed(_COPY_COLUMN) as staging_dir,
            supervised(self.spark),
        ):
            output_df.write.options(**JSON_TIME_FORMATS).save(
                staging_dir.path, file_format, partitionBy=partition_column
            )
        previous_state = self._journal.read()
        if previous_state and self.current.exists():
            self.current.become(self.folder / previous_state["folder"])
        self._journal.update(
            lambda _: {
                "folder": staging_dir.name,
                "format": file_format,
                "schema": rows.schema.jsonValue(),
            }
        )
        if not staging_dir.become(self.current):
            raise ConcurrentModification(
                f"another writer has filled {self.current.path}"
            )
        if previous_state:
            (self.folder / previous_state["folder"]).remove_if_own()
        return self.current.path

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and incomplete snapshots."""
        latest_name = self._journal.read().get("folder")
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name.startswith(_COPY_COLUMN) and name != latest_name
        ]

    def read(self) -> DataFrame:
        """Read the latest snapshot using the schema it was written with."""
        state = self._journal.read()
        if not state:
            raise NoSuchTable(f"nothing has been exported to {self.folder.path}")
        schema = StructType.fromJson(state["schema"])
        # If an export was interrupted between renames, the latest snapshot is still in its staging directory.
        snapshot_dir = next(
            folder
            for folder in (self.folder / state["folder"], self.current)
            if folder.exists()
        )
        reader = self.spark.read.options(**JSON_TIME_FORMATS)
        return reader.load(snapshot_dir.path, state["format"], schema).to(
            schema.toNullable()
        )

    def restore(self, table: Table) -> LoadResult:
        """Atomically overwrite a table with the latest snapshot. Its named loads can then be replayed."""
        return load(
            self.read(),
            table,
            "overwrite",
            truncate=True,
            reliabilityLevel=NO_DUPLICATES,
            **EXACT_COPY_OPTIONS,
        )


class IncrementalExtract:
    """An incremental extract that writes each run's new rows to `<path>/run_no=<n>`.

    A row is new if its `column` (numeric, date or timestamp) exceeds the watermark, the maximum value
    extracted so far. The first run extracts all rows, including those where `column` is null.
    """

    def __init__(self, table: Table, column: str, path: str, **read_options):
        self.table = table
        self.column = column
        self.folder = Folder(table.spark, path)
        self._journal = Journal(self.folder)
        self._read_options = read_options

    def run(self) -> None:
        self.copy_new_rows()
        self.save_mark()

    def new_rows(self) -> DataFrame:
        """Return the rows the next run would extract. Spark pushes the filter down to the database."""
        source_df = self.table.read(**self._read_options)
        state = self._journal.read()
        if not state:
            return source_df
        if state["mark"] is None:
            return source_df.filter(named(self.column).isNotNull())
        return source_df.filter(
            named(self.column) > F.lit(state["mark"]).cast(self._mark_type(source_df))
        )

    def copy_new_rows(self) -> None:
        """Write the next run's partition. The commit is atomic, so a partition left by an interrupted run is reused."""
        state = self._journal.read()
        target_dir = self._next_folder(state)
        if not target_dir.exists():
            incremental_df = self.new_rows()
            with (
                self.folder.temporary_child("_copying") as staging_dir,
                supervised(self.table.spark),
            ):
                incremental_df.write.parquet(staging_dir.path)
                staging_dir.become(target_dir)

    def save_mark(self) -> None:
        """Commit the run. The watermark is computed from the extracted rows, as the table may have grown since."""
        state = self._journal.read()
        extracted_df = self._read(self._next_folder(state))
        max_expr = F.max(named(self.column))
        if self._mark_type(extracted_df) == TimestampType():
            # Include the UTC offset so later runs parse the same instant in any time zone.
            max_expr = F.date_format(max_expr, JSON_TIME_FORMATS["timestampFormat"])
        watermark = extracted_df.agg(max_expr.cast("string")).first()[0] or state.get(
            "mark"
        )
        self._journal.update(
            lambda current_state: (
                {"runs": state.get("runs", 0) + 1, "mark": watermark}
                if current_state == state
                else None
            )
        )

    def read(self) -> DataFrame:
        """Read all rows extracted so far, including the `run_no` partition column."""
        return self._read(self.folder)

    def _read(self, folder: Folder) -> DataFrame:
        return self.table.spark.read.schema(
            self.table.read(**self._read_options).schema
        ).parquet(folder.path)

    def _next_folder(self, state: dict) -> Folder:
        return self.folder / f"{RUN_COLUMN}={state.get('runs', 0) + 1}"

    def _mark_type(self, rows: DataFrame) -> DataType:
        return rows.select(named(self.column)).schema[0].dataType
