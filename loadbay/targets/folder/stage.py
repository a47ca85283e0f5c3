"""No-duplicates loads into folder tables. Data is staged in its final location and published via the manifest."""

from __future__ import annotations

import operator
from collections import Counter
from dataclasses import replace
from functools import partial, reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import ConcurrentModification, CountMismatch
from loadbay.functions.frames import quote_spark_identifier
from loadbay.functions.sql_text import to_spark_column
from loadbay.parallel import supervised
from loadbay.plans.load_plan import LoadPlan
from loadbay.plans.replacement import Replacement, RowsWhere
from loadbay.plans.save_modes import Action
from loadbay.shared import Folder
from loadbay.targets.base import Stage
from loadbay.targets.folder import files
from loadbay.targets.folder.manifest import Manifest
from loadbay.targets.writers import write_and_count_by_partition

if TYPE_CHECKING:
    from loadbay.targets.folder.table import FolderTable

# Part name for the unchanged rows that a replacement must rewrite. It cannot collide with a caller's part name.
_RETAINED_ROWS = None


class FolderStage(Stage):
    """Registers each staging folder in the manifest before writing. Only folders still registered can be published."""

    def __init__(self, table: FolderTable, plan: LoadPlan):
        self._table = table
        self._plan = plan
        self._parts: dict[str | None, Folder] = {}
        self._is_discarded = False
        manifest = table.manifest()
        self._listed_at_start = manifest.folders
        if plan.options.load_id:
            self._withdraw(
                [
                    name
                    for name, load_id in manifest.staged.items()
                    if load_id == plan.options.load_id
                ]
            )

    def write(self, part: str, df: DataFrame) -> Counter[int]:
        """Stage one part and verify its row count. Verification reads only the Parquet footers."""
        folder = self._fresh_folder(part)
        row_counts = self._table.write_files(df, self._plan, folder)
        staged_count = self._table.rows_in([folder.name], self._plan.definition).count()
        if staged_count != row_counts.total():
            raise CountMismatch(
                f"{row_counts.total()} rows were sent to {self._table.name}, {staged_count} are staged"
            )
        return row_counts

    def publish(self, replacing: Replacement | None) -> bool:
        if self._is_discarded:
            raise ConcurrentModification(
                f"the rows staged for {self._table.name} have been discarded"
            )
        new_entries = self._entries()
        removed_entries = (
            self._stage_survivors(new_entries, replacing)
            if replacing and self._listed_at_start
            else []
        )
        added_entries = self._entries() if removed_entries else new_entries

        # If storage fails mid-commit, the folders may already be published, so they must not be discarded.
        parts, self._parts = self._parts, {}
        try:
            published = (
                self._table.change(
                    lambda current: self._published(
                        current, added_entries, removed_entries, replacing
                    )
                )
                is not None
            )
        except ConcurrentModification:
            self._parts = parts
            raise
        if not published:
            self._parts = parts
        return published

    def discard(self) -> None:
        self._is_discarded = True
        self._withdraw([folder.name for folder in self._parts.values()])
        self._parts = {}

    def _withdraw(self, folder_names: list[str]) -> None:
        """Permanently discard staged folders. Those created by another process remain in storage as orphans."""
        if folder_names:
            referenced = self._table.change(
                lambda current: current.staging({}, instead_of=folder_names)
            ).load_folders
            for name in set(folder_names) - referenced:
                (self._table.folder / name).remove_if_own()

    def _published(
        self,
        current: Manifest,
        added_entries: list[str],
        removed_entries: list[str],
        replacing: Replacement | None,
    ) -> Manifest | None:
        """Return the manifest with this load applied, or None if the load has already been published."""
        plan, options = self._plan, self._plan.options
        if current.has_published(options.load_id, options.load_sequence):
            return None
        expected = {Action.CREATE: None, Action.RECREATE: current.definition}.get(
            plan.action, plan.definition
        )
        if current.definition != expected or (
            replacing and current.folders != self._listed_at_start
        ):
            raise ConcurrentModification(
                f"{self._table.name} was changed while this load was running"
            )
        staged_folders = set(map(files.load_folder_of, added_entries))
        if not staged_folders <= current.staged.keys():
            raise ConcurrentModification(
                f"the rows staged for {self._table.name} have been discarded"
            )
        load_record = (
            {options.load_id: options.load_sequence} if options.load_id else {}
        )
        if plan.action is not Action.APPEND:
            # Earlier loads are being overwritten, so clear their load ids to allow reloading them.
            current = replace(current, definition=plan.definition, folders=(), loads={})
        return replace(
            current.listing(added_entries, removed_entries).staging({}, staged_folders),
            loads={**current.loads, **load_record},
        )

    def _fresh_folder(self, part: str | None) -> Folder:
        if part in self._parts:
            self._withdraw([self._parts[part].name])
        self._parts[part] = folder = self._table.folder.new_child(files.ROWS)
        self._table.change(
            lambda current: current.staging({folder.name: self._plan.options.load_id})
        )
        return folder

    def _entries(self) -> list[str]:
        return [
            entry
            for folder in self._parts.values()
            for entry in files.list_manifest_entries(folder, self._plan.definition)
        ]

    def _stage_survivors(
        self, new_entries: list[str], replacing: Replacement
    ) -> list[str]:
        """Stage the retained rows of affected entries (copy-on-write) and return those entries. Others are untouched."""
        table = self._table
        definition = self._plan.definition
        is_key_based = not isinstance(replacing, RowsWhere)
        keys_df = (
            replacing.keys_of(table.rows_in(new_entries, definition))
            if is_key_based
            else None
        )

        def filter_rows(df: DataFrame, matched: bool) -> DataFrame:
            if not is_key_based:
                condition = to_spark_column(replacing.condition)
                return df.filter(condition if matched else ~condition.eqNullSafe(True))
            join_conditions = (
                df[quote_spark_identifier(name)].eqNullSafe(
                    keys_df[quote_spark_identifier(name)]
                )
                for name in replacing.columns
            )
            return df.join(
                keys_df,
                reduce(operator.and_, join_conditions),
                "left_semi" if matched else "left_anti",
            )

        if is_key_based and files.is_sliced_by(definition, replacing.columns):
            affected_entries = files.prune_entries_by_keys(
                keys_df, self._listed_at_start, definition
            )
        else:
            existing_df = table.rows_in(self._listed_at_start, definition).withColumn(
                "_file", F.col("_metadata.file_path")
            )
            matched_entries_df = (
                filter_rows(existing_df, matched=True)
                .select(files.manifest_entry_for_file(F.col("_file")).alias("entry"))
                .distinct()
            )
            matched_entries = {row.entry for row in matched_entries_df.collect()}
            load_folders = set(map(files.load_folder_of, matched_entries))
            matched_entries |= load_folders | set(
                map(files.growing_entry, load_folders)
            )
            affected_entries = [
                entry for entry in self._listed_at_start if entry in matched_entries
            ]
        if affected_entries:
            retained_df = filter_rows(
                table.rows_in(affected_entries, definition), matched=False
            )
            write_fn = partial(
                files.store,
                definition=definition,
                folder=self._fresh_folder(_RETAINED_ROWS),
            )
            with supervised(table.spark):
                retained_count = write_and_count_by_partition(
                    retained_df, None, write_fn
                ).total()
            if not retained_count:
                self._withdraw([self._parts.pop(_RETAINED_ROWS).name])
        return affected_entries
