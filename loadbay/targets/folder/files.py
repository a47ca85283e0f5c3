"""File layout of load folders, manifest entry naming, and slice (partition) pruning."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe
from loadbay.functions.sql_text import to_spark_column
from loadbay.plans.definition import TableDefinition
from loadbay.plans.key_range import KeyRange
from loadbay.shared import Folder

ROWS = "rows"
_SLICE_COLUMN = "loadbay_slice"
# Spark's directory name for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task commits its own files to the destination, so job commit time does not grow with the file count.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def store(
    rows: DataFrame,
    definition: TableDefinition,
    folder: Folder,
    split_by: Sequence[str] = (),
) -> None:
    """Write complete table rows as Parquet, partitioned by `split_by` and then by the table's slices."""
    if definition.slice_by:
        rows = rows.withColumn(_SLICE_COLUMN, _slice_number(definition))
        split_by = [*split_by, _SLICE_COLUMN]
    rows.write.options(**_COMMITTER_V2_OPTIONS).parquet(
        folder.path, "append", partitionBy=list(split_by)
    )


def list_manifest_entries(folder: Folder, definition: TableDefinition) -> list[str]:
    """Return the manifest entries for a written folder: one per slice, or the folder itself if it has none."""
    child_names = folder.names() if definition.slice_by else []
    return [
        f"{folder.name}/{name}"
        for name in child_names
        if name.startswith(_SLICE_COLUMN)
    ] or [folder.name]


def growing_entry(load_folder: str) -> str:
    """Return the manifest entry for an in-progress load whose folder is already visible to readers."""
    return f"{load_folder}/"


def is_growing(entry: str) -> bool:
    return entry.endswith("/")


def manifest_entry_for_file(file_path: Column) -> Column:
    """Extract the manifest entry from a data file path, in the format used by `list_manifest_entries`."""
    return F.regexp_extract(
        file_path, rf"/({ROWS}-\w+(?:/{_SLICE_COLUMN}=[^/]*)?)/[^/]+$", 1
    )


def load_folder_of(entry: str) -> str:
    return entry.partition("/")[0]


def is_sliced_by(definition: TableDefinition, column_names: Sequence[str]) -> bool:
    """Return whether the table has a slice expression that depends only on the given columns."""
    other_columns = (
        re.escape(column.name)
        for column in definition.columns
        if column.name not in column_names
    )
    expr = (definition.slice_by or "").replace('""', '"')
    return bool(expr) and not any(
        re.search(rf"(?<!\w){name}(?!\w)", expr, re.IGNORECASE)
        for name in other_columns
    )


def prune_entries_by_keys(
    keys_df: DataFrame, entries: Sequence[str], definition: TableDefinition
) -> list[str]:
    """Return the entries that may contain the keys, without a table scan. The table must be sliced by these keys."""
    slice_numbers = {
        number
        for (number,) in keys_df.select(_slice_number(definition)).distinct().collect()
    }
    return (
        _filter_entries(entries, lambda number: number in slice_numbers)
        if slice_numbers
        else []
    )


def prune_entries_by_range(
    spark: SparkSession,
    key_range: KeyRange,
    entries: Sequence[str],
    definition: TableDefinition,
) -> list[str]:
    """Return the entries that may overlap the range. Slice numbers must be non-decreasing in the range column."""
    bounds_df = create_small_dataframe(
        spark,
        [
            (key_range.low,),
            (None if key_range.high is None else key_range.high - 1,),
            (None,),
        ],
        "value bigint",
    )
    typed_df = bounds_df.select(
        F.col("value")
        .try_cast(definition.stored_schema[key_range.column].dataType)
        .alias(key_range.column)
    )
    slice_expr = _slice_number(definition)
    (min_slice, _), (max_slice, _), (_, null_slice) = typed_df.select(
        F.when(typed_df[0].isNotNull(), slice_expr), slice_expr
    ).collect()

    def may_overlap_range(number: int | None) -> bool:
        if number is None or (key_range.low is None and number == null_slice):
            return True
        return (min_slice is None or min_slice <= number) and (
            max_slice is None or number <= max_slice
        )

    return _filter_entries(entries, may_overlap_range)


def _filter_entries(
    entries: Sequence[str], predicate: Callable[[int | None], bool]
) -> list[str]:
    """Return entries whose slice matches `predicate`, plus in-progress loads, which are not yet listed by slice."""
    entry_slices = ((entry, entry.partition("=")[2]) for entry in entries)
    return [
        entry
        for entry, value in entry_slices
        if not value
        or predicate(None if value == _HIVE_DEFAULT_PARTITION else int(value))
    ]


def _slice_number(definition: TableDefinition) -> Column:
    return to_spark_column(definition.slice_by).cast("bigint")
