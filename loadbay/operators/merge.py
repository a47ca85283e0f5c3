"""Merge new rows into a table by key. Each merge is published atomically.

A merge reads the table before writing to it, so run only one merge job per table at a time.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.ordering import with_row_index
from loadbay.functions.sql_text import quote_identifier
from loadbay.operators.load import LoadResult, load
from loadbay.plans.options import NO_DUPLICATES
from loadbay.plans.replacement import RowsWithSameKey
from loadbay.shared import pinned
from loadbay.targets.base import Table

# Joins and aggregations change the nullability that Spark infers, without changing any values.
_MERGE_OPTIONS = {"reliabilityLevel": NO_DUPLICATES, "ignoreNullability": True}


def build_key_slice_expr(key: str, width: int = 2**16, num_slices: int = 1024) -> str:
    """Build a `slice_by` expression for an integer merge key. Adjacent keys, such as recent ones, share a slice."""
    return f"PMOD(FLOOR({quote_identifier(key)} / {width}), {num_slices})"


def get_latest_versions(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, ordered by `version_columns`. Nulls sort lowest.

    Unlike a window function, an aggregation reduces a key with many versions before the shuffle.
    """
    row_struct = F.struct(
        *version_columns,
        *(name for name in df.columns if name not in (key, *version_columns)),
    )
    return (
        df.groupBy(key).agg(F.max(row_struct).alias("newest")).select(key, "newest.*")
    )


def upsert_latest(
    source_df: DataFrame,
    table: Table,
    key: str,
    version_columns: Sequence[str],
    change_column: str | None = None,
    **options,
) -> LoadResult:
    """Insert new keys and replace existing rows with newer versions. The upsert is idempotent.

    If the table has a `change_column`, it is set to "inserted" or "updated" in the rows written. For a
    folder table sliced by the key, only the slices of the incoming keys are read, and only those
    with changes are rewritten.
    """
    with pinned(get_latest_versions(source_df, key, version_columns)) as latest_df:
        existing_df = table.read_around(latest_df.select(key))
        existing_df = existing_df.select(
            F.col(key).alias("_key"), F.struct(*version_columns).alias("_stored")
        )
        is_new_key = F.col("_stored").isNull()
        changes_df = latest_df.join(
            existing_df, F.col(key).eqNullSafe(F.col("_key")), "left"
        )
        changes_df = changes_df.filter(
            is_new_key | (F.struct(*version_columns) > F.col("_stored"))
        )
        if change_column:
            changes_df = changes_df.withColumn(
                change_column, F.when(is_new_key, "inserted").otherwise("updated")
            )
        replacement = RowsWithSameKey((key,))
        return load(
            changes_df.drop("_key", "_stored"),
            table,
            "append",
            replacing=replacement,
            **_MERGE_OPTIONS | options,
        )


def merge_totals(
    totals_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    **options,
) -> LoadResult:
    """Merge `totals_df`, which has one row per key, into a table of running totals. Key matching is null-safe.

    `aggregate` reduces rows with the table's schema to one per key. Accumulating totals is not
    idempotent, so callers that may retry should pass the `loadId` option.
    """
    existing_df = table.read_around(totals_df.select(*keys)).alias("stored")
    keys_df = totals_df.select(*keys).alias("new")
    join_condition = reduce(
        operator.and_,
        (F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys),
    )
    merged_df = aggregate(
        totals_df.unionByName(existing_df.join(keys_df, join_condition, "left_semi"))
    )
    return load(
        merged_df,
        table,
        "append",
        replacing=RowsWithSameKey(tuple(keys)),
        **_MERGE_OPTIONS | options,
    )


def append_new_dimension_members(
    candidates_df: DataFrame,
    dimension: Table,
    natural_key: str,
    surrogate_key: str,
    **options,
) -> int:
    """Append the candidates missing from the dimension and return the first new surrogate key.

    Candidates must be unique by `natural_key`. Surrogate keys continue from the current maximum,
    in natural key order. Missing attributes are set to null.
    """
    existing_df = dimension.read()
    first_key = (existing_df.agg(F.max(surrogate_key)).first()[0] or 0) + 1
    missing_df = with_row_index(
        candidates_df.join(existing_df, natural_key, "left_anti"),
        [natural_key],
        surrogate_key,
    )
    members_df = missing_df.withColumn(
        surrogate_key, F.col(surrogate_key) + first_key
    ).to(existing_df.schema)
    load(members_df, dimension, "append", **_MERGE_OPTIONS | options)
    return first_key
