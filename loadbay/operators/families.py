"""Parent-child loads, where child rows reference surrogate keys generated by the parent table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadbay.errors import LoadbayError
from loadbay.functions.frames import named
from loadbay.functions.joins import lookup_join
from loadbay.operators.load import LoadResult, load
from loadbay.parallel import run_in_parallel
from loadbay.plans.options import NO_DUPLICATES
from loadbay.shared import pinned
from loadbay.targets.base import Table


def append_children(
    children_df: DataFrame,
    child_table: Table,
    parent_table: Table,
    source_key: str,
    orphan_table: Table,
    **options,
) -> tuple[LoadResult, LoadResult]:
    """Append child rows, replacing the join key `source_key` with the parent's identity column.

    `parent_table` must also contain `source_key`. Rows with no matching parent are appended unchanged
    to `orphan_table`. Both appends use `NO_DUPLICATES`, so an interrupted run can be retried safely
    when the `loadId` option is set.
    """
    identity_col = next(
        (
            column.name
            for column in parent_table.existing_definition().columns
            if column.identity
        ),
        None,
    )
    if identity_col is None:
        raise LoadbayError(f"{parent_table.name} assigns no keys")
    options |= {"reliabilityLevel": NO_DUPLICATES, "ignoreNullability": True}
    parent_keys_df = parent_table.read().select(named(source_key), named(identity_col))
    with pinned(lookup_join(children_df, parent_keys_df, source_key)) as joined_df:
        has_parent = named(identity_col).isNotNull()
        child_result, orphan_result = run_in_parallel(
            child_table.spark,
            lambda: load(
                joined_df.filter(has_parent).drop(source_key),
                child_table,
                "append",
                **options,
            ),
            lambda: load(
                joined_df.filter(~has_parent).drop(identity_col),
                orphan_table,
                "append",
                **options,
            ),
        )
    return child_result, orphan_result
