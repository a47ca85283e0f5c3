"""Copy a table exactly as stored, compact a table in place, or copy a whole database."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame

from loadbay.errors import CountMismatch
from loadbay.functions.frames import create_small_dataframe
from loadbay.operators.audit import compute_control_totals
from loadbay.operators.load import LoadResult, StagedLoad, load, load_verified
from loadbay.parallel import parallel_map
from loadbay.plans.definition import TableDefinition
from loadbay.plans.options import NO_DUPLICATES
from loadbay.plans.replacement import RowsWhere
from loadbay.targets.base import Database, Table

# Write stored rows unchanged: do not replace nulls with defaults or generate new identity values.
EXACT_COPY_OPTIONS = {
    "keepNulls": True,
    "keepIdentity": True,
    "ignoreNullability": True,
}

TOTALS_SCHEMA = "db_table string, col_pos int, col_name string, row_count bigint, null_count bigint, control_total decimal(38,2)"


def copy_table(source: Table, target: Table, **options) -> LoadResult:
    """Append all rows of `source` to `target` and verify the row count.

    If `target` does not exist, it is created from the source's definition. Encrypted columns are
    copied as ciphertext, so no encryption key is needed. Ciphertext is unreadable under a different
    key, so copying it requires the `allowEncryptedValueModifications` option.
    """
    if not target.exists():
        target.create(_definition_for_copy(source.existing_definition()))
    return load_verified(
        source.read(as_stored=True), target, "append", **EXACT_COPY_OPTIONS | options
    )


def copy_database(source_db: Database, target_db: Database) -> DataFrame:
    """Copy and verify every table listed in `source_db`, atomically overwriting any table of the same name.

    Copies columns and rows, but not constraints such as defaults. Returns the `compute_control_totals`
    output for `target_db`, by `db_table`. Raises `CountMismatch` if the totals or column types differ
    from the source.
    """

    def copy_and_verify(source: Table) -> list[tuple]:
        target = target_db.table(str(source.name))
        load(source.read(), target, "overwrite", reliabilityLevel=NO_DUPLICATES)
        source_df, target_df = (
            table.read(as_stored=True) for table in (source, target)
        )
        expected, actual = parallel_map(
            source_db.spark,
            lambda df: compute_control_totals(df).collect(),
            (source_df, target_df),
        )
        if (source_df.dtypes, expected) != (target_df.dtypes, actual):
            raise CountMismatch(f"the copy of {source.name} differs from its original")
        return [(source.name.table, *totals) for totals in actual]

    return create_small_dataframe(
        source_db.spark,
        chain.from_iterable(
            parallel_map(source_db.spark, copy_and_verify, source_db.tables())
        ),
        TOTALS_SCHEMA,
    )


def compact_table(table: Table) -> LoadResult:
    """Rewrite a table in place, compacting the folders of many small loads into one.

    If rows are written to a folder table concurrently, compaction fails rather than losing them.
    """
    options = {**EXACT_COPY_OPTIONS, "allowEncryptedValueModifications": True}
    with StagedLoad(table.read(as_stored=True), table, "append", **options) as staged:
        # Read the rows to rewrite only after the staged load has recorded the table's current state.
        staged.add("all", table.read(as_stored=True))
        return staged.publish(RowsWhere("1 = 1"))


def _definition_for_copy(definition: TableDefinition) -> TableDefinition:
    """Build the target table's definition from the source's.

    Some catalogs do not expose a generated column's expression. Such columns are copied as regular columns.
    """
    columns = tuple(
        replace(column, generated=column.generated or None)
        for column in definition.columns
    )
    return replace(definition, columns=columns, membership=None)
